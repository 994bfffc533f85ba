"""Model presets on tiny tables: naive Bayes closed form, prediction laws."""

import math

import pytest
from pyspark.ml.linalg import Vectors

from tabulary.operators import models
from tabulary.plans.jobs import scored_test_rows


def test_naive_bayes_closed_form(spark):
    df = spark.createDataFrame(
        [(0.0, Vectors.dense([2.0, 0.0])), (0.0, Vectors.dense([1.0, 1.0])), (1.0, Vectors.dense([0.0, 3.0]))],
        ["label", "features"],
    )
    m = models.naive_bayes("label").fit(df)
    assert [math.exp(v) for v in m.pi.toArray()] == pytest.approx([0.6, 0.4])
    theta = [[math.exp(v) for v in row] for row in m.theta.toArray()]
    assert theta[0] == pytest.approx([2 / 3, 1 / 3]) and theta[1] == pytest.approx([0.2, 0.8])


def test_presets():
    assert models.mlp_layers(15, 2) == [15, 8, 2]
    lr = models.logistic_regression("y")
    assert lr.getRegParam() == 0.1 and lr.getMaxIter() == 100 and lr.getThreshold() == 0.5
    dt = models.decision_tree("y")
    assert dt.getMaxDepth() == 10 and dt.getMaxBins() == 14 and dt.getImpurity() == "gini"
    rf = models.random_forest("y")
    assert rf.getNumTrees() == 10 and rf.getMaxDepth() == 5 and rf.getFeatureSubsetStrategy() == "sqrt"
    svm = models.linear_svm("y")
    assert svm.getMaxIter() == 5 and svm.getRegParam() == 0.01 and svm.getThreshold() == 0.0
    lin = models.linear_regression("y")
    assert lin.getMaxIter() == 10 and lin.getRegParam() == 0.3 and lin.getElasticNetParam() == 0.8


def test_logistic_prediction_laws(spark):
    rows = [(float(i % 2), Vectors.dense([float(i % 2) + 0.1 * (i % 5), float(i % 3)])) for i in range(60)]
    df = spark.createDataFrame(rows, ["label", "features"])
    pred = scored_test_rows(models.logistic_regression("label").fit(df).transform(df.withColumn("k", df.label)),
                            "k", "label", "lr", False)
    for r in pred.collect():
        assert (r.prediction == 1.0) == (r.probability > 0.5)
        assert r.raw_score == pytest.approx(math.log(r.probability / (1 - r.probability)), abs=1e-6)
