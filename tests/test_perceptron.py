"""The perceptron network's trainer against Spark ML's."""

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors

from tabulary.operators import models, perceptron

LAYERS = [4, 3, 3]


@pytest.fixture(scope="module")
def rows(spark):
    values = [(float(i % 3), Vectors.dense([float(i % 3 == 1), i % 7 / 3, float(i % 2), i % 3 * 2.5])) for i in range(300)]
    return spark.createDataFrame(values, ["label", "features"]).repartition(3)


def test_packed_rows_give_spark_ml_loss_and_network(rows):
    names = dict(layers=LAYERS, seed=5, maxIter=30)
    theirs = MultilayerPerceptronClassifier(**names).fit(rows)
    ours = perceptron.PackedPerceptronClassifier(**names).fit(rows)
    assert type(ours) is type(theirs) and ours.getMaxIter() == 30 and not ours.isSet(ours.initialWeights)

    collected = rows.collect()
    x, y = np.array([r.features for r in collected], np.float32).T, np.array([r.label for r in collected], int)
    weights = theirs.weights.toArray()
    loss = perceptron._backpropagate(perceptron._matrices(weights, LAYERS), x, y, perceptron._matrices(np.zeros(len(weights)), LAYERS))
    assert loss / len(y) == pytest.approx(theirs.summary().objectiveHistory[-1], rel=1e-3, abs=1e-5)
    assert ours.transform(rows).where("prediction = label").count() == 300


def test_training_reads_the_rows_about_once_an_iteration():
    passes = 0

    def loss(w):
        nonlocal passes
        passes += 1
        a, b = w[1:] - w[:-1] ** 2, 1 - w[:-1]
        slope = np.zeros(len(w))
        slope[1:] += 200 * a
        slope[:-1] += -400 * a * w[:-1] - 2 * b
        return float((100 * a**2 + b**2).sum()), slope

    found = perceptron.minimize(loss, np.zeros(10), 200, 1e-12)
    assert found == pytest.approx(np.ones(10), abs=1e-3)
    assert passes < 120


def test_rows_that_cannot_be_trained_on_fail(spark):
    network = models.mlp_classifier("label", 2)
    for label, value in ((2.0, 1.0), (0.5, 1.0), (1.0, float("nan"))):
        with pytest.raises(Exception, match="must be"):
            network.fit(spark.createDataFrame([(label, Vectors.dense([value, 0.0]))], ["label", "features"]))
