"""Training entry points on the small tables, recomputed from their models or from the features alone."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabulary.operators.cleaning import drop_incomplete_raw
from tabulary.plans import learning, stays
from tabulary.plans.common import stays_with_roles


def _features(spark, small, side, nonnegative=False):
    """stay_id, features and labels of one side, from the preparation queries."""
    rows = stays.assemble_features(spark, small).withColumn("side", F.when(
        F.conv(F.substring(F.md5(F.concat(F.lit("42:"), "stay_id")), 1, 8), 16, 10).cast("long") < 3865470566, "train"
    ).otherwise("test")).where(F.col("side") == side).collect()
    x = np.array([r.features for r in rows])
    return [r.stay_id for r in rows], np.maximum(x, 0) if nonnegative else x, np.array([r.label for r in rows])


def test_score_table_follows_from_the_saved_model(spark, small):
    scored = learning.score_table(spark, small)
    rows = scored.collect()
    ids, x, y = _features(spark, small, "test")
    assert Counter((r.stay_id, r.label, tuple(r.features)) for r in rows) == Counter(zip(ids, y, map(tuple, x)))
    model = PipelineModel.load(scored.inputFiles()[0].rsplit("/scored/", 1)[0] + "/model")
    regression = model.stages[-1]
    for r in rows:
        score = float(np.dot(regression.coefficients.toArray(), r.features) + regression.intercept)
        assert r.raw_score == pytest.approx(score, abs=1e-9)
        assert r.probability == pytest.approx(1 / (1 + np.exp(-score)), abs=1e-9)
        assert r.prediction == float(r.probability > 0.5)


def test_fitted_pipeline_scores_raw_rows(spark, small):
    described = learning.fit_assembler_and_model(spark, small).orderBy("stage").collect()
    assert [r.stage_type for r in described][-2:] == ["VectorAssembler", "LogisticRegressionModel"]
    model = PipelineModel.load(described[0].model_path)
    raw, roles = stays_with_roles(spark, small)
    again = model.transform(drop_incomplete_raw(raw, roles)).select("stay_id", vector_to_array("probability")[1].alias("p"))
    got = {r.stay_id: r.p for r in again.collect()}
    for r in learning.score_table(spark, small).select("stay_id", "probability").groupBy("stay_id").agg(F.collect_set("probability").alias("p")).collect():
        assert any(got[r.stay_id] == pytest.approx(p, abs=1e-6) for p in r.p)


def test_naive_bayes_parameters_are_smoothed_shares(spark, small):
    _, x, y = _features(spark, small, "train", nonnegative=True)
    found = {(r.class_label, r.slot): (r.log_prior, r.log_theta) for r in learning.naive_bayes_parameters(spark, small).collect()}
    assert len(found) == 2 * x.shape[1]
    for k in (0.0, 1.0):
        sums = x[y == k].sum(axis=0) + 1
        theta, prior = np.log(sums / sums.sum()), np.log(((y == k).sum() + 1) / (len(y) + 2))
        assert all(found[k, j] == pytest.approx((prior, t), abs=1e-9) for j, t in enumerate(theta))


def test_coefficients_minimize_the_penalized_loss(spark, small):
    _, x, y = _features(spark, small, "train")
    found = {r.slot: r.coefficient for r in learning.logistic_regression_coefficients(spark, small).collect()}
    w = np.array([found[j] for j in range(x.shape[1])])
    deviation = x.std(axis=0, ddof=1)
    used = deviation > 0
    assert not w[~used].any()
    error = 1 / (1 + np.exp(-(x @ w + found[-1]))) - y
    slope = (x[:, used] - x[:, used].mean(axis=0)).T @ error / len(y) / deviation[used] + 0.1 * w[used] * deviation[used]
    assert np.abs(slope).max() < 1e-3 and abs(error.mean()) < 1e-3


def test_comparison_agrees_with_single_models(spark, small):
    table = {r.model: r for r in learning.classifier_comparison(spark, small).collect()}
    assert len(table) == 6
    for name in ("logistic_regression", "decision_tree"):
        rows = getattr(learning, name)(spark, small).collect()
        assert table[name].n_test == len(rows)
        assert table[name].accuracy == pytest.approx(np.mean([r.prediction == r.label for r in rows]), abs=0.03)


def test_disposition_job_returns_its_classes(spark, small):
    report = learning.disposition_forest_job(spark, small)
    row = report.first()
    classes = [r.value for r in stays.label_dictionary(spark, small).orderBy("label_index").collect()]
    assert report.schema["n_classes"].metadata["values"] == classes and row.n_classes == len(classes)
    assert row.weighted_recall == pytest.approx(row.accuracy) and row.n_train + row.n_test == row.n_prepared


def test_nonnegative_preparation_clamps_numerics_only(spark, small):
    plain = stays.prepare_table(spark, small)
    clamped = stays.prepare_table(spark, small, nonnegative=True)
    assert plain.schema == clamped.schema
    expected = plain.withColumns({c: F.greatest(c, F.lit(0.0)) for c, t in plain.dtypes if t == "double"})
    assert clamped.exceptAll(expected).count() == expected.exceptAll(clamped).count() == 0
