"""Whole jobs on a small made-up export with a planted signal."""

import random
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabulary.operators.preparation import fit_preparation
from tabulary.operators.roles import Roles, roles_from_positions
from tabulary.plans import jobs
from tabulary.plans.jobs import LabelError, run_job
from tabulary.plans.learning import score_rows


def _export(spark, n=600, seed=3, bad_label=False):
    # Made-up rows: the label follows x and the colour, with noise and dirt.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        colour = rng.choice(["red", "blue", "green"])
        x = rng.uniform(-2, 8)
        y = int(x + (2 if colour == "red" else 0) + rng.gauss(0, 1.5) > 5)
        if bad_label and i == 7:
            y = 2
        x_text = "?" if i % 37 == 0 else ("n/a" if i % 53 == 0 else f"{x:.3f}")
        rows.append((i, colour, x_text, str(rng.randint(0, 9)), str(y), f"2032-01-{1 + i % 28:02d}"))
    df = spark.createDataFrame(rows, "id long, colour string, x string, z string, label string, loaded_at string")
    return df.withColumn("loaded_at", F.to_timestamp("loaded_at"))


def _roles(df):
    return roles_from_positions(df.columns, key=0, label=4, numeric=[2, 3], categorical=[1])


@pytest.mark.parametrize("model,report", [
    ("logistic_regression", "weighted"), ("random_forest", "binary_auc"), ("naive_bayes", "weighted"),
])
def test_job_report_laws(spark, model, report):
    df = _export(spark)
    out = tempfile.mkdtemp(prefix="job-")
    result = run_job(df, _roles(df), model, out, report=report, nonnegative=model == "naive_bayes")
    row = result.report.first()
    assert row.n_raw == 600 and row.n_prepared == 600 - len([i for i in range(600) if i % 53 == 0 and i % 37])
    assert row.n_train + row.n_test == row.n_prepared
    assert result.scored.count() == row.n_test
    if report == "weighted":
        assert row.weighted_recall == pytest.approx(row.accuracy)
    else:
        assert row.tp + row.fp + row.tn + row.fn == row.n_test
    if model == "naive_bayes":
        # Ranked by the class-1 joint log-likelihood, naive Bayes AUC is not a
        # quality measure; accuracy is.
        assert row.accuracy > 0.6
    else:
        assert row.auc > 0.6
    assert result.dictionaries.count() == 3


def test_job_fails_on_labels_outside_zero_and_one(spark):
    df = _export(spark, bad_label=True)
    with pytest.raises(LabelError):
        run_job(df, _roles(df), "logistic_regression", tempfile.mkdtemp(prefix="job-"))


def test_saved_model_scores_raw_rows_and_quarantines(spark):
    df = _export(spark)
    out = tempfile.mkdtemp(prefix="job-")
    run_job(df, _roles(df), "logistic_regression", out)
    model = PipelineModel.load(f"{out}/model")
    # Made-up arrivals: one unseen colour, one malformed number, one clean row.
    new = spark.createDataFrame(
        [(1000, "purple", "1.0", "3", None, "2033-01-01"), (1001, "red", "72,5", "3", None, "2033-01-01"),
         (1002, "blue", "4.5", "1", None, "2033-01-01")],
        "id long, colour string, x string, z string, label string, loaded_at string",
    ).withColumn("loaded_at", F.to_timestamp("loaded_at"))
    scored, quarantined = score_rows(model, new, key="id")
    assert [r.id for r in scored.collect()] == [1002]
    assert {r.id: r.reason for r in quarantined.collect()} == {1000: "unseen:colour", 1001: "missing:x"}


def test_large_tables_are_prepared_in_partitions_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(jobs, "PARTITION_ROWS", 100)
    raw = spark.range(1000).selectExpr("id", "if(id % 2 = 0, 'a', 'b') AS c", "string(id) AS x", "'1' AS y").coalesce(1)
    roles = Roles(key="id", label="y", numeric=["x"], categorical=["c"])
    rows = jobs.assembled_rows(fit_preparation(raw, roles), raw)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 150
