"""Whole supervised-learning jobs.

A job resolves roles, fits dictionaries on all raw rows, prepares and splits
the rows by a seeded key hash, trains one model on the training side, scores
the test side and reports counts and hold-out metrics. It writes the
dictionaries, the scored test rows, the report row and the fitted model
(preparation and estimator in one ``PipelineModel``) under ``out_dir``.

The prepared, assembled table is persisted once and shared by the counts,
the training passes and the scoring; its split is a pure function of the key,
so partitions recomputed after an executor loss land on the same side.
"""

from __future__ import annotations

import logging
import math
import time
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.operators import metrics
from tabulary.operators.encoding import DEFAULT_CARDINALITY_LIMIT
from tabulary.operators.models import (
    CLASSIFIERS,
    FEATURES,
    assembler,
    chain,
    class_score,
    classifier,
    linear_regression,
)
from tabulary.operators.preparation import Preparation, fit_preparation
from tabulary.operators.roles import Roles, names_by_position, resolve_layout
from tabulary.operators.split import TEST, TRAIN, side_column
from tabulary.sources.delimited import read_delimited
from tabulary.functions.parsing import DEFAULT_SENTINEL, clamp_negative

log = logging.getLogger(__name__)

SIDE = "_side"
#: Rows in a partition of a table to be prepared; features take far more room than the compressed files they come from.
PARTITION_ROWS = 100_000
REGRESSION = "linear_regression"

WEIGHTED_REPORT = ["auc", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1"]
BINARY_REPORT = ["tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1"]
REGRESSION_REPORT = ["rmse", "r2"]
COUNTS = ["n_raw", "n_prepared", "n_train", "n_test"]


@contextmanager
def _step(name: str):
    """Log the wall time of one job step at INFO level."""
    start = time.time()
    yield
    log.info("%s took %.2fs", name, time.time() - start)


class LabelError(ValueError):
    """Labels outside the classes a model accepts."""


@dataclass
class JobResult:
    """Tables a job produced (read back from storage) and its fitted model."""

    report: DataFrame
    scored: DataFrame
    dictionaries: DataFrame
    label_dictionary: DataFrame | None
    model: PipelineModel
    out_dir: str


def spread_rows(prep: Preparation, raw: DataFrame) -> DataFrame:
    """``raw`` in partitions of about ``PARTITION_ROWS`` rows, however its files are cut; a smaller table stays as it is."""
    n_rows = prep.dictionaries.n_rows if prep.dictionaries.n_rows is not None else raw.count()
    partitions = math.ceil(n_rows / PARTITION_ROWS)
    return raw.repartition(partitions) if partitions > 1 else raw


def assembled_rows(
    prep: Preparation,
    raw: DataFrame,
    nonnegative_copy: bool = False,
    train_weight: float = 0.9,
    seed: int = 42,
    drop: bool = True,
) -> DataFrame:
    """key, features, label and side of every prepared row (optionally also
    ``features_nn`` built from numerics clamped at zero)."""
    prepared = prep.transform(spread_rows(prep, raw), drop=drop)
    df = assembler(prep.feature_inputs).transform(prepared)
    cols = [F.col(f"`{prep.roles.key}`"), F.col(FEATURES), F.col(f"`{prep.label_column}`")]
    if nonnegative_copy:
        clamped = {f"_nn_{c}": clamp_negative(F.col(f"`{c}`")) for c in prep.roles.numeric}
        df = df.withColumns(clamped)
        inputs = prep.vector_columns + list(clamped)
        df = assembler(inputs).setOutputCol("features_nn").transform(df)
        cols.append(F.col("features_nn"))
    cols.append(side_column(F.col(f"`{prep.roles.key}`"), seed, train_weight).alias(SIDE))
    return df.select(*cols)


def side_counts(assembled: DataFrame, label: str, n_raw: int) -> dict[str, int]:
    """Prepared, training and test rows, rows with a label other than 0 and 1, and different labels."""
    lab = F.col(f"`{label}`")
    row = assembled.agg(
        F.count(F.lit(1)).alias("n_prepared"),
        F.count_if(F.col(SIDE) == TRAIN).alias("n_train"),
        F.count_if(F.col(SIDE) == TEST).alias("n_test"),
        F.count_if(~lab.isin(0.0, 1.0)).alias("n_other_labels"),
        F.count_distinct(lab).alias("n_classes"),
    ).first()
    out = {k: int(row[k]) for k in ("n_prepared", "n_train", "n_test", "n_other_labels", "n_classes")}
    out["n_raw"] = n_raw
    return out


def evaluate(scored: DataFrame, group: str = "model", regression: bool = False) -> DataFrame:
    """All hold-out metrics of scored rows, one row per ``group`` value."""
    if regression:
        return metrics.regression_metrics(scored, group, "label", "prediction").select(group, "rmse", "r2")
    conf = metrics.confusion(scored, group)
    binary = metrics.binary_ratios(metrics.binary_counts(conf, group), group).select(
        group, *[F.col(c).alias(f"b_{c}") for c in ("accuracy", "precision", "recall", "f1")]
    )
    return (
        metrics.class_metrics(conf, group)
        .join(metrics.roc_auc(metrics.classified(scored), group).select(group, "auc"), group, "left")
        .join(metrics.binary_counts(conf, group).drop("positive_label"), group, "left")
        .join(binary, group, "left")
    )


def _report_columns(kind: str) -> list:
    if kind == "weighted":
        return [F.col(c) for c in WEIGHTED_REPORT]
    if kind == "binary_auc":
        return [F.col("auc")] + [F.col(c) for c in ("tp", "fp", "tn", "fn")] + [
            F.col(f"b_{c}").alias(c) for c in ("accuracy", "precision", "recall", "f1")
        ]
    if kind == "binary":
        return [F.col(c) for c in ("tp", "fp", "tn", "fn")] + [
            F.col(f"b_{c}").alias(c) for c in ("accuracy", "precision", "recall", "f1")
        ]
    if kind == "multiclass":
        return [F.col("n_classes").cast("int")] + [F.col(c) for c in WEIGHTED_REPORT[1:]]
    if kind == "regression":
        return [F.col(c) for c in REGRESSION_REPORT]
    raise ValueError(f"unknown report kind {kind!r}")


def scored_test_rows(predictions: DataFrame, key: str, label: str, model_name: str, regression: bool) -> DataFrame:
    """key, model, label, prediction and (for classifiers) raw_score and probability."""
    cols = [F.col(f"`{key}`"), F.lit(model_name).alias("model"), F.col(f"`{label}`").cast("double").alias("label"),
            F.col("prediction").cast("double")]
    if not regression:
        prob = class_score("probability") if "probability" in predictions.columns else F.lit(None).cast("double")
        cols += [class_score("rawPrediction").alias("raw_score"), prob.alias("probability")]
    return predictions.select(*cols)


def run_job(
    raw: DataFrame,
    roles: Roles,
    model_name: str,
    out_dir: str,
    report: str = "weighted",
    nonnegative: bool = False,
    recode_label: bool = False,
    limit: int = DEFAULT_CARDINALITY_LIMIT,
    binary_labels: bool = True,
    train_weight: float = 0.9,
    seed: int = 42,
    unknown: str = DEFAULT_SENTINEL,
    drop_incomplete: bool = True,
) -> JobResult:
    """Prepare, split, train ``model_name``, score the test side and report.

    ``report`` selects the metric columns: ``weighted`` (AUC and weighted
    ratios), ``binary_auc`` / ``binary`` (class-0-positive confusion counts),
    ``multiclass`` or ``regression``. With ``binary_labels`` any prepared
    label other than 0 and 1 fails the job. ``train_weight`` and ``seed`` set
    the split, ``unknown`` is the text of an unknown value. Without
    ``drop_incomplete`` incomplete rows stay, and the job fails if there are
    any, as no model can train on them.
    """
    spark = raw.sparkSession
    regression = model_name == REGRESSION
    with _step("dictionaries"):
        prep = fit_preparation(raw, roles, nonnegative=nonnegative, recode_label=recode_label, limit=limit, sentinel=unknown)
        prep.dictionaries.to_frame(spark).write.parquet(f"{out_dir}/dictionaries")
    label_dict_frame = None
    if prep.label_dictionary is not None:
        prep.label_dictionary.to_frame(spark).write.parquet(f"{out_dir}/label_dictionary")
        label_dict_frame = spark.read.parquet(f"{out_dir}/label_dictionary")
    label = prep.label_column
    assembled = assembled_rows(prep, raw, False, train_weight, seed, drop_incomplete).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with _step("prepare and count"):
            n_raw = prep.dictionaries.n_rows if prep.dictionaries.n_rows is not None else raw.count()
            counts = side_counts(assembled, label, n_raw)
        if binary_labels and not regression and counts["n_other_labels"] > 0:
            raise LabelError(f"{counts['n_other_labels']} prepared rows have a label other than 0 and 1")
        classes = len(prep.label_dictionary.labels[0]) if prep.label_dictionary is not None else 2
        estimator = (
            linear_regression(label) if regression else classifier(model_name, label, prep.width(), classes)
        )
        with _step("fit"):
            fitted = estimator.fit(assembled.where(F.col(SIDE) == TRAIN))
        with _step("score"):
            predictions = fitted.transform(assembled.where(F.col(SIDE) == TEST))
            scored_path = f"{out_dir}/scored"
            scored_test_rows(predictions, roles.key, label, model_name, regression).write.parquet(scored_path)
    finally:
        assembled.unpersist()
    scored = spark.read.parquet(scored_path)
    model = chain(prep.model(with_assembler=True), fitted)
    with _step("save model"):
        model.write().save(f"{out_dir}/model")
    with _step("report"):
        row = evaluate(scored, "model", regression)
        count_cols = [F.lit(counts[c]).cast("long").alias(c) for c in COUNTS]
        if report == "multiclass":
            row = row.withColumn("n_classes", F.lit(classes))
        full = spark.range(1).select(F.lit(model_name).alias("model")).join(row, "model", "left")
        full.select("model", *count_cols, *_report_columns(report)).write.parquet(f"{out_dir}/report")
    return JobResult(
        report=spark.read.parquet(f"{out_dir}/report"),
        scored=scored,
        dictionaries=spark.read.parquet(f"{out_dir}/dictionaries"),
        label_dictionary=label_dict_frame,
        model=model,
        out_dir=out_dir,
    )


def read_export(
    spark: SparkSession, path: str, sep: str = ",", multiline: bool = False, header: bool = True
) -> DataFrame:
    """A delimited export, every column as text."""
    return read_delimited(spark, path, sep=sep, header=header, multiline=multiline)


def run_export_job(
    spark: SparkSession,
    export_path: str,
    layouts: DataFrame,
    layout: str,
    model_name: str,
    out_dir: str,
    sep: str = ",",
    multiline: bool = False,
    header: bool = True,
    **kw,
) -> JobResult:
    """Read a delimited export, resolve ``layout`` against its columns and run a job.

    An export without ``header`` takes its column names from the layout.
    Further arguments go to :func:`run_job`.
    """
    raw = read_export(spark, export_path, sep, multiline, header)
    if not header:
        raw = raw.toDF(*names_by_position(layouts, layout, len(raw.columns)))
    return run_job(raw, resolve_layout(layouts, layout, raw), model_name, out_dir, **kw)


def compare_classifiers(
    raw: DataFrame,
    roles: Roles,
    out_dir: str,
    models: tuple[str, ...] = CLASSIFIERS,
    limit: int = DEFAULT_CARDINALITY_LIMIT,
) -> DataFrame:
    """Train every classifier on one preparation and split; tabulate hold-out metrics.

    Naive Bayes uses the same rows with numerics clamped at zero. The
    prepared table is built and persisted once for all models.
    """
    spark = raw.sparkSession
    prep = fit_preparation(raw, roles, limit=limit)
    label = prep.label_column
    assembled = assembled_rows(prep, raw, nonnegative_copy=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = side_counts(assembled, label, 0)
        if counts["n_other_labels"] > 0:
            raise LabelError(f"{counts['n_other_labels']} prepared rows have a label other than 0 and 1")
        train = assembled.where(F.col(SIDE) == TRAIN)
        test = assembled.where(F.col(SIDE) == TEST)
        for name in models:
            estimator = classifier(name, label, prep.width(), 2)
            if name == "naive_bayes":
                estimator = estimator.setFeaturesCol("features_nn")
            predictions = estimator.fit(train).transform(test)
            scored_test_rows(predictions, roles.key, label, name, False).write.mode("append").parquet(
                f"{out_dir}/scored"
            )
    finally:
        assembled.unpersist()
    scored = spark.read.parquet(f"{out_dir}/scored")
    table = evaluate(scored, "model").select(
        "model",
        F.lit(counts["n_train"]).cast("long").alias("n_train"),
        F.lit(counts["n_test"]).cast("long").alias("n_test"),
        "auc",
        "accuracy",
        "weighted_f1",
    )
    table.write.parquet(f"{out_dir}/comparison")
    return spark.read.parquet(f"{out_dir}/comparison")
