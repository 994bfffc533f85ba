"""Checks of how far the stays models can be trusted: tuning, backtests, leakage, drift and importance."""

from __future__ import annotations

from datetime import date
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.functions.hashing import split_hash
from tabulary.operators import cleaning, metrics
from tabulary.operators.drift import class_shares, drift_report
from tabulary.operators.models import chain, class_score, column_importance, logistic_regression, random_forest
from tabulary.operators.preparation import fit_preparation
from tabulary.operators.roles import Roles
from tabulary.operators.split import TEST, TRAIN, side_column
from tabulary.plans import jobs
from tabulary.plans.common import PENDING, read_back, stays_with_roles
from tabulary.plans.stays import DROP_INCOMPLETE_SQL, STAY_CATEGORY_COLUMNS, STAY_NUMBER_PATTERN, STAY_NUMERIC_COLUMNS, STAY_SIDE
from tabulary.sources.tables import read_table
from tabulary.workspace import run_dir

#: L2 penalties tried by default, around the preset's 0.1.
PENALTIES = (0.001, 0.01, 0.1, 1.0)


def _scores(predictions: DataFrame, label: str) -> DataFrame:
    return predictions.select(F.col(f"`{label}`").alias("label"), "prediction", class_score("rawPrediction").alias("raw_score"))


def tune_penalty(
    raw: DataFrame, roles: Roles, out_dir: str, penalties: tuple[float, ...] = PENALTIES, folds: int = 3, fold_seed: int = 43,
    parallelism: int = 4,
) -> DataFrame:
    """Choose the penalty of the logistic regression by cross-validation, then test the chosen model.

    Training rows fall into folds by a seeded hash of their key. Each penalty
    is judged by its mean AUC over the folds that its models have not seen; a
    tie goes to the larger one. Only the chosen model, trained on all training
    rows, meets the test rows. Writes the fold scores, the model (ready for raw
    rows), its test scores and the returned comparison. Models are trained
    ``parallelism`` at a time on one persisted table.
    """
    spark = raw.sparkSession
    prep = fit_preparation(raw, roles)
    label, key = prep.label_column, F.col(f"`{roles.key}`")
    rows = jobs.assembled_rows(prep, raw).withColumn("fold", split_hash(key, fold_seed) % folds).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = jobs.side_counts(rows, label, 0)
        if counts["n_other_labels"]:
            raise jobs.LabelError(f"{counts['n_other_labels']} prepared rows have a label other than 0 and 1")
        train = rows.where(F.col(jobs.SIDE) == TRAIN)

        def judge(penalty: float, fold: int) -> None:
            model = logistic_regression(label, regParam=penalty).fit(train.where(F.col("fold") != fold))
            scored = _scores(model.transform(train.where(F.col("fold") == fold)), label)
            scored.write.parquet(f"{out_dir}/folds/penalty={penalty}/fold={fold}")

        with ThreadPool(parallelism) as pool:
            pool.starmap(judge, [(p, f) for p in penalties for f in range(folds)])
        scored = spark.read.schema("label double, prediction double, raw_score double, penalty double, fold int").parquet(f"{out_dir}/folds")
        by_fold = metrics.roc_auc(scored.withColumn("cell", F.struct("penalty", "fold")), "cell")
        means = {r.penalty: r.auc for r in by_fold.groupBy("cell.penalty").agg(F.avg("auc").alias("auc")).collect()}
        best = max(penalties, key=lambda p: (-1.0 if means.get(p) is None else means[p], p))

        model = logistic_regression(label, regParam=best).fit(train)
        _scores(model.transform(rows.where(F.col(jobs.SIDE) == TEST)), label).write.parquet(f"{out_dir}/test_scores")
    finally:
        rows.unpersist()
    chain(prep.model(with_assembler=True), model).write().save(f"{out_dir}/model")
    tested = metrics.roc_auc(read_back(spark, f"{out_dir}/test_scores").withColumn("all", F.lit(0)), "all").first()
    table = [(p, means.get(p), p == best, counts["n_train"], counts["n_test"], tested.auc if tested and p == best else None) for p in penalties]
    spark.createDataFrame(
        table, "penalty double, mean_auc double, chosen boolean, n_train long, n_test long, test_auc double"
    ).write.parquet(f"{out_dir}/comparison")
    return read_back(spark, f"{out_dir}/comparison")


def half_year(time: Column) -> Column:
    """First day of the UTC half-year that holds ``time``, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))
    return F.make_date(F.year(day), F.when(F.month(day) < 7, 1).otherwise(7), F.lit(1))


def backtest(raw: DataFrame, roles: Roles, event_time: str, known_time: str, out_dir: str) -> DataFrame:
    """Test the logistic regression on each half-year, trained on what was known when it began.

    Test rows have their ``event_time`` in the half-year; training rows have
    both times before it. Metrics are null where the training rows lack a
    class. Writes the scored test rows by period, and the returned report.
    """
    spark = raw.sparkSession
    prep = fit_preparation(raw, roles)
    label, times = prep.label_column, [event_time, known_time]
    rows = prep.assemble(prep.transform(jobs.spread_rows(prep, raw), keep=times), keep=times).withColumns({
        "period": half_year(F.col(f"`{event_time}`")), "known": half_year(F.greatest(*[F.col(f"`{t}`") for t in times])),
    }).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tally = rows.groupBy("period", "known", F.col(f"`{label}`").alias("label")).count().collect()
        if any(t.label not in (0.0, 1.0) for t in tally):
            raise jobs.LabelError("prepared labels must be 0 or 1")
        counts = []
        for period in sorted({t.period for t in tally}):
            test = rows.where(F.col("period") == F.lit(period))
            known = [t for t in tally if t.known < period]
            if {t.label for t in known} == {0.0, 1.0}:
                scored = _scores(logistic_regression(label).fit(rows.where(F.col("known") < F.lit(period))).transform(test), label)
            else:
                unknown = F.lit(None).cast("double")
                scored = test.select(F.col(f"`{label}`").alias("label"), unknown.alias("prediction"), unknown.alias("raw_score"))
            scored.write.parquet(f"{out_dir}/scored/period_start={period}")
            own = [t for t in tally if t.period == period]
            counts.append((
                period, sum(t["count"] for t in known), sum(t["count"] for t in own), sum(t["count"] for t in own if t.label == 1.0)
            ))
    finally:
        rows.unpersist()
    report = spark.createDataFrame(counts, "period_start date, n_train long, n_test long, n_test_pos long")
    if counts:
        scored = spark.read.schema("label double, prediction double, raw_score double, period_start date").parquet(f"{out_dir}/scored")
        right = scored.groupBy("period_start").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
        quality = right.join(metrics.roc_auc(scored, "period_start").select("period_start", "auc"), "period_start", "left")
    else:
        quality = spark.createDataFrame([], "period_start date, accuracy double, auc double")
    report.join(quality, "period_start", "left").select(*report.columns, "auc", "accuracy").write.parquet(f"{out_dir}/report")
    return read_back(spark, f"{out_dir}/report")


def subject_overlap(rows: DataFrame, subject: str) -> DataFrame:
    """For both sides of a split: rows, subjects, and how many of either belong to subjects on both sides.

    ``rows`` holds a ``side`` per row. Counting per subject starts before the
    shuffle, so subjects with very many rows stay cheap.
    """
    each = rows.groupBy(f"`{subject}`").agg(*[F.count_if(F.col("side") == s).alias(s) for s in (TRAIN, TEST)])
    shared = (F.col(TRAIN) > 0) & (F.col(TEST) > 0)
    count = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    totals = [
        F.struct(
            F.lit(side).alias("side"), count(F.col(side)).alias("n_rows"), F.count_if(F.col(side) > 0).alias("n_subjects"),
            F.count_if(shared).alias("n_shared_subjects"), count(F.when(shared, F.col(side))).alias("n_shared_rows"),
        )
        for side in (TRAIN, TEST)
    ]
    return each.agg(F.array(*totals).alias("sides")).select(F.inline("sides"))


def stays_tuning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Penalty of the stays logistic regression by cross-validation, with the chosen model's test AUC."""
    return tune_penalty(*stays_with_roles(spark, tables_dir), run_dir(spark, "stays_tuning"))


def stays_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stays logistic regression on each half-year's admissions, trained on earlier ones."""
    return backtest(*stays_with_roles(spark, tables_dir), "intime", "loaded_at", run_dir(spark, "stays_backtest"))


def split_subject_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients with stays on both sides of the training split."""
    raw, roles = stays_with_roles(spark, tables_dir)
    rows = cleaning.drop_incomplete_raw(raw, roles).select(side_column(F.col(roles.key)).alias("side"), "subject_id")
    return subject_overlap(rows, "subject_id")


def stays_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance between the known and the newly arrived stays in every feature column.

    Writes both tables' shares per column and class.
    """
    raw, roles = stays_with_roles(spark, tables_dir)
    path = f"{run_dir(spark, 'stays_drift')}/class_shares"
    class_shares(raw, read_table(spark, tables_dir, PENDING), roles).write.parquet(path)
    return drift_report(read_back(spark, path), roles).withColumnsRenamed({"known_mean": "stays_mean", "new_mean": "pending_mean"})


def forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each source column in the impurity that the stays random forest removes."""
    raw, roles = stays_with_roles(spark, tables_dir)
    prep = fit_preparation(raw, roles)
    train = jobs.assembled_rows(prep, raw).where(F.col(jobs.SIDE) == TRAIN).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = random_forest(roles.label).fit(train)
    finally:
        train.unpersist()
    slots = dict(zip(prep.dictionaries.columns, map(len, prep.dictionaries.labels))) | dict.fromkeys(roles.numeric, 1)
    rows = [(c, "numeric" if c in roles.numeric else "categorical", v) for c, v in column_importance(model.featureImportances, slots).items()]
    return spark.createDataFrame(rows, "column_name string, role string, importance double")


# Reference SQL (DuckDB dialect) stating what the queries above return, over
# the tables registered as views under their own names.

SPLIT_SUBJECT_OVERLAP_SQL = f"""
WITH p AS (
  SELECT subject_id, {STAY_SIDE} AS side
  FROM ({DROP_INCOMPLETE_SQL.replace("SELECT stay_id", "SELECT subject_id, stay_id")})
),
each AS (
  SELECT subject_id, count(*) FILTER (side = 'train') AS train, count(*) FILTER (side = 'test') AS test FROM p GROUP BY subject_id
)
SELECT side, CAST(sum(n) AS BIGINT) AS n_rows, count(*) FILTER (n > 0) AS n_subjects,
  count(*) FILTER (train > 0 AND test > 0) AS n_shared_subjects,
  CAST(coalesce(sum(n) FILTER (train > 0 AND test > 0), 0) AS BIGINT) AS n_shared_rows
FROM (SELECT 'train' AS side, train AS n, * FROM each UNION ALL SELECT 'test', test, * FROM each)
GROUP BY side
"""

STAYS_FEATURE_DRIFT_SQL = f"""
WITH both_tables AS (
  SELECT true AS known, {STAY_CATEGORY_COLUMNS}, COLUMNS({STAY_NUMERIC_COLUMNS}) FROM icu_stays
  UNION ALL
  SELECT false, {STAY_CATEGORY_COLUMNS}, COLUMNS({STAY_NUMERIC_COLUMNS}) FROM pending_stays
),
cells AS (FROM both_tables UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE known)))),
parsed AS (
  SELECT known, column_name, role, value,
    CASE WHEN role = 'numeric' AND value <> '?' THEN TRY_CAST(regexp_extract(value, '{STAY_NUMBER_PATTERN}', 1) AS DOUBLE) END AS x
  FROM cells JOIN layouts USING (column_name) WHERE layout = 'stays_active'
),
classed AS (
  SELECT *, CASE WHEN role = 'categorical' OR value IS NULL OR value = '?' THEN value WHEN x IS NULL THEN 'malformed'
                 WHEN isnan(x) THEN 'nan' WHEN x < 0 THEN 'negative' ELSE 'other' END AS class
  FROM parsed
),
shares AS (
  SELECT column_name, class, count(*) FILTER (known) / (SELECT count(*) FROM icu_stays) AS a,
    count(*) FILTER (NOT known) / (SELECT count(*) FROM pending_stays) AS b
  FROM classed GROUP BY column_name, class
),
distances AS (SELECT column_name, sum(abs(a - b)) / 2 AS share_distance FROM shares GROUP BY column_name),
moments AS (
  SELECT column_name, role, avg(x) FILTER (known AND isfinite(x)) AS stays_mean, avg(x) FILTER (NOT known AND isfinite(x)) AS pending_mean,
    stddev_pop(x) FILTER (known AND isfinite(x)) AS deviation
  FROM classed GROUP BY column_name, role
)
SELECT column_name, role, share_distance, stays_mean, pending_mean,
  coalesce(share_distance > 0.1 OR abs(stays_mean - pending_mean) > deviation / 4, false) AS moved
FROM moments JOIN distances USING (column_name)
"""
