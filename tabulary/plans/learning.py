"""Entry points that train and apply models on the stays and pages.

Scored rows are written under the shared folder and read back, so the
returned DataFrame does not re-run training when it is consumed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.operators import cleaning, versions
from tabulary.operators.models import (
    FEATURES,
    chain,
    class_score,
    classifier,
    fit_pipeline,
    linear_regression as linear_regression_preset,
    logistic_regression as logistic_regression_preset,
    naive_bayes as naive_bayes_preset,
)
from tabulary.operators.preparation import Preparation, fit_preparation
from tabulary.operators.roles import Roles
from tabulary.operators.split import TEST, TRAIN, side_column
from tabulary.plans import jobs, stays
from tabulary.plans.common import (
    DISPOSITION,
    PAGES_REGRESSION,
    PENDING,
    pages_with_roles,
    read_back,
    stays_with_roles,
)
from tabulary.sources.tables import as_text, read_table
from tabulary.workspace import run_dir

SIDE = jobs.SIDE


@contextmanager
def _prepared(raw: DataFrame, roles: Roles, nonnegative: bool = False, binary: bool = True) -> Iterator[tuple[Preparation, DataFrame]]:
    """The fitted preparation and its assembled rows, kept while a model is trained on and applied to them."""
    prep = fit_preparation(raw, roles, nonnegative=nonnegative)
    assembled = jobs.assembled_rows(prep, raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if binary and assembled.where(~F.col(f"`{roles.label}`").isin(0.0, 1.0)).limit(1).count():
            raise jobs.LabelError("prepared labels must be 0 or 1")
        yield prep, assembled
    finally:
        assembled.unpersist()


def _score_classifier(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    raw, roles = stays_with_roles(spark, tables_dir)
    path = f"{run_dir(spark, name)}/scored"
    with _prepared(raw, roles) as (prep, assembled):
        model = classifier(name, roles.label, prep.width(), 2).fit(assembled.where(F.col(SIDE) == TRAIN))
        predictions = model.transform(assembled.where(F.col(SIDE) == TEST))
        jobs.scored_test_rows(predictions, roles.key, roles.label, name, False).drop("model").write.parquet(path)
    return read_back(spark, path)


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression on the prepared stays; scored held-out stays."""
    return _score_classifier(spark, tables_dir, "logistic_regression")


def decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One gini tree on the prepared stays; scored held-out stays."""
    return _score_classifier(spark, tables_dir, "decision_tree")


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-tree random forest on the prepared stays; scored held-out stays."""
    return _score_classifier(spark, tables_dir, "random_forest")


def linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVM on the prepared stays; scored held-out stays (no probability)."""
    return _score_classifier(spark, tables_dir, "linear_svm")


def mlp_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hidden-layer perceptron network on the prepared stays; scored held-out stays."""
    return _score_classifier(spark, tables_dir, "mlp_classifier")


def naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes on the non-negative prepared stays; joint log-likelihoods per class."""
    raw, roles = stays_with_roles(spark, tables_dir)
    raw_scores = vector_to_array(F.col("rawPrediction"))
    path = f"{run_dir(spark, 'naive_bayes')}/scored"
    with _prepared(raw, roles, nonnegative=True) as (_, assembled):
        model = naive_bayes_preset(roles.label).fit(assembled.where(F.col(SIDE) == TRAIN))
        model.transform(assembled.where(F.col(SIDE) == TEST)).select(
            F.col(roles.key),
            F.col(f"`{roles.label}`").alias("label"),
            raw_scores[0].alias("raw_0"),
            raw_scores[1].alias("raw_1"),
            F.col("prediction"),
        ).write.parquet(path)
    return read_back(spark, path)


def naive_bayes_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted log priors and log feature likelihoods per class and slot."""
    raw, roles = stays_with_roles(spark, tables_dir)
    with _prepared(raw, roles, nonnegative=True) as (_, assembled):
        model = naive_bayes_preset(roles.label).fit(assembled.where(F.col(SIDE) == TRAIN))
    pi = model.pi.toArray()
    theta = model.theta.toArray()
    rows = [
        (float(k), j, float(pi[k]), float(theta[k][j]))
        for k in range(len(pi))
        for j in range(theta.shape[1])
    ]
    return spark.createDataFrame(rows, "class_label double, slot int, log_prior double, log_theta double")


def logistic_regression_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient per feature slot and the intercept (slot -1)."""
    raw, roles = stays_with_roles(spark, tables_dir)
    with _prepared(raw, roles) as (_, assembled):
        model = logistic_regression_preset(roles.label).fit(assembled.where(F.col(SIDE) == TRAIN))
    rows = [(-1, float(model.intercept))] + [(j, float(v)) for j, v in enumerate(model.coefficients.toArray())]
    return spark.createDataFrame(rows, "slot int, coefficient double")


def fit_assembler_and_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit assembly and logistic regression on training stays; save and describe the model."""
    raw, roles = stays_with_roles(spark, tables_dir)
    prep = fit_preparation(raw, roles)
    prepared = prep.transform(jobs.spread_rows(prep, raw)).withColumn(SIDE, side_column(F.col(roles.key)))
    fitted = fit_pipeline(prepared.where(F.col(SIDE) == TRAIN), prep.feature_inputs, logistic_regression_preset(roles.label))
    model = chain(prep.model(), fitted)
    path = f"{run_dir(spark, 'fitted_model')}/model"
    model.write().save(path)
    loaded = PipelineModel.load(path)
    rows = [(i, type(s).__name__, s.uid, path) for i, s in enumerate(loaded.stages)]
    return spark.createDataFrame(rows, "stage int, stage_type string, uid string, model_path string")


def score_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out stays with features, prediction and scores of the fitted model, which is saved beside them."""
    raw, roles = stays_with_roles(spark, tables_dir)
    prep = fit_preparation(raw, roles)
    out = run_dir(spark, "score_table")
    prepared = prep.transform(jobs.spread_rows(prep, raw)).withColumn(SIDE, side_column(F.col(roles.key))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = fit_pipeline(prepared.where(F.col(SIDE) == TRAIN), prep.feature_inputs, logistic_regression_preset(roles.label))
        fitted.transform(prepared.where(F.col(SIDE) == TEST)).select(
            F.col(roles.key),
            F.col(f"`{roles.label}`").alias("label"),
            vector_to_array(F.col(FEATURES)).alias("features"),
            F.col("prediction"),
            class_score("rawPrediction").alias("raw_score"),
            class_score("probability").alias("probability"),
        ).write.parquet(f"{out}/scored")
    finally:
        prepared.unpersist()
    chain(prep.model(), fitted).write().save(f"{out}/model")
    return read_back(spark, f"{out}/scored")


def linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net regression of page word counts; scored held-out pages."""
    raw, roles = pages_with_roles(spark, tables_dir, PAGES_REGRESSION)
    path = f"{run_dir(spark, 'linear_regression')}/scored"
    with _prepared(raw, roles, binary=False) as (_, assembled):
        model = linear_regression_preset(roles.label).fit(assembled.where(F.col(SIDE) == TRAIN))
        model.transform(assembled.where(F.col(SIDE) == TEST)).select(
            F.col(roles.key), F.col(f"`{roles.label}`").alias("label"), F.col("prediction")
        ).write.parquet(path)
    return read_back(spark, path)


def classifier_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six classifiers on one preparation and split of the stays, side by side."""
    raw, roles = stays_with_roles(spark, tables_dir)
    return jobs.compare_classifiers(raw, roles, run_dir(spark, "classifier_comparison"))


def disposition_forest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest predicting the recoded discharge disposition; report row.

    The label dictionary, in the order of the recoded classes, stands in the
    metadata of ``n_classes`` under ``values``.
    """
    raw, roles = stays_with_roles(spark, tables_dir)
    text = as_text(raw)
    disposition_roles = roles.with_label(DISPOSITION, text.columns.index(DISPOSITION))
    result = jobs.run_job(
        text, disposition_roles, "random_forest", run_dir(spark, "disposition_forest"),
        report="multiclass", recode_label=True, binary_labels=False,
    )
    classes = [r.value for r in result.label_dictionary.orderBy("category_index").collect()]
    return result.report.withMetadata("n_classes", {"values": classes})


def fit_stays_model(spark: SparkSession, tables_dir: str, out_dir: str) -> jobs.JobResult:
    """The stays logistic regression job on ``icu_stays``; its model is saved in ``out_dir``."""
    raw, roles = stays_with_roles(spark, tables_dir)
    return jobs.run_job(as_text(raw), roles, "logistic_regression", out_dir)


def score_rows(model: PipelineModel, rows: DataFrame, key: str = "stay_id", version: str = "loaded_at") -> tuple[DataFrame, DataFrame]:
    """(scored, quarantined) for raw rows under a fitted stays model.

    A row with a null or NaN key or feature, or a category value the fitted
    dictionaries lack, is quarantined with its reason instead of scored. The
    label column, if any, is ignored. Rows are split on their raw text (one
    pattern match per numeric cell, hashed set membership per category value
    against the bounded dictionaries), so only scorable rows are parsed and
    encoded, and reasons are worked out only for the quarantined ones.
    """
    cleaner, *rest = model.stages
    indexers = [s for s in rest if type(s).__name__ == "StringIndexerModel"]
    label = cleaner.getOrDefault(cleaner.labelCol)
    rows = rows.drop(label) if label in rows.columns else rows
    roles = Roles(
        key=cleaner.getOrDefault(cleaner.keyCol),
        label=None,
        numeric=cleaner.getOrDefault(cleaner.numericCols),
        categorical=cleaner.getOrDefault(cleaner.categoricalCols),
    )
    seen = [F.col(f"`{ix.getOrDefault(ix.inputCol)}`").isin(list(ix.labels)) for ix in indexers]
    ok = cleaning.raw_complete_condition(rows, roles, cleaner.getOrDefault(cleaner.sentinel))
    for check in seen:
        ok = ok & check
    ok = F.coalesce(ok, F.lit(False))
    scored = model.transform(rows.where(ok)).select(
        F.col(key), F.col(version), F.col("prediction"), class_score("probability").alias("probability")
    )
    bad = cleaner.copy({cleaner.dropIncomplete: False}).transform(rows.where(~ok))
    checks = [(c, cleaning.bad_flags(bad, [c])[0], "missing") for c in cleaner.role_columns(bad.schema)]
    for ix in indexers:
        col = ix.getOrDefault(ix.inputCol)
        checks.append((col, F.col(f"`{col}`").isNotNull() & ~F.col(f"`{col}`").isin(list(ix.labels)), "unseen"))
    reason = F.coalesce(*[F.when(flag, F.lit(f"{kind}:{c}")) for c, flag, kind in checks])
    quarantined = bad.select(F.col(key), F.col(version), reason.alias("reason"))
    return scored, quarantined


def score_pending_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each newly arrived stay once (latest version); quarantine unscorable rows."""
    out = run_dir(spark, "score_pending")
    fit_stays_model(spark, tables_dir, f"{out}/job")
    model = PipelineModel.load(f"{out}/job/model")
    pending = versions.latest_versions(read_table(spark, tables_dir, PENDING), "stay_id", "loaded_at").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    scored, quarantined = score_rows(model, pending)
    quarantined.write.parquet(f"{out}/quarantine")
    scored.write.parquet(f"{out}/predictions")
    pending.unpersist()
    return read_back(spark, f"{out}/predictions")


# Reference SQL (DuckDB dialect) for the exact naive Bayes model: multinomial
# with add-one smoothing over the non-negative prepared stays, fitted on the
# training side of the key-hash split and applied to every test row.
_NB_PREPARED = """
SELECT row_number() OVER () AS rid, *,
       CASE WHEN CAST('0x' || substr(md5('42:' || CAST(stay_id AS VARCHAR)), 1, 8) AS BIGINT) < 3865470566
            THEN 'train' ELSE 'test' END AS side
FROM ({rows})
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(COLUMNS({parsed}))
"""

NAIVE_BAYES_SQL = """
WITH p AS MATERIALIZED ({prepared}),
slots AS ({slots}),
cat_slots AS (SELECT source_column, value, slot FROM slots WHERE value IS NOT NULL),
num_slots AS (SELECT source_column, slot FROM slots WHERE value IS NULL),
train AS (SELECT * FROM p WHERE side = 'train'),
classes AS (SELECT hospital_expire_flag AS k, count(*) AS n_k FROM train GROUP BY 1),
cat_long AS (UNPIVOT (SELECT rid, hospital_expire_flag AS k, {cats} FROM p)
             ON COLUMNS(* EXCLUDE (rid, k)) INTO NAME source_column VALUE value),
num_long AS (UNPIVOT (SELECT rid, hospital_expire_flag AS k, COLUMNS({numerics}) FROM p)
             ON COLUMNS(* EXCLUDE (rid, k)) INTO NAME source_column VALUE x),
train_ids AS (SELECT rid FROM train),
sums AS (
  SELECT c.k, s.slot, sum(1.0) AS s FROM cat_long c JOIN cat_slots s USING (source_column, value)
  WHERE c.rid IN (SELECT rid FROM train_ids) GROUP BY 1, 2
  UNION ALL
  SELECT n.k, s.slot, sum(n.x) AS s FROM num_long n JOIN num_slots s USING (source_column)
  WHERE n.rid IN (SELECT rid FROM train_ids) GROUP BY 1, 2
),
grid AS (SELECT c.k, s.slot, coalesce(m.s, 0) AS s FROM classes c CROSS JOIN slots s
         LEFT JOIN sums m ON m.k = c.k AND m.slot = s.slot),
theta AS (
  SELECT k, slot, ln((s + 1) / (sum(s) OVER (PARTITION BY k) + (SELECT count(*) FROM slots))) AS t FROM grid
),
prior AS (SELECT k, ln((n_k + 1.0) / ((SELECT sum(n_k) FROM classes) + (SELECT count(*) FROM classes))) AS pi FROM classes),
test_terms AS (
  SELECT c.rid, t.k, t.t AS term FROM cat_long c JOIN cat_slots s USING (source_column, value)
  JOIN theta t ON t.slot = s.slot WHERE c.rid NOT IN (SELECT rid FROM train_ids)
  UNION ALL
  SELECT n.rid, t.k, n.x * t.t FROM num_long n JOIN num_slots s USING (source_column)
  JOIN theta t ON t.slot = s.slot WHERE n.rid NOT IN (SELECT rid FROM train_ids)
),
raw AS (SELECT r.rid, r.k, sum(r.term) + any_value(pr.pi) AS score FROM test_terms r JOIN prior pr USING (k) GROUP BY 1, 2)
SELECT p.stay_id, p.hospital_expire_flag AS label,
       max(raw.score) FILTER (WHERE raw.k = 0) AS raw_0, max(raw.score) FILTER (WHERE raw.k = 1) AS raw_1,
       CASE WHEN max(raw.score) FILTER (WHERE raw.k = 1) > max(raw.score) FILTER (WHERE raw.k = 0)
            THEN 1.0 ELSE 0.0 END AS prediction
FROM p JOIN raw USING (rid)
GROUP BY p.rid, p.stay_id, p.hospital_expire_flag
""".format(
    prepared=_NB_PREPARED.format(rows=stays.PROJECT_ROLES_NONNEGATIVE_SQL, parsed=stays.STAY_PARSED_COLUMNS),
    slots=stays.FEATURE_SLOT_NAMES_SQL,
    cats=stays.STAY_CATEGORY_COLUMNS,
    numerics=stays.STAY_NUMERIC_COLUMNS,
)
