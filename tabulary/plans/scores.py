"""Entry points over stored predictions (``stay_scores``, ``los_scores``).

Re-delivered copies of a score row count once: rows are deduplicated on
``score_id`` after pruning to the needed columns, so the one shuffle of the
whole table carries a handful of narrow columns. Every run present in the
table gets a result row, with null metrics (or zero counts) when it has no
usable rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.operators import metrics
from tabulary.plans.common import LOS_SCORES, STAY_SCORES, STAYS, read_back
from tabulary.sources.tables import read_table
from tabulary.workspace import run_dir

RUN = "run_id"


def stay_scores(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Deduplicated stored scores with label, prediction and ``extra`` columns."""
    cols = ["score_id", RUN, "label", "prediction", *extra]
    return metrics.distinct_scores(read_table(spark, tables_dir, STAY_SCORES).select(*cols))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(run_id, actual, predicted, n) for every non-empty cell."""
    return metrics.confusion(stay_scores(spark, tables_dir)).where("n > 0")


def _class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.class_metrics(metrics.confusion(stay_scores(spark, tables_dir)))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of correct predictions per run; null when a run has no usable rows."""
    return _class_metrics(spark, tables_dir).select(RUN, "accuracy", "n")


def weighted_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label-weighted mean of per-class precision per run."""
    return _class_metrics(spark, tables_dir).select(RUN, "weighted_precision")


def weighted_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label-weighted mean of per-class recall per run (equals accuracy)."""
    return _class_metrics(spark, tables_dir).select(RUN, "weighted_recall")


def weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label-weighted mean of per-class F1 per run."""
    return _class_metrics(spark, tables_dir).select(RUN, "weighted_f1")


def binary_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tp, fp, tn, fn per run with class 0 as the positive class."""
    return metrics.binary_counts(metrics.confusion(stay_scores(spark, tables_dir)))


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 per run with class 0 positive."""
    return metrics.binary_ratios(binary_counts(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC per run by raw score, class 1 positive, ties counting half."""
    return metrics.roc_auc(_ranked(spark, tables_dir))


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC per run with at most 1000 score bins."""
    return metrics.roc_auc_binned(_ranked(spark, tables_dir))


def _ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with raw_score; one without a prediction keeps its run but no label."""
    scores = stay_scores(spark, tables_dir, "raw_score")
    return scores.withColumn("label", F.when(F.col("prediction").isNotNull(), F.col("label")))


def run_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One evaluation row per scoring run, written as a table and returned."""
    scores = stay_scores(spark, tables_dir, "raw_score", "model").persist(StorageLevel.MEMORY_AND_DISK)
    usable = metrics.classified(scores)
    conf = metrics.confusion(scores)
    models = scores.groupBy(RUN).agg(F.first("model").alias("model"))
    report = (
        models.join(metrics.class_metrics(conf), RUN, "left")
        .join(metrics.roc_auc(usable).select(RUN, "auc"), RUN, "left")
        .join(metrics.binary_counts(conf).drop("positive_label"), RUN, "left")
    )
    report = report.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("n", "tp", "fp", "tn", "fn")})
    path = f"{run_dir(spark, 'run_report')}/classification_report"
    report.select(
        RUN, "model", "n", "auc", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1",
        "tp", "fp", "tn", "fn",
    ).write.parquet(path)
    scores.unpersist()
    return read_back(spark, path)


def run_calibration(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Calibration of stored probabilities: per run and probability bin, the
    number of rows, their mean predicted probability and the observed share of
    label 1. Bins are equal-width on [0, 1] (the top bin includes 1.0); rows
    without a label or probability (SVM runs) are left out.
    """
    rows = stay_scores(spark, tables_dir, "probability").where(
        F.col("label").isNotNull() & F.col("probability").isNotNull() & ~F.isnan("probability")
    )
    bin_id = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    return rows.groupBy(RUN, bin_id.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("probability").alias("mean_probability"),
        F.avg((F.col("label") == 1.0).cast("double")).alias("observed_rate"),
    )


def _regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["score_id", RUN, "actual_los", "predicted_los"]
    scores = metrics.distinct_scores(read_table(spark, tables_dir, LOS_SCORES).select(*cols))
    return metrics.regression_metrics(scores)


def rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean squared error of each length-of-stay run."""
    return _regression(spark, tables_dir).select(RUN, "rmse", "n")


def r_squared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient of determination of each length-of-stay run."""
    return _regression(spark, tables_dir).select(RUN, "r2")


def los_residuals_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean residual (actual minus predicted stay) and RMSE of each run and site.

    A score's site is that of its stay's latest version; a stay without a site,
    or without a row, counts under the null site.
    """
    sites = read_table(spark, tables_dir, STAYS).groupBy("stay_id").agg(F.max_by("site_code", "loaded_at").alias("site_code"))
    scored = read_table(spark, tables_dir, LOS_SCORES).where("actual_los is not null and predicted_los is not null")
    residual = F.col("actual_los") - F.col("predicted_los")
    return scored.join(sites, "stay_id", "left").groupBy(RUN, "site_code").agg(
        F.count("*").alias("n"), F.avg(residual).alias("residual_mean"), F.sqrt(F.avg(residual * residual)).alias("rmse")
    )


def run_regression_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per length-of-stay run: n, RMSE and R squared."""
    return _regression(spark, tables_dir).select(RUN, "n", "rmse", "r2")


# Reference SQL (DuckDB dialect) stating what the queries above return, over
# the tables registered as views under their own names.

_DEDUP = "SELECT DISTINCT score_id, run_id, label, prediction, raw_score, model FROM stay_scores"

CONFUSION_MATRIX_SQL = f"""
WITH s AS ({_DEDUP})
SELECT run_id, label AS actual, prediction AS predicted, CAST(count(*) AS BIGINT) AS n
FROM s WHERE label IS NOT NULL AND prediction IS NOT NULL
GROUP BY run_id, label, prediction
"""

CLASS_METRICS_SQL = f"""
WITH s AS ({_DEDUP}),
runs AS (SELECT DISTINCT run_id FROM s),
cm AS (
  SELECT run_id, label AS a, prediction AS p, count(*) AS n
  FROM s WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY 1, 2, 3
),
lab AS (SELECT run_id, a AS k, sum(n) AS nl, sum(CASE WHEN a = p THEN n ELSE 0 END) AS tp FROM cm GROUP BY 1, 2),
pred AS (SELECT run_id, p AS k, sum(n) AS np FROM cm GROUP BY 1, 2),
pc AS (
  SELECT lab.run_id, CAST(lab.nl AS DOUBLE) AS nl, CAST(lab.tp AS DOUBLE) AS tp,
         coalesce(CAST(lab.tp AS DOUBLE) / nullif(pred.np, 0), 0) AS pk,
         coalesce(CAST(lab.tp AS DOUBLE) / nullif(lab.nl, 0), 0) AS rk
  FROM lab LEFT JOIN pred ON lab.run_id = pred.run_id AND lab.k = pred.k
),
w AS (
  SELECT run_id, sum(nl) AS n, sum(tp) / sum(nl) AS accuracy,
         sum(nl * pk) / sum(nl) AS weighted_precision,
         sum(nl * rk) / sum(nl) AS weighted_recall,
         sum(nl * CASE WHEN pk + rk > 0 THEN 2 * pk * rk / (pk + rk) ELSE 0 END) / sum(nl) AS weighted_f1
  FROM pc GROUP BY run_id
)
SELECT runs.run_id, w.accuracy, CAST(coalesce(w.n, 0) AS BIGINT) AS n,
       w.weighted_precision, w.weighted_recall, w.weighted_f1
FROM runs LEFT JOIN w ON runs.run_id = w.run_id
"""

ACCURACY_SQL = f"SELECT run_id, accuracy, n FROM ({CLASS_METRICS_SQL})"
WEIGHTED_PRECISION_SQL = f"SELECT run_id, weighted_precision FROM ({CLASS_METRICS_SQL})"
WEIGHTED_RECALL_SQL = f"SELECT run_id, weighted_recall FROM ({CLASS_METRICS_SQL})"
WEIGHTED_F1_SQL = f"SELECT run_id, weighted_f1 FROM ({CLASS_METRICS_SQL})"

BINARY_COUNTS_SQL = f"""
WITH s AS ({_DEDUP}),
u AS (SELECT * FROM s WHERE label IS NOT NULL AND prediction IS NOT NULL)
SELECT r.run_id, 0.0::DOUBLE AS positive_label,
       CAST(count(u.run_id) FILTER (WHERE u.label = 0 AND u.prediction = 0) AS BIGINT) AS tp,
       CAST(count(u.run_id) FILTER (WHERE u.label = 1 AND u.prediction = 0) AS BIGINT) AS fp,
       CAST(count(u.run_id) FILTER (WHERE u.label = 1 AND u.prediction = 1) AS BIGINT) AS tn,
       CAST(count(u.run_id) FILTER (WHERE u.label = 0 AND u.prediction = 1) AS BIGINT) AS fn
FROM (SELECT DISTINCT run_id FROM s) r LEFT JOIN u ON r.run_id = u.run_id
GROUP BY r.run_id
"""

BINARY_METRICS_SQL = f"""
WITH c AS ({BINARY_COUNTS_SQL}),
d AS (
  SELECT run_id, positive_label, CAST(tp AS DOUBLE) AS tp, CAST(fp AS DOUBLE) AS fp,
         CAST(tn AS DOUBLE) AS tn, CAST(fn AS DOUBLE) AS fn,
         CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS precision,
         CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS recall
  FROM c
)
SELECT run_id, positive_label, (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy, precision, recall,
       2 * precision * recall / nullif(precision + recall, 0) AS f1
FROM d
"""

ROC_AUC_SQL = f"""
WITH s AS ({_DEDUP}),
runs AS (SELECT DISTINCT run_id FROM s),
pts AS (
  SELECT run_id, raw_score,
         sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg
  FROM s
  WHERE label IS NOT NULL AND prediction IS NOT NULL AND raw_score IS NOT NULL AND NOT isnan(raw_score)
  GROUP BY 1, 2
),
cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY raw_score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
  FROM pts
),
a AS (SELECT run_id, sum(pos) AS np, sum(neg) AS nn, sum(pos * (nb + neg / 2.0)) AS num FROM cum GROUP BY run_id)
SELECT runs.run_id,
       CASE WHEN np > 0 AND nn > 0 THEN CAST(num AS DOUBLE) / (CAST(np AS DOUBLE) * nn) END AS auc,
       CAST(coalesce(np, 0) AS BIGINT) AS n_pos, CAST(coalesce(nn, 0) AS BIGINT) AS n_neg
FROM runs LEFT JOIN a ON runs.run_id = a.run_id
"""

RUN_CLASSIFICATION_REPORT_SQL = f"""
WITH m AS ({CLASS_METRICS_SQL}), a AS ({ROC_AUC_SQL}), b AS ({BINARY_COUNTS_SQL}),
md AS (SELECT run_id, min(model) AS model FROM stay_scores GROUP BY run_id)
SELECT m.run_id, md.model, m.n, a.auc, m.accuracy, m.weighted_precision, m.weighted_recall, m.weighted_f1,
       b.tp, b.fp, b.tn, b.fn
FROM m JOIN a ON m.run_id = a.run_id JOIN b ON m.run_id = b.run_id JOIN md ON m.run_id = md.run_id
"""

REGRESSION_METRICS_SQL = """
WITH s AS (SELECT DISTINCT score_id, run_id, actual_los, predicted_los FROM los_scores),
runs AS (SELECT DISTINCT run_id FROM s),
r AS (
  SELECT run_id, count(*) AS n, avg((actual_los - predicted_los) ^ 2) AS mse, var_pop(actual_los) AS v
  FROM s WHERE actual_los IS NOT NULL AND predicted_los IS NOT NULL GROUP BY run_id
)
SELECT runs.run_id, CAST(coalesce(r.n, 0) AS BIGINT) AS n, sqrt(r.mse) AS rmse,
       CASE WHEN r.v > 0 THEN 1 - r.mse / r.v END AS r2
FROM runs LEFT JOIN r ON runs.run_id = r.run_id
"""

RMSE_SQL = f"SELECT run_id, rmse, n FROM ({REGRESSION_METRICS_SQL})"
R_SQUARED_SQL = f"SELECT run_id, r2 FROM ({REGRESSION_METRICS_SQL})"
RUN_REGRESSION_REPORT_SQL = f"SELECT run_id, n, rmse, r2 FROM ({REGRESSION_METRICS_SQL})"

LOS_RESIDUALS_BY_SITE_SQL = """
WITH site AS (
  SELECT stay_id, site_code FROM icu_stays
  QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY loaded_at DESC) = 1
)
SELECT run_id, site_code, count(*) AS n, avg(actual_los - predicted_los) AS residual_mean,
  sqrt(avg((actual_los - predicted_los) ** 2)) AS rmse
FROM los_scores LEFT JOIN site USING (stay_id)
WHERE actual_los IS NOT NULL AND predicted_los IS NOT NULL
GROUP BY run_id, site_code
"""

RUN_CALIBRATION_SQL = """
WITH s AS (SELECT DISTINCT score_id, run_id, label, prediction, probability FROM stay_scores)
SELECT run_id, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin, CAST(count(*) AS BIGINT) AS n,
       avg(probability) AS mean_probability, avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM s
WHERE label IS NOT NULL AND probability IS NOT NULL AND NOT isnan(probability)
GROUP BY 1, 2
"""
