"""Entry points that compare stored scoring runs with each other and with corrected data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.functions.parsing import parse_numeric
from tabulary.operators import metrics, run_analysis
from tabulary.operators.versions import latest_versions
from tabulary.plans.common import RUN_SPLITS, STAY_SCORES, STAYS, read_back, stays_with_roles
from tabulary.plans.scores import RUN, stay_scores
from tabulary.plans.stays import CAST_NUMERIC_SQL, STAY_CATEGORY_COLUMNS
from tabulary.sources.tables import read_table
from tabulary.workspace import run_dir


def run_best_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability threshold at which each run detects label 1 best, against its stored predictions."""
    return run_analysis.best_threshold(stay_scores(spark, tables_dir, "probability"))


def run_subgroup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each run for every value of the stays' categorical columns.

    A score takes the categories of its stay's latest version, or nulls if the
    stay is absent. Scores with their categories are written once, since
    counts and ranking both read them.
    """
    raw, roles = stays_with_roles(spark, tables_dir)
    latest = latest_versions(raw.select(roles.key, "loaded_at", *roles.categorical), roles.key, "loaded_at").drop("loaded_at")
    scores = stay_scores(spark, tables_dir, roles.key, "raw_score").where("label is not null")
    path = f"{run_dir(spark, 'run_subgroups')}/scores_with_categories"
    scores.join(latest, roles.key, "left").drop("score_id", roles.key).write.parquet(path)
    return run_analysis.subgroup_quality(read_back(spark, path), roles.categorical)


def reconcile_run_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate each run again with the labels of the stays' latest versions.

    Writes the scores with their stored and current labels, and the report.
    """
    raw, roles = stays_with_roles(spark, tables_dir)
    latest = latest_versions(raw.select(roles.key, "loaded_at", roles.label), roles.key, "loaded_at")
    current = latest.select(roles.key, parse_numeric(F.col(roles.label), data_type=raw.schema[roles.label].dataType).alias("current_label"))
    out = run_dir(spark, "reconciled_labels")
    stay_scores(spark, tables_dir, roles.key, "raw_score").join(current, roles.key, "left").write.parquet(f"{out}/scores")
    run_analysis.label_changes(read_back(spark, f"{out}/scores")).write.parquet(f"{out}/report")
    return read_back(spark, f"{out}/report")


def paired_run_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Right and wrong predictions of every two runs on the stays that both have scored.

    A run's latest score of a stay counts.
    """
    scores = read_table(spark, tables_dir, STAY_SCORES).where("label is not null")
    right = F.max_by(F.col("prediction") == F.col("label"), F.struct("scored_at", "score_id"))
    return run_analysis.paired_outcomes(scores.groupBy(RUN, "stay_id").agg(right.alias("right")), "stay_id")


def run_auc_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of each run with its 95% confidence interval, to tell real differences from chance."""
    return metrics.auc_intervals(stay_scores(spark, tables_dir, "raw_score"))


def run_holdout_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each run on the stays that it was trained on and on the others, to expose overfitting."""
    sides = read_table(spark, tables_dir, RUN_SPLITS).select(RUN, "stay_id", "side").distinct()
    return run_analysis.side_quality(stay_scores(spark, tables_dir, "stay_id", "model", "raw_score").join(sides, [RUN, "stay_id"], "left"))


# Reference SQL (DuckDB dialect) stating what the queries above return, over
# the tables registered as views under their own names.

RUN_BEST_THRESHOLD_SQL = """
WITH s AS (
  SELECT DISTINCT score_id, run_id, label, prediction, probability FROM stay_scores
  WHERE label IS NOT NULL AND probability IS NOT NULL AND NOT isnan(probability)
),
per_run AS (
  SELECT run_id, count(*) AS n, count(*) FILTER (label = 1) AS pos,
    count(*) FILTER (label = 1 AND prediction = 1) AS hits, count(*) FILTER (prediction = 1) AS flagged
  FROM s GROUP BY run_id
),
rated AS (
  SELECT DISTINCT run_id, probability AS threshold,
    count(*) FILTER (label = 1) OVER at_least AS tp, count(*) OVER at_least AS chosen
  FROM s WINDOW at_least AS (PARTITION BY run_id ORDER BY probability DESC)
)
SELECT run_id, threshold, 2 * tp / (chosen + pos) AS f1, tp / chosen AS precision, tp / pos AS recall,
  2 * hits / (flagged + pos) AS f1_stored, n
FROM rated JOIN per_run USING (run_id)
WHERE pos > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold DESC) = 1
"""

RUN_SUBGROUP_REPORT_SQL = f"""
WITH latest AS (
  SELECT stay_id, {STAY_CATEGORY_COLUMNS} FROM icu_stays
  QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY loaded_at DESC) = 1
),
s AS (
  SELECT DISTINCT score_id, run_id, stay_id, label, prediction, nullif(raw_score, 'nan') AS raw_score
  FROM stay_scores WHERE label IS NOT NULL
),
cells AS (
  FROM (SELECT run_id, label, prediction, raw_score, {STAY_CATEGORY_COLUMNS} FROM s LEFT JOIN latest USING (stay_id))
  UNPIVOT INCLUDE NULLS (value FOR column_name IN ({STAY_CATEGORY_COLUMNS}))
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY run_id, column_name, value ORDER BY raw_score)
    + (count(*) OVER (PARTITION BY run_id, column_name, value, raw_score) - 1) / 2 AS place
  FROM cells
)
SELECT run_id, column_name, value, count(*) AS n, count(*) FILTER (label = 1) AS n_pos,
  avg(CAST(prediction = label AS INTEGER)) AS accuracy,
  avg(CAST(prediction = 1 AS INTEGER)) FILTER (label = 1) AS recall_pos,
  (sum(place) FILTER (label = 1 AND raw_score IS NOT NULL)
    - count(raw_score) FILTER (label = 1) * (count(raw_score) FILTER (label = 1) + 1) / 2)
    / nullif(count(raw_score) FILTER (label = 1) * count(raw_score) FILTER (label = 0), 0) AS auc
FROM ranked
GROUP BY ALL
"""

RECONCILE_RUN_LABELS_SQL = f"""
WITH latest AS (
  SELECT stay_id, hospital_expire_flag FROM ({CAST_NUMERIC_SQL.replace("SELECT", "SELECT loaded_at,", 1)})
  QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY loaded_at DESC) = 1
),
s AS (
  SELECT DISTINCT score_id, run_id, label AS old, hospital_expire_flag AS new, prediction, nullif(raw_score, 'nan') AS raw_score
  FROM stay_scores LEFT JOIN latest USING (stay_id)
),
wins AS (
  SELECT a.run_id, which,
    avg(CASE WHEN a.raw_score > b.raw_score THEN 1.0 WHEN a.raw_score = b.raw_score THEN 0.5
             WHEN a.raw_score < b.raw_score THEN 0.0 END) AS auc
  FROM (SELECT run_id, raw_score, unnest(['old', 'new']) AS which, unnest([old, new]) AS label FROM s) a
  JOIN (SELECT run_id, raw_score, unnest(['old', 'new']) AS which, unnest([old, new]) AS label FROM s) b USING (run_id, which)
  WHERE a.label = 1 AND b.label = 0
  GROUP BY ALL
)
SELECT run_id, count(*) AS n, count(*) FILTER (old <> new) AS n_changed,
  count(*) FILTER (old IS NULL AND new IS NOT NULL) AS n_filled,
  count(*) FILTER (old IS NOT NULL AND new IS NULL) AS n_lost,
  avg(CAST(prediction = old AS INTEGER)) AS accuracy_stored,
  (SELECT auc FROM wins WHERE wins.run_id = s.run_id AND which = 'old') AS auc_stored,
  avg(CAST(prediction = new AS INTEGER)) AS accuracy_current,
  (SELECT auc FROM wins WHERE wins.run_id = s.run_id AND which = 'new') AS auc_current
FROM s GROUP BY run_id
"""

PAIRED_RUN_COMPARISON_SQL = """
WITH s AS (
  SELECT run_id, stay_id, prediction = label AS good FROM stay_scores WHERE label IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, stay_id ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_common,
  count(*) FILTER (a.good AND b.good) AS n_both_right, count(*) FILTER (a.good AND NOT b.good) AS n_only_a,
  count(*) FILTER (b.good AND NOT a.good) AS n_only_b, count(*) FILTER (NOT a.good AND NOT b.good) AS n_both_wrong,
  (n_only_a - n_only_b) ** 2 / nullif(n_only_a + n_only_b, 0) AS mcnemar
FROM s a JOIN s b ON a.stay_id = b.stay_id AND a.run_id < b.run_id
GROUP BY ALL
"""

RUN_AUC_INTERVALS_SQL = """
WITH s AS (
  SELECT DISTINCT score_id, run_id, label, raw_score FROM stay_scores
  WHERE label IN (0, 1) AND raw_score IS NOT NULL AND NOT isnan(raw_score)
),
duels AS (
  SELECT run_id, a.score_id AS winner, b.score_id AS loser, CAST(a.raw_score > b.raw_score AS DOUBLE) + (a.raw_score = b.raw_score)::INT / 2 AS won
  FROM s a JOIN s b USING (run_id) WHERE a.label = 1 AND b.label = 0
),
v AS (SELECT run_id, avg(v) AS auc, var_samp(v) AS spread FROM (SELECT run_id, avg(won) AS v FROM duels GROUP BY run_id, winner) GROUP BY run_id),
w AS (SELECT run_id, var_samp(w) AS spread FROM (SELECT run_id, avg(won) AS w FROM duels GROUP BY run_id, loser) GROUP BY run_id),
n AS (SELECT run_id, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg FROM s GROUP BY run_id)
SELECT run_id, n_pos, n_neg, auc, sqrt(v.spread / n_pos + w.spread / n_neg) AS std_error,
  CASE WHEN std_error IS NOT NULL THEN greatest(auc - 1.96 * std_error, 0) END AS lower,
  CASE WHEN std_error IS NOT NULL THEN least(auc + 1.96 * std_error, 1) END AS upper
FROM n LEFT JOIN v USING (run_id) LEFT JOIN w USING (run_id)
"""

RUN_HOLDOUT_COMPARISON_SQL = """
WITH s AS (
  SELECT DISTINCT score_id, run_id, model, label, prediction, nullif(raw_score, 'nan') AS raw_score, side
  FROM stay_scores LEFT JOIN (SELECT DISTINCT run_id, stay_id, side FROM run_splits) USING (run_id, stay_id)
  WHERE label IS NOT NULL
),
wins AS (
  SELECT run_id, side, avg(CASE WHEN a.raw_score > b.raw_score THEN 1.0 WHEN a.raw_score = b.raw_score THEN 0.5
                                WHEN a.raw_score < b.raw_score THEN 0.0 END) AS auc
  FROM s a JOIN s b USING (run_id, side) WHERE a.label = 1 AND b.label = 0 GROUP BY run_id, side
)
SELECT run_id, any_value(model) AS model, count(*) FILTER (side = 'train') AS n_train, count(*) FILTER (side = 'test') AS n_test,
  count(*) FILTER (coalesce(side, '') NOT IN ('train', 'test')) AS n_unlogged,
  avg(CAST(prediction = label AS INTEGER)) FILTER (side = 'train') AS accuracy_train,
  avg(CAST(prediction = label AS INTEGER)) FILTER (side = 'test') AS accuracy_test,
  (SELECT auc FROM wins WHERE wins.run_id = s.run_id AND side = 'train') AS auc_train,
  (SELECT auc FROM wins WHERE wins.run_id = s.run_id AND side = 'test') AS auc_test
FROM s GROUP BY run_id
"""
