"""Comparisons between and within scoring runs, from their stored predictions.

Inputs hold one row per score: a run id, ``label``, ``prediction`` and, where
ranking matters, a score. Class 1 is positive. Runs are few and large, so all
per-run work is spread over ranges of scores (see
:func:`tabulary.operators.metrics.running_totals`) or aggregated before it is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulary.operators import metrics
from tabulary.operators.split import TEST, TRAIN

SIDES = (TRAIN, TEST)


def _f1(hits: Column, flagged: Column, positives: Column) -> Column:
    """F1 from true positives, all rows predicted 1 and all rows labelled 1."""
    return F.try_divide(2.0 * hits, flagged + positives)


def best_threshold(df: DataFrame, group: str = "run_id", score: str = "probability") -> DataFrame:
    """The score from which on predicting class 1 gives each group's greatest F1.

    Every distinct score is a candidate; of equally good ones the greatest is
    taken. Rows with a null label, or a null or NaN score, are left out, and so
    are groups without a label 1. Returns (group, threshold, f1, precision,
    recall, f1_stored, n), where f1_stored is that of the stored predictions.
    """
    label, value = F.col("label"), F.col(f"`{score}`")
    flagged = F.col("prediction") == 1.0
    points = df.where(label.isNotNull() & value.isNotNull() & ~F.isnan(value)).groupBy(group, value.alias("score")).agg(
        F.count_if(label == 1.0).alias("pos"), F.count("*").alias("n"),
        F.count_if(flagged & (label == 1.0)).alias("stored_hits"), F.count_if(flagged).alias("stored_flagged"),
    )
    ordered = metrics.running_totals(points, group, "score", ["pos", "n"])
    totals = ordered.groupBy(group).agg(*[F.sum(c).alias(f"all_{c}") for c in ("pos", "n", "stored_hits", "stored_flagged")])
    hits, chosen = F.col("all_pos") - F.col("pos_before"), F.col("all_n") - F.col("n_before")
    rated = ordered.join(totals.where("all_pos > 0"), group).select(
        group, F.struct(
            _f1(hits, chosen, F.col("all_pos")).alias("f1"), F.col("score").alias("threshold"),
            F.try_divide(hits, chosen).alias("precision"), F.try_divide(hits, F.col("all_pos")).alias("recall"),
            _f1(F.col("all_stored_hits"), F.col("all_stored_flagged"), F.col("all_pos")).alias("f1_stored"),
            F.col("all_n").alias("n"),
        ).alias("best"),
    )
    return rated.groupBy(group).agg(F.max("best").alias("best")).select(
        group, *[f"best.{c}" for c in ("threshold", "f1", "precision", "recall", "f1_stored", "n")]
    )


def subgroup_quality(df: DataFrame, columns: list[str], group: str = "run_id") -> DataFrame:
    """Quality per group and value of each of ``columns``; null is a value like any other.

    Returns (group, column_name, value, n, n_pos, accuracy, recall_pos, auc)
    over the rows with a label. recall_pos is the share of label-1 rows
    predicted 1; it is null without any, as is auc without both classes.
    """
    label = F.col("label")
    cells = df.where(label.isNotNull()).unpivot([group, "label", "prediction", "raw_score"], columns, "column_name", "value").select(
        F.struct(group, "column_name", "value").alias("cell"), "label", "prediction", "raw_score"
    )
    counts = cells.groupBy("cell").agg(
        F.count("*").alias("n"),
        F.count_if(label == 1.0).alias("n_pos"),
        F.avg((F.col("prediction") == label).cast("double")).alias("accuracy"),
        F.avg(F.when(label == 1.0, (F.col("prediction") == 1.0).cast("double"))).alias("recall_pos"),
    )
    # Structs are equal where all fields are, nulls included.
    return counts.join(metrics.roc_auc(cells, "cell").select("cell", "auc"), "cell", "left").select(
        "cell.*", "n", "n_pos", "accuracy", "recall_pos", "auc"
    )


def label_changes(df: DataFrame, group: str = "run_id") -> DataFrame:
    """Effect of replacing ``label`` by ``current_label`` on each group's counts and metrics.

    n_changed counts rows with two different labels, n_filled those that only
    now have one, n_lost those that no longer do. Accuracy and AUC are given
    for both labels, each over the rows that have it.
    """
    old, new = F.col("label"), F.col("current_label")
    counts = df.groupBy(group).agg(
        F.count("*").alias("n"),
        F.count_if(old != new).alias("n_changed"),
        F.count_if(old.isNull() & new.isNotNull()).alias("n_filled"),
        F.count_if(old.isNotNull() & new.isNull()).alias("n_lost"),
        F.avg((F.col("prediction") == old).cast("double")).alias("accuracy_stored"),
        F.avg((F.col("prediction") == new).cast("double")).alias("accuracy_current"),
    )
    # Both labels of a score share its rank, so one ordering of the scores serves both.
    both = df.select(group, "raw_score", F.explode(F.array(
        F.struct(F.lit("auc_stored").alias("name"), old.alias("label")), F.struct(F.lit("auc_current").alias("name"), new.alias("label"))
    )).alias("as")).select(F.struct(group, "as.name").alias("cell"), "raw_score", "as.label")
    auc = metrics.roc_auc(both, "cell").groupBy(f"cell.{group}").pivot("cell.name", ["auc_stored", "auc_current"]).agg(F.first("auc"))
    return counts.join(auc, group, "left").select(
        group, "n", "n_changed", "n_filled", "n_lost", "accuracy_stored", "auc_stored", "accuracy_current", "auc_current"
    )


def side_quality(df: DataFrame, group: str = "run_id") -> DataFrame:
    """Quality of each group on its training and its held-out rows.

    ``side`` is ``train`` or ``test``; rows with any other or none are only
    counted, as n_unlogged. Rows without a label are left out. Accuracy is null
    without rows on a side, AUC without both classes there. Returns (group,
    model, n_train, n_test, n_unlogged, accuracy_train, accuracy_test,
    auc_train, auc_test).
    """
    df = df.where("label is not null")
    right = (F.col("prediction") == F.col("label")).cast("double")
    known = F.coalesce(F.col("side").isin(*SIDES), F.lit(False))
    counts = df.groupBy(group).agg(
        F.max("model").alias("model"),
        *[F.count_if(F.col("side") == s).alias(f"n_{s}") for s in SIDES], F.count_if(~known).alias("n_unlogged"),
        *[F.avg(F.when(F.col("side") == s, right)).alias(f"accuracy_{s}") for s in SIDES],
    )
    cells = df.where(known).select(F.struct(group, "side").alias("cell"), "raw_score", "label")
    auc = metrics.roc_auc(cells, "cell").groupBy(f"cell.{group}").pivot("cell.side", list(SIDES)).agg(F.first("auc"))
    return counts.join(auc.withColumnsRenamed({s: f"auc_{s}" for s in SIDES}), group, "left")


def paired_outcomes(df: DataFrame, unit: str, group: str = "run_id") -> DataFrame:
    """Right and wrong answers of every two groups on the units that both have answered.

    ``df`` holds (group, unit, right), one row per group and unit. Units with
    the same answers by the same groups are counted first, so that pairs are
    formed from the few patterns of answers and not for every unit. mcnemar is
    (n_only_a - n_only_b)^2 / (n_only_a + n_only_b), null for a divisor of 0.
    """
    answers = F.array_sort(F.collect_list(F.struct(F.col(group).alias("run"), F.col("right"))))
    patterns = df.groupBy(unit).agg(answers.alias("answers")).groupBy("answers").agg(F.count("*").alias("n"))
    pairs = patterns.select("n", "answers", F.explode("answers").alias("a")).select(
        "n", "a", F.explode(F.filter("answers", lambda other: other["run"] > F.col("a.run"))).alias("b")
    )

    def total(a: bool, b: bool) -> Column:
        return F.coalesce(F.sum(F.when((F.col("a.right") == a) & (F.col("b.right") == b), F.col("n"))), F.lit(0))

    only_a, only_b = F.col("n_only_a"), F.col("n_only_b")
    return pairs.groupBy(F.col("a.run").alias("run_a"), F.col("b.run").alias("run_b")).agg(
        F.sum("n").alias("n_common"), total(True, True).alias("n_both_right"), total(True, False).alias("n_only_a"),
        total(False, True).alias("n_only_b"), total(False, False).alias("n_both_wrong"),
    ).withColumn("mcnemar", F.try_divide(((only_a - only_b) * (only_a - only_b)).cast("double"), (only_a + only_b).cast("double")))
