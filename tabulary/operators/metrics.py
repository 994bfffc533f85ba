"""Evaluation aggregates over scored rows.

Inputs are DataFrames with a grouping column (a run id, or a constant model
name for one job), a label, a prediction and a raw score. Counting metrics
all derive from one confusion table (one small aggregate per group); the
exact ROC AUC uses a distributed prefix sum over a range-partitioned table of
distinct scores, so no group is ever sorted inside a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulary.workspace import shared_dir


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def distinct_scores(df: DataFrame, id_col: str = "score_id") -> DataFrame:
    """One row per score id; re-delivered copies of a row count once.

    Rows equal in ``id_col`` are identical copies, so after pruning to the
    needed columns (``id_col`` among them) a plain ``distinct`` keeps exactly
    one row per id. It plans as a hash aggregate keyed by the row with no
    buffer, deduplicating map-side before the one shuffle, and needs no sort
    (``dropDuplicates`` would keep ``first`` values and sort).
    """
    if id_col not in df.columns:
        raise ValueError(f"{id_col!r} must be among the deduplicated columns")
    return df.distinct()


def classified(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows with both a label and a prediction."""
    return df.where(_c(label).isNotNull() & _c(prediction).isNotNull())


def confusion(df: DataFrame, group: str = "run_id", label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(group, actual, predicted, n) for every cell.

    Rows without a label or prediction count 0, so that every group has a cell.
    """
    usable = _c(label).isNotNull() & _c(prediction).isNotNull()
    return df.groupBy(_c(group), _c(label).alias("actual"), _c(prediction).alias("predicted")).agg(F.count_if(usable).alias("n"))


def class_metrics(conf: DataFrame, group: str = "run_id") -> DataFrame:
    """Weighted metrics from a confusion table.

    For class k: P_k = n[k,k] / sum_a n[a,k], R_k = n[k,k] / sum_p n[k,p],
    F_k their harmonic mean (undefined ratios are 0); w_k is class k's share
    of labels. Returns (group, n, accuracy, weighted_precision,
    weighted_recall, weighted_f1).
    """
    by_label = conf.groupBy(group, F.col("actual").alias("k")).agg(
        F.sum("n").alias("n_label"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n"))).alias("tp")
    )
    by_pred = conf.groupBy(group, F.col("predicted").alias("k")).agg(F.sum("n").alias("n_pred"))
    per_class = by_label.join(by_pred, [group, "k"], "left")
    tp = F.coalesce(F.col("tp"), F.lit(0)).cast("double")
    p = F.coalesce(F.try_divide(tp, F.col("n_pred").cast("double")), F.lit(0.0))
    r = F.coalesce(F.try_divide(tp, F.col("n_label").cast("double")), F.lit(0.0))
    f = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    totals = per_class.groupBy(group).agg(
        F.sum("n_label").alias("n"),
        F.sum(tp).alias("n_correct"),
        F.sum(F.col("n_label") * p).alias("sp"),
        F.sum(F.col("n_label") * r).alias("sr"),
        F.sum(F.col("n_label") * f).alias("sf"),
    )
    n = F.col("n").cast("double")
    return totals.select(
        group,
        F.col("n").cast("long").alias("n"),
        F.try_divide(F.col("n_correct"), n).alias("accuracy"),
        F.try_divide(F.col("sp"), n).alias("weighted_precision"),
        F.try_divide(F.col("sr"), n).alias("weighted_recall"),
        F.try_divide(F.col("sf"), n).alias("weighted_f1"),
    )


def binary_counts(conf: DataFrame, group: str = "run_id", positive: float = 0.0, negative: float = 1.0) -> DataFrame:
    """tp, fp, tn, fn with ``positive`` as the positive class.

    With the default (class 0 positive): tp = n[0,0], fp = n[1,0],
    tn = n[1,1], fn = n[0,1]. Absent cells count 0; other classes count in
    none of the four.
    """

    def cell(a: float, p: float) -> Column:
        hit = (F.col("actual") == F.lit(a)) & (F.col("predicted") == F.lit(p))
        return F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).cast("long")

    return conf.groupBy(group).agg(
        F.lit(float(positive)).alias("positive_label"),
        cell(positive, positive).alias("tp"),
        cell(negative, positive).alias("fp"),
        cell(negative, negative).alias("tn"),
        cell(positive, negative).alias("fn"),
    )


def binary_ratios(counts: DataFrame, group: str = "run_id") -> DataFrame:
    """accuracy, precision, recall and f1 from tp/fp/tn/fn; undefined is null."""
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    return counts.select(
        group,
        "positive_label",
        F.try_divide(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.try_divide(2 * precision * recall, precision + recall).alias("f1"),
    )


def score_points(df: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """(group, score, pos, neg): label-1 and label-0 rows per distinct score.

    Rows with another label, or a null or NaN score, count 0 at the score null,
    so that every group has a point.
    """
    s = _c(score)
    usable = _c(label).isin(0.0, 1.0) & s.isNotNull() & ~F.isnan(s)
    return df.groupBy(_c(group).alias(group), F.when(usable, s).alias("score")).agg(
        F.count_if(usable & (_c(label) == 1.0)).alias("pos"), F.count_if(usable & (_c(label) == 0.0)).alias("neg")
    )


def running_totals(points: DataFrame, group: str, order: str, sums: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``<c>_before``: the sum of ``c`` over earlier rows of the group.

    A distributed prefix sum: rows are range-partitioned by (group, order),
    each range's totals are summed into small per-range offsets, and each row
    adds its in-range running sum to its range's offset. Work per task is
    bounded by the range size, not the group size, so one huge group (one
    scoring run) is spread over all tasks. The range assignment is written
    to the checkpoint folder once, so offsets and rows always agree even if
    an executor is lost and a stage is recomputed.
    """
    shared_dir(points.sparkSession)
    keys = [F.col(group), F.col(order)]
    # Without an explicit count, adaptive execution may merge small adjacent
    # ranges; merged ranges stay contiguous and ordered, which is all the
    # offsets need.
    ranged = points.repartitionByRange(partitions, *keys) if partitions else points.repartitionByRange(*keys)
    tagged = ranged.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    range_totals = tagged.groupBy(group, "_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before_range = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = range_totals.select(
        group, "_range", *[F.coalesce(F.sum(f"_t_{c}").over(before_range), F.lit(0)).alias(f"_o_{c}") for c in sums]
    )
    within = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.select(
        "*", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"_w_{c}") for c in sums]
    )
    return local.join(offsets, [group, "_range"]).select(
        *points.columns, *[(F.col(f"_o_{c}") + F.col(f"_w_{c}")).alias(f"{c}_before") for c in sums]
    )


def _auc_from_ordered(points: DataFrame, group: str) -> DataFrame:
    """AUC from points carrying pos, neg and neg_before (ties count half)."""
    agg = points.groupBy(group).agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("_num"),
    )
    return agg.select(
        group,
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))).alias("auc"),
        F.col("n_pos").cast("long").alias("n_pos"),
        F.col("n_neg").cast("long").alias("n_neg"),
    )


def roc_auc(df: DataFrame, group: str = "run_id", score: str = "raw_score", label: str = "label") -> DataFrame:
    """Exact area under the ROC curve per group, class 1 positive.

    The probability that a random label-1 row scores above a random label-0
    row, ties counting one half. Null when either class is absent. Returns
    (group, auc, n_pos, n_neg).
    """
    points = score_points(df, group, score, label)
    ordered = running_totals(points, group, "score", ["neg"])
    return _auc_from_ordered(ordered, group)


def auc_intervals(
    df: DataFrame, group: str = "run_id", score: str = "raw_score", label: str = "label", width: float = 1.96
) -> DataFrame:
    """AUC per group with its standard error (DeLong) and an interval of ``width`` errors to either side.

    A label-1 row is placed by the share of label-0 rows below it, a label-0
    row by the share of label-1 rows above it, ties counting one half. The
    error follows from the sample variances of both. It is null if a class has
    fewer than two rows. Groups without a usable row are left out. Returns
    (group, n_pos, n_neg, auc, std_error, lower, upper).
    """
    ordered = running_totals(score_points(df, group, score, label), group, "score", ["pos", "neg"])
    placed = ordered.join(_auc_from_ordered(ordered, group).where("n_pos + n_neg > 0"), group)
    below = F.try_divide(F.col("neg_before") + F.col("neg") / 2.0, F.col("n_neg").cast("double"))
    above = F.try_divide(F.col("n_pos") - F.col("pos_before") - F.col("pos") / 2.0, F.col("n_pos").cast("double"))

    def mean_error(rows: str, place: Column, n: str) -> Column:
        squares = F.sum(F.col(rows) * (place - F.col("auc")) ** 2)
        return F.try_divide(squares, (F.col(n) * (F.col(n) - 1)).cast("double"))

    error, auc = F.col("std_error"), F.col("auc")
    return placed.groupBy(group, "n_pos", "n_neg", "auc").agg(
        F.sqrt(mean_error("pos", below, "n_pos") + mean_error("neg", above, "n_neg")).alias("std_error")
    ).select(
        "*", F.when(error.isNotNull(), F.greatest(auc - width * error, F.lit(0.0))).alias("lower"),
        F.when(error.isNotNull(), F.least(auc + width * error, F.lit(1.0))).alias("upper"),
    )


def roc_auc_binned(
    df: DataFrame, group: str = "run_id", score: str = "raw_score", label: str = "label", bins: int = 1000
) -> DataFrame:
    """Approximate AUC with at most ``bins`` score thresholds per group.

    Distinct scores are grouped into ordered bins of about equal row count
    and each bin counts as one tied score. A group with ``bins`` or fewer
    distinct scores keeps one bin per score, so its result is exact.
    """
    rows = F.col("pos") + F.col("neg")
    points = score_points(df, group, score, label).withColumns({"rows": rows, "one": (rows > 0).cast("int")})
    ordered = running_totals(points, group, "score", ["rows", "one"])
    sizes = ordered.groupBy(group).agg(F.sum("rows").alias("_n"), F.sum("one").alias("_d"))
    bin_id = F.when(F.col("_d") <= bins, F.col("one_before")).otherwise(
        F.floor(F.col("rows_before") * F.lit(bins) / F.col("_n"))
    )
    binned = (
        ordered.join(sizes, group)
        .groupBy(group, bin_id.alias("bin"))
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    )
    # At most `bins` rows per group remain, so an ordinary window is bounded.
    w = Window.partitionBy(group).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    return _auc_from_ordered(binned.withColumn("neg_before", F.coalesce(F.sum("neg").over(w), F.lit(0))), group)


def regression_metrics(df: DataFrame, group: str = "run_id", actual: str = "actual_los", predicted: str = "predicted_los") -> DataFrame:
    """(group, n, rmse, r2) over rows with both values.

    r2 = 1 - sum(e^2) / sum((y - mean y)^2), null for a constant actual or
    no rows. The variance uses Spark's numerically stable central moments.
    """
    e = _c(actual) - _c(predicted)
    agg = df.groupBy(_c(group).alias(group)).agg(
        F.count(e).alias("n"),
        F.avg(e * e).alias("_mse"),
        F.var_pop(F.when(e.isNotNull(), _c(actual))).alias("_var"),
    )
    return agg.select(
        group,
        F.col("n").cast("long").alias("n"),
        F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_var") > 0, 1 - F.col("_mse") / F.col("_var")).alias("r2"),
    )
