"""Differences between the distributions of two tables with the same columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulary.functions.parsing import DEFAULT_SENTINEL, parse_double
from tabulary.operators.quality import value_class
from tabulary.operators.roles import Roles

MAX_DISTANCE = 0.1
MAX_MEAN_SHIFT = 0.25


def _class_counts(df: DataFrame, roles: Roles, sentinel: str) -> DataFrame:
    """(column_name, class, n, n_finite, mean, variance) of every feature column, in one scan."""
    text = {c: F.col(f"`{c}`").cast("string") for c in roles.features}
    parsed = df.select(
        *[text[c].alias(f"t{i}") for i, c in enumerate(roles.features)],
        *[F.when(text[c] != sentinel, parse_double(text[c])).alias(f"v{i}") for i, c in enumerate(roles.features) if c in roles.numeric],
    )
    cells = []
    for i, c in enumerate(roles.features):
        if c in roles.numeric:
            value = F.col(f"v{i}")
            finite = F.when(F.abs(value) < float("inf"), value)
            cells.append(F.struct(value_class(F.col(f"t{i}"), value, sentinel).alias("class"), finite.alias("value")).alias(c))
        else:
            cells.append(F.struct(F.col(f"t{i}").alias("class"), F.lit(None).cast("double").alias("value")).alias(c))
    return parsed.select(cells).unpivot([], [f"`{c}`" for c in roles.features], "column_name", "cell").groupBy(
        "column_name", F.col("cell.class").alias("class")
    ).agg(
        F.count("*").alias("n"), F.count("cell.value").alias("n_finite"),
        F.avg("cell.value").alias("mean"), F.var_pop("cell.value").alias("variance"),
    )


def class_shares(known: DataFrame, new: DataFrame, roles: Roles, sentinel: str = DEFAULT_SENTINEL) -> DataFrame:
    """Share of both tables' rows in each class of each feature column, with the moments of its finite values.

    A category's classes are its exact values and null; a numeric column's are
    those of :func:`tabulary.operators.quality.value_class`.
    """
    counts = _class_counts(known, roles, sentinel).withColumn("is_new", F.lit(False)).union(
        _class_counts(new, roles, sentinel).withColumn("is_new", F.lit(True))
    )
    sides = {"known": ~F.col("is_new"), "new": F.col("is_new")}
    sums = [
        F.coalesce(F.sum(F.when(side, F.col(c))), F.lit(0)).alias(f"{name}_{c}")
        for name, side in sides.items() for c in ("n", "n_finite", "mean", "variance")
    ]
    column = Window.partitionBy("column_name")
    return counts.groupBy("column_name", "class").agg(*sums).withColumns({
        f"{name}_share": F.try_divide(F.col(f"{name}_n"), F.sum(f"{name}_n").over(column)) for name in sides
    })


def drift_report(shares: DataFrame, roles: Roles) -> DataFrame:
    """One row per feature column: distance of the shares, both means, and whether the column has moved.

    The distance is half the sum of the differences in share: 0 for tables
    alike, 1 for tables without a common class, null if one is empty. A column
    has moved if that exceeds 0.1, or if the means differ by more than a
    quarter of the known values' standard deviation.
    """
    def pooled(name: str, value: Column) -> Column:
        return F.try_divide(F.sum(F.col(f"{name}_n_finite") * value), F.sum(f"{name}_n_finite"))

    columns = roles.numeric + roles.categorical
    listed = shares.sparkSession.createDataFrame(
        [(c, "numeric" if c in roles.numeric else "categorical") for c in columns], "column_name string, role string"
    )
    known = F.col("known_mean")
    moments = shares.groupBy("column_name").agg(
        (F.sum(F.abs(F.col("known_share") - F.col("new_share"))) / 2).alias("share_distance"),
        pooled("known", known).alias("mean"), pooled("new", F.col("new_mean")).alias("other_mean"),
        pooled("known", F.col("known_variance") + known * known).alias("square"),
    )
    deviation = F.sqrt(F.greatest(F.col("square") - F.col("mean") * F.col("mean"), F.lit(0.0)))
    moved = (F.col("share_distance") > MAX_DISTANCE) | (F.abs(F.col("mean") - F.col("other_mean")) > MAX_MEAN_SHIFT * deviation)
    return listed.join(moments, "column_name", "left").select(
        "column_name", "role", "share_distance", F.col("mean").alias("known_mean"), F.col("other_mean").alias("new_mean"),
        F.coalesce(moved, F.lit(False)).alias("moved"),
    )
