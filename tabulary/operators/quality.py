"""Data-quality checks on raw exports: value classes of numeric text, label
balance, key duplicates and column cardinalities.

Each check is one scan with partially aggregated counts; results are one row
per column (or per duplicated key), never per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulary.functions.parsing import DEFAULT_SENTINEL, parse_double
from tabulary.operators.encoding import value_counts


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def value_class(text: Column, value: Column, sentinel: str) -> Column:
    """null, sentinel, malformed, nan, negative or positive, from a cell's text and parsed value."""
    return (
        F.when(text.isNull(), "null").when(text == F.lit(sentinel), "sentinel").when(value.isNull(), "malformed")
        .when(F.isnan(value), "nan").when(value < 0, "negative").otherwise("positive")
    )


def numeric_quality(
    df: DataFrame, columns: list[str], positions: list[int], sentinel: str = DEFAULT_SENTINEL
) -> DataFrame:
    """Per column: n_rows, n_null, n_sentinel, n_malformed, n_nan, n_negative, n_valid.

    n_null + n_sentinel + n_malformed + n_nan + n_valid = n_rows; n_negative
    counts the valid values below zero. Each cell gets one class, and the
    classes are counted by column, so few rows leave a task. Columns of a table
    without rows have zeros.
    """
    parsed, classes = [], []
    for i, c in enumerate(columns):
        text, value = F.col(f"t{i}"), F.col(f"v{i}")
        raw = _c(c).cast("string")
        parsed += [raw.alias(f"t{i}"), F.when(raw != F.lit(sentinel), parse_double(raw)).alias(f"v{i}")]
        classes.append(value_class(text, value, sentinel).alias(f"c{i}"))
    # Parse once per cell in a projection; the classes then only compare.
    cells = df.select(*parsed).select(*classes)
    counts = cells.unpivot([], cells.columns, "cell", "class").groupBy("cell", "class").agg(F.count(F.lit(1)).alias("n"))

    def total(*names: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("class").isin(*names), F.col("n"))), F.lit(0)).cast("long")

    listed = df.sparkSession.createDataFrame(
        [(f"c{i}", p, c) for i, (c, p) in enumerate(zip(columns, positions))], "cell string, position int, column_name string"
    )
    return listed.join(counts, "cell", "left").groupBy("position", "column_name").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        *[total(c).alias(f"n_{c}") for c in ("null", "sentinel", "malformed", "nan", "negative")],
        total("negative", "positive").alias("n_valid"),
    )


def label_balance(projected: DataFrame, raw_label: str, parsed_label: str, complete: Column) -> DataFrame:
    """Per raw label text (null included): parsed value, n_raw and n_prepared.

    ``complete`` marks rows that preparation keeps.
    """
    return projected.groupBy(_c(raw_label).cast("string").alias("raw_value")).agg(
        F.first(_c(parsed_label), ignorenulls=True).alias("parsed"),
        F.count(F.lit(1)).cast("long").alias("n_raw"),
        F.count_if(complete).cast("long").alias("n_prepared"),
    )


def key_duplicates(df: DataFrame, key: str, version: str) -> DataFrame:
    """Keys on two or more rows: n_rows, n_versions, all_identical.

    Rows equal in key and version must be copies of each other, as in exports
    that stamp each load; a key's rows are then identical when it has one
    version, and only these two columns are read.
    """
    return (
        df.groupBy(_c(key).alias(key))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(_c(version)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
        .withColumn("all_identical", F.col("n_versions") == 1)
    )


def approx_cardinality(df: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Estimated distinct non-null values per column (text compared exactly).

    One HyperLogLog pass estimates every column. Columns estimated at or
    below ``exact_below`` are recounted exactly in a second pass over just
    those columns, whose partial aggregates stay small, so low-cardinality
    columns are exact and wide ones cost one sketch each.
    """
    columns = df.columns
    text = df.select([_c(c).cast("string").alias(c) for c in columns])
    # One sketch per column, grouped by column name after an in-stage
    # unpivot: the plan keeps one uniform aggregate instead of one wide row
    # of sketches.
    sketches = (
        text.unpivot([], columns, "column_name", "value")
        .groupBy("column_name")
        .agg(F.approx_count_distinct("value", rsd).alias("n"))
        .collect()
    )
    estimates = {r["column_name"]: int(r["n"]) for r in sketches}
    small = [c for c in columns if estimates[c] <= exact_below]
    if small:
        exact = (
            value_counts(text, small)
            .where(F.col("value").isNotNull())
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        )
        counted = {r["column_name"]: int(r["n"]) for r in exact}
        for c in small:
            estimates[c] = counted.get(c, 0)
    spark = df.sparkSession
    return spark.createDataFrame(
        [(c, estimates[c]) for c in columns], "column_name string, approx_distinct bigint"
    )
