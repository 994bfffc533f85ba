"""Category dictionaries and encoding.

A dictionary lists a column's distinct non-null values by falling count,
ties by ascending code-point order (Spark's binary string order); index 0 is
the commonest value. All dictionaries of a table come from ONE scan: the
categorical columns are unpivoted inside the scan's code-generated stage and
counted with a partial (map-side) aggregation, so a hot value (one site
holding a tenth of all rows) never reaches a single task as raw rows.

Dictionaries end up on the driver because fitted models hold them; their
size is checked against a cardinality limit first, so an identifier-like
column fails the job instead of flooding the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tabulary.operators.metrics import running_totals

DEFAULT_CARDINALITY_LIMIT = 1000


class CardinalityError(ValueError):
    """A categorical column has more distinct values than allowed."""


@dataclass(frozen=True)
class Dictionaries:
    """Fitted dictionaries, one per categorical column, in column order."""

    columns: list[str]
    positions: list[int]
    labels: list[list[str]]
    counts: list[list[int]]
    n_rows: int | None = None

    def sizes(self) -> list[int]:
        return [len(v) for v in self.labels]

    def width(self) -> int:
        return sum(self.sizes())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """(column_position, column_name, category_index, value, n) rows."""
        rows = [
            (pos, col, i, value, n)
            for col, pos, values, counts in zip(self.columns, self.positions, self.labels, self.counts)
            for i, (value, n) in enumerate(zip(values, counts))
        ]
        return spark.createDataFrame(rows, DICTIONARY_SCHEMA)


DICTIONARY_SCHEMA = StructType(
    [
        StructField("column_position", IntegerType(), False),
        StructField("column_name", StringType(), False),
        StructField("category_index", IntegerType(), False),
        StructField("value", StringType(), False),
        StructField("n", LongType(), False),
    ]
)


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, n) for every column and value, null included.

    One scan; the unpivot is an Expand inside the scan's stage and the count
    is partially aggregated before the shuffle.
    """
    text = df.select([F.col(f"`{c}`").cast("string").alias(c) for c in columns])
    long = text.unpivot([], columns, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def ranked(counts: DataFrame) -> DataFrame:
    """Dictionary order within each column: n descending, value ascending.

    Values are numbered by a distributed prefix sum, so a column may have any
    number of them.
    """
    points = counts.where(F.col("value").isNotNull()).withColumns(
        {"_order": F.struct((-F.col("n")).alias("n"), F.col("value")), "_one": F.lit(1)}
    )
    return running_totals(points, "column_name", "_order", ["_one"]).select(
        "column_name", "value", "n", F.col("_one_before").cast("int").alias("category_index")
    )


def list_categories(df: DataFrame, columns: list[str], positions: list[int]) -> DataFrame:
    """Dictionaries of any size as a table: column_position, column_name, category_index, value, n."""
    places = df.sparkSession.createDataFrame(list(zip(columns, positions)), "column_name string, column_position int")
    return ranked(value_counts(df, columns)).join(places, "column_name").select(
        "column_position", "column_name", "category_index", "value", F.col("n").cast("long").alias("n")
    )


def count_categories(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """Number of distinct non-null values per column."""
    found = value_counts(df, columns).groupBy("column_name").agg(F.count("value").alias("k")).collect()
    return {c: 0 for c in columns} | {r["column_name"]: r["k"] for r in found}


def cardinality(counts: DataFrame, limit: int = DEFAULT_CARDINALITY_LIMIT) -> DataFrame:
    """Per column: n_distinct, top_value, top_count, n_null, over_limit."""
    non_null = F.col("value").isNotNull()
    return counts.groupBy("column_name").agg(
        F.count_if(non_null).cast("long").alias("n_distinct"),
        F.min_by(
            F.when(non_null, F.col("value")),
            F.when(non_null, F.struct((-F.col("n")).alias("neg_n"), F.col("value"))),
        ).alias("top_value"),
        F.max(F.when(non_null, F.col("n"))).alias("top_count"),
        F.coalesce(F.sum(F.when(~non_null, F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
    ).withColumn("over_limit", F.col("n_distinct") > F.lit(limit))


def fit_dictionaries(
    df: DataFrame,
    columns: list[str],
    positions: list[int] | None = None,
    limit: int = DEFAULT_CARDINALITY_LIMIT,
) -> Dictionaries:
    """Fit the dictionaries of ``columns`` over all rows of ``df``.

    Raises :class:`CardinalityError` when a column has more than ``limit``
    distinct values, before anything larger than one row per column reaches
    the driver. The same scan also yields the table's row count.
    """
    positions = positions if positions is not None else list(range(len(columns)))
    if not columns:
        return Dictionaries([], [], [], [])
    counts = value_counts(df, columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        per_column = (
            counts.groupBy("column_name")
            .agg(F.count("value").alias("n_distinct"), F.sum("n").alias("n_rows"))
            .collect()
        )
        sizes = {r["column_name"]: r["n_distinct"] for r in per_column}
        n_rows = int(per_column[0]["n_rows"]) if per_column else 0
        over = {c: n for c, n in sizes.items() if n > limit}
        if over:
            raise CardinalityError(f"categorical columns over the limit of {limit} distinct values: {over}")
        rows = counts.where(F.col("value").isNotNull()).collect()
    finally:
        counts.unpersist()
    by_col: dict[str, list[tuple[int, str, int]]] = {c: [] for c in columns}
    for r in rows:
        by_col[r["column_name"]].append((-r["n"], r["value"], r["n"]))
    labels, ns = [], []
    for c in columns:
        entries = sorted(by_col[c])
        labels.append([v for _, v, _ in entries])
        ns.append([n for _, _, n in entries])
    return Dictionaries(list(columns), list(positions), labels, ns, n_rows)


def index_name(column: str) -> str:
    return f"Index_{column}"


def vector_name(column: str) -> str:
    return f"Vector_{column}"


def indexer_stages(dicts: Dictionaries, handle_invalid: str = "error") -> list[StringIndexerModel]:
    """One fitted indexer per column, built from the dictionaries (no scan).

    Lookups run in the JVM against a hash map. Null or unseen values fail
    unless ``handle_invalid`` says otherwise.
    """
    return [
        StringIndexerModel.from_labels(
            labels, inputCol=c, outputCol=index_name(c), handleInvalid=handle_invalid
        )
        for c, labels in zip(dicts.columns, dicts.labels)
    ]


def encoder_stage(indexed: DataFrame, dicts: Dictionaries) -> OneHotEncoderModel:
    """One-hot encoder with one slot per dictionary value, none dropped.

    Sizes come from the indexers' column metadata, so fitting reads no rows.
    """
    return OneHotEncoder(
        inputCols=[index_name(c) for c in dicts.columns],
        outputCols=[vector_name(c) for c in dicts.columns],
        dropLast=False,
        handleInvalid="error",
    ).fit(indexed.limit(0))


def vectors_as_arrays(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace vector columns by ARRAY<DOUBLE> columns of the same name."""
    return df.withColumns({c: F.when(F.col(f"`{c}`").isNotNull(), vector_to_array(F.col(f"`{c}`"))) for c in columns})
