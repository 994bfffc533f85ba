"""Access to the parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<tables_dir>/<name>.parquet``).

    Parquet keeps column pruning and predicate pushdown available to every
    plan built on top of the returned DataFrame.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def as_text(df: DataFrame) -> DataFrame:
    """Every column as nullable text, as a delimited export would hold it.

    Integers become their decimal digits and timestamps their ISO text; string
    columns are untouched. This is a pure projection with no shuffle.
    """
    return df.select(
        [
            F.col(f"`{f.name}`") if isinstance(f.dataType, StringType)
            else F.col(f"`{f.name}`").cast("string").alias(f.name)
            for f in df.schema.fields
        ]
    )
