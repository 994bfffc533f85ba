"""Delimited text exports (CSV, TSV).

Reading keeps every column as nullable text: no type inference, no
trimming, an empty unquoted field is null. Records may span lines when a
quoted field holds line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulary.sources.tables import as_text

FILE_RECORDS = 20_000


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    header: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read a delimited export with every column as a nullable string.

    ``multiline`` must be on when quoted fields may hold line breaks; Spark
    then reads each file whole in one task, so large exports should be split
    into many files by the writer.
    """
    return (
        spark.read.format("csv")
        .option("header", str(header).lower())
        .option("sep", sep)
        .option("inferSchema", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", str(multiline).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "\u0001")  # no text holds it, so only an empty unquoted field is null
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .load(path)
    )


def write_delimited(df: DataFrame, path: str, sep: str = ",", file_records: int = FILE_RECORDS) -> None:
    """Write ``df`` as delimited text with a header line.

    Null becomes an empty unquoted field; an empty string is written quoted
    so it stays distinct from null. Fields holding the separator, quotes or
    line breaks are quoted, with quotes doubled. A file gets at most
    ``file_records`` rows, since a reader of multi-line records can't split it.
    """
    (
        as_text(df)
        .write.mode("errorifexists")
        .format("csv")
        .option("header", "true")
        .option("maxRecordsPerFile", file_records)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .save(path)
    )
