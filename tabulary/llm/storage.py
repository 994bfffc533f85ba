"""Intermediate tables in the session's shared folder, and keys for documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.workspace import run_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage: a lost executor costs only the reading task, and
    Spark plans later joins with the table's real size. Shuffle files of the
    write are removed as soon as it ends, since later steps read the table.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def one_row_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that have a doc_id; of several with the same one, that with the greatest text.

    Only ids are counted to find repeated ones, so texts are shuffled for these alone.
    """
    docs = docs.where("doc_id is not null")
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    greatest = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.max(F.struct("text", *others)).alias("row"))
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).union(
        greatest.select("doc_id", "row.*").select(docs.columns)
    )


def with_keys(docs: DataFrame, key: str) -> DataFrame:
    """All rows of ``docs`` that differ in doc_id or text, each with a number of its own in the new column ``key``.

    This is the doc_id, or a hash of doc_id and text from 2**62 on where the
    doc_id is missing or several rows share it. Of rows equal in both, the one
    with the greatest other columns stays.
    """
    own = F.col("doc_id").cast("long").alias(key)
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"), "shared-ids")
    if repeated.isEmpty():
        return docs.select("*", own)
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    shared = docs.where("doc_id is null").union(docs.join(repeated, "doc_id", "left_semi").select(docs.columns))
    greatest = shared.groupBy("doc_id", "text").agg(F.max(F.struct(F.lit(0), *others)).alias("row")).select("doc_id", "text", "row.*")
    made = F.xxhash64("doc_id", F.col("text").isNull(), "text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62)).alias(key)
    alone = docs.where("doc_id is not null").join(repeated, "doc_id", "left_anti")
    return alone.select(*docs.columns, own).union(greatest.select(*docs.columns, made))
