"""Streaming per-run evaluation counts over stored scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabulary.operators import metrics
from tabulary.streaming import tables


def confusion_stream(scores: DataFrame) -> DataFrame:
    """Running confusion counts per run; a score id seen again is ignored.

    Deduplication keeps every seen score id in the state store (exactly-once
    regardless of arrival order); the aggregate state is one row per run
    and cell.
    """
    usable = scores.select("score_id", "run_id", "label", "prediction").dropDuplicates(["score_id"])
    # Cells with a null label or prediction are kept so that a run with no
    # usable rows still gets its (empty) result row.
    return usable.groupBy(
        "run_id", F.col("label").alias("actual"), F.col("prediction").alias("predicted")
    ).agg(F.count(F.lit(1)).alias("n"))


def write_run_metrics(conf: DataFrame, batch_id: int, table: str) -> None:
    """Write the small per-run result table of this batch from the running confusion counts.

    Each batch writes a new version (nothing is overwritten); readers take
    the newest committed one.
    """
    runs = conf.select("run_id").distinct()
    usable = conf.where(F.col("actual").isNotNull() & F.col("predicted").isNotNull())
    counts = metrics.binary_counts(usable)
    acc = metrics.class_metrics(usable).select("run_id", "n", "accuracy")
    result = runs.join(acc, "run_id", "left").join(counts.drop("positive_label"), "run_id", "left").select(
        "run_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "accuracy",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("tp", "fp", "tn", "fn")],
    )
    attempt = tables.new_attempt()
    result.write.parquet(f"{table}/rows/batch={batch_id}/attempt={attempt}")
    tables.commit(conf.sparkSession, table, batch_id, attempt)


def read_run_metrics(spark, table: str) -> DataFrame | None:
    """The per-run result table as of the newest committed batch."""
    marks = tables.committed(spark, table)
    if not marks:
        return None
    last = max(marks)
    return spark.read.parquet(f"{table}/rows/batch={last}/attempt={marks[last][0]}")


def start_run_metrics(scores: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query that keeps ``table`` equal to the per-run metrics so far.

    The query runs in complete mode over the confusion counts (a handful of
    rows per run), so every batch sees all cells and rewrites the table.
    """
    writer = (
        confusion_stream(scores)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_run_metrics(df, batch_id, table))
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
