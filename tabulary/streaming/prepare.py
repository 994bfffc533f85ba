"""Streaming preparation with dictionaries fitted beforehand."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabulary.operators import cleaning
from tabulary.operators.encoding import vectors_as_arrays
from tabulary.operators.preparation import Preparation
from tabulary.streaming import tables


def prepare_batch(batch: DataFrame, batch_id: int, prep: Preparation, prepared_dir: str, quarantine_dir: str) -> None:
    """Append a batch's prepared rows and its quarantined rows.

    Output goes to fresh ``batch=<id>/attempt=<a>`` folders made visible by a
    commit marker, so a replayed batch never adds rows twice. The batch is
    persisted while its two outputs are written, so the source is read once.
    """
    attempt = tables.new_attempt()
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cleaning.quarantine_raw(batch, prep.roles).write.parquet(
            f"{quarantine_dir}/rows/batch={batch_id}/attempt={attempt}"
        )
        assembled = prep.assemble(prep.transform(batch))
        vectors_as_arrays(assembled, ["features"]).withColumnRenamed(prep.label_column, "label").write.parquet(
            f"{prepared_dir}/rows/batch={batch_id}/attempt={attempt}"
        )
    finally:
        batch.unpersist()
    tables.commit(batch.sparkSession, quarantine_dir, batch_id, attempt)
    tables.commit(batch.sparkSession, prepared_dir, batch_id, attempt)


def start_prepare(
    stream: DataFrame, prep: Preparation, prepared_dir: str, quarantine_dir: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a query that prepares arriving rows with a fitted preparation."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: prepare_batch(df, batch_id, prep, prepared_dir, quarantine_dir)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_appended(spark, folder: str) -> DataFrame | None:
    """All committed batches appended under ``folder`` (one attempt per batch)."""
    return tables.read_committed(spark, folder, "rows")
