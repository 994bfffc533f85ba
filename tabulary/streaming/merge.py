"""Streaming upsert of re-exported rows into a current-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabulary.streaming import tables


def start_upsert(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    key: str,
    version: str,
    trigger: dict | None = None,
    compact_every: int = tables.DEFAULT_COMPACT_EVERY,
) -> StreamingQuery:
    """Start a query that upserts ``stream`` into the current-state ``table``.

    Per key the newest ``version`` wins; a late row older than the stored
    version changes nothing. Read the result with
    :func:`tabulary.streaming.tables.read_current`.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: tables.upsert_batch(df, batch_id, table, key, version, compact_every)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
