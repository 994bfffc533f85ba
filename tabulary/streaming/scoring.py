"""Streaming scoring of arriving rows, one current prediction per key."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from tabulary.operators.versions import latest_versions
from tabulary.plans.learning import score_rows
from tabulary.streaming import tables


def state_schema(key_type) -> StructType:
    """Schema of a scoring state table keyed by ``stay_id``."""
    return _state_schema(key_type)


def _state_schema(key_type) -> StructType:
    return StructType(
        [
            StructField("stay_id", key_type, True),
            StructField("loaded_at", TimestampType(), True),
            StructField("prediction", DoubleType(), True),
            StructField("probability", DoubleType(), True),
            StructField("reason", StringType(), True),
        ]
    )


def score_batch(batch: DataFrame, batch_id: int, model: PipelineModel, table: str) -> None:
    """Score a batch's newest row per stay and upsert it into ``table``.

    The state keeps the newest row of every stay, scored or quarantined with
    a reason, so an older row arriving later never replaces it, and a newer
    unscorable row withdraws an older prediction.
    """
    spark = batch.sparkSession
    newest = latest_versions(batch, "stay_id", "loaded_at")
    scored, quarantined = score_rows(model, newest)
    incoming = scored.withColumn("reason", F.lit(None).cast("string")).unionByName(
        quarantined.withColumns({"prediction": F.lit(None).cast("double"), "probability": F.lit(None).cast("double")})
    )
    schema = _state_schema(batch.schema["stay_id"].dataType)
    # Score once and keep the batch's result, then merge from storage so the
    # merge plan stays small.
    staged = f"{table}/_incoming/batch={batch_id}/attempt={tables.new_attempt()}"
    incoming.select([F.col(f.name).cast(f.dataType) for f in schema.fields]).write.parquet(staged)
    incoming = spark.read.schema(schema).parquet(staged)
    tables.upsert_batch(incoming, batch_id, table, "stay_id", "loaded_at")


def start_scoring(
    stream: DataFrame, model: PipelineModel, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start a query that keeps one current prediction per stay in ``table``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: score_batch(df, batch_id, model, table)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def current_predictions(state: DataFrame) -> DataFrame:
    """Scored stays of a scoring state table (quarantined ones left out)."""
    return state.where(F.col("reason").isNull()).select("stay_id", "loaded_at", "prediction", "probability")
