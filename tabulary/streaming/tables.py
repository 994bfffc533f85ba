"""Append-only outputs for streaming jobs: attempts, commit markers, snapshots.

Nothing is ever overwritten or deleted. Every micro-batch attempt writes into
fresh folders named by the batch id and a random attempt id, then writes a
commit marker. Readers use exactly one committed attempt per batch, so a
batch replayed after a restart adds an identical second attempt instead of
double counting, and a crashed attempt without a marker is never read.

Current-state tables (newest version per key) are a change log plus
snapshots:

* ``changes/batch=<id>/attempt=<a>`` - the newest row per key of batch ``id``;
* ``snapshot/v=<id>/attempt=<a>`` - the full state as of batch ``id``;
* ``_commits/batch=<id>/attempt=<a>`` - the marker (records whether the
  attempt also wrote a snapshot).

A batch writes only its own changes (work proportional to the batch); every
``compact_every`` batches the newest snapshot and the later changes are
merged into a new snapshot, so rewriting the whole state is amortised over
that many batches. Readers merge the newest committed snapshot with the
committed changes after it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from tabulary.operators.versions import latest_versions

DEFAULT_COMPACT_EVERY = 10


def new_attempt() -> str:
    """A fresh attempt id (starts with a letter so it is read back as text)."""
    return "a" + uuid.uuid4().hex[:12]


def commit(spark: SparkSession, folder: str, batch_id: int, attempt: str, snapshot: bool = False) -> None:
    """Write the marker that makes ``attempt`` of ``batch_id`` visible."""
    spark.createDataFrame([(snapshot,)], "snapshot boolean").coalesce(1).write.parquet(
        f"{folder}/_commits/batch={batch_id}/attempt={attempt}"
    )


def committed(spark: SparkSession, folder: str, batches: range | None = None) -> dict[int, tuple[str, bool]]:
    """Batch id -> (attempt, wrote a snapshot) for every committed batch, or for those of ``batches``.

    When a batch was replayed, its attempts hold identical data; the smallest
    attempt id is used so every reader picks the same one. The map has one
    entry per batch.
    """
    log = f"{folder}/_commits"
    paths = [log] if batches is None else [f"{log}/batch={b}" for b in batches]
    if not paths:
        return {}
    try:
        rows = spark.read.option("basePath", log).parquet(*paths).select("batch", "attempt", "snapshot").collect()
    except AnalysisException:
        return {}
    out: dict[int, tuple[str, bool]] = {}
    for r in rows:
        b, a = int(r["batch"]), str(r["attempt"])
        if b not in out or a < out[b][0]:
            out[b] = (a, bool(r["snapshot"]))
    return out


def committed_batches(spark: SparkSession, folder: str) -> list[int]:
    return sorted(committed(spark, folder))


def read_committed(spark: SparkSession, folder: str, part: str, schema: StructType | None = None) -> DataFrame | None:
    """Union of ``<folder>/<part>/batch=<id>/attempt=<a>`` over committed batches."""
    paths = [f"{folder}/{part}/batch={b}/attempt={a}" for b, (a, _) in sorted(committed(spark, folder).items())]
    if not paths:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def state_as_of(
    spark: SparkSession, table: str, key: str, version: str, schema: StructType, batches: range | None = None
) -> DataFrame | None:
    """The table's state after all committed batches, or after the last of ``batches`` (None before any).

    If the first of ``batches`` wrote a snapshot or is batch 0, only their
    markers are read; otherwise the whole log is searched for a snapshot.
    """
    marks = committed(spark, table, batches)
    if batches and batches[0] > 0 and not marks.get(batches[0], ("", False))[1]:
        marks = {b: v for b, v in committed(spark, table).items() if b <= batches[-1]}
    if not marks:
        return None
    snaps = [b for b, (_, snap) in marks.items() if snap]
    base = max(snaps) if snaps else None
    parts = []
    if base is not None:
        parts.append(spark.read.schema(schema).parquet(f"{table}/snapshot/v={base}/attempt={marks[base][0]}"))
    pending = sorted(b for b in marks if base is None or b > base)
    if pending:
        paths = [f"{table}/changes/batch={b}/attempt={marks[b][0]}" for b in pending]
        parts.append(spark.read.schema(schema).parquet(*paths))
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    return combined if not pending else latest_versions(combined, key, version)


def read_current(spark: SparkSession, table: str, key: str, version: str, schema: StructType) -> DataFrame | None:
    """Current state: newest committed snapshot plus later committed changes."""
    return state_as_of(spark, table, key, version, schema)


def upsert_batch(
    rows: DataFrame,
    batch_id: int,
    table: str,
    key: str,
    version: str,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> None:
    """Record one batch: write its newest row per key, compact when due, commit."""
    spark = rows.sparkSession
    attempt = new_attempt()
    changes_path = f"{table}/changes/batch={batch_id}/attempt={attempt}"
    latest_versions(rows, key, version).write.parquet(changes_path)
    snapshot = (batch_id + 1) % compact_every == 0
    if snapshot:
        before = state_as_of(spark, table, key, version, rows.schema, range(max(0, batch_id - compact_every), batch_id))
        changes = spark.read.schema(rows.schema).parquet(changes_path)
        merged = changes if before is None else latest_versions(before.unionByName(changes), key, version)
        merged.write.parquet(f"{table}/snapshot/v={batch_id}/attempt={attempt}")
    commit(spark, table, batch_id, attempt, snapshot)
