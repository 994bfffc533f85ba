"""Find hashes that several documents share, with compact shuffles.

Tens of billions of (hash, document) pairs are dealt to tasks by hash as packed
byte runs, about seven bytes a pair instead of a row each. Every task sorts its
share, picks the hashes that matter and sends them back to their documents,
packed in the same way. No document is paired with another, so a hash that
occurs everywhere costs as much as its occurrences and no more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.llm.words import U64, mix

RUNS = "bucket int, owners binary, counts binary, hashes binary"
BUCKET_BYTES = 16 << 20
WIDTH = 48
CLASS_SHIFT = 56

_RUNS_ARROW = pa.schema(
    [("bucket", pa.int32()), ("owners", pa.binary()), ("counts", pa.binary()), ("hashes", pa.binary())]
)
_OWNED_ARROW = pa.schema([("doc_id", pa.int64()), ("hashes", pa.binary())])


def bucket_bits(docs: DataFrame, text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> int:
    """Number of buckets, as a power of two, so that each gets about ``bucket_bytes`` of text."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, (max(least, -(-size // bucket_bytes)) - 1).bit_length())


def identity(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The part of a 64-bit hash that survives packing: 48 bits and those of its bucket, 56 at most."""
    return hashes & U64((1 << min(WIDTH + bits, CLASS_SHIFT)) - 1)


def _runs(owners: np.ndarray, buckets: np.ndarray, payload: np.ndarray) -> pa.RecordBatch:
    """One row per bucket. ``payload`` has a fixed number of bytes per pair; owners come in runs."""
    order = np.argsort(buckets.astype(np.uint16) if len(buckets) and buckets.max() < 1 << 16 else buckets, kind="stable")
    owners, buckets, payload = owners[order], buckets[order], payload[order]
    new = np.ones(len(owners), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (buckets[1:] != buckets[:-1])
    run = np.flatnonzero(new)
    length = np.diff(np.append(run, len(owners))).astype(np.uint32)
    used, first = np.unique(buckets[run], return_index=True)
    stop = np.append(first[1:], len(run))
    at = np.append(run, len(owners))
    held = owners[run]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(used.astype(np.int32)),
            pa.array([held[a:b].tobytes() for a, b in zip(first, stop)], pa.binary()),
            pa.array([length[a:b].tobytes() for a, b in zip(first, stop)], pa.binary()),
            pa.array([payload[at[a] : at[b]].tobytes() for a, b in zip(first, stop)], pa.binary()),
        ],
        schema=_RUNS_ARROW,
    )


def pack(owners: np.ndarray, hashes: np.ndarray, bits: int) -> pa.RecordBatch:
    """Pairs of document and hash, dealt by hash."""
    kept = (identity(hashes, bits) >> U64(bits)).view(np.uint8).reshape(-1, 8)[:, : WIDTH // 8]
    return _runs(owners, (hashes & U64((1 << bits) - 1)).astype(np.int64), np.ascontiguousarray(kept))


def _unpack(batches: Iterator[pa.RecordBatch], width: int) -> tuple[np.ndarray, np.ndarray, int]:
    owners, counts, values, bucket = [], [], [], 0
    for batch in batches:
        for row in range(batch.num_rows):
            bucket = batch.column(0)[row].as_py()
            owners.append(np.frombuffer(batch.column(1)[row].as_buffer(), np.int64))
            counts.append(np.frombuffer(batch.column(2)[row].as_buffer(), np.uint32))
            raw = np.frombuffer(batch.column(3)[row].as_buffer(), np.uint8).reshape(-1, width)
            wide = np.zeros((len(raw), 8), np.uint8)
            wide[:, :width] = raw
            values.append(wide.view(U64).ravel())
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, U64), 0
    return np.repeat(np.concatenate(owners), np.concatenate(counts)), np.concatenate(values), bucket


def _judge(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def of_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, hashes, bucket = _unpack(batches, WIDTH // 8)
        if not len(owners):
            return
        order = np.argsort(hashes, kind="stable")
        owners, hashes = owners[order], hashes[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        size = np.diff(np.append(first, len(hashes)))
        least = np.minimum.reduceat(owners, first)
        chosen = np.repeat(np.maximum.reduceat(owners, first) != least, size)
        rank = np.minimum(np.floor(4 * np.log2(size)), 255).astype(U64)
        hashes = (hashes << U64(bits)) | U64(bucket) | np.repeat(rank << U64(CLASS_SHIFT), size)
        owners, hashes = owners[chosen], hashes[chosen]
        order = np.argsort(owners, kind="stable")
        owners, hashes = owners[order], hashes[order]
        if len(owners):
            home = mix(owners.view(U64).copy()) & U64((1 << bits) - 1)
            yield _runs(owners, home.astype(np.int64), hashes.view(np.uint8).reshape(-1, 8))

    return of_bucket


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    owners, hashes, _ = _unpack(batches, 8)
    if not len(owners):
        return
    order = np.argsort(owners, kind="stable")
    owners, hashes = owners[order], hashes[order]
    first = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
    stop = np.append(first[1:], len(owners))
    for k in range(0, len(first), 1000):
        part = slice(k, k + 1000)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(owners[first[part]]),
                pa.array([hashes[a:b].tobytes() for a, b in zip(first[part], stop[part])], pa.binary()),
            ],
            schema=_OWNED_ARROW,
        )


def shared_hashes(runs: DataFrame, bits: int) -> DataFrame:
    """Per document, which of its hashes occur in another document too.

    ``runs`` holds rows made by ``pack``. Returns doc_id and hashes, packed
    64-bit values: the hash's ``identity`` and, in the top byte, a class that
    rises with the number of occurrences, so that sorting puts rare hashes
    first. Documents without any such hash have no row.
    """
    buckets = 1 << bits
    judged = runs.repartitionById(buckets, F.col("bucket")).mapInArrow(_judge(bits), RUNS)
    return judged.repartitionById(buckets, F.col("bucket")).mapInArrow(_gather, "doc_id long, hashes binary")
