"""Removal of chunks of lines that several documents share."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.llm.storage import stored
from tabulary.llm.words import slices
from tabulary.sources.tables import read_table

LINES = 4
#: Bytes of text that a comparison covers at least. A line of that size is a chunk of its own.
LONG = 100

Batches = Iterator[pa.RecordBatch]


def chunk_lines(lines: list[bytes], mean: int = LINES, long: int = LONG) -> list[bytes]:
    """Join lines to chunks whose borders depend on content alone.

    Long lines stand alone. Shorter ones form chunks of about ``mean`` lines,
    two at least; a chunk ends where the rolling hash of its last two lines
    says so. Lines inserted before a passage therefore move no border inside it.
    """
    chunks, begin, last = [], 0, 0
    for k, line in enumerate(lines):
        if len(line) >= long:
            chunks += [b"\n".join(lines[begin:k]), line] if k > begin else [line]
            begin, last = k + 1, 0
            continue
        now = zlib.crc32(line)
        rolled = (last * 0x9E3779B1 + now) * 0x85EBCA6B & 0xFFFFFFFF
        if k > begin and (rolled >> 12) % (mean - 1) == 0:
            chunks.append(b"\n".join(lines[begin : k + 1]))
            begin = k + 1
        last = now
    if begin < len(lines):
        chunks.append(b"\n".join(lines[begin:]))
    return chunks


def _passages(text: bytes, mean: int) -> tuple[list[bytes], list[bytes | None]]:
    """The chunks of a text, and the passage by which each is compared.

    A short chunk is compared together with those before it, and at the start
    of a text with those after it, until that makes ``LONG`` bytes. A shorter
    text is compared whole, or not at all if it has a single line. The passage
    begins with the number of chunks before the one in question.
    """
    chunks = chunk_lines(text.split(b"\n"), mean)
    sizes = [len(c.strip()) for c in chunks]
    passages: list[bytes | None] = []
    for k, size in enumerate(sizes):
        first, stop = k, k + 1
        while size < LONG and first:
            first -= 1
            size += sizes[first]
        while size < LONG and stop < len(chunks):
            size += sizes[stop]
            stop += 1
        lone = size < LONG and b"\n" not in text.strip()
        passages.append(None if lone else b"%d\n" % (k - first) + b"\n".join(chunks[first:stop]))
    return chunks, passages


def _key(passage: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(passage, digest_size=8).digest(), "little", signed=True)


def _publish(mean: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in slices(batches, "text"):
            ids, keys = [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").fill_null("").cast(pa.binary())):
                own = {_key(p) for p in _passages(text.as_py(), mean)[1] if p}
                ids += [doc] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.int64())], ["doc_id", "key"])

    return run


def _quote(mean: int) -> Callable[[Batches], Batches]:
    """The passages of the asked keys. Rows that share a doc_id are asked for each other's too."""
    def run(batches: Batches) -> Batches:
        for batch in slices(batches, "text"):
            found = {}
            for text, asked in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("keys").to_pylist()):
                own = {_key(p): p for p in _passages(text or b"", mean)[1] if p}
                found |= {key: own[key] for key in asked if key in own}
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(found.values(), pa.binary())], ["key", "passage"])

    return run


def _cut(mean: int, at: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in slices(batches, "text"):
            texts, removed = [], []
            for text, gone in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.columns[-1].to_pylist()):
                held, left, lost = set(gone or ()), [], 0
                for chunk, passage in zip(*_passages(text or b"", mean)):
                    if passage in held:
                        lost += chunk.count(b"\n") + 1
                    else:
                        left.append(chunk)
                        held |= {passage} - {None}
                texts.append(None if text is None else b"\n".join(left))
                removed.append(lost)
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], [*batch.schema.names[:-1], "lines_removed"])

    return run


def remove_repeated_chunks(docs: DataFrame, mean: int = LINES) -> DataFrame:
    """Cut chunks of lines that an earlier document, or the same one before, holds as well.

    ``docs`` has doc_id, text and any other columns; all come back, with the
    remaining text and ``lines_removed``. Chunks have about ``mean`` lines, or
    one long one; a short chunk goes only where the text around it is repeated
    too, so common short lines stay. Every removed chunk survives whole in the
    document of smallest doc_id that holds it. Null texts stay null. Documents
    without doc_id lose only their own repeats, and rows that share one take
    nothing from each other.

    Documents publish a hash for each chunk. The first holder of a repeated one
    then quotes its text, and the others cut only what equals it byte by byte.
    """
    free = "_".join(["gone", *docs.columns])  # longer than any column's name, so it clashes with none
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chunks = stored(texts.mapInArrow(_publish(mean), "doc_id long, key long"), "chunks")
    repeated = chunks.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("last > first")
    shared = stored(chunks.join(repeated.select("key", "first"), "key"), "shared")
    asked = shared.where("doc_id = first").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    # Rows that share a doc_id may quote the same key; one of the quotes is enough.
    quotes = stored(
        texts.join(asked, "doc_id").select("text", "keys").mapInArrow(_quote(mean), "key long, passage binary")
        .groupBy("key").agg(F.min("passage").alias("passage")),
        "quotes",
    )
    gone = shared.where("doc_id > first").join(quotes, "key").groupBy("doc_id").agg(F.collect_list("passage").alias(free))
    joined = docs.join(gone, "doc_id", "left").select(*docs.columns, free)
    schema = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes) + ", lines_removed long"
    return joined.mapInArrow(_cut(mean, docs.columns.index("text")), schema)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without the chunks of lines that repeat an earlier document."""
    return remove_repeated_chunks(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "lines_removed")
