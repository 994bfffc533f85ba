"""Removal of word passages that earlier documents already hold."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.llm.packed import CLASS_SHIFT, RUNS, bucket_bits, identity, pack, shared_hashes
from tabulary.llm.storage import stored
from tabulary.llm.words import U64, Words, covered, mix, slices, split_words, windows
from tabulary.sources.tables import read_table

WINDOW = 13
#: Differences of these residues modulo PERIOD give every residue.
COVER, PERIOD = (1, 2, 4), 7

Batches = Iterator[pa.RecordBatch]


def _places(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window that lies in one text: index in all words, text, position in the text."""
    n = max(0, len(words.hashes) - size + 1)
    text = np.repeat(np.arange(len(words.offsets) - 1), words.counts())[:n]
    at = np.arange(n)
    whole = at + size <= words.offsets[1:][text]
    return at[whole], text[whole], (at - words.offsets[:-1][text])[whole]


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = window - PERIOD + 1
    at, text, position = _places(words, size)
    chosen = np.isin(position % PERIOD, COVER)
    return at[chosen], text[chosen], windows(words.hashes, size)[at[chosen]]


def _anchor_runs(window: int, bits: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in slices(batches, "text"):
            _, text, hashes = _anchors(split_words(batch.column("text")), window)
            if len(text):
                yield pack(batch.column("doc_id").to_numpy()[text], hashes, bits)

    return run


def _held(known: list[np.ndarray | None], text: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are among the hashes known for their text."""
    out = np.zeros(len(values), bool)
    edges = np.searchsorted(text, np.arange(len(known) + 1))
    for row, hashes in enumerate(known):
        if hashes is not None:
            part = slice(edges[row], edges[row + 1])
            out[part] = np.isin(values[part], hashes)
    return out


def _open_windows(window: int, bits: int) -> Callable[[Batches], Batches]:
    """Windows that hold a shared anchor, under two hashes: only these can occur in another document."""
    def run(batches: Batches) -> Batches:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            at, text, hashes = _anchors(words, window)
            shared = [np.frombuffer(x.as_buffer(), U64) & U64((1 << CLASS_SHIFT) - 1) for x in batch.column("hashes")]
            hit = at[_held(shared, text, identity(hashes, bits))]
            near = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(near, np.maximum(hit - PERIOD + 1, 0), 1)
            np.add.at(near, hit + 1, -1)
            start, text, _ = _places(words, window)
            open_ = np.cumsum(near)[start] > 0
            first, second = (windows(h, window)[start[open_]] for h in (words.hashes, mix(words.hashes ^ U64(1))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(batch.column("doc_id").to_numpy()[text[open_]]), pa.array(first.view(np.int64)),
                 pa.array((second >> U64(32)).astype(np.uint32).view(np.int32))],
                ["doc_id", "hash", "second"],
            )

    return run


def _clean(window: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            start, text, _ = _places(words, window)
            known = [x.values.to_numpy().view(U64) if x.is_valid else None for x in batch.column("hashes")]
            repeated = _held(known, text, windows(words.hashes, window)[start])
            gone = covered(start[repeated], window, len(words.hashes))
            data, texts = words.data.tobytes(), []
            for a, b in zip(words.offsets[:-1], words.offsets[1:]):
                kept = np.flatnonzero(~gone[a:b]) + a
                texts.append(b" ".join([data[s:e] for s, e in zip(words.start[kept], words.end[kept])]))
            removed = np.add.reduceat(np.append(gone, False), words.offsets[:-1], dtype=np.int64) * (words.counts() > 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts()), pa.array(removed),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts]), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut from each document (doc_id, text) the words that an earlier one already has.

    A word goes when a window of ``window`` consecutive words around it also
    occurs in a document of smaller doc_id; windows are judged on the input.
    Returns doc_id, n_words, n_removed, kept_sha256 and kept_text (the kept
    words joined by one space). Null and empty texts have no words; repeats
    within one document stay, also those between rows that share a doc_id. Rows
    without a doc_id are left out.

    Documents first publish short anchors at positions of a difference cover
    only. Two equal windows always have an anchor at the same distance from
    their starts, whatever their positions, so a window without a shared anchor
    is unique. The others are compared whole, by 96 bits of hash: the smallest
    doc_id of each is found before rows are shuffled, so that a passage in very
    many documents costs no task more than others.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bits = bucket_bits(docs)
    anchors = stored(shared_hashes(docs.mapInArrow(_anchor_runs(window, bits), RUNS), bits), "anchors")
    found = stored(
        docs.join(anchors, "doc_id").mapInArrow(_open_windows(window, bits), "doc_id long, hash long, second int"), "windows"
    )
    first = found.groupBy("hash", "second").agg(F.min("doc_id").alias("first"))
    later = found.join(first, ["hash", "second"]).where("doc_id > first")
    repeated = stored(later.groupBy("doc_id").agg(F.collect_list("hash").alias("hashes")), "repeated")
    return docs.join(repeated, "doc_id", "left").mapInArrow(
        _clean(window), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages removed from all documents; the text itself stays out of this report."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).drop("kept_text")
