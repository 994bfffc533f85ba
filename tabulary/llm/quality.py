"""Quality rules over documents, evaluated as a short-circuit cascade."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.llm.words import U64, Words, covered, mix, slices, split_words, windows
from tabulary.sources.tables import read_table

SAMPLE = 2000
LEAST_WORDS = 50
REPEAT_WORDS = 3

Batches = Iterator[pa.RecordBatch]


def _bytes_table(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


_SYMBOLS = _bytes_table("#*$%&|<>")
_CAPITALS = _bytes_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_SMALL = _bytes_table("abcdefghijklmnopqrstuvwxyz")
_MARKS = _bytes_table("!")


class Texts:
    """Texts of a batch with the measures that rules ask for, each computed on demand."""

    def __init__(self, column: pa.Array):
        self.column = column
        self.words: Words = split_words(column)
        self.n_words = self.words.counts()
        sizes = column.fill_null("").cast(pa.large_string()).cast(pa.large_binary())
        self._edges = np.append(0, np.cumsum([len(x.as_buffer()) for x in sizes], dtype=np.int64)).astype(np.int64)

    def _per_text(self, flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[self._edges])

    def chars_of(self, table: np.ndarray) -> np.ndarray:
        return self._per_text(table[self.words.data])

    def word_chars(self) -> np.ndarray:
        """Code points in words: bytes that begin a character, white space aside."""
        spaces = _bytes_table(" \t\n\v\f\r")
        data = self.words.data
        return self._per_text(((data & 0xC0) != 0x80) & ~spaces[data])

    def repeat_words(self, size: int = REPEAT_WORDS) -> np.ndarray:
        """Words inside windows of ``size`` words that occur twice or more in their text."""
        text = np.repeat(np.arange(len(self.n_words)), self.n_words)
        grams = windows(self.words.hashes, size)
        start = np.flatnonzero(np.arange(len(grams)) + size <= self.words.offsets[1:][text[: len(grams)]])
        key = grams[start] ^ mix(text[start].astype(U64) + U64(1))
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        twice = np.zeros(len(start), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        inside = covered(start[twice], size, len(text))
        return np.bincount(text[inside], minlength=len(self.n_words))

    def duplicate_lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Lines with a word, and those of them that equal an earlier line."""
        data, total, repeated = self.words.data.tobytes(), [], []
        for a, b in zip(self._edges[:-1], self._edges[1:]):
            lines = [x for x in data[a:b].split(b"\n") if x and not x.isspace()]
            total.append(len(lines))
            repeated.append(len(lines) - len(set(lines)))
        return np.array(total, np.int64), np.array(repeated, np.int64)


Rule = Callable[[Texts], np.ndarray]


def too_short(t: Texts) -> np.ndarray:
    return t.n_words < LEAST_WORDS


def repetitive(t: Texts) -> np.ndarray:
    return 100 * t.repeat_words() > 50 * t.n_words


def symbol_noise(t: Texts) -> np.ndarray:
    return 10 * t.chars_of(_SYMBOLS) > t.n_words


def repeated_lines(t: Texts) -> np.ndarray:
    total, repeated = t.duplicate_lines()
    return 2 * repeated > total


def shouting(t: Texts) -> np.ndarray:
    capitals = t.chars_of(_CAPITALS)
    return (capitals > t.chars_of(_SMALL)) | (5 * t.chars_of(_MARKS) > t.n_words)


def odd_word_length(t: Texts) -> np.ndarray:
    chars = t.word_chars()
    return (chars < 2 * t.n_words) | (chars > 14 * t.n_words)


#: Rejections that hold for prose in alphabetic scripts.
RULES: dict[str, Rule] = {
    f.__name__: f for f in (too_short, repetitive, symbol_noise, repeated_lines, shouting, odd_word_length)
}


def _trial(batches: Batches) -> Batches:
    for batch in slices(batches, "text"):
        rows = []
        for name, rule in RULES.items():
            # Splitting the words counts too, as each rule does it anew for the texts that reach it.
            began = time.perf_counter()
            rejected = int(rule(Texts(batch.column("text"))).sum())
            rows.append((name, time.perf_counter() - began, rejected))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["rule", "seconds", "rejected"])


def cascade_order(docs: DataFrame, sample: int = SAMPLE) -> list[str]:
    """Rules by falling rejections per second of work, measured on about ``sample`` documents.

    The sample only sets the order of work. Each document's verdict is the same
    in any order.
    """
    every = max(1, docs.count() // sample)
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    trial = picked.mapInArrow(_trial, "rule string, seconds double, rejected long").groupBy("rule").agg(
        (F.sum("rejected") / F.sum("seconds")).alias("worth")
    )
    worth = {r["rule"]: r["worth"] or 0.0 for r in trial.collect()}
    return sorted(RULES, key=lambda name: -worth.get(name, 0.0))


def passes(column: pa.Array, order: Sequence[str]) -> np.ndarray:
    """Which texts pass all rules; a text meets no rule after the first that rejects it."""
    left = np.arange(len(column))
    for name in order:
        if not len(left):
            break
        left = left[~RULES[name](Texts(column.take(pa.array(left))))]
    kept = np.zeros(len(column), bool)
    kept[left] = True
    return kept


def _keep(order: Sequence[str]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(passes(batch.column("text"), order)))

    return run


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any others) whose text passes every rule. Null text is too short."""
    return docs.mapInArrow(_keep(cascade_order(docs)), docs.schema)


def _measure(order: Sequence[str]) -> Callable[[Batches], Batches]:
    rest = [name for name in order if name not in ("too_short", "repetitive")]

    def run(batches: Batches) -> Batches:
        for batch in slices(batches, "text"):
            texts = Texts(batch.column("text"))
            repeats = texts.repeat_words()
            failed = (texts.n_words < LEAST_WORDS) | (100 * repeats > 50 * texts.n_words)
            kept = np.zeros(len(failed), bool)
            left = np.flatnonzero(~failed)
            kept[left] = passes(batch.column("text").take(pa.array(left)), rest)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(x, pa.int64()) for x in (
                    texts.n_words, texts.word_chars(), texts.chars_of(_SYMBOLS), texts.duplicate_lines()[1], repeats)],
                 pa.array(failed), pa.array(kept)],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
            )

    return run


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): word, character, symbol, line and repeat counts, and the verdict.

    ``base_failed`` marks texts that are too short or repetitive; those counts
    are reported for every text anyway. Only texts that pass go through the
    other rules, cheapest rejections first. A null text has no words. Each row
    is judged on its own, also if its id is missing or repeated, and an empty
    table gives no rows.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _measure(cascade_order(docs)),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return quality_report(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
