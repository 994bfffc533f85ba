"""Detection and collapsing of passages that repeat a short unit over and over."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.llm.words import Words, slices, split_words

MIN_REPEATS = 4
MIN_LENGTH = 6

RUN_COLUMNS = """doc_id long, n_words long, n_runs long, start long, length long, period long, exponent_milli long,
    runs_sha256 string, collapsed_sha256 string, collapsed_text string"""

Run = tuple[int, int, int]


def _similar_suffixes(words: Words, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order that share at least ``least`` words: both positions and the shared length.

    The suffixes of all texts are sorted together by doubling the compared
    length. A word's symbol holds its text, so no match leaves a text. Each
    round sorts again only suffixes that still equal another one.
    """
    n = len(words.hashes)
    text = np.repeat(np.arange(len(words.offsets) - 1), words.counts())
    order = np.lexsort((words.hashes, text))
    fresh = np.ones(n, bool)
    fresh[1:] = (np.diff(text[order]) != 0) | (words.hashes[order][1:] != words.hashes[order][:-1])
    place = np.arange(n)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(fresh, place, 0))
    # Suffixes that equal others in their first 1, 2, 4, ... words, with their class.
    rounds: list[tuple[np.ndarray, np.ndarray]] = []
    step = 1
    slot = np.flatnonzero(~fresh | np.append(~fresh[1:], False))
    while len(slot):
        at = order[slot]
        old = rank[at]
        rounds.append((at, old))
        ahead = rank[np.minimum(at + step, n)]
        by = np.lexsort((ahead, old))
        at, old, ahead = at[by], old[by], ahead[by]
        order[slot] = at
        fresh = np.ones(len(at), bool)
        fresh[1:] = (old[1:] != old[:-1]) | (ahead[1:] != ahead[:-1])
        rank[at] = np.maximum.accumulate(np.where(fresh, slot, 0))
        slot = slot[~fresh | np.append(~fresh[1:], False)]
        step *= 2

    def same(left: np.ndarray, right: np.ndarray, power: int) -> np.ndarray:
        """Which pairs of positions start with the same 2**power words."""
        classes = np.arange(-2, -n - 3, -1)
        at, old = rounds[power]
        classes[at] = old
        return (np.maximum(left, right) < n) & (classes[np.minimum(left, n)] == classes[np.minimum(right, n)])

    left, right = order[:-1], order[1:]
    coarse = least.bit_length() - 1
    near = same(left, right, coarse) if coarse < len(rounds) else np.zeros(n - 1, bool)
    left, right = left[near], right[near]
    shared = np.zeros(len(left), np.int64)
    if len(left):
        for power in reversed(range(len(rounds))):
            shared += same(left + shared, right + shared, power) * (1 << power)
    enough = shared >= least
    return left[enough], right[enough], shared[enough]


def _seeds(left: np.ndarray, right: np.ndarray, shared: np.ndarray, repeats: int) -> Iterator[Run]:
    """(position, distance, shared length) of equal suffixes that meet as neighbours within reach.

    Classes of equal suffixes are united by falling shared length, each an
    ordered list of positions; the smaller joins the larger. Two positions
    that become neighbours at a distance d, and share at least
    (repeats - 1) * d words there, begin a passage of period d.
    """
    classes: dict[int, list[int]] = {}
    falling = np.argsort(-shared, kind="stable")
    for a, b, common in zip(left[falling].tolist(), right[falling].tolist(), shared[falling].tolist()):
        large, small = classes.get(a) or [a], classes.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        classes[large[0]] = large
        reach = common // (repeats - 1)
        for k, position in enumerate(small):
            at = bisect_left(large, position)
            if at and position - large[at - 1] <= reach and classes.get(large[at - 1]) is large:
                yield large[at - 1], position - large[at - 1], common
            if at < len(large) and large[at] - position <= reach and (k + 1 == len(small) or small[k + 1] > large[at]):
                yield position, large[at] - position, common
            large.insert(at, position)
        for position in small:
            classes[position] = large


def find_runs(words: Words, repeats: int = MIN_REPEATS, length: int = MIN_LENGTH) -> list[Run]:
    """All longest passages (start, length, period) that repeat a unit at least ``repeats`` times.

    Starts count over all texts. Words are compared by their 64-bit hashes.
    """
    least = min(max((repeats - 1) * d, length - d) for d in range(1, length + 1))
    if len(words.hashes) <= least:
        return []
    text_starts = set(words.offsets.tolist())
    hashes = words.hashes
    periods: dict[tuple[int, int], int] = {}
    for start, period, common in _seeds(*_similar_suffixes(words, least), repeats):
        if period + common < length:
            continue
        if start in text_starts or hashes[start - 1] != hashes[start + period - 1]:
            span = (start, start + period + common)
            periods[span] = min(period, periods.get(span, period))
    return sorted((start, end - start, period) for (start, end), period in periods.items())


def _report(repeats: int, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [c.split()[0] for c in RUN_COLUMNS.split(",")]
    digest = lambda raw: hashlib.sha256(raw).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            found = find_runs(words, repeats, length)
            change = np.zeros(len(words.hashes) + 1, np.int64)
            for start, size, period in found:
                change[start + period] += 1
                change[start + size] -= 1
            kept = np.cumsum(change[:-1]) == 0
            edges = np.searchsorted([r[0] for r in found], words.offsets) if found else np.zeros(len(words.offsets), np.int64)
            rows = []
            for row, (doc, text) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("text"))):
                first, stop = words.offsets[row], words.offsets[row + 1]
                tokens = text.as_buffer().to_pybytes().split() if text.is_valid else []
                runs = [(s - int(first), n, p) for s, n, p in found[edges[row] : edges[row + 1]]]
                best = [None] * 4
                if runs:
                    tokens = compress(tokens, kept[first:stop].tolist())
                    s, n, p = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))
                    best = [s, n, p, 1000 * n // p]
                collapsed = b" ".join(tokens)
                listed = "".join(f"{s},{n},{p}\n" for s, n, p in sorted(runs, key=lambda r: (r[0], r[2])))
                rows.append((doc, int(stop - first), len(runs), *best, digest(listed.encode()), digest(collapsed), collapsed))
            types = [pa.int64()] * 7 + [pa.string()] * 2 + [pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([*columns[:-1], columns[-1].cast(pa.string())], names)

    return run


def collapse_runs(docs: DataFrame, repeats: int = MIN_REPEATS, length: int = MIN_LENGTH) -> DataFrame:
    """Find passages of documents (doc_id, text) that repeat a unit of words, and keep the unit once.

    A run is a stretch of at least ``length`` words whose smallest period fits
    in at least ``repeats`` times and which no neighbouring word continues.
    Words are separated by ASCII white space and compared exactly. Returns per
    row doc_id, n_words and n_runs; start, length, period and exponent_milli
    (1000 * length / period, rounded down) of the run that repeats most, null
    without runs; runs_sha256 (of a line "start,length,period" for each run),
    collapsed_text (all words but those after a run's first unit, joined by one
    space) and its collapsed_sha256.

    Null, empty and blank texts have no words. Each row has its own result,
    also if ids are missing or repeated, and an empty table gives no rows.
    Other columns are ignored. A text is searched whole in one task, in memory
    proportional to its length; texts never depend on each other, so there is
    no shuffle.
    """
    if repeats < 2:
        raise ValueError("a run repeats its unit at least twice")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_report(repeats, length), RUN_COLUMNS)
