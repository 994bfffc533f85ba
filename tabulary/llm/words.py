"""Words of Arrow text columns as arrays of 64-bit hashes.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). Texts are never decoded or cut:
whole columns are scanned as bytes with numpy, in pieces that fit the cache.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SEGMENT = 1 << 19
CHUNK_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values, in place."""
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0x9E3779B97F4A7C15
_UP = _powers(_BASE, SEGMENT + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), SEGMENT + 1)
_EXACT = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


class Words(NamedTuple):
    """Words of consecutive texts: byte spans, hashes and each text's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and its n + 1 offsets into them; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        row = 0
        while row < len(sizes):
            before = total[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


def _long_word(data: np.ndarray, fold: bool) -> int:
    raw = data.tobytes()
    return int.from_bytes(hashlib.blake2b(raw.lower() if fold else raw, digest_size=8).digest(), "little")


def split_words(column: pa.Array, fold: bool = False) -> Words:
    """Words of every text; ``fold`` takes A-Z as a-z in the hashes."""
    data, offsets = text_bytes(column)
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(start), U64)
    table = _FOLDED if fold else _EXACT
    word = 0
    while word < len(start):
        origin = start[word]
        stop = int(np.searchsorted(end, origin + SEGMENT, side="right"))
        if stop <= word:
            hashes[word] = _long_word(data[origin : end[word]], fold)
            word += 1
            continue
        piece = data[origin : end[stop - 1]]
        sums = np.zeros(len(piece) + 1, U64)
        np.cumsum(table[piece] * _UP[: len(piece)], out=sums[1:])
        begin = start[word:stop] - origin
        hashes[word:stop] = (sums[end[word:stop] - origin] - sums[begin]) * _DOWN[begin]
        word = stop
    return Words(data, start, end, mix(hashes), np.searchsorted(start, offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words, across the whole array."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, U64)
    out = hashes[:n].copy()
    for j in range(1, size):
        out *= U64(0xD6E8FEB86659FD93)
        out += hashes[j : j + n]
    return mix(out)


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words beginning at ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, n), -1)
    return np.cumsum(change[:-1]) > 0
