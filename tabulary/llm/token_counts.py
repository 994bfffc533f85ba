"""Token counts under a unigram vocabulary."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabulary.llm.words import slices, split_words
from tabulary.sources.tables import read_table

#: What sentencepiece puts before a word.
WORD_START = "▁".encode()
TRIE_BYTES = 64
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.iinfo(np.int64).min // 4


class Vocabulary(NamedTuple):
    """Pieces as bytes with integer scores; ``unknown`` is the score of a byte that no piece covers."""

    pieces: dict[bytes, int]
    unknown: int


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces of a sentencepiece model, scored by Zipf's law over their rank.

    Rank r gets -log(r + 2), in units of 1e-6. One unit of 1e-6 less a piece
    decides ties in favour of fewer tokens.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = [k for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
    scores = (-np.log(np.arange(len(plain)) + 2.0) * 1e6).astype(np.int64) - 1
    return Vocabulary({model.id_to_piece(k).encode(): int(s) for k, s in zip(plain, scores)}, 2 * int(scores[-1]))


class LongWords:
    """Best paths through single words of any length.

    An automaton lists the pieces that end at each byte, so the work grows with
    the pieces that a word holds and not with the longest one there is.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.unknown = vocabulary.unknown
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces.items():
            self.pieces.add_word(piece.decode("latin-1"), (len(piece), score))
        self.pieces.make_automaton()

    def tokens(self, word: bytes) -> int:
        """Tokens on the path of the highest score; of equal ones, that with the fewest."""
        scores, counts = [0], [0]
        for last, (size, score) in chain(self.pieces.iter(word.decode("latin-1")) if len(self.pieces) else (), [(len(word) - 1, (0, None))]):
            while len(scores) <= last + 1:
                scores.append(scores[-1] + self.unknown)
                counts.append(counts[-1] + 1)
            if size:
                total, steps = scores[last + 1 - size] + score, counts[last + 1 - size] + 1
                if total > scores[last + 1] or total == scores[last + 1] and steps < counts[last + 1]:
                    scores[last + 1], counts[last + 1] = total, steps
        return counts[-1]


class Trie:
    """Forward scores over a trie of words, one depth at a time.

    Words that begin alike share the trie's nodes, so the best path to a
    prefix is found once for all of them. A word's count stands at its last node.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.unknown = vocabulary.unknown
        by_length: dict[int, list[tuple[int, int]]] = {}
        for piece, score in vocabulary.pieces.items():
            if len(piece) <= TRIE_BYTES:
                value = 0
                for byte in piece:
                    value = (value * int(_BASE) + byte + 1) & 0xFFFFFFFFFFFFFFFF
                by_length.setdefault(len(piece), []).append((value, score))
        self.lengths = {}
        for size, rows in by_length.items():
            rows.sort()
            self.lengths[size] = (np.array([r[0] for r in rows], np.uint64), np.array([r[1] for r in rows], np.int64))
        self.power = np.multiply.accumulate(np.append(np.uint64(1), np.full(TRIE_BYTES + 8, _BASE)))

    def counts(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Tokens of each word, given as a span of ``data``."""
        out = np.zeros(len(start), np.int64)
        live = np.arange(len(start))
        hashes = [np.zeros(len(start), np.uint64)]
        nodes = [np.zeros(len(start), np.int64)]
        scores, tokens = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
        for depth in range(1, int(size.max(initial=0)) + 1):
            live = live[size[live] >= depth]
            prefix = np.zeros(len(start), np.uint64)
            prefix[live] = hashes[-1][live] * _BASE + data[start[live] + depth - 1] + np.uint64(1)
            _, first, node = np.unique(prefix[live], return_index=True, return_inverse=True)
            word = live[first]
            best = scores[-1][nodes[-1][word]] + self.unknown
            count = tokens[-1][nodes[-1][word]] + 1
            for length, (known, weight) in self.lengths.items():
                if length > depth:
                    continue
                piece = prefix[word] - hashes[depth - length][word] * self.power[length]
                at = np.minimum(np.searchsorted(known, piece), len(known) - 1)
                parent = nodes[depth - length][word]
                total = np.where(known[at] == piece, scores[depth - length][parent] + weight[at], _LOW)
                steps = tokens[depth - length][parent] + 1
                better = (total > best) | ((total == best) & (steps < count))
                best, count = np.where(better, total, best), np.where(better, steps, count)
            place = np.zeros(len(start), np.int64)
            place[live] = node
            hashes.append(prefix)
            nodes.append(place)
            scores.append(best)
            tokens.append(count)
            ended = live[size[live] == depth]
            out[ended] = count[place[ended]]
        return out


def _count(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        trie, long_words = Trie(vocabulary), None
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            _, first, same = np.unique(words.hashes, return_index=True, return_inverse=True)
            start, size = words.start[first], words.end[first] - words.start[first]
            short = np.flatnonzero(size <= TRIE_BYTES)
            length = size[short] + len(WORD_START)
            begin = np.cumsum(length) - length
            marked = np.zeros(int(length.sum()), np.uint8)
            for k, byte in enumerate(WORD_START):
                marked[begin + k] = byte
            within = np.arange(int(size[short].sum())) - np.repeat(np.cumsum(size[short]) - size[short], size[short])
            marked[np.repeat(begin + len(WORD_START), size[short]) + within] = words.data[np.repeat(start[short], size[short]) + within]
            counts = np.zeros(len(first), np.int64)
            counts[short] = trie.counts(marked, begin, length)
            for k in np.flatnonzero(size > TRIE_BYTES):
                long_words = long_words or LongWords(vocabulary)
                counts[k] = long_words.tokens(WORD_START + words.data[start[k] : start[k] + size[k]].tobytes())
            total = np.append(0, np.cumsum(counts[same]))[words.offsets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts(), pa.int64()), pa.array(np.diff(total), pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return run


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Words and tokens per document (doc_id, text); null and empty texts have none.

    A pre-token is a word between white space with a word-start mark in front.
    Its tokens are the pieces on the path of the highest total score; a byte
    outside every piece is a token of its own. The vocabulary, whose size does
    not depend on the data, is sent to every task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        _count(shared), "doc_id long, n_words long, n_tokens long"
    )


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents under the 32,000-piece model in the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, tables_dir, "documents"), read_vocabulary(path))
