"""Ranking of all documents for a set of short query texts by the words they share."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulary.llm.storage import one_row_each, stored
from tabulary.llm.words import slices, text_bytes
from tabulary.sources.tables import read_table

TOP = 10
#: Most different terms that one automaton holds. Further items get automata of their own.
MAX_TERMS = 200_000
#: Share of a document's length, in percent, by which its term counts are scaled down.
LENGTH_SHARE = 90
#: Candidates that a task gathers before it drops all but the best.
GATHERED = 1 << 18

#: Bytes of terms: digits, letters and everything beyond ASCII; other bytes separate terms.
_FOLD = np.full(256, ord(" "), np.uint8)
_FOLD[128:] = np.arange(128, 256)
for _c in "0123456789" + ascii_lowercase:
    _FOLD[ord(_c)] = ord(_c)
for _c in ascii_uppercase:
    _FOLD[ord(_c)] = ord(_c.lower())

Batches = Iterator[pa.RecordBatch]


class Items(NamedTuple):
    """An automaton of terms in spaces; item ``items[k]`` for k in first[t]:first[t + 1] asks for term t."""

    automaton: ahocorasick.Automaton
    first: np.ndarray
    items: np.ndarray
    n_items: int


class Corpus(NamedTuple):
    """Documents with terms, all their terms, and each asked term's weight."""

    n_docs: int
    n_terms: int
    weights: np.ndarray


def _terms(text: str) -> Column:
    folded = F.translate(F.col(text), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(folded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _automaton(queries: list[list[str]]) -> Items:
    asking: dict[str, list[int]] = {}
    for item, terms in enumerate(queries):
        for term in terms:
            asking.setdefault(term, []).append(item)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for t, term in enumerate(asking):
        automaton.add_word(f" {term} ".encode().decode("latin-1"), t)
    automaton.make_automaton()
    first = np.cumsum([0, *map(len, asking.values())])
    return Items(automaton, first, np.array([i for items in asking.values() for i in items]), len(queries))


def _scanned(batch: pa.RecordBatch, automaton: ahocorasick.Automaton) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """doc_id, number of terms, asked terms and their frequencies of each document that has terms."""
    data, offsets = text_bytes(batch.column("text"))
    folded = _FOLD[data].tobytes()
    for doc, start, end in zip(batch.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        text = folded[start:end]
        if n := len(text.split()):
            hits = [t for _, t in automaton.iter(f" {text.decode('latin-1')} ")]
            yield doc, n, *np.unique(np.array(hits, np.int64), return_counts=True)


def _count(shared: Broadcast) -> Callable[[Batches], Batches]:
    """Documents that hold each term; documents and terms in all as term -1."""
    def run(batches: Batches) -> Batches:
        automaton, first = shared.value.automaton, shared.value.first
        holding = np.zeros(len(first) - 1, np.int64)
        n_docs = n_terms = 0
        for batch in slices(batches, "text"):
            for _, n, terms, _ in _scanned(batch, automaton):
                holding[terms] += 1
                n_docs, n_terms = n_docs + 1, n_terms + n
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *held.tolist()]), pa.array([n_docs, *holding[held].tolist()]), pa.array([n_terms, *[0] * len(held)])],
            ["term", "n_docs", "n_terms"],
        )

    return run


def _best(found: list[np.ndarray], top: int) -> np.ndarray:
    """The ``top`` best rows (item, score, doc_id) of each item; of equal scores, the smaller doc_id."""
    rows = np.concatenate(found, axis=1)
    rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
    begin = np.searchsorted(rows[0], rows[0])
    return rows[:, np.arange(rows.shape[1]) - begin < top]


def _rank(shared: Broadcast, corpus: Corpus, top: int, gather: int) -> Callable[[Batches], Batches]:
    """Each task's best documents for every item."""
    def run(batches: Batches) -> Batches:
        automaton, first, items, n_items = shared.value
        asked = np.diff(first)
        least = np.ones(n_items, np.int64)
        found, gathered = [np.zeros((3, 0), np.int64)], 0
        for batch in slices(batches, "text"):
            for doc, n, terms, tf in _scanned(batch, automaton):
                if not len(terms):
                    continue
                m = 100 - LENGTH_SHARE + LENGTH_SHARE * n * corpus.n_docs // corpus.n_terms
                value = corpus.weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
                # Each term's entries in ``items``, one after the other.
                size = asked[terms]
                entry = np.arange(size.sum()) + np.repeat(first[terms] - np.cumsum(size) + size, size)
                score = np.zeros(n_items, np.int64)
                np.add.at(score, items[entry], np.repeat(value, size))
                good = np.flatnonzero(score >= least)
                if len(good):
                    found.append(np.stack([good, score[good], np.full(len(good), doc)]))
                    gathered += len(good)
                if gathered > gather + n_items * top:
                    found = [_best(found, top)]
                    item, place = np.unique(found[0][0], return_index=True)
                    full = np.diff(np.append(place, found[0].shape[1])) == top
                    least[item[full]] = found[0][1][place[full] + top - 1]
                    gathered = found[0].shape[1]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in _best(found, top)], ["item", "score", "doc_id"])

    return run


def _blocks(items: DataFrame, max_terms: int) -> Iterator[list[tuple]]:
    """(item_id, terms) of all items, in lists of about ``max_terms`` terms at most."""
    terms = items.where("item_id is not null").select("item_id", F.explode(_terms("text")).alias("term"))
    block, size = [], 0
    for row in terms.groupBy("item_id").agg(F.collect_set("term").alias("terms")).toLocalIterator():
        if block and size + len(row.terms) > max_terms:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.terms))
        size += len(row.terms)
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, max_terms: int = MAX_TERMS) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each item (item_id, text) by the terms they share.

    Terms are runs of letters, digits and characters beyond ASCII; A-Z count
    as a-z. A shared term counts more if few documents hold it, if it is
    frequent in the document and if the document is short; scores are whole
    numbers. Returns item_id, rank from 1, doc_id and score; equal scores rank
    by doc_id.

    Documents without terms never match, and items without terms or without a
    matching document have no row. Items that share an id count as one. Of
    documents that share an id, that with the greatest text counts; rows
    without an id are left out. Empty tables give no rows.

    One automaton of all terms reads the texts themselves: once to count the
    documents that hold each term, once to rank. It holds at most
    ``max_terms`` terms (or one item), so its broadcast is bounded; further
    items take further passes. Each task returns only its own best documents.
    """
    spark = docs.sparkSession
    docs = one_row_each(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    ranked = []
    for block in _blocks(items, max_terms):
        shared = spark.sparkContext.broadcast(_automaton([terms for _, terms in block]))
        counts = docs.mapInArrow(_count(shared), "term long, n_docs long, n_terms long").groupBy("term").sum("n_docs", "n_terms")
        held = {term: (n_docs, n_terms) for term, n_docs, n_terms in counts.collect()}
        n_docs, n_terms = held.pop(-1, (0, 0))
        weights = np.zeros(len(shared.value.first) - 1, np.int64)
        for term, (holding, _) in held.items():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
        best = docs.mapInArrow(_rank(shared, Corpus(n_docs, n_terms, weights), top, GATHERED), "item long, score long, doc_id long")
        # Tasks' results first meet in parts of an item, so that no task gets those of all tasks.
        for part in ([F.pmod(F.xxhash64("doc_id"), F.lit(64))], []):
            order = Window.partitionBy("item", *part).orderBy(F.desc("score"), "doc_id")
            best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        ids = spark.createDataFrame([(k, item) for k, (item, _) in enumerate(block)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked.append(stored(best.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"), "ranked"))
        shared.destroy()
    if not ranked:
        return items.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.union, ranked)


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
