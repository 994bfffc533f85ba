"""Groups of near-duplicate documents by Jaccard similarity of word n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.llm.components import components
from tabulary.llm.packed import CLASS_SHIFT, RUNS, bucket_bits, pack, shared_hashes
from tabulary.llm.storage import one_row_each, stored
from tabulary.llm.words import U64, mix, slices, split_words, windows
from tabulary.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 75
ORDERS = 3
PREFIXES = "doc_id long, n_shingles long, n_shared long, ordering long, token long, n_left long, before array<long>"
#: Tokens before each prefix token by which repeated finds of a pair are told.
BEFORE = 16

Batches = Iterator[pa.RecordBatch]


def _shingle_sets(batches: Batches, size: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"), fold=True)
        grams = windows(words.hashes, size)
        sets = []
        for a, b in zip(words.offsets[:-1], words.offsets[1:]):
            short = 0 < b - a < size
            sets.append(windows(words.hashes[a:b], b - a) if short else np.unique(grams[a : max(a, b - size + 1)]))
        yield batch.column("doc_id").to_numpy(), sets


def _set_runs(size: int, bits: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for ids, sets in _shingle_sets(batches, size):
            if any(map(len, sets)):
                yield pack(np.repeat(ids, [len(s) for s in sets]), np.concatenate(sets), bits)

    return run


def _held_runs(bits: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            held = [np.frombuffer(x.as_buffer(), U64) for x in batch.column("hashes")]
            if held:
                yield pack(np.repeat(batch.column("doc_id").to_numpy(), [len(x) for x in held]), np.concatenate(held), bits)

    return run


def _set_sizes(size: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for ids, sets in _shingle_sets(batches, size):
            sums = [[int(s.sum()), int(mix(s ^ U64(size)).sum())] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array([len(s) for s in sets], pa.int64()),
                 *[pa.array(np.array([x[k] for x in sums], U64).view(np.int64)) for k in (0, 1)]],
                ["doc_id", "n_shingles", "sum_a", "sum_b"],
            )

    return run


def _prefix(tokens: np.ndarray, n: int, percent: int, order: int) -> np.ndarray:
    """The shared shingles of a set of ``n`` in its prefix under one order.

    All orders put unshared shingles first. The first order follows frequency
    closely, each further one in steps four times as wide, with shingles of one
    step in an order of its own.
    """
    length = n - -(-percent * n // 100) + 1 - (n - len(tokens))
    keys = mix(tokens & U64((1 << CLASS_SHIFT) - 1) ^ U64(order << 60)) >> U64(8)
    step = tokens >> U64(CLASS_SHIFT + 2 * order) << U64(CLASS_SHIFT)
    return tokens[np.argsort(keys | step)[:length]]


def _prefixes(percent: int, orders: int) -> Callable[[Batches], Batches]:
    """Prefix tokens of each set under several orders.

    ``n_left`` counts the shared shingles from a token to the end of its order,
    ``before`` lists the last tokens ahead of it under the first order.
    """
    def run(batches: Batches) -> Batches:
        for batch in batches:
            out: list[list[np.ndarray]] = [[], [], [], [], [], [], [], []]
            for doc, n, raw in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_shingles", "hashes"))):
                tokens = np.frombuffer(raw, U64)
                for order in range(orders):
                    chosen = _prefix(tokens, n, percent, order).view(np.int64)
                    place = np.arange(len(chosen))
                    size = np.minimum(place, 0 if order else BEFORE)
                    for k, x in enumerate((doc, n, len(tokens), order)):
                        out[k].append(np.full(len(chosen), x, np.int64))
                    out[4].append(chosen)
                    out[5].append(len(tokens) - place)
                    out[6].append(size)
                    out[7].append(chosen[np.arange(size.sum()) - np.repeat(np.cumsum(size) - place, size)])
            if out[0]:
                *columns, sizes, before = map(np.concatenate, out)
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(before))
                names = ["doc_id", "n_shingles", "n_shared", "ordering", "token", "n_left", "before"]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), lists], names)

    return run


@lru_cache(maxsize=1000)
def _prefix_sets(raw: bytes, n: int, percent: int, orders: int) -> list[frozenset[int]]:
    return [frozenset(_prefix(np.frombuffer(raw, U64), n, percent, order).tolist()) for order in range(orders)]


def _similar(percent: int, orders: int) -> Callable[[Batches], Batches]:
    """Compares the pairs that share a prefix token under every order, as all similar ones do."""
    def similar(left: bytes, right: bytes, n_a: int, n_b: int) -> bool:
        if any(a.isdisjoint(b) for a, b in zip(_prefix_sets(left, n_a, percent, orders), _prefix_sets(right, n_b, percent, orders))):
            return False
        common = len(np.intersect1d(np.frombuffer(left, U64), np.frombuffer(right, U64), assume_unique=True))
        return 100 * common >= percent * (n_a + n_b - common)

    def run(batches: Batches) -> Batches:
        for batch in batches:
            keep = [similar(*pair) for pair in zip(*(batch.column(c).to_pylist() for c in ("set_a", "set_b", "n_a", "n_b")))]
            chosen = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"])
            yield chosen.filter(pa.array(keep, pa.bool_()))

    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int, orders: int) -> DataFrame:
    def side(x: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("hashes").alias(f"set_{x}"))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_similar(percent, orders), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT, orders: int = ORDERS
) -> DataFrame:
    """Group documents (doc_id, text) whose word n-gram sets are similar.

    Two documents link when their sets share at least ``percent`` per cent of
    their union; a text of fewer than ``size`` words is one n-gram, and a null
    or empty text has none and links with nothing. Returns doc_id, n_shingles
    and component_id, the smallest doc_id reachable by links. Rows without a
    doc_id are left out; of rows that share one, that with the greatest text
    counts. Other columns are ignored.

    1. Shingles found in one document only come first in every global order,
       so a document in which they fill the prefix has no partner. What remains
       are documents that share nearly all of their shingles.
    2. Equal sets are merged into one, and the first step is repeated among
       what remains.
    3. Under each order, each remaining set is compared with two that share a
       prefix token: the one with the fewest shingles of its own, which edited
       copies have for a centre, and the one of smallest id. That joins large
       groups of copies without their pairs. Only pairs that share a prefix
       token under every order are compared, as all similar ones do.
    4. Sets still in different components become candidates if they share a
       prefix token under the first order from which enough shared shingles are
       left in both to make up the overlap that their sizes ask for (the first
       token that similar sets share is always such a one). Those that also
       share a prefix token under all other orders are compared.
    """
    docs = one_row_each(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    bits = bucket_bits(docs)
    sizes = stored(docs.mapInArrow(_set_sizes(size), "doc_id long, n_shingles long, sum_a long, sum_b long"), "sizes")
    same = sizes.where("n_shingles > 0").groupBy("n_shingles", "sum_a", "sum_b").agg(F.min("doc_id").alias("first"))
    copies = sizes.join(same, ["n_shingles", "sum_a", "sum_b"]).where("doc_id <> first").select(
        F.col("doc_id").alias("a"), F.col("first").alias("b")
    )
    runs = docs.mapInArrow(_set_runs(size, bits), RUNS)
    for name in ("likely", "sets"):
        sets = stored(
            shared_hashes(runs, bits).join(sizes.select("doc_id", "n_shingles"), "doc_id")
            .where(F.octet_length("hashes") / 8 * 100 >= percent * F.col("n_shingles"))
            .join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"),
            name,
        )
        runs = sets.mapInArrow(_held_runs(bits), RUNS)
    prefixes = stored(sets.mapInArrow(_prefixes(percent, orders), PREFIXES), "prefixes")
    own = F.col("n_shingles") - F.col("n_shared")
    heads = prefixes.groupBy("ordering", "token").agg(F.min_by("doc_id", own).alias("head"), F.min(own).alias("head_own"), F.min("doc_id").alias("first"))
    stars = prefixes.join(heads, ["ordering", "token"]).groupBy(F.col("doc_id").alias("a"), "ordering").agg(
        F.explode(F.array(F.min_by("head", "head_own"), F.min("first"))).alias("b")
    )
    stars = stars.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    near = stored(_verified(stars, sets, percent, orders), "near")
    groups = components(near)

    placed = prefixes.where("ordering = 0").join(groups, F.col("doc_id") == F.col("node"), "left").withColumn(
        "grouped", F.coalesce("component_id", "doc_id")
    ).drop("node", "component_id")
    mixed = placed.groupBy("token").agg(F.min("grouped").alias("least"), F.max("grouped").alias("most")).where("least <> most")
    open_tokens = stored(placed.join(mixed.select("token"), "token"), "open")
    about = ("doc_id", "n_shingles", "n_left", "grouped", "before")
    left, right = (open_tokens.select("token", *[F.col(c).alias(f"{c}_{x}") for c in about]) for x in "ab")
    candidates = (
        left.join(right, "token")
        .where(
            (F.col("doc_id_a") < F.col("doc_id_b")) & (F.col("grouped_a") != F.col("grouped_b"))
            & ((100 + percent) * F.least("n_left_a", "n_left_b") >= percent * (F.col("n_shingles_a") + F.col("n_shingles_b")))
            # With a common token before this one, the pair is found there.
            & ~F.arrays_overlap("before_a", "before_b")
        )
        .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()
    )
    links = groups.select(F.col("node").alias("a"), F.col("component_id").alias("b"))
    final = components(links.union(_verified(candidates, sets, percent, orders)).union(copies))
    return sizes.join(final, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
