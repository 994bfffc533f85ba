"""Nearest neighbours of embedding vectors by inner product."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulary.llm.storage import one_row_each, stored
from tabulary.llm.words import mix
from tabulary.sources.tables import read_table

NEIGHBOURS = 20
DIRECTIONS = 8
CONFIDENCE = 0.95
BLOCK_ROWS = 4096
MAX_CELLS = 1 << 14
LEAF_ROWS = 256
#: Vectors that place the cuts between cells. All vectors are searched.
SAMPLE = 50_000
QUERY_ROWS = 2048

Batches = Iterator[pa.RecordBatch]


class Tree(NamedTuple):
    """Balanced kd-tree over projected points: node k has the children 2k + 1 and 2k + 2."""

    axis: np.ndarray
    cut: np.ndarray

    def cells(self, points: np.ndarray) -> np.ndarray:
        node, row = np.zeros(len(points), np.int64), np.arange(len(points))
        for _ in range(len(self.axis).bit_length()):
            node = 2 * node + 1 + (points[row, self.axis[node]] > self.cut[node])
        return node - len(self.axis)


class Space(NamedTuple):
    """The projection: every vector gets one more component, so that all have the norm of the longest.

    The largest inner product is then the smallest distance. ``reach`` bounds
    the squared projected distance over the squared true one.
    """

    directions: np.ndarray
    longest: float
    reach: float

    def project(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        missing = 0.0 if query else np.sqrt(np.maximum(self.longest - np.square(vectors).sum(axis=1), 0))[:, None]
        return vectors @ self.directions[:-1] + missing * self.directions[-1]


class Block(NamedTuple):
    """Vectors ordered by leaf, the first row of each leaf, and its box of projected points."""

    ids: np.ndarray
    vectors: np.ndarray
    edges: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Found(NamedTuple):
    """Neighbours: the query's row, score and id."""

    query: np.ndarray
    score: np.ndarray
    ids: np.ndarray

    def best(self, k: int) -> Found:
        order = np.lexsort((self.ids, -self.score, self.query))
        query = self.query[order]
        order = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
        return Found(*(c[order] for c in self))


def chi_square_quantile(probability: float, freedom: int) -> float:
    """Value that a chi-square variable with an even number of degrees of freedom stays below."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(freedom // 2))

    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


def _tree(points: np.ndarray, depth: int) -> Tree:
    """Cut at the median of the widest axis, ``depth`` times."""
    axis, cut = np.zeros(2**depth - 1, np.int64), np.zeros(2**depth - 1)
    members = {0: points}
    for node in range(len(axis)):
        own = members.pop(node)
        if len(own):
            axis[node] = np.argmax(np.ptp(own, axis=0))
            values = own[:, axis[node]]
            cut[node] = np.median(values)
            members[2 * node + 1], members[2 * node + 2] = own[values <= cut[node]], own[values > cut[node]]
        else:
            members[2 * node + 1] = members[2 * node + 2] = own
    return Tree(axis, cut)


def _packed(vectors: np.ndarray) -> pa.Array:
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * np.int32(8 * vectors.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(vectors), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(vectors))])


def _unpacked(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, width)


def _dense(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(column), width))
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances from each point to each box."""
    out = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        p = points[:, axis, None]
        out += np.square(np.maximum(np.maximum(low[:, axis] - p, p - high[:, axis]), 0))
    return out


def _block(ids: np.ndarray, vectors: np.ndarray, space: Space, k: int) -> Block:
    """A kd-tree of leaves. Of equal vectors, only the k + 1 with the smallest ids can be among the nearest."""
    _, alike = np.unique(vectors.view(np.dtype((np.void, vectors.strides[0]))).ravel(), return_inverse=True)
    order = np.lexsort((ids, alike))
    alike = alike[order]
    order = order[np.arange(len(order)) - np.searchsorted(alike, alike) <= k]
    points = space.project(vectors[order])
    leaf = _tree(points, max(0, math.ceil(math.log2(len(order) / LEAF_ROWS)))).cells(points)
    by = np.argsort(leaf, kind="stable")
    order, points = order[by], points[by]
    first = np.flatnonzero(np.diff(leaf[by], prepend=-1))
    return Block(
        ids[order], vectors[order], np.append(first, len(order)), np.minimum.reduceat(points, first), np.maximum.reduceat(points, first)
    )


def _search(block: Block, ids: np.ndarray, queries: np.ndarray, bound: np.ndarray, space: Space, k: int) -> Found:
    """The k nearest in the block for each query, as far as they reach the query's ``bound``.

    Leaves are visited by growing projected distance. A query stops where the
    chi-square test says that nothing nearer than its k-th neighbour follows.
    """
    gaps = _gaps(space.project(queries, query=True), block.low, block.high)
    own = np.square(queries).sum(axis=1)
    bound = bound.copy()
    slack = 1e-9 * math.sqrt(space.longest) * np.sqrt(own)
    found = Found(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
    waiting = 0
    for leaf in np.argsort(gaps.mean(axis=0)):
        near = np.flatnonzero(gaps[:, leaf] <= space.reach * (own + space.longest - 2 * bound))
        rows = slice(block.edges[leaf], block.edges[leaf + 1])
        at, hit = np.nonzero(queries[near] @ block.vectors[rows].T >= (bound - slack)[near, None])
        query, hit = near[at], hit + rows.start
        other = block.ids[hit] != ids[query]
        query, hit = query[other], hit[other]
        # Summed in the same way in every block, so that equal vectors have equal scores.
        score = (queries[query] * block.vectors[hit]).sum(axis=1)
        found = Found(*map(np.concatenate, zip(found, (query, score, block.ids[hit]))))
        waiting += len(query)
        if waiting > k * len(ids) // 4:
            found, waiting = found.best(k), 0
            last = np.flatnonzero(np.bincount(found.query, minlength=len(ids)) == k)
            bound[last] = np.maximum(bound[last], found.score[np.searchsorted(found.query, last, side="right") - 1])
    return found.best(k)


def _points(space: Space) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            points = space.project(_dense(batch.column("vector"), len(space.directions) - 1))
            yield pa.RecordBatch.from_arrays([_packed(points)], ["point"])

    return run


def _locate(space: Space, tree: Tree, first: np.ndarray | None) -> Callable[[Batches], Batches]:
    """Cell of each vector; with ``first``, its block: a cell of many vectors has several."""
    width = len(space.directions) - 1

    def run(batches: Batches) -> Batches:
        for batch in batches:
            vectors = _dense(batch.column("vector"), width)
            place = tree.cells(space.project(vectors))
            if first is None:
                yield pa.RecordBatch.from_arrays([pa.array(place)], ["cell"])
                continue
            spread = mix(batch.column("vec_id").to_numpy().astype(np.uint64))
            place = first[place] + (spread % (first[place + 1] - first[place]).astype(np.uint64)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(place), batch.column("vec_id"), batch.column("is_query"), _packed(vectors)], ["block", "vec_id", "is_query", "vector"]
            )

    return run


def _home(space: Space, k: int) -> Callable[[pa.Table], pa.Table]:
    """A block's box, in a row without vec_id, and its own queries with their nearest in the block."""
    width = len(space.directions) - 1

    def run(rows: pa.Table) -> pa.Table:
        ids, vectors = rows["vec_id"].to_numpy(), _unpacked(rows["vector"], width)
        block = _block(ids, vectors, space, k)
        asked = np.flatnonzero(rows["is_query"].to_numpy())
        found = _search(block, ids[asked], vectors[asked], np.full(len(asked), -np.inf), space, k)
        near = pa.StructArray.from_arrays([pa.array(found.score), pa.array(found.ids)], ["score", "vec_id"])
        edges = np.searchsorted(found.query, np.arange(len(asked) + 1)).astype(np.int32)
        box = np.concatenate([block.low.min(axis=0), block.high.max(axis=0)])
        return pa.table({
            "block": np.full(len(asked) + 1, rows["block"][0].as_py()),
            "query_id": pa.array([None, *ids[asked].tolist()], pa.int64()),
            "vector": pa.chunked_array([_packed(box[None]), _packed(vectors[asked])]),
            "near": pa.ListArray.from_arrays(np.concatenate([[0], edges]).astype(np.int32), near),
        })

    return run


def _route(space: Space, blocks: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> Callable[[Batches], Batches]:
    """Each query once for every other block that may hold a nearer neighbour."""
    width = len(space.directions) - 1

    def run(batches: Batches) -> Batches:
        for whole in batches:
            for at in range(0, whole.num_rows, QUERY_ROWS):
                batch = whole.slice(at, QUERY_ROWS)
                vectors = _unpacked(batch.column("vector"), width)
                bound = batch.column("bound").to_numpy()
                limit = space.reach * (np.square(vectors).sum(axis=1) + space.longest - 2 * bound)
                reached = _gaps(space.project(vectors, query=True), low, high) <= limit[:, None]
                reached &= batch.column("block").to_numpy()[:, None] != blocks
                for b in np.flatnonzero(reached.any(axis=0)):
                    row = np.flatnonzero(reached[:, b])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(row), blocks[b])), batch.column("query_id").take(row), _packed(vectors[row]), pa.array(bound[row])],
                        ["block", "vec_id", "vector", "bound"],
                    )

    return run


def _visit(space: Space, k: int) -> Callable[[Batches], Batches]:
    """Rows come by block, first its vectors (without bound), then the queries that visit it."""
    width = len(space.directions) - 1

    def run(batches: Batches) -> Batches:
        current, parts, block = None, [], None
        for whole in batches:
            keys, asks = whole.column("block").to_numpy(), whole.column("bound").is_valid().to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(2 * keys + asks, prepend=-1, append=-1))
            for start, stop in zip(edges[:-1], edges[1:]):
                if keys[start] != current:
                    current, parts, block = keys[start], [], None
                if not asks[start]:
                    parts.append(whole.slice(start, stop - start))
                    continue
                if block is None:
                    rows = pa.Table.from_batches(parts)
                    block, parts = _block(rows["vec_id"].to_numpy(), _unpacked(rows["vector"], width), space, k), []
                for at in range(start, stop, QUERY_ROWS):
                    batch = whole.slice(at, min(QUERY_ROWS, stop - at))
                    ids = batch.column("vec_id").to_numpy()
                    found = _search(block, ids, _unpacked(batch.column("vector"), width), batch.column("bound").to_numpy(), space, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[found.query]), pa.array(found.score), pa.array(found.ids)], ["query_id", "score", "vec_id"]
                    )

    return run


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, directions: int = DIRECTIONS, confidence: float = CONFIDENCE,
    block_rows: int = BLOCK_ROWS, seed: int = 42,
) -> DataFrame:
    """The ``k`` vectors (vec_id, embedding) with the largest inner product to each row where ``is_query`` holds.

    Returns query_id, rank from 1, vec_id and score (in double precision).
    Equal scores rank by vec_id. A query is not its own neighbour; with fewer
    than ``k`` others, all are returned. A true neighbour is found with a
    probability of at least ``confidence``.

    Vectors that are null, empty or zero, or hold a null or non-finite
    component, take no part. Shorter vectors count as if they ended in zeros.
    Of rows that share an id, that with the greatest vector counts; rows
    without an id are left out. An empty table gives no rows.

    Vectors are projected on ``directions`` (an even number) random normal
    directions, which keeps squared distances up to a chi-square factor. A
    kd-tree over the projections deals all vectors into blocks of about
    ``block_rows``; its cuts are placed by a sample of about ``SAMPLE``
    vectors. Cells of many vectors, such as copies, have several blocks. A
    query first searches the block that holds it, and then all others that
    the chi-square test cannot rule out by the neighbours found so far.
    """
    value = F.col("embedding").cast("array<double>")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = one_row_each(vectors.where(usable).select(
        F.col("vec_id").cast("long").alias("doc_id"), value.alias("text"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )).select(F.col("doc_id").alias("vec_id"), F.col("text").alias("vector"), "is_query")
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, width, longest = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(norm)).first()
    if not n:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))

    space = Space(np.random.default_rng(seed).standard_normal((width + 1, directions)), longest, chi_square_quantile(confidence, directions))
    every = max(1, n // SAMPLE)
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0).mapInArrow(_points(space), "point binary")
    points = _unpacked(sample.toArrow()["point"], directions)
    tree = _tree(points, math.ceil(math.log2(min(MAX_CELLS, max(1, n / block_rows)))))
    sizes = np.zeros(len(tree.axis) + 1, np.int64)
    for cell, size in rows.mapInArrow(_locate(space, tree, None), "cell long").groupBy("cell").count().collect():
        sizes[cell] = size
    most = 2 * max(block_rows, n // MAX_CELLS)
    first = np.append(0, np.cumsum(np.maximum(1, -(-sizes // most))))

    placed = rows.mapInArrow(_locate(space, tree, first), "block long, vec_id long, is_query boolean, vector binary")
    home = stored(placed.groupBy("block").applyInArrow(
        _home(space, k), "block long, query_id long, vector binary, near array<struct<score: double, vec_id: long>>"
    ), "home-blocks")
    boxes = home.where("query_id is null").select("block", "vector").toArrow()
    low, high = np.split(_unpacked(boxes["vector"], 2 * directions), 2, axis=1)
    queries = home.where("query_id is not null")
    bound = F.when(F.size("near") == k, F.try_element_at("near", F.lit(k))["score"]).otherwise(float("-inf"))
    routed = queries.select("block", "query_id", "vector", bound.alias("bound")).mapInArrow(
        _route(space, boxes["block"].to_numpy(), low, high, k), "block long, vec_id long, vector binary, bound double"
    )
    visits = placed.select("block", "vec_id", "vector", F.lit(None).cast("double").alias("bound")).union(routed)
    found = visits.repartition("block").sortWithinPartitions("block", F.col("bound").isNotNull()).mapInArrow(
        _visit(space, k), "query_id long, score double, vec_id long"
    ).union(queries.select("query_id", F.inline("near")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings to every twentieth one."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
