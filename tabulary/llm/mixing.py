"""Mix documents of several sources to target weights by balanced sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulary.llm.storage import stored
from tabulary.llm.words import slices, split_words
from tabulary.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BLOCK = 5000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("source"), pa.array(split_words(batch.column("text")).counts(), pa.int64())],
            ["doc_id", "source", "size"],
        )


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Words to take from each source: source, source_size and target.

    Sources in code-point order, null last, get the weights in turn and share
    the size of the whole input. A target stops at ``most`` times its source's
    size; the excess goes to the other sources by weight until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    share = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    sources = stored(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", share), "sources"
    )
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, -1
    full = F.lit(False)
    while True:
        capped, taken, weight = sources.agg(
            F.count_if(full), F.sum(F.when(full, F.col("source_size") * most)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if capped == before or not weight:
            break
        level, before = (total - (taken or 0)) / weight, capped
        full = F.col("weight") * level >= F.col("source_size") * most
    target = F.when(full, F.col("source_size") * float(most)).otherwise(F.col("weight") * level)
    return sources.select("source", "source_size", target.alias("target"))


def cube_flight(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Move inclusion chances to 0 or 1 while their sum and their size-weighted sum stay.

    Three undecided documents at a time leave one direction that keeps both
    sums; following it to the nearest bound decides at least one of them. At
    most two documents stay undecided.
    """
    chance = chance.copy()
    live: list[int] = []
    for k in np.flatnonzero((chance > 0) & (chance < 1)):
        live.append(int(k))
        if len(live) < 3:
            continue
        a, b, c = (float(size[i]) for i in live)
        step = (c - b, a - c, b - a) if not a == b == c else (1.0, -1.0, 0.0)
        room = min(((1 - chance[i]) / s if s > 0 else -chance[i] / s) for i, s in zip(live, step) if s)
        for i, s in zip(live, step):
            moved = chance[i] + room * s
            chance[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        live = [i for i in live if 0 < chance[i] < 1]
    return chance


def _land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the last one or two documents of a source so that its size is nearest to the target."""
    left = np.flatnonzero((chance > 0) & (chance < 1))
    want = float((chance[left] * size[left]).sum())
    choices = [[(n >> k) & 1 for k in range(len(left))] for n in range(1 << len(left))]
    chance[left] = min(choices, key=lambda x: abs(float(np.dot(x, size[left])) - want)) if len(left) else 0
    return chance


def _fly(last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop(columns="part").sort_values(["draw", "doc_id", "size"], kind="stable")
        chance, size = block["chance"].to_numpy(), block["size"].to_numpy()
        chance = cube_flight(chance, size)
        return block.assign(chance=_land(chance, size) if last else chance)

    return run


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS, seed: int = 7, block: int = BLOCK
) -> DataFrame:
    """How often to take each document so that sources meet their targets.

    ``docs`` has doc_id, text and source. Returns doc_id, source, size (words; null text has
    none), source_size, target and copies. A source's documents all get the
    same expected number of copies, target / source_size: its whole part is
    certain, and the cube method draws the rest so that both the number of
    documents and the number of words stay close to expectation. Blocks of
    about ``block`` documents are balanced in parallel; each leaves two
    documents at most, which are balanced again among themselves. The draw
    depends only on ``seed`` and the documents' ids. Rows without a doc_id are
    left out, and rows that share one are drawn each for itself; sources without
    words take no words.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "source", "text")
    sizes = stored(docs.mapInArrow(_count, "doc_id long, source string, size long"), "sizes")
    rate = F.coalesce(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size")), F.lit(0.0))
    targets = stored(
        source_targets(sizes, weights, most).withColumn("rate", rate).withColumn("whole", F.floor(F.col("rate") + 1e-12).cast("int")),
        "targets",
    )

    def with_targets(rows: DataFrame) -> DataFrame:
        return rows.join(targets, rows["source"].eqNullSafe(targets["source"])).drop(targets["source"])

    draws = with_targets(sizes).select(
        "doc_id", "source", "size", F.greatest(F.lit(0.0), F.col("rate") - F.col("whole")).alias("chance"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    )
    decided = []
    open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
    while True:
        largest = draws.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        blocks = -(-largest // block)
        part = F.pmod(F.xxhash64(F.lit(len(decided)), "draw"), F.lit(max(1, blocks)))
        flown = stored(draws.withColumn("part", part).groupBy("source", "part").applyInPandas(_fly(blocks <= 1), draws.schema), "flown")
        decided.append(flown.where(~open_))
        if blocks <= 1:
            break
        draws = flown.where(open_)
    return with_targets(reduce(DataFrame.union, decided)).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + (F.col("chance") >= 1).cast("int")).alias("copies")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: words that it takes from each, repeats counted."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
