"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id per node of an undirected graph of columns a and b.

    Returns node and component_id for every node with an edge. Each pass hangs
    all larger neighbours of a node, and then the node's smaller ones, under
    their common minimum, so the number of passes grows with the logarithm of
    the longest chain. Minima are aggregated before the shuffle, so a node with
    millions of neighbours is no bottleneck. A table of edges without rows
    gives no rows.
    """
    def tops(links: DataFrame) -> DataFrame:
        return links.groupBy("a").agg(F.min("b").alias("top"))

    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = tops(both).select("a", F.least("a", "top").alias("top"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("top").alias("b"))
        hung = hung.where("a <> b").distinct()
        roots = tops(hung)
        joined = hung.join(roots, "a")
        links = stored(
            joined.select(F.col("b").alias("a"), F.col("top").alias("b")).where("a <> b")
            .union(roots.select("a", F.col("top").alias("b"))).distinct(),
            "links",
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component_id"))
    ).distinct()
