import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulary.llm.nearest_vectors import _tree, chi_square_quantile, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, k):
    """All pairs; copies of a vector have equal scores."""
    usable = [(i, np.array(v, np.float64)) for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    width = max(len(v) for _, v in usable)
    ids = np.array([i for i, _ in usable])
    vectors = np.array([np.pad(v, (0, width - len(v))) for _, v in usable])
    for i, q in zip(ids, vectors):
        if i % 5 == 0:
            scores = (vectors * q).sum(axis=1)
            order = [r for r in np.lexsort((ids, -scores)) if ids[r] != i][:k]
            yield from ((i, rank, ids[r], scores[r]) for rank, r in enumerate(order, 1))


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors of several lengths and norms: clusters, a third equal to one another, and unusable ones."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[rng.integers(12)] * rng.uniform(0.5, 2) + rng.normal(size=16) * 0.3) for _ in range(900)]
    vectors += [centres[0]] * 500
    values = [v.astype(np.float32).tolist() for v in vectors] + [[1.0, 2.0], [3.0]]
    values += [None, [], [0.0] * 16, [None] + [1.0] * 15, [math.nan] * 16, [math.inf] + [1.0] * 15]
    return [(int(i), v, "clash") for i, v in zip(rng.permutation(len(values)), values)]


@pytest.mark.parametrize("block_rows", [4096, 50])
def test_neighbours_match_all_pairs(spark, rows, block_rows):
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, k=10, block_rows=block_rows).collect()
    expected = list(brute(rows, 10))
    assert {(r.query_id, r["rank"]) for r in found} == {e[:2] for e in expected}
    scores = {(q, v): s for q, _, v, s in expected}
    right = [r for r in found if (r.query_id, r.vec_id) in scores]
    assert len(right) >= 0.95 * len(expected)
    assert all(r.score == pytest.approx(scores[r.query_id, r.vec_id], rel=1e-12) for r in right)
    assert [tuple(r)[:2] for r in sorted(found)] == [tuple(r)[:2] for r in sorted(found, key=lambda r: (r.query_id, -r.score, r.vec_id))]


def test_few_vectors(spark, rows):
    table = spark.createDataFrame([(0, [1.0, 0.0], ""), (5, [0.0, 2.0], ""), (7, [1.0, 1.0], "")], SCHEMA)
    found = nearest_vectors(table.union(table), F.col("vec_id") % 5 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 7, 1.0), (0, 2, 5, 0.0), (5, 1, 7, 2.0), (5, 2, 0, 0.0)]
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0
    assert nearest_vectors(table, F.lit(False)).count() == 0
    assert nearest_vectors(table.where("vec_id = 0"), F.lit(True)).count() == 0


def test_quantile():
    assert chi_square_quantile(0.95, 2) == pytest.approx(-2 * math.log(0.05))
    draws = np.square(np.random.default_rng(1).normal(size=(200_000, 8))).sum(axis=1)
    assert np.mean(draws <= chi_square_quantile(0.9, 8)) == pytest.approx(0.9, abs=0.01)


def test_tree_deals_points_evenly():
    points = np.random.default_rng(2).normal(size=(4000, 3))
    assert np.ptp(np.bincount(_tree(points, 4).cells(points), minlength=16)) <= 16
    assert set(_tree(points, 0).cells(points)) == {0}
    assert len(set(_tree(points[:1].repeat(50, axis=0), 3).cells(points[:1].repeat(50, axis=0)))) == 1
