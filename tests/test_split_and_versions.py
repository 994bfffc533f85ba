"""Hash split, latest versions, key duplicates and cardinality estimates."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tabulary.functions.hashing import TRAIN_THRESHOLD
from tabulary.operators.quality import approx_cardinality, key_duplicates
from tabulary.operators.split import random_side, side_column
from tabulary.operators.versions import latest_versions, merge_versions, version_changes


def _expected_side(key: int) -> str:
    h = int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16)
    return "train" if h < TRAIN_THRESHOLD else "test"


def test_hash_split_matches_md5_rule_under_any_partitioning(spark):
    keys = list(range(1000, 1400))
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    for parts in (1, 7):
        got = {r.k: r.side for r in df.repartition(parts).select("k", side_column(F.col("k")).alias("side")).collect()}
        assert got == {k: _expected_side(k) for k in keys}
    assert TRAIN_THRESHOLD == 3865470566


def test_random_side_puts_each_row_on_one_side(spark):
    df = spark.range(20000).select(random_side(42).alias("side"))
    counts = {r.side: r["count"] for r in df.groupBy("side").count().collect()}
    assert sum(counts.values()) == 20000
    assert abs(counts["train"] / 20000 - 0.9) < 4 * (0.09 / 20000) ** 0.5


def test_latest_versions_and_idempotent_merge(spark):
    rows = [(1, 10, "a"), (1, 20, "b"), (1, 20, "b"), (2, 5, "c"), (3, 7, None)]
    df = spark.createDataFrame(rows, "k long, v long, x string")
    expect = {(1, 20, "b"), (2, 5, "c"), (3, 7, None)}
    assert {tuple(r) for r in latest_versions(df, "k", "v").collect()} == expect
    once = merge_versions(None, df, "k", "v")
    twice = merge_versions(once, df, "k", "v")
    late_first = merge_versions(df.where("v >= 20"), df.where("v < 20"), "k", "v")
    assert {tuple(r) for r in twice.collect()} == expect == {tuple(r) for r in late_first.collect()}


def test_key_duplicates(spark):
    rows = [(1, 10, "a"), (1, 10, "a"), (2, 5, "c"), (2, 6, "d"), (3, 1, None), (3, 1, None), (4, 1, "x")]
    df = spark.createDataFrame(rows, "k long, v long, x string")
    got = {r.k: (r.n_rows, r.n_versions, r.all_identical) for r in key_duplicates(df, "k", "v").collect()}
    assert got == {1: (2, 1, True), 2: (2, 2, False), 3: (2, 1, True)}


def test_null_positions_are_not_confused(spark):
    # Two versions whose non-null values are equal but sit in different columns.
    df = spark.createDataFrame([(1, 1, "a", None), (1, 2, None, "a")], "k long, v long, x string, y string")
    assert key_duplicates(df, "k", "v").first().all_identical is False


def test_approx_cardinality_exact_for_small_columns(spark):
    df = spark.range(5000).select(
        (F.col("id") % 97).cast("string").alias("small"), F.col("id").cast("string").alias("wide")
    )
    got = {r.column_name: r.approx_distinct for r in approx_cardinality(df).collect()}
    assert got["small"] == 97
    assert got["wide"] == pytest.approx(5000, rel=0.05)


def test_version_changes_replay_to_the_latest_version(spark):
    rows = [(1, 1, "a", None), (1, 3, "A", "?"), (1, 3, "A", "?"), (1, 2, "a", "?"), (1, 4, "A", None), (2, 9, None, "x"), (2, 9, None, "x")]
    found = version_changes(spark.createDataFrame(rows, "k long, v int, `a b` string, c string"), "k", "v", ["a b", "c"]).collect()
    assert sorted(map(tuple, found)) == [(1, 2, "c", None, "?"), (1, 3, "a b", "a", "A"), (1, 4, "c", "?", None)]
