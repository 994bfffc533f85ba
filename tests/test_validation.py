"""Tuning, backtests, overlap, drift and importance on small made-up exports, against plain Python."""

import datetime
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabulary.operators.drift import class_shares, drift_report
from tabulary.operators.models import column_importance, logistic_regression, random_forest
from tabulary.operators.preparation import fit_preparation
from tabulary.operators.roles import roles_from_positions
from tabulary.plans import jobs, validation
from tabulary.workspace import run_dir

UTC = datetime.timezone.utc
SCHEMA = "id long, colour string, x string, z string, label string, happened timestamp, loaded timestamp, patient long"


def auc(rows):
    wins = [(p > n) + (p == n) / 2 for p, x in rows if x == 1 for n, y in rows if y == 0]
    return sum(wins) / len(wins)


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: the label follows x and the colour; the first half-year has one class only."""
    pick, start, out = random.Random(12), datetime.datetime(2031, 1, 1, tzinfo=UTC), []
    for i in range(900):
        happened = start + datetime.timedelta(days=pick.randrange(730), hours=pick.randrange(24))
        colour, x = pick.choice(["red", "blue", "green"]), pick.uniform(-2, 8)
        label = "0" if happened < datetime.datetime(2031, 7, 1, tzinfo=UTC) else str(int(x + 2 * (colour == "red") + pick.gauss(0, 1.5) > 5))
        loaded = happened + datetime.timedelta(days=pick.choice([1, 1, 1, 150]))
        out.append((i, colour, "n/a" if i % 50 == 0 else f"{x:.3f}", str(pick.randint(0, 9)), label, happened, loaded, pick.randrange(300)))
    return out + out[:20]


@pytest.fixture(scope="module")
def raw(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def roles(raw):
    return roles_from_positions(raw.columns, key=0, label=4, numeric=[2, 3], categorical=[1])


def test_tuning(spark, raw, roles):
    out = run_dir(spark, "tuning-test")
    table = {r.penalty: r for r in validation.tune_penalty(raw, roles, out, penalties=(0.01, 50.0)).collect()}
    prepared = jobs.assembled_rows(fit_preparation(raw, roles), raw).withColumn(
        "fold", F.conv(F.substring(F.md5(F.concat(F.lit("43:"), "id")), 1, 8), 16, 10).cast("long") % 3
    ).persist()
    train, test = prepared.where("_side = 'train'"), prepared.where("_side = 'test'")

    def quality(penalty, fitted, scored):
        model = logistic_regression("label", regParam=penalty).fit(fitted)
        return auc([(r.s[1], r.label) for r in model.transform(scored).select(vector_to_array("rawPrediction").alias("s"), "label").collect()])

    for penalty, row in table.items():
        means = [quality(penalty, train.where(F.col("fold") != f), train.where(F.col("fold") == f)) for f in range(3)]
        assert row.mean_auc == pytest.approx(sum(means) / 3, abs=1e-6)
        assert (row.n_train, row.n_test) == (train.count(), test.count())
    chosen = max(table.values(), key=lambda r: (r.mean_auc, r.penalty))
    assert [r.chosen for r in table.values()].count(True) == 1 and chosen.chosen
    assert chosen.test_auc == pytest.approx(quality(chosen.penalty, train, test), abs=1e-6)
    assert all(r.test_auc is None for r in table.values() if not r.chosen)
    saved = PipelineModel.load(f"{out}/model").transform(raw.where("x <> 'n/a'").drop("label"))
    assert saved.where("prediction is not null").count() == raw.where("x <> 'n/a'").count()


def test_backtest(spark, raw, roles, rows):
    out = run_dir(spark, "backtest-test")
    report = {r.period_start: r for r in validation.backtest(raw, roles, "happened", "loaded", out).collect()}
    starts = [datetime.date(2031, 1, 1), datetime.date(2031, 7, 1), datetime.date(2032, 1, 1), datetime.date(2032, 7, 1)]
    assert sorted(report) == starts
    used = [r for r in rows if r[2] != "n/a"]
    for start, end in zip(starts, [*starts[1:], datetime.date(2033, 1, 1)]):
        test, row = [r for r in used if start <= r[5].date() < end], report[start]
        assert row.n_train == sum(max(r[5], r[6]).date() < start for r in used)
        assert (row.n_test, row.n_test_pos) == (len(test), sum(r[4] == "1" for r in test))
        scored = spark.read.parquet(f"{out}/scored/period_start={start}").collect()
        assert len(scored) == len(test)
        if start < starts[2]:
            # Only label 0 was known before.
            assert (row.auc, row.accuracy) == (None, None)
        else:
            assert row.auc == pytest.approx(auc([(r.raw_score, r.label) for r in scored])) and row.auc > 0.8
            assert row.accuracy == pytest.approx(sum(r.prediction == r.label for r in scored) / len(scored))


def test_half_years_do_not_follow_the_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        times = [datetime.datetime(2031, 6, 30, 23, 59, tzinfo=UTC), datetime.datetime(2031, 7, 1, tzinfo=UTC), datetime.datetime(1969, 12, 31, 23, tzinfo=UTC)]
        df = spark.createDataFrame([(t,) for t in times], "t timestamp").select(validation.half_year(F.col("t")).alias("d"))
        assert [r.d for r in df.collect()] == [datetime.date(2031, 1, 1), datetime.date(2031, 7, 1), datetime.date(1969, 7, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_subject_overlap(spark, rows):
    split = [(r[7], "test" if r[0] % 4 == 0 else "train") for r in rows] + [(1000, "train")] * 50 + [(None, "train"), (None, "test")]
    found = {r.side: tuple(r)[1:] for r in validation.subject_overlap(spark.createDataFrame(split, "who long, side string"), "who").collect()}
    sides = defaultdict(set)
    for who, side in split:
        sides[who].add(side)
    shared = {who for who, s in sides.items() if len(s) == 2}
    for side in ("train", "test"):
        own = [who for who, s in split if s == side]
        assert found[side] == (len(own), len(set(own)), len(shared), sum(who in shared for who in own))
    one_sided = validation.subject_overlap(spark.createDataFrame([(1, "train")], "who long, side string"), "who").collect()
    assert sorted(map(tuple, one_sided)) == [("test", 0, 0, 0, 0), ("train", 1, 1, 0, 0)]


def test_drift(spark, raw, roles, rows):
    same = drift_report(class_shares(raw, raw, roles), roles).collect()
    assert [(r.share_distance, r.moved) for r in same] == [(0, False)] * 3
    new = spark.createDataFrame([("mauve", "?", "9"), ("red", None, "nan"), (None, "4", "5"), ("red", "-1", "inf")], "colour string, x string, z string")
    found = {r.column_name: r for r in drift_report(class_shares(raw, new, roles), roles).collect()}
    n = len(rows)
    red = sum(r[1] == "red" for r in rows) / n
    assert found["colour"].share_distance == pytest.approx((abs(red - 0.5) + (1 - red) + 0.5) / 2) and found["colour"].moved
    values = [float(r[2]) for r in rows if r[2] != "n/a"]
    assert found["x"].known_mean == pytest.approx(sum(values) / len(values)) and found["x"].new_mean == 1.5
    negative, bad = sum(v < 0 for v in values) / n, 1 - len(values) / n
    # The new cells of x are one each of: unknown, null, positive and negative.
    assert found["x"].share_distance == pytest.approx((0.25 + 0.25 + abs(len(values) / n - negative - 0.25) + abs(negative - 0.25) + bad) / 2)
    assert found["z"].new_mean == 7.0
    none = drift_report(class_shares(raw, new.limit(0), roles), roles).collect()
    assert [(r.share_distance, r.new_mean, r.moved) for r in none] == [(None, None, False)] * 3


def test_importance_follows_the_saved_trees(spark, raw, roles):
    prep = fit_preparation(raw, roles)
    model = random_forest("label", numTrees=4).fit(jobs.assembled_rows(prep, raw).where("_side = 'train'"))
    path = f"{run_dir(spark, 'forest-test')}/model"
    model.write().save(path)
    gains = defaultdict(Counter)
    for r in spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect():
        if r.split.featureIndex >= 0:
            gains[r.treeID][r.split.featureIndex] += r.gain * sum(r.impurityStats)
    names = ["colour"] * 3 + ["x", "z"]
    expected = Counter()
    for tree in gains.values():
        for slot, gain in tree.items():
            expected[names[slot]] += gain / sum(tree.values())
    found = column_importance(model.featureImportances, {"colour": 3, "x": 1, "z": 1})
    assert found == {c: pytest.approx(v / sum(expected.values())) for c, v in expected.items()}
    assert math.isclose(sum(found.values()), 1)
