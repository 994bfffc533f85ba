"""Metric aggregates against hand-computed values."""

import pytest

from tabulary.operators import metrics


def _scored(spark, rows, schema="run_id string, label double, prediction double, raw_score double"):
    return spark.createDataFrame(rows, schema)


def test_weighted_metrics_small_case(spark):
    cells = [(0, 0)] * 5 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 2
    df = _scored(spark, [("r", float(a), float(p), 0.0) for a, p in cells])
    row = metrics.class_metrics(metrics.confusion(df)).first()
    assert row.accuracy == pytest.approx(0.7)
    assert row.weighted_recall == pytest.approx(0.7)
    assert row.weighted_precision == pytest.approx(0.695238, abs=1e-6)
    assert row.weighted_f1 == pytest.approx(0.690110, abs=1e-6)


def test_binary_counts_take_class_zero_as_positive(spark):
    cells = [(0, 0)] * 5 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 2
    df = _scored(spark, [("r", float(a), float(p), 0.0) for a, p in cells])
    counts = metrics.binary_counts(metrics.confusion(df))
    c = counts.first()
    assert (c.tp, c.fp, c.tn, c.fn) == (5, 2, 2, 1)
    r = metrics.binary_ratios(counts).first()
    assert r.precision == pytest.approx(5 / 7) and r.recall == pytest.approx(5 / 6)


def test_undefined_ratios_are_null(spark):
    df = _scored(spark, [("r", 1.0, 1.0, 0.0)] * 3)
    r = metrics.binary_ratios(metrics.binary_counts(metrics.confusion(df))).first()
    assert r.precision is None and r.recall is None and r.f1 is None and r.accuracy == 1.0


def test_auc_with_ties_counts_half(spark):
    pairs = [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.35), (1, 0.8), (0, 0.8)]
    df = _scored(spark, [("r", float(l), 0.0, s) for l, s in pairs])
    row = metrics.roc_auc(df).first()
    assert row.auc == pytest.approx(0.555556, abs=1e-6)
    assert (row.n_pos, row.n_neg) == (3, 3)
    assert metrics.roc_auc_binned(df).first().auc == pytest.approx(row.auc)


def test_auc_matches_brute_force_over_many_groups(spark):
    import random

    rng = random.Random(5)
    rows = [(f"g{g}", float(rng.random() < 0.4), 0.0, float(rng.randint(0, 30))) for g in range(3) for _ in range(300)]
    got = {r.run_id: r.auc for r in metrics.roc_auc(_scored(spark, rows), "run_id").collect()}
    for g in range(3):
        pos = [s for r, l, _, s in rows if r == f"g{g}" and l == 1.0]
        neg = [s for r, l, _, s in rows if r == f"g{g}" and l == 0.0]
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert got[f"g{g}"] == pytest.approx(wins / (len(pos) * len(neg)))


def test_auc_null_for_one_class(spark):
    df = _scored(spark, [("r", 1.0, 1.0, 0.3), ("r", 1.0, 0.0, 0.1)])
    assert metrics.roc_auc(df).first().auc is None


def test_regression_metrics(spark):
    df = spark.createDataFrame([("r", 1.0, 2.0), ("r", 2.0, 2.0), ("r", 3.0, 2.0), ("r", 6.0, 5.0)],
                               "run_id string, actual_los double, predicted_los double")
    row = metrics.regression_metrics(df).first()
    assert row.rmse == pytest.approx(0.866025, abs=1e-6)
    assert row.r2 == pytest.approx(0.785714, abs=1e-6)


def test_r2_null_for_constant_actual(spark):
    df = spark.createDataFrame([("r", 2.0, 1.0), ("r", 2.0, 3.0)], "run_id string, actual_los double, predicted_los double")
    assert metrics.regression_metrics(df).first().r2 is None


def test_running_totals_across_many_ranges(spark):
    import random

    rng = random.Random(11)
    rows = [("hot" if i % 3 else f"g{i % 5}", float(rng.randint(0, 200)), rng.randint(0, 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, score double, v long")
    got = metrics.running_totals(df, "grp", "score", ["v"], partitions=7).collect()
    for r in rng.sample(got, 50):
        want = sum(v for g, s, v in rows if g == r.grp and s < r.score)
        ties_before = [v for g, s, v in rows if g == r.grp and s == r.score]
        # Rows with equal scores are summed in some order; the result lies in that window.
        assert want <= r.v_before <= want + sum(ties_before) - r.v
