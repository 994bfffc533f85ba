"""Comparisons of runs against plain Python over the same small rows."""

import random

import pytest

from tabulary.operators import metrics, run_analysis

LABELS, SCORES = [0.0, 0.0, 1.0, None], [0.1, 0.25, 0.25, 0.5, 0.9, None, float("nan")]


@pytest.fixture(scope="module")
def rows():
    """Made-up scores with ties, missing values, one run without label 1 and one without probabilities."""
    pick = random.Random(9)
    out = []
    for run in ("a", "b", "no positives", "no probabilities"):
        for stay in range(120):
            label = pick.choice(LABELS)
            out.append((
                run, stay, 0.0 if run == "no positives" and label else label,
                None if run == "no probabilities" else pick.choice(SCORES), float(pick.randint(0, 1)), float(pick.randint(0, 9)),
                pick.choice(["x", "X", "?", None]), "same", pick.choice(LABELS),
            ))
    return out


@pytest.fixture(scope="module")
def scores(spark, rows):
    return spark.createDataFrame(
        rows, "run_id string, stay_id long, label double, probability double, prediction double, raw_score double, "
        "site string, `odd name` string, current_label double",
    )


def auc(rows):
    wins = [(p > n) + (p == n) / 2 for p, x in rows if x == 1 for n, y in rows if y == 0]
    return pytest.approx(sum(wins) / len(wins)) if wins else None


def mean(values):
    return pytest.approx(sum(values) / len(values)) if values else None


def test_best_threshold(scores, rows):
    expected = {}
    for run in ("a", "b"):
        used = [r for r in rows if r[0] == run and r[2] is not None and r[3] is not None and r[3] == r[3]]
        positives = sum(r[2] == 1 for r in used)
        stored = 2 * sum(r[2] == r[4] == 1 for r in used) / (sum(r[4] == 1 for r in used) + positives)
        rated = []
        for t in {r[3] for r in used}:
            hits, flagged = sum(r[3] >= t and r[2] == 1 for r in used), sum(r[3] >= t for r in used)
            rated.append((2 * hits / (flagged + positives), t, hits / flagged, hits / positives))
        f1, *rest = max(rated)
        expected[run] = (rest[0], f1, *rest[1:], stored, len(used))
    found = {r.run_id: tuple(r)[1:] for r in run_analysis.best_threshold(scores).collect()}
    assert found == {run: pytest.approx(e) for run, e in expected.items()}


def test_subgroups(scores, rows):
    found = run_analysis.subgroup_quality(scores, ["site", "odd name"]).collect()
    assert len(found) == 4 * (4 + 1)
    for r in found:
        own = [x for x in rows if x[0] == r.run_id and x[2] is not None and x[6 if r.column_name == "site" else 7] == r.value]
        assert (r.n, r.n_pos) == (len(own), sum(x[2] == 1 for x in own))
        assert r.accuracy == mean([x[2] == x[4] for x in own])
        assert r.recall_pos == mean([x[4] for x in own if x[2] == 1])
        assert r.auc == auc([(x[5], x[2]) for x in own])


def test_label_changes(scores, rows):
    for r in run_analysis.label_changes(scores).collect():
        own = [(x[2], x[8], x[4], x[5]) for x in rows if x[0] == r.run_id]
        assert r.n == len(own)
        assert r.n_changed == sum(None not in x[:2] and x[0] != x[1] for x in own)
        assert (r.n_filled, r.n_lost) == (sum(x[0] is None is not x[1] for x in own), sum(x[1] is None is not x[0] for x in own))
        assert r.accuracy_stored == mean([x[0] == x[2] for x in own if x[0] is not None])
        assert r.accuracy_current == mean([x[1] == x[2] for x in own if x[1] is not None])
        assert (r.auc_stored, r.auc_current) == (auc([(x[3], x[0]) for x in own]), auc([(x[3], x[1]) for x in own]))


def test_unchanged_labels_give_equal_metrics(scores):
    for r in run_analysis.label_changes(scores.withColumn("current_label", scores.label)).collect():
        assert (r.n_changed, r.n_filled, r.n_lost) == (0, 0, 0)
        assert (r.accuracy_stored, r.auc_stored) == (r.accuracy_current, r.auc_current)


def test_paired_outcomes(spark):
    # "é" sorts after "z"; unit 3 has one answer only, and "lone" shares no unit.
    right = {("z", 1): True, ("é", 1): False, ("B", 1): True, ("z", 2): True, ("é", 2): True, ("z", 3): False, ("lone", 4): True}
    df = spark.createDataFrame([(*k, v) for k, v in right.items()], "run_id string, unit long, right boolean")
    assert sorted(map(tuple, run_analysis.paired_outcomes(df, "unit").collect())) == [
        ("B", "z", 1, 1, 0, 0, 0, None), ("B", "é", 1, 0, 1, 0, 0, 1.0), ("z", "é", 2, 1, 1, 0, 0, 1.0),
    ]


def test_intervals_without_enough_rows(spark):
    """One label-1 row gives an AUC but no error; runs without a usable row are left out."""
    rows = [("one", 1.0, 2.0), ("one", 0.0, 1.0), ("one", 0.0, 2.0), ("single class", 0.0, 1.0), ("unusable", None, 1.0), ("unusable", 1.0, float("nan"))]
    found = metrics.auc_intervals(spark.createDataFrame(rows, "run_id string, label double, raw_score double")).collect()
    assert {tuple(r) for r in found} == {("one", 1, 2, 0.75, None, None, None), ("single class", 0, 1, None, None, None, None)}


def test_sides_of_runs(spark):
    """Sides other than train and test count as unlogged; a side without rows has no accuracy."""
    rows = [("a", "m", side, label, 1.0, 0.5) for side, label in [("train", 1.0), ("train", 0.0), ("Test", 1.0), (None, 0.0), ("train", None)]]
    schema = "run_id string, model string, side string, label double, prediction double, raw_score double"
    assert tuple(run_analysis.side_quality(spark.createDataFrame(rows, schema)).first()) == ("a", "m", 2, 0, 2, 0.5, None, 0.5, None)
