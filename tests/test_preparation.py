"""Cleaning and encoding on the small hand-made export of the workflow's docs.

Roles: key 0, categorical 1, numeric 2 and 3, label 4.
"""

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabulary.operators import cleaning
from tabulary.operators.encoding import fit_dictionaries
from tabulary.operators.preparation import fit_preparation, prepare_table
from tabulary.operators.roles import LayoutError, roles_from_positions

ROWS = [
    ("1", "red", "1.5", "10", "1", "a"),
    ("2", "blue", "?", "20", "0", "b"),
    ("3", "red", "-3", "30", "?", "c"),
    ("4", "green", None, "40", "1", "d"),
    ("5", "blue", "abc", "50", "0", "e"),
    ("6", "?", "1e2", "-1", "1", None),
    ("7", "red", "NaN", "70", "0", "g"),
    ("8", "green", "2", "80", "-1", "h"),
]
SCHEMA = "id string, colour string, x string, z string, label string, unused string"


def _edge(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return df, roles_from_positions(df.columns, key=0, label=4, numeric=[2, 3], categorical=[1])


def test_dictionary_order_and_dropped_rows(spark):
    df, roles = _edge(spark)
    dicts = fit_dictionaries(df, roles.categorical)
    assert dicts.labels == [["red", "blue", "green", "?"]]
    prepared = cleaning.drop_incomplete(cleaning.project_roles(df, roles))
    assert sorted(r.id for r in prepared.collect()) == ["1", "2", "3", "6", "8"]


def test_features_of_prepared_rows(spark):
    df, roles = _edge(spark)
    prep = fit_preparation(df, roles)
    out = prep.assemble(prep.transform(df)).select("id", vector_to_array("features").alias("f"), "label")
    got = {r.id: (r.f, r.label) for r in out.collect()}
    assert got == {
        "1": ([1.0, 0.0, 0.0, 0.0, 1.5, 10.0], 1.0),
        "2": ([0.0, 1.0, 0.0, 0.0, 0.0, 20.0], 0.0),
        "3": ([1.0, 0.0, 0.0, 0.0, -3.0, 30.0], 0.0),
        "6": ([0.0, 0.0, 0.0, 1.0, 100.0, -1.0], 1.0),
        "8": ([0.0, 0.0, 1.0, 0.0, 2.0, 80.0], -1.0),
    }


def test_kept_rows_match_each_number_once(spark, capsys):
    df, roles = _edge(spark)
    prep = fit_preparation(df, roles)
    capsys.readouterr()
    prep.transform(df).explain()
    assert capsys.readouterr().out.count("RLIKE") == len(roles.numeric + [roles.label])


def test_nonnegative_projection_clamps_numerics_not_label(spark):
    df, roles = _edge(spark)
    out = {r.id: r for r in cleaning.project_roles(df, roles, nonnegative=True).collect()}
    assert out["3"].x == 0.0 and out["6"].z == 0.0 and out["8"].label == -1.0


def test_prepare_table_arrays_sum_to_one(spark):
    df, roles = _edge(spark)
    table, dicts = prepare_table(df, roles)
    sums = [r[0] for r in table.select(F.aggregate("Vector_colour", F.lit(0.0), lambda a, b: a + b)).collect()]
    assert sums == [1.0] * 5 and dicts.width() == 4


def test_quarantine_and_drop_partition_the_rows(spark):
    df, roles = _edge(spark)
    kept = cleaning.drop_incomplete_raw(df, roles).count()
    assert kept == cleaning.drop_incomplete(cleaning.project_roles(df, roles)).count()
    q = cleaning.quarantine_raw(df, roles).collect()
    assert kept + len(q) == len(ROWS)
    assert {r.id: r.first_bad_column for r in q} == {"4": "x", "5": "x", "7": "x"}


def test_layout_validation(spark):
    cols = ["a", "b", "c"]
    roles = roles_from_positions(cols, key=0, label=2, numeric=[1], categorical=[])
    assert roles.key == "a" and roles.label == "c" and roles.numeric == ["b"]
    for bad in (dict(key=0, label=0, numeric=[1], categorical=[]), dict(key=0, label=5, numeric=[], categorical=[])):
        try:
            roles_from_positions(cols, **bad)
        except LayoutError:
            continue
        raise AssertionError(f"layout {bad} was accepted")


def _layout(spark, rows):
    return spark.createDataFrame(rows, "layout string, position int, column_name string, role string")


def test_resolve_layout_checks_names_and_roles(spark):
    from tabulary.operators.roles import resolve_layout

    df, _ = _edge(spark)
    good = [("t", 0, "id", "key"), ("t", 1, "colour", "categorical"), ("t", 2, "x", "numeric"),
            ("t", 3, "z", "numeric"), ("t", 4, "label", "label"), ("t", 5, "unused", "unused")]
    roles = resolve_layout(_layout(spark, good), "t", df)
    assert (roles.key, roles.label, roles.numeric, roles.categorical) == ("id", "label", ["x", "z"], ["colour"])
    assert roles.check_order == ["id", "colour", "x", "z", "label"]
    renamed = [r if r[1] != 2 else ("t", 2, "y", "numeric") for r in good]
    two_keys = [r if r[1] != 3 else ("t", 3, "z", "key") for r in good]
    outside = good + [("t", 9, "extra", "numeric")]
    for rows in (renamed, two_keys, outside):
        with pytest.raises(LayoutError):
            resolve_layout(_layout(spark, rows), "t", df)
    with pytest.raises(LayoutError):
        resolve_layout(_layout(spark, good), "missing", df)
