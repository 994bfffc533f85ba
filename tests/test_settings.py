"""Job settings, large dictionaries and exports, on made-up rows."""

from pyspark.sql import functions as F

from tabulary.operators.encoding import count_categories, list_categories
from tabulary.operators.preparation import prepare_table
from tabulary.operators.roles import Roles
from tabulary.plans.jobs import run_export_job, run_job
from tabulary.sources.delimited import read_delimited, write_delimited

SCHEMA = "id long, c string, x string, y string"
ROLES = Roles(key="id", label="y", numeric=["x"], categorical=["c"], positions={"id": 0, "c": 1, "x": 2, "y": 3})


def rows(n):
    return [(k, "ab"[k % 2], "-" if k % 10 == 0 else str(k % 7), str(int(k % 7 > 3))) for k in range(n)]


def test_dictionary_of_many_values(spark):
    df = spark.range(4500).select(F.concat(F.lit("v"), (F.col("id") % 1500 + F.when(F.col("id") < 5, 7).otherwise(0)) % 1500).alias("c"))
    counts = {}
    for r in df.collect():
        counts[r.c] = counts.get(r.c, 0) + 1
    found = list_categories(df, ["c"], [3]).orderBy("category_index").collect()
    assert [(r.value, r.n) for r in found] == sorted(counts.items(), key=lambda x: (-x[1], x[0]))
    assert [r.category_index for r in found] == list(range(len(counts)))
    assert count_categories(df, ["c"]) == {"c": len(counts)}


def test_rows_with_nulls_stay_without_dropping(spark):
    df = spark.createDataFrame([(1, "a", "1", "1"), (2, None, None, "0"), (3, "b", "x", "0"), (4, "b", "2", "1")], SCHEMA)
    table, _ = prepare_table(df, ROLES, drop=False)
    found = {r.id: (r.Vector_c, r.x) for r in table.collect()}
    assert found == {1: ([0.0, 1.0], 1.0), 2: (None, None), 3: ([1.0, 0.0], None), 4: ([1.0, 0.0], 2.0)}
    assert table.schema["Vector_c"].metadata == {"values": ["b", "a"]}


def test_export_keeps_empty_text_apart_from_null(spark, tmp_path):
    data = [(1, "", None, " "), (2, 'q"q', "a\nb", ","), (3, None, "", "\t")]
    write_delimited(spark.createDataFrame(data, SCHEMA).coalesce(1), f"{tmp_path}/e", file_records=1)
    found = read_delimited(spark, f"{tmp_path}/e", multiline=True)
    assert {(int(r.id), r.c, r.x, r.y) for r in found.collect()} == set(data)
    assert len(list((tmp_path / "e").glob("part-*"))) == 3


def test_split_unknown_and_headerless_export(spark, tmp_path):
    df = spark.createDataFrame(rows(400), SCHEMA)
    half = run_job(df, ROLES, "logistic_regression", f"{tmp_path}/half", train_weight=0.5, seed=3, unknown="-").report.first()
    assert half.n_prepared == 400 and 150 < half.n_train < 250
    plain = run_job(df, ROLES, "logistic_regression", f"{tmp_path}/plain").report.first()
    assert plain.n_prepared == 360 and plain.n_train > 300
    df.write.csv(f"{tmp_path}/bare")
    layouts = spark.createDataFrame(
        [("l", k, c, r) for k, (c, r) in enumerate([("id", "key"), ("c", "categorical"), ("x", "numeric"), ("y", "label")])],
        "layout string, position int, column_name string, role string",
    )
    bare = run_export_job(spark, f"{tmp_path}/bare", layouts, "l", "logistic_regression", f"{tmp_path}/out", header=False)
    assert bare.report.first().n_raw == 400


def test_other_learners_separate_simple_classes(spark, tmp_path):
    df = spark.createDataFrame([r for r in rows(400) if r[2] != "-"], SCHEMA)
    for name in ("decision_tree", "linear_svm", "mlp_classifier"):
        result = run_job(df, ROLES, name, f"{tmp_path}/{name}")
        scored = result.scored.collect()
        assert scored and all(r.prediction in (0.0, 1.0) for r in scored)
        assert all((r.probability is None) == (name == "linear_svm") for r in scored)
        assert result.report.first().accuracy > 0.8
    fitted = run_job(df, ROLES, "linear_regression", f"{tmp_path}/linear", report="regression").report.first()
    assert fitted.rmse < 0.5
