"""Streaming upsert and run metrics on small made-up arrival files."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tabulary.streaming import tables
from tabulary.streaming.merge import start_upsert
from tabulary.streaming.metrics import read_run_metrics, start_run_metrics

T0 = dt.datetime(2032, 1, 1)


def _write_batches(spark, batches, schema):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part={i}")
    return folder


def test_upsert_keeps_newest_version_despite_late_rows(spark):
    schema = "k long, loaded_at timestamp, x string"
    # A newer version arrives first; the older one arrives late and must not win.
    batches = [
        [(1, T0 + dt.timedelta(days=2), "new"), (2, T0, "only")],
        [(1, T0, "old"), (1, T0, "old"), (3, T0, "three")],
        [(3, T0 + dt.timedelta(days=1), "three-v2"), (2, T0, "only")],
    ]
    source = _write_batches(spark, batches, schema)
    out = tempfile.mkdtemp(prefix="upsert-")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{source}/part=*")
    start_upsert(stream, f"{out}/table", f"{out}/cp", "k", "loaded_at", {"availableNow": True},
                 compact_every=2).awaitTermination()
    current = tables.read_current(spark, f"{out}/table", "k", "loaded_at", stream.schema)
    got = {r.k: r.x for r in current.collect()}
    assert got == {1: "new", 2: "only", 3: "three-v2"}
    # Running again from the same checkpoint processes nothing new and changes nothing.
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{source}/part=*")
    start_upsert(stream, f"{out}/table", f"{out}/cp", "k", "loaded_at", {"availableNow": True},
                 compact_every=2).awaitTermination()
    current = tables.read_current(spark, f"{out}/table", "k", "loaded_at", stream.schema)
    assert {r.k: r.x for r in current.collect()} == got
    assert sorted(tables.committed_batches(spark, f"{out}/table")) == [0, 1, 2]


def test_run_metrics_ignore_redelivered_scores(spark):
    schema = "score_id long, run_id string, label double, prediction double"
    batches = [
        [(1, "a", 0.0, 0.0), (2, "a", 1.0, 0.0)],
        [(2, "a", 1.0, 0.0), (3, "a", 1.0, 1.0), (4, "b", None, 1.0)],
        [(1, "a", 0.0, 0.0), (5, "b", 0.0, 1.0), (6, "c", None, 0.0)],
    ]
    source = _write_batches(spark, batches, schema)
    out = tempfile.mkdtemp(prefix="metrics-")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{source}/part=*")
    start_run_metrics(stream, f"{out}/table", f"{out}/cp", {"availableNow": True}).awaitTermination()
    table = read_run_metrics(spark, f"{out}/table")
    got = {r.run_id: r for r in table.collect()}
    assert (got["a"].n, got["a"].tp, got["a"].fp, got["a"].tn, got["a"].fn) == (3, 1, 1, 1, 0)
    assert abs(got["a"].accuracy - 2 / 3) < 1e-12
    assert (got["b"].n, got["b"].fn) == (1, 1)
    assert table.where(F.col("run_id") == "b").first().accuracy == 0.0
    assert (got["c"].n, got["c"].accuracy, got["c"].tp) == (0, None, 0)
