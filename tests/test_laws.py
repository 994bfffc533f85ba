"""Laws the entry points promise, checked on the small tables."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tabulary.plans import scores, stays


def test_feature_arrays_have_width_and_one_hot_blocks(spark, small):
    width = stays.feature_width(spark, small).first()
    feats = stays.assemble_features(spark, small)
    row = feats.select(
        F.size("features").alias("n"),
        F.aggregate(F.slice("features", 1, width.categorical_slots), F.lit(0.0), lambda a, b: a + b).alias("ones"),
    ).agg(F.min("n"), F.max("n"), F.min("ones"), F.max("ones")).first()
    assert tuple(row) == (width.width, width.width, 17.0, 17.0)
    assert stays.feature_slot_names(spark, small).count() == width.width


def test_split_sides_follow_the_key(spark, small):
    split = stays.train_test_split(spark, small)
    assert split.groupBy("stay_id").agg(F.count_distinct("side").alias("k")).where("k > 1").count() == 0
    counts = stays.preparation_counts(spark, small).first()
    assert counts.n_train + counts.n_test == counts.n_prepared == split.count()


def test_dictionary_counts_fall_with_index(spark, small):
    d = stays.category_dictionary(spark, small)
    w = Window.partitionBy("column_name").orderBy("category_index")
    rises = d.withColumn("prev", F.lag("n").over(w)).where(F.col("n") > F.col("prev")).count()
    assert rises == 0


def test_confusion_sums_and_recall_equals_accuracy(spark, small):
    acc = {r.run_id: (r.accuracy, r.n) for r in scores.accuracy(spark, small).collect()}
    rec = {r.run_id: r.weighted_recall for r in scores.weighted_recall(spark, small).collect()}
    sums = {r.run_id: r.s for r in scores.confusion_matrix(spark, small).groupBy("run_id").agg(F.sum("n").alias("s")).collect()}
    for run, (a, n) in acc.items():
        assert sums.get(run, 0) == n
        assert (a is None and rec[run] is None) or abs(a - rec[run]) < 1e-12


def test_quarantine_and_prepared_rows_cover_the_table(spark, small):
    kept = stays.drop_incomplete(spark, small).count()
    quarantined = stays.quarantine_incomplete_rows(spark, small).count()
    assert kept + quarantined == stays.row_count(spark, small).first().n_rows
