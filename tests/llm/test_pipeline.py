from pyspark.sql import functions as F

import corpus_pipeline
from tabulary.sources.tables import read_table


def test_stages_keep_columns_and_decide(spark, small):
    docs = read_table(spark, small, "documents")
    columns, counts = docs.columns, [docs.count()]
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, small).cache()
        counts.append(docs.count())
        assert docs.columns == columns or k == 4
    assert counts[0] > counts[1] >= counts[2] >= counts[3] >= counts[4] > 0
    rows = docs.groupBy("source").agg(F.sum("size").alias("taken"), F.first("target").alias("target")).collect()
    assert sum(r.taken for r in rows) > 0


def test_exact_copies_go_whole(spark):
    """No last line of a copy goes on as a document of its own."""
    texts = ["\n".join(f"text {k} line {n}" for n in range(2 + k % 9)) + "\n" * (k % 3) for k in range(60)]
    rows = [(k, text, len(text)) for k, text in enumerate(texts + texts)]
    left = corpus_pipeline.drop_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "")
    assert sorted(tuple(r) for r in left.collect()) == rows[: len(texts)]


def test_documents_that_share_an_id(spark, small):
    """Different texts under one id, or under none, are documents of their own in every stage."""
    words = [" ".join(f"w{k}x{n}" for n in range(60)) for k in range(12)]
    leaked = read_table(spark, small, "benchmark").first()
    passage = max((str(x) for x in leaked), key=len)
    rows = [(k // 2 if k < 8 else None, text, "web") for k, text in enumerate(words)]
    rows += [rows[0], rows[9], (0, words[1] + " more", "web"), (None, f"{passage} {passage}", "web"), (1, f"{passage} z", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs.where(~F.col("text").contains(passage)), small)
    texts = [r.text.removesuffix(" more") for r in kept.collect()]
    assert sorted(texts) == sorted(words)
    clean = corpus_pipeline.drop_contaminated(spark, docs, small)
    assert {r.text for r in clean.collect()} == {*words, words[1] + " more"}
    mixed = corpus_pipeline.mix(spark, docs, small)
    assert mixed.columns == [*docs.columns, "size", "source_size", "target", "copy"]
    assert mixed.select("source_size").first()[0] == sum(len(text.split()) for text in {r[1] for r in rows})
