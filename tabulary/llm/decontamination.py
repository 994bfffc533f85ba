"""Find benchmark passages in documents by winnowed fingerprints.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.llm.storage import one_row_each, stored
from tabulary.sources.tables import read_table

WINDOW = 10
GRAM = 5
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str) -> Column:
    given = F.coalesce(text, F.lit(""))
    # lower() also changes letters beyond ASCII, but is much faster where there are none.
    small = F.when(F.octet_length(given) == F.length(given), F.lower(given)).otherwise(F.translate(given, _CAPITALS, _SMALL))
    return F.array_remove(F.split(small, _BREAK), "")


def _each(count: Column, f) -> Column:
    """f(0), f(1), ... f(count - 1); none if count is not positive."""
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), f)).otherwise(F.array())


def _grams(words: Column, size: int) -> Column:
    return _each(F.size(words) - size + 1, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))


def _lowest(grams: Column, count: int) -> Column:
    """Smallest of every ``count`` neighbouring gram hashes."""
    return _each(F.size(grams) - count + 1, lambda i: F.least(*[F.get(grams, i + k) for k in range(count)]))


def _whole(words: Column, size: int) -> Column:
    """Place and hash of every run of ``size`` words."""
    return F.transform(_grams(words, size), lambda h, i: F.struct(i.alias("start"), h.alias("whole"), F.lit(size).alias("length")))


def _item_windows(items: DataFrame, window: int, gram: int) -> DataFrame:
    """Each item's windows: fingerprint, hash of the whole window and length. A short item is one window."""
    words = items.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), _words("text").alias("words"))
    pairs = words.select("item_id", "words", _grams(F.col("words"), gram).alias("grams")).select(
        "item_id", _lowest(F.col("grams"), window - gram + 1).alias("f"), _whole(F.col("words"), window).alias("w")
    )
    out = pairs.select("item_id", F.explode_outer(F.arrays_zip("f", "w")).alias("x")).select(
        "item_id", F.col("x.f").alias("fingerprint"), "x.w.whole", "x.w.length"
    )
    for size in range(1, window):
        short = words.where(F.size("words") == size).select("item_id", F.explode_outer(_whole(F.col("words"), size)).alias("w"))
        out = out.union(short.select("item_id", F.col("w.whole").alias("fingerprint"), "w.whole", "w.length"))
    return out.where("whole is not null").distinct()


def contaminated_words(docs: DataFrame, items: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Words of documents (doc_id, text) that lie in passages of benchmark items (item_id, text).

    Letter case A-Z and punctuation don't count. A passage is a window of
    ``window`` consecutive item words, or a whole item that has fewer. Returns
    doc_id, n_words, n_hit (words in any occurrence), n_items (items with an
    occurrence), items_sha256 (of their sorted ids, joined by commas) and
    contaminated. Null texts have no words. Rows without an id are left out;
    of documents that share one, that with the greatest text counts.

    The smallest hash among a window's ``gram``-word sequences is its
    fingerprint, which neighbouring windows mostly share. Equal windows have
    equal fingerprints, so documents first look up only these. In documents
    with a hit, the search extends to whole windows. The items' table is
    written first; Spark then broadcasts it only if its size is within the
    session's limit and else joins by shuffle.
    """
    if not 1 <= gram <= window:
        raise ValueError("a window needs at least as many words as a gram")
    docs = one_row_each(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    known = stored(_item_windows(items, window, gram), "windows")
    short = sorted(r[0] for r in known.where(F.col("length") < window).select("length").distinct().collect())

    words = docs.select("doc_id", _words("text").alias("words"))
    prints = words.select("doc_id", "words", _grams(F.col("words"), gram).alias("grams")).select(
        "doc_id", F.size("words").alias("n_words"),
        F.array_distinct(F.concat(_lowest(F.col("grams"), window - gram + 1), *[_grams(F.col("words"), n) for n in short])).alias("prints"),
    )
    # The outer form keeps documents without windows, and Spark adds no filter that computes the arrays twice.
    points = prints.select("doc_id", "n_words", F.explode_outer("prints").alias("fingerprint"))
    held = stored(known.select("fingerprint").distinct().withColumn("held", F.lit(1)), "fingerprints")
    sizes = stored(
        points.join(held, "fingerprint", "left").groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.max("held").alias("held")),
        "sizes",
    )

    suspects = docs.join(stored(sizes.where("held = 1").select("doc_id"), "suspects"), "doc_id").select("doc_id", _words("text").alias("words"))
    runs = suspects.select("doc_id", F.explode_outer(F.concat(*[_whole(F.col("words"), n) for n in [*short, window]])).alias("w"))
    hits = runs.select("doc_id", "w.*").join(known.select("whole", "length", "item_id").distinct(), ["whole", "length"])
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
    found = hits.groupBy("doc_id").agg(spans.alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n"),
            F.greatest(a["end"], s["end"]).alias("end"),
        ),
    )["n"]
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return sizes.join(found.select("doc_id", covered.alias("n_hit"), "items"), "doc_id", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items_found), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contaminated_words(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
