"""Prepare a training corpus: filter, deduplicate, decontaminate and mix documents.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.llm.decontamination import contaminated_words
from tabulary.llm.line_chunks import remove_repeated_chunks
from tabulary.llm.mixing import mix_sources
from tabulary.llm.near_duplicates import near_duplicate_groups
from tabulary.llm.quality import LEAST_WORDS, good_documents
from tabulary.llm.storage import stored, with_keys
from tabulary.sources.tables import read_table

KEY = "document_key"


def _by_key(keyed: DataFrame) -> DataFrame:
    """The same documents with their keys for ids."""
    return keyed.drop("doc_id").withColumnRenamed(KEY, "doc_id")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut line passages that earlier documents hold; documents of which too few words are left go."""
    cut = remove_repeated_chunks(docs)
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    left = cut.where((F.col("lines_removed") == 0) | (words >= LEAST_WORDS))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id of each near-duplicate group."""
    keyed = with_keys(docs, KEY)
    firsts = near_duplicate_groups(_by_key(keyed)).where("doc_id = component_id").select(F.col("doc_id").alias(KEY))
    return keyed.join(firsts, KEY, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    keyed = with_keys(docs, KEY)
    found = contaminated_words(_by_key(keyed), read_table(spark, tables_dir, "benchmark")).where("contaminated")
    return keyed.join(found.select(F.col("doc_id").alias(KEY)), KEY, "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring sources to their target weights: a row for each time that a document is taken."""
    keyed = with_keys(docs, KEY)
    taken = mix_sources(_by_key(keyed)).where("copies > 0").select(
        F.col("doc_id").alias(KEY), "size", "source_size", "target", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    )
    return keyed.join(taken, KEY).drop(KEY)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix from all documents; each stage's table is written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
