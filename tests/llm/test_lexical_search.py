import math
import random
import re
from collections import Counter

import pytest

from tabulary.llm import lexical_search
from tabulary.llm.lexical_search import rank_documents

DOCS = "doc_id long, text string, item_id string, score int"
ITEMS = "item_id long, text string, doc_id int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs, items, top):
    counts = {doc: Counter(terms(text)) for doc, text, *_ in docs if terms(text)}
    n_docs, n_terms = len(counts), sum(c.total() for c in counts.values())
    for item, text, *_ in items:
        scores = []
        for doc, count in counts.items():
            m = 100 - 90 + 90 * count.total() * n_docs // n_terms
            score = 0
            for term in set(terms(text)):
                if tf := count[term]:
                    df = sum(term in c for c in counts.values())
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(scores)[:top], 1):
            yield item, rank, doc, -score


@pytest.fixture(scope="module")
def docs():
    """Made-up texts with ties, odd separators, empty rows, and capitals beyond A-Z."""
    pick = random.Random(8)
    words = ["".join(pick.choices("abé9Éß", k=pick.randint(1, 3))) for _ in range(90)]
    texts = [pick.choice([" ", "-", "\n", "_\x00", "\x7f"]).join(pick.choices(words, k=pick.randint(1, 60))) for _ in range(150)]
    texts += texts[:40] + [None, "", " .- ", "AB ab", "x" * 300_000, "ab " * 200_000]
    return [(1000 - 3 * k, t, "clash", 1) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def items(docs):
    return [(k, docs[k][1], 0) for k in range(25)] + [(30, None, 0), (31, "?!", 0), (32, "unheard", 0), (33, "AB, ab; aB", 0), (34, "x" * 300_000, 0)]


@pytest.mark.parametrize("max_terms, gathered", [(lexical_search.MAX_TERMS, lexical_search.GATHERED), (50, 0)])
def test_ranks_match_all_pairs(spark, docs, items, max_terms, gathered, monkeypatch):
    monkeypatch.setattr(lexical_search, "GATHERED", gathered)
    found = rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), 10, max_terms)
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, found.collect())) == sorted(ranking(docs, items, 10))


def test_repeated_rows_count_once(spark, docs, items):
    table, asked = spark.createDataFrame(docs[:50], DOCS), spark.createDataFrame(items[:5], ITEMS)
    again = rank_documents(table.union(table).union(spark.createDataFrame([(None, "ab", "", 0)], DOCS)), asked.union(asked))
    assert sorted(again.collect()) == sorted(rank_documents(table, asked).collect())


def test_empty_tables(spark, docs, items):
    table, asked = spark.createDataFrame(docs[:5], DOCS), spark.createDataFrame(items[:5], ITEMS)
    assert rank_documents(table.limit(0), asked).count() == 0
    assert rank_documents(table, asked.limit(0)).count() == 0
