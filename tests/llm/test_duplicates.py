import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tabulary.llm.components import components
from tabulary.llm.near_duplicates import near_duplicate_groups
from tabulary.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, hashes string, node int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, edited copies, shared passages, odd white space and empty rows."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 4))) for _ in range(400)]
    common = pick.choices(words, k=30)
    texts = []
    for _ in range(60):
        base = pick.choices(words, k=pick.choice([3, 8, 40, 120]))
        if pick.random() < 0.4:
            at = pick.randrange(len(base))
            base[at:at] = common[: pick.randint(10, 30)]
        for _ in range(pick.choice([1, 1, 2, 5])):
            copy = list(base)
            for _ in range(pick.choice([0, 0, 1, 2, 4])):
                copy[pick.randrange(len(copy))] = pick.choice(words).upper()
            texts.append(pick.choice([" ", "\n", "\t ", "\r\n"]).join(copy))
    texts += [None, "", "  \n", "one", "ONE", "nbsp stays one word", "x" * 700_000, "x" * 700_000 + " y"]
    pick.shuffle(texts)
    return [(3 * k, t, "clash", k) for k, t in enumerate(texts)]


def tokens(text, fold=False):
    raw = (text or "").encode()
    return (raw.lower() if fold else raw).split()


def test_components(spark):
    chain = [(k, k + 1) for k in range(50)] + [(100, 200), (300, 200), (7, 7)]
    found = {r.node: r.component_id for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(51)}, 100: 100, 200: 100, 300: 100}


def test_groups_match_all_pairs(spark, rows):
    sets = {}
    for doc, text, *_ in rows:
        w = tokens(text, fold=True)
        sets[doc] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[a] != root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(d, len(s), root[d]) for d, s in sets.items()}
    assert len(found) == len(rows) and len(set(root.values())) < len(rows) - 20


def test_repeats_match_window_search(spark, rows):
    first = {}
    for doc, text, *_ in rows:
        w = tokens(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), doc)
    expected = set()
    for doc, text, *_ in rows:
        w = tokens(text)
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < doc for j in range(k, k + 13)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        expected.add((doc, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in found} == expected
    assert all(r.kept_sha256 == hashlib.sha256(r.kept_text.encode()).hexdigest() for r in found)


def test_rows_that_share_an_id(spark, rows):
    """A repeated row changes no other result; of different texts under one id, the greatest counts."""
    base = spark.createDataFrame(rows, SCHEMA)
    again = base.union(base.where("doc_id % 2 = 0")).union(base.where("doc_id % 4 = 1").withColumn("text", F.lit("")))
    assert set(near_duplicate_groups(again).collect()) == set(near_duplicate_groups(base).collect())
    assert near_duplicate_groups(again).count() == len(rows)
    assert set(remove_repeated_passages(again.where("text <> ''")).collect()) == set(remove_repeated_passages(base.where("text <> ''")).collect())


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(none).count() == 0
    assert remove_repeated_passages(none).count() == 0
