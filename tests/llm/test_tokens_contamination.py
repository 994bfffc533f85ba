import hashlib
import os
import random
import re

import numpy as np
import pytest

from tabulary.llm.decontamination import contaminated_words
from tabulary.llm.token_counts import Vocabulary, count_tokens, document_tokens

SCHEMA = "doc_id long, text string, items string, start int"


def words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())


def test_contamination_matches_window_search(spark):
    pick = random.Random(3)
    vocabulary = ["A", "b", "é", "É", "c9", "dd", "ß"]
    items = [(k, " ".join(pick.choices(vocabulary, k=n))) for k, n in enumerate([30, 25, 10, 11, 9, 4, 14])] + [(20, None), (21, "?!"), (22, "same " * 14)]
    texts = [None, "", "!!", "same, " * 30, "x " * 9, items[4][1].lower()]
    for _ in range(60):
        base = pick.choices(vocabulary, k=pick.randint(1, 60))
        source = (items[pick.randrange(7)][1]).split()
        cut = pick.randrange(len(source))
        base[3:3] = source[cut : cut + pick.randint(1, 20)]
        texts.append(pick.choice([" ", "-", ".\n"]).join(base))
    rows = [(k, t, "clash", 1) for k, t in enumerate(texts)]
    expected = set()
    for k, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(10, len(p))
            for i in range(len(w) - n + 1 if n else 0):
                if any(w[i : i + n] == p[j : j + n] for j in range(len(p) - n + 1)):
                    hit |= set(range(i, i + n))
                    found.add(str(item))
        expected.add((k, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    docs = spark.createDataFrame(rows, SCHEMA)
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in contaminated_words(docs, bench).collect()} == expected
    assert sorted(map(tuple, contaminated_words(docs.union(docs), bench.union(bench)).collect())) == sorted(expected)
    assert contaminated_words(docs.where("false"), bench).count() == 0
    assert not contaminated_words(docs, bench.where("false")).where("contaminated").count()


def split_all(word, vocabulary):
    """Best score and fewest tokens over every way to cut a word."""
    if not word:
        return (0, 0)
    options = []
    for k in range(1, len(word) + 1):
        score = vocabulary.pieces.get(word[:k])
        if k == 1:
            score = max(vocabulary.unknown, score if score is not None else vocabulary.unknown)
        if score is not None:
            rest = split_all(word[k:], vocabulary)
            options.append((score + rest[0], rest[1] - 1))
    return max(options)


def tokens_by_bytes(word, vocabulary):
    """The same for words of any length, trying every piece at every byte."""
    best = [(0, 0)]
    for end in range(1, len(word) + 1):
        score, count = best[-1]
        options = [(score + vocabulary.unknown, count - 1)]
        options += [(best[k][0] + vocabulary.pieces[word[k:end]], best[k][1] - 1) for k in range(max(0, end - 20), end) if word[k:end] in vocabulary.pieces]
        best.append(max(options))
    return -best[-1][1]


def test_counts_match_all_splits(spark):
    pick = random.Random(9)
    pieces = {"".join(pick.choices("abé▁", k=pick.randint(1, 4))).encode(): -pick.randint(5, 60) for _ in range(40)}
    vocabulary = Vocabulary(pieces, -90)
    texts = [" ".join("".join(pick.choices("abéc", k=pick.randint(1, 7))) for _ in range(30)) for _ in range(10)]
    texts += [None, "", " ", "ab" * 200 + " ab", "".join(pick.choices("abéc▁", k=30_000))]
    docs = spark.createDataFrame([(k, t, "clash", 0) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens string, size int")
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(docs, vocabulary).collect()}
    for k, text in enumerate(texts):
        marked = [("▁" + w).encode() for w in (text or "").split()]
        counts = [-split_all(w, vocabulary)[1] if len(w) < 30 else tokens_by_bytes(w, vocabulary) for w in marked]
        assert found[k] == (len(marked), sum(counts)), k
    assert count_tokens(docs.where("false"), vocabulary).count() == 0
    assert count_tokens(docs, Vocabulary({}, -90)).where("doc_id = 0").first().n_tokens == sum(len("▁".encode() + w.encode()) for w in texts[0].split())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_documents_have_plausible_counts(spark, small):
    rows = document_tokens(spark, small).where("n_words > 0").collect()
    share = np.array([r.n_tokens / r.n_words for r in rows])
    assert (share >= 1).all() and np.median(share) < 6
