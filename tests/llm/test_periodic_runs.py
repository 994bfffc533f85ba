import hashlib
import random
from fractions import Fraction

import pytest

from tabulary.llm.periodic_runs import collapse_runs

SCHEMA = "doc_id long, text string, length string"


def runs_of(words, repeats=4, length=6):
    """Every stretch, by trying all periods."""
    n, found = len(words), {}
    for q in range(1, n // repeats + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(length, repeats * q):
                found.setdefault((start, end), q)
            start = max(start + 1, end - q + 1)
    return sorted((a, b - a, q) for (a, b), q in found.items())


def expected(doc, text, repeats=4, length=6):
    words = (text or "").encode().split()
    runs = sorted(runs_of(words, repeats, length), key=lambda r: (r[0], r[2]))
    gone = {k for s, n, q in runs for k in range(s + q, s + n)}
    text = b" ".join(w for k, w in enumerate(words) if k not in gone)
    best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
    return (
        doc, len(words), len(runs), *best, 1000 * best[1] // best[2] if runs else None,
        hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest(),
        hashlib.sha256(text).hexdigest(), text.decode(),
    )


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few different words, with repeated units of every size in between."""
    pick = random.Random(3)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "é é é é é é é é"]
    for _ in range(300):
        letters = pick.choice(["ab", "abc", "abcdefgh"])
        words = []
        for _ in range(pick.randint(1, 6)):
            unit = pick.choices(letters, k=pick.randint(1, 9))
            words += unit * pick.randint(1, 7) + unit[: pick.randint(0, len(unit))]
        texts.append(pick.choice([" ", "\n", " \t"]).join(words))
    return [(k // 2, t, "clash") for k, t in enumerate(texts)]


@pytest.mark.parametrize("repeats, length", [(4, 6), (2, 2), (3, 10)])
def test_runs_match_search_over_all_periods(spark, rows, repeats, length):
    found = collapse_runs(spark.createDataFrame(rows, SCHEMA), repeats, length).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr(expected(*r[:2], repeats, length)) for r in rows)


def test_very_long_texts(spark):
    """One word, a long unit and no repetition at all, each over 200,000 words."""
    plain = [str(k) for k in range(200_000)]
    texts = ["w " * 300_000, " ".join(plain[:50_000] * 5), " ".join(plain)]
    found = collapse_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_runs, r.start, r.length, r.period) for r in found] == [(1, 0, 300_000, 1), (1, 0, 250_000, 50_000), (0, None, None, None)]
    assert [len(r.collapsed_text.split()) for r in found] == [1, 50_000, 200_000]


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
