import hashlib

import numpy as np

from tabulary.llm.mixing import cube_flight, mix_sources
from tabulary.llm.warc import page_records, read_archive, resolve_revisits, write_archive


def test_archive_round_trip(spark, tmp_path):
    """Made-up pages with record-like text, trailing line breaks and repeats."""
    big = "é<p>\r\n\r\nWARC/1.1\r\n\r\n" * 40
    pages = [(9, "u", big, 1), (2, None, big, 1), (5, "a\r\nb", big + "\r\n", 1), (7, "u", None, 1), (1, "u", "", 1),
             (3, "u", "short", 1), (4, "u", "short", 1), (6, "u", "\r\n\r\n", 1), (8, "u", "x" * 3_000_000, 1), (10, "u", big + "\r\n\r", 1)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, payload int")
    write_archive(page_records(df), f"{tmp_path}/a", "2031-01-01T00:00:00Z")
    first = read_archive(spark, f"{tmp_path}/a")
    assert {(r.page_id, bytes(r.payload)) for r in first.collect()} == {(p, (h or "").encode()) for p, _, h, _ in pages}
    write_archive(resolve_revisits(first), f"{tmp_path}/b", "2031-01-02T00:00:00Z")
    found = {r.page_id: r for r in read_archive(spark, f"{tmp_path}/b").collect()}
    assert len(found) == len(pages)
    for p, _, h, _ in pages:
        raw = (h or "").encode()
        assert (found[p].payload_bytes, found[p].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (found[p].record_type, found[p].refers_to) == (("revisit", 2) if p == 9 else ("response", None))
        assert bytes(found[p].payload) == (b"" if p == 9 else raw)
    twice = resolve_revisits(first.union(first)).collect()
    assert len(twice) == 2 * len(pages) and {r.page_id for r in twice if r.record_type == "revisit"} == {9}
    again = {r.page_id: (r.record_type, r.refers_to) for r in resolve_revisits(read_archive(spark, f"{tmp_path}/b")).collect()}
    assert again == {p: (r.record_type, r.refers_to) for p, r in found.items()}


def test_flight_keeps_both_sums():
    size = np.random.default_rng(1).integers(0, 500, 3000)
    chance = np.full(3000, 0.37)
    flown = cube_flight(chance, size)
    assert ((flown > 0) & (flown < 1)).sum() <= 2
    assert abs(flown.sum() - chance.sum()) < 1e-4 and abs((flown * size).sum() - (chance * size).sum()) < 0.05


def test_mix_meets_targets(spark):
    rows = [(k, " ".join("w" * (1 + k * k % 97)), s, 0) for k, s in enumerate(["a"] * 2000 + ["b"] * 150 + ["c"] * 500 + [None] * 300)]
    rows += [(5000, None, "a", 0), (5001, "", "empty", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mix_sources(df, block=100).collect()
    assert len(found) == len(rows)
    size, target, taken = {}, {}, {}
    for r in found:
        size[r.source] = size.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    weight = {"a": 5, "b": 2, "c": 1, "empty": 5, None: 2}
    want, free = {}, set(size)
    while True:
        level = (sum(size.values()) - sum(want.values())) / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level >= 3 * size[s]}
        if not over:
            break
        want |= {s: 3 * size[s] for s in over}
        free -= over
    want |= {s: weight[s] * level for s in free}
    assert all(abs(target[s] - want[s]) < 1e-6 * max(1, want[s]) and abs(taken[s] - want[s]) <= 100 for s in size)
    assert set(found) == set(mix_sources(df.repartition(7), block=100).collect())
    assert mix_sources(df.union(df), block=100).count() == 2 * len(rows)
    assert mix_sources(df.where("false")).count() == 0
