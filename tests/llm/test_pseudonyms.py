"""All personal data here is made up for the tests."""

import re
from hashlib import sha256
from datetime import date, timedelta

from pyspark.sql import functions as F

from tabulary.llm.pseudonyms import ROUNDS, permuted, pseudonymise


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0


def run(spark, texts, key="k"):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    return {r.doc_id: r for r in pseudonymise(docs, key).collect()}


def test_formats_survive(spark):
    texts = ["Mail jo.doe42@mail9.example.com, ok?", "ip 12.34.156.200.", "call +1 (415) 555-0199 now", "card 4539 1488 0343 6467!",
             "card 4539148803436467", "ssn 123-45-6789", "born 1984-02-29, again 29/02/1984 or 29.02.1984", 'x token = "ab12CD34ef" y', "num 4222222222222"]
    found = run(spark, texts)
    shapes = [r"Mail [a-z]{2}\.[a-z]{3}\d\d@mail9\.example\.com, ok\?", r"ip (\d{1,3}\.){3}\d{1,3}\.", r"call \+\d \(\d{3}\) \d{3}-\d{4} now",
              r"card \d{4} \d{4} \d{4} \d{4}!", r"card \d{16}", r"ssn \d{3}-\d\d-\d{4}", r"born (\d{4})-(\d\d)-(\d\d), again \3/\2/\1 or \3\.\2\.\1",
              r'x token = "[a-z]{2}\d\d[A-Z]{2}\d\d[a-z]{2}" y', r"num 4\d{12}"]
    for k, shape in enumerate(shapes):
        assert re.fullmatch(shape, found[k].text), found[k].text
        assert found[k].text != texts[k] and found[k].values_replaced == (3 if k == 6 else 1) and found[k].source == "clash"
    assert luhn(found[3].text) and re.sub(r"\D", "", found[3].text) == re.sub(r"\D", "", found[4].text)
    assert all(int(x) < 256 for x in re.findall(r"\d+", found[1].text))
    assert run(spark, texts[:1], "other")[0].text != found[0].text


def test_clean_text_stays(spark):
    texts = [None, "", "Plain prose @ 12 o'clock, v1.2.3, 2031-13-45, 300.1.2.3.", "line\nline " * 2000, "$1 \\1 #"]
    found = run(spark, texts)
    assert [found[k].text for k in range(len(texts))] == texts and found[0].values_replaced == 0


def test_dates_are_permuted(spark):
    days = [(date(1999, 1, 1) + timedelta(days=k)).isoformat() for k in range(1500)]
    fresh = run(spark, [" ".join(days)])[0].text.split()
    assert len(set(fresh)) == len(days) and all(date(1900, 1, 1) <= date.fromisoformat(x) <= date(2099, 12, 31) for x in fresh)


def test_month_first_dates(spark):
    days = [date(1999, 1, 1) + timedelta(days=k) for k in range(365)]
    both = run(spark, [" ".join(d.strftime(f) for d in days) for f in ("%d/%m/%Y", "%m/%d/%Y")])
    first, second = both[0].text.split(), both[1].text.split()
    for day, a, b in zip(days, first, second):
        if day.day > 12:
            assert b in (a, a[3:6] + a[:3] + a[6:]) and b != day.strftime("%m/%d/%Y")
    assert len({b for day, b in zip(days, second)}) == 365


def test_secrets_in_any_case_and_length(spark):
    long = "eyJhbGci." + "aB3-_x" * 100
    found = run(spark, ['TOKEN = "9A8B7C6D5E"!!', f'Secret="{long}"', f'token = "{long}" and more'])
    assert all(r.values_replaced == 1 for r in found.values())
    assert "9A8B7C6D5E" not in found[0].text and re.fullmatch(r'TOKEN = "\d[A-Z]\d[A-Z]\d[A-Z]\d[A-Z]\d[A-Z]"!!', found[0].text)
    assert long not in found[1].text and found[1].text[8:-1] == found[2].text[9:-10] and len(found[1].text) == len(long) + 9


def test_numbers_that_are_no_valid_data_stay(spark):
    texts = ["isbn 978-3-16-148410-0", "at 1700000000000 ms", "card 4539148803436468", "ssn 000-12-3456, 666-12-3456, 123-00-4567", "v 415.555", "Secret: information",
             "password = required", "300.300.300.300 and 2031-02-30"]
    found = run(spark, texts)
    assert [(found[k].text, found[k].values_replaced) for k in range(len(texts))] == [(t, 0) for t in texts]


def test_more_phones_and_secrets(spark):
    found = run(spark, ["415-555-0199", "415.555.0199", "(415)555-0199", "api_key='Ab3dEf6h'", "PASSWORD: hunter2abc, ok", '{"secret_key": "a1b2c3d4e5"}'])
    shapes = [r"\d{3}-\d{3}-\d{4}", r"\d{3}\.\d{3}\.\d{4}", r"\(\d{3}\)\d{3}-\d{4}", r"api_key='[A-Z][a-z]\d[a-z][A-Z][a-z]\d[a-z]'",
              r"PASSWORD: [a-z]{6}\d[a-z]{3}, ok", r'\{"secret_key": "([a-z]\d){5}"\}']
    assert all(re.fullmatch(shape, found[k].text) and found[k].values_replaced == 1 for k, shape in enumerate(shapes))
    assert len({re.sub(r"\D", "", found[k].text) for k in range(3)}) == 1


def test_permutation_in_plain_python(spark):
    def move(c, by):
        for first, n in (("0", 10), ("a", 26), ("A", 26)):
            if first <= c < chr(ord(first) + n):
                return chr(ord(first) + (ord(c) - ord(first) + by) % n)
        return c

    def expected(value, key):
        a, b = value[: len(value) // 2], value[len(value) // 2 :]
        for step in range(1, ROUNDS + 1):
            noise = sha256(f"{key}|{step}|{b}".encode()).hexdigest()
            a, b = b, "".join(move(c, int(noise[i % 31 * 2 :][:3], 16)) for i, c in enumerate(a))
        return a + b

    values = [f"{k:04d}" for k in range(2000)] + ["a", "Zz-9é", "x" * 100, "jo.doe42"]
    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", permuted(F.col("v"), F.lit("k")).alias("p"))
    found = {r.v: r.p for r in df.collect()}
    assert found == {v: expected(v, "k") for v in values} and len(set(found.values())) == len(values)


def test_repeated_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "ip 12.34.156.200"), (1, "ip 12.34.156.200"), (None, "x")], "doc_id long, text string")
    rows = pseudonymise(df, "k").collect()
    assert len(rows) == 3 and len({r.text for r in rows}) == 2
    assert pseudonymise(df.where("false"), "k").count() == 0
