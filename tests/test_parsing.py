"""Sentinel replacement, strict parsing and clamping on hand-made cells."""

import math

from pyspark.sql import functions as F

from tabulary.functions.parsing import clamp_negative, parse_numeric, replace_sentinel


def _parse(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(parse_numeric(F.col("x"))).collect()]


def test_parse_accepts_plain_decimals_and_specials(spark):
    got = _parse(spark, ["1.5", " 1.0", "1e3", "-2", "+3.", ".5", "NaN", "nan", "Infinity", "-INFINITY", "7\t"])
    assert got[:6] == [1.5, 1.0, 1000.0, -2.0, 3.0, 0.5]
    assert math.isnan(got[6]) and math.isnan(got[7])
    assert got[8] == math.inf and got[9] == -math.inf
    assert got[10] == 7.0


def test_parse_rejects_malformed_text(spark):
    bad = ["72,5", "n/a", "<0.1", ">400", "1d", "1f", "0x10", "6'2\"", "--", "unk", "", "1e", "inf"]
    assert _parse(spark, bad) == [None] * len(bad)


def test_sentinel_is_exact(spark):
    got = _parse(spark, ["?", " ?", "? ", "?\n", None])
    assert got == [0.0, None, None, None, None]


def test_replace_sentinel_keeps_other_text(spark):
    df = spark.createDataFrame([("?",), (" ?",), (None,), ("n/a",)], "x string")
    assert [r[0] for r in df.select(replace_sentinel(F.col("x"))).collect()] == ["0", " ?", None, "n/a"]


def test_clamp_keeps_null_nan_and_positive_infinity(spark):
    df = spark.createDataFrame([(-3.0,), (None,), (float("nan"),), (float("inf"),), (float("-inf"),), (2.5,)], "x double")
    got = [r[0] for r in df.select(clamp_negative(F.col("x"))).collect()]
    assert got[0] == 0.0 and got[1] is None and math.isnan(got[2])
    assert got[3] == math.inf and got[4] == 0.0 and got[5] == 2.5


def _python_rule(text):
    """The parsing rule written independently in Python (None for null)."""
    import re

    if text is None:
        return None
    if text == "?":
        return 0.0
    core = text.strip(" \t\n\r\f\v")
    if re.fullmatch(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", core):
        return float(core)
    low = core.lower()
    if low == "nan":
        return math.nan
    if low in ("infinity", "+infinity"):
        return math.inf
    if low == "-infinity":
        return -math.inf
    return None


def test_parse_matches_rule_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    pieces = st.sampled_from(["1", "0", "9", ".", "e", "E", "+", "-", " ", "\t", "?", "n", "a", "N", "x",
                              "d", "f", ",", "NaN", "Infinity", "inf", "INFINITY", "1e3", "_"])
    texts = st.lists(pieces, max_size=6).map("".join)
    seen = []

    @settings(max_examples=300, deadline=None, database=None)
    @given(texts)
    def collect(t):
        seen.append(t)

    collect()
    seen += ["-NaN", "+nan", "-infinity", "+Infinity", "1.", ".5e-2", "  -0.0 "]
    got = _parse(spark, seen)
    for text, value in zip(seen, got):
        want = _python_rule(text)
        if want is None or value is None:
            assert value is None and want is None, (text, value, want)
        elif math.isnan(want):
            assert math.isnan(value), text
        else:
            assert value == want, (text, value, want)
