"""Replace personal data by keyed pseudonyms of the same format.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.sources.tables import read_table

ROUNDS = 6
#: Days from 1900-01-01 to 2099-12-31: 73,049 = 319 * 229.
FIRST_DAY, HIGH, LOW = "1900-01-01", 319, 229

EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}+@[\w-]++(?:\.[\w-]++)+"
DATE = r"(?<![\w.-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(?:19|20)\d\d|\d\d\.\d\d\.(?:19|20)\d\d)(?!\w|[.-]\d)"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
PHONE = (
    r"(?<![\w+])\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,4}(?!\w)|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?!\w)"
    r"|(?<![\w.-])[2-9]\d\d([.-])\d{3}\1\d{4}(?!\w|[.-]\d)"
)
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
#: Secrets stand in quotes after their name, or hold a digit.
SECRET_NAME = r"(?i:token|secret|passwd|password|pwd|api[_-]?key|(?:access|secret|private)[_-]?key)"
SECRET = (
    rf"(?<=\b{SECRET_NAME}[\"']? ?[=:] ?\")[^\"\n]{{8,}}+(?=\")|(?<=\b{SECRET_NAME}[\"']? ?[=:] ?')[^'\n]{{8,}}+(?=')"
    rf"|(?<=\b{SECRET_NAME} ?[=:] ?)(?![\"' ])(?=[^\s\"',;]*\d)[^\s\"',;]{{8,}}+"
)
NUMBERS = r"(?=[\d+(])(?:" + "|".join((DATE, ADDRESS, PHONE, SOCIAL, CARD)) + ")"
ANY = "|".join((EMAIL, SECRET, NUMBERS))


def _with(value: Column, f: Callable[[Column], Column]) -> Column:
    """f(value), with ``value`` computed once however often f uses it."""
    return F.get(F.transform(F.array(value), f), F.lit(0))


def _letters(value: Column) -> Column:
    return F.split(value, "")



def _shift(char: Column, by: Column) -> Column:
    """Move a digit among digits and a letter among letters of its case; others stay."""
    code = F.ascii(char)
    out = F.lit(None)
    for first, last, count in (("0", "9", 10), ("a", "z", 26), ("A", "Z", 26)):
        moved = F.char(F.lit(ord(first)) + F.pmod(code - ord(first) + by, F.lit(count)))
        out = F.when(char.between(first, last), moved).otherwise(out)
    return F.coalesce(out, char)


def permuted(value: Column, key: Column) -> Column:
    """Keyed permutation of all strings of a format: the same length and kind of character at each place.

    A Feistel network: in turn, each half's characters are shifted by amounts
    that the key and the other half give.
    """
    half = (F.length(value) / 2).cast("int")
    state = F.struct(F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.length(value)).alias("b"))

    def turn(state: Column, step: Column) -> Column:
        noise = F.sha2(F.concat_ws("|", key, step.cast("string"), state["b"]), 256)
        shifted = F.when(F.length(state["a"]) > 0, _with(noise, lambda hidden: F.concat_ws("", F.transform(
            _letters(state["a"]),
            lambda c, i: _shift(c, F.conv(F.substring(hidden, F.pmod(i, F.lit(31)) * 2 + 1, F.lit(3)), 16, 10).cast("int")),
        )))).otherwise(F.lit(""))
        return F.struct(state["b"].alias("a"), shifted.alias("b"))

    # An even number of turns puts the halves back in their places.
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), state, turn, lambda s: F.concat(s["a"], s["b"]))


def check_sum(digits: Column) -> Column:
    """Luhn sum of a string of digits, the last of which counts once."""
    n = F.length(digits)

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(F.pmod(n - at, F.lit(2)) == 1, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add)


def _refill(pattern: Column, digits: Column) -> Column:
    """Put digits, in order, in the places that digits have in ``pattern``."""
    return _with(digits, lambda fresh: F.aggregate(
        _letters(pattern), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")),
        lambda s, c: F.when(
            c.between("0", "9"), F.struct(F.concat(s["out"], F.substring(fresh, s["at"], F.lit(1))).alias("out"), (s["at"] + 1).alias("at"))
        ).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at"))),
        lambda s: s["out"],
    ))


def _card(value: Column, key: Column) -> Column:
    """A valid card number becomes another valid one; other long numbers stay.

    Numbers of 13 digits are cards only if they begin with 4, and keep that;
    most others of this length are book numbers or times.
    """
    digits = F.regexp_replace(value, "[ -]", "")
    kept = F.when(F.length(digits) == 13, 1).otherwise(0)
    body = F.concat(F.substring(digits, F.lit(1), kept), permuted(F.substring(digits, kept + 1, F.length(digits) - kept - 1), key))
    valid = _with(body, lambda x: F.concat(x, F.pmod(-check_sum(F.concat(x, F.lit("0"))), F.lit(10)).cast("string")))
    card = (F.pmod(check_sum(digits), F.lit(10)) == 0) & ((F.length(digits) > 13) | digits.startswith("4"))
    return F.when(card, _refill(value, valid)).otherwise(value)


def _address(value: Column, key: Column) -> Column:
    """Each part of a network address stays within 0 to 255."""
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    state = F.struct((F.get(parts, F.lit(0)) * 256 + F.get(parts, F.lit(1))).alias("a"), (F.get(parts, F.lit(2)) * 256 + F.get(parts, F.lit(3))).alias("b"))
    return _with(_two_numbers(state, key, 65536, 65536), lambda moved: F.concat_ws(
        ".", *[F.floor(x / 256).cast("string") if high else F.pmod(x, F.lit(256)).cast("string")
               for x in (moved["a"], moved["b"]) for high in (True, False)]))


def _two_numbers(state: Column, key: Column, high: int, low: int) -> Column:
    """Feistel network over pairs of numbers below ``high`` and ``low``."""
    def turn(s: Column, step: Column) -> Column:
        def moved(own: str, other: str, size: int) -> Column:
            noise = F.sha2(F.concat_ws("|", key, step.cast("string"), F.lit(own), s[other].cast("string")), 256)
            return F.pmod(s[own] + F.conv(F.substring(noise, 1, 7), 16, 10).cast("int"), F.lit(size))

        odd = step % 2 == 1
        return F.struct(F.when(odd, moved("a", "b", high)).otherwise(s["a"]).alias("a"),
                        F.when(odd, s["b"]).otherwise(moved("b", "a", low)).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), state, turn)


def _date(value: Column, key: Column) -> Column:
    """A valid date becomes another day of 1900 to 2099; no other text changes. Equal days stay equal in every notation.

    With slashes the day comes first, or the month where that gives no date. Results
    read the same way, so that different days never look equal.
    """
    out = value
    for shape, layout in (
        (r"^\d{4}-", "yyyy-MM-dd"), (r"^\d\d/", "dd/MM/yyyy"), (r"^\d\d/(?:1[3-9]|[23]\d)/", "MM/dd/yyyy"), (r"^\d\d\.", "dd.MM.yyyy")
    ):
        day = F.date_diff(F.try_to_timestamp(value, F.lit(layout)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        state = F.struct(F.floor(day / LOW).cast("int").alias("a"), F.pmod(day, F.lit(LOW)).alias("b"))
        moved = _two_numbers(state, key, HIGH, LOW)
        later = F.date_add(F.lit(FIRST_DAY).cast("date"), moved["a"] * LOW + moved["b"])
        fresh = F.date_format(later, layout)
        if layout == "MM/dd/yyyy":
            fresh = F.when(F.dayofmonth(later) > 12, fresh).otherwise(F.date_format(later, "dd/MM/yyyy"))
        out = F.when(value.rlike(shape), F.coalesce(fresh, value)).otherwise(out)
    return out


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one recognised value. It depends on the key and the value alone."""
    whole = {name: f"^(?:{pattern})$" for name, pattern in (("date", DATE), ("address", ADDRESS))}
    octets = F.forall(F.split(value, r"\."), lambda x: x.cast("int") <= 255)
    return (
        F.when(value.contains("@"), F.concat(permuted(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(value.rlike(whole["date"]), _date(value, key))
        .when(value.rlike(whole["address"]), F.when(octets, _address(value, key)).otherwise(value))
        .when(value.rlike(r"^\d[\d -]{12,}$"), _card(value, key))
        .when(value.rlike(r"^[+(\d][\d() .-]+$"), _refill(value, permuted(F.regexp_replace(value, r"\D", ""), key)))
        .otherwise(permuted(value, key))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text``; other columns stay, and ``values_replaced`` is added.

    E-mail names, network addresses, phone, social security and card numbers,
    dates and named secrets become others of the same format. Only valid ones
    do: card numbers have and keep a right check digit, dates stay dates,
    addresses stay addresses. The replacement is a permutation under ``key``,
    so equal values stay equal in all documents and different ones differ.
    Text around them is untouched, whatever its length.

    Null texts stay null with no replacements. Each row is treated alone, also
    if its id is missing or repeated, and an empty table stays empty.
    """
    secret = F.lit(key)
    names = docs.columns
    values, parts, fresh = ("_".join([x, *names]) for x in ("values", "parts", "fresh"))  # clash with no column
    # Most texts hold neither digits nor "@" or a secret's name, and a search for these costs far less than the patterns.
    named = F.col("text").contains("@") | F.col("text").rlike(SECRET_NAME)
    found = F.when(named, F.regexp_extract_all("text", F.lit(ANY), 0)).when(
        F.col("text").rlike("[0-9]"), F.regexp_extract_all("text", F.lit(NUMBERS), 0)
    )
    whole = F.concat_ws("", F.zip_with(parts, fresh, lambda p, v: F.concat(p, F.coalesce(v, F.lit("")))))
    return (
        docs.withColumn(values, found)
        .withColumn(parts, F.when(F.size(values) > 0, F.when(named, F.split("text", ANY, -1)).otherwise(F.split("text", NUMBERS, -1))))
        .withColumn(fresh, F.transform(values, lambda v: pseudonym(v, secret)))
        .withColumn("text", F.when(F.col(parts).isNull(), F.col("text")).otherwise(whole))
        .withColumn("values_replaced", F.coalesce(F.size(F.filter(F.zip_with(values, fresh, lambda v, f: v != f), lambda x: x)), F.lit(0)).cast("long"))
        .drop(values, parts, fresh)
    )


def pseudonymous_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """All documents with pseudonyms for personal data.

    The key is the session's ``spark.tabulary.pseudonymKey``. Without one, each
    run makes a random key of its own, so its pseudonyms match no other run's
    and nobody can undo them.
    """
    key = key or spark.conf.get("spark.tabulary.pseudonymKey", None) or secrets.token_hex(32)
    return pseudonymise(read_table(spark, tables_dir, "documents"), key).select("doc_id", "text", "values_replaced")
