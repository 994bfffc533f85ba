"""Sentinel replacement, strict numeric parsing and clamping.

Exports carry numbers as text. A cell equal to the sentinel (``?``) means
"unknown" and is read as ``0``. Any other cell parses as a double only when,
after trimming white space, it is an optionally signed decimal with optional
fraction and exponent, or NaN / Infinity in any letter case. Everything else
(``72,5``, ``n/a``, ``<0.1``, ``1d``) is null: Spark's own cast would accept
some of those (``1d``, ``1f``), and ANSI casts would fail the job on others,
so a pattern guards a ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

DEFAULT_SENTINEL = "?"
DEFAULT_FILL = "0"

# Accepted numeric text: white space, then optional sign and a decimal with
# optional fraction and exponent, or NaN / Infinity in any letter case, then
# white space.
NUMBER_PATTERN = r"^\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity)))\s*$"
# The same numbers without NaN: text that parses to a usable value.
USABLE_PATTERN = r"^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:infinity))\s*$"


def replace_sentinel(c: Column, sentinel: str = DEFAULT_SENTINEL, fill: str = DEFAULT_FILL) -> Column:
    """``fill`` where the text equals ``sentinel`` exactly; anything else unchanged."""
    return F.when(c == F.lit(sentinel), F.lit(fill)).otherwise(c)


def parse_double(c: Column, checked: bool = False) -> Column:
    """Strict text-to-double parse; malformed text and null give null.

    Only text that matches the pattern reaches the cast, so malformed cells
    never pay for a failed conversion. With ``checked`` the text is known to
    match and is not matched again.
    """
    text = c.cast("string")
    # Lower case makes NaN / Infinity case-insensitive for the cast; a signed
    # NaN has no meaning and stays null.
    value = F.lower(text).try_cast("double")
    return value if checked else F.when(text.rlike(NUMBER_PATTERN), value)


def parse_numeric(
    c: Column,
    sentinel: str | None = DEFAULT_SENTINEL,
    fill: str = DEFAULT_FILL,
    data_type: DataType | None = None,
    checked: bool = False,
) -> Column:
    """Parse one numeric or label cell: sentinel first, then the strict parse.

    Columns that are already numeric are only cast to double. ``checked``
    says that :func:`usable_text` holds for the cell, so only the cast is left.
    """
    if data_type is not None and not _is_text(data_type):
        return c.cast("double")
    text = c.cast("string")
    if sentinel is not None:
        text = replace_sentinel(text, sentinel, fill)
    return parse_double(text, checked)


def usable_text(c: Column, sentinel: str | None = DEFAULT_SENTINEL, data_type: DataType | None = None) -> Column:
    """True where :func:`parse_numeric` gives a value that is neither null nor NaN.

    Evaluated on the raw text with one pattern match, so rows can be dropped
    before anything is parsed.
    """
    if data_type is not None and not _is_text(data_type):
        return c.isNotNull() & ~F.isnan(c.cast("double"))
    text = c.cast("string")
    usable = text.rlike(USABLE_PATTERN)
    if sentinel is not None:
        usable = (text == F.lit(sentinel)) | usable
    return F.coalesce(usable, F.lit(False))


def clamp_negative(c: Column) -> Column:
    """Values below zero become 0.0; null, NaN and +infinity are kept."""
    return F.when(c < F.lit(0.0), F.lit(0.0)).otherwise(c)


def is_bad(c: Column, data_type: DataType) -> Column:
    """True where a projected cell is null, or NaN for floating columns."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _is_text(data_type: DataType) -> bool:
    return data_type.typeName() in ("string", "varchar", "char")
