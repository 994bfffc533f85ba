"""Column expressions used by the operators. All run inside the JVM."""

from tabulary.functions.parsing import (
    DEFAULT_SENTINEL,
    clamp_negative,
    is_bad,
    parse_double,
    parse_numeric,
    replace_sentinel,
)
from tabulary.functions.hashing import split_hash, TRAIN_THRESHOLD

__all__ = [
    "DEFAULT_SENTINEL",
    "TRAIN_THRESHOLD",
    "clamp_negative",
    "is_bad",
    "parse_double",
    "parse_numeric",
    "replace_sentinel",
    "split_hash",
]
