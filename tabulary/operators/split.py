"""Train/test splits.

The default split hashes the key with a seed (see
:mod:`tabulary.functions.hashing`): it is a pure projection, needs no sort or
shuffle, and gives the same membership under any partitioning, which keeps
recomputation after executor loss consistent. A seeded random split is
offered for keyless tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulary.functions.hashing import split_hash, train_threshold

TRAIN = "train"
TEST = "test"


def side_column(key: Column, seed: int = 42, train_weight: float = 0.9) -> Column:
    """'train' or 'test' for each row, from the seeded hash of its key."""
    return F.when(split_hash(key, seed) < F.lit(train_threshold(train_weight)), F.lit(TRAIN)).otherwise(F.lit(TEST))


def random_side(seed: int = 42, train_weight: float = 0.9) -> Column:
    """'train' with probability ``train_weight``, independently per row.

    Each row lands on exactly one side. Membership depends on the input
    partitioning, as with ``DataFrame.randomSplit``.
    """
    return F.when(F.rand(seed) < F.lit(train_weight), F.lit(TRAIN)).otherwise(F.lit(TEST))
