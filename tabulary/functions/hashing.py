"""Seeded key hash for repeatable train/test splits.

A row's side depends only on its key: the first 8 hex digits of
``md5("<seed>:<key>")`` read as an unsigned 32-bit integer are compared with
``floor(train_weight * 2^32)``. Rows sharing a key share a side, and the
result does not depend on partitioning, row order or task retries, unlike
``randomSplit``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN_THRESHOLD = math.floor(0.9 * 2**32)


def split_hash(key: Column, seed: int = 42) -> Column:
    """Unsigned 32-bit hash of ``key`` under ``seed`` (a BIGINT column).

    A null key hashes as the empty text so that no row is lost.
    """
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def train_threshold(train_weight: float) -> int:
    """Hash values below this number go to the training side."""
    return math.floor(train_weight * 2**32)
