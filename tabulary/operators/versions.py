"""Current-state tables from versioned exports.

An export may repeat rows exactly and may re-export a key later with
corrections. The current state keeps, per key, the row with the greatest
version (load time). Merging is idempotent and order-independent: merging
the same rows again, or in other batches, yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Rows equal in key and version are identical, so ties are harmless. The
    plan is one shuffle on the key and a per-key sort; keys are nearly unique,
    so there is no skew.
    """
    w = Window.partitionBy(F.col(f"`{key}`")).orderBy(F.col(f"`{version}`").desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def merge_versions(current: DataFrame | None, updates: DataFrame, key: str, version: str) -> DataFrame:
    """Upsert ``updates`` into ``current``: the newer version of each key wins."""
    combined = updates if current is None else current.unionByName(updates)
    return latest_versions(combined, key, version)


def version_changes(df: DataFrame, key: str, version: str, columns: list[str]) -> DataFrame:
    """What each version of a key changed against the one before it.

    Returns (key, version, column_name, old_value, new_value), a row for each
    of ``columns`` whose values differ; a change from or to null counts.
    Repeated copies of a row are equal to their neighbour and change nothing.
    """
    w = Window.partitionBy(F.col(f"`{key}`")).orderBy(F.col(f"`{version}`"))
    now = F.struct(*[F.col(f"`{c}`") for c in columns])
    pairs = df.select(F.col(f"`{key}`"), F.col(f"`{version}`"), now.alias("_new"), F.lag(now).over(w).alias("_old"))
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_old")[c].alias("old_value"), F.col("_new")[c].alias("new_value")) for c in columns
    ])
    changed = F.filter(cells, lambda cell: ~cell["old_value"].eqNullSafe(cell["new_value"]))
    return pairs.where(F.col("_old").isNotNull()).select(F.col(f"`{key}`"), F.col(f"`{version}`"), F.inline(changed))
