"""Join helpers for nullable or skewed keys.

A side is broadcast only after a size check, either by Spark or in this module. Otherwise Spark
shuffles and splits skewed partitions.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_KEYS = ("left_part", "right_part")
MAX_BROADCAST_IDS = 500_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or semi join in which null keys match, as they do in ``groupBy``.

    Also use this to join a DataFrame to an aggregate of itself. A plain join would reuse the
    aggregate's partitioning, which prevents adaptive query execution from splitting a hot key.
    """
    renamed = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_, (F.col(a).eqNullSafe(F.col(b)) for a, b in renamed.items())
    )
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Broadcast a materialized id table if it is small enough, to avoid shuffling the wide side."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def plan_skew_tiles(counts: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Compute salt bucket counts for many-to-many join keys that are too large for one task.

    Args:
        counts: Key columns with ``left_rows`` and ``right_rows``.

    Returns:
        The skewed keys only, with their bucket counts in ``left_parts`` and ``right_parts``.
    """
    skewed_keys = counts.filter(F.greatest("left_rows", "right_rows") > rows_per_bucket)
    bucket_counts = {
        f"{side}_parts": F.greatest(
            F.ceil(F.col(f"{side}_rows") / rows_per_bucket), F.lit(1)
        )
        for side in ("left", "right")
    }
    return skewed_keys.withColumns(bucket_counts).drop("left_rows", "right_rows")


def salt_join_side(
    df: DataFrame, skew_plan: DataFrame, side: str, row_id: Column
) -> DataFrame:
    """Salt the ``left`` or ``right`` side of a join. Add ``TILE_KEYS`` to the join keys afterwards.

    Each row is hashed to one bucket of its own side and replicated to every bucket of the other, so
    each pair is joined exactly once. Rows whose key is not in ``skew_plan`` are not replicated.
    """
    other = "right" if side == "left" else "left"
    keys = [
        name for name in skew_plan.columns if name not in ("left_parts", "right_parts")
    ]
    own_buckets, other_buckets = (
        F.coalesce(f"{name}_parts", F.lit(1)) for name in (side, other)
    )
    return (
        df.join(skew_plan, keys, "left")
        .withColumn(f"{side}_part", F.pmod(F.xxhash64(row_id), own_buckets))
        .withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0), other_buckets - 1)))
        .drop("left_parts", "right_parts")
    )
