"""Small dimension tables and a size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``limit`` rows; otherwise leave the join to the planner.

    Counting stops after ``limit + 1`` rows, so the check is cheap even on a large table.
    Beyond the limit, AQE still converts the join at run time when the side turns out small.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def narrow_to(big: DataFrame, keys: DataFrame, on, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Keep the rows of ``big`` whose ``on`` columns appear in ``keys``, without shuffling ``big``.

    Used when a report is scoped to a day or a period: the scoped side's distinct keys are
    broadcast (after a row-count check) and ``big`` is filtered as it is scanned.  Beyond the
    limit ``big`` is returned unchanged and the report's own join does the work.
    """
    cols = [on] if isinstance(on, str) else list(on)
    distinct = keys.select(*cols).dropna().distinct()
    n = distinct.limit(limit + 1).count()
    if n > limit:
        return big
    return big.join(F.broadcast(distinct), cols, "left_semi")


def left_join_skipping_nulls(left: DataFrame, right: DataFrame, left_keys, right_keys=None,
                             buckets: int = 1024) -> DataFrame:
    """Left equi-join that spreads rows with a NULL key over many partitions.

    A NULL key never matches, but a shuffle join would still hash every such row to the same
    partition; when many rows lack a key, that one task would receive them all.  An extra
    join column holds a deterministic hash bucket (of the row's first columns) for those rows
    and 0 for every
    other row and for the whole right side, so matching is unchanged and ``left`` is
    evaluated once.  Key columns of ``right`` are dropped when ``right_keys`` names them
    separately.
    """
    left_keys = list(left_keys)
    right_keys = list(right_keys or left_keys)
    has_null = F.lit(False)
    for k in left_keys:
        has_null = has_null | F.col(k).isNull()
    spread_on = [F.col(c) for c in left.columns[:3]]
    bucket = F.when(has_null, F.pmod(F.xxhash64(*spread_on), F.lit(buckets))).otherwise(F.lit(0)).cast("long")
    spread_left = left.withColumn("_spread", bucket)
    spread_right = right.withColumn("_spread_r", F.lit(0).cast("long"))
    if left_keys == right_keys:
        renamed = spread_right
        for k in right_keys:
            renamed = renamed.withColumnRenamed(k, f"_r_{k}")
        cond = F.col("_spread") == F.col("_spread_r")
        for k in left_keys:
            cond = cond & (F.col(k) == F.col(f"_r_{k}"))
        joined = spread_left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in right_keys])
    else:
        cond = F.col("_spread") == F.col("_spread_r")
        for lk, rk in zip(left_keys, right_keys):
            cond = cond & (F.col(lk) == F.col(rk))
        joined = spread_left.join(spread_right, cond, "left").drop(*right_keys)
    return joined.drop("_spread", "_spread_r")
