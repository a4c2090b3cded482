"""Global row positions without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrecon.session import reliable_checkpoint

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the lower 33 bits


def global_position(df: DataFrame, order_cols, out: str = "position") -> DataFrame:
    """Add a 1-based position in the total order ``order_cols``.

    The rows are range-partitioned and sorted by Spark, the sorted result is checkpointed
    (so a recomputed partition keeps its rows), and each row's position is its partition's
    offset plus its index inside the partition.  Only one row per partition (the counts)
    goes through a window, and that small table is broadcast.
    """
    ordered = df.orderBy(*order_cols).withColumn("_rid", F.monotonically_increasing_id())
    ordered = reliable_checkpoint(ordered)
    ordered = (ordered.withColumn("_part", F.shiftright(F.col("_rid"), _ROW_BITS))
               .withColumn("_idx", F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + F.col("_idx") + 1).cast("long"))
            .drop("_rid", "_part", "_idx", "_offset"))
