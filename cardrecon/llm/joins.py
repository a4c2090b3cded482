"""A join for keys of which one may have a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_by_hot_key(rows: DataFrame, facts: DataFrame, key: str, row_id: str, how: str = "inner", parts: int = 32) -> DataFrame:
    """``rows`` with the other columns of ``facts``, which has one row for each ``key``; null equals null.

    Rows of one key are dealt over ``parts`` parts by ``row_id``, and facts are copied to each, so that a very common key
    is no single task's work.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(row_id), F.lit(parts)))
    copied = (facts.withColumnRenamed(key, "_key")
              .withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))))
    return dealt.join(copied, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_copy")), how).drop("_part", "_copy", "_key")
