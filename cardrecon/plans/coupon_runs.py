"""Runs of failed coupon attempts, merchant by merchant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrecon.config import APPROVED, NOT_FOUND, REPROCESSED


def failed_coupon_runs(attempts: DataFrame, staged: DataFrame, closed: DataFrame) -> DataFrame:
    """Two or more failed attempts of one merchant with no success between them.

    The successes before a failure number its run.  They are added up over a merchant's days first, and then within each day,
    so a merchant with very many attempts is spread over its days.
    """
    merchants = (staged.select("sale_id", F.col("merchant_id").alias("staged"), F.lit(None).cast("long").alias("closed"))
                 .unionByName(closed.select("sale_id", F.lit(None).cast("long").alias("staged"), F.col("merchant_id").alias("closed")))
                 .groupBy("sale_id").agg(F.coalesce(F.min("staged"), F.min("closed")).alias("merchant_id")).where("merchant_id is not null"))
    tried = (attempts.where(F.col("sale_date").isNotNull() & F.col("state").isin(NOT_FOUND, APPROVED, REPROCESSED))
             .select("attempt_id", "sale_id", "sale_date", (F.col("state") != NOT_FOUND).cast("long").alias("success")).join(merchants, "sale_id"))
    earlier_days = Window.partitionBy("merchant_id").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, -1)
    days = (tried.groupBy("merchant_id", "sale_date").agg(F.sum("success").alias("successes"))
            .withColumn("before", F.coalesce(F.sum("successes").over(earlier_days), F.lit(0))).drop("successes"))
    same_day = Window.partitionBy("merchant_id", "sale_date").orderBy("attempt_id")
    numbered = (tried.withColumn("today", F.sum("success").over(same_day)).where("success = 0")
                .join(days, ["merchant_id", "sale_date"]).withColumn("run", F.col("before") + F.col("today")))
    place = F.struct("sale_date", "attempt_id")
    runs = numbered.groupBy("merchant_id", "run").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("attempts"))
    return runs.where("attempts > 1").select(
        "merchant_id", F.col("first.attempt_id").alias("first_attempt_id"), F.col("last.attempt_id").alias("last_attempt_id"),
        F.col("first.sale_date").alias("first_date"), F.col("last.sale_date").alias("last_date"), "attempts")
