"""Proposed corrections for coupons that the ERP does not know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.config import APPROVED, NOT_FOUND, REPROCESS, REPROCESSED
from cardrecon.functions.codes import NUMERIC_PATTERN, strip_zeros
from cardrecon.operators.coupons import erp_by_operation, extract_coupons


def _variants(text: str, change) -> Column:
    """``text`` changed at each of its places: ``change(before, digit, after)``."""
    c = F.col(text)
    return F.transform(F.sequence(F.lit(1), F.length(c)),
                       lambda i: change(c.substr(F.lit(1), i - 1), c.substr(i, F.lit(1)), c.substr(i + 1, F.length(c))))


def _keys(text: str, typed: bool) -> Column:
    """Keys under which a typed coupon meets the operations one typing error away.

    One digit replaced leaves equal texts once that place is blanked.  Otherwise the one text, with a digit left out
    or (on the typed side only) two neighbours swapped, is the other text itself.
    """
    blanked = _variants(text, lambda before, digit, after: F.concat(before, F.lit("?"), after))
    shorter = _variants(text, lambda before, digit, after: F.concat(before, after))
    swapped = _variants(text, lambda before, digit, after: F.concat(before, after.substr(1, 1), digit, after.substr(F.lit(2), F.length(after))))
    named = lambda name, keys: F.transform(keys, lambda k: F.concat(F.lit(name), k))
    whole = F.array(F.col(text))
    mine, other = ("typed:", "operation:") if typed else ("operation:", "typed:")
    # A key "typed:x" says that x is the whole typed coupon, "operation:x" that x is the whole operation.
    keys = F.concat(blanked, named(mine, whole), named(other, shorter))
    return F.array_distinct(F.concat(keys, named(other, swapped)) if typed else keys)


def suggest_coupon_corrections(sales: DataFrame, attempts: DataFrame, erp_payments: DataFrame) -> DataFrame:
    """Unclaimed ERP operations one typing error away from the coupon of a rejected sale, for users to confirm.

    Coupons are compared once each, however many sales carry them, and meet operations on equal keys only.
    """
    rejected = sales.filter(F.col("status").isin(NOT_FOUND, REPROCESS))
    typed = (extract_coupons(rejected).select("sale_id", strip_zeros("coupon").alias("coupon"))
             .filter(F.col("coupon").rlike(NUMERIC_PATTERN)))
    operations = (erp_by_operation(erp_payments).select("operation_no", "payer_id")
                  .withColumn("operation", F.col("operation_no").cast("string")))
    claimed = attempts.filter(F.col("state").isin(APPROVED, REPROCESSED)).select(F.col("coupon_clean").alias("operation"))
    free = operations.filter(F.col("operation_no") > 0).join(claimed, "operation", "left_anti")
    unknown = typed.select("coupon").distinct().join(operations, F.col("coupon") == F.col("operation"), "left_anti")
    pairs = (unknown.withColumn("key", F.explode(_keys("coupon", True)))
             .join(free.withColumn("key", F.explode(_keys("operation", False))), "key")
             .select("coupon", "operation_no", "payer_id").distinct())
    return typed.join(pairs, "coupon").select("sale_id", "coupon", "operation_no", "payer_id")
