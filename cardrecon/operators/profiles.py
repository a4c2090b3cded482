"""Accounting profile of staged sales (SD or FICA) and the filters reports share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.config import BUCKETS, DEFAULT_EXCLUDED_MERCHANTS, STATUS_PRIORITY
from cardrecon.functions.codes import effective_merchant, not_excluded
from cardrecon.functions.text import career_of
from cardrecon.operators.coupons import best_attempt, min_doc_type_by_operation_text
from cardrecon.operators.dims import bounded_broadcast, left_join_skipping_nulls, narrow_to

SD, FICA = "SD", "FICA"


def attach_erp_context(sales: DataFrame, attempts: DataFrame, erp_payments: DataFrame,
                       cost_centers: DataFrame, priority=STATUS_PRIORITY, narrow: bool = False) -> DataFrame:
    """Add coupon_clean and career of the best attempt, the lowest ERP document type and
    cost-centre membership to each sale.

    The ERP is aggregated per operation before the join; cost centres are a fixed, small
    list, deduplicated and broadcast behind a size check.  With ``narrow`` (sales of one
    day, with their attempts already cut down), ERP rows are first cut down to the coupons
    of those attempts.
    """
    best = best_attempt(attempts, priority).select(
        F.col("sale_id").alias("_b_sale_id"), F.col("coupon_clean").alias("coupon_clean"),
        career_of("response").alias("career"))
    if narrow:
        coupons = attempts.select(F.col("coupon_clean").alias("_op_text"))
        erp_payments = narrow_to(erp_payments.withColumn("_op_text", F.col("operation_no").cast("string")),
                                 coupons, "_op_text").drop("_op_text")
    erp = min_doc_type_by_operation_text(erp_payments)
    centers = bounded_broadcast(cost_centers.select(F.col("cost_center").alias("_cc")).distinct())
    out = sales.join(best, F.col("sale_id") == F.col("_b_sale_id"), "left").drop("_b_sale_id")
    out = (left_join_skipping_nulls(out, erp, ["coupon_clean"], ["operation_text"])
           .join(centers, F.col("cost_center") == F.col("_cc"), "left")
           .withColumn("in_cost_center", F.col("_cc").isNotNull()).drop("_cc"))
    return out


def profile_expr():
    return (F.when(F.col("in_cost_center") | (F.col("erp_doc_type") == "FA") | (F.col("career") == "SD"),
                   F.lit(SD))
            .otherwise(F.lit(FICA)))


def classify_profile(sales: DataFrame, attempts: DataFrame, erp_payments: DataFrame,
                     cost_centers: DataFrame, narrow: bool = False, priority=STATUS_PRIORITY) -> DataFrame:
    """Add ``profile``: SD when in a listed cost centre, ERP type FA or career SD; else FICA."""
    ctx = attach_erp_context(sales, attempts, erp_payments, cost_centers, priority, narrow)
    return ctx.withColumn("profile", F.coalesce(profile_expr(), F.lit(FICA)))


def drop_excluded_sales(sales: DataFrame, excluded=DEFAULT_EXCLUDED_MERCHANTS) -> DataFrame:
    return sales.filter(not_excluded("merchant_id", excluded))


def exclude_merchants(payouts: DataFrame, excluded=DEFAULT_EXCLUDED_MERCHANTS) -> DataFrame:
    """Add effective_merchant_id and keep payouts whose effective merchant is present and not excluded."""
    out = payouts.withColumn("effective_merchant_id", effective_merchant())
    return out.filter(not_excluded("effective_merchant_id", excluded))


def filter_status(sales: DataFrame, bucket=None, kind=None, day=None) -> DataFrame:
    """Keep sales in a status bucket (case-insensitive; 'total' keeps all), of a kind and a sale day.

    A None parameter does not filter.
    """
    out = sales
    if bucket is not None and bucket.lower() != "total":
        out = out.filter(F.upper(F.col("status")).isin(list(BUCKETS[bucket.lower()])))
    if kind is not None:
        out = out.filter(F.col("kind") == kind)
    if day is not None:
        out = out.filter(F.col("sale_date") == F.lit(day))
    return out
