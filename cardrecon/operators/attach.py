"""Enriching matched payouts: coupon attempts, web orders and document types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.config import DEFAULT_DOC_TYPE
from cardrecon.functions.codes import as_number, report_coupon, strip_zeros
from cardrecon.functions.text import doc_code_of
from cardrecon.operators.dims import left_join_skipping_nulls


def attach_coupon(matched: DataFrame, attempts: DataFrame, coupon_col: str = "coupon", narrow: bool = False) -> DataFrame:
    """Left join each matched payout to the coupon attempts of its matched sale.

    Attempts join on their zero-stripped coupon, the matched sale's date and its id; the
    payout's coupon is the report coupon.  Rows are not deduplicated.  Attempt columns come
    back as ``a_attempt_id``, ``a_payer_id`` and ``a_response``.  With ``narrow`` (matches of a
    day or a period), attempts are first cut down to the matched sales.
    """
    if coupon_col not in matched.columns:
        matched = matched.withColumn(coupon_col, report_coupon())
    if narrow:
        from cardrecon.operators.dims import narrow_to

        attempts = narrow_to(attempts, matched.select(F.col("s_sale_id").alias("sale_id")), "sale_id")
    a = attempts.select(
        strip_zeros("coupon").alias("_a_coupon"),
        F.col("sale_date").alias("_a_sale_date"),
        F.col("sale_id").alias("_a_sale_id"),
        F.col("attempt_id").alias("a_attempt_id"),
        F.col("payer_id").alias("a_payer_id"),
        F.col("response").alias("a_response"),
    )
    return left_join_skipping_nulls(matched, a, [coupon_col, "s_sale_date", "s_sale_id"],
                                    ["_a_coupon", "_a_sale_date", "_a_sale_id"])


def attach_web_order(payouts: DataFrame, web_orders: DataFrame) -> DataFrame:
    """Left join payouts to web sessions whose all-digit id equals the all-digit unique number.

    Both sides are compared as decimal(38,0), so leading zeros do not matter.  Adds
    ``w_session_id`` and ``w_order_ref``.
    """
    w = web_orders.select(as_number("session_id").alias("_w_key"),
                          F.col("session_id").alias("w_session_id"),
                          F.col("order_ref").alias("w_order_ref")).filter(F.col("_w_key").isNotNull())
    p = payouts.withColumn("_p_key", as_number("unique_no"))
    return left_join_skipping_nulls(p, w, ["_p_key"], ["_w_key"]).drop("_p_key")


def resolve_doc_type(df: DataFrame, sale_doc: str = "s_doc_type", response: str = "a_response",
                     use_response: bool = True, out: str = "doc_type") -> DataFrame:
    """Reported document type: the sale's, else the response's document code, else Z5."""
    parts = [F.col(sale_doc)]
    if use_response:
        parts.append(doc_code_of(response))
    parts.append(F.lit(DEFAULT_DOC_TYPE))
    return df.withColumn(out, F.coalesce(*parts))
