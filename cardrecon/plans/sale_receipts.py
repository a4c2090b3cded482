"""How fast card sales turn into cash, and payout lines that may belong to unpaid sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrecon.config import CREDIT_PAYOUT, CREDIT_SALE, DEBIT_PAYOUT, DEBIT_SALE
from cardrecon.functions.codes import trimmed
from cardrecon.plans.matched import sales_without_payout, unmatched_payouts


def _sale_kind() -> Column:
    """The sale kind that a payout kind pays; null for other kinds."""
    return F.when(F.col("kind") == CREDIT_PAYOUT, F.lit(CREDIT_SALE)).when(F.col("kind") == DEBIT_PAYOUT, F.lit(DEBIT_SALE))


def _month(date: Column | str) -> Column:
    return F.trunc(date, "month")


def collections_by_sale_month(sales: DataFrame, payouts: DataFrame, as_of) -> DataFrame:
    """Money sold in each month and received by the end of every later month, as it was known then.

    A line counts from the month in which it was both paid and loaded, so lines loaded later change no earlier month.
    Lines are added up by month before anything is spread over later months.
    """
    end = F.lit(as_of).cast("date")
    sold = (sales.distinct().where(F.col("kind").isin(CREDIT_SALE, DEBIT_SALE) & (F.col("sale_date") <= end))
            .groupBy(_month("sale_date").alias("sale_month"), "kind").agg(F.coalesce(F.sum("amount_minor"), F.lit(0)).alias("sold_minor")))
    lines = payouts.select("settlement_id", _sale_kind().alias("kind"), "sale_date", "pay_date", "loaded_at", "amount_minor").distinct()
    known = F.greatest(_month("sale_date"), _month("pay_date"), _month("loaded_at"))
    received = (lines.where("kind is not null and sale_date is not null and pay_date is not null")
                .groupBy(_month("sale_date").alias("sale_month"), "kind", known.alias("by_month")).agg(F.sum("amount_minor").alias("minor")))
    months = sold.withColumn("by_month", F.explode(F.sequence("sale_month", _month(end), F.expr("interval 1 month"))))
    so_far = Window.partitionBy("sale_month", "kind").orderBy("by_month")
    return (months.join(received, ["sale_month", "kind", "by_month"], "left")
            .select("sale_month", "kind", "by_month", "sold_minor", F.coalesce(F.sum("minor").over(so_far), F.lit(0)).alias("received_minor")))


def suggest_payout_matches(payouts: DataFrame, sales: DataFrame) -> DataFrame:
    """Unpaid sales that could explain payout lines without a sale: same merchant and installment amount, a day apart at most."""
    lines = (payouts.join(unmatched_payouts(payouts, sales).select("settlement_id"), "settlement_id", "left_semi")
             .select("settlement_id", _sale_kind().alias("kind"), "merchant_id", "amount_minor", trimmed("auth_code").alias("line_auth"),
                     F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda d: F.date_add("sale_date", d))).alias("sale_date")))
    parts = F.when((F.col("kind") == CREDIT_SALE) & (F.col("installments") >= 1), F.col("installments")).otherwise(F.lit(1))
    unpaid = (sales.join(sales_without_payout(payouts, sales).select("sale_id"), "sale_id", "left_semi")
              .select("sale_id", "kind", "merchant_id", "sale_date", F.call_function("div", F.col("amount_minor"), parts).alias("amount_minor"),
                      trimmed("auth_code").alias("sale_auth")))
    pairs = (lines.join(unpaid, ["kind", "merchant_id", "sale_date", "amount_minor"]).groupBy("settlement_id", "sale_id")
             .agg(F.coalesce(F.bool_or(F.col("line_auth") == F.col("sale_auth")), F.lit(False)).alias("same_auth")))
    return pairs.withColumn("candidates", F.count(F.lit(1)).over(Window.partitionBy("settlement_id")))

