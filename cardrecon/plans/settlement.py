"""Staged payouts of one pay date: detail, totals, open days and report order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.config import DEBIT_PAYOUT, DEFAULT_EXCLUDED_MERCHANTS, Rates
from cardrecon.functions.codes import report_coupon
from cardrecon.functions.money import units
from cardrecon.operators.attach import attach_coupon, resolve_doc_type
from cardrecon.operators.balances import commissions
from cardrecon.operators.matching import match_payouts
from cardrecon.operators.profiles import exclude_merchants
from cardrecon.operators.ranking import global_position


def _day_payouts(payouts: DataFrame, kind, day, excluded) -> DataFrame:
    rows = payouts.filter((F.col("kind") == kind) & (F.col("pay_date") == F.lit(day)))
    return exclude_merchants(rows, excluded)


def settlement_detail(payouts, sales, attempts, kind, day, excluded=DEFAULT_EXCLUDED_MERCHANTS,
                      rates: Rates = Rates()) -> DataFrame:
    """One pay date's staged payouts with coupon, units, commissions, installment, payer, document type, match flag."""
    rows = _day_payouts(payouts, kind, day, excluded).withColumn("coupon", report_coupon())
    m = match_payouts(rows, sales, "fallback_guarded", sale_columns=("sale_id", "sale_date", "unique_no", "doc_type"),
                      narrow=True)
    m = attach_coupon(m, attempts)
    m = resolve_doc_type(m)
    net, gross = commissions(rates=rates)
    debit = F.col("kind") == DEBIT_PAYOUT
    return m.select(
        "settlement_id", "sale_date", "pay_date", "effective_merchant_id", "coupon",
        units("amount_minor").alias("units"), net.alias("net_commission"), gross.alias("gross_commission"),
        F.when(debit, F.lit(1)).otherwise(F.col("installment_no")).alias("installment_no"),
        F.when(debit, F.lit(1)).otherwise(F.col("installments")).alias("installments"),
        F.coalesce(F.col("a_payer_id"), F.lit("-")).alias("payer_id"), "auth_code", "doc_type",
        (F.col("s_sale_id").isNotNull() & F.col("s_unique_no").isNotNull()).alias("matched"))


def settlement_totals_by_merchant(payouts, kind, day, excluded=DEFAULT_EXCLUDED_MERCHANTS) -> DataFrame:
    rows = _day_payouts(payouts, kind, day, excluded)
    return rows.groupBy("effective_merchant_id").agg(F.count(F.lit(1)).alias("payouts"),
                                                     F.sum(units("amount_minor")).cast("long").alias("units"))


def settlement_totals_by_doc(detail: DataFrame) -> DataFrame:
    return detail.groupBy("doc_type").agg(F.count(F.lit(1)).alias("rows"), F.sum("units").cast("long").alias("units"))


def latest_open_settlement_day(payouts: DataFrame, kind, before) -> DataFrame:
    rows = payouts.filter((F.col("kind") == kind) & (F.col("pay_date") < F.lit(before)))
    return rows.agg(F.max("pay_date").alias("open_day")).withColumn("has_open", F.col("open_day").isNotNull())


def commissions_report(payouts: DataFrame, rates: Rates = Rates()) -> DataFrame:
    net, gross = commissions(rates=rates)
    return payouts.select("settlement_id", net.alias("net_commission"), gross.alias("gross_commission"))


def order_by_coupon(payouts: DataFrame) -> DataFrame:
    """Report order: all-digit coupons by numeric value, others last; newest load first; then id."""
    rows = payouts.select("settlement_id", "loaded_at", report_coupon().alias("coupon"))
    digits = F.col("coupon").rlike(r"^[0-9]+$")
    numeric = F.when(digits, F.col("coupon").try_cast("decimal(38,0)"))
    order = [F.when(digits, F.lit(0)).otherwise(F.lit(1)).asc(), numeric.asc_nulls_last(),
             F.col("loaded_at").desc_nulls_last(), F.col("settlement_id").asc()]
    return global_position(rows, order).select("settlement_id", "coupon", "position")
