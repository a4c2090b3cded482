"""Treasury statements over archived payout lines: per installment, totals and period balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.config import CREDIT_PAYOUT, DEBIT_PAYOUT, DEFAULT_DOC_TYPE, NO_PAYER_TEXT
from cardrecon.functions.codes import is_numeric, report_coupon, report_coupon_zeros_kept
from cardrecon.functions.money import rounded, units
from cardrecon.operators.attach import attach_coupon, attach_web_order, resolve_doc_type
from cardrecon.operators.balances import flag_period, not_below_zero, owed_cumulative, owed_prorata
from cardrecon.operators.matching import match_doc_types, match_payouts
from cardrecon.plans.matched import latest_installment_flags

STATEMENT_COLUMNS = ["settlement_id", "sale_id", "coupon", "auth_code", "sale_date", "pay_date", "payer_id",
                     "doc_type", "sold_in_period", "paid_in_period", "installment_no", "installments",
                     "sale_total", "amount", "paid", "remaining", "owed"]


def _zero():
    return F.lit(0).cast("long")


def _statement_rows(payouts, sales, attempts, web_orders, kind, start, end) -> DataFrame:
    flagged = flag_period(payouts.filter(F.col("kind") == kind), start, end)
    m = match_payouts(flagged, sales, "fallback_guarded",
                      sale_columns=("sale_id", "sale_date", "amount_minor", "doc_type"))
    m = attach_coupon(m.withColumn("_match_coupon", report_coupon()), attempts, coupon_col="_match_coupon")
    m = attach_web_order(m, web_orders)
    m = resolve_doc_type(m)
    return m.withColumn("payer_id", F.coalesce(F.col("a_payer_id"), F.col("w_order_ref")))


def credit_statement(payouts, sales, attempts, web_orders, start, end, keep_owed_inputs: bool = False) -> DataFrame:
    """Credit installments for a period: sale total, amount, paid in period, remaining and pro-rata owed."""
    m = _statement_rows(payouts, sales, attempts, web_orders, CREDIT_PAYOUT, start, end)
    amount = F.when(F.col("pay_date") > F.lit(end), _zero()).otherwise(rounded("amount_minor"))
    args = (F.col("s_amount_minor"), F.col("amount_minor"), F.col("installment_no"), F.col("installments"),
            F.col("retention_code"))
    out = (m.withColumn("coupon", report_coupon_zeros_kept())
           .withColumn("sale_total", F.coalesce(rounded("s_amount_minor"),
                                                rounded("amount_minor") * F.col("installments")))
           .withColumn("amount", amount)
           .withColumn("paid", F.when(F.col("paid_in_period"), F.col("amount")).otherwise(_zero()))
           .withColumn("remaining", F.col("installments") - F.col("installment_no"))
           .withColumn("owed", owed_prorata(*args))
           .withColumn("owed_cumulative", owed_cumulative(*args))
           .withColumn("sale_id", F.col("s_sale_id")))
    cols = STATEMENT_COLUMNS + (["owed_cumulative"] if keep_owed_inputs else [])
    return out.select(*cols)


def debit_statement(payouts, sales, attempts, web_orders, start, end) -> DataFrame:
    """Debit payouts for a period: always 1 of 1; owed when paid after the period."""
    m = _statement_rows(payouts, sales, attempts, web_orders, DEBIT_PAYOUT, start, end)
    amount = units("amount_minor")
    out = (m.withColumn("coupon", report_coupon())
           .withColumn("installment_no", F.lit(1)).withColumn("installments", F.lit(1))
           .withColumn("amount", amount).withColumn("sale_total", amount)
           .withColumn("paid", F.when(F.col("paid_in_period"), F.col("amount")).otherwise(_zero()))
           .withColumn("remaining", F.lit(0))
           .withColumn("owed", F.when(F.col("pay_date") > F.lit(end), F.col("amount")).otherwise(_zero()))
           .withColumn("sale_id", F.col("s_sale_id")))
    return out.select(*STATEMENT_COLUMNS)


def credit_statement_totals(statement: DataFrame) -> DataFrame:
    """Received in the period, receivable at each coupon's highest installment, sales once per coupon.

    One aggregation per coupon, then one over the coupons; no join.
    """
    per_coupon = statement.groupBy("coupon").agg(
        F.sum("paid").alias("_paid"),
        F.max(F.struct("installment_no", "owed")).alias("_r"),
        F.max(F.when(F.col("sold_in_period"), F.struct("installment_no", "sale_total"))).alias("_s"))
    return per_coupon.agg(F.coalesce(F.sum("_paid"), _zero()).cast("long").alias("received"),
                          F.coalesce(F.sum("_r.owed"), _zero()).cast("long").alias("receivable"),
                          F.coalesce(F.sum("_s.sale_total"), _zero()).cast("long").alias("sales"))


def debit_statement_totals(statement: DataFrame) -> DataFrame:
    sales = F.coalesce(F.sum(F.when(F.col("sold_in_period"), F.col("amount"))), _zero())
    received = F.coalesce(F.sum(F.when(F.col("paid_in_period"), F.col("amount"))), _zero())
    return (statement.agg(sales.alias("sales"), received.alias("received"))
            .withColumn("receivable", F.greatest(_zero(), F.col("sales") - F.col("received"))))


def statement_export(statement_with_cumulative: DataFrame) -> DataFrame:
    """Export rows of the credit statement: default payer text, remaining clamped, cumulative owed."""
    s = statement_with_cumulative
    return s.select("coupon", "auth_code", "sale_date", "pay_date",
                    F.coalesce(F.col("payer_id"), F.lit(NO_PAYER_TEXT)).alias("payer_id"),
                    "doc_type", "installment_no", "installments", "sale_total", "amount", "paid",
                    not_below_zero(F.col("remaining")).alias("remaining"),
                    F.col("owed_cumulative").alias("owed"))


def period_balances(payouts: DataFrame, sales: DataFrame, start, end) -> DataFrame:
    """Per card kind: period sales, received and receivable from archived payout lines.

    Each measure is aggregated on its own, stacked with a zero row per kind, and summed per kind: no join
    between the aggregates.  Payouts are matched only with the period's sales, and for the debit amounts
    received only the period's payouts are matched.
    """
    def in_period(c):
        return F.col(c).between(F.lit(start), F.lit(end))

    def major(c):
        return F.col(c).cast("decimal(20,0)") / F.lit(100)

    numeric = F.coalesce(is_numeric("unique_no"), F.lit(False))
    dec = "decimal(30,2)"
    none = F.lit(None).cast(dec)
    sold = match_payouts(payouts.filter(F.col("kind").isin(CREDIT_PAYOUT, DEBIT_PAYOUT) & numeric),
                         sales.filter(in_period("sale_date")), "fallback_guarded", sale_columns=("sale_date", "amount_minor"))
    sold = (sold.filter(F.col("s_sale_date").isNotNull()).groupBy("kind")
            .agg(F.sum(major("s_amount_minor")).cast(dec).alias("sales"), none.alias("received"), none.alias("credit_receivable")))
    debit = match_payouts(payouts.filter((F.col("kind") == DEBIT_PAYOUT) & in_period("pay_date")), sales, "fallback_guarded",
                          sale_columns=("sale_id",))
    debit = debit.groupBy("kind").agg(none.alias("sales"), F.sum(major("amount_minor")).cast(dec).alias("received"),
                                      none.alias("credit_receivable"))
    credit = (payouts.filter((F.col("kind") == CREDIT_PAYOUT) & numeric & in_period("pay_date"))
              .groupBy("kind")
              .agg(F.lit(None).cast(dec).alias("sales"), F.sum(major("amount_minor")).cast(dec).alias("received"),
                   F.sum(F.coalesce((F.col("installments") - F.col("installment_no")) * major("amount_minor"),
                                    F.lit(0))).cast(dec).alias("credit_receivable")))
    spark = payouts.sparkSession
    zero = spark.createDataFrame([(CREDIT_PAYOUT,), (DEBIT_PAYOUT,)], "kind string").select(
        "kind", *[F.lit(0).cast(dec).alias(c) for c in ("sales", "received", "credit_receivable")])
    stacked = zero.unionByName(sold).unionByName(debit).unionByName(credit)
    totals = stacked.groupBy("kind").agg(*[F.sum(c).cast(dec).alias(c) for c in ("sales", "received",
                                                                                 "credit_receivable")])
    receivable = F.when(F.col("kind") == CREDIT_PAYOUT, F.col("credit_receivable")) \
        .otherwise(F.greatest(F.lit(0).cast(dec), F.col("sales") - F.col("received"))).cast(dec)
    return totals.select("kind", "sales", "received", receivable.alias("receivable"))


def credit_totals_by_doc(payouts: DataFrame, sales: DataFrame, start, end) -> DataFrame:
    """Credit payouts received in a period and still receivable, by the matched sale's document type.

    An amount counts once for every matched sale; what is still owed counts once per sale group, under the
    document type of the matched sale with the lowest id.
    """
    p = payouts.filter((F.col("kind") == CREDIT_PAYOUT) & F.col("pay_date").between(F.lit(start), F.lit(end)))
    m = match_doc_types(latest_installment_flags(p), sales, "unguarded")
    major = F.col("amount_minor").cast("decimal(20,0)") / F.lit(100)
    owed = F.coalesce((F.col("installments") - F.col("installment_no")) * major, F.lit(0))
    doc = F.coalesce(F.col("s_doc_type"), F.lit(DEFAULT_DOC_TYPE))
    out = m.groupBy(doc.alias("doc_type")).agg(
        F.coalesce(F.sum(major * F.col("s_sales")), F.lit(0)).cast("decimal(30,2)").alias("received"),
        F.coalesce(F.sum(F.when(F.col("is_latest") & F.col("s_first"), owed)), F.lit(0)).cast("decimal(30,2)").alias("receivable"))
    return out.select(F.concat(F.col("doc_type"), F.lit(" - Crédito")).alias("label"), "received", "receivable")


def debit_totals_by_doc(payouts: DataFrame, sales: DataFrame, start, end) -> DataFrame:
    """Debit payouts of sales made in a period, by the matched sale's document type."""
    p = payouts.filter((F.col("kind") == DEBIT_PAYOUT) & F.col("sale_date").between(F.lit(start), F.lit(end)))
    m = match_payouts(p, sales, "all_guarded", sale_columns=("sale_id", "doc_type"))
    major = F.col("amount_minor").cast("decimal(20,0)") / F.lit(100)
    doc = F.coalesce(F.col("s_doc_type"), F.lit(DEFAULT_DOC_TYPE))
    out = m.groupBy(doc.alias("doc_type")).agg(
        F.coalesce(F.sum(major), F.lit(0)).cast("decimal(30,2)").alias("received"))
    return out.select(F.concat(F.col("doc_type"), F.lit(" - Débito")).alias("label"), "received",
                      F.lit(0).cast("decimal(30,2)").alias("receivable"))


def debit_statement_export(statement: DataFrame) -> DataFrame:
    """Export rows of the debit statement: dates, payer, coupon, auth code, document type and amount."""
    return statement.select("sale_date", "pay_date", "payer_id", "coupon", "auth_code", "doc_type", "amount")


def write_statement_export(statement_export_rows: DataFrame, path: str, fmt: str = "csv") -> str:
    """Write the export rows as a file with a header row, columns in report order."""
    from cardrecon.sources.export import export_report

    return export_report(statement_export_rows, path, fmt=fmt)
