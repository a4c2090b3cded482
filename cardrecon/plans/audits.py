"""Data-quality and monitoring reports over staged and archived rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.config import CREDIT_PAYOUT, DEBIT_PAYOUT
from cardrecon.functions.codes import effective_merchant, strip_zeros, trimmed


def duplicate_payout_lines(payouts: DataFrame) -> DataFrame:
    """Settlement ids stored more than once, with the copy count and whether all copies are identical.

    ``min(row) == max(row)`` over the whole row is exact (NULL fields compare equal inside a
    struct) and aggregates partially on the map side.
    """
    row = F.struct(*[F.col(c) for c in payouts.columns])
    return (payouts.groupBy("settlement_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .filter(F.col("copies") > 1)
            .select("settlement_id", "copies", (F.col("_lo") == F.col("_hi")).alias("identical")))


def repeated_staged_sales(sales: DataFrame) -> DataFrame:
    """Staged sales whose content appears under two or more sale ids."""
    content = [F.col("kind"), F.col("sale_date"), F.col("merchant_id"), F.col("amount_minor"),
               F.col("installments"), trimmed("unique_no").alias("unique_no"), trimmed("auth_code").alias("auth_code")]
    return (sales.groupBy(*content)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("sale_id").alias("first_sale_id"),
                 F.sort_array(F.collect_set("file_name")).alias("file_names"))
            .filter(F.col("copies") >= 2))


def monthly_merchant_payouts(payouts: DataFrame) -> DataFrame:
    """Monthly lines, amount and distinct sales per card kind and effective merchant; repeated rows count once."""
    rows = payouts.filter(F.col("pay_date").isNotNull()).distinct()
    return (rows.groupBy(F.trunc("pay_date", "month").alias("month"), "kind",
                         effective_merchant().alias("effective_merchant_id"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount_minor").cast("long").alias("amount_minor"),
                 F.countDistinct(strip_zeros("unique_no")).alias("sales")))


def payout_lag_percentiles(payouts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of days from sale to first payout per (kind, merchant).

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a very large
    merchant is summarised map-side instead of being sorted in one task.
    """
    first = (F.col("kind") == DEBIT_PAYOUT) | ((F.col("kind") == CREDIT_PAYOUT)
                                              & (F.col("installment_no").isNull() | (F.col("installment_no") == 1)))
    lags = (payouts.filter(first & F.col("pay_date").isNotNull() & F.col("sale_date").isNotNull())
            .select("kind", "merchant_id", F.datediff("pay_date", "sale_date").alias("lag")))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (lags.groupBy("kind", "merchant_id").agg(F.count(F.lit(1)).alias("lags"), q.alias("_q"))
            .select("kind", "merchant_id", "lags", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))


def payout_match_rate_by_day(payouts: DataFrame, sales: DataFrame) -> DataFrame:
    """Per pay date and payout kind: lines matched to a sale (fallback guarded) versus not, with amounts.

    Stored repeats count as lines.  Tracks how well each day's payouts reconcile.
    """
    from cardrecon.operators.matching import match_pairs

    matched_ids = (match_pairs(payouts, sales, "fallback_guarded").filter(F.col("sale_id").isNotNull())
                   .select(F.col("settlement_id").alias("_mid")).distinct())
    flagged = (payouts.join(matched_ids, F.col("settlement_id") == F.col("_mid"), "left")
               .withColumn("_matched", F.col("_mid").isNotNull()))
    out = flagged.groupBy("pay_date", "kind").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_matched"), 1)).alias("matched_lines"),
        F.count(F.when(~F.col("_matched"), 1)).alias("unmatched_lines"),
        F.coalesce(F.sum(F.when(F.col("_matched"), F.col("amount_minor"))), F.lit(0)).cast("long").alias("matched_minor"),
        F.coalesce(F.sum(F.when(~F.col("_matched"), F.col("amount_minor"))), F.lit(0)).cast("long")
        .alias("unmatched_minor"))
    return out.withColumn("match_rate", F.col("matched_lines").cast("double") / F.col("lines").cast("double"))


def installment_gaps(payouts: DataFrame) -> DataFrame:
    """Credit sales (valid unique number) whose reported installment numbers skip some below the highest one.

    The set of numbers per sale is bounded by its installment count, so collecting it per
    sale stays small.
    """
    from cardrecon.functions.codes import is_valid_unique

    rows = payouts.filter((F.col("kind") == CREDIT_PAYOUT) & F.coalesce(is_valid_unique("unique_no"), F.lit(False))
                          & F.col("installment_no").isNotNull() & (F.col("installment_no") >= 1))
    per_sale = rows.groupBy(strip_zeros("unique_no").alias("sale_unique_no")).agg(
        F.max("installments").alias("installments"),
        F.max("installment_no").alias("highest_reported"),
        F.sort_array(F.collect_set("installment_no")).alias("_seen"))
    missing = F.array_except(F.sequence(F.lit(1), F.col("highest_reported")), F.col("_seen"))
    return (per_sale.withColumn("missing_installments", F.sort_array(missing))
            .filter(F.size("missing_installments") > 0)
            .select("sale_unique_no", "installments", "highest_reported",
                    F.size("_seen").cast("int").alias("reported"), "missing_installments"))


def payout_delay_by_merchant_month(payouts: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Monthly trend of sale-to-first-payout delay per card kind and merchant.

    First payouts are debit lines and credit installment 1 (or unnumbered) with both dates.
    Per pay month: lines, average and longest delay in days, and lines paid more than
    ``late_after_days`` after the sale.  All measures aggregate map-side.
    """
    first = (F.col("kind") == DEBIT_PAYOUT) | ((F.col("kind") == CREDIT_PAYOUT)
                                              & (F.col("installment_no").isNull() | (F.col("installment_no") == 1)))
    lags = (payouts.filter(first & F.col("pay_date").isNotNull() & F.col("sale_date").isNotNull())
            .select(F.trunc("pay_date", "month").alias("month"), "kind", "merchant_id",
                    F.datediff("pay_date", "sale_date").alias("lag")))
    return lags.groupBy("month", "kind", "merchant_id").agg(
        F.count(F.lit(1)).alias("lines"), F.avg("lag").alias("avg_delay_days"),
        F.max("lag").alias("max_delay_days"),
        F.count(F.when(F.col("lag") > late_after_days, 1)).alias("late_lines"))
