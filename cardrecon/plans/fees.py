"""Commissions charged by the acquirer against the contracted rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrecon.config import CREDIT_PAYOUT, DEBIT_PAYOUT, Rates
from cardrecon.functions.codes import effective_merchant
from cardrecon.functions.money import exact


def merchant_fee_reconciliation(payouts: DataFrame, commissions: DataFrame, merchant_rates: DataFrame,
                                rates: Rates = Rates()) -> DataFrame:
    """Commission charged and expected per month, payout kind and merchant, with the lines never billed.

    Lines are summed per merchant and pay date first: the rate is the same for all of them, so a large merchant
    meets the rates with one row a day.  Commissions without a payout line stand in a row without month,
    kind and merchant, so that charges add up to all commissions less refunds.
    """
    lines = payouts.select("settlement_id", "kind", "pay_date", effective_merchant().alias("merchant_id"),
                           "amount_minor", F.lit(1).alias("line")).distinct()
    zero = F.lit(0)
    charged = (commissions.select("settlement_id", "commission_minor", "refund_minor").distinct()
               .select("settlement_id", (F.coalesce("commission_minor", zero) - F.coalesce("refund_minor", zero)).alias("charged_minor")))
    billed = F.col("charged_minor").isNotNull()
    by_day = (lines.join(charged, "settlement_id", "full").groupBy("kind", "merchant_id", "pay_date")
              .agg(F.count("line").alias("lines"), F.count(F.when(~billed, 1)).alias("unbilled_lines"),
                   F.coalesce(F.sum("charged_minor"), zero).alias("charged_minor"),
                   F.coalesce(F.sum(F.when(billed, F.col("amount_minor"))), zero).alias("billed_minor")))

    # The last entry typed for a day counts, until the merchant's next day with an entry.
    valid = (merchant_rates.groupBy("merchant_id", "kind", "valid_from").agg(F.max_by("rate", "rate_id").alias("rate"))
             .withColumn("valid_until", F.lead("valid_from").over(Window.partitionBy("merchant_id", "kind").orderBy("valid_from"))))
    d, r = by_day.alias("d"), valid.alias("r")
    rated = d.join(r, (F.col("d.merchant_id") == F.col("r.merchant_id")) & (F.col("d.kind") == F.col("r.kind"))
                   & (F.col("r.valid_from") <= F.col("d.pay_date"))
                   & (F.col("r.valid_until").isNull() | (F.col("d.pay_date") < F.col("r.valid_until"))), "left")
    usual = (F.when(F.col("d.kind") == CREDIT_PAYOUT, F.lit(rates.credit)).when(F.col("d.kind") == DEBIT_PAYOUT, F.lit(rates.debit))
             .otherwise(F.lit("0"))).cast("decimal(6,5)")
    expected = exact("billed_minor", 20) * F.coalesce("r.rate", usual) * F.lit(rates.tax_factor).cast("decimal(3,2)")
    return (rated.select("d.*", expected.alias("expected"))
            .groupBy(F.trunc("pay_date", "month").alias("month"), "kind", "merchant_id")
            .agg(F.sum("lines").alias("lines"), F.sum("unbilled_lines").alias("unbilled_lines"),
                 exact(F.sum("charged_minor"), 20).alias("charged"), F.sum("expected").cast("decimal(28,9)").alias("expected"))
            .withColumn("difference", (F.col("charged") - F.col("expected")).cast("decimal(28,9)")))
