"""Closed sales against everything the acquirer paid or announced for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.config import CREDIT_PAYOUT, CREDIT_SALE, DEBIT_PAYOUT, DEBIT_SALE
from cardrecon.functions.columns import digest
from cardrecon.functions.money import truncated_share
from cardrecon.operators.matching import MATCH_KEYS, payout_match_keys, sale_match_keys, sales_with_key_facts

MODE = "fallback_guarded"
MOST_INSTALLMENTS = 99


def _total(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def sale_payout_balance(sales: DataFrame, payouts: DataFrame, as_of) -> DataFrame:
    """Every closed sale with what was paid for it by ``as_of``, what is still pending, and the difference.

    Lines are summed per match key before they meet the sales, so a common auth code costs one row.  A line is
    shared when its key belongs to sales with different ids; it then counts in full for each of them.
    """
    paid = F.coalesce(F.col("pay_date") <= F.lit(as_of), F.lit(False))
    lines = (payout_match_keys(payouts.withColumn("_row", digest(payouts.columns)), MODE).dropna(subset=MATCH_KEYS)
             .select("settlement_id", "_row", *MATCH_KEYS, "amount_minor", paid.alias("paid")).distinct().groupBy(*MATCH_KEYS)
             .agg(F.count(F.lit(1)).alias("lines"), _total(F.when(F.col("paid"), F.col("amount_minor"))).alias("paid_minor"),
                  _total(F.when(~F.col("paid"), F.col("amount_minor"))).alias("pending_minor")))
    owners = (sale_match_keys(sales, MODE, ("sale_id",)).groupBy(*MATCH_KEYS)
              .agg((F.min("s_sale_id") < F.max("s_sale_id")).alias("_shared")))
    lines = (lines.join(owners, MATCH_KEYS)
             .withColumn("shared_lines", F.when(F.col("_shared"), F.col("lines")).otherwise(F.lit(0))).drop("_shared"))
    facts = ["lines", "shared_lines", "paid_minor", "pending_minor"]
    both = [(F.coalesce(f"unique_{c}", F.lit(0)) + F.coalesce(f"auth_{c}", F.lit(0))).alias(c) for c in facts]
    columns = ["sale_id", "kind", "merchant_id", "sale_date", "amount_minor"]
    return (sales_with_key_facts(sales, lines, facts, MODE, columns).select(*columns, *both)
            .withColumn("difference_minor", F.col("amount_minor") - F.col("paid_minor") - F.col("pending_minor")))


def cash_forecast(sales: DataFrame, payouts: DataFrame, as_of) -> DataFrame:
    """Money still to come per month and payout kind: announced payout lines, and installments never reported.

    A sale's installments fall due monthly from its pay date.  Money whose month is unknown, or was due by
    ``as_of`` and never reported, stands in a row without a month.
    """
    announced = (payouts.filter(F.col("pay_date").isNull() | (F.col("pay_date") > F.lit(as_of)))
                 .select("settlement_id", digest(payouts.columns).alias("_row"), F.trunc("pay_date", "month").alias("month"), "kind", "amount_minor")
                 .distinct().groupBy("month", "kind")
                 .agg(_total(F.col("amount_minor")).alias("announced_minor"), F.lit(0).cast("long").alias("unreported_minor")))

    number = F.coalesce("installment_no", F.lit(1))
    reported = (payout_match_keys(payouts, MODE).dropna(subset=MATCH_KEYS).filter(number.between(1, MOST_INSTALLMENTS))
                .groupBy(*MATCH_KEYS).agg(F.collect_set(number).alias("numbers")))
    several = (F.col("kind") == CREDIT_SALE) & F.col("installments").between(1, MOST_INSTALLMENTS)
    none = F.array().cast("array<int>")
    expected = (sales_with_key_facts(sales.filter(F.col("kind").isin(CREDIT_SALE, DEBIT_SALE)), reported, ["numbers"], MODE,
                                     ["sale_id", "kind", "pay_date", "amount_minor", "installments"])
                .withColumn("n", F.when(several, F.col("installments")).otherwise(F.lit(1)))
                .withColumn("seen", F.concat(F.coalesce("unique_numbers", none), F.coalesce("auth_numbers", none)))
                .withColumn("number", F.explode(F.array_except(F.sequence(F.lit(1), F.col("n")), F.col("seen"))))
                .withColumn("due", F.add_months("pay_date", F.col("number") - 1)))
    unreported = (expected.groupBy(
        F.when(F.col("due") > F.lit(as_of), F.trunc("due", "month")).alias("month"),
        F.when(F.col("kind") == CREDIT_SALE, F.lit(CREDIT_PAYOUT)).otherwise(F.lit(DEBIT_PAYOUT)).alias("kind"))
        .agg(F.lit(0).cast("long").alias("announced_minor"),
             _total(truncated_share("amount_minor", "n")).alias("unreported_minor")))
    return (announced.unionByName(unreported).groupBy("month", "kind")
            .agg(F.sum("announced_minor").alias("announced_minor"), F.sum("unreported_minor").alias("unreported_minor"))
            .withColumn("total_minor", F.col("announced_minor") + F.col("unreported_minor")))
