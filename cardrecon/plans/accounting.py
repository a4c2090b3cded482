"""Accounting: document classes, ledger accounts, daily postings, journal entries and deposits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrecon.config import (CREDIT_PAYOUT, CREDIT_SALE, DEBIT_PAYOUT, DEFAULT_EXCLUDED_MERCHANTS, Accounts,
                              JournalHeader)
from cardrecon.functions.codes import not_excluded
from cardrecon.functions.formats import thousands
from cardrecon.functions.money import units
from cardrecon.operators.balances import doc_class
from cardrecon.operators.dims import bounded_broadcast
from cardrecon.plans.matched import dedupe_matches


def class_accounts_frame(spark, accounts: Accounts = Accounts()) -> DataFrame:
    rows = sorted(accounts.class_accounts.items())
    return spark.createDataFrame(rows, "doc_class string, offset_account string")


def consolidate_doc_class(sales: DataFrame) -> DataFrame:
    """Accounting class of each closed sale's document type."""
    return sales.select("sale_id", "kind", "doc_type", doc_class(F.col("kind"), F.col("doc_type")).alias("doc_class"))


def with_accounts(df: DataFrame, merchants: DataFrame, credit_kinds=(CREDIT_SALE, CREDIT_PAYOUT),
                  accounts: Accounts = Accounts()) -> DataFrame:
    """Add merchant_name, bank, bank_account, merchant_account and offset_account.

    Merchants and class accounts are small fixed tables, broadcast behind a size check.  Only
    credit rows fall back to the default merchant account.
    """
    spark = df.sparkSession
    m = bounded_broadcast(merchants.select(F.col("merchant_id").alias("_m_id"), F.col("name").alias("merchant_name"),
                                           "bank", "bank_account", F.col("gl_account").alias("_gl")))
    c = F.broadcast(class_accounts_frame(spark, accounts).withColumnRenamed("doc_class", "_c_class"))
    out = (df.join(m, F.col("merchant_id") == F.col("_m_id"), "left")
           .join(c, F.col("doc_class") == F.col("_c_class"), "left"))
    default = F.when(F.col("kind").isin(*credit_kinds), F.lit(accounts.default_credit_merchant_account))
    return (out.withColumn("merchant_account", F.coalesce(F.col("_gl"), default))
            .drop("_m_id", "_gl", "_c_class"))


def attach_accounts(sales: DataFrame, merchants: DataFrame, accounts: Accounts = Accounts()) -> DataFrame:
    """Classified closed sales with merchant and offset ledger accounts."""
    classified = sales.select("sale_id", "kind", "merchant_id",
                              doc_class(F.col("kind"), F.col("doc_type")).alias("doc_class"))
    out = with_accounts(classified, merchants, accounts=accounts)
    return out.select("sale_id", "kind", "doc_class", "merchant_id", "merchant_name", "bank", "bank_account",
                      "merchant_account", "offset_account")


def daily_postings(payouts: DataFrame, sales: DataFrame, merchants: DataFrame, day,
                   excluded=DEFAULT_EXCLUDED_MERCHANTS, accounts: Accounts = Accounts()) -> DataFrame:
    """Postings for one pay date: units per card kind, document class and merchant.

    The day's payout lines are matched (fallback guarded) and deduplicated to one line per
    unique number, auth code and sale date (and amount for debit), preferring a missing
    document type.  ``merchant_total`` is additive per merchant; ``group_total`` repeats the
    class total on every merchant row except for ZA and ZB, which post per merchant.  Only the
    day's lines are read from the history, so the work follows the day, not the archive.
    """
    keep = (F.col("kind") == CREDIT_PAYOUT) | ((F.col("kind") == DEBIT_PAYOUT) & not_excluded("merchant_id", excluded))
    day_lines = payouts.filter(keep & (F.col("pay_date") == F.lit(day)))
    chosen = dedupe_matches(day_lines, sales, payload=("settlement_id", "amount_minor", "merchant_id"), narrow=True)
    chosen = chosen.withColumn("doc_class", doc_class(F.col("kind"), F.col("doc_type")))
    per_merchant = chosen.groupBy("kind", "doc_class", "merchant_id").agg(
        F.coalesce(F.sum(units("amount_minor")), F.lit(0)).cast("long").alias("merchant_total"))
    class_total = F.sum("merchant_total").over(Window.partitionBy("kind", "doc_class"))
    per_merchant = per_merchant.withColumn(
        "group_total", F.when(F.col("doc_class").isin("ZA", "ZB"), F.col("merchant_total"))
        .otherwise(class_total).cast("long"))
    out = with_accounts(per_merchant, merchants, accounts=accounts)
    return out.select("kind", "doc_class", "merchant_id", "merchant_total", "group_total", "merchant_name", "bank",
                      "bank_account", "merchant_account", "offset_account")


JOURNAL_COLUMNS = ["doc", "bldat", "blart", "bukrs", "budat", "monat", "waers", "xblnr", "bktxt", "docid",
                   "newbs", "newko", "wrbtr", "valut", "sgtxt", "newbs_01", "newko_01", "wrbtr_01", "sgtxt_01"]


def journal_entries(postings: DataFrame, day, header: JournalHeader = JournalHeader(),
                    amount_col: str = "merchant_total") -> DataFrame:
    """One balanced 19-field ledger entry per posting: key 40 on the merchant account, 50 on the offset."""
    d = F.lit(day).cast("date")
    dotted = F.date_format(d, "dd.MM.yyyy")
    text = F.concat(F.lit(header.text_prefix), F.date_format(d, "MMyyyy"))
    amount = thousands(F.col(amount_col))
    return postings.select(
        F.col("doc_class").alias("doc"), dotted.alias("bldat"), F.lit(header.blart).alias("blart"),
        F.lit(header.bukrs).alias("bukrs"), dotted.alias("budat"), F.month(d).cast("int").alias("monat"),
        F.lit(header.waers).alias("waers"), F.lit(header.xblnr).alias("xblnr"), F.lit(header.bktxt).alias("bktxt"),
        F.lit(header.docid).alias("docid"), F.lit(header.debit_key).alias("newbs"),
        F.col("merchant_account").alias("newko"), amount.alias("wrbtr"), dotted.alias("valut"),
        text.alias("sgtxt"), F.lit(header.credit_key).alias("newbs_01"), F.col("offset_account").alias("newko_01"),
        amount.alias("wrbtr_01"), text.alias("sgtxt_01"))


def deposit_totals(payouts: DataFrame, merchants: DataFrame, start, end,
                   excluded=DEFAULT_EXCLUDED_MERCHANTS) -> DataFrame:
    """Expected bank deposits per pay date: debit per merchant with bank details, credit as a daily total.

    Missing amounts add nothing, so a deposit of nothing but those is 0.
    """
    in_period = F.col("pay_date").between(F.lit(start), F.lit(end))
    debit = (payouts.filter((F.col("kind") == DEBIT_PAYOUT) & in_period & not_excluded("merchant_id", excluded))
             .groupBy("pay_date", "merchant_id")
             .agg(F.coalesce(F.sum(F.col("amount_minor").cast("decimal(20,0)") / F.lit(100)), F.lit(0)).cast("decimal(30,2)").alias("amount")))
    m = bounded_broadcast(merchants.select(F.col("merchant_id").alias("_m_id"), F.col("name").alias("merchant_name"),
                                           "bank", "bank_account"))
    debit = (debit.join(m, F.col("merchant_id") == F.col("_m_id"), "left")
             .select("pay_date", F.lit(DEBIT_PAYOUT).alias("card_type"), "merchant_id", "merchant_name", "bank",
                     "bank_account", "amount"))
    credit = (payouts.filter((F.col("kind") == CREDIT_PAYOUT) & in_period).groupBy("pay_date")
              .agg(F.coalesce(F.sum("amount_minor"), F.lit(0)).alias("_sum"))
              .select("pay_date", F.lit(CREDIT_PAYOUT).alias("card_type"),
                      F.lit(None).cast("long").alias("merchant_id"), F.lit(None).cast("string").alias("merchant_name"),
                      F.lit(None).cast("string").alias("bank"), F.lit(None).cast("string").alias("bank_account"),
                      units("_sum").cast("decimal(30,2)").alias("amount")))
    return debit.unionByName(credit)
