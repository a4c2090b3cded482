"""Table changes as pure functions: what a close, an archive or a coupon merge would write.

Each function returns the rows to append (and, by key, to delete).  :mod:`cardrecon.store`
commits them to the versioned tables in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.config import APPROVED, CLOSE_PRIORITY, DEFAULT_EXCLUDED_MERCHANTS, REPROCESSED
from cardrecon.functions.codes import not_excluded
from cardrecon.functions.text import doc_code_of
from cardrecon.operators.coupons import ATTEMPT_COLUMNS, best_attempt, extract_coupons
from cardrecon.operators.dims import narrow_to
from cardrecon.operators.profiles import classify_profile
from cardrecon.plans.reconciliation import latest_open_day

HISTORY_COLUMNS = ["sale_id", "kind", "sale_date", "pay_date", "merchant_id", "amount_minor", "installments",
                   "unique_no", "auth_code", "doc_type"]
ARCHIVED_PAYOUT_COLUMNS = ["settlement_id", "merchant_id", "sale_date", "pay_date", "amount_minor", "unique_no",
                           "auth_code"]


def earliest_open_sale_day(sales: DataFrame, excluded=DEFAULT_EXCLUDED_MERCHANTS):
    """The earliest sale date among staged sales of non-excluded merchants (a single value)."""
    row = sales.filter(not_excluded("merchant_id", excluded)).agg(F.min("sale_date").alias("d")).first()
    return row["d"]


def close_day_rows(sales: DataFrame, attempts: DataFrame, day, profile_sale_ids: DataFrame | None = None,
                   excluded=DEFAULT_EXCLUDED_MERCHANTS) -> DataFrame:
    """Sales a close of ``day`` moves to history: approved or processed, with a chosen attempt.

    Sales of excluded merchants, or without a merchant, stay staged.  ``doc_type`` is the document code of that
    attempt's response.  ``profile_sale_ids`` optionally restricts to the sales of one profile.
    """
    rows = sales.filter((F.col("sale_date") == F.lit(day)) & F.col("status").isin(APPROVED, REPROCESSED)
                        & not_excluded("merchant_id", excluded))
    if profile_sale_ids is not None:
        rows = rows.join(profile_sale_ids, "sale_id", "left_semi")
    best = best_attempt(narrow_to(attempts, rows, "sale_id"), CLOSE_PRIORITY).select(F.col("sale_id").alias("_b_sale_id"),
                                                         doc_code_of("response").alias("doc_type"))
    out = rows.join(best, F.col("sale_id") == F.col("_b_sale_id"), "inner")
    return out.select(*HISTORY_COLUMNS)


def close_day(sales: DataFrame, attempts: DataFrame, day, excluded=DEFAULT_EXCLUDED_MERCHANTS,
              profile_sale_ids: DataFrame | None = None):
    """Plan a day close: ``(refused_reason, rows)``.

    Refused when an earlier day is still open (``rows`` is then empty) or nothing qualifies.
    """
    open_row = latest_open_day(sales, day, excluded).first()
    rows = close_day_rows(sales, attempts, day, profile_sale_ids, excluded)
    if open_row["has_open"]:
        return f"an earlier sale day is still open: {open_row['open_day']}", rows.limit(0)
    if rows.isEmpty():
        return "no sales qualify for closing", rows
    return None, rows


def sales_with_profile(sales: DataFrame, attempts: DataFrame, erp_payments: DataFrame, cost_centers: DataFrame,
                       day) -> DataFrame:
    """(sale_id, profile) of the sales of ``day``, judged by the attempt that a close of that day chooses."""
    rows = sales.filter(F.col("sale_date") == F.lit(day))
    return classify_profile(rows, narrow_to(attempts, rows, "sale_id"), erp_payments, cost_centers, narrow=True,
                            priority=CLOSE_PRIORITY).select("sale_id", "profile")


def close_day_by_profile(sales: DataFrame, attempts: DataFrame, erp_payments: DataFrame, cost_centers: DataFrame,
                         day) -> DataFrame:
    """What closing ``day`` for one profile after the other moves to history, with the profile of each sale.

    Every sale has one profile, so the closes never compete for a sale and together move what one close would.
    """
    _, rows = close_day(sales, attempts, day)
    profiles = sales_with_profile(sales, attempts, erp_payments, cost_centers, day)
    return rows.join(profiles, "sale_id").select("profile", *HISTORY_COLUMNS)


def archive_sales(sales: DataFrame, history: DataFrame, kind, status) -> DataFrame:
    """Staged sales of one kind and status not yet in history, without document type."""
    rows = (sales.filter((F.col("kind") == kind) & (F.col("status") == status))
            .join(history.select("sale_id"), "sale_id", "left_anti"))
    return rows.withColumn("doc_type", F.lit(None).cast("string")).select(*HISTORY_COLUMNS)


def archive_payouts(payouts: DataFrame, history: DataFrame, kind, day) -> DataFrame:
    """Staged payout lines of one kind and pay date not yet in history (all staged columns kept)."""
    return (payouts.filter((F.col("kind") == kind) & (F.col("pay_date") == F.lit(day)))
            .join(history.select("settlement_id"), "settlement_id", "left_anti"))


def new_coupon_attempts(sales: DataFrame, attempts: DataFrame) -> DataFrame:
    """Attempts an insert-only merge of the sales' coupons would add.

    Key: raw coupon and sale date; a sale without a date shares its coupon with no other sale, so there the sale
    itself stands in for the date.  Among candidates sharing a key the lowest sale id wins.  New ids are the
    current highest id plus the sale id, unique because each sale yields one candidate, and stable on rerun.
    """
    undated = F.when(F.col("sale_date").isNull(), F.col("sale_id"))
    first = (extract_coupons(sales).groupBy("coupon", "sale_date", undated.alias("_undated"))
             .agg(F.min(F.struct("sale_id", "coupon_source")).alias("_c")))
    first = first.select(F.col("_c.sale_id").alias("sale_id"), "coupon", "sale_date",
                         F.col("_c.coupon_source").alias("coupon_source"), "_undated")
    existing = attempts.select(F.col("coupon").alias("_ec"), F.col("sale_date").alias("_ed"), undated.alias("_eu"))
    new = first.join(existing, (F.col("coupon") == F.col("_ec")) & F.col("sale_date").eqNullSafe(F.col("_ed"))
                     & F.col("_undated").eqNullSafe(F.col("_eu")), "left_anti")
    max_id = max_value(attempts, "attempt_id")
    return new.select((F.lit(max_id) + F.col("sale_id")).alias("attempt_id"), "sale_id", "coupon",
                      F.lit(None).cast("string").alias("coupon_clean"), "sale_date", "coupon_source",
                      F.lit(None).cast("string").alias("state"), F.lit(None).cast("string").alias("payer_id"),
                      F.lit(None).cast("string").alias("response"))


def max_value(df: DataFrame, column: str) -> int:
    """The largest value of a numeric id column (0 for an empty table), read as one scalar."""
    return int(df.agg(F.coalesce(F.max(column), F.lit(0))).first()[0])


def merge_coupons(sales: DataFrame, attempts: DataFrame) -> DataFrame:
    """The attempts table after an insert-only merge of the staged sales' coupons."""
    return attempts.select(*ATTEMPT_COLUMNS).unionByName(new_coupon_attempts(sales, attempts))
