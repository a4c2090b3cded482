"""Reports over payout lines matched to their sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.config import CREDIT_PAYOUT, DEBIT_PAYOUT, DEFAULT_DOC_TYPE
from cardrecon.functions.codes import is_valid_unique, report_coupon, strip_zeros
from cardrecon.operators.attach import attach_coupon, attach_web_order, resolve_doc_type
from cardrecon.operators.balances import owed_cumulative, owed_prorata
from cardrecon.operators.dims import narrow_to
from cardrecon.operators.matching import MATCH_KEYS, match_pairs, match_payouts, payout_match_keys, sale_match_keys

AUTH_CODE_PARTS = 32


def matched_pairs(payouts: DataFrame, sales: DataFrame, mode: str) -> DataFrame:
    """(settlement_id, sale_id) for every payout line under a match mode; NULL sale when unmatched."""
    return match_pairs(payouts, sales, mode)


def credit_period_pairs(payouts: DataFrame, sales: DataFrame, start, end) -> DataFrame:
    """Unguarded matches of the credit payouts paid in [start, end].

    Auth-code matches carry no date guard here, so the period filter comes first to keep the join output
    proportional to the period.  All sales with one very common auth code would meet in one task: they are dealt
    out over ``AUTH_CODE_PARTS`` parts, and the period's few payouts that match by auth code visit each part.
    """
    p = payouts.filter((F.col("kind") == CREDIT_PAYOUT) & F.col("pay_date").between(F.lit(start), F.lit(end)))
    lines = payout_match_keys(p, "unguarded").select("settlement_id", *MATCH_KEYS)
    keyed = sale_match_keys(sales, "unguarded", ("sale_id",))
    by_auth_code, first = F.col("_m_tag") == "A", F.lit(0).cast("long")
    visits = F.when(by_auth_code, F.sequence(first, F.lit(AUTH_CODE_PARTS - 1).cast("long"))).otherwise(F.array(first))
    part = F.when(by_auth_code, F.pmod(F.xxhash64("s_sale_id"), F.lit(AUTH_CODE_PARTS))).otherwise(first)
    pairs = (lines.withColumn("_part", F.explode(visits)).join(keyed.withColumn("_part", part), [*MATCH_KEYS, "_part"])
             .select("settlement_id", F.col("s_sale_id").alias("sale_id")))
    alone = lines.join(keyed.select(*MATCH_KEYS).distinct(), MATCH_KEYS, "left_anti")
    return pairs.unionByName(alone.select("settlement_id", F.lit(None).cast("long").alias("sale_id")))


def coupon_attempts_of_matches(payouts: DataFrame, sales: DataFrame, attempts: DataFrame) -> DataFrame:
    """Each fallback-guarded match with the attempts of its matched sale (settlement, sale, attempt, payer, response)."""
    m = match_payouts(payouts, sales, "fallback_guarded", sale_columns=("sale_id", "sale_date"))
    out = attach_coupon(m, attempts)
    return out.select("settlement_id", F.col("s_sale_id").alias("sale_id"), F.col("a_attempt_id").alias("attempt_id"),
                      F.col("a_payer_id").alias("payer_id"), F.col("a_response").alias("response"))


def matched_money(payouts: DataFrame, sales: DataFrame, by: str) -> DataFrame:
    """The amount of payout lines per ``by``, and the count and amount of those that match at least one sale.

    Lines are summed per match key before the join and sales are reduced to their keys, so a common key costs
    one row on each side.  NULL amounts add nothing.
    """
    summed = (payout_match_keys(payouts, "fallback_guarded").groupBy(by, *MATCH_KEYS)
              .agg(F.count(F.lit(1)).alias("_lines"), F.coalesce(F.sum("amount_minor"), F.lit(0)).alias("_minor")))
    sold = narrow_to(sale_match_keys(sales, "fallback_guarded", ()), summed, MATCH_KEYS).distinct().withColumn("_sold", F.lit(True))
    if_sold = lambda c: F.sum(F.when(F.col("_sold"), F.col(c)).otherwise(0))
    return summed.join(sold, MATCH_KEYS, "left").groupBy(by).agg(
        F.sum("_minor").alias("amount_minor"), if_sold("_lines").alias("matched_lines"), if_sold("_minor").alias("matched_minor"))


def web_orders_of_payouts(payouts: DataFrame, web_orders: DataFrame) -> DataFrame:
    out = attach_web_order(payouts.select("settlement_id", "unique_no"), web_orders)
    return out.select("settlement_id", F.col("w_session_id").alias("session_id"),
                      F.col("w_order_ref").alias("order_ref"))


def doc_types_of_matches(payouts: DataFrame, sales: DataFrame, attempts: DataFrame) -> DataFrame:
    """Reported document type of each attach-coupon row, with and without the response's code."""
    m = match_payouts(payouts, sales, "fallback_guarded", sale_columns=("sale_id", "sale_date", "doc_type"))
    out = attach_coupon(m, attempts)
    out = resolve_doc_type(out, out="doc_type")
    out = resolve_doc_type(out, use_response=False, out="doc_type_sale_only")
    return out.select("settlement_id", F.col("s_sale_id").alias("sale_id"), F.col("a_attempt_id").alias("attempt_id"),
                      "doc_type", "doc_type_sale_only")


def dedupe_matches(payouts: DataFrame, sales: DataFrame, payload=("settlement_id",), narrow: bool = False) -> DataFrame:
    """One fallback-guarded match per (kind, unique_no, auth_code, sale_date[, amount for debit]).

    The kept row has the greatest document type, a missing type ranking above all, and is
    then reported as Z5.  A grouped max over a struct picks it, so hot groups aggregate
    map-side.  ``payload`` names payout columns carried from the kept row.
    """
    m = match_payouts(payouts, sales, "fallback_guarded", sale_columns=("sale_id", "doc_type"), narrow=narrow)
    m = m.withColumn("amount_key", F.when(F.col("kind") == DEBIT_PAYOUT, F.col("amount_minor")))
    keys = ["kind", "unique_no", "auth_code", "sale_date", "amount_key"]
    order = F.struct(F.col("s_doc_type").isNull().alias("_null"), F.col("s_doc_type").alias("_doc"),
                     F.col("settlement_id").alias("_sid"),
                     *[F.col(c).alias(f"_p_{c}") for c in payload if c != "settlement_id"])
    best = m.groupBy(*keys).agg(F.max(order).alias("_b"))
    return best.select(*keys, F.coalesce(F.col("_b._doc"), F.lit(DEFAULT_DOC_TYPE)).alias("doc_type"),
                       F.col("_b._sid").alias("settlement_id"),
                       *[F.col(f"_b._p_{c}").alias(c) for c in payload if c != "settlement_id"])


def latest_installment_flags(df: DataFrame, tie_breakers=("settlement_id",)) -> DataFrame:
    """Flag one row per sale group and kind: latest pay date (NULL latest), then highest installment.

    The group is the stored unique number when valid, otherwise (auth code, sale date).  Adds
    ``is_latest``.  The winner of each group is found with a grouped max over a struct (map-
    side partial aggregation, safe for a hot group); rows are then matched to their group's
    winner, and a window runs only among exact copies of the winning row to flag one of them.
    """
    from pyspark.sql import Window

    valid = F.coalesce(is_valid_unique("unique_no"), F.lit(False))
    keyed = (df.withColumn("_g_valid", valid)
             .withColumn("_g_unique", F.when(valid, F.col("unique_no")))
             .withColumn("_g_auth", F.when(~valid, F.col("auth_code")))
             .withColumn("_g_date", F.when(~valid, F.col("sale_date"))))
    group = ["kind", "_g_valid", "_g_unique", "_g_auth", "_g_date"]
    order = F.struct(F.col("pay_date").isNull().alias("pn"), F.col("pay_date").alias("pd"),
                     F.col("installment_no").isNull().alias("inn"), F.col("installment_no").alias("i"),
                     *[(-F.col(c)).alias(f"t{k}") for k, c in enumerate(tie_breakers)])
    keyed = keyed.withColumn("_order", order)
    best = keyed.groupBy(*group).agg(F.max("_order").alias("_best"))
    best = best.select(*[F.col(c).alias(f"_b{c}") for c in group], "_best")
    cond = None
    for c in group:
        term = F.col(c).eqNullSafe(F.col(f"_b{c}"))
        cond = term if cond is None else cond & term
    joined = keyed.join(best, cond, "left")
    winner = F.col("_order") == F.col("_best")
    copies = Window.partitionBy(*group, *tie_breakers, "pay_date", "installment_no").orderBy(F.lit(1))
    flagged = joined.withColumn("is_latest", winner & (F.row_number().over(copies) == 1))
    return flagged.drop("_order", "_best", *[f"_b{c}" for c in group], *group[1:])


def latest_installment(payouts: DataFrame) -> DataFrame:
    """Each sale group's latest reported installment among payout lines.

    Computed as a grouped max over a struct (map-side partial aggregation), not a window.
    """
    valid = F.coalesce(is_valid_unique("unique_no"), F.lit(False))
    keyed = (payouts
             .withColumn("g_unique", F.when(valid, F.col("unique_no")))
             .withColumn("g_auth", F.when(~valid, F.col("auth_code")))
             .withColumn("g_date", F.when(~valid, F.col("sale_date")))
             .withColumn("g_valid", valid))
    order = F.struct(F.col("pay_date").isNull().alias("_pn"), F.col("pay_date").alias("_pd"),
                     F.col("installment_no").isNull().alias("_in"), F.col("installment_no").alias("_i"),
                     (-F.col("settlement_id")).alias("_sid"))
    best = keyed.groupBy("kind", "g_valid", "g_unique", "g_auth", "g_date").agg(F.max(order).alias("_b"))
    return best.select("kind", F.col("g_unique").alias("unique_no"), F.col("g_auth").alias("auth_code"),
                       F.col("g_date").alias("sale_date"), (-F.col("_b._sid")).alias("settlement_id"),
                       F.col("_b._pd").alias("pay_date"), F.col("_b._i").alias("installment_no"))


def installment_balance(payouts: DataFrame, sales: DataFrame) -> DataFrame:
    """Owed after each credit installment by the pro-rata and cumulative methods."""
    m = match_payouts(payouts.filter(F.col("kind") == CREDIT_PAYOUT), sales, "fallback_guarded",
                      sale_columns=("sale_id", "amount_minor"))
    args = (F.col("s_amount_minor"), F.col("amount_minor"), F.col("installment_no"), F.col("installments"),
            F.col("retention_code"))
    return m.select("settlement_id", F.col("s_sale_id").alias("sale_id"),
                    owed_prorata(*args).alias("owed_prorata"), owed_cumulative(*args).alias("owed_cumulative"))


def unmatched_payouts(payouts: DataFrame, sales: DataFrame) -> DataFrame:
    """Payout lines with no fallback-guarded match, one row per settlement id."""
    m = match_payouts(payouts, sales, "fallback_guarded", sale_columns=("sale_id",))
    line = F.struct("kind", "merchant_id", "pay_date", "amount_minor", report_coupon().alias("coupon"))
    per_id = m.groupBy("settlement_id").agg(F.count("s_sale_id").alias("_matches"), F.min(line).alias("_line"))
    return per_id.filter("_matches = 0").select("settlement_id", "_line.*")


def sales_without_payout(payouts: DataFrame, sales: DataFrame) -> DataFrame:
    """Closed sales that no payout line matches (fallback guarded), one row per sale id."""
    pairs = match_pairs(payouts, sales, "fallback_guarded").filter(F.col("sale_id").isNotNull())
    return (sales.join(pairs.select("sale_id").distinct(), "sale_id", "left_anti")
            .select("sale_id", "kind", "sale_date", "merchant_id", "amount_minor")
            .dropDuplicates(["sale_id"]))


def debit_amount_mismatch(payouts: DataFrame, sales: DataFrame) -> DataFrame:
    """Debit payouts matched by unique number whose amount differs from the sale's."""
    p = (payouts.filter((F.col("kind") == DEBIT_PAYOUT) & is_valid_unique("unique_no"))
         .select("settlement_id", strip_zeros("unique_no").alias("_u"), F.col("amount_minor").alias("payout_minor")))
    s = (sales.filter(F.col("kind") == "CDN")
         .select("sale_id", strip_zeros("unique_no").alias("_u"), F.col("amount_minor").alias("sale_minor"))
         .filter(F.col("_u").isNotNull()))
    j = p.join(s, "_u")
    differ = ~F.col("payout_minor").eqNullSafe(F.col("sale_minor"))
    return (j.filter(differ)
            .select("settlement_id", "sale_id", "payout_minor", "sale_minor",
                    (F.col("payout_minor") - F.col("sale_minor")).alias("difference"))
            .dropDuplicates(["settlement_id", "sale_id"]))


