"""Matching payout lines back to the sales they pay.

A payout matches a sale of the same card type through one of two terms:

* **U**: the payout's unique number is valid and equals the sale's, ignoring leading zeros;
* **A**: the payout's unique number is present but not valid, and the auth codes are equal.

A guard **G** (same sale date and, for debit, same amount) applies to one or both terms
depending on the report:

========================  ==================
mode                      condition
========================  ==================
``fallback_guarded``      ``U OR (A AND G)``
``all_guarded``           ``(U OR A) AND G``
``unguarded``             ``U OR A``
========================  ==================

Written literally, the OR condition plans as a nested-loop join.  U and A exclude each
other on the payout side, so every payout carries exactly one tagged key and every sale is
exploded into its two tagged keys; one left equi-join on
``(payout kind, tag, key, date key, amount key)`` is then exactly the OR condition.  The
guard columns hold the real value where the mode guards that term and a constant elsewhere.
Keys are separate columns, never a struct, so NULL parts never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.config import CREDIT_PAYOUT, CREDIT_SALE, DEBIT_PAYOUT, DEBIT_SALE
from cardrecon.functions.codes import is_valid_unique, strip_zeros, trimmed
from cardrecon.functions.columns import digest

MODES = {
    # mode: (guard on U, guard on A)
    "fallback_guarded": (False, True),
    "all_guarded": (True, True),
    "unguarded": (False, False),
}



def _no_date() -> Column:
    return F.lit("1900-01-01").cast("date")


def _no_amount() -> Column:
    return F.lit(0).cast("long")

MATCH_KEYS = ["_m_kind", "_m_tag", "_m_key", "_m_date", "_m_amount"]

SALE_COLUMNS = ("sale_id", "kind", "sale_date", "pay_date", "merchant_id", "amount_minor",
                "installments", "unique_no", "auth_code", "doc_type")


def _guarded_date(guard: bool, date: Column) -> Column:
    return date if guard else _no_date()


def _guarded_amount(guard: bool, is_debit: Column, amount: Column) -> Column:
    if not guard:
        return _no_amount()
    return F.when(is_debit, amount.cast("long")).otherwise(_no_amount())


def payout_match_keys(payouts: DataFrame, mode: str) -> DataFrame:
    """Add the single tagged match key of each payout line."""
    guard_u, guard_a = MODES[mode]
    valid = is_valid_unique("unique_no")
    tag = (F.when(valid, F.lit("U"))
           .when(trimmed("unique_no").isNotNull(), F.lit("A")))
    is_debit = F.col("kind") == DEBIT_PAYOUT
    return (payouts
            .withColumn("_m_kind", F.when(F.col("kind").isin(CREDIT_PAYOUT, DEBIT_PAYOUT), F.col("kind")))
            .withColumn("_m_tag", tag)
            .withColumn("_m_key", F.when(F.col("_m_tag") == "U", strip_zeros("unique_no"))
                        .when(F.col("_m_tag") == "A", trimmed("auth_code")))
            .withColumn("_m_date", F.when(F.col("_m_tag") == "U", _guarded_date(guard_u, F.col("sale_date")))
                        .otherwise(_guarded_date(guard_a, F.col("sale_date"))))
            .withColumn("_m_amount", F.when(F.col("_m_tag") == "U",
                                            _guarded_amount(guard_u, is_debit, F.col("amount_minor")))
                        .otherwise(_guarded_amount(guard_a, is_debit, F.col("amount_minor")))))


def sale_match_keys(sales: DataFrame, mode: str, columns=SALE_COLUMNS, prefix: str = "s_") -> DataFrame:
    """Explode each sale into its U and A keys; sale columns are renamed with ``prefix``."""
    guard_u, guard_a = MODES[mode]
    payout_kind = (F.when(F.col("kind") == CREDIT_SALE, F.lit(CREDIT_PAYOUT))
                   .when(F.col("kind") == DEBIT_SALE, F.lit(DEBIT_PAYOUT)))
    is_debit = F.col("kind") == DEBIT_SALE
    u = F.struct(F.lit("U").alias("tag"), strip_zeros("unique_no").alias("key"),
                 _guarded_date(guard_u, F.col("sale_date")).alias("date"),
                 _guarded_amount(guard_u, is_debit, F.col("amount_minor")).alias("amount"))
    a = F.struct(F.lit("A").alias("tag"), trimmed("auth_code").alias("key"),
                 _guarded_date(guard_a, F.col("sale_date")).alias("date"),
                 _guarded_amount(guard_a, is_debit, F.col("amount_minor")).alias("amount"))
    present = [c for c in columns if c in sales.columns]
    keyed = (sales
             .select(payout_kind.alias("_m_kind"), F.explode(F.array(u, a)).alias("_k"),
                     *[F.col(c).alias(prefix + c) for c in present])
             .select("_m_kind", F.col("_k.tag").alias("_m_tag"), F.col("_k.key").alias("_m_key"),
                     F.col("_k.date").alias("_m_date"), F.col("_k.amount").alias("_m_amount"),
                     *[prefix + c for c in present]))
    return keyed.filter(F.col("_m_kind").isNotNull() & F.col("_m_key").isNotNull()
                        & F.col("_m_date").isNotNull() & F.col("_m_amount").isNotNull())


def match_payouts(payouts: DataFrame, sales: DataFrame, mode: str = "fallback_guarded",
                  sale_columns=SALE_COLUMNS, prefix: str = "s_", narrow: bool = False) -> DataFrame:
    """Left join of payout lines to the sales they match under ``mode``.

    One row per (payout row, matching sale row); a payout without a match keeps one row with
    NULL sale columns.  Sale columns come back prefixed with ``s_``.

    With ``narrow`` (for payouts scoped to a day or a period), the sale keys are first
    filtered by a broadcast of the payouts' distinct keys, when that set is provably small,
    so the sale history is scanned but never shuffled.
    """
    from cardrecon.operators.dims import left_join_skipping_nulls, narrow_to

    left = payout_match_keys(payouts, mode)
    right = sale_match_keys(sales, mode, sale_columns, prefix)
    if narrow:
        right = narrow_to(right, left, MATCH_KEYS)
    return left_join_skipping_nulls(left, right, MATCH_KEYS).drop(*MATCH_KEYS)


def sales_with_key_facts(sales: DataFrame, facts_by_key: DataFrame, facts, mode: str, columns) -> DataFrame:
    """Each different sale row once, with the facts known under its unique number and under its auth code.

    ``columns`` are the sale columns to return, with sale_id among them.  Only they are shuffled; a digest of the row
    still tells sales apart that differ in others.  ``facts_by_key`` has one row per match key; fact ``x`` comes back as
    ``unique_x`` and ``auth_x``, NULL where there is none.  A payout line has one key only, so no line counts under both.
    """
    sales, columns = sales.withColumn("_row", digest(sales.columns)), [*columns, "_row"]
    # A sale's row under its unique number stays without facts too, so only sales that may have no such row are added.
    met = (sale_match_keys(sales, mode, columns).join(facts_by_key.withColumn("_met", F.lit(True)), MATCH_KEYS, "left")
           .where((F.col("_m_tag") == "U") | F.col("_met")).select(*[F.col(f"s_{c}").alias(c) for c in columns], "_m_tag", *facts))
    unique = F.when(F.col("kind").isin(CREDIT_SALE, DEBIT_SALE), strip_zeros("unique_no"))
    others = sales.where(unique.isNull() | F.col("sale_date").isNull() | F.col("amount_minor").isNull()).select(*columns)
    rows = met.unionByName(others, allowMissingColumns=True)
    # Repeated sale rows bring the same facts, so the greatest is the only one.
    return rows.groupBy(*columns).agg(*[F.max(F.when(F.col("_m_tag") == tag, F.col(x))).alias(f"{name}_{x}")
                                        for tag, name in (("U", "unique"), ("A", "auth")) for x in facts]).drop("_row")


def match_doc_types(payouts: DataFrame, sales: DataFrame, mode: str) -> DataFrame:
    """Payout lines with the document types of their matched sales, without building the pairs.

    One row per (payout row, document type): ``s_doc_type``, ``s_sales`` (how many matched sales have it) and
    ``s_first`` (whether the matched sale with the lowest id does).  A payout without a match keeps one
    row with NULL and counts as its own single match.  Sales are counted per key before the join, so a very
    common key costs one row on each side.
    """
    from cardrecon.operators.dims import left_join_skipping_nulls

    counted = (sale_match_keys(sales, mode, ("sale_id", "doc_type")).groupBy(*MATCH_KEYS, "s_doc_type")
               .agg(F.min("s_sale_id").alias("first_id"), F.count(F.lit(1)).alias("sales")))
    by_key = counted.groupBy(*MATCH_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("first_id", F.col("s_doc_type").alias("doc_type"), "sales"))).alias("_docs"))
    joined = left_join_skipping_nulls(payout_match_keys(payouts, mode), by_key, MATCH_KEYS).drop(*MATCH_KEYS)
    return (joined.select("*", F.posexplode_outer("_docs").alias("_place", "_doc"))
            .withColumn("s_doc_type", F.col("_doc.doc_type")).withColumn("s_sales", F.coalesce("_doc.sales", F.lit(1)))
            .withColumn("s_first", F.coalesce("_place", F.lit(0)) == 0).drop("_docs", "_place", "_doc"))


def match_pairs(payouts: DataFrame, sales: DataFrame, mode: str) -> DataFrame:
    """(settlement_id, sale_id) pairs of :func:`match_payouts`."""
    return (match_payouts(payouts, sales, mode, sale_columns=("sale_id",))
            .select("settlement_id", F.col("s_sale_id").alias("sale_id")))
