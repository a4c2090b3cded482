"""Coupons: extracting them from sales, choosing attempts and checking them against the ERP."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.config import STATUS_PRIORITY
from cardrecon.functions.codes import as_number, blank_to_null, is_valid_unique, strip_zeros, trimmed
from cardrecon.operators.dims import left_join_skipping_nulls

CASH_DESK_SOURCE = "CAJA"

ATTEMPT_COLUMNS = ("attempt_id", "sale_id", "coupon", "coupon_clean", "sale_date", "coupon_source",
                   "state", "payer_id", "response")


def extract_coupons(sales: DataFrame, keep=("sale_id", "sale_date")) -> DataFrame:
    """Coupon of each staged sale: its valid unique number (zeros kept), else its auth code.

    Columns: those of ``keep``, coupon, coupon_source; sales with neither give no row.
    """
    coupon = (F.when(is_valid_unique("unique_no"), trimmed("unique_no"))
              .otherwise(blank_to_null("auth_code")))
    source = F.when(is_valid_unique("unique_no"), F.col("kind")).otherwise(F.lit(CASH_DESK_SOURCE))
    return (sales.select(*keep, coupon.alias("coupon"), source.alias("coupon_source"))
            .filter(F.col("coupon").isNotNull()))


def _priority_rank(priority) -> F.Column:
    """0 for the first state of the list, 1 for the second, ...; states not listed rank last."""
    rank = F.lit(len(priority))
    for i, state in reversed(list(enumerate(priority))):
        rank = F.when(F.col("state") == state, F.lit(i)).otherwise(rank)
    return rank


def best_attempt(attempts: DataFrame, priority=STATUS_PRIORITY, columns=ATTEMPT_COLUMNS) -> DataFrame:
    """One attempt per sale: first by state priority, then the highest attempt id.

    Implemented as a grouped max over a struct, which aggregates partially on the map side,
    so a sale with very many attempts never lands whole in one task.
    """
    payload = [c for c in columns if c != "sale_id"]
    order = F.struct((-_priority_rank(priority)).alias("_p"), F.col("attempt_id").alias("_id"),
                     *[F.col(c) for c in payload if c != "attempt_id"])
    best = attempts.groupBy("sale_id").agg(F.max(order).alias("_b"))
    return best.select("sale_id", F.col("_b._id").alias("attempt_id"),
                       *[F.col(f"_b.{c}").alias(c) for c in payload if c != "attempt_id"])


def latest_attempt(attempts: DataFrame, columns=ATTEMPT_COLUMNS) -> DataFrame:
    """The attempt with the highest id per sale."""
    return best_attempt(attempts, priority=(), columns=columns)


def erp_by_operation(erp_payments: DataFrame) -> DataFrame:
    """One row per ERP operation: the row with the lowest document type (NULL types last).

    Columns: operation_no, erp_doc_type, payer_id, response.  Pre-aggregated before any join.
    """
    order = F.struct(F.col("erp_doc_type").isNull().alias("_null"), F.col("erp_doc_type"),
                     F.col("payer_id"), F.col("response"))
    return (erp_payments.groupBy("operation_no").agg(F.min(order).alias("_e"))
            .select("operation_no", F.col("_e.erp_doc_type").alias("erp_doc_type"),
                    F.col("_e.payer_id").alias("payer_id"), F.col("_e.response").alias("response")))


def min_doc_type_by_operation_text(erp_payments: DataFrame) -> DataFrame:
    """Lowest ERP document type per operation number written as a plain integer."""
    return (erp_payments.groupBy(F.col("operation_no").cast("string").alias("operation_text"))
            .agg(F.min("erp_doc_type").alias("erp_doc_type")))


def lookup_erp(df: DataFrame, coupon_col: str, erp_payments: DataFrame, prefix: str = "erp_") -> DataFrame:
    """Left join the zero-stripped, all-digit coupon to the ERP operation it names.

    Adds ``{prefix}found``, ``{prefix}payer_id`` and ``{prefix}response``.
    """
    ops = erp_by_operation(erp_payments).select(
        F.col("operation_no").alias("_op"), F.col("payer_id").alias(f"{prefix}payer_id"),
        F.col("response").alias(f"{prefix}response"), F.lit(True).alias("_known"))
    keyed = df.withColumn("_coupon_no", as_number(strip_zeros(coupon_col)))
    out = left_join_skipping_nulls(keyed, ops, ["_coupon_no"], ["_op"])
    return out.withColumn(f"{prefix}found", F.col("_known").isNotNull()).drop("_coupon_no", "_known")
