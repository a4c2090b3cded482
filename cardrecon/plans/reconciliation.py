"""Daily reconciliation of staged sales against ERP payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.config import (APPROVED, BUCKETS, DEFAULT_EXCLUDED_MERCHANTS, EXPORT_PRIORITY,
                              NOT_FOUND, OPEN_DAY_STATUSES, PENDING, REJECTED_STATUSES, REPROCESSED,
                              STATUS_PRIORITY)
from cardrecon.functions.codes import not_excluded, strip_zeros
from cardrecon.functions.formats import card_label
from cardrecon.functions.money import units
from cardrecon.functions.text import repair_name, with_response_fields
from cardrecon.operators.coupons import best_attempt, extract_coupons, lookup_erp
from cardrecon.operators.dims import left_join_skipping_nulls, narrow_to
from cardrecon.operators.profiles import FICA, SD, attach_erp_context, classify_profile



def _zero():
    return F.lit(0).cast("long")


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _units_if(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, units("amount_minor"))), _zero())


def _bucket_measures(profile_ok=None):
    if profile_ok is None:
        profile_ok = F.lit(True)
    approved = (F.col("status") == APPROVED) & profile_ok
    reprocessed = (F.col("status") == REPROCESSED) & profile_ok
    rejected = F.col("status").isin(*REJECTED_STATUSES)
    return [
        F.count(F.lit(1)).alias("total_count"), _units_if(F.lit(True)).alias("total_units"),
        _count_if(approved).alias("approved_count"), _units_if(approved).alias("approved_units"),
        _count_if(rejected).alias("rejected_count"), _units_if(rejected).alias("rejected_units"),
        _count_if(reprocessed).alias("reprocessed_count"), _units_if(reprocessed).alias("reprocessed_units"),
    ]


def _day_sales(sales: DataFrame, day, excluded) -> DataFrame:
    return sales.filter((F.col("sale_date") == F.lit(day)) & not_excluded("merchant_id", excluded))


def daily_status(sales, attempts, erp, cost_centers, day, profile=None,
                 excluded=DEFAULT_EXCLUDED_MERCHANTS) -> DataFrame:
    """One row of counts and units per status bucket for a sale day.

    The profile, when given, restricts only the approved and reprocessed buckets.  An empty
    day gives one row of zeros.
    """
    rows = _day_sales(sales, day, excluded)
    profile_ok = F.lit(True)
    if profile is not None:
        rows = classify_profile(rows, narrow_to(attempts, rows, "sale_id"), erp, cost_centers, narrow=True)
        profile_ok = F.col("profile") == profile
    return rows.agg(*_bucket_measures(profile_ok))


def daily_status_trend(sales: DataFrame, excluded=DEFAULT_EXCLUDED_MERCHANTS) -> DataFrame:
    """The daily status summary for every sale day, without a profile restriction."""
    rows = sales.filter(not_excluded("merchant_id", excluded) & F.col("sale_date").isNotNull())
    return rows.groupBy("sale_date").agg(*_bucket_measures())


def profile_totals(sales, attempts, erp, cost_centers, day, excluded=DEFAULT_EXCLUDED_MERCHANTS) -> DataFrame:
    """Per profile (SD and FICA always present) plus a TOTAL row: counts and units of one day."""
    day_rows = _day_sales(sales, day, excluded)
    rows = classify_profile(day_rows, narrow_to(attempts, day_rows, "sale_id"), erp, cost_centers, narrow=True)
    approved = F.col("status").isin(APPROVED, REPROCESSED)
    measures = [
        F.count(F.lit(1)).alias("sales_count"), _units_if(F.lit(True)).alias("sales_units"),
        _count_if(approved).alias("approved_count"), _units_if(approved).alias("approved_units"),
        _units_if(F.col("kind") == "CDN").alias("debit_units"),
        _units_if(F.col("kind") == "CCN").alias("credit_units"),
    ]
    per_profile = rows.groupBy("profile").agg(*measures)
    total = rows.agg(*measures).withColumn("profile", F.lit("TOTAL"))
    agg = per_profile.unionByName(total)
    spark = sales.sparkSession
    frame = spark.createDataFrame([(SD, 0), (FICA, 1), ("TOTAL", 2)], "profile string, _order int")
    cols = ["sales_count", "sales_units", "approved_count", "approved_units", "debit_units", "credit_units"]
    out = frame.join(agg, "profile", "left")
    return out.select("profile", *[F.coalesce(F.col(c), _zero()).alias(c) for c in cols])


def latest_open_day(sales: DataFrame, before, excluded=DEFAULT_EXCLUDED_MERCHANTS) -> DataFrame:
    """The latest sale day before ``before`` still holding unclosed sales; one row."""
    rows = sales.filter(not_excluded("merchant_id", excluded) & F.col("status").isin(*OPEN_DAY_STATUSES)
                        & (F.col("sale_date") < F.lit(before)))
    return rows.agg(F.max("sale_date").alias("open_day")).withColumn("has_open", F.col("open_day").isNotNull())


def approval_rate_by_merchant(sales: DataFrame) -> DataFrame:
    """Share of each merchant's staged sales that reconciled."""
    approved = F.col("status").isin(APPROVED, REPROCESSED)
    rejected = F.col("status").isin(*REJECTED_STATUSES)
    return (sales.groupBy("merchant_id")
            .agg(F.count(F.lit(1)).alias("sales"), _count_if(approved).alias("approved"),
                 _count_if(rejected).alias("rejected"))
            .withColumn("rate", F.col("approved").cast("double") / F.col("sales").cast("double")))


LISTING_COLUMNS = ["coupon", "payer_id", "customer_name", "units", "installments", "sale_date", "pay_date",
                   "card_type", "career", "career_name", "doc_kind", "due_date", "doc_code"]


def _listing_rows(rows: DataFrame, attempts: DataFrame, priority) -> DataFrame:
    best = best_attempt(attempts, priority).select(
        F.col("sale_id").alias("_b_sale_id"), F.col("coupon").alias("coupon"),
        F.col("payer_id").alias("payer_id"), F.col("response").alias("_b_response"))
    out = rows.join(best, F.col("sale_id") == F.col("_b_sale_id"), "left").drop("_b_sale_id")
    out = with_response_fields(out, "_b_response")
    return (out.withColumn("customer_name", repair_name("customer_name"))
            .withColumn("units", units("amount_minor"))
            .withColumn("installments", F.coalesce(F.col("installments"), F.lit(0)))
            .withColumn("card_type", card_label("kind")))


def reconciliation_listing(sales, attempts, erp, cost_centers, day, bucket="approved", kind=None, profile=None,
                           excluded=DEFAULT_EXCLUDED_MERCHANTS) -> DataFrame:
    """One day's staged sales in a status bucket, with coupon, payer and validation details."""
    rows = _day_sales(sales, day, excluded)
    attempts = narrow_to(attempts, rows, "sale_id")
    b = (bucket or "total").lower()
    if b != "total":
        rows = rows.filter(F.col("status").isin(*BUCKETS[b]))
    if kind is not None:
        rows = rows.filter(F.col("kind") == kind)
    if profile is not None and b in ("approved", "reprocessed"):
        prof = classify_profile(rows.select("sale_id", "cost_center"), attempts, erp, cost_centers, narrow=True)
        rows = rows.join(prof.filter(F.col("profile") == profile).select("sale_id"), "sale_id", "left_semi")
    return _listing_rows(rows, attempts, STATUS_PRIORITY).select("sale_id", *LISTING_COLUMNS)


def reconciliation_export(sales, attempts, erp, cost_centers, day, profile=None,
                          excluded=DEFAULT_EXCLUDED_MERCHANTS) -> DataFrame:
    """One day's reconciliation over every status for a profile, with the ERP document type, deduplicated."""
    rows = _day_sales(sales, day, excluded)
    attempts = narrow_to(attempts, rows, "sale_id")
    ctx = attach_erp_context(rows.select("sale_id", "cost_center"), attempts, erp, cost_centers, narrow=True)
    ctx = ctx.withColumn("profile", F.coalesce(
        F.when(F.col("in_cost_center") | (F.col("erp_doc_type") == "FA") | (F.col("career") == "SD"), F.lit(SD)),
        F.lit(FICA))).select(F.col("sale_id").alias("_c_sale_id"), "profile", "erp_doc_type")
    rows = rows.join(ctx, F.col("sale_id") == F.col("_c_sale_id"), "left").drop("_c_sale_id")
    if profile is not None:
        rows = rows.filter(F.col("profile") == profile)
    out = _listing_rows(rows, attempts, EXPORT_PRIORITY)
    return out.select(*LISTING_COLUMNS, "erp_doc_type").distinct()


def enrich_customer_names(sales: DataFrame, attempts: DataFrame, payers: DataFrame, files: DataFrame) -> DataFrame:
    """Payer name for staged sales of the given files that have a coupon attempt.

    ``files`` holds a ``file_name`` column.  The payer comes from the best attempt; the name
    from the payer directory, repaired; 'No encontrado' when unknown.
    """
    rows = (sales.join(files.select("file_name").distinct(), "file_name", "left_semi")
            .join(attempts.select("sale_id"), "sale_id", "left_semi"))
    best = best_attempt(narrow_to(attempts, rows, "sale_id"), STATUS_PRIORITY).select(
        F.col("sale_id").alias("_b_sale_id"), "payer_id")
    named = rows.join(best, F.col("sale_id") == F.col("_b_sale_id"), "left")
    p = payers.select(F.col("payer_id").alias("_p_id"), F.col("name").alias("_p_name"))
    named = left_join_skipping_nulls(named, p, ["payer_id"], ["_p_id"])
    return named.select("sale_id", "payer_id", repair_name("_p_name").alias("customer_name"))


def files_loaded_on(sales: DataFrame, day) -> DataFrame:
    """File names of staged sales loaded on a calendar day."""
    return sales.filter(F.to_date("loaded_at") == F.lit(day)).select("file_name").distinct()


def reconcile_new_sales(sales, attempts, erp, payers) -> DataFrame:
    """The follow-up after a load: coupon, validated status, payer and repaired payer name per staged sale.

    A pending sale with a coupon becomes ENCONTRADO when the zero-stripped coupon is an ERP
    operation (payer from that operation's lowest document type) and NO EXISTE otherwise;
    other sales keep their status and the payer of their best attempt.
    """
    coupons = extract_coupons(sales).select(F.col("sale_id").alias("_c_sale_id"), "coupon")
    rows = sales.join(coupons, F.col("sale_id") == F.col("_c_sale_id"), "left").drop("_c_sale_id")
    rows = lookup_erp(rows, "coupon", erp)
    best = best_attempt(attempts, STATUS_PRIORITY).select(F.col("sale_id").alias("_b_sale_id"),
                                                          F.col("payer_id").alias("_b_payer"))
    rows = rows.join(best, F.col("sale_id") == F.col("_b_sale_id"), "left")
    validating = (F.col("status") == PENDING) & F.col("coupon").isNotNull()
    found = validating & F.col("erp_found")
    rows = (rows.withColumn("new_status", F.when(found, F.lit(APPROVED))
                            .when(validating, F.lit(NOT_FOUND)).otherwise(F.col("status")))
            .withColumn("new_payer", F.when(found, F.col("erp_payer_id")).otherwise(F.col("_b_payer"))))
    p = payers.select(F.col("payer_id").alias("_p_id"), F.col("name").alias("_p_name"))
    rows = left_join_skipping_nulls(rows, p, ["new_payer"], ["_p_id"])
    return rows.select("sale_id", F.col("new_status").alias("status"), "coupon",
                       F.col("new_payer").alias("payer_id"), repair_name("_p_name").alias("customer_name"))


def validate_coupons(sales: DataFrame, attempts: DataFrame, erp: DataFrame) -> DataFrame:
    """Check each pending sale's latest attempt against the ERP: ENCONTRADO or NO EXISTE, with payer and response."""
    from cardrecon.operators.coupons import latest_attempt

    pending = sales.filter(F.col("status") == PENDING).select("sale_id")
    latest = latest_attempt(attempts).join(pending, "sale_id", "left_semi")
    rows = latest.withColumn("coupon_clean", strip_zeros("coupon"))
    rows = lookup_erp(rows, "coupon_clean", erp)
    state = F.when(F.col("erp_found"), F.lit(APPROVED)).otherwise(F.lit(NOT_FOUND))
    return rows.select("sale_id", "attempt_id", "coupon_clean", state.alias("state"),
                       F.when(F.col("erp_found"), F.col("erp_payer_id")).alias("payer_id"),
                       F.when(F.col("erp_found"), F.col("erp_response")).alias("response"))


def reprocess_coupons(corrections: DataFrame, erp: DataFrame, extra: tuple = ()) -> DataFrame:
    """Apply corrected coupons ``(sale_id, coupon)``: success when the ERP knows the coupon.

    ``extra`` names ERP columns to return as well (erp_payer_id, erp_response).
    """
    rows = lookup_erp(corrections.select("sale_id", "coupon"), "coupon", erp)
    message = F.when(F.col("erp_found"), F.lit("coupon found in ERP; sale marked PROCESADO")) \
        .otherwise(F.lit("coupon not found in ERP; nothing changed"))
    return rows.select("sale_id", "coupon", F.col("erp_found").alias("success"), message.alias("message"), *extra)
