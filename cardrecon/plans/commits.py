"""Applying table changes to a :class:`cardrecon.store.TableStore`, each in one commit.

The rows to move or change are computed once, materialised in the store's checkpoint
folder, and then used for every table the change touches, so all tables see the same rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.config import APPROVED, NOT_FOUND, PENDING, REPROCESSED
from cardrecon.functions.codes import strip_zeros
from cardrecon.functions.files import logical_name
from cardrecon.operators.coupons import ATTEMPT_COLUMNS
from cardrecon.operators.profiles import FICA, SD
from cardrecon.plans import ingest, lifecycle, matched, reconciliation
from cardrecon.plans.files import files_after_high_water
from cardrecon.session import reliable_checkpoint
from cardrecon.sources import landing


def _keyed_update(table: DataFrame, changes: DataFrame, key: str, columns) -> DataFrame:
    """``table`` with ``columns`` replaced from ``changes`` on matching ``key`` (others untouched).

    Of several changes for one key the greatest is applied, so ``table`` never gains rows.
    """
    ch = (changes.groupBy(F.col(key).alias("_k")).agg(F.max(F.struct(*columns)).alias("_c"))
          .select("_k", *[F.col(f"_c.{c}").alias(f"_new_{c}") for c in columns]))
    out = table.join(ch, F.col(key) == F.col("_k"), "left")
    for c in columns:
        out = out.withColumn(c, F.when(F.col("_k").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)))
    return out.select(*table.columns)


def close_day(store, day, user: str, detail: str, batch_id: str | None = None,
              profile_sale_ids: DataFrame | None = None, profile: str | None = None):
    """Close a sale day: append its sales to history, delete them from staging, write one audit row.

    ``profile`` (SD or FICA, in any case) closes only that profile's sales; ``profile_sale_ids`` only the listed
    ones.  Returns ``(refused_reason, moved_count)``; a refusal changes nothing.
    """
    sales = store.read("card_sales")
    if profile is not None:
        if profile.upper() not in (SD, FICA):
            raise ValueError(f"unknown profile {profile!r}")
        own = lifecycle.sales_with_profile(sales, store.read("coupon_attempts"), store.read("erp_payments"),
                                           store.read("cost_centers"), day).filter(F.col("profile") == profile.upper())
        profile_sale_ids = own.select("sale_id") if profile_sale_ids is None else own.join(profile_sale_ids, "sale_id").select("sale_id")
    reason, rows = lifecycle.close_day(sales, store.read("coupon_attempts"), day,
                                       profile_sale_ids=profile_sale_ids)
    if reason:
        return reason, 0
    rows = reliable_checkpoint(rows)
    n = rows.count()
    audit_base = (store.read("close_audit").agg(F.coalesce(F.max("audit_id"), F.lit(0)).alias("m")).first()["m"]
                  if "close_audit" in store.tables() else 0)
    audit = store.spark.createDataFrame(
        [(audit_base + 1, detail, user, n, datetime.now())],
        "audit_id long, detail string, user_id string, rows_sent long, sent_at timestamp")
    remaining = sales.join(rows.select("sale_id"), "sale_id", "left_anti")
    moved = store.commit(batch_id or f"close-{day}-v{store.version()}", appends={"sale_history": rows, "close_audit": audit},
                         replaces={"card_sales": remaining})
    return None, n if moved else 0


def archive_sales(store, kind, status, batch_id: str | None = None) -> int:
    """Copy staged sales of one kind and status to history (no delete); safe to rerun."""
    rows = reliable_checkpoint(lifecycle.archive_sales(store.read("card_sales"), store.read("sale_history"),
                                                       kind, status))
    n = rows.count()
    if n:
        store.commit(batch_id or f"archive-sales-{kind}-{status}-v{store.version()}", appends={"sale_history": rows})
    return n


def archive_payouts(store, kind, day, batch_id: str | None = None) -> int:
    """Move one kind's staged payout lines of one pay date to history; returns the count moved."""
    staged = store.read("payouts")
    rows = reliable_checkpoint(lifecycle.archive_payouts(staged, store.read("payout_history"), kind, day))
    n = rows.count()
    if n:
        history_cols = store.read("payout_history").columns
        remaining = staged.join(rows.select("settlement_id"), "settlement_id", "left_anti")
        store.commit(batch_id or f"archive-payouts-{kind}-{day}-v{store.version()}",
                     appends={"payout_history": rows.select(*history_cols)}, replaces={"payouts": remaining})
    return n


def merge_coupons(store, batch_id: str | None = None) -> int:
    """Insert-only merge of the staged sales' coupons into the attempts; returns rows added."""
    new = reliable_checkpoint(lifecycle.new_coupon_attempts(store.read("card_sales"), store.read("coupon_attempts")))
    n = new.count()
    if n:
        store.commit(batch_id or f"merge-coupons-v{store.version()}", appends={"coupon_attempts": new})
    return n


def validate_coupons(store, batch_id: str | None = None) -> int:
    """Set pending sales' latest attempts and the sales themselves to ENCONTRADO or NO EXISTE."""
    sales, attempts = store.read("card_sales"), store.read("coupon_attempts")
    checked = reliable_checkpoint(reconciliation.validate_coupons(sales, attempts, store.read("erp_payments")))
    n = checked.count()
    if n:
        new_attempts = _keyed_update(attempts, checked, "attempt_id", ["coupon_clean", "state", "payer_id", "response"])
        new_sales = _keyed_update(sales, checked.withColumn("status", F.col("state")), "sale_id", ["status"])
        store.commit(batch_id or f"validate-v{store.version()}",
                     replaces={"coupon_attempts": new_attempts, "card_sales": new_sales})
    return n


def reprocess_coupons(store, corrections: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Apply corrected coupons: a PROCESADO attempt and sale status for each ERP hit; returns the outcomes."""
    sales, attempts = store.read("card_sales"), store.read("coupon_attempts")
    outcome = reliable_checkpoint(reconciliation.reprocess_coupons(corrections, store.read("erp_payments"), ("erp_payer_id", "erp_response")))
    # Of several corrections for one sale that the ERP knows, one is applied.
    ok = (outcome.filter("success").groupBy("sale_id").agg(F.max(F.struct("coupon", "erp_payer_id", "erp_response")).alias("c"))
          .select("sale_id", "c.*"))
    if not ok.isEmpty():
        base = lifecycle.max_value(attempts, "attempt_id")
        sale_dates = sales.select(F.col("sale_id").alias("_s"), F.col("sale_date"), F.col("kind"))
        new = (ok.join(sale_dates, F.col("sale_id") == F.col("_s"), "left")
               .select((F.lit(base) + F.col("sale_id")).alias("attempt_id"), "sale_id", "coupon",
                       strip_zeros("coupon").alias("coupon_clean"), "sale_date",
                       F.lit("CAJA").alias("coupon_source"), F.lit(REPROCESSED).alias("state"),
                       F.col("erp_payer_id").alias("payer_id"), F.col("erp_response").alias("response")))
        new_sales = _keyed_update(sales, ok.withColumn("status", F.lit(REPROCESSED)), "sale_id", ["status"])
        store.commit(batch_id or f"reprocess-v{store.version()}", appends={"coupon_attempts": new.select(*ATTEMPT_COLUMNS)},
                     replaces={"card_sales": new_sales})
    return outcome.drop("erp_payer_id", "erp_response")


def enrich_customer_names(store, day, batch_id: str | None = None) -> DataFrame:
    """Write payer names onto staged sales of the files loaded on ``day``; returns the names written."""
    sales = store.read("card_sales")
    names = reliable_checkpoint(reconciliation.enrich_customer_names(
        sales, store.read("coupon_attempts"), store.read("payers"), reconciliation.files_loaded_on(sales, day)))
    if not names.isEmpty():
        store.commit(batch_id or f"names-{day}-v{store.version()}",
                     replaces={"card_sales": _keyed_update(sales, names, "sale_id", ["customer_name"])})
    return names


def reconcile_new_sales(store, batch_id: str | None = None, sales_subset: DataFrame | None = None) -> DataFrame:
    """The follow-up after a load, in one commit.

    Merges the staged sales' new coupons into the attempts, validates each pending sale's
    latest attempt against the ERP (cleaned coupon, state, payer, response), writes the new
    statuses and payer names onto the staged sales and logs each sale's step.
    ``sales_subset`` restricts the work to newly loaded sales (by ``sale_id``).  Returns the
    per-sale outcome (sale_id, status, coupon, payer_id, customer_name).
    """
    sales, attempts, erp = store.read("card_sales"), store.read("coupon_attempts"), store.read("erp_payments")
    scope = sales if sales_subset is None else sales.join(sales_subset.select("sale_id"), "sale_id", "left_semi")
    outcome = reliable_checkpoint(reconciliation.reconcile_new_sales(scope, attempts, erp, store.read("payers")))
    merged = attempts.select(*ATTEMPT_COLUMNS).unionByName(lifecycle.new_coupon_attempts(scope, attempts))
    checked = reconciliation.validate_coupons(scope, merged, erp)
    new_attempts = reliable_checkpoint(
        _keyed_update(merged, checked, "attempt_id", ["coupon_clean", "state", "payer_id", "response"]))
    before = scope.groupBy("sale_id").agg(F.max("status").alias("previous_status"))
    log = (outcome.join(before, "sale_id")
           .withColumn("step", F.when((F.col("previous_status") == "PENDIENTE")
                                      & F.col("status").isin(APPROVED, NOT_FOUND), F.lit("validated"))
                       .otherwise(F.lit("unchanged"))))
    new_sales = _keyed_update(sales, outcome, "sale_id", ["status", "customer_name"])
    store.commit(batch_id or f"reconcile-v{store.version()}", appends={"reconcile_log": log},
                 replaces={"card_sales": new_sales, "coupon_attempts": new_attempts})
    return outcome


def load_selected_files(store, files: DataFrame, loaded_at, batch_id: str, name=None, start=None, end=None,
                        kinds=None) -> DataFrame:
    """Load the landing files chosen by name, or by date range, and kind, then reconcile the sales they brought.

    Returns the report per chosen file, with how many sales have a coupon that the ERP knows.  A run repeated after
    a crash loads nothing twice and finishes the follow-up of the sales still pending.
    """
    chosen = landing.selected_rows(files, name, start, end, kinds)
    report = reliable_checkpoint(ingest.coupon_report(chosen, store.read("file_log"), store.read("erp_payments")))
    if report.isEmpty():
        return report
    ingest.load_files(store, chosen, loaded_at, batch_id)
    names = chosen.select(logical_name().alias("file_name"))
    new = store.read("card_sales").filter(F.col("status") == PENDING).join(names, "file_name", "left_semi")
    if not new.isEmpty():
        reconcile_new_sales(store, f"{batch_id}-follow-up-v{store.version()}", new)
    return report


def load_new_payouts(store, files: DataFrame, sales: DataFrame, as_of, batch_id: str) -> DataFrame:
    """Load the payout files dated after the last loaded one of their kind, and report the money each brings.

    One row per chosen file: its outcome, lines and amount, and how many lines and how much of the amount belong to a
    sale of ``sales``.  Rows and log entries are committed together, so a repeated run chooses no loaded file again;
    without a new file nothing is committed.
    """
    log = store.read("file_log")
    chosen = files.join(files_after_high_water(files, log, as_of).select("file_name"), "file_name", "left_semi")
    last_id = store.read("payouts").agg(F.max("settlement_id")).first()[0] or 0
    nothing_new = chosen.select("file_name").isEmpty()
    report = ingest.ingest_report(chosen, log) if nothing_new else ingest.load_files(store, chosen, as_of, batch_id)
    new = store.read("payouts").filter(F.col("settlement_id") > last_id).withColumnRenamed("file_name", "logical_name")
    money = matched.matched_money(new, sales, "logical_name")
    loaded = F.col("outcome") == "processed"
    figure = lambda c: F.when(loaded, F.coalesce(c, F.lit(0))).otherwise(0).cast("long").alias(c)
    return (report.join(money, "logical_name", "left")
            .select("file_name", "kind", "outcome", "rows_loaded", *map(figure, ("amount_minor", "matched_lines", "matched_minor"))))
