"""Ready-to-run jobs: each reads the back-office tables of a folder and returns one report.

Every job takes ``(spark, folder)`` where ``folder`` holds the tables as
``<name>.parquet``, applies the back office's default parameters (dates, kinds, profile),
and returns a lazy DataFrame.  The parameters live at the top of this module.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrecon.config import Accounts, JournalHeader
from cardrecon.functions import formats
from cardrecon.functions.codes import report_coupon, report_coupon_zeros_kept
from cardrecon.functions.dates import parse_date
from cardrecon.functions.money import exact, rounded, units
from cardrecon.functions.text import repair_name, with_response_fields
from cardrecon.operators.balances import flag_period as flag_period_rows
from cardrecon.operators.coupons import best_attempt, extract_coupons as extract_coupon_rows
from cardrecon.operators.profiles import attach_erp_context as erp_context, classify_profile as classify
from cardrecon.operators.profiles import exclude_merchants as exclude, filter_status as filter_sales
from cardrecon.plans import (accounting, assignment, audits, cases, corrections, coupon_runs, deliveries, fees, files, ingest,
                             lifecycle, matched, receivables, reconciliation, sale_balances, sale_receipts,
                             sales as sales_plans, settlement, statements)
from cardrecon.sources import feeds, landing
from cardrecon.tables import Tables

# Default parameters of the daily back-office runs.
STATUS_DAY = date(2025, 12, 20)
PERIOD_START, PERIOD_END = date(2025, 11, 1), date(2025, 11, 30)
POSTING_DAY = date(2025, 11, 14)
OUTSTANDING_AS_OF = date(2025, 11, 30)
LOAD_AS_OF = date(2026, 1, 1)
FORECAST_AS_OF = date(2025, 12, 31)
RELOAD_START, RELOAD_END = date(2025, 12, 1), date(2025, 12, 31)
LOOKBACK_AS_OF = date(2025, 12, 20)
SELECT_START, SELECT_END = date(2025, 12, 1), date(2025, 12, 15)
OPEN_SETTLEMENT_BEFORE = date(2025, 12, 25)


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# --- Landing files and feeds -------------------------------------------------------------

def describe_files(spark, folder) -> DataFrame:
    """Logical name, gzip flag, date and kind of every landing file, from its name."""
    return landing.describe_files(_t(spark, folder).feed_files)


def discover_new_files(spark, folder) -> DataFrame:
    """Landing feed files not loaded successfully in the 30 days before the load date."""
    t = _t(spark, folder)
    return landing.discover_new_files(t.feed_files, t.file_log, LOAD_AS_OF, 30)


def select_files(spark, folder) -> DataFrame:
    """Credit sale and payout files dated in the first half of December."""
    return landing.select_files(_t(spark, folder).feed_files, None, SELECT_START, SELECT_END, ["CCN", "LCN"])


def read_framed_lines(spark, folder) -> DataFrame:
    """Detail lines of every landing feed file, header and trailer dropped."""
    return landing.read_framed_lines(_t(spark, folder).feed_files)


def detect_file_kind(spark, folder) -> DataFrame:
    """Feed kind of each landing file by name and, strictly, by header."""
    return landing.detect_file_kind(_t(spark, folder).feed_files)


def parse_credit_sales(spark, folder) -> DataFrame:
    """Typed credit sale lines of the CCN landing files."""
    return feeds.parse_credit_sales(_t(spark, folder).feed_files)


def parse_debit_sales(spark, folder) -> DataFrame:
    """Typed debit sale lines of the CDN landing files."""
    return feeds.parse_debit_sales(_t(spark, folder).feed_files)


def parse_credit_settlements(spark, folder) -> DataFrame:
    """Typed credit payout lines of the LCN landing files."""
    return feeds.parse_credit_settlements(_t(spark, folder).feed_files)


def parse_debit_settlements(spark, folder) -> DataFrame:
    """Typed debit payout lines of the LDN landing files."""
    return feeds.parse_debit_settlements(_t(spark, folder).feed_files)


def ingest_feed_files(spark, folder) -> DataFrame:
    """Per-file outcome of loading every landing feed file once."""
    t = _t(spark, folder)
    return ingest.ingest_report(t.feed_files, t.file_log)


def load_selected_files(spark, folder) -> DataFrame:
    """Per December sale file: the outcome of loading it, and how many of its sales the ERP knows."""
    t = _t(spark, folder)
    chosen = landing.selected_rows(t.feed_files, None, RELOAD_START, RELOAD_END, ["CCN", "CDN"])
    return ingest.coupon_report(chosen, t.file_log, t.erp_payments)


def latest_file_per_kind(spark, folder) -> DataFrame:
    """Most recent successfully loaded payout file per kind."""
    return files.latest_file_per_kind(_t(spark, folder).file_log)


def files_after_high_water(spark, folder) -> DataFrame:
    """Payout files to load next: dated after the last loaded file of their kind."""
    t = _t(spark, folder)
    return files.files_after_high_water(t.feed_files, t.file_log, LOAD_AS_OF)


def files_in_lookback(spark, folder) -> DataFrame:
    """New landing files dated within the four days up to the run date."""
    t = _t(spark, folder)
    return files.files_in_lookback(t.feed_files, t.file_log, LOOKBACK_AS_OF, 4)


# --- Column rules --------------------------------------------------------------------------

def normalize_dates(spark, folder) -> DataFrame:
    """Staged payouts' raw process dates typed as dates."""
    p = _t(spark, folder).payouts
    on = (F.when(F.col("kind") == "LCN", parse_date("process_date", "ddMMyyyy"))
          .when(F.col("kind") == "LDN", parse_date("process_date", "ddMMyy")))
    return p.select("settlement_id", "kind", "process_date", on.alias("process_on"))


def normalize_amounts(spark, folder) -> DataFrame:
    """Archived payout amounts in major units: truncated, rounded and exact."""
    p = _t(spark, folder).payout_history
    return p.select("settlement_id", "amount_minor", units("amount_minor").alias("units"),
                    rounded("amount_minor").alias("rounded"), exact("amount_minor", 15).alias("exact"))


def normalize_coupons(spark, folder) -> DataFrame:
    """Report coupon of every staged payout line, with and without the auth code's zeros."""
    p = _t(spark, folder).payouts
    return p.select("settlement_id", report_coupon().alias("coupon"),
                    report_coupon_zeros_kept().alias("coupon_zeros_kept"))


def flatten_responses(spark, folder) -> DataFrame:
    """Career, document and due-date fields of each coupon attempt's JSON response."""
    a = _t(spark, folder).coupon_attempts.select("attempt_id", "response")
    return with_response_fields(a, "response").select("attempt_id", "career", "career_name", "doc_kind",
                                                      "due_date", "doc_code")


def repair_text(spark, folder) -> DataFrame:
    """Payer names repaired from Latin-1 mis-decoding and trimmed."""
    p = _t(spark, folder).payers
    return p.select("payer_id", repair_name("name").alias("name"))


def format_report_columns(spark, folder) -> DataFrame:
    """Archived payout dates, amounts and card type in display formats."""
    p = _t(spark, folder).payout_history
    return p.select("settlement_id", formats.date_text("pay_date", "dd/MM/yyyy").alias("pay_dmy"),
                    formats.date_text("pay_date", "yyyyMMdd").alias("pay_compact"),
                    formats.date_text("pay_date", "dd.MM.yyyy").alias("pay_dotted"),
                    formats.amount_text("amount_minor").alias("amount_text"),
                    formats.card_label("kind").alias("card_label"))


def commissions(spark, folder) -> DataFrame:
    """Net and gross acquirer commission of each staged payout line."""
    return settlement.commissions_report(_t(spark, folder).payouts)


def exclude_merchants(spark, folder) -> DataFrame:
    """Staged payouts kept after dropping excluded effective merchants."""
    return exclude(_t(spark, folder).payouts).select("settlement_id", "effective_merchant_id")


def order_by_coupon(spark, folder) -> DataFrame:
    """Position of every staged payout line in detail-report order."""
    return settlement.order_by_coupon(_t(spark, folder).payouts)


# --- Matching --------------------------------------------------------------------------------

def match_fallback_guarded(spark, folder) -> DataFrame:
    """Payout-to-sale pairs: unique number, or auth code with date (and debit amount) guard."""
    t = _t(spark, folder)
    return matched.matched_pairs(t.payout_history, t.sale_history, "fallback_guarded")


def match_all_guarded(spark, folder) -> DataFrame:
    """Payout-to-sale pairs with the date (and debit amount) guard on both terms."""
    t = _t(spark, folder)
    return matched.matched_pairs(t.payout_history, t.sale_history, "all_guarded")


def match_unguarded(spark, folder) -> DataFrame:
    """Unguarded pairs for the period's credit payout lines."""
    t = _t(spark, folder)
    return matched.credit_period_pairs(t.payout_history, t.sale_history, PERIOD_START, PERIOD_END)


def attach_coupon(spark, folder) -> DataFrame:
    """Matched payouts with the coupon attempts of their sale."""
    t = _t(spark, folder)
    return matched.coupon_attempts_of_matches(t.payout_history, t.sale_history, t.coupon_attempts)


def attach_web_order(spark, folder) -> DataFrame:
    """Archived payouts with the web sessions of their unique number."""
    t = _t(spark, folder)
    return matched.web_orders_of_payouts(t.payout_history, t.web_orders)


def resolve_doc_type(spark, folder) -> DataFrame:
    """Reported document type of each matched payout."""
    t = _t(spark, folder)
    return matched.doc_types_of_matches(t.payout_history, t.sale_history, t.coupon_attempts)


def dedupe_matches(spark, folder) -> DataFrame:
    """One matched payout per unique number, auth code, sale date (and debit amount)."""
    t = _t(spark, folder)
    return matched.dedupe_matches(t.payout_history, t.sale_history).select(
        "kind", "unique_no", "auth_code", "sale_date", "amount_key", "doc_type", "settlement_id")


def latest_installment(spark, folder) -> DataFrame:
    """Each sale's latest reported installment among archived payouts."""
    return matched.latest_installment(_t(spark, folder).payout_history)


def installment_balance(spark, folder) -> DataFrame:
    """Owed after each credit installment, pro rata and cumulative."""
    t = _t(spark, folder)
    return matched.installment_balance(t.payout_history, t.sale_history)


def unmatched_payouts(spark, folder) -> DataFrame:
    """Archived payout lines that match no sale."""
    t = _t(spark, folder)
    return matched.unmatched_payouts(t.payout_history, t.sale_history)


def sales_without_payout(spark, folder) -> DataFrame:
    """Closed sales that no payout line matches."""
    t = _t(spark, folder)
    return matched.sales_without_payout(t.payout_history, t.sale_history)


def debit_amount_mismatch(spark, folder) -> DataFrame:
    """Debit payouts matched by unique number whose amount differs from the sale's."""
    t = _t(spark, folder)
    return matched.debit_amount_mismatch(t.payout_history, t.sale_history)


# --- Statements and receivables ------------------------------------------------------------

def flag_period(spark, folder) -> DataFrame:
    """Archived payout lines sold or paid in the statement period."""
    p = flag_period_rows(_t(spark, folder).payout_history, PERIOD_START, PERIOD_END)
    return p.select("settlement_id", "kind", "sold_in_period", "paid_in_period")


def credit_statement(spark, folder) -> DataFrame:
    """Credit treasury statement for the period."""
    t = _t(spark, folder)
    return statements.credit_statement(t.payout_history, t.sale_history, t.coupon_attempts, t.web_orders,
                                       PERIOD_START, PERIOD_END)


def debit_statement(spark, folder) -> DataFrame:
    """Debit treasury statement for the period."""
    t = _t(spark, folder)
    return statements.debit_statement(t.payout_history, t.sale_history, t.coupon_attempts, t.web_orders,
                                      PERIOD_START, PERIOD_END)


def credit_statement_totals(spark, folder) -> DataFrame:
    """Headline totals of the credit statement."""
    return statements.credit_statement_totals(credit_statement(spark, folder))


def debit_statement_totals(spark, folder) -> DataFrame:
    """Headline totals of the debit statement."""
    return statements.debit_statement_totals(debit_statement(spark, folder))


def statement_export(spark, folder) -> DataFrame:
    """Rows of the credit statement export with cumulative balances."""
    t = _t(spark, folder)
    s = statements.credit_statement(t.payout_history, t.sale_history, t.coupon_attempts, t.web_orders,
                                    PERIOD_START, PERIOD_END, keep_owed_inputs=True)
    return statements.statement_export(s)


def period_balances(spark, folder) -> DataFrame:
    """Period sales, received and receivable per card kind."""
    t = _t(spark, folder)
    return statements.period_balances(t.payout_history, t.sale_history, PERIOD_START, PERIOD_END)


def credit_totals_by_doc(spark, folder) -> DataFrame:
    """Credit received and receivable in the period by document type."""
    t = _t(spark, folder)
    return statements.credit_totals_by_doc(t.payout_history, t.sale_history, PERIOD_START, PERIOD_END)


def debit_totals_by_doc(spark, folder) -> DataFrame:
    """Debit payouts of the period's sales by document type."""
    t = _t(spark, folder)
    return statements.debit_totals_by_doc(t.payout_history, t.sale_history, PERIOD_START, PERIOD_END)


def outstanding_balance(spark, folder) -> DataFrame:
    """Installments still owed at the cut-off date."""
    t = _t(spark, folder)
    return receivables.outstanding_balance(t.payout_history, t.sale_history, t.coupon_attempts, OUTSTANDING_AS_OF)


def outstanding_export(spark, folder) -> DataFrame:
    """Rows of the export of installments with money still owed at the cut-off date."""
    t = _t(spark, folder)
    return receivables.outstanding_export(t.payout_history, t.sale_history, t.coupon_attempts, OUTSTANDING_AS_OF)


def sale_payout_balance(spark, folder) -> DataFrame:
    """Closed sales against what the acquirer paid and announced for each."""
    t = _t(spark, folder)
    return sale_balances.sale_payout_balance(t.sale_history, t.payout_history, OUTSTANDING_AS_OF)


def cash_forecast(spark, folder) -> DataFrame:
    """Money still to come from the acquirer per month and payout kind."""
    t = _t(spark, folder)
    return sale_balances.cash_forecast(t.sale_history, t.payout_history, FORECAST_AS_OF)


def merchant_fee_reconciliation(spark, folder) -> DataFrame:
    """Commission charged and expected per month, payout kind and merchant."""
    t = _t(spark, folder)
    return fees.merchant_fee_reconciliation(t.payout_history, t.payout_commissions, t.merchant_rates)


def outstanding_totals(spark, folder) -> DataFrame:
    """Count and total owed per card kind at the cut-off date."""
    return receivables.outstanding_totals(outstanding_balance(spark, folder))


def receivables_by_card_and_doc(spark, folder) -> DataFrame:
    """Owed and sale totals per card kind and document type at the cut-off date."""
    return receivables.receivables_by_card_and_doc(outstanding_balance(spark, folder))


# --- Accounting ----------------------------------------------------------------------------

def consolidate_doc_class(spark, folder) -> DataFrame:
    """Accounting class of each closed sale."""
    return accounting.consolidate_doc_class(_t(spark, folder).sale_history)


def attach_accounts(spark, folder) -> DataFrame:
    """Closed sales with merchant and offset ledger accounts."""
    t = _t(spark, folder)
    return accounting.attach_accounts(t.sale_history, t.merchants, Accounts())


def daily_postings(spark, folder) -> DataFrame:
    """Accounting postings of one pay date."""
    t = _t(spark, folder)
    return accounting.daily_postings(t.payout_history, t.sale_history, t.merchants, POSTING_DAY)


def journal_entries(spark, folder) -> DataFrame:
    """Balanced ledger entries of one pay date's postings."""
    return accounting.journal_entries(daily_postings(spark, folder), POSTING_DAY, JournalHeader())


def deposit_totals(spark, folder) -> DataFrame:
    """Expected bank deposits per pay date in the period."""
    t = _t(spark, folder)
    return accounting.deposit_totals(t.payout_history, t.merchants, PERIOD_START, PERIOD_END)


# --- Staged payouts ------------------------------------------------------------------------

def settlement_detail(spark, folder) -> DataFrame:
    """Detail of one pay date's staged credit payouts."""
    t = _t(spark, folder)
    return settlement.settlement_detail(t.payouts, t.sale_history, t.coupon_attempts, "LCN", STATUS_DAY)


def settlement_totals_by_merchant(spark, folder) -> DataFrame:
    """One pay date's staged credit payouts per effective merchant."""
    return settlement.settlement_totals_by_merchant(_t(spark, folder).payouts, "LCN", STATUS_DAY)


def settlement_totals_by_doc(spark, folder) -> DataFrame:
    """Settlement detail rows and units per document type."""
    return settlement.settlement_totals_by_doc(settlement_detail(spark, folder))


def latest_open_settlement_day(spark, folder) -> DataFrame:
    """Latest earlier credit pay date still in staging."""
    return settlement.latest_open_settlement_day(_t(spark, folder).payouts, "LCN", OPEN_SETTLEMENT_BEFORE)


def archive_payouts(spark, folder) -> DataFrame:
    """Debit payout lines of one pay date that an archive run moves to history."""
    t = _t(spark, folder)
    return lifecycle.archive_payouts(t.payouts, t.payout_history, "LDN", STATUS_DAY).select(
        *lifecycle.ARCHIVED_PAYOUT_COLUMNS)


# --- Reconciliation ------------------------------------------------------------------------

def extract_coupons(spark, folder) -> DataFrame:
    """Coupon of each staged sale."""
    return extract_coupon_rows(_t(spark, folder).card_sales)


def best_coupon_attempt(spark, folder) -> DataFrame:
    """One reconciliation attempt per sale by state priority."""
    return best_attempt(_t(spark, folder).coupon_attempts).select("sale_id", "attempt_id", "state", "coupon",
                                                                  "payer_id")


def attach_erp_context(spark, folder) -> DataFrame:
    """ERP document type and cost-centre membership of each staged sale."""
    t = _t(spark, folder)
    return erp_context(t.card_sales, t.coupon_attempts, t.erp_payments, t.cost_centers).select(
        "sale_id", "coupon_clean", "erp_doc_type", "in_cost_center")


def classify_profile(spark, folder) -> DataFrame:
    """Accounting profile (SD or FICA) of each staged sale."""
    t = _t(spark, folder)
    return classify(t.card_sales, t.coupon_attempts, t.erp_payments, t.cost_centers).select("sale_id", "profile")


def filter_status(spark, folder) -> DataFrame:
    """Rejected credit sales of the status day."""
    return filter_sales(_t(spark, folder).card_sales, "Rejected", "CCN", STATUS_DAY).select("sale_id", "status")


def daily_status(spark, folder) -> DataFrame:
    """Reconciliation summary of the status day for profile SD."""
    t = _t(spark, folder)
    return reconciliation.daily_status(t.card_sales, t.coupon_attempts, t.erp_payments, t.cost_centers,
                                       STATUS_DAY, "SD")


def daily_status_trend(spark, folder) -> DataFrame:
    """Reconciliation summary for every sale day."""
    return reconciliation.daily_status_trend(_t(spark, folder).card_sales)


def profile_totals(spark, folder) -> DataFrame:
    """Per-profile totals of the status day."""
    t = _t(spark, folder)
    return reconciliation.profile_totals(t.card_sales, t.coupon_attempts, t.erp_payments, t.cost_centers, STATUS_DAY)


def reconciliation_listing(spark, folder) -> DataFrame:
    """Approved SD sales of the status day for review."""
    t = _t(spark, folder)
    return reconciliation.reconciliation_listing(t.card_sales, t.coupon_attempts, t.erp_payments, t.cost_centers,
                                                 STATUS_DAY, "approved", None, "SD")


def reconciliation_export(spark, folder) -> DataFrame:
    """FICA reconciliation export of the status day."""
    t = _t(spark, folder)
    return reconciliation.reconciliation_export(t.card_sales, t.coupon_attempts, t.erp_payments, t.cost_centers,
                                                STATUS_DAY, "FICA")


def latest_open_day(spark, folder) -> DataFrame:
    """Latest earlier sale day still open before the status day."""
    return reconciliation.latest_open_day(_t(spark, folder).card_sales, STATUS_DAY)


def approval_rate_by_merchant(spark, folder) -> DataFrame:
    """Share of each merchant's staged sales that reconciled."""
    return reconciliation.approval_rate_by_merchant(_t(spark, folder).card_sales)


def enrich_customer_names(spark, folder) -> DataFrame:
    """Payer names for staged sales of the files loaded on the status day."""
    t = _t(spark, folder)
    sales = t.card_sales
    return reconciliation.enrich_customer_names(sales, t.coupon_attempts, t.payers,
                                                reconciliation.files_loaded_on(sales, STATUS_DAY))


def reconcile_new_sales(spark, folder) -> DataFrame:
    """Coupon, validated status and payer name of every staged sale after a load."""
    t = _t(spark, folder)
    return reconciliation.reconcile_new_sales(t.card_sales, t.coupon_attempts, t.erp_payments, t.payers)


def validate_coupons(spark, folder) -> DataFrame:
    """ERP check of pending sales' latest attempts."""
    t = _t(spark, folder)
    return reconciliation.validate_coupons(t.card_sales, t.coupon_attempts, t.erp_payments)


def merge_coupons(spark, folder) -> DataFrame:
    """Attempts table after merging the staged sales' coupons."""
    t = _t(spark, folder)
    return lifecycle.merge_coupons(t.card_sales, t.coupon_attempts)


def archive_sales(spark, folder) -> DataFrame:
    """Approved debit sales an archive run copies to history."""
    t = _t(spark, folder)
    return lifecycle.archive_sales(t.card_sales, t.sale_history, "CDN", "ENCONTRADO")


def close_day(spark, folder) -> DataFrame:
    """Sales a close of the earliest open sale day moves to history (empty when refused)."""
    t = _t(spark, folder)
    sales = t.card_sales
    day = lifecycle.earliest_open_sale_day(sales)
    _, rows = lifecycle.close_day(sales, t.coupon_attempts, day)
    return rows


def close_day_by_profile(spark, folder) -> DataFrame:
    """Sales that closes of the earliest open sale day, first for SD and then for FICA, move to history."""
    t = _t(spark, folder)
    sales = t.card_sales
    return lifecycle.close_day_by_profile(sales, t.coupon_attempts, t.erp_payments, t.cost_centers,
                                          lifecycle.earliest_open_sale_day(sales))


def suggest_coupon_corrections(spark, folder) -> DataFrame:
    """Unclaimed ERP operations one typing error away from rejected sales' coupons."""
    t = _t(spark, folder)
    return corrections.suggest_coupon_corrections(t.card_sales, t.coupon_attempts, t.erp_payments)


# --- Closed sales and monitoring ---------------------------------------------------------------

def sales_report(spark, folder) -> DataFrame:
    """Closed credit sales of the period with coupon, document type and payer."""
    t = _t(spark, folder)
    return sales_plans.sales_report(t.sale_history, t.coupon_attempts, "CCN", PERIOD_START, PERIOD_END)


def sales_totals(spark, folder) -> DataFrame:
    """Totals of the closed-sales report."""
    return sales_plans.sales_totals(sales_report(spark, folder))


def duplicate_payout_lines(spark, folder) -> DataFrame:
    """Archived payout lines stored more than once."""
    return audits.duplicate_payout_lines(_t(spark, folder).payout_history)


def repeated_staged_sales(spark, folder) -> DataFrame:
    """Staged sales loaded more than once under different ids."""
    return audits.repeated_staged_sales(_t(spark, folder).card_sales)


def monthly_merchant_payouts(spark, folder) -> DataFrame:
    """Monthly payout volume per card kind and effective merchant."""
    return audits.monthly_merchant_payouts(_t(spark, folder).payout_history)


def payout_lag_percentiles(spark, folder) -> DataFrame:
    """Approximate sale-to-first-payout delay percentiles per merchant and card kind."""
    return audits.payout_lag_percentiles(_t(spark, folder).payout_history)


def debit_statement_export(spark, folder) -> DataFrame:
    """Rows of the debit statement export, in file order."""
    return statements.debit_statement_export(debit_statement(spark, folder))


def check_feed_deliveries(spark, folder) -> DataFrame:
    """Per day and feed: files that came, were loaded, or are incomplete."""
    t = _t(spark, folder)
    return deliveries.check_feed_deliveries(t.feed_files, t.file_log)


def collections_by_sale_month(spark, folder) -> DataFrame:
    """How much of each month's sales had been received by the end of every later month."""
    t = _t(spark, folder)
    return sale_receipts.collections_by_sale_month(t.sale_history, t.payout_history, FORECAST_AS_OF)


def suggest_payout_matches(spark, folder) -> DataFrame:
    """Unpaid sales that could explain payout lines without a sale."""
    t = _t(spark, folder)
    return sale_receipts.suggest_payout_matches(t.payout_history, t.sale_history)


def failed_coupon_runs(spark, folder) -> DataFrame:
    """Merchants' runs of failed coupon attempts."""
    t = _t(spark, folder)
    return coupon_runs.failed_coupon_runs(t.coupon_attempts, t.card_sales, t.sale_history)


def dispute_cases(spark, folder) -> DataFrame:
    """Sales, payout lines and attempts that share codes, gathered into cases."""
    t = _t(spark, folder)
    return cases.dispute_cases(t.card_sales, t.sale_history, t.payout_history, t.coupon_attempts)


def assign_payouts(spark, folder) -> DataFrame:
    """The single sale that every archived payout line pays."""
    t = _t(spark, folder)
    return assignment.assign_payouts(t.payout_history, t.sale_history)


# --- Streaming -------------------------------------------------------------------------------

def _fresh_store(spark, job: str):
    """A new store (and stream checkpoint) under the session's checkpoint folder."""
    import uuid

    from cardrecon.session import checkpoint_dir
    from cardrecon.store import TableStore

    root = f"{checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
    return TableStore(spark, f"{root}/store"), f"{root}/stream"


def ingest_stream(spark, folder) -> DataFrame:
    """Per-file outcome of streaming the landing files into a fresh store, each file once."""
    from cardrecon.store import DEFAULT_PARTITIONS
    from cardrecon.streaming.jobs import feed_rows_stream, ingest_stream as run

    t = _t(spark, folder)
    store, ckpt = _fresh_store(spark, "ingest-stream")
    store.commit("seed", replaces={"file_log": t.file_log, "card_sales": t.card_sales, "payouts": t.payouts},
                 partitions=DEFAULT_PARTITIONS)
    run(feed_rows_stream(spark, f"{folder}/feed_files.parque[t]"), store, ckpt, LOAD_AS_OF)
    return store.read("load_report").select(*ingest.REPORT_COLUMNS)


def load_new_payouts(spark, folder) -> DataFrame:
    """The daily payout run into a fresh store: what each new payout file brings, and how much of it has a sale."""
    from cardrecon.plans.commits import load_new_payouts as run

    t = _t(spark, folder)
    store, _ = _fresh_store(spark, "payout-run")
    # A payout run stages no sales, so the store starts without any.
    store.commit("seed", replaces={"file_log": t.file_log, "card_sales": t.card_sales.limit(0), "payouts": t.payouts})
    return run(store, t.feed_files, t.sale_history, LOAD_AS_OF, "payout-run")


def reconcile_stream(spark, folder) -> DataFrame:
    """Per-sale outcome of running the post-load follow-up incrementally over the staged sales."""
    from cardrecon.streaming.jobs import reconcile_stream as run, table_stream

    t = _t(spark, folder)
    store, ckpt = _fresh_store(spark, "reconcile-stream")
    store.commit("seed", replaces={"card_sales": t.card_sales, "coupon_attempts": t.coupon_attempts,
                                   "erp_payments": t.erp_payments, "payers": t.payers})
    run(table_stream(spark, folder, "card_sales"), store, ckpt)
    return store.read("reconcile_log").select("sale_id", "status", "coupon", "payer_id", "customer_name")


def overdue_payout_alerts(spark, folder) -> DataFrame:
    """Sales whose first payout didn't come in time, watched as sales and payout lines stream in."""
    from cardrecon.streaming.jobs import table_stream
    from cardrecon.streaming.tracking import current_alerts, watch_payouts

    store, ckpt = _fresh_store(spark, "overdue-payouts")
    watch_payouts(table_stream(spark, folder, "sale_history"), table_stream(spark, folder, "payout_history"), store, ckpt, FORECAST_AS_OF)
    return current_alerts(store)


def daily_position(spark, folder) -> DataFrame:
    """Where each sale day's money stands, kept up to date as loads and closes stream in."""
    from cardrecon.streaming.jobs import table_stream
    from cardrecon.streaming.tracking import follow_positions

    store, ckpt = _fresh_store(spark, "daily-position")
    follow_positions(*(table_stream(spark, folder, name) for name in ("card_sales", "sale_history", "payout_history")), store, ckpt, FORECAST_AS_OF)
    return store.read("daily_position")


def payout_match_rate_by_day(spark, folder) -> DataFrame:
    """Matched versus unmatched archived payout lines per pay date and kind."""
    t = _t(spark, folder)
    return audits.payout_match_rate_by_day(t.payout_history, t.sale_history)


def installment_gaps(spark, folder) -> DataFrame:
    """Credit sales whose reported installments skip a number below the highest reported."""
    return audits.installment_gaps(_t(spark, folder).payout_history)


def overdue_installments(spark, folder) -> DataFrame:
    """Credit installments expected by the cut-off date that no payout line reports."""
    return receivables.overdue_installments(_t(spark, folder).payout_history, OUTSTANDING_AS_OF)


def payout_delay_by_merchant_month(spark, folder) -> DataFrame:
    """Monthly sale-to-first-payout delay per card kind and merchant."""
    return audits.payout_delay_by_merchant_month(_t(spark, folder).payout_history)
