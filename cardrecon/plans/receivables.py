"""What the acquirer still owes: outstanding installments, receivables and installment schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.config import CREDIT_PAYOUT, DEBIT_PAYOUT
from cardrecon.functions.codes import is_numeric, report_coupon, report_coupon_zeros_kept, strip_zeros, trimmed
from cardrecon.functions.money import rounded, units
from cardrecon.functions.text import repair_name
from cardrecon.operators.attach import attach_coupon, resolve_doc_type
from cardrecon.operators.dims import left_join_skipping_nulls
from cardrecon.operators.matching import match_payouts
from cardrecon.session import reliable_checkpoint
from cardrecon.sources.export import export_report

OUTSTANDING_COLUMNS = ["kind", "settlement_id", "sale_id", "coupon", "sale_date", "pay_date", "payer_id",
                       "doc_type", "installment_no", "installments", "sale_total", "owed"]
OUTSTANDING_EXPORT_COLUMNS = ["kind", "coupon", "auth_code", "doc_type", "sale_date", "pay_date", "sale_total",
                              "installment_no", "installments", "owed"]


def outstanding_balance(payouts, sales, attempts, as_of, kinds=(CREDIT_PAYOUT, DEBIT_PAYOUT)) -> DataFrame:
    """Every installment sold by ``as_of`` and unpaid or paid after it, with sale total, payer and document type."""
    return _outstanding_lines(payouts, sales, attempts, as_of, kinds).select(*OUTSTANDING_COLUMNS)


def outstanding_export(payouts, sales, attempts, as_of, kinds=(CREDIT_PAYOUT, DEBIT_PAYOUT)) -> DataFrame:
    """The outstanding installments with money still owed, in the columns and order of the export files."""
    owed = _outstanding_lines(payouts, sales, attempts, as_of, kinds).filter(F.col("owed") > 0)
    zero = F.lit(0).cast("decimal(20,2)")
    return owed.withColumn("sale_total", F.coalesce("sale_total", zero)).select(*OUTSTANDING_EXPORT_COLUMNS)


def write_outstanding_files(export: DataFrame, folder: str, kinds=(CREDIT_PAYOUT, DEBIT_PAYOUT), parts: int = 1) -> list[str]:
    """Write the export as one CSV per card kind, each with a header row, under ``folder``; returns their paths.

    Raise ``parts`` where one kind's rows are too many for one writer: each part repeats the header.
    """
    export = reliable_checkpoint(export)
    return [export_report(export.filter(F.col("kind") == kind).repartition(parts), f"{folder}/{kind}",
                          columns=OUTSTANDING_EXPORT_COLUMNS) for kind in kinds]


def _outstanding_lines(payouts, sales, attempts, as_of, kinds) -> DataFrame:
    rows = payouts.filter(F.col("kind").isin(*kinds)
                          & F.coalesce(is_numeric("unique_no"), F.lit(False))
                          & (F.col("sale_date") <= F.lit(as_of))
                          & (F.col("pay_date").isNull() | (F.col("pay_date") > F.lit(as_of))))
    m = match_payouts(rows, sales, "all_guarded", sale_columns=("sale_id", "sale_date", "amount_minor", "doc_type"))
    m = attach_coupon(m.withColumn("_match_coupon", report_coupon()), attempts, coupon_col="_match_coupon")
    m = resolve_doc_type(m)
    credit = F.col("kind") == CREDIT_PAYOUT
    n = F.when(credit, F.coalesce(F.col("installments"), F.lit(1))).otherwise(F.lit(1))
    i = F.when(credit, F.coalesce(F.col("installment_no"), F.lit(1))).otherwise(F.lit(1))
    exact_major = F.col("amount_minor").cast("decimal(20,0)") / F.lit(100)
    sale_total = F.when(credit, F.coalesce(rounded("s_amount_minor").cast("decimal(20,2)"),
                                           (exact_major * F.col("installments")).cast("decimal(20,2)"))) \
        .otherwise(units("amount_minor").cast("decimal(20,2)"))
    owed = F.when(credit, rounded("amount_minor")).otherwise(units("amount_minor"))
    coupon = F.when(credit, report_coupon_zeros_kept()).otherwise(report_coupon())
    return m.select("kind", "settlement_id", F.col("s_sale_id").alias("sale_id"), coupon.alias("coupon"), "auth_code",
                    "sale_date", "pay_date", F.col("a_payer_id").alias("payer_id"), "doc_type",
                    i.alias("installment_no"), n.alias("installments"),
                    sale_total.cast("decimal(20,2)").alias("sale_total"), owed.alias("owed"))


def outstanding_totals(outstanding: DataFrame) -> DataFrame:
    return outstanding.groupBy("kind").agg(F.count(F.lit(1)).alias("rows"),
                                           F.sum("owed").cast("long").alias("owed"))


def receivables_by_card_and_doc(outstanding: DataFrame) -> DataFrame:
    return outstanding.groupBy("kind", "doc_type").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("owed").cast("long").alias("owed"),
        F.sum("sale_total").cast("decimal(30,2)").alias("sale_total"))


def sale_installments(payouts: DataFrame, requests: DataFrame) -> DataFrame:
    """For each requested coupon, every credit payout line of the sale carrying it.

    The sale is the greatest trimmed unique number whose zero-stripped form equals the
    coupon; a grouped max replaces a global ``MAX() OVER ()``.
    """
    lcn = (payouts.filter(F.col("kind") == CREDIT_PAYOUT)
           .withColumn("_t", trimmed("unique_no")).withColumn("_s", strip_zeros("unique_no")))
    req = requests.select("coupon").filter(F.col("coupon").isNotNull()).distinct()
    best = (lcn.join(req, F.col("_s") == F.col("coupon"), "left_semi")
            .groupBy("_s").agg(F.max("_t").alias("_best")))
    chosen = req.join(best, F.col("coupon") == F.col("_s")).select("coupon", "_best")
    out = chosen.join(lcn, F.col("_best") == F.col("_t"))
    return out.select("coupon", "settlement_id", "installment_no", "installments", "pay_date", "amount_minor")


def installment_schedule(payouts: DataFrame, requests: DataFrame, payers: DataFrame) -> DataFrame:
    """Full monthly schedule per (payer_id, coupon) request, filling unreported installments.

    Gaps take the base installment's amount and its pay date moved by whole months (clamped
    to month end by ``add_months``).  Paid and owed to date are multiples of the base amount.
    """
    requests = requests.select("payer_id", "coupon").distinct()
    lines = sale_installments(payouts, requests.select("coupon"))
    base = lines.groupBy("coupon").agg(F.min(F.struct(
        F.col("installment_no").isNull().alias("_null"), F.col("installment_no").alias("i"),
        F.col("settlement_id").alias("sid"), F.col("installments").alias("n"),
        F.col("pay_date").alias("pay_date"), F.col("amount_minor").alias("amount_minor"))).alias("_b"))
    base = base.select("coupon", F.col("_b.i").alias("base_i"), F.col("_b.n").alias("n"),
                       F.col("_b.pay_date").alias("base_pay_date"),
                       units(F.col("_b.amount_minor")).alias("base_amount"))
    real = lines.filter(F.col("installment_no").isNotNull()).groupBy("coupon", "installment_no").agg(
        F.min(F.struct("settlement_id", "amount_minor", "pay_date")).alias("_r"))
    real = real.select(F.col("coupon").alias("_rc"), F.col("installment_no").alias("_ri"),
                       units(F.col("_r.amount_minor")).alias("_r_amount"), F.col("_r.pay_date").alias("_r_pay"))
    reqs = requests.join(base, "coupon")
    single = (reqs.filter(F.col("n").isNull() | (F.col("n") <= 1))
              .select("payer_id", "coupon", F.lit(1).alias("installment_no"), F.col("n").alias("installments"),
                      F.col("base_amount").alias("amount"), F.col("base_pay_date").alias("pay_date"),
                      F.col("base_amount").alias("paid"), F.lit(0).cast("long").alias("owed")))
    multi = (reqs.filter(F.col("n") > 1)
             .withColumn("installment_no", F.explode(F.sequence(F.lit(1), F.col("n")))))
    multi = multi.join(real, (F.col("coupon") == F.col("_rc")) & (F.col("installment_no") == F.col("_ri")), "left")
    gap_date = F.add_months(F.col("base_pay_date"), F.col("installment_no") - F.col("base_i"))
    is_real = F.col("_ri").isNotNull()
    multi = (multi.withColumn("pay_date", F.when(is_real, F.col("_r_pay")).otherwise(gap_date))
             .filter(is_real | F.col("pay_date").isNotNull())
             .select("payer_id", "coupon", "installment_no", F.col("n").alias("installments"),
                     F.when(is_real, F.col("_r_amount")).otherwise(F.col("base_amount")).alias("amount"),
                     "pay_date",
                     (F.col("installment_no") * F.col("base_amount")).alias("paid"),
                     ((F.col("n") - F.col("installment_no")) * F.col("base_amount")).alias("owed")))
    sched = single.unionByName(multi)
    p = payers.select(F.col("payer_id").alias("_p_id"), F.col("name").alias("_p_name"))
    sched = left_join_skipping_nulls(sched, p, ["payer_id"], ["_p_id"])
    return sched.select("payer_id", "coupon", F.col("installment_no").cast("int").alias("installment_no"),
                        "installments", F.col("amount").cast("long").alias("amount"), "pay_date",
                        F.col("paid").cast("long").alias("paid"), F.col("owed").cast("long").alias("owed"),
                        repair_name("_p_name").alias("payer_name"))


def overdue_installments(payouts: DataFrame, as_of) -> DataFrame:
    """Credit installments whose expected pay date has passed without a payout line.

    Per credit sale (valid unique number, without leading zeros) the base is its lowest
    reported installment; installment i is expected on the base pay date moved by
    (i - base installment) months, clamped to month end.  Unreported installments expected on
    or before ``as_of`` are listed with the base amount in whole units and the merchant.
    Each sale expands to at most its installment count, so the work stays per sale.
    """
    from cardrecon.functions.codes import effective_merchant, is_valid_unique

    rows = payouts.filter((F.col("kind") == CREDIT_PAYOUT) & F.coalesce(is_valid_unique("unique_no"), F.lit(False))
                          & F.col("installment_no").isNotNull())
    rows = rows.withColumn("sale_unique_no", strip_zeros("unique_no"))
    base = rows.groupBy("sale_unique_no").agg(F.min(F.struct(
        F.col("installment_no").alias("i"), F.col("settlement_id").alias("sid"), F.col("installments").alias("n"),
        F.col("pay_date").alias("pay_date"), F.col("amount_minor").alias("amount_minor"),
        effective_merchant().alias("merchant"))).alias("_b"))
    base = base.select("sale_unique_no", F.col("_b.i").alias("base_i"), F.col("_b.n").alias("installments"),
                       F.col("_b.pay_date").alias("base_pay_date"), units(F.col("_b.amount_minor")).alias("amount"),
                       F.col("_b.merchant").alias("effective_merchant_id"))
    seen = rows.select(F.col("sale_unique_no").alias("_s"), F.col("installment_no").alias("_i")).distinct()
    expected = (base.filter((F.col("installments") > 1) & F.col("base_pay_date").isNotNull())
                .withColumn("installment_no", F.explode(F.sequence(F.lit(1), F.col("installments"))))
                .withColumn("expected_pay_date",
                            F.add_months(F.col("base_pay_date"), F.col("installment_no") - F.col("base_i"))))
    missing = expected.join(seen, (F.col("sale_unique_no") == F.col("_s")) & (F.col("installment_no") == F.col("_i")),
                            "left_anti")
    return (missing.filter(F.col("expected_pay_date") <= F.lit(as_of))
            .select("sale_unique_no", "effective_merchant_id", F.col("installment_no").cast("int").alias("installment_no"),
                    "installments", "expected_pay_date", "amount"))
