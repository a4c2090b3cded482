"""Hand-computed report cases on rows the tests build."""

import datetime as dt
from decimal import Decimal

import numpy as np

from cardrecon.plans import accounting, audits, receivables, reconciliation

PAYOUT_DDL = ("settlement_id long, kind string, merchant_id long, parent_merchant_id long, process_date string, "
              "sale_date date, pay_date date, amount_minor long, unique_no string, auth_code string, "
              "installment_no int, installments int, retention_code string, file_name string, loaded_at timestamp")
SALE_DDL = ("sale_id long, kind string, sale_date date, pay_date date, merchant_id long, amount_minor long, "
            "installments int, unique_no string, auth_code string, doc_type string")


def payout(sid, kind, merchant, sale_date, pay_date, amount, unique_no, auth="000001", i=1, n=1):
    return (sid, kind, merchant, None, "x", sale_date, pay_date, amount, unique_no, auth, i, n, None, "f",
            dt.datetime(2025, 1, 1))


def test_schedule_fills_gaps_to_month_end(spark):
    d = dt.date(2025, 1, 1)
    lines = spark.createDataFrame([payout(1, "LCN", 7, d, dt.date(2025, 1, 31), 10000, "555", i=1, n=3)], PAYOUT_DDL)
    requests = spark.createDataFrame([("11111111-1", "555")], "payer_id string, coupon string")
    # Payer id and name made up for the test.
    payers = spark.createDataFrame([("11111111-1", " Ana ")], "payer_id string, name string")
    got = [(r.installment_no, r.pay_date, r.amount, r.paid, r.owed, r.payer_name)
           for r in receivables.installment_schedule(lines, requests, payers).orderBy("installment_no").collect()]
    assert got == [(1, dt.date(2025, 1, 31), 100, 100, 200, "Ana"), (2, dt.date(2025, 2, 28), 100, 200, 100, "Ana"),
                   (3, dt.date(2025, 3, 31), 100, 300, 0, "Ana")]


def test_lag_percentiles_are_within_rank_tolerance(spark):
    rng = np.random.default_rng(7)
    lags = rng.integers(0, 60, size=2000).tolist()
    base = dt.date(2025, 1, 1)
    rows = [payout(i, "LDN", 3, base, base + dt.timedelta(days=lag), 100, "1") for i, lag in enumerate(lags)]
    rows.append(payout(9999, "LCN", 3, base, base + dt.timedelta(days=5), 100, "1", i=2, n=3))
    got = audits.payout_lag_percentiles(spark.createDataFrame(rows, PAYOUT_DDL)).collect()
    assert len(got) == 1 and got[0].lags == 2000
    ordered = sorted(lags)
    for q, value in ((0.5, got[0].p50), (0.9, got[0].p90), (0.99, got[0].p99)):
        ranks = [k for k, v in enumerate(ordered, start=1) if v == value]
        assert any(abs(k - q * len(lags)) <= 0.01 * len(lags) for k in ranks)


def test_postings_repeat_class_total_and_deposits_truncate(spark):
    day = dt.date(2025, 11, 14)
    payouts = spark.createDataFrame([
        payout(1, "LCN", 10, day, day, 10000, "101"),
        payout(2, "LCN", 20, day, day, 20000, "102"),
        payout(3, "LCN", 30, day, day, 150, "103"),
        payout(4, "LCN", 30, day, day, 150, "104"),
    ], PAYOUT_DDL)
    sales = spark.createDataFrame([
        (1, "CCN", day, day, 10, 10000, 1, "101", "000001", "Z5"),
        (2, "CCN", day, day, 20, 20000, 1, "102", "000001", None),
        (3, "CCN", day, day, 30, 150, 1, "103", "000001", "ZA"),
        (4, "CCN", day, day, 30, 150, 1, "104", "000001", "ZA"),
    ], SALE_DDL)
    merchants = spark.createDataFrame([(10, "M10", "1", "B", None, None)],
                                      "merchant_id long, name string, bank_account string, bank string, "
                                      "gl_account string, description string")
    rows = {(r.doc_class, r.merchant_id): r for r in accounting.daily_postings(payouts, sales, merchants, day).collect()}
    assert rows[("Z5", 10)].merchant_total == 100 and rows[("Z5", 10)].group_total == 300
    assert rows[("Z5", 20)].merchant_total == 200 and rows[("Z5", 20)].group_total == 300
    assert rows[("ZA", 30)].merchant_total == 2 and rows[("ZA", 30)].group_total == 2
    assert rows[("Z5", 10)].merchant_account == "11019999" and rows[("Z5", 10)].offset_account == "41010005"
    dep = accounting.deposit_totals(payouts.filter("merchant_id = 30"), merchants, day, day).collect()
    assert [(r.card_type, r.amount) for r in dep] == [("LCN", Decimal("3.00"))]


def test_profile_totals_keep_both_profiles_on_an_empty_day(spark):
    sales = spark.createDataFrame([], "sale_id long, kind string, sale_date date, merchant_id long, "
                                      "amount_minor long, status string, cost_center string")
    attempts = spark.createDataFrame([], "attempt_id long, sale_id long, coupon string, coupon_clean string, "
                                         "sale_date date, coupon_source string, state string, payer_id string, "
                                         "response string")
    erp = spark.createDataFrame([], "operation_no decimal(38,0), erp_doc_type string, payer_id string, response string")
    centers = spark.createDataFrame([("CC1",)], "cost_center string")
    got = {r.profile: tuple(r)[1:] for r in
           reconciliation.profile_totals(sales, attempts, erp, centers, dt.date(2025, 12, 20)).collect()}
    assert got == {"SD": (0,) * 6, "FICA": (0,) * 6, "TOTAL": (0,) * 6}
    status = reconciliation.daily_status(sales, attempts, erp, centers, dt.date(2025, 12, 20), "SD").collect()
    assert len(status) == 1 and all(v == 0 for v in status[0])


def test_sales_report_dedupe_option(spark):
    from cardrecon.plans.sales import sales_report

    day = dt.date(2025, 11, 3)
    sale = (1, "CCN", day, day, 5, 12345, None, "77", "000001", "ZA")
    sales = spark.createDataFrame([sale, sale], SALE_DDL)
    attempts = spark.createDataFrame([("0077", "p1"), ("77", "p1"), ("77", "p2")], "coupon string, payer_id string")
    full = sales_report(sales, attempts, "CCN", day, day).collect()
    assert len(full) == 6
    deduped = sales_report(sales, attempts, "CCN", day, day, dedupe=True).collect()
    assert sorted(r.payer_id for r in deduped) == ["p1", "p2"]
    assert all(r.amount == Decimal("123.45") and r.installments == 1 for r in deduped)
