"""Closed sales against their payout lines, on odd rows."""

import contextlib
import datetime as dt
import io

import pytest

from cardrecon.plans.sale_balances import cash_forecast, sale_payout_balance

DAY = dt.date(2025, 11, 1)
SALES = ("sale_id long, kind string, sale_date date, pay_date date, merchant_id long, amount_minor long, installments int, "
         "unique_no string, auth_code string, doc_type string")
PAYOUTS = ("settlement_id long, kind string, merchant_id long, parent_merchant_id long, sale_date date, pay_date date, amount_minor long, "
           "unique_no string, auth_code string, installment_no int, file_name string")


def sale(id, kind="CCN", day=DAY, amount=600, unique="7", auth="A1", doc="Z5"):
    return id, kind, day, DAY, 1, amount, 3, unique, auth, doc


def line(id, unique="007", auth="A1", day=DAY, number=1, file="a", merchant=1, parent=None, paid=DAY):
    return id, "LCN", merchant, parent, day, paid, 200, unique, auth, number, file


@pytest.fixture(scope="module")
def tables(spark):
    sales = [sale(1), sale(1), sale(1, doc=None),  # repeated whole, and another row of the same id
             sale(2, unique=None, auth="B"), sale(3, unique=None, auth=None), sale(4, kind="XXX"), sale(5, unique="000", day=None),
             sale(6, unique="8", auth="C", amount=None), sale(7, unique="9", auth="B")]
    lines = [line(1), line(1), line(1, file="b"),  # as above
             line(2, merchant=None, parent=1), line(2, merchant=1, parent=None),
             line(3, unique="POS", auth="B", number=2), line(4, unique=None), line(5, unique="08", paid=None), line(6, unique="POS", auth=None)]
    return spark.createDataFrame(sales, SALES), spark.createDataFrame(lines, PAYOUTS)


def test_balance_counts_rows_repeated_whole_once(tables):
    got = sorted(((r.sale_id, r.lines, r.shared_lines, r.paid_minor, r.pending_minor, r.difference_minor)
                  for r in sale_payout_balance(*tables, DAY).collect()))
    assert got == [(1, 4, 0, 800, 0, -200), (1, 4, 0, 800, 0, -200), (2, 1, 1, 200, 0, 400), (3, 0, 0, 0, 0, 600), (4, 0, 0, 0, 0, 600),
                   (5, 0, 0, 0, 0, 600), (6, 1, 0, 0, 200, None), (7, 1, 1, 200, 0, 400)]


def test_forecast_counts_rows_repeated_whole_once(tables):
    got = {(r.month, r.kind): (r.announced_minor, r.unreported_minor) for r in cash_forecast(*tables, dt.date(2025, 10, 31)).collect()}
    # Installments 1 to 3 of 200 each: number 1 is missing for sales 2, 3, 5 and 7, number 2 for all but 2 and 7, number 3 for all.
    assert got == {(None, "LCN"): (200, 0), (dt.date(2025, 11, 1), "LCN"): (8 * 200 - 200, 4 * 200),
                   (dt.date(2025, 12, 1), "LCN"): (0, 4 * 200), (dt.date(2026, 1, 1), "LCN"): (0, 6 * 200)}


@pytest.mark.parametrize("report", [sale_payout_balance, cash_forecast])
def test_unused_columns_are_not_shuffled(tables, report):
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        report(*tables, DAY).explain()
    keys = [x for x in plan.getvalue().splitlines() if "Exchange hashpartitioning" in x]
    assert keys and not [x for x in keys if "file_name" in x or "doc_type" in x]
