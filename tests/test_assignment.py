"""One sale for every payout line, compared with taking all pairs in order of rank."""

import datetime as dt
import itertools
import random
import re

import pytest

from cardrecon import jobs
from cardrecon.plans.assignment import _FAR, _NONE, _ranked, assign_payouts
from cardrecon.tables import Tables
from tests.conftest import data_dir

LINE = "settlement_id long, kind string, sale_date date, amount_minor long, installment_no int, unique_no string, auth_code string"
SALE = "sale_id long, kind string, sale_date date, amount_minor long, installments int, unique_no string, auth_code string"


def bare(text):
    return text.strip(" ") if text is not None else None


def valid(text):
    return bool(re.fullmatch("[0-9]*[1-9][0-9]*", text or ""))


def match_tag(line, sale):
    """How a line matches a sale: 0 by unique number, 1 by auth code, or not at all."""
    if (line.kind, sale.kind) not in (("LCN", "CCN"), ("LDN", "CDN")):
        return None
    unique = bare(line.unique_no)
    if valid(unique):
        return 0 if bare(sale.unique_no) is not None and unique.lstrip("0") == bare(sale.unique_no).lstrip("0") else None
    same_day = line.sale_date is not None and line.sale_date == sale.sale_date
    same_amount = line.kind == "LCN" or (line.amount_minor is not None and line.amount_minor == sale.amount_minor)
    return 1 if unique is not None and line.auth_code is not None and bare(line.auth_code) == bare(sale.auth_code) and same_day and same_amount else None


def assigned_in_order(lines, sales):
    pairs, matches = [], {line: set() for line in lines}
    by_code = {}
    for sale in sales:
        for code in {("U", (bare(sale.unique_no) or "").lstrip("0")), ("A", bare(sale.auth_code))}:
            by_code.setdefault(code, []).append(sale)
    for line in lines:
        unique = bare(line.unique_no)
        for sale in by_code.get(("U", unique.lstrip("0")) if valid(unique) else ("A", bare(line.auth_code)), []):
            tag = match_tag(line, sale)
            if tag is None:
                continue
            matches[line].add(sale.sale_id)
            n = max(sale.installments or 1, 1)
            days = abs((line.sale_date - sale.sale_date).days) if line.sale_date and sale.sale_date else 1e9
            difference = abs(line.amount_minor - sale.amount_minor // n) if None not in (line.amount_minor, sale.amount_minor) else 1e18
            pairs.append((tag, days, difference, sale.sale_id, line.settlement_id, 1 if line.installment_no is None else line.installment_no))
    paid, full = {}, set()
    for *_, sale_id, line_id, number in sorted(pairs):
        if line_id not in paid and (sale_id, number) not in full:
            paid[line_id] = sale_id
            full.add((sale_id, number))
    return {line.settlement_id: (line.kind, 1 if line.installment_no is None else line.installment_no, line.amount_minor, paid.get(line.settlement_id), len(ids))
            for line, ids in matches.items()}


def result(df):
    rows = [tuple(r) for r in df.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


@pytest.mark.parametrize("seed", range(2))
def test_equals_taking_pairs_in_order(spark, seed):
    rnd = random.Random(seed)
    day = lambda: rnd.choice([None, *[dt.date(2025, 11, 1) + dt.timedelta(d) for d in range(3)]])
    codes = lambda: (rnd.choice([None, "000", "7", "007", "8", "x", " 9 "]), rnd.choice([None, "111", "112", "111 "]))
    lines = [(i, rnd.choice(["LCN", "LCN", "LDN", "XXX"]), day(), rnd.choice([None, 50, 100, 101, 200]), rnd.choice([None, 1, 2, 3]), *codes()) for i in range(150)]
    sales = [(rnd.randrange(60), rnd.choice(["CCN", "CCN", "CDN"]), day(), rnd.choice([None, 100, 101, 200, 300]), rnd.choice([None, 0, 1, 2, 3]), *codes()) for _ in range(80)]
    lines_df, sales_df = spark.createDataFrame(lines + lines[:20], LINE), spark.createDataFrame(sales + sales[:20], SALE)
    want = assigned_in_order(lines_df.distinct().collect(), sales_df.distinct().collect())
    assert result(assign_payouts(lines_df, sales_df)) == want


def test_many_alike_under_one_auth_code(spark):
    day = dt.date(2025, 11, 1)
    lines = spark.createDataFrame([(i, "LCN", day, 100 + i % 3, 1, "0", "111") for i in range(3000)], LINE)
    sales = spark.createDataFrame([(i, "CCN", day, 100, 1, None, "111") for i in range(2000)], SALE)
    paid = result(assign_payouts(lines, sales))
    by_amount = {amount: sum(r[3] is not None for r in paid.values() if r[2] == amount) for amount in (100, 101, 102)}
    assert by_amount == {100: 1000, 101: 1000, 102: 0} and paid[0][3] == 0 and paid[2997][3] == 999 and paid[1][3] == 1000


def test_sales_come_in_order_of_rank():
    rnd = random.Random(1)
    apart = lambda a, b: _FAR if _NONE in (a, b) else abs(a - b)
    for _ in range(50):
        rows = [(rnd.choice([_NONE, 1, 2, 4]), rnd.choice([_NONE, 10, 20, 25, 30]), sale) for sale in range(12)]
        by_day = {day: {a: [r[2] for r in own if r[1] == a] for a in sorted({r[1] for r in own})}
                  for day, own in ((d, [r for r in rows if r[0] == d]) for d in {r[0] for r in rows})}
        for day, amount in itertools.product([_NONE, 2, 3], [_NONE, 5, 20, 22, 40]):
            assert list(_ranked(by_day, day, amount)) == sorted((apart(d, day), apart(a, amount), sale) for d, a, sale in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_tables(spark, scale):
    t = Tables(spark, data_dir(scale))
    columns = lambda schema: [c.split()[0] for c in schema.split(", ")]
    want = assigned_in_order(t.payout_history.select(columns(LINE)).distinct().collect(), t.sale_history.select(columns(SALE)).distinct().collect())
    assert result(jobs.assign_payouts(spark, data_dir(scale))) == want
