"""Dispute cases, feed deliveries and the debit export, compared with plain Python."""

import datetime as dt
import gzip
import random
import re
from collections import Counter

import pytest

from cardrecon import jobs
from cardrecon.plans.cases import dispute_cases
from cardrecon.plans.coupon_runs import failed_coupon_runs
from cardrecon.plans.deliveries import check_feed_deliveries
from cardrecon.tables import Tables
from tests.conftest import data_dir
from tests.test_assignment import LINE, SALE, bare, match_tag, valid


def cases_by_search(staged, closed, lines, attempts):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    by_code, numbers = {}, {}
    for sale in closed:
        for code in {("U", (bare(sale.unique_no) or "").lstrip("0")), ("A", bare(sale.auth_code))}:
            by_code.setdefault(code, []).append(sale)
    for sale in [*staged, *closed]:
        me = root(("sale", sale.sale_id))
        if valid(bare(sale.unique_no)):
            other = numbers.setdefault((sale.kind, bare(sale.unique_no).lstrip("0")), ("sale", sale.sale_id))
            parent[me] = root(other)
    sale_ids = {s.sale_id for s in [*staged, *closed]}
    for line in lines:
        unique = bare(line.unique_no)
        for sale in by_code.get(("U", unique.lstrip("0")) if valid(unique) else ("A", bare(line.auth_code)), []):
            if match_tag(line, sale) is not None:
                parent[root(("payout", line.settlement_id))] = root(("sale", sale.sale_id))
    for a in attempts:
        if a.sale_id in sale_ids:
            parent[root(("attempt", a.attempt_id))] = root(("sale", a.sale_id))
    members = {}
    for record in list(parent):
        members.setdefault(root(record), []).append(record)
    out = set()
    for records in members.values():
        sales = [i for kind, i in records if kind == "sale"]
        if len(sales) > 1:
            out |= {(kind, i, min(sales), len(sales)) for kind, i in records}
    return out


def rows(df):
    out = [tuple(r) for r in df.collect()]
    assert len(out) == len(set(out))
    return set(out)


def test_cases_of_invented_records(spark):
    rnd = random.Random(3)
    day = lambda: dt.date(2025, 11, rnd.randrange(1, 4))
    codes = lambda: (rnd.choice([None, "000", *map(str, range(1, 90))]), rnd.choice([None, *map(str, range(100, 130))]))
    sale = lambda i: (i, rnd.choice(["CCN", "CDN"]), day(), 100, 1, *codes())
    tables = [spark.createDataFrame([sale(rnd.randrange(200)) for _ in range(60)], SALE), spark.createDataFrame([sale(rnd.randrange(200)) for _ in range(80)], SALE),
              spark.createDataFrame([(i, rnd.choice(["LCN", "LDN"]), day(), 100, 1, *codes()) for i in range(80)] * 2, LINE),
              spark.createDataFrame([(i, rnd.randrange(220)) for i in range(100)], "attempt_id long, sale_id long")]
    want = cases_by_search(*(t.distinct().collect() for t in tables))
    assert rows(dispute_cases(*tables)) == want and len({r[2] for r in want}) > 5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cases_of_whole_tables(spark, scale):
    t = Tables(spark, data_dir(scale))
    columns = [c.split()[0] for c in LINE.split(", ")]
    want = cases_by_search(t.card_sales.collect(), t.sale_history.collect(), t.payout_history.select(columns).distinct().collect(), t.coupon_attempts.select("attempt_id", "sale_id").collect())
    assert rows(jobs.dispute_cases(spark, data_dir(scale))) == want


def test_runs_stop_at_successes_only(spark):
    states = ["NO EXISTE", "NO EXISTE", "ENCONTRADO", "NO EXISTE", "PENDIENTE", "NO EXISTE", "PROCESADO", "NO EXISTE"]
    attempts = spark.createDataFrame([(i, 1, dt.date(2025, 11, 1 + i // 3), s) for i, s in enumerate(states)], "attempt_id long, sale_id long, sale_date date, state string")
    staged = spark.createDataFrame([(1, None)], "sale_id long, merchant_id long")
    closed = spark.createDataFrame([(1, 9), (1, 7)], "sale_id long, merchant_id long")
    assert {tuple(r)[:3] + (r.attempts,) for r in failed_coupon_runs(attempts, staged, closed).collect()} == {(7, 0, 1, 2), (7, 3, 5, 2)}


def deliveries_by_hand(files, log):
    names = {}
    for f in files:
        if not re.search(r"\.(dat|DAT)(\.[gG][zZ])?$", f.file_name):
            continue
        packed, body = f.file_name.lower().endswith(".gz"), bytes(f.body)
        try:
            body = gzip.decompress(body) if packed else body
            lines = [x for x in re.split(r"\r?\n", body.decode("utf-8", "replace")) if not re.fullmatch(r"[ \t\n\x0b\f\r]*", x)]
            told = re.search("[0-9]+$", lines[-1].strip(" ")) if len(lines) > 1 else None
            whole = told is not None and int(told[0]) == len(lines) - 2
        except (OSError, EOFError):
            whole = False
        entry = names.setdefault(re.sub(r"(?i)\.gz$", "", f.file_name), [False, False])
        entry[1] |= not whole
    for e in log:
        names.setdefault(re.sub(r"(?i)\.gz$", "", e.file_name), [False, False])[0] |= e.state == "PROCESADO"
    found = {}
    for name, (loaded, incomplete) in names.items():
        digits, kind = re.search("_([0-9]{8})[_.]", name), name.split("_")[0].upper()
        try:
            day = dt.datetime.strptime(digits[1], "%d%m%Y").date() if digits else None
        except ValueError:
            day = None
        if day and kind in ("CCN", "CDN", "LCN", "LDN"):
            n = found.setdefault((day, kind), [0, 0, 0])
            n[0], n[1], n[2] = n[0] + 1, n[1] + loaded, n[2] + incomplete
    first, last = min(d for d, _ in found), max(d for d, _ in found)
    days = [first + dt.timedelta(k) for k in range((last - first).days + 1)]
    return {(d, k, *found.get((d, k), (0, 0, 0))) for d in days for k in ("CCN", "CDN", "LCN", "LDN")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_deliveries(spark, scale):
    t = Tables(spark, data_dir(scale))
    assert rows(jobs.check_feed_deliveries(spark, data_dir(scale))) == deliveries_by_hand(t.feed_files.collect(), t.file_log.collect())


def test_no_files_give_no_days(spark):
    t = Tables(spark, data_dir("sf0.01"))
    assert check_feed_deliveries(t.feed_files.limit(0), t.file_log.limit(0)).collect() == []


def test_debit_export_has_every_statement_row(spark):
    folder = data_dir("sf0.01")
    columns = ["sale_date", "pay_date", "payer_id", "coupon", "auth_code", "doc_type", "amount"]
    export = jobs.debit_statement_export(spark, folder)
    assert export.columns == columns
    assert Counter(map(tuple, export.collect())) == Counter(map(tuple, jobs.debit_statement(spark, folder).select(columns).collect()))
