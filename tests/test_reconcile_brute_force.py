"""Reconciliation jobs and text rules equal a plain-Python evaluation over the same tables."""

import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cardrecon import jobs
from cardrecon.tables import Tables
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]
WS = " \t\n\x0b\f\r"


def repair(name):
    if name is None:
        return "No encontrado"
    fixed = name
    if all(ord(c) <= 0xFF for c in name):
        try:
            decoded = name.encode("latin-1").decode("utf-8")
            if decoded != name:
                fixed = decoded
        except UnicodeDecodeError:
            pass
    fixed = fixed.strip(WS)
    return fixed or "No encontrado"


def strip_zeros(x):
    if x is None:
        return None
    return x.strip(" ").lstrip("0") or None


def valid(x):
    return x is not None and re.fullmatch(r"[0-9]*[1-9][0-9]*", x.strip(" ")) is not None


def coupon_of(sale):
    if valid(sale.unique_no):
        return sale.unique_no.strip(" ")
    auth = (sale.auth_code or "").strip(" ")
    return auth or None


def best_attempts(attempts, priority=("PROCESADO", "ENCONTRADO")):
    rank = {s: i for i, s in enumerate(priority)}
    best = {}
    for a in attempts:
        key = (-rank.get(a.state, len(priority)), a.attempt_id)
        if a.sale_id not in best or key > best[a.sale_id][0]:
            best[a.sale_id] = (key, a)
    return {k: v[1] for k, v in best.items()}


def erp_rows(erp):
    ops = {}
    for e in erp:
        # Equal document types are a free choice; take the smallest payer and response, NULL first.
        key = (e.erp_doc_type is None, e.erp_doc_type or "", e.payer_id is not None, e.payer_id or "",
               e.response is not None, e.response or "")
        if e.operation_no not in ops or key < ops[e.operation_no][0]:
            ops[e.operation_no] = (key, e)
    return {k: v[1] for k, v in ops.items()}


def as_op(coupon):
    s = strip_zeros(coupon)
    return Decimal(s) if s is not None and re.fullmatch(r"[0-9]+", s) else None


@pytest.mark.parametrize("scale", SCALES)
def test_repair_text(spark, scale):
    folder = data_dir(scale)
    want = Counter((p.payer_id, repair(p.name)) for p in Tables(spark, folder).payers.collect())
    got = Counter(tuple(r) for r in jobs.repair_text(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_format_report_columns(spark, scale):
    folder = data_dir(scale)
    want = Counter()
    for p in Tables(spark, folder).payout_history.collect():
        d = p.pay_date
        if p.amount_minor is None:
            amount = "0"
        else:
            whole = (Decimal(p.amount_minor) / 100).quantize(Decimal(1), rounding=ROUND_HALF_UP)
            amount = f"{int(whole):,}".replace(",", ".")
        label = {"LCN": "Crédito", "LDN": "Débito"}.get(p.kind)
        want[(p.settlement_id, d and d.strftime("%d/%m/%Y"), d and d.strftime("%Y%m%d"), d and d.strftime("%d.%m.%Y"),
              amount, label)] += 1
    got = Counter(tuple(r) for r in jobs.format_report_columns(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_detect_file_kind(spark, scale):
    folder = data_dir(scale)
    from tests.test_feeds_brute_force import FEED, decoded_lines

    want = {}
    for f in Tables(spark, folder).feed_files.collect():
        if not FEED.search(f.file_name):
            continue
        lines = decoded_lines(f.file_name, f.body)
        header = lines[0] if lines else None
        strict = None
        if header is not None:
            for kind, sales in (("CCN", True), ("CDN", True), ("LCN", False), ("LDN", False)):
                ok = header.startswith("HR") if sales else "HEADER" in header
                if ok and kind in f.file_name:
                    strict = kind
                    break
        want[f.file_name] = (f.file_name.split("_", 1)[0].upper(), strict, strict is None)
    got = {r.file_name: (r.kind_by_name, r.kind_strict, r.rejected) for r in jobs.detect_file_kind(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_validate_and_follow_up(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    sales, attempts = t.card_sales.collect(), t.coupon_attempts.collect()
    ops = erp_rows(t.erp_payments.collect())
    names = {p.payer_id: p.name for p in t.payers.collect()}
    best = best_attempts(attempts)
    latest = best_attempts(attempts, ())

    want = Counter()
    for s in sales:
        if s.status != "PENDIENTE" or s.sale_id not in latest:
            continue
        a = latest[s.sale_id]
        clean = strip_zeros(a.coupon)
        op = ops.get(as_op(a.coupon)) if clean is not None else None
        want[(s.sale_id, a.attempt_id, clean, "ENCONTRADO" if op else "NO EXISTE", op and op.payer_id,
              op and op.response)] += 1
    assert Counter(tuple(r) for r in jobs.validate_coupons(spark, folder).collect()) == want

    want = Counter()
    for s in sales:
        coupon = coupon_of(s)
        status, payer = s.status, (best[s.sale_id].payer_id if s.sale_id in best else None)
        if s.status == "PENDIENTE" and coupon is not None:
            op = ops.get(as_op(coupon))
            status = "ENCONTRADO" if op else "NO EXISTE"
            if op:
                payer = op.payer_id
        want[(s.sale_id, status, coupon, payer, repair(names.get(payer)) if payer else "No encontrado")] += 1
    assert Counter(tuple(r) for r in jobs.reconcile_new_sales(spark, folder).collect()) == want


@pytest.mark.parametrize("scale", SCALES)
def test_merge_coupons(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    attempts = t.coupon_attempts.collect()
    existing = {(a.coupon, a.sale_date or a.sale_id) for a in attempts}
    firsts = {}
    for s in t.card_sales.collect():
        c = coupon_of(s)
        if c is None:
            continue
        source = s.kind if valid(s.unique_no) else "CAJA"
        key = (c, s.sale_date or s.sale_id)  # an undated sale is merged by itself
        if key not in firsts or s.sale_id < firsts[key][0]:
            firsts[key] = (s.sale_id, s.sale_date, source)
    new = {(sid, c, d, src) for (c, k), (sid, d, src) in firsts.items() if (c, k) not in existing}
    merged = jobs.merge_coupons(spark, folder).collect()
    assert len(merged) == len(attempts) + len(new)
    ids = [r.attempt_id for r in merged]
    assert len(set(ids)) == len(ids)
    added = {(r.sale_id, r.coupon, r.sale_date, r.coupon_source) for r in merged
             if r.attempt_id not in {a.attempt_id for a in attempts}}
    assert added == new


@pytest.mark.parametrize("scale", SCALES)
def test_payout_lag_percentiles_within_rank_tolerance(spark, scale):
    folder = data_dir(scale)
    groups = {}
    for p in Tables(spark, folder).payout_history.collect():
        first = p.kind == "LDN" or (p.kind == "LCN" and p.installment_no in (None, 1))
        if first and p.pay_date is not None and p.sale_date is not None:
            groups.setdefault((p.kind, p.merchant_id), []).append((p.pay_date - p.sale_date).days)
    got = {(r.kind, r.merchant_id): r for r in jobs.payout_lag_percentiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, lags in groups.items():
        ordered, n, r = sorted(lags), len(lags), got[key]
        assert r.lags == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [k for k, v in enumerate(ordered, start=1) if v == value]
            assert any(abs(k - q * n) <= max(0.01 * n, 1) for k in ranks), (key, q, value)
