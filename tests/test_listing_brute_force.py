"""Reconciliation listing, export, name enrichment and day close equal a plain-Python evaluation."""

import datetime as dt
import json
import re
from collections import Counter

import pytest

from cardrecon import jobs
from cardrecon.tables import Tables
from tests.conftest import data_dir
from tests.test_reconcile_brute_force import best_attempts, repair

DAY = dt.date(2025, 12, 20)
EXCLUDED = {40009998}


def element(response):
    try:
        doc = json.loads(response) if response is not None else None
    except ValueError:
        return None
    data = doc.get("data") if isinstance(doc, dict) else None
    if isinstance(data, list):
        return data[0] if data and isinstance(data[0], dict) else None
    return data if isinstance(data, dict) else None


def field(e, key):
    v = e.get(key) if isinstance(e, dict) else None
    return v if isinstance(v, str) and v != "" else None


def fields(response):
    e = element(response)
    due = field(e, "FECHA_VENCIMIENTO")
    try:
        due = dt.datetime.strptime(due, "%Y%m%d").date() if due and re.fullmatch(r"[0-9]{8}", due) else None
    except ValueError:
        due = None
    text = field(e, "TEXTO_EXPLICATIVO")
    tokens = [t.strip(" ") for t in text.split("|")] if text is not None else []
    code = next((t for t in tokens if t), None)
    return (field(e, "CARRERA"), field(e, "NOMBRE_CARRERA"), field(e, "TIPO_DOCUMENTO"), due, code)


def profiles(t, sales):
    centers = {c.cost_center for c in t.cost_centers.collect()}
    erp_min = {}
    for e in t.erp_payments.collect():
        op = str(int(e.operation_no))
        if e.erp_doc_type is not None and (op not in erp_min or e.erp_doc_type < erp_min[op]):
            erp_min[op] = e.erp_doc_type
    best = best_attempts(t.coupon_attempts.collect())
    out = {}
    for s in sales:
        b = best.get(s.sale_id)
        career = fields(b.response)[0] if b else None
        erp = erp_min.get(b.coupon_clean) if b and b.coupon_clean is not None else None
        sd = (s.cost_center is not None and s.cost_center in centers) or erp == "FA" or career == "SD"
        out[s.sale_id] = ("SD" if sd else "FICA", erp)
    return out


def listing_row(s, b):
    resp = fields(b.response) if b else (None,) * 5
    units = int(s.amount_minor / 100) if s.amount_minor is not None else None
    label = {"CCN": "Crédito", "CDN": "Débito"}.get(s.kind)
    return ((b.coupon if b else None), (b.payer_id if b else None), repair(s.customer_name), units,
            s.installments if s.installments is not None else 0, s.sale_date, s.pay_date, label, *resp)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listing_and_export(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    sales = [s for s in t.card_sales.collect()
             if s.sale_date == DAY and s.merchant_id is not None and s.merchant_id not in EXCLUDED]
    prof = profiles(t, sales)
    attempts = t.coupon_attempts.collect()
    best = best_attempts(attempts)
    want = Counter((s.sale_id, *listing_row(s, best.get(s.sale_id))) for s in sales
                   if s.status == "ENCONTRADO" and prof[s.sale_id][0] == "SD")
    assert Counter(tuple(r) for r in jobs.reconciliation_listing(spark, folder).collect()) == want
    export_best = best_attempts(attempts, ("PROCESADO",))
    want = {(*listing_row(s, export_best.get(s.sale_id)), prof[s.sale_id][1]) for s in sales
            if prof[s.sale_id][0] == "FICA"}
    got = [tuple(r) for r in jobs.reconciliation_export(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_enrich_and_close(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    sales = t.card_sales.collect()
    attempts = t.coupon_attempts.collect()
    names = {p.payer_id: p.name for p in t.payers.collect()}
    best = best_attempts(attempts)
    with_attempt = {a.sale_id for a in attempts}
    files = {s.file_name for s in sales if s.loaded_at is not None and s.loaded_at.date() == DAY}
    want = Counter()
    for s in sales:
        if s.file_name in files and s.sale_id in with_attempt:
            payer = best[s.sale_id].payer_id
            want[(s.sale_id, payer, repair(names.get(payer)) if payer in names else "No encontrado")] += 1
    assert Counter(tuple(r) for r in jobs.enrich_customer_names(spark, folder).collect()) == want

    open_statuses = {"NO EXISTE", "PENDIENTE", "ENCONTRADO", "REPROCESO"}
    kept = [s for s in sales if s.merchant_id is not None and s.merchant_id not in EXCLUDED]
    day = min(s.sale_date for s in kept if s.sale_date is not None)
    refused = any(s.status in open_statuses and s.sale_date is not None and s.sale_date < day for s in kept)
    close_best = best_attempts(attempts, ("ENCONTRADO", "PROCESADO"))
    want = Counter()
    if not refused:
        for s in kept:
            if s.sale_date == day and s.status in ("ENCONTRADO", "PROCESADO") and s.sale_id in close_best:
                want[(s.sale_id, s.kind, s.sale_date, s.pay_date, s.merchant_id, s.amount_minor, s.installments,
                      s.unique_no, s.auth_code, fields(close_best[s.sale_id].response)[4])] += 1
    assert Counter(tuple(r) for r in jobs.close_day(spark, folder).collect()) == want
