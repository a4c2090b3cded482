"""Closes by profile, the export of owed installments, chosen loads and proposed coupon corrections."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardrecon import jobs
from cardrecon.plans import corrections, ingest, receivables
from cardrecon.tables import Tables
from tests.conftest import data_dir


def one_error_away(text):
    """Every text of digits that one typing error makes of ``text``."""
    digits, places = "0123456789", range(len(text))
    out = {text[:i] + d + text[i + 1:] for i in places for d in digits} | {text[:i] + text[i + 1:] for i in places}
    out |= {text[:i] + d + text[i:] for i in range(len(text) + 1) for d in digits}
    out |= {text[:i] + text[i + 1] + text[i] + text[i + 2:] for i in places if i + 1 < len(text)}
    return out - {text}


def test_corrections_are_one_typing_error_away(spark):
    operations = ["1243", "1284", "124", "12345", "1342", "1234567", "5", "51", "2134", "1134", "0", "99", "1233"]
    erp = spark.createDataFrame([(Decimal(o), t, f"{o}-{t}") for o in operations for t in ("ZB", "FA", None)],
                                "operation_no decimal(38,0), erp_doc_type string, payer_id string").withColumn("response", F.lit("{}"))
    attempts = spark.createDataFrame([("1134", "ENCONTRADO"), ("1243", "NO EXISTE")], "coupon_clean string, state string")
    typed = {1: "001234", 2: "1234", 3: "7", 4: "99", 5: "12A4", 6: "15", 7: None, 8: "12344"}
    sales = spark.createDataFrame([(k, v, "REPROCESO" if k % 2 else "NO EXISTE") for k, v in typed.items()] + [(9, "1234", "PENDIENTE")],
                                  "sale_id long, unique_no string, status string")
    sales = sales.withColumn("auth_code", F.col("unique_no")).withColumn("kind", F.lit("CCN")).withColumn("sale_date", F.lit(None).cast("date"))
    got = Counter(tuple(r) for r in corrections.suggest_coupon_corrections(sales, attempts, erp).collect())
    free = set(operations) - {"0", "1134"}
    want = Counter((k, v.lstrip("0"), Decimal(o), f"{o}-FA") for k, v in typed.items()
                   if v and v.isdigit() and v.lstrip("0") not in operations for o in one_error_away(v.lstrip("0")) & free)
    assert got == want and (1, "1234", Decimal(1243), "1243-FA") in got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profiles_share_out_the_close(spark, scale):
    both = jobs.close_day_by_profile(spark, data_dir(scale))
    profiles = {r.sale_id: r.profile for r in both.collect()}
    assert Counter(tuple(r) for r in both.drop("profile").collect()) == Counter(tuple(r) for r in jobs.close_day(spark, data_dir(scale)).collect())
    assert set(profiles.values()) <= {"SD", "FICA"}


def test_export_keeps_only_what_is_owed(spark, tmp_path):
    folder = data_dir("odd")
    t = Tables(spark, folder)
    export = jobs.outstanding_export(spark, folder)
    columns = [c for c in export.columns if c not in ("auth_code", "sale_total")]
    balance = jobs.outstanding_balance(spark, folder)
    assert Counter(tuple(r) for r in export.select(columns).collect()) == Counter(tuple(r) for r in balance.where("owed > 0").select(columns).collect())
    assert export.where("sale_total IS NULL").isEmpty() and balance.where("owed IS NULL").count() > 0
    codes = {r.auth_code for r in t.payout_history.select("auth_code").distinct().collect()}
    assert {r.auth_code for r in export.collect()} <= codes
    for path in receivables.write_outstanding_files(export, str(tmp_path)):
        parts = [f for f in os.listdir(path) if f.startswith("part-")]
        assert len(parts) == 1
        assert open(os.path.join(path, parts[0]), encoding="utf-8").readline().strip().split(",") == export.columns


def test_found_coupons_count_every_line(spark):
    t = Tables(spark, data_dir("sf0.001"))
    coupons = Counter(r.unique_no.strip().lstrip("0") for r in jobs.parse_credit_sales(spark, t.folder).collect()
                      if r.unique_no and r.unique_no.strip().isdigit() and int(r.unique_no))
    known, _ = coupons.most_common(1)[0]
    erp = spark.createDataFrame([(Decimal(known), None, None, None)], t.erp_payments.schema)
    credit = t.feed_files.filter("file_name LIKE 'CCN%'")
    report = ingest.coupon_report(credit, t.file_log.where("false"), erp).collect()
    loaded = {r.file_name for r in report if r.outcome == "processed"}
    lines = [r for r in jobs.parse_credit_sales(spark, t.folder).collect()
             if r.file_name in loaded and r.unique_no and r.unique_no.strip().lstrip("0") == known]
    assert sum(r.found for r in report) == len(lines) > 0
