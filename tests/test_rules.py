"""Hand-computed cases for the column rules and single-table reports."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardrecon.functions import codes, dates, files, text
from cardrecon.operators.balances import commissions, doc_class, owed_cumulative, owed_prorata
from cardrecon.operators.coupons import best_attempt, extract_coupons


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr.alias("out")).first()["out"]


def test_dates_restore_zero_and_century(spark):
    assert one(spark, dates.parse_date("v", "ddMMyyyy"), "1102025", "string") == dt.date(2025, 10, 1)
    assert one(spark, dates.parse_date("v", "yyMMdd"), "950101", "string") == dt.date(1995, 1, 1)
    assert one(spark, dates.parse_date("v", "yyMMdd"), "490101", "string") == dt.date(2049, 1, 1)
    assert one(spark, dates.parse_date("v", "ddMMyy"), "31022025"[:6], "string") is None
    assert one(spark, dates.parse_date("v", "dd/MM/yy"), "15/10/25", "string") == dt.date(2025, 10, 15)
    assert one(spark, dates.parse_date("v", "dd/MM/yy"), "151025", "string") is None
    assert one(spark, dates.parse_date("v", "ddMMyyyy"), "abc", "string") is None


def test_commissions_example(spark):
    df = spark.createDataFrame([("LCN", 1_000_000), ("LDN", 1_000_000), ("XXX", 5), ("LCN", None)],
                               "kind string, amount_minor long")
    net, gross = commissions()
    rows = df.select(net.alias("n"), gross.alias("g")).collect()
    assert (rows[0]["n"], rows[0]["g"]) == (Decimal("90"), Decimal("107.1"))
    assert (rows[1]["n"], rows[1]["g"]) == (Decimal("58"), Decimal("69.02"))
    assert rows[2]["n"] == 0
    assert rows[3]["n"] is None


def test_coupon_rules(spark):
    df = spark.createDataFrame(
        [(1, "CCN", "000", "A1B2"), (2, "CDN", " 0000123 ", "000045"), (3, "CCN", None, "0099"),
         (4, "CCN", "POS001", "  "), (5, "CCN", None, None)],
        "sale_id long, kind string, unique_no string, auth_code string").withColumn("sale_date", F.current_date())
    got = {r.sale_id: (r.coupon, r.coupon_source) for r in extract_coupons(df).collect()}
    assert got == {1: ("A1B2", "CAJA"), 2: ("0000123", "CDN"), 3: ("0099", "CAJA")}
    rep = {r.sale_id: (r.c, r.z) for r in df.select("sale_id", codes.report_coupon().alias("c"),
                                                    codes.report_coupon_zeros_kept().alias("z")).collect()}
    assert rep[2] == ("123", "123")
    assert rep[3] == ("99", "0099")
    assert rep[4] == (None, None)


def test_installment_balance_examples(spark):
    df = spark.createDataFrame([(100000, 33300, 2, 3, "0001"), (100000, 33300, 3, 3, "0001"),
                                (None, 33300, 1, None, "0001"), (100000, 33300, 2, 3, "0000")],
                               "sale long, inst long, i int, n int, r string")
    args = (F.col("sale"), F.col("inst"), F.col("i"), F.col("n"), F.col("r"))
    rows = df.select(owed_prorata(*args).alias("p"), owed_cumulative(*args).alias("c")).collect()
    assert (rows[0]["p"], rows[0]["c"]) == (333, 334)
    assert (rows[1]["p"], rows[1]["c"]) == (0, 0)
    assert rows[2]["p"] == 0 and rows[2]["c"] == 0
    assert (rows[3]["p"], rows[3]["c"]) == (0, 667)


def test_doc_class(spark):
    df = spark.createDataFrame([("CCN", None), ("CCN", "ZA"), ("CCN", "FA"), ("CDN", "ZC"), ("CDN", "ZB"),
                                ("LCN", "ZC")], "k string, d string")
    got = [r.c for r in df.select(doc_class(F.col("k"), F.col("d")).alias("c")).collect()]
    assert got == ["Z5", "ZA", "ZB", "ZA", "ZB", "ZB"]


def test_repair_text_never_breaks_correct_text(spark):
    # Names made up for the test: one mis-decoded, one already correct, blanks and NULL.
    df = spark.createDataFrame([("PsicologÃ\xada",), ("ÑUÑOA",), ("   ",), (None,), ("  Ana  María ",)], "v string")
    got = [r.o for r in df.select(text.repair_name("v").alias("o")).collect()]
    assert got == ["Psicología", "ÑUÑOA", "No encontrado", "No encontrado", "Ana  María"]
    again = df.select(text.repair_name("v").alias("v")).select(text.repair_name("v").alias("o"))
    assert [r.o for r in again.collect()] == got


def test_flatten_response_shapes(spark):
    # Responses made up for the test, including a cut-off one and a lone object.
    rows = [
        (1, '{"data": [{"CARRERA": "SD", "TEXTO_EXPLICATIVO": "|ZA|cuota", "FECHA_VENCIMIENTO": "20251031"}]}'),
        (2, '{"data": {"CARRERA": "FI", "NOMBRE_CARRERA": "", "FECHA_VENCIMIENTO": "20250230"}}'),
        (3, '{"data": []}'), (4, '{"data": [{"CARR'), (5, None), (6, '{"data": [{"CARRERA": 7}]}'),
    ]
    df = spark.createDataFrame(rows, "attempt_id long, response string")
    got = {r.attempt_id: r for r in text.with_response_fields(df).collect()}
    assert (got[1].career, got[1].doc_code, got[1].due_date) == ("SD", "ZA", dt.date(2025, 10, 31))
    assert (got[2].career, got[2].career_name, got[2].due_date) == ("FI", None, None)
    for k in (3, 4, 5, 6):
        assert got[k].career is None and got[k].doc_code is None


def test_best_attempt_priorities(spark):
    df = spark.createDataFrame([(1, 10, "PROCESADO"), (2, 10, "ENCONTRADO"), (3, 10, "REPROCESO"),
                                (2, 20, "ENCONTRADO"), (3, 20, "REPROCESO")],
                               "attempt_id long, sale_id long, state string")
    cols = ("attempt_id", "sale_id", "state")
    a = {r.sale_id: r.attempt_id for r in best_attempt(df, ("PROCESADO", "ENCONTRADO"), cols).collect()}
    assert a == {10: 1, 20: 2}
    b = {r.sale_id: r.attempt_id for r in best_attempt(df, ("PROCESADO",), cols).collect()}
    assert b == {10: 1, 20: 3}
    c = {r.sale_id: r.attempt_id for r in best_attempt(df, ("ENCONTRADO", "PROCESADO"), cols).collect()}
    assert c == {10: 2, 20: 2}


def test_file_name_facts(spark):
    df = spark.createDataFrame([("CCN_01102025_a.dat.GZ",), ("ldn_31022025_x.dat",), ("CDN_MANUAL_t.DAT",),
                                ("nounderscore.dat",)], "file_name string")
    got = df.select(files.logical_name().alias("l"), files.is_gzipped().alias("g"), files.file_date().alias("d"),
                    files.kind_from_name().alias("k")).collect()
    assert tuple(got[0]) == ("CCN_01102025_a.dat", True, dt.date(2025, 10, 1), "CCN")
    assert tuple(got[1]) == ("ldn_31022025_x.dat", False, None, "LDN")
    assert tuple(got[2]) == ("CDN_MANUAL_t.DAT", False, None, "CDN")
    assert got[3]["k"] is None
