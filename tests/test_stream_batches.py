"""Tables of many small files stream in few micro-batches."""

import datetime as dt
import glob
from decimal import Decimal

from cardrecon import jobs
from cardrecon.session import checkpoint_dir

SALE = "sale_id long, kind string, sale_date date, amount_minor long"
DAY = dt.date(2025, 11, 1)


def write(spark, folder, name, rows, schema, files=1):
    spark.createDataFrame(rows, schema).repartition(files).write.parquet(f"{folder}/{name}.parquet")


def micro_batches(spark, job, before=()):
    """How many micro-batches each new run of a streaming job has finished."""
    runs = set(glob.glob(f"{checkpoint_dir(spark)}/{job}-*/stream/commits")) - set(before)
    return [len(glob.glob(f"{run}/[0-9]*")) for run in runs]


def test_positions_of_many_files(spark, tmp_path):
    write(spark, tmp_path, "card_sales", [(i, "CCN", DAY, 10) for i in range(40)], SALE, files=5)
    write(spark, tmp_path, "sale_history", [(i, "CCN", DAY, 10) for i in range(30, 50)], SALE, files=5)
    write(spark, tmp_path, "payout_history", [(i, "LCN", DAY, DAY, 5) for i in range(20)],
          "settlement_id long, kind string, sale_date date, pay_date date, amount_minor long", files=5)
    before = glob.glob(f"{checkpoint_dir(spark)}/daily-position-*/stream/commits")
    assert [tuple(r) for r in jobs.daily_position(spark, str(tmp_path)).collect()] == [(DAY, "CCN", 30, 300, 20, 200, 100, 0)]
    assert micro_batches(spark, "daily-position", before) == [1]


def test_follow_up_of_many_files(spark, tmp_path):
    at = dt.datetime(2025, 11, 2)
    write(spark, tmp_path, "card_sales", [(i, "CCN", DAY, 10, f"31{i:04}", None, "PENDIENTE", at, None, "CCN_02112025_01.dat", at) for i in range(20)],
          f"{SALE}, unique_no string, auth_code string, status string, status_at timestamp, customer_name string, file_name string, loaded_at timestamp", files=5)
    write(spark, tmp_path, "coupon_attempts", [], "attempt_id long, sale_id long, coupon string, coupon_clean string, sale_date date, coupon_source string, "
          "state string, payer_id string, response string")
    write(spark, tmp_path, "erp_payments", [(Decimal(310003), "ZA", "1-9", None)], "operation_no decimal(38,0), erp_doc_type string, payer_id string, response string")
    write(spark, tmp_path, "payers", [("1-9", "ANA")], "payer_id string, name string")
    before = glob.glob(f"{checkpoint_dir(spark)}/reconcile-stream-*/stream/commits")
    got = {r.sale_id: (r.status, r.customer_name) for r in jobs.reconcile_stream(spark, str(tmp_path)).collect()}
    assert got == {i: ("ENCONTRADO", "ANA") if i == 3 else ("NO EXISTE", "No encontrado") for i in range(20)}
    assert micro_batches(spark, "reconcile-stream", before) == [1]


def test_alerts_of_many_files(spark, tmp_path):
    codes = "unique_no string, auth_code string"
    write(spark, tmp_path, "sale_history", [(i, "CCN", DAY, 10, DAY, 7, f"31{i:04}", None) for i in range(20)], f"{SALE}, pay_date date, merchant_id long, {codes}", files=5)
    write(spark, tmp_path, "payout_history", [(i, "LCN", DAY, 10, f"31{i:04}", None, dt.datetime(2025, 11, 5 + i % 2)) for i in range(10)],
          f"settlement_id long, kind string, sale_date date, amount_minor long, {codes}, loaded_at timestamp", files=5)
    before = glob.glob(f"{checkpoint_dir(spark)}/overdue-payouts-*/stream/commits")
    got = {r.sale_id: r.resolved_date for r in jobs.overdue_payout_alerts(spark, str(tmp_path)).collect()}
    assert got == {i: dt.date(2025, 11, 6) if i < 10 else None for i in range(20) if i >= 10 or i % 2}
    assert micro_batches(spark, "overdue-payouts", before) == [1]
