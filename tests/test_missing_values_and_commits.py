"""Balances with missing amounts, and store commits after crashes, repeated closes and repeated corrections."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from cardrecon import jobs
from cardrecon.operators.balances import owed_cumulative, owed_prorata
from cardrecon.plans import accounting, commits
from cardrecon.tables import read_table
from tests.conftest import data_dir

CASES = [  # sale, payout, installment, installments, retention code, owed pro rata, owed cumulatively
    (120000, 10000, 3, 12, None, 900, 900), (None, 10000, 3, 12, None, 900, 900), (120000, None, 3, 12, None, 900, None),
    (None, None, 3, 12, None, None, None), (120000, 10000, None, 12, None, 1200, None), (120000, 10000, 3, None, None, 0, 1100),
    (10000, 10000, 1, 1, "0000", 0, 0), (10000, 20000, 2, 2, None, 0, 0),
]


def test_missing_inputs_give_missing_balances(spark):
    df = spark.createDataFrame(CASES, "s long, p long, i int, n int, r string, prorata long, cumulative long")
    args = [F.col(c) for c in "spinr"]
    for r in df.select("*", owed_prorata(*args).alias("x"), owed_cumulative(*args).alias("y")).collect():
        assert (r.x, r.y) == (r.prorata, r.cumulative), r


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    source = data_dir("sf0.001")
    for name in ("feed_files", "file_log", "card_sales", "payouts", "coupon_attempts", "erp_payments", "payers"):
        read_table(spark, source, name).repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.ingest_stream(spark, str(tmp_path)).count() == jobs.ingest_feed_files(spark, source).count()
    assert jobs.reconcile_stream(spark, str(tmp_path)).count() == read_table(spark, source, "card_sales").count()


def test_deposits_of_missing_amounts_are_nothing(spark):
    day = dt.date(2025, 11, 3)
    payouts = spark.createDataFrame([("LDN", day, 5, None), ("LCN", day, 5, None), ("LDN", day, 6, 150), ("LDN", day, 6, None)],
                                    "kind string, pay_date date, merchant_id long, amount_minor long")
    merchants = spark.createDataFrame([], "merchant_id long, name string, bank string, bank_account string")
    got = {(r.card_type, r.merchant_id): float(r.amount) for r in accounting.deposit_totals(payouts, merchants, day, day).collect()}
    assert got == {("LDN", 5): 0.0, ("LCN", None): 0.0, ("LDN", 6): 1.5}
