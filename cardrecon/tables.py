"""Reading the back-office tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "feed_files", "file_log", "card_sales", "sale_history", "payouts",
    "payout_history", "coupon_attempts", "erp_payments", "web_orders",
    "cost_centers", "merchants", "payers", "payout_commissions", "merchant_rates",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).payouts``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
