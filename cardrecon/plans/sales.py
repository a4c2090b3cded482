"""Closed-sales report and its totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.config import CREDIT_SALE, NO_DOC_TYPE_LABEL
from cardrecon.functions.codes import report_coupon, strip_zeros
from cardrecon.functions.money import exact
from cardrecon.operators.dims import left_join_skipping_nulls


def sales_report(sales: DataFrame, attempts: DataFrame, kind, start, end, dedupe: bool = False) -> DataFrame:
    """Closed sales of one kind sold in [start, end], joined to attempts on the coupon alone.

    Repeated sale rows and several attempts per coupon multiply the report's rows (and so its
    totals); ``dedupe=True`` keeps one copy of each identical sale row and one row per
    (coupon, payer) instead.
    """
    rows = (sales.filter((F.col("kind") == kind) & F.col("sale_date").between(F.lit(start), F.lit(end)))
            .withColumn("coupon", report_coupon()))
    a = attempts.select(strip_zeros("coupon").alias("_a_coupon"), F.col("payer_id").alias("_a_payer"))
    if dedupe:
        rows = rows.dropDuplicates()
        a = a.dropDuplicates()
    out = left_join_skipping_nulls(rows, a, ["coupon"], ["_a_coupon"])
    installments = F.when(F.col("kind") == CREDIT_SALE, F.coalesce(F.col("installments"), F.lit(1))) \
        .otherwise(F.col("installments"))
    return out.select("sale_id", "sale_date", exact("amount_minor", 15).alias("amount"),
                      installments.alias("installments"), "auth_code", "coupon", "doc_type",
                      F.col("_a_payer").alias("payer_id"))


def sales_totals(report: DataFrame) -> DataFrame:
    """Report total per document type (NULL shown as 'SIN TIPO') plus one TOTAL row, always present."""
    per_doc = (report.groupBy(F.coalesce(F.col("doc_type"), F.lit(NO_DOC_TYPE_LABEL)).alias("doc_type"))
               .agg(F.sum("amount").cast("decimal(30,2)").alias("amount"))
               .withColumn("is_total", F.lit(False)))
    total = (report.agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(30,2)").alias("amount"))
             .withColumn("doc_type", F.lit("TOTAL")).withColumn("is_total", F.lit(True)))
    return per_doc.unionByName(total).select("doc_type", "is_total", "amount")
