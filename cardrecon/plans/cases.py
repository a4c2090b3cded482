"""Dispute cases: sales, payout lines and coupon attempts that are tied together by shared codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.functions.codes import is_valid_unique, strip_zeros
from cardrecon.operators.components import connected_components
from cardrecon.operators.matching import MATCH_KEYS, payout_match_keys, sale_match_keys
from cardrecon.session import reliable_checkpoint


def dispute_cases(staged: DataFrame, closed: DataFrame, payouts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Every record of the cases that hold two or more sales, with the case's lowest sale_id and its number of sales.

    Payout lines are tied to the sales they match (fallback guarded), attempts to their sale, and sales of one kind to each
    other by equal unique numbers.  Only sales can tie others together: a line has one match key and an attempt one
    sale.  So each group of sales under one key is linked to its lowest sale_id, which takes one link per sale, and lines and
    attempts are looked up afterwards.
    """
    lines = payout_match_keys(payouts, "fallback_guarded").select("settlement_id", *MATCH_KEYS).distinct()
    paid = reliable_checkpoint(sale_match_keys(closed, "fallback_guarded", ("sale_id",)).distinct()
                               .join(lines.select(*MATCH_KEYS).distinct(), MATCH_KEYS, "left_semi"))
    first_paid = paid.groupBy(*MATCH_KEYS).agg(F.min("s_sale_id").alias("first"))
    sales = staged.select("sale_id", "kind", "unique_no").unionByName(closed.select("sale_id", "kind", "unique_no"))
    numbered = sales.where(is_valid_unique("unique_no")).select("sale_id", "kind", strip_zeros("unique_no").alias("number")).distinct()
    first_numbered = numbered.groupBy("kind", "number").agg(F.min("sale_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    links = (paid.join(first_paid, MATCH_KEYS).select(F.col("s_sale_id").alias("a"), F.col("first").alias("b"))
             .unionByName(numbered.join(first_numbered, ["kind", "number"]).select(F.col("sale_id").alias("a"), F.col("first").alias("b"))))
    cases = reliable_checkpoint(connected_components(links).select(F.col("node").alias("sale_id"), F.col("component").alias("case_id")))

    records = (cases.select(F.lit("sale").alias("record_type"), F.col("sale_id").alias("record_id"), "case_id")
               .unionByName(lines.join(first_paid, MATCH_KEYS).join(cases, F.col("first") == F.col("sale_id"))
                            .select(F.lit("payout").alias("record_type"), F.col("settlement_id").alias("record_id"), "case_id"))
               .unionByName(attempts.select("attempt_id", "sale_id").join(cases, "sale_id")
                            .select(F.lit("attempt").alias("record_type"), F.col("attempt_id").alias("record_id"), "case_id")))
    return records.distinct().join(cases.groupBy("case_id").agg(F.count(F.lit(1)).alias("sales")), "case_id").select("record_type", "record_id", "case_id", "sales")
