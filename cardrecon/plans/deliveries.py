"""Whether every feed's file came each day, came whole and was loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.config import FEED_KINDS
from cardrecon.functions.files import file_date, kind_from_name, logical_name
from cardrecon.sources.landing import framed_files


def check_feed_deliveries(files: DataFrame, file_log: DataFrame) -> DataFrame:
    """Per calendar day and feed kind: files that came or were logged, how many were loaded, and how many are incomplete.

    A file is incomplete if a copy of it is unreadable or its trailer doesn't count the lines between header and trailer.
    """
    told = F.expr("try_cast(nullif(regexp_extract(trim(element_at(lines, -1)), '([0-9]+)$', 1), '') as decimal(38,0))")
    whole = F.when(F.col("n_lines") >= 2, told == F.col("n_lines") - 2)
    came = framed_files(files).select(logical_name().alias("name"), F.lit(False).alias("loaded"), (~F.coalesce(whole, F.lit(False))).alias("incomplete"))
    logged = file_log.select(logical_name().alias("name"), (F.col("state") == "PROCESADO").alias("loaded"), F.lit(False).alias("incomplete"))
    names = (came.unionByName(logged).groupBy("name").agg(F.bool_or("loaded").alias("loaded"), F.bool_or("incomplete").alias("incomplete"))
             .withColumn("file_date", file_date("name")).withColumn("kind", kind_from_name("name"))
             .where(F.col("file_date").isNotNull() & F.col("kind").isin(*FEED_KINDS)))
    count = lambda c: F.count_if(c).alias(c)
    found = names.groupBy("file_date", "kind").agg(F.count(F.lit(1)).alias("files"), count("loaded"), count("incomplete"))
    days = (found.agg(F.min("file_date").alias("first"), F.max("file_date").alias("last")).where("first is not null")
            .select(F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias("file_date"))
            .withColumn("kind", F.explode(F.array(*map(F.lit, FEED_KINDS)))))
    return days.join(found, ["file_date", "kind"], "left").fillna(0, ["files", "loaded", "incomplete"])
