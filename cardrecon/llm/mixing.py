"""Mixing sources to target weights with Pareto order sampling.

Every source gets a target size in words.  A document is taken as often as target / source size says: the
whole part of that rate in certain copies, the rest by chance.  For the rest, documents are ranked by their
random odds divided by their inclusion odds, and taken in that order until the source's words are used up,
which makes the sample's size fixed while each document keeps its own inclusion probability.

Nothing is ranked in one place: the first document that no longer fits is found by narrowing an interval of
ranks through word sums of its steps.  It is passed over, and the search goes on among the later documents that
still fit, until none does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrecon.operators.dims import bounded_broadcast
from cardrecon.operators.ranking import global_position
from cardrecon.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
_STEPS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), limit: float = 3.0) -> DataFrame:
    """Target words of each source: source, source_size, target.

    ``sizes`` holds one row per source (null is a source of its own).  Sources in code point order, null
    last, take the weights in turn and share the total size by them.  No target exceeds ``limit`` times its
    source's size; what that leaves over is shared by weight among the others until none is above.
    """
    placed = global_position(sizes, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1).cast("int"))
    placed = reliable_checkpoint(placed.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * limit).alias("most")))
    level, capped = 0.0, -1
    while True:
        full = F.col("most") <= F.col("weight") * level
        n, words, free = placed.agg(F.count_if(full), F.sum("source_size") - F.sum(F.when(full, F.col("most")).otherwise(0)),
                                    F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        if n == capped or not free:
            break
        capped, level = n, words / free
    return placed.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def _rank(preference: Column, share: Column, seed: int) -> Column:
    """Random odds over inclusion odds, folded into 0..1 so that intervals of it can be halved."""
    u = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11).cast("double") + 0.5) / float(1 << 53)
    odds = u / (1 - u) * (1 - share)
    return odds / (odds + share * preference)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), limit: float = 3.0, preference: Column | None = None,
                seed: int = 17) -> DataFrame:
    """How often the mix takes every document: all columns of ``docs``, with _size, _source_size, _target and _copies.

    ``docs`` needs doc_id, source and text.  ``preference`` (a positive column, 1 by default) multiplies a
    document's inclusion odds.  The same rows and seed always give the same copies.  A null or empty text
    has size 0; it is copied like any other but adds no words.  Rows that repeat a doc_id are taken alike.
    An empty table gives an empty result.
    """
    chosen = F.lit(1.0) if preference is None else preference.cast("double")
    sized = reliable_checkpoint(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"), chosen.alias("preference")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, limit)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.withColumn("whole", F.floor(rate)).withColumn("share", rate - F.col("whole")).withColumn("spare", F.col("share") * F.col("source_size"))
    plan = reliable_checkpoint(plan.select(
        "*", F.col("spare").alias("most"), F.lit(-1.0).alias("after"), F.lit(0.0).alias("low"), F.lit(1.0).alias("high"),
        F.expr("cast(array() as array<struct<after:double,before:double,most:double>>)").alias("runs"), (F.col("share") > 0).alias("open")))
    while not plan.where("open").isEmpty():
        plan = reliable_checkpoint(_narrow(sized, plan, seed))
    named = plan.select(F.col("source").alias("_source"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"),
                        F.col("whole").alias("_whole"), F.col("share").alias("_share"), F.col("runs").alias("_runs"))
    size = word_count(F.col("text"))
    spot = F.struct(_rank(chosen, F.col("_share"), seed).alias("rank"), size.alias("size"))
    within = lambda d: F.exists("_runs", lambda r: (d["rank"] > r["after"]) & (d["rank"] < r["before"]) & (d["size"] <= r["most"]) & ((d["size"] > 0) | (r["after"] < 0)))
    taken = F.when(F.col("_share") > 0, F.exists(F.array(spot), within)).otherwise(False)
    return (docs.join(bounded_broadcast(named), docs["source"].cast("string").eqNullSafe(F.col("_source")))
            .withColumn("_size", size)
            .withColumn("_copies", (F.col("_whole") + F.coalesce(taken, F.lit(False)).cast("int")).cast("int"))
            .drop("_source", "_whole", "_share", "_runs"))


def _narrow(sized: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Move each open source's interval of ranks to the step in which its spare words run out.

    Where that step is a single document, the run of documents taken before it ends, and the next one starts
    after it with the whole rest of the ranks.  A source closes when all that is left in its interval fits.
    """
    own = plan.where("open").select(F.col("source").alias("own"), "share", "spare", "most", "after", "low", "high")
    ranked = (sized.where("size > 0").join(bounded_broadcast(own), F.col("source").eqNullSafe(F.col("own")))
              .withColumn("rank", _rank(F.col("preference"), F.col("share"), seed))
              .where("size <= most and rank > after and rank between low and high"))
    step = F.least(F.floor((F.col("rank") - F.col("low")) / F.greatest(F.col("high") - F.col("low"), F.lit(1e-300)) * _STEPS), F.lit(_STEPS - 1))
    sums = (ranked.groupBy("source", step.cast("int").alias("step"))
            .agg(F.sum("size").alias("words"), F.first("spare").alias("room"), F.min("rank").alias("from"), F.max("rank").alias("to")))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("step"))
    full = (sums.withColumn("upto", upto).where("upto > room").groupBy(F.col("source").alias("own"))
            .agg(F.min(F.struct("step", "from", "to", (F.col("upto") - F.col("words")).alias("used"))).alias("full")))
    found, single = F.col("full").isNotNull(), F.col("full.from") == F.col("full.to")
    spare = F.col("spare") - F.coalesce("full.used", F.lit(0))
    run = F.struct("after", F.coalesce("full.from", F.lit(2.0)).alias("before"), "most")
    return (plan.join(full, F.col("source").eqNullSafe(F.col("own")), "left")
            .select("source", "source_size", "target", "whole", "share", spare.alias("spare"),
                    F.when(single, spare).otherwise(F.col("most")).alias("most"),
                    F.when(single, F.col("full.from")).otherwise(F.col("after")).alias("after"),
                    F.coalesce("full.from", "low").alias("low"),
                    F.when(single, 1.0).otherwise(F.coalesce("full.to", "high")).alias("high"),
                    F.when(F.col("open") & (single | ~found), F.array_append("runs", run)).otherwise(F.col("runs")).alias("runs"),
                    (F.col("open") & found).alias("open")))
