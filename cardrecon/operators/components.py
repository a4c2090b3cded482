"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (long columns a, b) with the smallest node that it reaches.

    Returns node, component.  Each turn points all larger neighbours of a node at its smallest
    neighbour, then all smaller ones, so that every component shrinks to a star around its
    smallest node in a few turns.  Minima are pre-aggregated per task, so a node with very many
    links is no single task's work.  Nulls and links of a node to itself are ignored; repeated
    links count once; an empty table gives an empty result.
    """
    edges = (links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
             .where("a is not null and b is not null and hi <> lo").distinct())
    edges = reliable_checkpoint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("least"))
        large = (both.where("lo > hi").join(least, "hi")
                 .select(F.col("lo").alias("hi"), F.col("least").alias("lo")).where("hi <> lo").distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        joined = large.join(least, "hi")
        small = joined.select("hi", F.col("least").alias("lo")).unionByName(
            joined.select(F.col("lo").alias("hi"), F.col("least").alias("lo"))).where("hi <> lo").distinct()
        small = reliable_checkpoint(small)
        if _is_stars(small):
            return small.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                small.select(F.col("lo").alias("node"), F.col("lo").alias("component"))).distinct()
        edges = small


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node has one link down, to a node that has none."""
    twice = edges.groupBy("hi").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hi")
    chained = edges.join(edges.select(F.col("hi").alias("lo")).distinct(), "lo", "left_semi").select("hi")
    return twice.unionByName(chained).isEmpty()
