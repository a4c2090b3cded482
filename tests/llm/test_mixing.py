"""Source targets, sample sizes and inclusion rates of the mix."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardrecon.llm import mixing
from tests.llm.helpers import sentence


def wanted_targets(sizes, weights=(1, 2, 3), limit=3.0):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + ([None] if None in sizes else [])
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, left, open_ = {}, float(sum(sizes.values())), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level >= sizes[s] * limit}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        for s in full:
            target[s] = sizes[s] * limit
            left -= target[s]
        open_ -= full
    return target


def test_targets_are_met(spark):
    rnd = random.Random(8)
    rows = [(i, sentence(rnd, rnd.randrange(1, 60)), s) for i, s in enumerate(["b"] * 900 + ["a"] * 150 + ["é"] * 200 + ["z"] * 30 + [None] * 12 + ["Z"] * 100)]
    rows += [(5000, None, "a"), (5001, "", None), (5002, " \n ", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("x"))
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert r._size == len((r.text or "").split()) and 0 <= r._copies <= 3
        sizes[r.source] += r._size
        taken[r.source] += r._size * r._copies
    want = wanted_targets(dict(sizes))
    for r in got:
        assert r._source_size == sizes[r.source] and r._target == pytest.approx(want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 2 + 0.01 * want[s], s
    again = {r.doc_id: r._copies for r in mixing.mix_sources(docs.repartition(7)).collect()}
    assert again == {r.doc_id: r._copies for r in got}
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_preference_raises_inclusion(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("two words").alias("text"), (F.col("id") % 4 == 0).cast("string").alias("source"))
    mixed = mixing.mix_sources(docs, weights=(1, 1), preference=F.when(F.col("doc_id") % 2 == 1, 4.0).otherwise(1.0)).where("source = 'false'")
    share = {r["odd"]: r["share"] for r in mixed.groupBy((F.col("doc_id") % 2).alias("odd")).agg(F.avg("_copies").alias("share")).collect()}
    assert share[1] > share[0] + 0.1


def test_a_very_long_text_does_not_end_the_sample(spark):
    docs = spark.range(1501).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 0, F.repeat(F.lit("w "), 60_000)).otherwise(F.repeat(F.lit("w "), (F.col("id") % 7 + 17).cast("int"))).alias("text"),
                                    F.lit("a").alias("source"))
    docs = docs.union(docs.select(F.col("doc_id") + 5000, "text", F.lit("b")))
    for seed in range(4):
        mixed = mixing.mix_sources(docs, weights=(1, 3), seed=seed).where("source = 'a'")
        taken, target = mixed.agg(F.sum(F.col("_size") * F.col("_copies")), F.first("_target")).first()
        spare = mixed.where("_copies = 0 and _size > 0").agg(F.min("_size")).first()[0]
        assert target - spare < taken <= target
