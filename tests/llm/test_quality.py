"""The quality classifier on invented good and bad texts that it hasn't seen."""

import random

import numpy as np
from pyspark.sql import functions as F

from cardrecon.llm import quality
from tests.llm.helpers import sentence


def test_held_out_accuracy(spark):
    rnd = random.Random(4)
    spoil = [lambda t: " ".join(w + "***" for w in t.split()), lambda t: t.upper().replace(" ", "!! "), lambda t: " ".join([t.split()[0]] * 60)]
    rows = []
    for i in range(900):
        text = sentence(rnd, rnd.randrange(20, 120)).capitalize() + "."
        rows.append((i, text if i % 3 else spoil[i // 3 % 3](text), int(i % 3 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").withColumn("turn", F.lit("x"))
    weights = quality.train(docs, docs.where("doc_id < 700").select("doc_id", "quality"))
    scores = quality.score(docs.where("doc_id >= 700"), weights).join(docs, "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in scores]) > 0.95
    kept = quality.keep_good(docs, weights, 0.5)
    assert kept.columns == docs.columns and 500 < kept.count() < 700


def test_odd_rows(spark):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "x " * 100_000), (4, "x " * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0), (9, 0)], "doc_id long, quality int")
    weights = quality.train(odd, labels)
    scores = [(r.doc_id, r.score) for r in quality.score(odd, weights).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for _, s in scores)
    assert len({s for i, s in scores if i < 4}) == 1
    assert not quality.train(odd, labels.where("false")).any()
    assert quality.score(odd.where("false"), weights).count() == 0
