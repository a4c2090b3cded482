"""Near-duplicate documents against a brute-force comparison of all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cardrecon.llm import jaccard
from cardrecon.llm.components import connected_components
from tests.llm.helpers import edited, sentence


def brute_force(rows, width, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in sets}
    changed = True
    links = [(i, j) for i, a in sets for j, b in sets if i < j and a and b and 100 * len(a & b) >= percent * len(a | b)]
    while changed:
        changed = False
        for i, j in links:
            low = min(group[i], group[j])
            changed |= group[i] != low or group[j] != low
            group[i] = group[j] = low
    return {i: (len(s), group[i]) for i, s in sets}


def texts():
    rnd = random.Random(5)
    out = ["", None, " \t\n", "one", "One", "two words", "two\u00a0words", "TWO words ", "é" * 5000]
    for size in (4, 9, 12, 30, 80, 200, 700):
        first = sentence(rnd, size)
        out += [first, first, first.upper(), first.replace(" ", "\n")]
        out += [edited(rnd, first, rnd.randrange(1, 1 + size // 12 + 1)) for _ in range(14)]
    return list(enumerate(out, 100))


@pytest.mark.parametrize("width,percent,tile", [(3, 90, 2048), (5, 80, 2048), (3, 90, 4), (2, 70, 3)])
def test_equals_brute_force(spark, monkeypatch, width, percent, tile):
    monkeypatch.setattr(jaccard, "_TILE", tile)
    rows = texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("x")).withColumn("component_id", F.lit(1))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs, width, percent).collect()}
    assert got == brute_force(rows, width, percent)


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in jaccard.similar_documents(docs).collect()) == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]
    assert jaccard.similar_documents(docs.where("false")).count() == 0


def test_components_of_chains_stars_and_pairs(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (900, 800), (800, 900)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)} | {800: 800, 900: 800}
