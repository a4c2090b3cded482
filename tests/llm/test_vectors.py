"""Vector search and near-duplicate vectors against brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrecon.llm import vectors


def rows():
    rnd = random.Random(2)
    out = []
    for i in range(60):
        base = [rnd.gauss(0, 1) for _ in range(16)]
        out += [base] + [[x + rnd.gauss(0, 0.12) for x in base] for _ in range(i % 4)]
    out += [out[3], out[3], None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [0.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    return list(enumerate(out))


def usable(v):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


@pytest.mark.parametrize("tile", [4096, 9])
def test_near_duplicates(spark, monkeypatch, tile):
    monkeypatch.setattr(vectors, "TILE", tile)
    data = rows()
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in data if usable(v) and any(v)}
    links = {i: {j for j in good if i != j and len(good[i]) == len(good[j]) and good[i] @ good[j] >= 0.95} for i in good}
    group = {i: i for i, _ in data}
    for _ in data:
        for i in links:
            group[i] = min([group[i], *(group[j] for j in links[i])])
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>").withColumn("tile", F.lit(0))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicate_vectors(df).collect()}
    assert got == {i: (len(links.get(i, ())), group[i], group[i] == i) for i, _ in data}


def test_links_are_exact_and_skip_rows_without_any():
    rng = np.random.default_rng(5)
    x = rng.standard_normal((3000, 24))
    x[:400] = x[0] + rng.normal(0, 0.22, (400, 24)) * np.abs(x[0]).mean()  # around the least cosine
    x[-1] = [1000.0] + [1.0] * 23
    x /= np.linalg.norm(x, axis=1)[:, None]
    y = x[:600]
    found = list(vectors._links(x, y, 0.95))
    want = np.einsum("id,jd->ij", x, y) >= 0.95
    got = np.zeros_like(want)
    for rows, linked in found:
        got[rows] = linked
    assert (got == want).all() and 0 < want[:400, :400].mean() < 1
    assert sum(len(rows) for rows, _ in found) < 1000


def test_few_copies_of_vectors_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 9)
    seen = []
    monkeypatch.setattr(vectors, "reliable_checkpoint", lambda df: seen.append(df) or df.localCheckpoint())
    df = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(360)], "vec_id long, embedding array<double>")
    vectors.near_duplicate_vectors(df)
    plan = seen[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "pmod(xxhash64(vec_id" in plan and ", 20) as int) AS tile" in plan  # one copy per tile; not 40


@pytest.mark.parametrize("tile", [4096, 9])
def test_search(spark, monkeypatch, tile):
    monkeypatch.setattr(vectors, "TILE", tile)
    data = rows()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in data if usable(v)}
    want = set()
    for q in whole:
        if q % 5 == 0 or q >= len(data) - 2:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[c])), c) for c in whole if c != q and len(whole[c]) == len(whole[q]))
            want |= {(q, k, c, -s) for k, (s, c) in enumerate(scores[:5], 1)}
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    asked = (F.col("vec_id") % 5 == 0) | (F.col("vec_id") >= len(data) - 2)
    assert {tuple(r) for r in vectors.nearest_by_product(df.union(df), asked).collect()} == want


def test_empty_tables(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.near_duplicate_vectors(df).count() == 0
    assert vectors.nearest_by_product(df, F.lit(True)).count() == 0


def test_large_components_take_part(spark):
    rows = [(0, [1.0, 1.0]), (1, [600000.0, 1.0]), (2, [1.0, 3.0]), (3, [-4e6, 2.0]), (4, [4e6, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = [(r.query_id, r.vec_id, r.score) for r in vectors.nearest_by_product(table, F.col("vec_id").isin(0, 4)).orderBy("query_id", "rank").collect()]
    product = lambda a, b: sum(int(256 * x) * int(256 * y) for x, y in zip(a, b))
    assert found == [(q, i, product(rows[q][1], rows[i][1])) for q in (0, 4)
                     for i in sorted({0, 1, 2, 3, 4} - {q}, key=lambda i: (-product(rows[q][1], rows[i][1]), i))]
