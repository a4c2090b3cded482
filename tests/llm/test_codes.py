"""Vector codes, compared with the same steps in Python's unbounded integers."""

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from cardrecon.llm.codes import compress_vectors, exact_products
from cardrecon.llm.vectors import finite

SCHEMA = "vec_id long, embedding array<double>, label string, code string"


def coded_in_python(rows, parts, entries, turns=6, scale=4096):
    kept = sorted((i, [math.floor(scale * x) for x in v], label) for i, v, label in rows)
    width = len(kept[0][1]) // parts
    part = lambda v, p: v[p * width:(p + 1) * width]
    books = [[part(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    nearest = lambda v, book: min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book))
    for _ in range(turns):
        for p, book in enumerate(books):
            groups = {}
            for _, v, _ in kept:
                groups.setdefault(nearest(part(v, p), book)[1], []).append(part(v, p))
            for k, group in groups.items():
                book[k] = [sum(c) // len(group) for c in zip(*group)]
    out, by_label = {}, {}
    for i, v, label in kept:
        best = [nearest(part(v, p), books[p]) for p in range(parts)]
        out[i] = "".join(f"{k:02x}" for _, k in best), sum(e for e, _ in best), label
        by_label[label] = by_label.get(label, 0) + out[i][1]
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    return {i: (code, error, by_label[label]) for i, (code, error, label) in out.items()}, digest


def run(spark, rows, **options):
    coded, digest = compress_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3), finite(F.col("embedding")), **options)
    return {r.vec_id: (r.code, r.error, r.label_error) for r in coded.collect()}, digest


def test_equals_python_integers(spark):
    rnd = random.Random(2)
    rows = [(i, [rnd.gauss(0, 0.3) for _ in range(8)], rnd.choice(["a", "b", None])) for i in rnd.sample(range(1000), 300)]
    rows += [(2000 + i, rows[i][1], None) for i in range(40)]
    assert run(spark, rows, parts=4, entries=5) == coded_in_python(rows, 4, 5)


def test_large_components_stay_exact(spark):
    rows = [(i, [1e6 + i % 7, -3e8 * (i % 2), 0.001 * i, float(i)], "a") for i in range(60)]
    assert run(spark, rows, parts=2, entries=4) == coded_in_python(rows, 2, 4)
    assert len(run(spark, [*rows, (99, [1e308, -1e308, 0.0, 1.0], None)], parts=2, entries=4)[0]) == 61


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, [1.0, None], "a"), (3, [1.0, float("nan")], "a"), (4, [float("inf"), 1.0], "a"), (5, [], "a")]
    assert run(spark, rows, parts=2)[0] == {}
    rows += [(6, [1.0, 2.0], "a"), (7, [1.0, 2.0, 3.0], "b")]
    assert run(spark, rows, parts=2)[0] == {6: ("0000", 0, 0), 7: ("0000", 0, 0)}


def test_products_are_exact_beyond_float64():
    rng = np.random.default_rng(1)
    x, y = rng.integers(-(1 << 29), 1 << 29, (20, 16)), rng.integers(-(1 << 29), 1 << 29, (5, 16))
    assert (exact_products(x, y) == (x.astype(object) @ y.T.astype(object))).all()
