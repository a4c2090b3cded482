"""Periodic runs, compared with a search of every period at every place."""

import random
import re

import pytest

from cardrecon.llm.repetitions import find_repetitions


def runs_by_search(text, least=6, repeats=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    periods = {}
    for p in range(1, len(words) // repeats + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end > start and end - start + p >= max(least, repeats * p):
                periods.setdefault((start, end - start + p), p)
            start = max(end, start + 1)
    runs = sorted((start, p, length) for (start, length), p in periods.items())
    repeated = {i for start, p, length in runs for i in range(start + p, start + length)}
    return [(start, length, p) for start, p, length in runs], " ".join(w for i, w in enumerate(words) if i not in repeated)


def repetitive_texts():
    rnd = random.Random(4)
    for _ in range(600):
        words = [rnd.choice(["a", "bé", "ccc", "d"][:rnd.randrange(1, 5)]) for _ in range(rnd.randrange(1, 120))]
        if rnd.random() < 0.7:
            start, period = rnd.randrange(len(words)), rnd.randrange(1, 15)
            words[start:] = [words[start + i % min(period, len(words) - start)] for i in range(len(words) - start)]
        yield rnd.choice(["", " ", "\n"]) + rnd.choice([" ", "  ", "\t\n"]).join(words) + rnd.choice(["", " "])


@pytest.mark.parametrize("repeats", [3, 4])
def test_equals_search_of_all_periods(spark, repeats):
    texts = [None, "", " \n", "one", "x " * 5, "x " * 6, "again " * 30_000, "long" * 50_000 + " end", *repetitive_texts()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in find_repetitions(docs.repartition(3), repeats=repeats).collect()}
    small = {i: t for i, t in enumerate(texts) if i != 6}
    assert {i: found[i] for i in small} == {i: runs_by_search(t, repeats=repeats) for i, t in small.items()}
    assert found[6] == ([(0, 30_000, 1)], "again")


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b " * 9)] * 3, "doc_id long, text string")
    assert [(r.doc_id, r.collapsed) for r in find_repetitions(docs).collect()] == [(1, "a b")] * 3
    assert find_repetitions(docs.limit(0)).collect() == []
