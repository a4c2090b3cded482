"""BPE encoding against the reference library, and the round trip back to bytes."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cardrecon.llm import bpe
from cardrecon.llm.queries import vocabulary


@pytest.fixture(scope="module")
def words():
    return vocabulary(os.environ["TOKENIZER_DIR"])


def test_perfect_hash_fills_every_slot():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64))
    table = bpe.PerfectHash(keys)
    assert (table.find(keys) == np.arange(len(keys))).all()
    assert (table.find(keys + np.uint64(1)) == -1).sum() >= len(keys) - 1
    assert sorted(table.position) == list(range(len(keys)))


def test_equals_reference_library_and_round_trips(spark, words):
    rnd = random.Random(1)
    signs = list("aàé ß\t\n\r\x0b\x0c\x1c\x1f\x85\u2003\u200b\u3000\ufeff0١²'stmrevld!?漢字🙂<|endoftext|>_-") + ["the ", " Token", "'ll"]
    texts = ["", None, " ", "a" * 50_000, " \n" * 3000] + ["".join(rnd.choice(signs) for _ in range(rnd.randrange(80))) for _ in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("other"))
    reference = tiktoken.Encoding("reference", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=words.ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(docs, words), words).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == reference.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
    at_once = {(r.doc_id, *r.ids) for r in bpe.encode_and_decode(docs, words).collect()}
    assert at_once == {(r.doc_id, *r.ids) for r in rows}
    assert bpe.decode(bpe.encode(docs.where("false"), words), words).count() == 0
