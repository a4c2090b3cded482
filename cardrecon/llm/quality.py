"""A text quality classifier: logistic regression on hashed word n-grams.

Words are hashed as written and as shapes (letters, capitals and digits as one sign for each run, other
signs once), so that what is learnt about "abc***" holds for words never seen before.  The weights are
trained with follow-the-regularised-leader updates, one labelled text after the other; a text's score is the
sparse dot product of its n-gram values and the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.llm.words import mix, slices, text_bytes, word_hashes

BITS = 18
TRAINING_ROWS = 12_000
_KIND = np.arange(256, dtype=np.uint8)
_KIND[ord("a"):ord("z") + 1] = ord("a")
_KIND[128:] = ord("a")
_KIND[ord("A"):ord("Z") + 1] = ord("A")
_KIND[ord("0"):ord("9") + 1] = ord("0")


def _shapes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same rows with every run of one kind of sign shortened to a single sign."""
    kinds = _KIND[data]
    keep = np.ones(len(kinds), bool)
    keep[1:] = kinds[1:] != kinds[:-1]
    keep[offsets[:-1][offsets[:-1] < len(kinds)]] = True
    return kinds[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def ngram_values(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For every text, the hashed n-grams that occur in it and their counts, scaled to length 1."""
    data, offsets = text_bytes(texts)
    words, first = word_hashes(data, offsets, fold_case=False)
    shapes, _ = word_hashes(*_shapes(data, offsets), fold_case=False)
    repeated = np.concatenate([[False], words[1:] == words[:-1]]) if len(words) else np.zeros(0, bool)
    shapes = np.where(repeated, np.uint64(1), shapes)
    pair = lambda h, k: mix(h[:-1] * np.uint64(3) + h[1:] + np.uint64(k)) if len(h) else h
    grams = [(mix(words), 0), (pair(words, 1), 1), (mix(shapes + np.uint64(2)), 0), (pair(shapes, 3), 1)]
    grams = [((g >> np.uint64(64 - BITS)).astype(np.int64), reach) for g, reach in grams]
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        own = np.concatenate([g[a:max(b - reach, a)] for g, reach in grams])
        at, counts = np.unique(own, return_counts=True)
        out.append((at, counts / np.sqrt(np.sum(counts * counts, dtype=np.float64)) if len(at) else counts.astype(np.float64)))
    return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            at, values = zip(*ngram_values(rows.column("text")))
            yield pa.RecordBatch.from_arrays(
                [rows.column("turn"), rows.column("good"), pa.array([x.astype(np.int32).tobytes() for x in at], pa.binary()),
                 pa.array([x.astype(np.float32).tobytes() for x in values], pa.binary())], ["turn", "good", "at", "value"])


def _learn(alpha: float, beta: float, l1: float, l2: float):
    """Follow the regularised leader: per weight, z gathers gradients and n their squares."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
        weight = lambda k: np.where(np.abs(z[k]) <= l1, 0, (np.sign(z[k]) * l1 - z[k]) / ((beta + np.sqrt(n[k])) / alpha + l2))
        for batch in batches:
            for good, at, value in zip(batch.good, batch["at"], batch.value):
                k = np.append(np.frombuffer(at, np.int32), 1 << BITS)  # the last weight is the intercept
                x = np.append(np.frombuffer(value, np.float32).astype(np.float64), 1.0)
                w = weight(k)
                g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - good) * x
                z[k] += g - (np.sqrt(n[k] + g * g) - np.sqrt(n[k])) / alpha * w
                n[k] += g * g
        k = np.flatnonzero(z)
        yield pd.DataFrame({"at": k, "weight": weight(k)})
    return run


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, alpha: float = 0.5, beta: float = 1.0,
          l1: float = 0.02, l2: float = 0.5) -> np.ndarray:
    """Weights of the classifier, learnt from at most ``rows`` labelled documents.

    ``labels`` needs doc_id and quality (1 good, 0 bad); rows with a null in either are ignored, as are all
    other columns.  The sample is the labelled rows with the smallest hashes of their ids, whatever the size
    of the table, and is read by one task as a stream.  Without labelled rows all weights are 0.
    """
    turn = F.xxhash64("doc_id")
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("good"))
              .where("doc_id is not null and good in (0, 1)").withColumn("turn", turn).orderBy("turn", "doc_id").limit(rows))
    sample = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    learnt = (sample.select("turn", "good", "text").mapInArrow(_features, "turn long, good int, at binary, value binary")
              .repartition(1).sortWithinPartitions("turn")
              .mapInPandas(_learn(alpha, beta, l1, l2), "at long, weight double").toPandas())
    weights = np.zeros((1 << BITS) + 1)
    weights[learnt["at"].to_numpy(np.int64)] = learnt.weight.to_numpy()
    return weights


def _probabilities(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    sums = np.array([weights[at] @ value for at, value in ngram_values(texts)]) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(sums, -700, 700)))


def _scorer(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(_probabilities(rows.column("text"), shared.value))], ["doc_id", "score"])
    return run


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The probability that each text is good: doc_id, score (0 to 1).

    ``docs`` needs doc_id (long) and text; other columns are ignored.  A null, empty or blank text gets the
    intercept's score.  Repeated rows return repeated rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_scorer(shared), "doc_id long, score double"))


def keep_good(docs: DataFrame, weights: np.ndarray, least: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                yield rows.filter(pa.array(_probabilities(rows.column("text"), shared.value) >= least))
    return docs.mapInArrow(run, docs.schema)
