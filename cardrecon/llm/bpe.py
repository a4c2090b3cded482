"""Byte-level BPE encoding and decoding of whole texts with a published vocabulary.

A text is cut into pre-tokens by the vocabulary's split pattern.  A pre-token that is itself in the
vocabulary is found through a minimal perfect hash: one displacement and one slot per entry, looked up for
all distinct pre-tokens of a block at once.  The others are merged pair by pair, lowest rank first, with a
heap over the word's linked bytes, and remembered for the following texts.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.llm.words import mix, row_hashes, slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_REMEMBERED = 300_000


class PerfectHash:
    """A minimal perfect hash over distinct 64-bit keys: n keys fill n slots, found by hash and displace.

    Keys are grouped into buckets.  The fullest buckets choose first: each takes the first seed that sends all
    its keys to free slots.  A bucket of one key stores its slot itself, as a negative number.
    """

    def __init__(self, keys: np.ndarray):
        self.n = len(keys)
        self.shift = np.zeros(self.n // 4 + 1, np.int64)
        self.keys = np.zeros(self.n, np.uint64)
        self.position = np.zeros(self.n, np.int64)
        bucket = self._bucket(keys)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(len(self.shift) + 1))
        sizes = np.diff(cuts)
        taken = np.zeros(self.n, bool)
        for b in np.argsort(-sizes, kind="stable"):
            own = order[cuts[b]:cuts[b + 1]]
            if len(own) < 2:
                break
            seed = 0
            while True:
                tries = np.arange(seed, seed + 32)
                slots = np.sort(self._slot(keys[own], tries[:, None]), 1)
                fits = ~taken[slots].any(1) & (slots[:, 1:] != slots[:, :-1]).all(1)
                if fits.any():
                    seed = int(tries[np.argmax(fits)])
                    break
                seed += 32
            self._put(b, seed, own, keys, self._slot(keys[own], seed), taken)
        free = np.flatnonzero(~taken)
        for b, slot in zip(np.flatnonzero(sizes == 1), free):
            self._put(b, -1 - int(slot), order[cuts[b]], keys, slot, taken)

    def _put(self, bucket, shift, own, keys, slots, taken) -> None:
        self.shift[bucket] = shift
        self.keys[slots], self.position[slots], taken[slots] = keys[own], own, True

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return (keys % np.uint64(len(self.shift))).astype(np.int64)

    def _slot(self, keys: np.ndarray, seed) -> np.ndarray:
        return (mix(keys + np.asarray(seed).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.n)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key among those given at the start, or -1."""
        shift = self.shift[self._bucket(keys)]
        slots = np.where(shift < 0, -1 - shift, self._slot(keys, np.maximum(shift, 0)))
        return np.where(self.keys[slots] == keys, self.position[slots], -1)


class Vocabulary:
    """Token bytes by rank, the hash over them, and the merge rule."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = list(ranks)
        self.ids = np.fromiter(ranks.values(), np.int64, len(ranks))
        self.whole = PerfectHash(row_hashes(pa.array(self.tokens, pa.large_binary())))
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.length = np.zeros(int(self.ids.max()) + 1, np.int64)
        self.start = np.zeros(len(self.length), np.int64)
        sizes = np.array([len(t) for t in self.tokens])
        self.length[self.ids], self.start[self.ids] = sizes, np.cumsum(sizes) - sizes

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Ids of a word that is no token itself: always join the neighbours whose union ranks lowest, leftmost first."""
        rank, n = self.ranks.get, len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(word[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            middle = after[i]
            if not middle or middle == n or after[middle] != end:
                continue  # one of the two has been joined to another neighbour since
            after[i], after[middle], before[end] = end, 0, i
            if end < n and (r := rank(word[i:after[end]])) is not None:
                heappush(heap, (r, i, after[end]))
            if i and (r := rank(word[before[i]:end])) is not None:
                heappush(heap, (r, before[i], end))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[word[i:after[i]]])
            i = after[i]
        return tuple(ids)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class _Remembered:
    """Ids of the words seen so far, one after another in one array: word k has ids ``start[k]`` to ``start[k + 1]``."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.number: dict[str, int] = {}
        self.ids, self.start = array("i"), array("q", [0])

    def add(self, words: list[str]) -> None:
        found = self.vocabulary.whole.find(row_hashes(pa.array(words, pa.large_string())))
        for word, at, token in zip(words, found.tolist(), self.vocabulary.ids[found].tolist()):
            self.ids.append(token) if at >= 0 else self.ids.extend(self.vocabulary.merge(word.encode()))
            self.start.append(len(self.ids))
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))

    def encode(self, texts: list[list[str]]) -> pa.ListArray:
        """The ids of each text's words, gathered at once."""
        sizes = np.cumsum([0, *map(len, texts)])
        words = np.fromiter(map(self.number.__getitem__, chain.from_iterable(texts)), np.int64, sizes[-1])
        start = np.frombuffer(self.start, np.int64)
        first, count = start[words], start[words + 1] - start[words]
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = np.frombuffer(self.ids, np.int32)[np.repeat(first - ends[:-1], count) + np.arange(ends[-1])] if len(words) else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(ends[sizes].astype(np.int32)), pa.array(ids))


def _encoder(shared, pattern: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, known = regex.compile(pattern).findall, _Remembered(shared.value)
        for batch in batches:
            for rows in slices(batch, "text"):
                words = [split(text or "") for text in rows.column("text").to_pylist()]
                new = list(set(chain.from_iterable(words)).difference(known.number))
                if new:
                    known.add(new)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), known.encode(words)], ["doc_id", "ids"])
                if len(known.number) > _REMEMBERED:
                    known = _Remembered(shared.value)
    return run


def _decoder(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                rows = batch.slice(k, 500)
                lists = rows.column("ids")
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                ends = np.concatenate([[0], np.cumsum(vocabulary.length[ids])])
                source = np.repeat(vocabulary.start[ids] - ends[:-1], vocabulary.length[ids])
                data = vocabulary.bytes[source + np.arange(len(source))]
                cuts = ends[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])]
                texts = [data[a:b].tobytes() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], [*rows.schema.names, "decoded"])
    return run


def encode(docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every text: doc_id, ids (array of int).

    ``docs`` needs doc_id (long) and text; other columns are ignored.  A null or empty text has no ids.
    Special tokens' strings are ordinary text.  Repeated rows return repeated rows.  The vocabulary must hold
    all 256 single bytes; it is sent to every executor, and is as small as its file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_encoder(shared, pattern), "doc_id long, ids array<int>"))


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The bytes that each list of ids stands for: doc_id, ids, decoded (binary).

    ``tokens`` needs doc_id (long) and ids (array of int without nulls); other columns are ignored.  A null
    list counts as an empty one.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)
    ready = tokens.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return ready.mapInArrow(_decoder(shared), "doc_id long, ids array<int>, decoded binary")


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``decode(encode(docs))`` in one pass of each task, so that ids don't leave it in between."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    encoder, decoder = _encoder(shared, pattern), _decoder(shared)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(lambda batches: decoder(encoder(batches)), "doc_id long, ids array<int>, decoded binary"))
