"""Vectorised word hashing over Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return.  Hashes are 64-bit and depend on the word's bytes alone, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and each row's offset in them; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each, so that work arrays stay small."""
    _, offsets = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in reading order, and the index of each row's first word (one more at the end)."""
    row_start = np.zeros(len(data) + 1, bool)
    row_start[offsets] = True
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = _cut(data, row_start, at, at + SLICE_BYTES * 2)
        piece = data[at:end]
        solid = ~_IS_SPACE[piece]
        before = np.concatenate([[False], solid[:-1]])
        opens = np.flatnonzero(solid & (~before | row_start[at:end]))
        after = np.concatenate([solid[1:], [False]])
        closes = np.flatnonzero(solid & (~after | row_start[at + 1:end + 1])) + 1
        power, inverse = _power_tables(len(piece))
        folded = (_FOLD[piece] if fold_case else piece).astype(np.uint64) + np.uint64(1)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(folded * power[:len(piece)], dtype=np.uint64)])
        hashes.append(mix((total[closes] - total[opens]) * inverse[opens]))
        starts.append(opens + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def row_hashes(texts: pa.Array) -> np.ndarray:
    """One hash for each row's whole byte string."""
    data, offsets = text_bytes(texts)
    power, inverse = _power_tables(len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], dtype=np.uint64)])
    return mix((total[offsets[1:]] - total[offsets[:-1]]) * inverse[offsets[:-1]])


def _cut(data: np.ndarray, row_start: np.ndarray, at: int, end: int) -> int:
    """A position near ``end`` where no word is cut in two."""
    if end >= len(data):
        return len(data)
    free = np.flatnonzero(_IS_SPACE[data[at + 1:end + 1]] | row_start[at + 1:end + 1])
    if len(free):
        return at + 1 + int(free[-1])
    free = np.flatnonzero(_IS_SPACE[data[end:]] | row_start[end:-1])
    return end + int(free[0]) if len(free) else len(data)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each row's sorted distinct hashes of ``width`` consecutive words.

    A row with fewer words has one hash, of its whole word sequence; a row without words has none.
    """
    words, first = word_hashes(*text_bytes(texts))
    rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        rolled += words[k:k + len(rolled)] * np.uint64(2 * k * k + 6 * k + 3)
    rolled = mix(rolled)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            hashes = np.sort(rolled[a:b - width + 1])
            sets.append(hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])])
        elif b > a:
            factors = np.arange(1, b - a + 1, dtype=np.uint64) * np.uint64(0x5851F42D4C957F2D) + np.uint64(b - a)
            sets.append(mix(np.sum(words[a:b] * factors, dtype=np.uint64, keepdims=True)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
