"""Compressing vectors to short codes: product quantisation in whole numbers, so that every run gives the same bits.

Components become integers, vectors are cut into parts, and every part is replaced by its nearest of a few codebook
entries.  Distances come from matrix products |x|^2 - 2xy + |y|^2.  Fast matrix products work on float64, which is exact
below 2^53 only; so integers are split into limbs, small enough for the products of two limbs to add up below
that, and the limb products are put together again in 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.llm.joins import join_by_hot_key
from cardrecon.session import reliable_checkpoint

_LARGEST = 1 << 62  # components count as this at most, so that they fit a long
_ROWS = 1 << 13
_LOW = (1 << 31) - 1


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Float64 arrays of ``bits``-bit digits, lowest first, whose weighted sum is x; only the last one has a sign."""
    out = []
    while x.size and np.abs(x).max() >> bits:
        out.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*out, x.astype(np.float64)]


def exact_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """x @ y.T for int64 matrices, exact modulo 2^64."""
    bits = (53 - max(x.shape[1], 1).bit_length()) // 2
    total = np.zeros((len(x), len(y)), np.int64)
    for i, a in enumerate(_limbs(x, bits)):
        for j, b in enumerate(_limbs(y, bits)):
            if (i + j) * bits < 64:
                total += (a @ b.T).astype(np.int64) << np.int64((i + j) * bits)
    return total


def nearest_entries(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's first nearest entry, and the squared Euclidean distance to it, for int64 matrices.

    Distances past a long can't win against others.  Rows with no other distance get them in Python's unbounded integers.
    """
    distances = (x * x).sum(1)[:, None] - 2 * exact_products(x, entries) + (entries * entries).sum(1)
    widest = int(np.abs(x).max(initial=0)) + int(np.abs(entries).max(initial=0))
    if not widest * widest * x.shape[1] >> 63:
        index = np.argmin(distances, 1)
        return index, distances[np.arange(len(x)), index]
    rough = np.stack([((x.astype(np.float64) - e) ** 2).sum(1) for e in entries.astype(np.float64)], 1)
    distances[rough >= 2.0 ** 62] = np.iinfo(np.int64).max
    index = np.argmin(distances, 1)
    error = distances[np.arange(len(x)), index].astype(object)
    for row in np.flatnonzero(rough.min(1) >= 2.0 ** 62):
        unbounded = ((entries.astype(object) - x[row].astype(object)) ** 2).sum(1)
        index[row], error[row] = np.argmin(unbounded), unbounded.min()
    return index, error


def _cuts(length: int, parts: int) -> list[tuple[int, int]]:
    return [(k * length // parts, (k + 1) * length // parts) for k in range(parts)]


def _whole(vectors: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, int64 matrix) for each length of vector in an Arrow list column."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for at in range(0, len(rows), _ROWS):
            some = rows[at:at + _ROWS]
            x = vectors.take(pa.array(some)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(some), length)
            with np.errstate(over="ignore"):
                yield some, np.clip(np.floor(x * scale), -_LARGEST, _LARGEST).astype(np.int64)


def _summing(books: dict[int, list[np.ndarray]], scale: int, parts: int):
    """Sums of the vectors' parts by nearest entry: one row for each component of each entry, with its task's count.

    Sums are kept in two halves, which fit a long for 2^32 rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for _, x in _whole(batch.column("embedding"), scale):
                length = x.shape[1]
                for part, (a, b) in enumerate(_cuts(length, parts)):
                    entries = books[length][part]
                    index, _ = nearest_entries(x[:, a:b], entries)
                    if (length, part) not in totals:
                        totals[length, part] = np.zeros((3, len(entries), b - a), np.int64)
                    chosen = (index == np.arange(len(entries))[:, None]).astype(np.int64)
                    sums = totals[length, part]
                    sums[0] += chosen.sum(1)[:, None]
                    sums[1] += exact_products(chosen, (x[:, a:b] >> 31).T)
                    sums[2] += exact_products(chosen, (x[:, a:b] & _LOW).T)
        for (length, part), sums in totals.items():
            entry, at = np.indices(sums.shape[1:]).reshape(2, -1)
            same = lambda v: np.full(len(entry), v, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (same(length), same(part), entry, at, *sums.reshape(3, -1))],
                                             ["length", "part", "entry", "at", "n", "high", "low"])
    return run


def _coding(books: dict[int, list[np.ndarray]], scale: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = np.zeros((batch.num_rows, parts), np.uint8), np.zeros(batch.num_rows, object)
            for rows, x in _whole(batch.column("embedding"), scale):
                for part, (a, b) in enumerate(_cuts(x.shape[1], parts)):
                    index, error = nearest_entries(x[:, a:b], books[x.shape[1]][part])
                    codes[rows, part] = index
                    errors[rows] += error
            text = codes.tobytes().hex()
            code = [text[k:k + 2 * parts] for k in range(0, len(text), 2 * parts)]
            error = np.minimum(errors, (1 << 63) - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(code, pa.string()), pa.array(error)],
                                             ["vec_id", "label", "code", "error"])
    return run


def _first_entries(vectors: DataFrame, scale: int, parts: int, entries: int) -> dict[int, list[np.ndarray]]:
    """Codebooks that hold the parts of the vectors with the smallest ids, for each length of vector."""
    books = {}
    for length in [r.length for r in vectors.select(F.size("embedding").alias("length")).distinct().collect()]:
        same = vectors.where(F.size("embedding") == length)
        ids = [r.vec_id for r in same.select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()]
        rows = same.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).orderBy("vec_id").collect()
        x = next(_whole(pa.array([r.embedding for r in rows], pa.list_(pa.float64())), scale))[1]
        books[length] = [x[:, a:b] for a, b in _cuts(length, parts)]
    return books


def _moved(books: dict[int, list[np.ndarray]], sums: list) -> dict[int, list[np.ndarray]]:
    """Codebooks with every entry in the middle of its parts, rounded down; entries without parts stay."""
    moved = {length: [b.copy() for b in parts] for length, parts in books.items()}
    for r in sums:
        if r.n:
            moved[r.length][r.part][r.entry, r.at] = ((int(r.high) << 31) + int(r.low)) // int(r.n)
    return moved


def compress_vectors(vectors: DataFrame, usable: Column, scale: int = 4096, parts: int = 8, entries: int = 16, turns: int = 6) -> tuple[DataFrame, str]:
    """Codes of all vectors, and the SHA-256 of the codebooks they refer to.

    ``vectors`` needs vec_id (long), embedding (array of numbers) and label; other columns are ignored.  Only
    ``usable`` rows are coded.  A component x counts as floor(scale * x), at most 2^62 either way.  Codebooks start
    from the ``entries`` (at most 256) smallest ids and are improved ``turns`` times on all vectors; equally near entries
    go to the lower index.

    Returns vec_id, label, code (two hex digits for each part), error (squared distance to what the code stands for, at
    most 2^63 - 1) and label_error (the errors of all vectors with that label, null being one, with the same limit).

    Vectors whose length ``parts`` doesn't divide have parts that differ by one; vectors of other lengths have codebooks
    of their own.  Repeated rows are each coded and each count, but for the start.  An empty table gives an empty result.
    Only codebooks and their sums reach the driver: entries times length numbers for each length of vector.
    """
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                          F.col("label").cast("string").alias("label"), usable.alias("usable")).where("usable").drop("usable")
    books = _first_entries(kept, scale, parts, entries)
    for _ in range(turns):
        sums = kept.select("embedding").mapInArrow(_summing(books, scale, parts), "length long, part long, entry long, at long, n long, high long, low long")
        whole = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
        books = _moved(books, sums.groupBy("length", "part", "entry", "at").agg(whole("n"), whole("high"), whole("low")).collect())
    listed = ",".join(str(v) for length in sorted(books) for book in books[length] for v in book.ravel().tolist())
    coded = reliable_checkpoint(kept.mapInArrow(_coding(books, scale, parts), "vec_id long, label string, code string, error long"))
    label_error = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit((1 << 63) - 1).cast("decimal(38,0)")).cast("long")
    out = join_by_hot_key(coded, coded.groupBy("label").agg(label_error.alias("label_error")), "label", "vec_id")
    return out, hashlib.sha256(listed.encode()).hexdigest()
