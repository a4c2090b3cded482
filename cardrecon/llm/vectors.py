"""Searches and near-duplicates over a table of vectors, in tiles of a bounded size.

Vectors are dealt into tiles by a hash of their id; one task at a time holds one pair of tiles, so memory
stays the same at any table size.  The work grows with the number of tile pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrecon.llm.components import connected_components
from cardrecon.session import reliable_checkpoint

TILE = 4096
_FAR = np.iinfo(np.int64).max


def finite(vec: Column) -> Column:
    """Whether a vector has components, and all of them are finite numbers."""
    return vec.isNotNull() & (F.size(vec) > 0) & F.forall(vec, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))


def _tile(n: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-n // TILE))))


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    values = table.column(column).combine_chunks()
    flat = values.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(values), -1)


def _once(table: pa.Table) -> pa.Table:
    """One row for each vec_id."""
    _, rows = np.unique(table.column("vec_id").to_numpy(), return_index=True)
    return table.take(pa.array(rows))


# --- exact search -------------------------------------------------------------------------------------

def _search_cell(k: int, block: int):
    """Best k candidates of a tile for each query of a tile, by branch and bound over blocks of dimensions.

    Candidates lie column by column.  After each block a candidate's score can still grow by at most the
    product of what is left of both vectors' lengths; candidates that cannot reach the k-th best score
    known so far are dropped and the columns of the next blocks are read for the others only.
    """
    def run(table: pa.Table) -> pa.Table:
        is_query = table.column("is_query").to_numpy(zero_copy_only=False)
        queries, cands = _once(table.filter(pa.array(is_query))), _once(table.filter(pa.array(~is_query)))
        out = [], [], []
        if queries.num_rows and cands.num_rows:
            q_ids, c_ids = queries.column("vec_id").to_numpy(), cands.column("vec_id").to_numpy()
            q, rows = _matrix(queries, "vec"), _matrix(cands, "vec")
            columns = np.ascontiguousarray(rows.T)
            cuts = list(range(0, q.shape[1], block)) + [q.shape[1]]
            rest = lambda m: np.sqrt(np.stack([(m[:, c:].astype(np.float64) ** 2).sum(1) for c in cuts[1:]]))
            q_rest, c_rest = rest(q), rest(rows)
            for i, own in enumerate(q_ids):
                alive = np.flatnonzero(c_ids != own)
                score, floor = np.zeros(len(alive), np.int64), None
                for j, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    for d in range(a, b):
                        score += q[i, d] * (columns[d] if len(alive) == len(c_ids) else columns[d, alive])
                    if len(alive) <= k or b == q.shape[1]:
                        continue
                    if floor is None:
                        lead = alive[np.argpartition(score, -k)[-k:]]
                        floor = (rows[lead] @ q[i]).min()
                    rounding = 1 + (np.abs(score) + abs(float(floor))) * 2.0 ** -50
                    stay = score + q_rest[j, i] * c_rest[j, alive] * (1 + 1e-9) + rounding >= floor
                    alive, score = alive[stay], score[stay]
                best = np.lexsort((c_ids[alive], -score))[:k]
                out[0].append(np.full(len(best), own)), out[1].append(c_ids[alive[best]]), out[2].append(score[best])
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        return pa.table({"query_id": join(out[0]), "vec_id": join(out[1]), "score": join(out[2])})
    return run


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, block: int = 8) -> DataFrame:
    """The k highest integer inner products of every query with all other vectors, exactly.

    ``vectors`` needs vec_id (long) and embedding (array of numbers); other columns are ignored.
    ``is_query`` picks the queries by vec_id.  A component x counts as floor(scale * x).  Returns query_id,
    rank (from 1), vec_id and score; ties go to the smaller vec_id, and a query with fewer than k others
    returns all of them.

    Vectors that are null or empty or hold null or non-finite components take no part; nor do those with a scaled
    component of 2^31 / sqrt(length) or more, whose scores might not fit a long.  Vectors of different lengths aren't compared.
    Rows that repeat a vec_id count once.  An empty table gives an empty result.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    ready = (vectors.where(finite(F.col("embedding"))).withColumn("asked", F.coalesce(is_query, F.lit(False)))
             .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vec"), "asked")
             .where(F.forall("vec", lambda x: F.abs(x) < F.lit(2.0 ** 31) / F.sqrt(F.size("vec")))))
    n, n_queries = ready.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    c_tiles, q_tiles = max(1, -(-n // TILE)), max(1, -(-n_queries // TILE))
    sides = ready.select("vec_id", "vec", F.size("vec").alias("dim"), F.explode(F.concat(
        F.when(F.col("asked"), F.transform(F.sequence(F.lit(0), F.lit(c_tiles - 1)), lambda c: F.struct(
            F.lit(True).alias("is_query"), c.alias("c"), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(q_tiles)).cast("int").alias("q"))))
        .otherwise(F.array()),
        F.transform(F.sequence(F.lit(0), F.lit(q_tiles - 1)), lambda q: F.struct(
            F.lit(False).alias("is_query"), _tile(n).cast("int").alias("c"), q.alias("q"))))).alias("cell"))
    best = (sides.select("vec_id", "vec", "dim", "cell.*").groupBy("dim", "c", "q")
            .applyInArrow(_search_cell(k, block), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


# --- near-duplicates ----------------------------------------------------------------------------------

def _unit(m: np.ndarray) -> np.ndarray:
    """The rows of m at length 1, in double precision."""
    m = m.astype(np.float64)
    m /= np.abs(m).max(1)[:, None]
    m /= np.linalg.norm(m, axis=1)[:, None]
    return m


def _rounded(m: np.ndarray, left: bool, rows: int = 512) -> np.ndarray:
    """The rows of m at length 1, rounded to int8 codes times their step, with two columns that bound the error.

    A left and a right row's product misses the cosine by no more than err_left * |right| + err_right, where err is the
    length of what rounding left out.  The two columns add just that, so the whole product is the most the cosine can be.
    """
    out = np.ones((len(m), m.shape[1] + 2), np.float32)
    for a in range(0, len(m), rows):
        unit, part = _unit(m[a:a + rows]), out[a:a + rows]
        step = np.abs(unit).max(1)[:, None] / 127
        part[:, :-2] = np.rint(unit / step).astype(np.int8) * step
        err = np.linalg.norm(unit - part[:, :-2], axis=1)
        if left:
            part[:, -2] = err
        else:
            part[:, -2] = np.linalg.norm(part[:, :-2], axis=1)
            part[:, -1] = err + m.shape[1] * 2.0 ** -23 + 1e-6  # float32 sums round too
    return out


def _links(x: np.ndarray, y: np.ndarray, least: float, rows: int = 128):
    """Yields (row numbers, boolean matrix) of the pairs of x and y with cosine >= least; rows without any may be left out.

    One matrix product gives the most that each cosine can be.  The least it can be is only worked out for rows that may
    have links, and pairs that both leave open are computed in double precision.
    """
    left, right = _rounded(x, True), _rounded(y, False).T
    for a in range(0, len(x), rows):
        near = left[a:a + rows] @ right >= least
        some = np.flatnonzero(near.any(1))
        sure = left[a + some]
        sure[:, -2:] *= -1
        linked = sure @ right >= least
        some, still = a + some, near[some] & ~linked
        columns = np.flatnonzero(still.any(0))
        i, j = np.nonzero(still[:, columns])
        if len(i):
            own, other, most = _unit(x[some]), _unit(y[columns]), max(1, (1 << 21) // x.shape[1])
            for k in range(0, len(i), most):
                p, q = i[k:k + most], j[k:k + most]
                linked[p, columns[q]] = np.einsum("ij,ij->i", own[p], other[q]) >= least
        yield some, linked


def _tile_pair(least: float):
    """Link counts of one pair of tiles, and for each linked vector one link towards its group's smallest."""
    def run(table: pa.Table) -> pa.Table:
        side = table.column("side").to_numpy(zero_copy_only=False)
        parts = [_once(table.filter(pa.array(side == s))) for s in (0, 1)]
        same = not parts[1].num_rows and table.column("i")[0].as_py() == table.column("j")[0].as_py()
        if same:
            parts[1] = parts[0]
        ids = [p.column("vec_id").to_numpy() for p in parts]
        if not len(ids[0]) or not len(ids[1]):
            return pa.table({"vec_id": np.zeros(0, np.int64), "towards": np.zeros(0, np.int64), "n": np.zeros(0, np.int64)})
        n, found = [np.zeros(len(i), np.int64) for i in ids], [*_links(*[_matrix(p, "embedding") for p in parts], least)]
        for rows, linked in found:
            if same:
                linked[np.arange(len(rows)), rows] = False
            n[0][rows] = linked.sum(1)
            n[1] += linked.sum(0)
        active = [np.flatnonzero(n[0]), np.flatnonzero(n[1])]
        for k, (rows, linked) in enumerate(found):
            found[k] = linked[np.ix_(n[0][rows] > 0, active[1])]
        x, y = ids[0][active[0]], ids[1][active[1]]
        while len(x):
            x2, y2 = _lowered(x, y, found)
            if same:
                x2 = y2 = np.minimum(x2, y2)
            if (x2 == x).all() and (y2 == y).all():
                break
            x, y = x2, y2
        sides = (0,) if same else (0, 1)
        return pa.table({"vec_id": np.concatenate([ids[s][active[s]] for s in sides]),
                         "towards": np.concatenate([(x, y)[s] for s in sides]),
                         "n": np.concatenate([n[s][active[s]] for s in sides])})
    return run


def _lowered(x: np.ndarray, y: np.ndarray, blocks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers x of rows and y of columns, each lowered to the least that it is linked to; blocks hold the rows' links in order."""
    x, a = x.copy(), 0
    for linked in filter(len, blocks):
        own = x[a:a + len(linked)]
        own[:] = np.minimum(own, np.where(linked, y, _FAR).min(1))
        y = np.minimum(y, np.where(linked, own[:, None], _FAR).min(0))
        a += len(linked)
    return x, y


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Groups of vectors whose cosine reaches ``least``, compared pair by pair over the whole table.

    ``vectors`` needs vec_id (long) and embedding (array of numbers); other columns are ignored.  Returns
    one row per vector: vec_id, n_links (other vectors linked directly), component_id (the smallest
    vec_id reachable by links) and kept (vec_id = component_id).

    Vectors that are null, empty or zero or hold null or non-finite components link with nothing, nor do
    vectors of different lengths.  Rows that repeat a vec_id count as one vector and are each returned.
    An empty table gives an empty result.
    """
    ids = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    ready = ids.where(finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    n = ready.count()
    # Vectors are shuffled once per tile, so tiles are large; small tables have smaller ones, to share the work among more tasks.
    tiles = max(1, -(-n // (2 * TILE)), min(8, -(-n // TILE)))
    pairs = F.transform(F.sequence(F.lit(0), F.lit(tiles - 1)), lambda u: F.struct(
        F.least(u, F.col("tile")).alias("i"), F.greatest(u, F.col("tile")).alias("j"), (F.col("tile") > u).cast("int").alias("side")))
    cells = (ready.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int"))
             .select("vec_id", "embedding", F.size("embedding").alias("dim"), F.explode(pairs).alias("at")))
    found = reliable_checkpoint(cells.select("vec_id", "embedding", "dim", "at.*").groupBy("dim", "i", "j")
                                .applyInArrow(_tile_pair(least), "vec_id long, towards long, n long"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("towards").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    return (ids.select("vec_id").join(counts, "vec_id", "left")
            .join(groups.select(F.col("node").alias("vec_id"), "component"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
