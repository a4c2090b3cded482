"""Groups of documents whose word shingles overlap, by a parity-sketch join.

Each document's shingle set is hashed into a bit sketch: every shingle flips one bit, so the Hamming
distance of two sketches never exceeds the number of shingles that only one of them has.  Within a band
of set sizes a link allows at most d such shingles.  The sketch is cut into more than d segments; two
linked documents therefore agree on whole segments, and documents are joined on equal segments.  Pairs
found that way are verified on their full shingle sets.

How it stays in proportion to the input:

* Documents with equal shingle sets are one node from the start; copies never multiply pairs.
* Segments travel packed, many to a row.  All nodes under a rare segment value are paired.  A value that many
  nodes share only links them to its smallest node, first in each task, then overall: n pairs, not n^2.
* Such a star can miss a link whose ends both differ too much from the star's centre.  Every miss lies
  under such a value with a refuted pair, so for exactly those values the sketches of all documents are
  compared afterwards, in tiles of a bounded size; only pairs that the sketches can't rule out go on.
* Texts are fetched only for pairs whose whole sketches are near enough for a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.llm.components import connected_components
from cardrecon.llm.words import mix, shingle_sets, slices
from cardrecon.session import reliable_checkpoint

_BAND_RATIO = 1.5
_EDGES = np.unique(np.ceil(_BAND_RATIO ** np.arange(90)).astype(np.int64))
_FLUSH = 2_000_000
_PART_KEYS = 2_000_000
_FEW = 8
_SKETCH_BITS = 1024
_TILE = 2048
_TOGETHER = 50_000
BROADCAST_KEYS = 500_000


@lru_cache(maxsize=None)
def _layout(band: int, percent: int) -> tuple[int, int, int]:
    """Segments of a size band, how many of them may be withheld, and below how many shingles one is poor.

    With d + 1 + spare segments, linked documents agree on more than ``spare`` of them.  A document with at
    most ``spare`` poor segments can withhold those (an agreeing segment is poor on both sides or on none),
    and poor segments are the ones that unrelated documents share by chance.
    """
    low, high = int(_EDGES[band]), int(_EDGES[band + 1]) - 1
    d = 2 * high * (100 - percent) // (100 + percent)
    for poor in (3, 2, 1):
        for segments in range(d + 1, 2 * d + 6):
            rate = low / segments
            mean = segments * exp(-rate) * sum((1, rate, rate * rate / 2)[:poor])
            if segments - d - 1 >= mean + 3 * sqrt(mean) and segments <= 1.4 * (d + 1) + 4:
                return segments, segments - d - 1, poor
    return d + 1, 0, 0


def _bands(size: int, percent: int) -> list[int]:
    """The size bands in which a document can be the larger or the smaller side of a link."""
    own = int(np.searchsorted(_EDGES, size, "right")) - 1
    largest = int(np.searchsorted(_EDGES, size * 100 // percent, "right")) - 1
    return [b for b in range(own, largest + 1) if 2 * (_EDGES[b + 1] - 1) * (100 - percent) // (100 + percent) > 0]


def segment_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """The sketch segments that a document is joined on, each as one 64-bit key."""
    keys = []
    for band in _bands(len(hashes), percent):
        segments, spare, poor = _layout(band, percent)
        at = ((hashes >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)  # ascends with the hashes
        cuts = np.searchsorted(at, np.arange(segments + 1, dtype=np.uint64))
        filled = np.flatnonzero(np.diff(cuts))
        bits = np.zeros(segments, np.uint64)
        prints = np.zeros(segments, np.uint64)
        bits[filled] = np.bitwise_xor.reduceat(np.uint64(1) << (hashes & np.uint64(63)), cuts[filled])
        prints[filled] = np.bitwise_xor.reduceat(mix(hashes), cuts[filled])
        key = mix(bits + np.uint64(band << 40)) ^ mix(prints + np.arange(segments, dtype=np.uint64))
        thin = np.diff(cuts) < poor
        keys.append(key[~thin] if thin.sum() <= spare else key)
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def set_node(hashes: np.ndarray) -> int:
    """One signed 64-bit number for a shingle set."""
    if not len(hashes):
        return 0
    both = mix(np.array([np.sum(mix(hashes), dtype=np.uint64) + np.uint64(len(hashes))]))
    return int(both.astype(np.int64)[0])


def parity_sketch(hashes: np.ndarray, bits: int = _SKETCH_BITS) -> np.ndarray:
    """A sketch of 2^k bits as 64-bit words: each shingle flips one bit."""
    flips = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _long_sketch(hashes: np.ndarray) -> np.ndarray:
    """For large sets, a sketch with at least a bit for each shingle; a short one would be noise."""
    return parity_sketch(hashes, 1 << (len(hashes) - 1).bit_length()) if len(hashes) > _SKETCH_BITS else np.zeros(0, np.int64)


def _sketch_distance() -> Column:
    """Hamming distance of sketches a and b; the longer of two long ones is folded to the other's length."""
    size = F.least(F.size("long_a"), F.size("long_b"))
    xor = lambda x, y: F.zip_with(x, y, lambda p, q: p.bitwiseXOR(q))
    fold = lambda c: F.when(F.size(c) > size, xor(F.slice(c, 1, size), F.slice(c, size + 1, size))).otherwise(F.col(c))
    differ = F.when(size > 0, xor(fold("long_a"), fold("long_b"))).otherwise(xor("sketch_a", "sketch_b"))
    return F.aggregate(differ, F.lit(0), lambda n, x: n + F.bit_count(x))


def _measure(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                sets = shingle_sets(rows.column("text"), width)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([set_node(s) for s in sets], pa.int64()), pa.array([parity_sketch(s) for s in sets], pa.list_(pa.int64())),
                     pa.array([_long_sketch(s) for s in sets], pa.list_(pa.int64()))], ["doc_id", "n_shingles", "node", "sketch", "long_sketch"])
    return run


def _meet(keys: np.ndarray, nodes: np.ndarray, last: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair the nodes that share a key, as rows (a, b, key); the key is 0 if all its nodes were paired with each other.

    A key's lowest bit says that it already lost nodes to a star.  Before the last meeting only keys with many
    nodes are resolved, to their smallest node; the others come back as they are.
    """
    lost = keys & np.uint64(1)
    own = keys | np.uint64(1)
    order = np.lexsort((lost ^ np.uint64(1), nodes, own))
    own, nodes, lost = own[order], nodes[order], lost[order]
    new = np.concatenate([[True], (own[1:] != own[:-1]) | (nodes[1:] != nodes[:-1])])
    own, nodes, lost = own[new], nodes[new], lost[new]
    first = np.concatenate([[True], own[1:] != own[:-1]])
    start = np.flatnonzero(first)
    run = np.cumsum(first) - 1
    many = np.diff(np.append(start, len(own))) > _FEW
    star = many | (np.bitwise_or.reduceat(lost, start) > 0)
    pairs = []
    rest = many[run] & ~first
    pairs.append(np.stack([nodes[start[run[rest]]], nodes[rest], own[rest].astype(np.int64)], 1))
    if last:
        for step in range(1, _FEW):
            at = np.flatnonzero((run[step:] == run[:-step]) & ~many[run[step:]]) if len(run) > step else start[:0]
            pairs.append(np.stack([nodes[at], nodes[at + step], np.where(star[run[at]], own[at].astype(np.int64), 0)], 1))
    lost = np.where(many[run], np.uint64(1), lost)
    return (own ^ np.uint64(1) | lost)[~rest], nodes[~rest], np.unique(np.concatenate(pairs), axis=0)


def _bucket(keys: np.ndarray, parts: int) -> np.ndarray:
    """What a key is known by once it has been packed: its part and its lower 40 bits."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    return ((part << np.uint64(40)) | (keys & np.uint64((1 << 40) - 1)) | np.uint64(1)).astype(np.int64)


def _packed(width: int, percent: int, parts: int):
    """Per task and part: 40 bits of each key, by node, with the nodes and their counts; found pairs go along."""
    fields = ["part", "keys", "nodes", "counts"]

    def flush(held: list) -> Iterator[pa.RecordBatch]:
        keys, nodes = np.concatenate([k for k, _ in held]), np.concatenate([n for _, n in held])
        held.clear()
        keys, nodes, pairs = _meet(keys & ~np.uint64(1), nodes, last=False)
        part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        order = np.lexsort((nodes, part))
        keys, nodes, part = keys[order], nodes[order], part[order]
        cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
        rows = []
        for p, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
            if b > a:
                own, counts = np.unique(nodes[a:b], return_counts=True)
                low, high = keys[a:b].astype(np.uint32), (keys[a:b] >> np.uint64(32)).astype(np.uint8)
                rows.append((p, low.tobytes() + high.tobytes(), own.tobytes(), counts.astype(np.uint32).tobytes()))
        for k in range(0, len(pairs), _FLUSH):
            some = pairs[k:k + _FLUSH]
            rows.append((-1 - (k // _FLUSH + len(keys)) % parts, some[:, 0].tobytes(), some[:, 1].tobytes(), _bucket(some[:, 2].astype(np.uint64), parts).tobytes()))
        for k in range(0, len(rows), 64):
            part_no, *packs = zip(*rows[k:k + 64])
            yield pa.RecordBatch.from_arrays([pa.array(part_no, pa.int32()), *(pa.array(x, pa.binary()) for x in packs)], fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for rows in slices(batch, "text"):
                for hashes in shingle_sets(rows.column("text"), width):
                    keys = segment_keys(hashes, percent)
                    if len(keys):
                        held.append((keys, np.full(len(keys), set_node(hashes), np.int64)))
                        n += len(keys)
                if n >= _FLUSH:
                    yield from flush(held)
                    n = 0
        if held:
            yield from flush(held)
    return run


def _pairs_of_part(table: pa.Table) -> pa.Table:
    join = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), kind) for x in table.column(name)])
    if table.column("part")[0].as_py() < 0:
        return pa.table({"a": join("keys", np.int64), "b": join("nodes", np.int64), "bucket": join("counts", np.int64)})
    keys = []
    for pack in table.column("keys"):
        data = pack.as_py()
        n = len(data) // 5
        keys.append(np.frombuffer(data, np.uint32, n).astype(np.uint64) | np.frombuffer(data, np.uint8, n, 4 * n).astype(np.uint64) << np.uint64(32))
    pairs = _meet(np.concatenate(keys), np.repeat(join("nodes", np.int64), join("counts", np.uint32)), last=True)[2]
    part = int(table.column("part")[0].as_py())
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1], "bucket": np.where(pairs[:, 2] == 0, 0, pairs[:, 2] | part << 40)})


def _members(width: int, percent: int, parts: int, wanted):
    """(key, node) of every document, with keys as they are known once packed; all of them or the wanted ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only = None if wanted is None else wanted.value
        for batch in batches:
            for rows in slices(batch, "text"):
                for hashes in shingle_sets(rows.column("text"), width):
                    keys = _bucket(segment_keys(hashes, percent), parts)
                    if only is not None and len(only):
                        keys = keys[only[np.minimum(np.searchsorted(only, keys), len(only) - 1)] == keys]
                    if len(keys):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys), pa.array(np.full(len(keys), set_node(hashes), np.int64))], ["key", "node"])
    return run


def _compare(width: int, percent: int):
    """Whether each pair of texts is linked, on the full shingle sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                for rows in slices(part, "text_b"):
                    linked = []
                    for x, y in zip(shingle_sets(rows.column("text_a"), width), shingle_sets(rows.column("text_b"), width)):
                        both = len(np.intersect1d(x, y, assume_unique=True))
                        linked.append(100 * both >= percent * (len(x) + len(y) - both))
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("a"), rows.column("b"), pa.array(linked, pa.bool_())], ["a", "b", "linked"])
    return run


def _verify(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Add ``linked`` to pairs (a, b).  Sizes and sketches decide first; texts are fetched for the pairs that remain."""
    side = lambda x: nodes.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("doc_id").alias(f"doc_{x}"), 
                                  F.col("sketch").alias(f"sketch_{x}"), F.col("long_sketch").alias(f"long_{x}"))
    possible = ((F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
                & (_sketch_distance() * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)))
    sized = reliable_checkpoint(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "doc_a", "doc_b", possible.alias("possible")))
    open_pairs = sized.where("possible")
    wanted = open_pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc_id")).distinct()
    few = texts.join(wanted, "doc_id", "left_semi").select("doc_id", "text")
    checked = (open_pairs.join(few.select(F.col("doc_id").alias("doc_a"), F.col("text").alias("text_a")), "doc_a")
               .join(few.select(F.col("doc_id").alias("doc_b"), F.col("text").alias("text_b")), "doc_b")
               .select("a", "b", "text_a", "text_b")
               .mapInArrow(_compare(width, percent), "a long, b long, linked boolean"))
    refused = sized.where("not possible").select("a", "b", F.lit(False).alias("linked"))
    return reliable_checkpoint(checked.unionByName(refused))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that every document belongs to.

    ``docs`` needs doc_id (long) and text; other columns are ignored.  Words are runs without white space,
    A-Z in lower case; a document's set holds its distinct ``width``-word shingles, or its whole word
    sequence if it is shorter.  Documents link when 100 * intersection >= percent * union; percent lies
    between 50 and 100.  Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    A text that is null, empty or blank has no shingles and links with nothing.  Repeated rows return
    repeated rows.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    measured = reliable_checkpoint(texts.mapInArrow(_measure(width), "doc_id long, n_shingles long, node long, sketch array<long>, long_sketch array<long>"))
    nodes = reliable_checkpoint(measured.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"), F.first("long_sketch").alias("long_sketch")))
    shingles = measured.agg(F.sum("n_shingles")).first()[0] or 0
    parts = 1 + max(int(shingles * (100 - percent) / 50) // _PART_KEYS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = (texts.mapInArrow(_packed(width, percent, parts), "part int, keys binary, nodes binary, counts binary")
             .groupBy("part").applyInArrow(_pairs_of_part, "a long, b long, bucket long"))
    found = reliable_checkpoint(found)
    tested = _verify(found.select("a", "b").distinct(), nodes, texts, width, percent)
    groups = connected_components(tested.where("linked"))
    links = tested.where("linked").unionByName(_missed_links(found, tested, groups, nodes, texts, width, percent, parts))
    groups = connected_components(links)
    named = (groups.join(nodes, "node").select("node", "component", "doc_id"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_node = nodes.join(named.select("node", "component"), "node", "left").join(least, "component", "left").select(
        "node", F.coalesce("component_id", "doc_id").alias("component_id"))
    return (measured.drop("sketch", "long_sketch").join(of_node, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def _component_of(df: DataFrame, groups: DataFrame, node: str, out: str) -> DataFrame:
    labels = groups.select(F.col("node").alias(node), F.col("component").alias(out))
    return df.join(labels, node, "left").withColumn(out, F.coalesce(out, node))


def _missed_links(found: DataFrame, tested: DataFrame, groups: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int, parts: int) -> DataFrame:
    """Links between components that the stars left apart, found under the keys of refuted pairs."""
    spark = tested.sparkSession
    apart = _component_of(_component_of(tested.where("not linked"), groups, "a", "group_a"), groups, "b", "group_b").where("group_a <> group_b")
    shared = reliable_checkpoint(found.where("bucket <> 0").join(apart.select("a", "b"), ["a", "b"], "left_semi").select(F.col("bucket").alias("key")).distinct())
    n = shared.limit(BROADCAST_KEYS + 1).count()
    if n == 0:
        return tested.where("false")
    wanted = spark.sparkContext.broadcast(np.sort(shared.toPandas().key.to_numpy(np.int64))) if n <= BROADCAST_KEYS else None
    members = texts.mapInArrow(_members(width, percent, parts, wanted), "key long, node long").distinct()
    if wanted is None:
        members = members.join(shared, "key", "left_semi")
    members = reliable_checkpoint(members)
    # Keys with the same first node mostly hold the same documents: kept together, their pairs come out once.
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("centre"))
    shares = sizes.groupBy("centre").agg(F.ceil(F.sum("n") / _TOGETHER).alias("shares"))
    sizes = sizes.join(shares, "centre").select("key", "centre", "shares", F.ceil(F.col("n") / _TILE).cast("int").alias("tiles"))
    members = (_component_of(members, groups, "node", "grp").join(nodes.select("node", "n_shingles", "sketch"), "node")
               .join(sizes, "key").withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")))
    cells = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda u: F.struct(
        F.least(u, F.col("tile")).alias("i"), F.greatest(u, F.col("tile")).alias("j")))
    share = F.pmod(F.xxhash64("centre", F.pmod(F.xxhash64("key"), F.col("shares"))), F.lit(4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    together = F.when(F.col("tiles") == 1, share).otherwise(F.xxhash64("key", "i", "j"))
    more = (members.withColumn("cell", F.explode(cells))
            .select("key", "node", "grp", "n_shingles", "sketch", "tile", "tiles", "centre", "shares", "cell.*")
            .withColumn("together", together).drop("tiles", "centre", "shares").groupBy("together").applyInArrow(_near_sketches(percent), "a long, b long").distinct()
            .join(tested.select("a", "b"), ["a", "b"], "left_anti"))
    return _verify(more, nodes, texts, width, percent).where("linked")


def _near_sketches(percent: int):
    """Pairs under one key, from different components, that sizes and sketches leave possible."""
    def run(table: pa.Table) -> pa.Table:
        column = lambda name: table.column(name).to_numpy()
        order = np.lexsort((column("node"), column("j"), column("i"), column("key")))
        key, i, j, tile, node, group, size = (column(c)[order] for c in ("key", "i", "j", "tile", "node", "grp", "n_shingles"))
        sketch = table.column("sketch").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(order), -1)[order]
        cuts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1]), [True]]))
        found = [np.zeros((0, 2), np.int64)]
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if (group[a:b] == group[a]).all():
                continue
            for k in range(a, b - 1):
                rest = slice(k + 1, b)
                both = size[k] + size[rest]
                fits = ((group[rest] != group[k]) & ((tile[rest] != tile[k]) | (i[k] == j[k]))
                        & (np.minimum(size[rest], size[k]) * 100 >= np.maximum(size[rest], size[k]) * percent))
                at = k + 1 + np.flatnonzero(fits)
                far = np.bitwise_count(sketch[at] ^ sketch[k]).sum(1, dtype=np.int64)
                at = at[far * (100 + percent) <= both[at - k - 1] * (100 - percent)]
                if len(at):
                    found.append(np.stack([np.full(len(at), node[k]), node[at]], 1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return run
