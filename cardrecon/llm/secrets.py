"""Finding credentials in texts: fixed patterns, and a Markov model for random strings.

Two character models, one of random strings and one of ordinary identifiers, are trained from labelled
samples.  A long unbroken string counts as a secret when the first explains its character pairs better than
the second by a margin in log-likelihood.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
STRING = r"[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"[A-Za-z][A-Za-z0-9_/-]{5,}"
KINDS = ("assign", "access", "hex", "random")
_SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_BLOCK = 64


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, x: a + x)


def _starts(gaps: Column, hits: Column) -> Column:
    """Where each hit begins, from the texts between hits and the hits; summed in blocks, so long lists stay cheap."""
    steps = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda g, h: F.length(g) + F.length(h))
    blocks = lambda s: F.transform(F.sequence(F.lit(0), F.floor((F.size(s) - 1) / _BLOCK).cast("int")), lambda b: _sum(F.slice(s, b * _BLOCK + 1, _BLOCK)))
    before = lambda b: F.transform(F.sequence(F.lit(0), F.size(b) - 1), lambda i: _sum(F.slice(b, 1, i)))
    at = lambda s, sums: F.transform(hits, lambda h, i: F.get(sums, F.floor(i / _BLOCK).cast("int"))
                                     + _sum(F.slice(s, F.floor(i / _BLOCK).cast("int") * _BLOCK + 1, i % _BLOCK)) + F.length(F.get(gaps, i)))
    return _let(steps, lambda s: _let(_let(blocks(s), before), lambda sums: at(s, sums)))


def _found(text: Column, pattern: str, kind: int, value: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end, value); those with a short value are dropped."""
    span = lambda s, h, v: F.struct(s.cast("int").alias("start"), F.lit(kind).alias("kind"), (s + F.length(h)).cast("int").alias("end"), v.alias("value"))
    hits = lambda group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    spans = lambda gaps: _let(hits(0), lambda h: _let(_starts(gaps, h), lambda s: _let(hits(value), lambda v: F.filter(
        F.transform(s, lambda x, i: span(x, F.get(h, i), F.get(v, i))), lambda x: F.length(x["value"]) >= least))))
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,value:string>>)")
    return _let(F.split(text, pattern, -1), lambda gaps: F.when(F.size(gaps) < 2, none).otherwise(spans(gaps)))


def pattern_spans(text: Column) -> Column:
    """All spans of the fixed patterns in a text, by start and kind."""
    return F.array_sort(F.concat(_found(text, ASSIGN, 0, 2, 6), _found(text, ACCESS, 1), _found(text, HEX, 2)))


def _pairs(text: Column) -> Column:
    """Each character pair of a string as one number; signs outside the models' alphabet share number 0."""
    codes = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(_SIGNS), c))
    return _let(codes, lambda own: F.zip_with(F.slice(own, 1, F.size(own) - 1), F.slice(own, 2, F.size(own)), lambda a, b: a * (len(_SIGNS) + 1) + b))


def train(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """Log-likelihood ratio of every character pair: random strings against ordinary identifiers.

    ``samples`` needs value (string) and random (boolean); rows with a null are ignored.  What comes back is
    one number per pair of the fixed alphabet, however many samples there are.
    """
    n = len(_SIGNS) + 1
    rows = (samples.where("value is not null and random is not null and length(value) > 1")
            .select("random", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("random", "pair").count().collect())
    counts = {(r["random"], r["pair"]): r["count"] for r in rows}
    total = {(k, a): sum(counts.get((k, a * n + b), 0) for b in range(n)) for k in (True, False) for a in range(n)}
    chance = lambda k, a, b: (counts.get((k, a * n + b), 0) + smoothing) / (total[k, a] + smoothing * n)
    return [log(chance(True, a, b) / chance(False, a, b)) for a in range(n) for b in range(n)]


def labelled_strings(docs: DataFrame, documents: int = 5000) -> DataFrame:
    """Samples for training: values that the fixed patterns find (random), and other identifiers of the same texts.

    At most ``documents`` texts are read, those with the smallest hashes of their ids.
    """
    some = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id", "left_semi").select(F.coalesce("text", F.lit("")).alias("text"))
    secrets = F.transform(pattern_spans(F.col("text")), lambda s: F.struct(s["value"].alias("value"), F.lit(True).alias("random")))
    bare = F.regexp_replace(F.regexp_replace("text", ASSIGN, " "), f"{ACCESS}|{HEX}", " ")
    plain = F.transform(F.regexp_extract_all(bare, F.lit(IDENTIFIER), F.lit(0)), lambda w: F.struct(w.alias("value"), F.lit(False).alias("random")))
    return texts.select(F.explode(F.concat(secrets, plain)).alias("s")).select("s.*")


def find_secrets(docs: DataFrame, model: Sequence[float], margin: float = 5.0) -> DataFrame:
    """The secrets in every text: doc_id, and spans, an array of (start, kind, end) by start and kind.

    ``docs`` needs doc_id and text; other columns are ignored.  ``kind`` is an index into KINDS.  Offsets count
    characters, the end is exclusive.  Patterns are matched left to right without overlap for each kind; a
    string that only the model finds is added where no pattern has matched.  A null or empty text has no
    spans.  Repeated rows return repeated rows.
    """
    ratios = F.lit(list(model))
    ratio = lambda value: F.aggregate(_pairs(value), F.lit(0.0), lambda a, p: a + F.get(ratios, p))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    free = lambda base: lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"])) & (ratio(s["value"]) > margin)
    spans = _let(pattern_spans(text), lambda base: F.array_sort(F.concat(base, F.filter(_found(text, STRING, 3), free(base)))))
    short = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    return docs.select("doc_id", F.transform(spans, short).alias("spans"))
