"""Finding licence notices and whole licence texts by patience alignment.

A text region that holds enough of a notice's words is aligned with the notice: words that occur once on
both sides are anchors, the longest increasing run of anchors is kept, and the gaps between them are aligned
in the same way.  The share of the notice's words that find a partner is its coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.llm.license_texts import NOTICES, TEXTS
from cardrecon.llm.words import slices, text_bytes, word_hashes

#: Words that tell one licence from another: names, versions and conditions.
MARKS = ("apache mit bsd isc mozilla eclipse gnu gpl lgpl agpl general lesser library affero creative commons cc attribution by "
         "nc noncommercial sa sharealike nd noderivatives noderivs 0 1 2 3 4 5")
_BLANK_SIGNS = np.arange(256, dtype=np.uint8)
_BLANK_SIGNS[[c for c in range(128) if not chr(c).isalnum()]] = ord(" ")


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of letter and digit runs, in lower case."""
    data, offsets = text_bytes(texts)
    return word_hashes(_BLANK_SIGNS[data], offsets)


def align(text: list[int], notice: list[int]) -> list[tuple[int, int]]:
    """Index pairs of equal words, increasing on both sides, by patience alignment."""
    pairs, todo = [], [(0, len(text), 0, len(notice))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == notice[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        left, right = Counter(text[a:b]), Counter(notice[c:d])
        at = {w: i for i, w in enumerate(text[a:b], a) if left[w] == 1 and right[w] == 1}
        anchors = _longest_rise([(at[w], j) for j, w in enumerate(notice[c:d], c) if w in at])
        pairs += anchors
        if anchors:
            ends = [(a - 1, c - 1), *anchors, (b, d)]
            todo += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(ends, ends[1:]) if p + 1 < q and r + 1 < s]
    return sorted(pairs)


def _longest_rise(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of anchors whose text positions increase (they come in notice order)."""
    ends, last, before = [], [], [-1] * len(anchors)
    for k, (i, _) in enumerate(anchors):
        pile = bisect_left(ends, i)
        before[k] = last[pile - 1] if pile else -1
        ends[pile:pile + 1], last[pile:pile + 1] = [i], [k]
    run, k = [], last[-1] if last else -1
    while k >= 0:
        run.append(anchors[k])
        k = before[k]
    return run[::-1]


def _same_marks(pairs: list[tuple[int, int]], text: list[int], notice: list[int], marks: set[int]) -> bool:
    """Whether all marks of the notice are aligned, and the text has no others between them."""
    at = [i for i, j in pairs if notice[j] in marks]
    wanted = sum(w in marks for w in notice)
    return len(at) == wanted and (not at or sum(w in marks for w in text[at[0]:at[-1] + 1]) == wanted)


def _scanner(notices: list[tuple[str, list[int], set[int]]], least: float):
    """Finds notices, given as (licence, words, marks), in batches of texts."""
    vocabulary = np.unique(np.array([w for _, words, _ in notices for w in words], np.uint64))
    uses = [np.isin(vocabulary, np.array(words, np.uint64)) for _, words, _ in notices]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                words, first = _words(rows.column("text"))
                spot = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[spot] == words)
                spot, out = spot[known], []
                for (name, notice, marks), used in zip(notices, uses):
                    out += _matches(name, notice, marks, words, known[used[spot]], first, least)
                if out:
                    row, *rest, _ = zip(*_best(out))
                    yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(row)), *map(pa.array, rest)],
                                                     ["doc_id", "license", "coverage", "first_word", "last_word"])
    return run


def _matches(name: str, notice: list[int], marks: set[int], words: np.ndarray, own: np.ndarray, first: np.ndarray, least: float) -> list[tuple]:
    """Aligned regions of one notice: wherever enough of its words, which stand at ``own``, are close together in one text."""
    need, reach = max(1, int(np.ceil(least * len(notice) - 1e-9))), len(notice) + len(notice) // 3 + 2
    if len(own) < need:
        return []
    dense = np.flatnonzero(own[need - 1:] - own[:len(own) - need + 1] < reach)
    out, done = [], -1
    for at, row in zip(own[dense].tolist(), (np.searchsorted(first, own[dense], "right") - 1).tolist()):
        if at < done:
            continue
        text = words[at:min(at + reach, first[row + 1])].tolist()
        pairs = align(text, notice)
        if len(pairs) >= need and _same_marks(pairs, text, notice, marks):
            done = at + pairs[-1][0] + 1
            out.append((row, name, len(pairs) / len(notice), at + pairs[0][0] - int(first[row]), done - 1 - int(first[row]), len(pairs)))
    return out


def _best(matches: list[tuple]) -> list[tuple]:
    """Of matches that overlap in a text, the one with the most aligned words."""
    kept: list[tuple] = []
    taken: dict[int, set[int]] = defaultdict(set)
    for m in sorted(matches, key=lambda m: (m[0], -m[5], -m[2], m[3], m[1])):
        if not taken[m[0]].intersection(range(m[3], m[4] + 1)):
            taken[m[0]].update(range(m[3], m[4] + 1))
            kept.append(m)
    return sorted(kept, key=lambda m: (m[0], m[3]))


def find_licenses(docs: DataFrame, notices: Mapping[str, tuple[str, ...]] = NOTICES, texts: Mapping[str, tuple[str, ...]] = TEXTS,
                  least: float = 0.8) -> DataFrame:
    """Every licence notice and licence text in every document: doc_id, license, coverage, first_word, last_word.

    ``docs`` needs doc_id (long) and text; other columns are ignored.  Words are runs of letters and digits
    without regard to A-Z case, counted from 0.  A wording is reported where at least ``least`` of its words
    align, each time it occurs.  Of ``notices``, all ``MARKS`` must be among them, with no other mark in between; ``texts``
    are long enough to be told by their coverage.  Of overlapping wordings the one that covers most words stays, and of
    equals the one that is covered best.  Documents without a licence, null and empty ones among them, give no row.
    Repeated rows return repeated rows.
    """
    marks = set(_words(pa.array([MARKS]))[0].tolist())
    wordings = [(name, text, telling) for known, telling in ((notices, marks), (texts, set())) for name, several in known.items() for text in several]
    words, first = _words(pa.array([text for _, text, _ in wordings]))
    prepared = [(name, words[a:b].tolist(), telling) for (name, _, telling), a, b in zip(wordings, first[:-1], first[1:]) if b > a]
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_scanner(prepared, least), "doc_id long, license string, coverage double, first_word long, last_word long"))
