"""Finding passages that repeat themselves in a row, and collapsing them to one copy.

A run is a longest stretch of words in which every word equals the one a fixed period before it.  Runs are found
by asking how far the words from two places agree.  The questions come from a harmonic grid: for period p, the
places 0, 2p, 4p ... and their neighbours p words on, since a run of four periods or more holds such a place with over
p equal words after it.  Nearly all questions end at the first words.

The others are answered through a difference cover: of every 13 places four are sampled, such that any two places
reach samples after the same few words.  Only the sampled suffixes are sorted.  How far two of them agree is the
least agreement of neighbours between them in that order, read from a sparse table of minima.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.llm.words import slices, text_bytes

CYCLE, COVER = 13, (0, 1, 3, 9)  # every difference modulo 13 lies between two numbers of the cover
_SAMPLED = np.isin(np.arange(CYCLE), COVER)
_STEPS = np.array([[next(t for t in range(CYCLE) if _SAMPLED[(a + t) % CYCLE] and _SAMPLED[(b + t) % CYCLE])
                    for b in range(CYCLE)] for a in range(CYCLE)])
_GRID_POINTS = 1 << 21
_SPACES = (9, 10, 11, 12, 13, 32)


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts 2, 3: the owners 0, 0, 1, 1, 1 and their numbers 0, 1, 0, 1, 2."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


class Agreement:
    """How many words from two places on are equal.

    ``words`` holds word numbers; the last one occurs nowhere else, so any two suffixes differ.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        self.places = np.flatnonzero(np.resize(_SAMPLED, len(words)))
        self.slot = np.zeros(len(words), np.int32)
        self.slot[self.places] = np.arange(len(self.places))
        levels = self._ranks()
        self.rank = levels[-1]
        self.least = self._sparse_table(self._neighbours(levels))

    def _ranks(self) -> list[np.ndarray]:
        """Order of the sampled suffixes by their first 13 words, then 26, 52 and so on until all differ."""
        padded = np.concatenate([self.words, np.zeros(CYCLE, np.int64)])
        bits = int(padded.max()).bit_length() or 1
        keys = []
        for first in range(0, CYCLE, 63 // bits):
            key = np.zeros(len(self.places), np.int64)
            for t in range(first, min(first + 63 // bits, CYCLE)):
                key = key << bits | padded[self.places + t]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        differs = np.zeros(len(order), bool)
        for key in keys:
            differs[1:] |= key[order[1:]] != key[order[:-1]]
        rank = np.zeros(len(order), np.int32)
        rank[order] = np.cumsum(differs)
        levels, span = [rank], CYCLE
        while rank.max() + 1 < len(rank):
            later = self.places + span
            inside = later < len(self.words)
            after = np.zeros(len(rank), np.int64)
            after[inside] = rank[self.slot[later[inside]]] + 1
            rank = np.unique(rank * np.int64(len(rank) + 1) + after, return_inverse=True)[1].astype(np.int32)
            levels.append(rank)
            span *= 2
        return levels

    def _neighbours(self, levels: list[np.ndarray]) -> np.ndarray:
        """Agreement of each sampled suffix with the next one in order."""
        order = np.argsort(self.rank)
        a, b = self.places[order[:-1]], self.places[order[1:]]
        same = np.zeros(len(a), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            equal = levels[k][self.slot[a + same]] == levels[k][self.slot[b + same]]
            same += equal * (CYCLE << k)
        live = np.arange(len(a))
        while len(live):
            live = live[self.words[a[live] + same[live]] == self.words[b[live] + same[live]]]
            same[live] += 1
        return same

    @staticmethod
    def _sparse_table(values: np.ndarray) -> list[np.ndarray]:
        table = [values]
        while len(table[-1]) > 1 << (len(table) - 1):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def reach(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from the different places a and b on, pair by pair."""
        steps = _STEPS[a % CYCLE, b % CYCLE]
        out, differs, live = steps.copy(), np.zeros(len(a), bool), np.arange(len(a))
        for t in range(CYCLE):
            live = live[steps[live] > t]
            unequal = self.words[a[live] + t] != self.words[b[live] + t]
            out[live[unequal]], differs[live[unequal]] = t, True
            live = live[~unequal]
        rest = np.flatnonzero(~differs)
        ranks = [self.rank[self.slot[x[rest] + steps[rest]]] for x in (a, b)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            of = level == k
            out[rest[of]] += np.minimum(self.least[k][low[of]], self.least[k][high[of] - (1 << k)])
        return out


def _grid_pairs(words: np.ndarray, first: np.ndarray, counts: np.ndarray, least: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid places and periods whose next words, 13 at most, don't rule out a run."""
    text, period = _spread(np.where(counts >= least, counts // repeats, 0))
    period += 1
    points = -(-(counts[text] - period) // (2 * period))
    ends = np.cumsum(points)
    found = [], []
    at = 0
    while at < len(points):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] - points[at] + _GRID_POINTS)))
        owner, k = _spread(points[at:to])
        p = period[at:to][owner]
        place = first[text[at:to]][owner] + 2 * p * k
        for t in range(CYCLE):
            step = np.minimum(t, _wanted(p, least, repeats) - 1)
            equal = words[place + step] == words[place + p + step]
            place, p = place[equal], p[equal]
        found[0].append(place), found[1].append(p)
        at = to
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *found[0]]), np.concatenate([empty, *found[1]])


def _wanted(period: np.ndarray, least: int, repeats: int) -> np.ndarray:
    """Equal words that the first grid place in any run has after it: at most 2 * period - 1 come before it."""
    return np.maximum(least, repeats * period) - 3 * period + 1


def find_periods(words: np.ndarray, first: np.ndarray, counts: np.ndarray, least: int, repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, by start and period.

    Text t has ``counts[t]`` words from ``first[t]`` on in ``words``, and after them a word that occurs nowhere else.
    """
    place, period = _grid_pairs(words, first, counts, least, repeats)
    if not len(place):
        return place, place, period
    wanted = np.zeros(len(first), bool)
    wanted[np.searchsorted(first, place, "right") - 1] = True
    member = np.repeat(wanted, counts + 1)
    kept = np.flatnonzero(member)
    agreement = Agreement(words[kept])
    place = np.cumsum(member)[place] - 1
    after = agreement.reach(place, place + period)
    long_enough = after >= _wanted(period, least, repeats)
    place, period, after = place[long_enough], period[long_enough], after[long_enough]
    before, most = np.zeros(len(place), np.int64), np.minimum(2 * period, place)
    while (before < most).any():
        middle = (before + most + 1) // 2
        live = np.flatnonzero(before < most)
        whole = agreement.reach((place - middle)[live], (place - middle + period)[live]) >= middle[live]
        before[live[whole]] = middle[live[whole]]
        most[live[~whole]] = middle[live[~whole]] - 1
    length = after + before + period
    # A run that reaches back to the grid place before has been found there.
    own = (before < 2 * period) & (length >= np.maximum(least, repeats * period))
    start, length, period = kept[(place - before)[own]], length[own], period[own]
    # The same stretch also has the multiples of its period.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A number for each different word, where words start and end, and how many each text has."""
    solid = ~np.isin(data, _SPACES)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid & (edge[:-1] | ~np.concatenate([[False], solid[:-1]])))
    ends = np.flatnonzero(solid & (edge[1:] | ~np.concatenate([solid[1:], [False]]))) + 1
    cuts = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(data[solid])])
    numbers = packed.dictionary_encode().indices.to_numpy().astype(np.int64)
    return numbers, starts, ends, np.diff(np.searchsorted(starts, offsets))


def _collapsed(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> pa.Array:
    """Each text's given words, with one blank between them."""
    data, more = data.copy(), np.zeros(len(starts), bool)
    more[:-1] = text[1:] == text[:-1]
    data[ends[more]] = 32
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends + more] -= 1
    kept = np.cumsum(edges[:-1], dtype=np.int8) > 0
    cuts = np.concatenate([[0], np.cumsum(kept)]).astype(np.int64)[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(cuts), pa.py_buffer(data[kept])).cast(pa.string())


def _finder(least: int, repeats: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                data, offsets = text_bytes(rows.column("text"))
                numbers, starts, ends, counts = _words(data, offsets)
                text = np.repeat(np.arange(len(counts)), counts)
                marked = np.empty(len(numbers) + len(counts), np.int64)  # every text ends with a word of its own
                marked[np.arange(len(numbers)) + text] = numbers
                first = np.cumsum(counts + 1) - counts - 1
                marked[first + counts] = len(numbers) + np.arange(len(counts))
                start, length, period = find_periods(marked, first, counts, least, repeats)
                owner = np.searchsorted(first, start, "right") - 1
                edges = np.zeros(len(marked) + 1, np.int64)
                np.add.at(edges, start + period, 1)
                np.add.at(edges, start + length, -1)
                kept = np.cumsum(edges)[np.arange(len(numbers)) + text] == 0
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - first[owner], length, period)], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(counts) + 1)), pa.int32()), runs)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), lists, _collapsed(data, offsets, starts[kept], ends[kept], text[kept])], ["doc_id", "runs", "collapsed"])
    return run


def find_repetitions(docs: DataFrame, least: int = 6, repeats: int = 4) -> DataFrame:
    """Every text's periodic runs, and the text with each run cut to its first period.

    ``docs`` needs doc_id (long) and text; other columns are ignored.  Words are what blanks, tabs and line ends
    separate, numbered from 0.  A run has at least ``least`` words and ``repeats`` of its smallest period (three or
    more), and can't be extended.  Returns doc_id, runs (array of start, length, period; by start, then period) and
    collapsed (the words left, joined by single blanks).

    A null text counts as empty: no runs, and an empty text.  Repeated rows return repeated rows.  Texts are worked on
    whole, about a megabyte of them at a time; a longer text is worked on alone.  An empty table gives an empty result.
    """
    if repeats < 3:
        raise ValueError("runs need at least three repeats")
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_finder(least, repeats), "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"))
