"""Passages that repeat a stretch of words over and over, found with suffix trees.

A run is a longest stretch of words that equal the word one period before.  By the
theory of Lyndon words, every run holds one period that is the longest Lyndon word
from its start, in one of the two orders of the alphabet.  Suffix trees of the words
and of their reversal give these candidates and how far each one extends to both
sides: the common extension of two places is the depth of their leaves' lowest common
ancestor, a range minimum over the Euler tour.

Trees are built only for stretches whose short word sequences all recur nearby, as
those of every run do.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.hashing import shingles, words

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Each sequence of so many words in a run recurs one period before or after, within the run.
_RECURRING = LEAST_WORDS // LEAST_PERIODS

Batches = Iterator[pa.RecordBatch]
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of positive numbers, with common extensions in constant time.

    ``rank`` is each suffix's place among the sorted suffixes; the empty one comes first.
    """

    def __init__(self, sequence: list[int]):
        symbols = [*sequence, 0]
        start, end, child = self._build(symbols)
        order, shared = self._tour(start, end, child, max(symbols) + 1)
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self._least = [np.array(shared, np.int32)]
        width = 1
        while 2 * width <= len(shared):
            row = self._least[-1]
            self._least.append(np.minimum(row[:-width], row[width:]))
            width *= 2

    @staticmethod
    def _build(symbols: list[int]) -> tuple[list[int], list[int], dict[int, int]]:
        """Each node's edge label, as a range of the symbols, and the children by node and first symbol."""
        n, wide = len(symbols), max(symbols) + 1
        start, end, link, child = [0], [0], [0], {}
        node = edge = length = waiting = 0
        for i, symbol in enumerate(symbols):
            waiting += 1
            fresh = 0
            while waiting:
                if not length:
                    edge = i
                key = node * wide + symbols[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    start.append(i)
                    end.append(n)
                    link.append(0)
                    parent = node
                else:
                    size = end[below] - start[below]
                    if length >= size:
                        node, edge, length = below, edge + size, length - size
                        continue
                    middle = start[below] + length
                    if symbols[middle] == symbol:
                        length += 1
                        if fresh:
                            link[fresh] = node
                        break
                    parent = child[key] = len(start)
                    start += (start[below], i)
                    end += (middle, n)
                    link += (0, 0)
                    start[below] = middle
                    child[parent * wide + symbols[middle]] = below
                    child[parent * wide + symbol] = parent + 1
                if fresh:
                    link[fresh] = parent
                fresh = parent
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        return start, end, child

    @staticmethod
    def _tour(start: list[int], end: list[int], child: dict[int, int], wide: int) -> tuple[list[int], list[int]]:
        """The suffixes in order, and for each two neighbours the depth of the highest node that the tour passes between them."""
        n, below = end[1], [[] for _ in start]
        for key in sorted(child, reverse=True):
            below[key // wide].append(child[key])
        order, shared, highest = [], [], 0
        stack = [(0, 0, 0)]
        while stack:
            node, above, between = stack.pop()
            if between >= 0:
                highest = between
            depth = above + end[node] - start[node]
            if below[node]:
                stack += [(x, depth, depth) for x in below[node]]
                stack[-1] = (below[node][-1], depth, -1)
            else:
                order.append(n - depth)
                shared.append(highest)
        return order, shared[1:]

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes from i and from j share at their start; i and j differ."""
        a, b = self.rank[i], self.rank[j]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at, row = level == k, self._least[k]
            out[at] = np.minimum(row[low[at]], row[high[at] - (1 << int(k))])
        return out


def _next_smaller(values: list[int]) -> list[int]:
    """For each place the next one with a smaller value, or the end."""
    out, stack = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            out[stack.pop()] = i
        stack.append(i)
    return out


def runs_of(sequence: list[int]) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a sequence of positive numbers, by start and period."""
    n = len(sequence)
    ahead, behind = SuffixTree(sequence), SuffixTree(sequence[::-1])
    at = np.tile(np.arange(n + 1), 2)
    period = np.array(_next_smaller(ahead.rank.tolist()) + _next_smaller((-ahead.rank).tolist())) - at
    keep = (period * LEAST_PERIODS <= n) & (at + period <= n)
    at, period = at[keep], period[keep]
    first = at - behind.common(n - at, n - at - period)
    length = at + period + ahead.common(at, at + period) - first
    keep = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    found = np.unique(np.stack((first, period, length))[:, keep], axis=1)
    return [(a, length, p) for a, p, length in found.T.tolist()]


def _stretches(values: np.ndarray) -> list[tuple[int, int]]:
    """The word ranges that can hold runs, from the hashes of each ``_RECURRING`` words."""
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    if not same.any():
        return []
    apart = np.full(len(values), len(values) * LEAST_PERIODS + LEAST_WORDS)
    left, right = order[:-1][same], order[1:][same]
    apart[left] = right - left
    apart[right] = np.minimum(apart[right], right - left)
    good = np.ones(len(values), bool)
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate(([False], good, [False]))))
        first, last = edges[::2], edges[1::2]
        size = last - first + _RECURRING - 1
        allowed = np.zeros(len(values), np.int64)
        allowed[good] = np.repeat(np.where(size >= LEAST_WORDS, size, 0), last - first)
        fewer = good & (apart * LEAST_PERIODS <= allowed)
        if (fewer == good).all():
            return [(int(a), int(b) + _RECURRING - 1) for a, b in zip(first, last)]
        good = fewer


def _collapse(text: bytes, stretches: list[tuple[int, int]]) -> tuple[list[dict], dict | None, bytes]:
    """A text's runs, the one with most periods, and the words left when each run keeps its first period."""
    found, all_words = [], text.split()
    for low, high in stretches:
        number: dict[bytes, int] = {}
        found += [(low + a, n, p) for a, n, p in runs_of([number.setdefault(w, len(number) + 1) for w in all_words[low:high]])]
    if not found:
        return [], None, b" ".join(all_words)
    keep = np.ones(len(all_words), bool)
    for start, length, period in found:
        keep[start + period:start + length] = False
    runs = [dict(zip(("start", "length", "period"), x)) for x in found]
    most = max(runs, key=lambda x: (Fraction(x["length"], x["period"]), -x["start"], -x["period"]))
    return runs, most, b" ".join([all_words[i] for i in np.flatnonzero(keep)])


def _search(batches: Batches) -> Batches:
    for batch in batches:
        column = batch.column("text")
        values, ends = shingles(*words(column), _RECURRING)
        rows = [_collapse(text or b"", _stretches(values[a:b])) for text, a, b in zip(column.cast(pa.binary()).to_pylist(), ends[:-1], ends[1:])]
        runs, most, rest = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, pa.list_(RUN)), pa.array(most, RUN), pa.array(rest, pa.binary()).cast(pa.string())], ["doc_id", "runs", "most", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find every run of repeated words in each text and reduce it to its first period.

    ``docs`` has doc_id and text; other columns are ignored.  Words are separated by
    ASCII white space and compared as they are.  A run has ``LEAST_WORDS`` words and
    ``LEAST_PERIODS`` periods or more, the last one possibly cut short; runs may
    overlap.  Returns one row per input row, repeated ones included: doc_id; runs
    (start, length and period in words, ordered by start and period); most, the run
    with most periods (ties: smallest start, then period; null without runs); and
    collapsed, the words that no run holds after its first period, joined by one
    space.  Null and blank texts have no runs and an empty collapsed text.
    """
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    run = "struct<start:long,length:long,period:long>"
    return plain.mapInArrow(_search, f"doc_id long, runs array<{run}>, most {run}, collapsed string")
