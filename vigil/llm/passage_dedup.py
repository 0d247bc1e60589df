"""Removal of passages that an earlier document already has, with FM-indexes.

A window is a fixed number of consecutive words.  Its anchor, the least hash among its
short word sequences, depends on the window alone, so equal windows meet in the same
shard, and neighbouring windows mostly share their anchor and travel together.  Only
windows whose anchor occurs in several rows are sent to shards.

Each shard builds a compressed FM-index (the Burrows-Wheeler transform in a wavelet
matrix of packed bits) of its distinct passages and streams them through a backward
search, which gives for every position the range of all passages that go on with the
same window.  The smallest document of that range decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.hashing import as_long, mix, words
from vigil.llm.tables import Workspace, in_parts

#: Words of the sequences from which anchors are chosen.
ANCHOR_WORDS = 4
#: Windows of one passage, at most; longer ones with one anchor are cut.
LONGEST = 64
#: Bytes of text that a task handles at a time.
TEXT_BYTES = 1 << 23
#: Anchors of a shard, on average: about two million words to index.
SHARD_ANCHORS = 100_000
_PLACE = np.random.Generator(np.random.PCG64(13)).integers(0, 2**64, LONGEST * 2 + 64, dtype=np.uint64) | np.uint64(1)

Batches = Iterator[pa.RecordBatch]
ANCHORS = "anchor long, row long, known boolean"
PASSAGES = "shard long, doc long, row long, first long, last long, words binary"
RANGES = "row long, first long, last long"


class PassageIndex:
    """FM-index of word sequences for windows of a fixed length.

    ``ids`` holds the sequences' words as numbers from 1 on, with a 0 after each
    sequence; ``owner`` is the document of each place.  Sequences are sorted by
    their first ``window`` words, which is all that the search tells apart.
    """

    def __init__(self, ids: np.ndarray, owner: np.ndarray, window: int):
        self.window, n, width, rank = window, len(ids), 1, ids
        while 2 * width <= window:
            rank = np.unique(self._pairs(rank, width), return_inverse=True)[1]
            width *= 2
        order = np.argsort(self._pairs(rank, window - width), kind="stable")
        ahead = np.roll(rank, width - window)[order]
        shorter = np.roll(rank, width - window + 1)[order]
        rank = rank[order]
        new = np.ones(n, bool)
        new[1:] = (rank[1:] != rank[:-1]) | (shorter[1:] != shorter[:-1])
        #: Where the places that share all but the last word of a window begin.
        self.shorter = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        new[1:] = (rank[1:] != rank[:-1]) | (ahead[1:] != ahead[:-1])
        begins = np.flatnonzero(new)
        #: The smallest document among the places that share the window.
        self.smallest = np.repeat(np.minimum.reduceat(owner[order], begins), np.diff(np.append(begins, n)))
        before = ids[order - 1]
        self.levels = []
        values = before
        for bit in range(int(ids.max()).bit_length() - 1, -1, -1):
            ones = (values >> bit) & 1 == 1
            packed = np.zeros(n // 64 + 1, np.uint64)
            packed.view(np.uint8)[:(n + 7) // 8] = np.packbits(ones, bitorder="little")
            count = np.concatenate((np.zeros(1, np.int64), np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.levels.append((bit, packed, count, n - int(count[-1])))
            values = np.concatenate((values[~ones], values[ones]))
        every = np.arange(int(ids.max()) + 1)
        sizes = np.bincount(before, minlength=len(every))
        self.start = np.zeros(len(every), np.int64)
        self.start = np.cumsum(sizes) - sizes - self.extend(every, self.start)

    @staticmethod
    def _pairs(rank: np.ndarray, width: int) -> np.ndarray:
        return rank * (int(rank.max()) + 1) + np.roll(rank, -width)

    def extend(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """One step of the backward search: where the places begin that have ``word`` before what is shared from ``at`` on."""
        first = self.start[word]
        for bit, packed, count, zeros in self.levels:
            block = at >> 6
            ones = count[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where((word >> bit) & 1 == 1, zeros + ones, at - ones)
        return at + first

    def earliest(self, ids: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each window of indexed sequences, given by their ends: sequence, place in it, and the smallest document with that window."""
        order = np.argsort(-sizes, kind="stable")
        ends, sizes = ends[order], sizes[order]
        at, found = np.zeros(len(ends), np.int64), []
        for step in range(int(sizes.max(initial=0))):
            active = int(np.searchsorted(-sizes, -step))
            at = at[:active]
            if step >= self.window:
                at = self.shorter[at]
            at = self.extend(ids[ends[:active] - 1 - step], at)
            if step >= self.window - 1:
                found.append((order[:active], sizes[:active] - 1 - step, self.smallest[at]))
        return tuple(np.concatenate(x) for x in zip(*found))


def _passages(column: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """The words' hashes and each text's start in them, then per passage its text, its first word, its number of windows and its anchor."""
    hashes, starts = words(column, folded=False)
    n = len(hashes)
    grams = np.zeros(n, np.uint64)
    for i in range(min(ANCHOR_WORDS, n)):
        grams[:n - i] += hashes[i:] * _PLACE[i]
    least, width, span = mix(grams), 1, window - ANCHOR_WORDS + 1
    while width < span:
        step = min(width, span - width)
        least[:n - step] = np.minimum(least[:n - step], least[step:])
        width += step
    count = np.maximum(np.diff(starts) - window + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(text)) + np.repeat(starts[:-1] - np.cumsum(count) + count, count)
    anchor = least[at]
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    run = np.arange(len(at)) - np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    begins = np.flatnonzero(run % LONGEST == 0)
    return hashes, starts, text[begins], at[begins], np.diff(np.append(begins, len(at))), anchor[begins]


def _anchors(window: int) -> Callable[[Batches], Batches]:
    """Each row's anchors. Those that several rows of the batch have are known to be shared, and go on to other batches only once."""
    def run(batches: Batches) -> Batches:
        for batch in in_parts(batches, TEXT_BYTES):
            _, _, text, _, _, anchor = _passages(batch.column("text"), window)
            row = batch.column("row").to_numpy()[text]
            order = np.lexsort((row, anchor))
            anchor, row = anchor[order], row[order]
            new = np.ones(len(anchor), bool)
            new[1:] = anchor[1:] != anchor[:-1]
            other = new.copy()
            other[1:] |= row[1:] != row[:-1]
            anchor, row, new = anchor[other], row[other], new[other]
            begins = np.flatnonzero(new)
            size = np.diff(np.append(begins, len(anchor)))
            known, shared = np.repeat(size > 1, size), anchor[begins][size > 1]
            yield pa.RecordBatch.from_arrays([pa.array(as_long(np.concatenate((anchor, shared)))), pa.concat_arrays([pa.array(row), pa.nulls(len(shared), pa.int64())]),
                                              pa.array(np.concatenate((known, np.zeros(len(shared), bool))))], ["anchor", "row", "known"])
    return run


def _shards(window: int, shards: int) -> Callable[[Batches], Batches]:
    """The passages whose anchors are shared, each in its anchor's shard.

    Of a batch's equal passages only those of the smallest document need a search.
    The others are known to repeat it; they go without words to shards of their own.
    """
    def run(batches: Batches) -> Batches:
        for batch in in_parts(batches, TEXT_BYTES):
            hashes, starts, text, at, count, anchor = _passages(batch.column("text"), window)
            bounds = np.searchsorted(text, np.arange(len(batch) + 1))
            shared = [np.isin(anchor[a:b], known.values.to_numpy().view(np.uint64)) for known, a, b in zip(batch.column("anchors"), bounds[:-1], bounds[1:])]
            text, at, count, anchor = (x[np.concatenate(shared)] for x in (text, at, count, anchor))
            if not len(text):
                continue
            doc, row = (batch.column(x).to_numpy()[text] for x in ("doc", "row"))
            size = count + window - 1
            ends = np.cumsum(size)
            place = np.arange(ends[-1]) - np.repeat(ends - size, size)
            members = hashes[np.repeat(at, size) + place]
            searched = doc == _least(np.add.reduceat(mix(members + _PLACE[place]), ends - size), doc)
            held = np.where(searched, size * 8, 0)
            content = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(np.append(0, np.cumsum(held)).astype(np.int32)), pa.py_buffer(members[np.repeat(searched, size)])])
            shard = np.where(searched, (anchor % np.uint64(shards)).astype(np.int64), -1 - (row.view(np.uint64) % np.uint64(shards)).astype(np.int64))
            first = at - starts[text]
            yield pa.RecordBatch.from_arrays([*map(pa.array, (shard, doc, row, first, first + size)), content], ["shard", "doc", "row", "first", "last", "words"])
    return run


def _least(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The smallest value of each element's group."""
    order = np.lexsort((value, group))
    begins = np.ones(len(order), bool)
    begins[1:] = group[order[1:]] != group[order[:-1]]
    out = np.empty(len(order), np.int64)
    out[order] = value[order][np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))]
    return out


def _repeated(window: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """The word ranges of a shard's passages whose windows start in a smaller document, too."""
    def run(key: tuple, passages: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return passages.select(["row", "first", "last"])
        passages = passages.combine_chunks()
        doc, row, first, last = (passages.column(x).to_numpy() for x in ("doc", "row", "first", "last"))
        content = passages.column("words")
        size = last - first
        members = np.frombuffer(b"".join(content.to_pylist()), np.uint64)
        starts = np.cumsum(size) - size
        place = np.arange(len(members)) - np.repeat(starts, size)
        name = np.add.reduceat(mix(members + _PLACE[place]), starts)
        _, one, of = np.unique(name, return_index=True, return_inverse=True)
        owner = np.full(len(one), np.iinfo(np.int64).max)
        np.minimum.at(owner, of, doc)
        # The distinct passages with a 0 after each.
        length = size[one]
        ends = np.cumsum(length + 1) - 1
        inside = np.ones(int(ends[-1]) + 1, bool)
        inside[ends] = False
        ids = np.zeros(len(inside), np.int64)
        taken = members[np.repeat(starts[one] - np.cumsum(length) + length, length) + np.arange(length.sum())]
        ids[inside] = np.unique(taken, return_inverse=True)[1] + 1
        index = PassageIndex(ids, np.repeat(owner, length + 1), window)
        passage, at, smallest = index.earliest(ids, ends, length)
        windows = length - window + 1
        earliest = np.empty(windows.sum(), np.int64)
        earliest[(np.cumsum(windows) - windows)[passage] + at] = smallest
        # Every copy of a passage, window by window, against its own document.
        count = windows[of]
        begin = np.cumsum(count) - count
        step = np.arange(count.sum()) - np.repeat(begin, count)
        known = earliest[np.repeat((np.cumsum(windows) - windows)[of], count) + step] < np.repeat(doc, count)
        opens, closes = known.copy(), known.copy()
        opens[1:] &= ~known[:-1] | (step[1:] == 0)
        closes[:-1] &= ~known[1:] | (step[1:] == 0)
        copy = np.repeat(np.arange(len(of)), count)[opens]
        return pa.table({"row": row[copy], "first": first[copy] + step[opens], "last": first[copy] + step[closes] + window})
    return run


def _without(batches: Batches) -> Batches:
    """The texts without the words of their ranges."""
    for batch in batches:
        texts, total, removed = [], [], []
        for text, ranges in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("ranges").to_pylist()):
            found = (text or b"").split()
            total.append(len(found))
            if ranges:
                keep = np.ones(len(found), bool)
                for x in ranges:
                    keep[x["first"]:x["last"]] = False
                found = [found[i] for i in np.flatnonzero(keep)]
            removed.append(total[-1] - len(found))
            texts.append(None if text is None else b" ".join(found))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])


def drop_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word of a window that also starts in a document with a smaller doc_id.

    ``docs`` has doc_id and text; other columns are ignored.  Words are separated by
    ASCII white space and compared as they are; a window is ``window`` consecutive
    words of one text.  Windows are judged on the input, not on what is left.
    Returns one row per input row: doc_id, text (the words left, joined by one
    space), n_words and n_removed.  A null text stays null and has no words.  Rows
    with the same doc_id don't repeat each other; a null doc_id counts as larger than
    any other.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "passage_dedup")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    found = work.store(rows.select("row", "text").mapInArrow(_anchors(window), ANCHORS))
    met = found.where("not known").withColumn("rows", F.count("*").over(Window.partitionBy("anchor"))).where("rows > 1 and row is not null")
    shared = work.store(met.select("row", "anchor").union(found.where("known").select("row", "anchor")).groupBy("row").agg(F.collect_set("anchor").alias("anchors")))
    work.drop(found)
    shards = 1 + (shared.agg(F.sum(F.size("anchors"))).first()[0] or 0) // SHARD_ANCHORS
    texts = rows.join(shared, "row").select("row", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), "text", "anchors")
    passages = texts.mapInArrow(_shards(window, shards), PASSAGES)
    ranges = work.store(passages.groupBy("shard").applyInArrow(_repeated(window), RANGES))
    work.drop(shared)
    ranges = ranges.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    return rows.join(ranges, "row", "left").select("doc_id", "text", "ranges").mapInArrow(_without, "doc_id long, text string, n_words long, n_removed long")
