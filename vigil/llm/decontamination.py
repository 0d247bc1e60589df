"""Search of a training corpus for passages of benchmark items.

The items form a BM25 inverted index whose lists are cut into blocks of items and
carry the largest weight of each block.  Every passage of every document is a
query.  Block-max WAND runs for many passages at once: the largest weights of a
passage's terms bound the score of all items in a block, and only blocks that can
reach the threshold, a share of the score an item gives itself, are evaluated.  A
retrieved item counts as leaked if the passage also holds most of the item's word
shingles and most of its answer's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.hashing import distinct_sorted, shingles, words

K1, B = 1.2, 0.75
#: Share of its own score from which an item is retrieved.
SHARE = 0.5
SHINGLE = 5
#: Item blocks of an index, and passages that are searched at a time.
BLOCKS, PASSAGES = 64, 1024
#: Text of the items that are indexed at a time; more are searched in further rounds over the corpus.
INDEX_BYTES = 1 << 20

LEAKS = "array<struct<item_id: long, score: double, question: double, answer: double>>"


class ItemIndex:
    """Inverted index of items; weights are shares of each item's own score, so one threshold fits all."""

    def __init__(self, ids: list, texts: list[str]):
        hashes, starts = words(pa.array(texts, pa.string()), punctuation=False)
        self.ids, self.longest = ids, max([1, *np.diff(starts)])
        item = np.repeat(np.arange(len(ids)), np.diff(starts))
        term, tf = np.unique(np.stack((hashes, item.astype(np.uint64))), axis=1, return_counts=True)
        item = term[1].astype(np.int64)
        self.terms, first, df = np.unique(term[0], return_index=True, return_counts=True)
        idf = np.repeat(np.log(1 + (len(ids) - df + 0.5) / (df + 0.5)), df)
        length = np.diff(starts) / max(1.0, np.diff(starts).mean()) if len(ids) else np.zeros(0)
        weight = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[item]))
        weight = weight / np.maximum(np.bincount(item, weight, len(ids)), 1e-12)[item]
        self.first, self.item, self.weight = np.append(first, len(item)), item, weight
        self.width = max(1, -(-len(ids) // BLOCKS))
        self.most = np.zeros((len(self.terms), -(-len(ids) // self.width)), np.float32)
        np.maximum.at(self.most, (np.repeat(np.arange(len(df)), df), item // self.width), weight.astype(np.float32))
        self.parts = [self._parts(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:])]

    @staticmethod
    def _parts(item: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Shingles of the item, one if it is shorter, and the words of its answer, which is its last quarter. Single words bear a change that breaks all shingles of a short answer."""
        answer = item[len(item) - max(1, len(item) // 4):] if len(item) else item
        return [(size, distinct_sorted(shingles(x, np.array([0, len(x)]), size)[0])) for size, x in ((max(1, min(SHINGLE, len(item))), item), (1, answer))]

    def search(self, passage: np.ndarray, term: np.ndarray) -> list[tuple[int, int, float]]:
        """All (passage, item, score) with a score of at least ``SHARE``; takes distinct pairs in order of passage."""
        start = np.flatnonzero(np.concatenate(([True], passage[1:] != passage[:-1])))
        bound = np.add.reduceat(self.most[term], start, axis=0)
        end = np.append(start[1:], len(passage))
        found = []
        for k in np.flatnonzero(bound.max(axis=1) >= SHARE - 1e-4).tolist():
            lists = [slice(self.first[t], self.first[t + 1]) for t in term[start[k]:end[k]].tolist()]
            item, weight = np.concatenate([self.item[x] for x in lists]), np.concatenate([self.weight[x] for x in lists])
            live = bound[k][item // self.width] >= SHARE - 1e-4
            score = np.bincount(item[live], weight[live])
            found += [(int(passage[start[k]]), i, float(score[i])) for i in np.flatnonzero(score >= SHARE - 1e-9).tolist()]
        return found

    def overlap(self, item: int, passage: np.ndarray) -> tuple[float, float]:
        """Shares of the item's shingles and of its answer's words that the passage holds."""
        ends = np.array([0, len(passage)])
        whole, answer = (float(np.isin(part, shingles(passage, ends, size)[0]).mean()) if len(part) else 1.0 for size, part in self.parts[item])
        return whole, answer


def _leaks(index: ItemIndex, column: pa.Array, percent: int) -> list[list[dict]]:
    """Each text's leaked items with their best scores."""
    hashes, starts = words(column, punctuation=False)
    out: list[list[dict]] = [[] for _ in range(len(column))]
    if not len(index.terms) or not len(hashes):
        return out
    at = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    known = index.terms[at] == hashes
    step = int(index.longest)
    count = np.maximum(-(-np.diff(starts) // step) - 1, 1) * (np.diff(starts) > 0)
    text = np.repeat(np.arange(len(count)), count)
    low = starts[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * step
    high = np.minimum(low + 2 * step, starts[text + 1])
    best: dict[tuple[int, int], tuple] = {}
    for i in range(0, len(low), PASSAGES):
        a, size = low[i:i + PASSAGES], high[i:i + PASSAGES] - low[i:i + PASSAGES]
        place = np.arange(size.sum()) + np.repeat(a - np.cumsum(size) + size, size)
        queries = np.repeat(np.arange(len(a)), size) * len(index.terms) + at[place]
        queries = distinct_sorted(queries[known[place]])
        if not len(queries):
            continue
        for k, item, score in index.search(*np.divmod(queries, len(index.terms))):
            question, answer = index.overlap(item, hashes[low[i + k]:high[i + k]])
            if min(question, answer) * 100 >= percent:
                key = int(text[i + k]), item
                best[key] = max(best.get(key, (0.0,)), (score, question, answer))
    for (row, item), (score, question, answer) in best.items():
        out[row].append({"item_id": index.ids[item], "score": score, "question": question, "answer": answer})
    return out


def find_leaks(docs: DataFrame, items: DataFrame, percent: int = 75) -> DataFrame:
    """Add ``leaks`` to every row of ``docs``: the benchmark items that its ``text`` holds.

    ``items`` has item_id and text; items without a word are ignored.  Texts are
    searched whole, in passages of twice the longest item that overlap by half, so
    no item lies across a cut.  ``percent`` is the least share, in hundredths, of
    the item's five-word shingles (``question`` in the result) and of its answer's
    words (``answer``).  White space,
    punctuation and A-Z/a-z don't matter.  A text without leaks, also a null one,
    gets an empty array.  The corpus isn't shuffled; items beyond ``INDEX_BYTES``
    are indexed in further blocks.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("trim(text) != ''").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // INDEX_BYTES)
    out = docs.drop("leaks")
    names = out.columns
    out = out.withColumn("leaks", F.array().cast(LEAKS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        index = spark.sparkContext.broadcast(ItemIndex([x["item_id"] for x in rows], [x["text"] for x in rows]))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = _leaks(index.value, batch.column(names.index("text")), percent)
                before = batch.column(len(names))
                both = [a + b for a, b in zip(before.to_pylist(), found)] if pa.compute.any(pa.compute.greater(pa.compute.list_value_length(before), 0)).as_py() else found
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(both, before.type)], [*names, "leaks"])
        out = out.mapInArrow(run, out.schema)
    return out
