"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTHS = (1024, 2048, 4096, 8192)
#: What a sequence costs besides its tokens, in tokens.
OVERHEAD = 32
#: Pieces that are packed together; bounds a task's memory.
WINDOW = 200_000


def best_fit(sizes: np.ndarray, lengths: Sequence[int], overhead: int = OVERHEAD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place pieces, largest first, into bins of the permitted lengths.

    A piece goes to the open bin with the least room that holds it.  If none
    does, a bin is opened whose length costs least for each token it will hold,
    counting the smaller pieces still to come that can fill it.  At the end each
    bin shrinks to the shortest length that holds its contents.  Returns every
    piece's bin and offset, and every bin's length.
    """
    lengths = sorted(lengths)
    order = np.argsort(-sizes, kind="stable")
    upward = np.sort(sizes)
    total = np.concatenate(([0], np.cumsum(upward)))
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room: list[tuple[int, int]] = []  # of the open bins, by room left
    used: list[int] = []
    opened: list[int] = []
    for done, i in enumerate(order.tolist()):
        size = int(sizes[i])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            def price(length: int) -> float:
                smaller = int(total[min(np.searchsorted(upward, length - size, "right"), len(sizes) - done - 1)])
                return (length + overhead) / (size + min(length - size, smaller))
            left = min((x for x in lengths if x >= size), key=price)
            chosen = len(used)
            used.append(0)
            opened.append(left)
        bins[i], offsets[i] = chosen, used[chosen]
        used[chosen] += size
        if left > size:
            insort(room, (left - size, chosen))
    return bins, offsets, np.array(lengths)[np.searchsorted(lengths, used)] if used else np.zeros(0, np.int64)


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Pack every document into sequences whose lengths are among ``lengths``.

    ``docs`` has doc_id and n_tokens (null or negative: 0); other columns are
    ignored.  A document longer than the longest sequence is cut into full
    sequences and a rest.  Returns one row per piece: doc_id, piece (from 0),
    start and size (tokens of the document), sequence_id, offset (where the piece
    starts in the sequence) and sequence_length.  A document without tokens has
    one piece of size 0.  Each task packs its own rows, so nothing is shuffled and
    repeated ids need no care; at most one window's last sequences stay unfilled.
    """
    longest = max(lengths)
    size = F.greatest(F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)), F.lit(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = TaskContext.get().partitionId() << 40

        def packed(parts: list[tuple]) -> pa.RecordBatch:
            nonlocal following
            ids = pa.chunked_array([x[0] for x in parts]).combine_chunks()
            piece, start, size = (np.concatenate(x) for x in list(zip(*parts))[1:])
            bins, offsets, chosen = best_fit(size, lengths)
            out = pa.RecordBatch.from_arrays([ids, *(pa.array(x.astype(np.int64)) for x in (piece, start, size, bins + following, offsets, chosen[bins]))],
                                             ["doc_id", "piece", "start", "size", "sequence_id", "offset", "sequence_length"])
            following += len(chosen)
            return out

        parts, held = [], 0
        for batch in batches:
            whole = batch.column("n_tokens").to_numpy()
            for low, high in slices(np.maximum(-(-whole // longest), 1), WINDOW):
                tokens = whole[low:high]
                count = np.maximum(-(-tokens // longest), 1)
                row = np.repeat(np.arange(high - low), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                parts.append((batch.column("doc_id").slice(low, high - low).take(pa.array(row)), piece, piece * longest, np.minimum(tokens[row] - piece * longest, longest)))
                held += len(row)
                if held >= WINDOW:
                    yield packed(parts)
                    parts, held = [], 0
        if parts:
            yield packed(parts)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), size.alias("n_tokens")).mapInArrow(
        run, "doc_id long, piece long, start long, size long, sequence_id long, offset long, sequence_length long")


def slices(counts: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive rows whose counts add up to about ``most``, one row at least."""
    total, low = np.cumsum(counts), 0
    while low < len(counts):
        high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + most, "right")))
        yield low, high
        low = high


def with_byte_tokens(docs: DataFrame) -> DataFrame:
    """Add n_tokens for a byte-level vocabulary: the text's UTF-8 bytes and one end token."""
    return docs.withColumn("n_tokens", F.octet_length(F.coalesce(F.col("text").cast("string"), F.lit(""))).cast("long") + 1)
