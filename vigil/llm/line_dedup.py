"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

A line's MinHash signature is taken over its character shingles (runs of UTF-8
bytes, A-Z folded).  Lines that agree in a whole band of the signature and in most of
its values are compared by the exact Jaccard similarity of their shingle sets, in the
first such band only, unless others of it have joined them already.  This happens where the band's lines
lie together, so pairs are never written out: each line gives at most one link a band.
Distributed union-find joins linked lines, and one line of each component stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.components import connected_components
from vigil.llm.hashing import as_long, byte_shingles, lines_of, mix, text_bytes, words_of
from vigil.llm.set_join import _starts
from vigil.llm.tables import Workspace, in_parts, may_hold, membership_bits

#: Short, so that one changed character leaves a line of 50 similar.
SHINGLE = 5
#: With 8 bands of 4 values, two lines of similarity 0.8 meet with odds of 0.985, of 0.9 with odds of 0.9999.
BANDS, ROWS = 8, 4
#: Signature values that must agree before texts are compared. Of lines of similarity 0.8 that share a band, about 2 in 10,000 agree in fewer.
AGREEING = 19
LEAST_WORDS = 5
#: Entries of a bucket up to which those without a partner are left out; of larger ones all stay.
BUCKET = 2048
#: Entries of a bucket that a task compares with each other or with as many others.
BLOCK = 20_000
#: Shingles that are looked up at a time.
LOOKED_UP = 1 << 21
_SEEDS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**32, (2, BANDS * ROWS), dtype=np.uint32) | np.uint32(1)
_PART = 1 << 17

#: Columns of a line's sketch.
SKETCH = ["s1", "s2", "s3", "s4"]

Batches = Iterator[pa.RecordBatch]


def _names(content: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit name of each line's word sequence, and its number of words."""
    hashes, starts = words_of(content, cuts)
    count = np.diff(starts)
    place = np.arange(len(hashes)) - np.repeat(starts[:-1], count)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), dtype=np.uint64)))
    return mix(total[starts[1:]] - total[starts[:-1]] + count.astype(np.uint64)), count


def _bands(content: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The band values of each line, with the band's number in the last three bits, and its sketch; all of its shingles count, and a line shorter than one has its only one.

    A sketch has four longs, with a byte for each band: two hold four bits of every
    signature value, two hold bits of the band value.
    """
    out, sketch = np.zeros((len(cuts) - 1, BANDS), np.uint64), np.zeros((len(cuts) - 1, 4), np.uint64)
    low = 0
    while low < len(cuts) - 1:
        high = max(low + 1, int(np.searchsorted(cuts, cuts[low] + _PART, "right")) - 1)
        starts = cuts[low:high + 1] - cuts[low]
        part = content[cuts[low]:cuts[high]]
        values = (byte_shingles(np.concatenate((part, np.zeros(SHINGLE - 1, np.uint8))), SHINGLE) >> np.uint64(32)).astype(np.uint32)
        # Only positions whose shingle lies in the line; the first one stands in for lines shorter than a shingle.
        ends = np.maximum(starts[1:] - SHINGLE + 1, starts[:-1] + 1)
        bounds = np.stack((starts[:-1], ends), axis=1).ravel()
        values = np.append(values, np.uint32(0))
        least = np.empty((BANDS * ROWS, high - low), np.uint64)
        for i in range(BANDS * ROWS):
            least[i] = np.minimum.reduceat(values * _SEEDS[0, i] ^ _SEEDS[1, i], bounds)[::2]
        for band in range(BANDS):
            value = np.full(high - low, band, np.uint64)
            for row in range(ROWS):
                value = mix(value * np.uint64(31) + least[band * ROWS + row])
            out[low:high, band] = value & ~np.uint64(7) | np.uint64(band)
            for k in (1, 2):
                sketch[low:high, 1 + k] |= ((value >> np.uint64(8 * k)) & np.uint64(255)) << np.uint64(8 * band)
        for i in range(BANDS * ROWS):
            sketch[low:high, i % 2] |= (mix(least[i]) & np.uint64(15)) << np.uint64(4 * (i // 2))
        low = high
    return out, sketch


def _meet(band: np.ndarray, one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """Whether lines that share this band agree in enough signature values and in no earlier band, by their sketches.

    Of lines of similarity 0.8, about one in a million seems to share an earlier band but doesn't.
    """
    differing = [(a ^ b).view(np.uint64) for a, b in zip(one, two)]
    apart = 0
    for x in differing[:2]:
        x = x | (x >> np.uint64(2))
        apart = apart + np.bitwise_count((x | (x >> np.uint64(1))) & np.uint64(0x1111111111111111)).astype(np.int64)
    # Bytes of this band and of later ones are set, so a zero byte is an earlier band that is equal.
    x = np.bitwise_or.reduce(differing) | (~np.uint64(0) << (np.uint64(8) * (band.view(np.uint64) & np.uint64(7))))
    earlier = (x - np.uint64(0x0101010101010101)) & ~x & np.uint64(0x8080808080808080)
    return (BANDS * ROWS - apart >= AGREEING) & (earlier == 0)


def _signatures(batches: Batches) -> Batches:
    """Every line's document and name; a task gives each distinct line's bands and sketches once."""
    seen: set[int] = set()
    for batch in in_parts(batches):
        content, starts = text_bytes(batch.column("text"))
        cuts, first = lines_of(content, starts)
        if len(cuts) < 2:
            continue
        names, count = _names(content, cuts)
        keep = np.flatnonzero(count >= LEAST_WORDS)
        row = np.repeat(np.arange(len(starts) - 1), np.diff(first))
        bands, sketch = _bands(content, cuts)
        new = np.array([not (x in seen or seen.add(x)) for x in names[keep].tolist()], bool)
        ends = np.concatenate(([0], np.cumsum(new))).astype(np.int32) * BANDS
        yield pa.RecordBatch.from_arrays([*(batch.column(x).take(pa.array(row[keep])) for x in ("doc_id", "row")), pa.array((np.arange(len(row)) - first[row])[keep].astype(np.int32)), pa.array(as_long(names)[keep]),
                                          pa.ListArray.from_arrays(pa.array(ends), pa.array(as_long(bands[keep][new].ravel()))), *(pa.array(as_long(sketch[keep, k].copy()), mask=~new) for k in range(4))], ["doc_id", "row", "at", "line", "bands", *SKETCH])


def _partnered(batches: Batches) -> Batches:
    """The entries of each bucket that are to be compared with another one, with the number of blocks to compare the bucket in.

    Rows come ordered by band value and line.
    """
    names = ["band", "line", *SKETCH]

    def close(columns: list[np.ndarray]) -> pa.RecordBatch:
        repeated = np.zeros(len(columns[0]), bool)
        repeated[1:] = (columns[0][1:] == columns[0][:-1]) & (columns[1][1:] == columns[1][:-1])
        columns = [x[~repeated] for x in columns]
        size = np.diff(np.append(_starts(columns[:1]), len(columns[0])))
        left = np.repeat(np.cumsum(size), size) - np.arange(size.sum())  # entries from this one to its bucket's end
        keep = np.repeat(size > BUCKET, size)
        i, step = np.flatnonzero((left > 1) & ~keep), 1
        while len(i):
            hit = i[_meet(columns[0][i], *([x[k] for x in columns[2:]] for k in (i, i + step)))]
            keep[hit] = keep[hit + step] = True
            step += 1
            i = i[left[i] > step]
        return pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (*columns, -(-np.repeat(size, size) // BLOCK))], [*names, "blocks"])

    held = None
    for batch in batches:
        columns = [batch.column(x).to_numpy() for x in names]
        held = columns if held is None else [np.concatenate(x) for x in zip(held, columns)]
        last = int(_starts(held[:1])[-1]) if len(held[0]) else 0
        if last:
            yield close([x[:last] for x in held])
            held = [x[last:] for x in held]
    if held is not None and len(held[0]):
        yield close(held)


def _texts(wanted) -> Callable[[Batches], Batches]:
    """The lines whose names may be wanted, once per task, without their line feeds."""
    def run(batches: Batches) -> Batches:
        seen: set[int] = set()
        for batch in batches:
            content, starts = text_bytes(batch.column("text"))
            cuts, _ = lines_of(content, starts)
            if len(cuts) < 2:
                continue
            names, _ = _names(content, cuts)
            found = [i for i in np.flatnonzero(may_hold(wanted.value, names)) if not (names[i] in seen or seen.add(names[i]))]
            yield pa.RecordBatch.from_arrays([pa.array(as_long(names)[found]), pa.array([content[cuts[i]:cuts[i + 1]].tobytes().removesuffix(b"\n") for i in found], pa.binary())], ["line", "content"])
    return run


class _Shingles:
    """The distinct shingles of many lines in one sorted array; a line's number precedes the bytes of each."""

    BITS = np.uint64(8 * SHINGLE)

    def __init__(self, lines: pa.Array):
        content, starts = text_bytes(lines)
        content = np.where((content >= 65) & (content <= 90), content + 32, content).astype(np.uint64)
        count = np.maximum(np.diff(starts) - SHINGLE + 1, 0)
        line = np.repeat(np.arange(len(count)), count)
        at = np.arange(len(line)) + np.repeat(starts[:-1] - np.cumsum(count) + count, count)
        values = line.astype(np.uint64)
        for i in range(SHINGLE):
            values = (values << np.uint64(8)) | content[at + i]
        self.values = np.unique(values)
        self.starts = np.searchsorted(self.values, np.arange(len(count) + 1, dtype=np.uint64) << self.BITS)
        self.sizes = np.diff(self.starts)

    def similar(self, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Whether the shingle sets of lines i and j, neither of them empty, overlap enough."""
        out, ends = [np.zeros(0, bool)], np.cumsum(self.sizes[i])
        low = 0
        while low < len(i):
            high = max(low + 1, int(np.searchsorted(ends, ends[low] + LOOKED_UP)))
            a, b = i[low:high], j[low:high]
            size = self.sizes[a]
            first = np.cumsum(size) - size
            own = self.values[np.arange(size.sum()) + np.repeat(self.starts[a] - first, size)]
            wanted = (own & ((np.uint64(1) << self.BITS) - np.uint64(1))) | np.repeat(b.astype(np.uint64) << self.BITS, size)
            found = self.values[np.minimum(np.searchsorted(self.values, wanted), len(self.values) - 1)] == wanted
            both = np.add.reduceat(found.astype(np.int64), first)
            out.append(100 * both >= percent * (size + self.sizes[b] - both))
            low = high
        return np.concatenate(out)


def _similar(percent: int) -> Callable[[Batches], Batches]:
    """Link the similar lines of each bucket; rows come ordered by band value and blocks x and y.

    A line is linked with one other at most, the root of those it is connected
    with.  Lines that are connected already aren't compared.
    """
    names = ["band", "x", "y", "line", "own", *SKETCH]

    def links(columns: list[np.ndarray], content: pa.Array) -> pa.RecordBatch:
        band, x, y, line, own, *sketch = columns
        sets = _Shingles(content)
        size = np.diff(np.append(_starts(columns[:3]), len(line)))
        left = np.repeat(np.cumsum(size), size) - np.arange(len(line))  # entries from this one to its bucket's end
        root = np.arange(len(line))
        i, step = np.flatnonzero(left > 1), 1
        while len(i):
            a = i[root[i] != root[i + step]]
            b = a + step
            small, large = np.minimum(sets.sizes[a], sets.sizes[b]), np.maximum(sets.sizes[a], sets.sizes[b])
            near = (small > 0) & (100 * small >= percent * large) & ((x[a] == y[a]) | (own[a] != own[b])) & _meet(band[a], *([s[k] for s in sketch] for k in (a, b)))
            a, b = a[near], b[near]
            near = sets.similar(a, b, percent)
            a, b = a[near], b[near]
            while len(a):
                # Of several links of one root a round keeps the last; the others follow in the next.
                a, b = root[a], root[b]
                root[np.maximum(a, b)] = np.minimum(a, b)
                while (root[root] != root).any():
                    root = root[root]
                apart = root[a] != root[b]
                a, b = a[apart], b[apart]
            step += 1
            i = i[left[i] > step]
        joined = np.flatnonzero(root != np.arange(len(line)))
        return pa.RecordBatch.from_arrays([pa.array(line[joined]), pa.array(line[root[joined]])], ["a", "b"])

    def run(batches: Batches) -> Batches:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            columns = [held.column(x).to_numpy() for x in names]
            last = int(_starts(columns[:3])[-1]) if len(held) else 0
            if last:
                yield links([x[:last] for x in columns], held.column("content")[:last].combine_chunks())
                held = held.slice(last)
        if held is not None and len(held):
            yield links([held.column(x).to_numpy() for x in names], held.column("content").combine_chunks())
    return run


def repeated_lines(docs: DataFrame, percent: int = 80, work: Workspace | None = None) -> DataFrame:
    """Find the lines that repeat an earlier one: row, drop (their numbers from 0).

    ``docs`` has doc_id, text and row, a hash of both.
    """
    work = work or Workspace(docs.sparkSession, "line_dedup")
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = work.store(docs.select("doc_id", "row", "text").mapInArrow(_signatures, "doc_id long, row long, at int, line long, bands array<long>, s1 long, s2 long, s3 long, s4 long"))
    buckets = lines.where("s1 is not null").select(F.explode("bands").alias("band"), "line", *SKETCH).repartition(width, "band").sortWithinPartitions("band", "line")
    entries = work.store(buckets.mapInArrow(_partnered, "band long, line long, s1 long, s2 long, s3 long, s4 long, blocks long"))
    wanted = docs.sparkSession.sparkContext.broadcast(membership_bits(entries.select("line").distinct(), F.col("line")))
    texts = docs.select("text").mapInArrow(_texts(wanted), "line long, content binary").groupBy("line").agg(F.first("content").alias("content"))
    # A bucket of several blocks is dealt to several tasks, one for each two of them.
    dealt = entries.join(texts, "line").withColumn("own", F.expr("pmod(line, blocks)")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = dealt.select("band", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "line", "own", *SKETCH, "content")
    links = work.store(dealt.repartition(width, "band", "x", "y").sortWithinPartitions("band", "x", "y").mapInArrow(_similar(percent), "a long, b long"))
    work.drop(entries)
    groups = connected_components(links, work)

    placed = lines.select("doc_id", "row", "at", "line").join(groups.withColumnRenamed("node", "line"), "line", "left").withColumn("line", F.coalesce("component", "line"))
    first = placed.groupBy("line").agg(F.min(F.struct("doc_id", "row", "at")).alias("first"), F.count("*").alias("n")).where("n > 1").select("line", "first")
    extra = placed.join(first, "line").where("first != struct(doc_id, row, at)")
    return extra.groupBy("row").agg(F.collect_set("at").alias("drop"))


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Keep one line of every group of equal or similar lines, across all documents.

    ``docs`` has doc_id and text; its other columns stay as they are.  Lines end
    at line feeds.  Lines are equal if their words are, white space and A-Z/a-z
    aside, and similar if ``percent`` hundredths of their character shingles
    agree.  The line with the smallest doc_id and position stays; lines under
    ``LEAST_WORDS`` words always do.  Returns every input row with the rest of its
    text (empty if nothing is left; null stays null) and removed_lines.  Rows that
    repeat both doc_id and text count as one document and keep the same lines.
    """
    row, drop = "_dedup_row", "_dedup_drop"
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    plain = rows.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col(row).alias("row"))
    joined = rows.join(repeated_lines(plain, percent).toDF(row, drop), row, "left")
    rest = F.expr(f"array_join(filter(split(text, '\\n', -1), (x, i) -> not array_contains({drop}, i)), '\\n')")
    removed = F.when(F.col(drop).isNull(), 0).otherwise(F.size(drop))
    kept = [F.when(F.col(drop).isNull(), F.col("text")).otherwise(rest).alias("text") if x == "text" else F.col(f"`{x}`") for x in docs.columns if x != "removed_lines"]
    return joined.select(*kept, removed.alias("removed_lines"))
