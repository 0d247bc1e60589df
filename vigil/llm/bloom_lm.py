"""An n-gram language model whose counts lie in a log-frequency Bloom filter.

Word and word-pair counts come from all training texts.  A pair's count is
rounded to a level on a logarithmic scale, and the pair is put into a Bloom filter
once for each level up to its own.  Scoring asks for level 1, 2, ... until the
filter says no; the last yes is the count.  The filter grows with the number of
pairs and is cut into shards.  Texts are scored in rounds: in each, workers hold one
block of shards and score the tokens whose pairs lie in it.  They also hold the counts
of the commonest words; counts of rarer words are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.hashing import as_long, mix, text_bytes, words
from vigil.llm.packing import slices
from vigil.llm.tables import Workspace

#: Words whose exact counts every worker holds (8 MB), and about how much of the filter it holds in a round.
COMMON_WORDS, FILTER_BYTES = 1 << 19, 1 << 25
#: Bytes of training text for each shard of the filter, at most.
SHARD_BYTES = 1 << 25
#: Bits for each entry, probes, and the factor from one count level to the next.
BITS, PROBES, FACTOR = 8, 3, 2.0
#: Weight of the pair's share against the word's own.
PAIR_WEIGHT = 0.2
TOKENS = 1 << 21
#: Bytes of text that a task handles at a time, one text at least.
TEXT_BYTES = 1 << 21
END = np.uint64(0xE4D0F7E87A11B2C3)

Batches = Iterator[pa.RecordBatch]


def _parts(batches: Batches) -> Batches:
    """The same rows in batches of about ``TEXT_BYTES``."""
    for batch in batches:
        for low, high in slices(np.diff(text_bytes(batch.column("text"))[1]), TEXT_BYTES):
            yield batch.slice(low, high - low)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens with an end after each text, the pairs that end in them, and where each text starts."""
    hashes, starts = words(column)
    tokens = np.insert(hashes, starts[1:], END)
    before = np.concatenate(([END], tokens[:-1]))[:len(tokens)]
    return tokens, mix(before * np.uint64(0x9E3779B97F4A7C15) + mix(tokens)), starts[:-1] + np.arange(len(starts) - 1)


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their summed counts."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    start = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[start], np.add.reduceat(counts.astype(np.int64), start)


def _shard(pairs: np.ndarray, shards: int) -> np.ndarray:
    return (pairs >> np.uint64(32)) % np.uint64(shards)


def _counts(shards: int):
    """Word counts (hash, n), and pair counts as packed arrays, one for each shard."""
    names = ["shard", "hash", "n", "keys", "counts"]

    def run(batches: Batches) -> Batches:
        held: list[tuple] = []

        def counted() -> Batches:
            tokens, n = _summed(np.concatenate([x[0] for x in held]))
            empty = pa.nulls(len(tokens), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.nulls(len(tokens), pa.int32()), pa.array(as_long(tokens)), pa.array(n.astype(np.int64)), empty, empty], names)
            pairs, n = _summed(np.concatenate([x[1] for x in held]))
            shard = _shard(pairs, shards)
            order = np.argsort(shard, kind="stable")
            ends = np.searchsorted(shard[order], np.arange(shards + 1))
            pairs, n = pairs[order].astype(np.uint32), np.minimum(n[order], 2**32 - 1).astype(np.uint32)
            cut = [(pairs[a:b].tobytes(), n[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
            none = pa.nulls(shards, pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(shards, dtype=np.int32)), none, none, pa.array([x for x, _ in cut], pa.binary()), pa.array([x for _, x in cut], pa.binary())], names)

        for batch in _parts(batches):
            held.append(_tokens(batch.column("text"))[:2])
            if sum(len(x[0]) for x in held) >= TOKENS:
                yield from counted()
                held = []
        if sum(len(x[0]) for x in held):
            yield from counted()
    return run


def _places(keys: np.ndarray, level, size) -> Iterator[np.ndarray]:
    """The bits of a key at a level, in a filter of ``size`` bits."""
    value = mix(keys.astype(np.uint64) + np.uint64(level * 0xD6E8FEB86659FD93 % 2**64))
    for probe in range(PROBES):
        yield (value >> np.uint64(20 * probe)) % size


def _filter(table: pa.Table) -> pa.Table:
    """The Bloom filter of a shard's pairs: level 1 for one occurrence, and one more for each ``FACTOR``."""
    keys, n = (np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column(c)]) for c in ("keys", "counts"))
    keys, n = _summed(keys, n) if len(keys) else (keys, n)
    level = np.floor(np.log(n) / np.log(FACTOR) + 1e-9).astype(np.int64) + 1
    size = max(64, BITS * int(level.sum()))
    bits = np.zeros(size, bool)
    for k in range(1, int(level.max(initial=0)) + 1):
        for place in _places(keys[level >= k], k, np.uint64(size)):
            bits[place] = True
    return pa.table({"shard": table.column("shard")[:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})


class PairCounts:
    """The filters of the shards from ``low`` up to ``high`` behind one lookup."""

    def __init__(self, filters: DataFrame, low: int, high: int, shards: int):
        self.low, self.high, self.shards = low, high, shards
        self.size, self.start = np.full(high - low, 8, np.uint64), np.zeros(high - low, np.uint64)
        bits = bytearray(1)  # of shards without a filter
        for row in filters.where(F.col("shard").between(low, high - 1)).toLocalIterator():
            self.start[row["shard"] - low], self.size[row["shard"] - low] = len(bits) * 8, len(row["bits"]) * 8
            bits += row["bits"]
        self.bits = np.frombuffer(bits, np.uint8)

    def held(self, pairs: np.ndarray) -> np.ndarray:
        """Positions of the pairs that belong to these shards."""
        shard = _shard(pairs, self.shards)
        return np.flatnonzero((shard >= self.low) & (shard < self.high))

    def __call__(self, pairs: np.ndarray) -> np.ndarray:
        """Estimated counts of pairs of these shards: 0 for pairs that never occur."""
        level, open_, k = np.zeros(len(pairs), np.int64), np.arange(len(pairs)), 0
        shard, keys = _shard(pairs, self.shards).astype(np.int64) - self.low, pairs.astype(np.uint32)
        while len(open_):
            k += 1
            held = np.ones(len(open_), bool)
            for place in _places(keys[open_], k, self.size[shard[open_]]):
                place = place + self.start[shard[open_]]
                held &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
            open_ = open_[held]
            level[open_] = k
        return np.where(level > 1, FACTOR ** (level - 0.5), level)


def _commonest(seen: DataFrame) -> DataFrame:
    """The words from some frequency on, at most ``COMMON_WORDS``; the bound comes from a histogram of about a thousand rows."""
    step = F.floor(F.log2("n") * 16)
    left, least = COMMON_WORDS, None
    for row in seen.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row["step"]
    return seen.where(step >= least) if least is not None else seen.limit(0)


def _terms(model) -> Callable[[Batches], Batches]:
    """Each text's sums over the tokens whose pairs lie in the model's shards.

    A token whose own count, or that of the word before it, isn't at hand goes to ``rest``.
    """
    def run(batches: Batches) -> Batches:
        known, counts, size, pair_counts = model.value
        for batch in _parts(batches):
            tokens, pairs, starts = _tokens(batch.column("text"))
            count = np.full(len(tokens), -1.0)
            if len(known):
                at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                count = np.where(known[at] == tokens, counts[at], -1.0)
            # The last token is an end, as is the one before each text.
            before = np.concatenate((tokens[-1:], tokens[:-1]))
            first = np.concatenate((count[-1:], count[:-1]))
            here = pair_counts.held(pairs)
            seen = pair_counts(pairs[here])
            tokens, before, count, first = tokens[here], before[here], count[here], first[here]
            ends = np.searchsorted(here, np.append(starts, len(pairs)))
            # A pair can't occur more often than its words, whatever the filter says.
            for n in (count, first):
                seen = np.where(n < 0, seen, np.minimum(seen, n))
            rare, led = count < 0, (first < 0) & (seen > 0)
            whole = ~rare & ~led
            alone = (np.maximum(count, 0) + 0.5) / size
            share = PAIR_WEIGHT * np.minimum(seen / np.maximum(first, 1), 1.0)
            sums = [np.diff(np.concatenate(([0], np.cumsum(x)))[ends]) for x in (whole, np.where(whole, np.log10(alone), 0.0), np.where(whole, np.log10(share + (1 - PAIR_WEIGHT) * alone), 0.0))]
            rest = np.flatnonzero(~whole)
            items = [pa.array(as_long(tokens)[rest], mask=~rare[rest]), pa.array(count[rest], mask=rare[rest]), pa.array(as_long(before)[rest], mask=~led[rest]), pa.array(first[rest], mask=led[rest]), pa.array(seen[rest])]
            cuts = np.searchsorted(rest, ends).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in ("row", "doc_id", "held_out")), pa.array(np.diff(ends)), *map(pa.array, sums),
                                              pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays(items, ["hash", "n", "before", "first", "pairs"]))],
                                             ["row", "doc_id", "held_out", "n_tokens", "known", "base", "both", "rest"])
    return run


def _joined_terms(scored: DataFrame, seen: DataFrame, size: float) -> DataFrame:
    """The sums' terms of the tokens in ``rest``, with the exact counts of their words and of those before them."""
    rest = scored.select("row", F.explode("rest").alias("x")).select("row", "x.*")
    led = rest.where("before is not null").join(seen.toDF("before", "m"), "before", "left").withColumn("first", F.coalesce("m", F.lit(0)).cast("double")).select("row", "hash", "n", "first", "pairs")
    rare = rest.where("before is null").select(*led.columns).union(led.where("hash is not null")).drop("n").join(seen, "hash", "left").select("row", "n", "first", "pairs")
    both = rare.union(led.where("hash is null").select("row", "n", "first", "pairs"))
    alone = (F.coalesce("n", F.lit(0)) + 0.5) / F.lit(size)
    pairs = F.least("pairs", F.coalesce("n", F.lit(0)).cast("double"), "first")
    share = F.when(F.col("first") > 0, pairs / F.col("first")).otherwise(0.0) * PAIR_WEIGHT
    return both.select("row", F.col("n").isNotNull().cast("long").alias("known"), F.log10(alone).alias("base"), F.log10(share + (1 - PAIR_WEIGHT) * alone).alias("both"))


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of whole texts under a model of those not held out.

    ``docs`` has doc_id and text (null: empty).  A text's tokens are its words
    (white-space separated, A-Z folded) and one end.  Returns a row per input row:
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (words by their smoothed frequency alone) and score (the model's).
    """
    spark = docs.sparkSession
    work = Workspace(spark, "bloom_lm")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where("not held_out").select("text")
    length = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-length // SHARD_BYTES))
    counted = work.store(training.mapInArrow(_counts(shards), "shard int, hash long, n long, keys binary, counts binary"))
    seen = work.store(counted.where("shard is null").groupBy("hash").agg(F.sum("n").alias("n")))
    total, distinct = seen.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    filters = work.store(counted.where("shard is not null").select("shard", "keys", "counts").groupBy("shard").applyInArrow(_filter, "shard int, bits binary"))
    work.drop(counted)
    common = _commonest(seen).toPandas()
    table = common["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(table)
    size = float(total + 0.5 * (distinct + 1))

    taken = np.zeros(shards, np.int64)
    for shard, n in filters.select("shard", F.octet_length("bits")).toLocalIterator():
        taken[shard] = n
    rows = docs.withColumn("row", F.xxhash64("doc_id", "text", "held_out"))
    sums = None
    for low, high in slices(taken, FILTER_BYTES):
        model = spark.sparkContext.broadcast((table[order], common["n"].to_numpy(np.float64)[order], size, PairCounts(filters, low, high, shards)))
        scored = work.store(rows.mapInArrow(_terms(model), "row long, doc_id long, held_out boolean, n_tokens long, known long, base double, both double, rest array<struct<hash: long, n: double, before: long, first: double, pairs: double>>"))
        model.unpersist()
        part = scored.drop("rest").withColumn("copies", F.lit(int(low == 0))).unionByName(_joined_terms(scored, seen, size), allowMissingColumns=True)
        sums = part if sums is None else sums.union(part)
    # Rows that repeat doc_id and text have equal scores; they are summed together and dealt out again.
    whole = sums.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("copies").alias("copies"), *(F.sum(x).alias(x) for x in ("n_tokens", "known", "base", "both")))
    each = whole.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return each.select("doc_id", "held_out", (F.col("n_tokens") / F.col("copies")).cast("long").alias("n_tokens"), (F.col("known") / F.col("copies")).cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                       (F.col("base") / F.col("copies")).alias("base_score"), (F.col("both") / F.col("copies")).alias("score"))
