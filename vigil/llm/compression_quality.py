"""Quality scores from how well a text compresses beside good and beside bad examples.

Two Zstandard dictionaries are built from labelled texts, one for each label.
A text is compressed in short blocks under both.  The difference of the two
compressed sizes, relative to their sum, says which examples it resembles; a
logistic curve turns it, together with the compressed share of the text, into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.hashing import text_bytes

#: Bytes that are compressed at a time, so that long texts lean on the dictionary too.
BLOCK = 2048
DICTIONARY = 112_640
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    """The two dictionaries and the curve's weights."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _sizes(column: pa.Array, good: bytes, bad: bytes) -> np.ndarray:
    """Per text: compressed bytes under the good and the bad dictionary, and its own bytes."""
    coders = []
    for content in (good, bad):
        held = zstandard.ZstdCompressionDict(content)
        held.precompute_compress(level=LEVEL)
        coders.append(zstandard.ZstdCompressor(dict_data=held, level=LEVEL, write_content_size=False, write_dict_id=False, write_checksum=False))
    content, starts = text_bytes(column)
    view = memoryview(np.ascontiguousarray(content))
    out = np.zeros((len(starts) - 1, 3))
    for i, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
        out[i] = (*(sum(len(x.compress(view[k:min(k + BLOCK, b)])) for k in range(a, b, BLOCK)) for x in coders), b - a)
    return out


def _features(sizes: np.ndarray) -> np.ndarray:
    good, bad, own = sizes.T
    apart = (bad - good) / np.maximum(good + bad, 1)
    share = np.log(np.maximum(good + bad, 1) / np.maximum(2 * own, 1))
    return np.stack((np.ones(len(own)), apart, share, apart**2, share**2, apart * share), axis=1)


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.01 * np.eye(len(w)), x.T @ (y - p) - 0.01 * w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_quality(docs: DataFrame, labels: DataFrame, examples: int = 4000) -> CompressionModel:
    """Fit the classifier on at most ``examples`` labelled documents of each label.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad;
    other values are ignored).  Half of the examples, chosen by a hash of doc_id,
    give the dictionaries, from at most ``examples`` blocks of a label; the other
    half the curve.  If a label has no example, all non-empty texts score 0.5.
    """
    known = labels.select(F.col("doc_id"), F.col("quality").cast("int").alias("quality"), F.xxhash64("doc_id").alias("order")).where("doc_id is not null")
    picked = known.where("quality = 0").orderBy("order").limit(examples).union(known.where("quality = 1").orderBy("order").limit(examples))
    chosen = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text != ''").join(F.broadcast(picked), "doc_id").select("text", "quality", "order")

    def blocks(quality: int) -> list[bytes]:
        cut = chosen.where(f"quality = {quality} and pmod(order, 2) = 0").select(F.explode(F.expr(f"transform(sequence(1, length(text), {BLOCK}), i -> substring(text, i, {BLOCK}))")).alias("part")).distinct()
        return [x["part"].encode() for x in cut.orderBy(F.xxhash64("part"), "part").limit(examples).collect()]

    def dictionary(parts: list[bytes]) -> bytes:
        try:
            return zstandard.train_dictionary(DICTIONARY, parts).as_bytes()
        except zstandard.ZstdError:  # too few examples to train on: they serve as they are
            return b"".join(parts)[-DICTIONARY:]

    bad, good = (blocks(q) for q in (0, 1))
    if not good or not bad:
        return CompressionModel(b"", b"", (0.0,) * 6)
    good, bad = dictionary(good), dictionary(bad)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("quality"), *(pa.array(x) for x in _sizes(batch.column("text"), good, bad).T)], ["quality", "good", "bad", "own"])

    rows = chosen.where("pmod(order, 2) = 1").mapInArrow(measure, "quality int, good double, bad double, own double").distinct().toPandas()
    if not len(rows):
        return CompressionModel(good, bad, (0.0, 10.0, 0.0, 0.0, 0.0, 0.0))
    return CompressionModel(good, bad, tuple(_logistic(_features(rows[["good", "bad", "own"]].to_numpy()), rows["quality"].to_numpy())))


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: better) to every row, from its whole ``text``; null and empty texts score 0."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = _sizes(batch.column(names.index("text")), held.value.good, held.value.bad)
            score = 1 / (1 + np.exp(-np.clip(_features(sizes) @ np.array(held.value.weights), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.where(sizes[:, 2] > 0, score, 0.0))], [*names, "score"])
    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias("score")).schema)


def held_out(doc_id: Column, remainder: int) -> Column:
    """Whether a document is kept from training: CRC-32 of its id as text, modulo 5, is ``remainder``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == remainder, F.lit(False))
