"""Exact search for the vectors with the largest inner products.

Distances to a set of pivots are computed once for every vector.  By the triangle
inequality each pivot gives a lower bound of a pair's distance, and the largest
of them an upper bound of its inner product.  Candidates are evaluated from the
highest bound on, until no bound reaches the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 16
#: Queries that are searched in one pass over the vectors, and candidates that a task holds at a time.
QUERIES, CANDIDATES = 8192, 8192
#: Candidates whose scores set the first threshold.
FIRST = 64


def _pivots(vectors: np.ndarray) -> np.ndarray:
    """Vectors far from each other, each the farthest from those before it."""
    chosen = [int(np.argmax((vectors**2).sum(axis=1)))]
    apart = ((vectors - vectors[chosen[0]])**2).sum(axis=1)
    while len(chosen) < min(PIVOTS, len(vectors)) and apart.max() > 0:
        chosen.append(int(np.argmax(apart)))
        apart = np.minimum(apart, ((vectors - vectors[chosen[-1]])**2).sum(axis=1))
    return vectors[chosen]


def _to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([((vectors - p)**2).sum(axis=1) for p in pivots]))


def _search(queries: tuple, k: int):
    """The best k of a task's candidates for every query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, pivots = queries.value
        table, norm = _to_pivots(vectors.astype(float), pivots), (vectors.astype(float)**2).sum(axis=1)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)

        def add(names: np.ndarray, rows: np.ndarray) -> None:
            real = rows.astype(float)
            exact = real if np.abs(real).max(initial=0) * np.abs(vectors).max(initial=0) * rows.shape[1] < 2**52 else rows
            own, length = _to_pivots(real, pivots), (real**2).sum(axis=1)
            for i, query in enumerate(vectors.astype(exact.dtype)):
                apart = np.zeros(len(names))
                for p in range(len(pivots)):
                    np.maximum(apart, np.abs(own[p] - table[p, i]), out=apart)
                bound = (norm[i] + length - apart**2) / 2
                bound += 1e-9 * (norm[i] + length) + 1
                bound[names == ids[i]] = -np.inf
                scores, found = best[i]
                least = scores.min() if len(scores) == k else -np.inf
                order = np.argpartition(-bound, FIRST)[:FIRST] if len(bound) > FIRST else np.arange(len(bound))
                order = order[bound[order] > -np.inf]
                if len(order) >= k:
                    least = max(least, np.partition(exact[order] @ query, len(order) - k)[len(order) - k])
                rest = np.flatnonzero((bound >= least) & (bound > -np.inf))
                value = (exact[rest] @ query).astype(np.int64)
                keep = value >= least
                scores, found = np.concatenate((scores, value[keep])), np.concatenate((found, names[rest[keep]]))
                top = np.lexsort((found, -scores))[:k]
                best[i] = scores[top], found[top]

        held, count = [], 0
        for batch in batches:
            column = batch.column("vector")
            if not len(batch):
                continue
            held.append((batch.column("vec_id").to_numpy(), column.flatten().to_numpy().reshape(len(batch), -1)))
            count += len(batch)
            if count >= CANDIDATES:
                add(*(np.concatenate(x) for x in zip(*held)))
                held, count = [], 0
        if held:
            add(*(np.concatenate(x) for x in zip(*held)))
        size = [len(x) for x, _ in best]
        if sum(size):
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, size)), pa.array(np.concatenate([x for _, x in best])), pa.array(np.concatenate([x for x, _ in best]))], ["query_id", "vec_id", "score"])
    return run


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` best inner products of every query vector with all other vectors.

    ``vectors`` has vec_id and embedding; the condition ``queries`` picks the
    query rows.  Components become floor(``scale`` * x).  Vectors that are null or
    empty, hold null or non-finite components or have no id take no part, nor do
    pairs of different lengths.  A query never finds rows with its own id;
    repeated query rows count once.  Returns query_id, rank (from 1; ties go to
    the smaller vec_id), vec_id and score.  Queries are broadcast in blocks of
    ``QUERIES``, each searched in one pass over the vectors.
    """
    spark = vectors.sparkSession
    usable = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.expr(f"transform(embedding, x -> cast(floor({scale} * cast(x as double)) as long))").alias("vector"))
    asked = rows.where(queries).distinct()
    sizes = asked.groupBy(F.size("vector").alias("size")).count().collect()
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for size, count in sizes:
        blocks = -(-count // QUERIES)
        for block in range(blocks):
            part = asked.where(F.size("vector") == size).where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)) == block).toPandas()
            matrix = np.array(part["vector"].tolist(), np.int64).reshape(len(part), size)
            if len(part):
                held = spark.sparkContext.broadcast((part["vec_id"].to_numpy(np.int64), matrix, _pivots(matrix.astype(float))))
                found = found.union(rows.where(F.size("vector") == size).mapInArrow(_search(held, k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
