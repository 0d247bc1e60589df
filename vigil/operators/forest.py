"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) fitted and applied with Spark.

Fitting
    Each tree sees ``psi = min(max_samples, n)`` training rows.  A pool of
    ``m = min(n, n_trees * psi)`` training rows is drawn first: the rows
    with the smallest seeded hash of their key, found by a filtered,
    distributed top-k, so the pool is a uniform sample whatever the input
    size and never larger than ``n_trees * psi`` rows.  Pool rows are
    numbered in hash order, and tree ``t`` takes the ``psi`` consecutive
    positions (modulo ``m``) that start at a seeded offset: a uniform
    ``psi``-subset for every tree.  Rows reach their trees through a join
    with the (tree, position) table of at most ``n_trees * psi`` rows, and
    ``groupBy("tree_id").applyInPandas`` grows one tree per group with
    NumPy.  The result is a node table of at most
    ``n_trees * (2 ** (depth + 1) - 1)`` rows.

Scoring
    The node table is small by construction, so it is collected once, laid
    out as dense per-tree arrays and broadcast.  A scalar pandas UDF walks
    all trees level by level for a whole Arrow batch of vectors at once; no
    row is joined to any tree and nothing is shuffled.

Every random choice derives from the seed, the tree id and the row keys,
never from partitioning, so refitting after a lost executor or with a
different number of partitions gives the same forest.
"""

from __future__ import annotations

import math
import sys
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.hashing import uniform

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship this module's functions by value with each task, so that the
    # executors need no installed copy of the package to grow or walk trees.
    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

EULER_GAMMA = 0.5772156649
#: Rows that walk the trees together; their places in all trees fit a core's cache.
_ROWS_AT_ONCE = 256

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("size", T.LongType()),
    T.StructField("is_leaf", T.BooleanType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("cut", T.DoubleType()),
])


def average_path_length(k) -> np.ndarray:
    """Expected path length of an unsuccessful search in a binary tree of ``k`` rows.

    0 for k <= 1, 1 for k = 2, else 2 (ln(k - 1) + gamma) - 2 (k - 1) / k.
    """
    k = np.asarray(k, dtype=float)
    out = np.zeros_like(k)
    two = k == 2
    big = k > 2
    out[two] = 1.0
    kb = k[big]
    out[big] = 2.0 * (np.log(kb - 1.0) + EULER_GAMMA) - 2.0 * (kb - 1.0) / kb
    return out


@dataclass(frozen=True)
class ForestSettings:
    """Size and seed of the forest."""
    n_trees: int = 250
    max_samples: int = 256
    seed: int = 42


def sample_size(n_train: int, settings: ForestSettings) -> int:
    """Rows per tree: ``min(max_samples, n_train)``."""
    return min(settings.max_samples, n_train)


def max_depth_for(psi: int) -> int:
    """Depth limit ``ceil(log2(max(psi, 2)))``."""
    return int(math.ceil(math.log2(max(psi, 2))))


def _numbered_copies(train: DataFrame, block: int = 1 << 16) -> DataFrame:
    """The vectors with a number for each equal one, so that identical rows without keys are drawn one by one.

    Equal rows are counted first and spread again in blocks, so a vector that
    many rows share never fills one task.
    """
    counted = train.groupBy("features").agg(F.count(F.lit(1)).alias("n"))
    blocks = counted.withColumn("block", F.explode(F.expr(f"sequence(0L, (n - 1) div {block})"))).repartition("features", "block")
    copies = F.expr(f"sequence(block * {block}, least(n, (block + 1) * {block}) - 1)")
    return blocks.select("features", F.explode(copies).alias("copy"))


def first_hashed(hashed: DataFrame, u: str, order: Sequence, m: int, n: int) -> DataFrame:
    """The first ``m`` of ``n`` rows in an order that starts with ``u``, a uniform hash between 0 and 1.

    A generous superset is kept before the top-k, so that only about ``m`` rows
    reach the final merge; if it falls short, all rows take part.
    """
    frac = min(1.0, (m + 8.0 * math.sqrt(m) + 64.0) / n)
    candidate = hashed.where(F.col(u) < F.lit(frac))
    return (candidate if candidate.count() >= m else hashed).orderBy(*order).limit(m)


def _pool(train: DataFrame, keys: Sequence[str], n_train: int, m: int, seed: int) -> DataFrame:
    """The ``m`` training rows with the smallest seeded hash, numbered 0..m-1 in hash order."""
    if not keys:
        train, keys = _numbered_copies(train), ("features", "copy")
    key_cols = [F.col(k) for k in keys]
    hashed = train.select(*dict.fromkeys([*keys, "features"]), uniform(seed, "pool", *key_cols).alias("__u"))
    order = [F.col("__u"), *key_cols]
    if m < n_train:
        hashed = first_hashed(hashed, "__u", order, m, n_train)
    return hashed.withColumn("position", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def _tree_offsets(n_trees: int, m: int, seed: int) -> list[int]:
    rng = np.random.default_rng([seed, 7919])
    return [int(x) for x in rng.integers(0, m, size=n_trees)]


def grow_tree(tree_id: int, x: np.ndarray, seed: int, max_depth: int) -> list[tuple]:
    """Grow one isolation tree on the rows of ``x``; returns node rows in breadth-first order.

    A node is a leaf at ``max_depth``, with one row, or when its rows are
    identical.  Otherwise it picks a random feature that varies among its
    rows (the first varying one in a random permutation, which is uniform
    over the varying features) and a uniform cut between that feature's
    min and max; rows with value <= cut go left.  Children of node ``i`` are
    ``2i`` and ``2i + 1``.
    """
    rng = np.random.default_rng([seed, int(tree_id)])
    out = []
    queue = deque([(1, 0, np.arange(x.shape[0]))])
    width = x.shape[1]
    while queue:
        node_id, depth, idx = queue.popleft()
        size = int(idx.size)
        if depth >= max_depth or size <= 1:
            out.append((int(tree_id), node_id, depth, size, True, None, None))
            continue
        chosen = None
        for f in rng.permutation(width):
            column = x[idx, f]
            lo, hi = column.min(), column.max()
            if hi > lo:
                chosen = (int(f), float(lo), float(hi), column)
                break
        if chosen is None:
            out.append((int(tree_id), node_id, depth, size, True, None, None))
            continue
        f, lo, hi, column = chosen
        cut = float(rng.uniform(lo, hi))
        if not (lo <= cut < hi):
            cut = lo
        go_left = column <= cut
        out.append((int(tree_id), node_id, depth, size, False, f, cut))
        queue.append((2 * node_id, depth + 1, idx[go_left]))
        queue.append((2 * node_id + 1, depth + 1, idx[~go_left]))
    return out


def fit_isolation_forest(train_vectors: DataFrame, settings: ForestSettings = ForestSettings(),
                         keys: Sequence[str] = (), n_train: int | None = None) -> tuple[DataFrame, int]:
    """Fit the forest on training vectors (a ``features`` array column plus ``keys``).

    Returns the node table (see ``NODE_SCHEMA``) and ``psi``.  ``keys``
    identify rows for sampling; without keys, the vector itself is hashed,
    so identical rows are interchangeable.  ``n_train``, the number of
    training rows, saves a counting pass when the caller knows it.
    """
    if n_train is None:
        n_train = train_vectors.count()
    if n_train == 0:
        raise ValueError("cannot fit an isolation forest without training rows")
    psi = sample_size(n_train, settings)
    m = min(n_train, settings.n_trees * psi)
    depth = max_depth_for(psi)
    pool = _pool(train_vectors, keys, n_train, m, settings.seed)
    # One row per (tree, sample slot): tree t samples the psi pool positions
    # that follow its seeded offset.  At most n_trees * psi rows, so the
    # table is broadcast to the join with the pool.
    offsets = F.lit(_tree_offsets(settings.n_trees, m, settings.seed))
    slots = train_vectors.sparkSession.range(settings.n_trees * psi).select(
        (F.col("id") / psi).cast("int").alias("tree_id"),
        F.pmod(F.col("id"), F.lit(psi)).cast("int").alias("local"))
    slots = slots.withColumn(
        "position", F.pmod(F.element_at(offsets, F.col("tree_id") + 1) + F.col("local"), F.lit(m)).cast("int"))
    routed = pool.select("position", "features").join(F.broadcast(slots), "position")
    seed = settings.seed

    def fit_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("local", kind="stable")
        x = np.vstack(pdf["features"].to_numpy()).astype(float)
        rows = grow_tree(int(key[0]), x, seed, depth)
        return pd.DataFrame(rows, columns=[f.name for f in NODE_SCHEMA.fields])

    nodes = routed.groupBy("tree_id").applyInPandas(fit_group, schema=NODE_SCHEMA)
    return nodes, psi


@dataclass(frozen=True)
class FittedForest:
    """Dense per-tree node arrays, indexed by node id."""
    feature: np.ndarray      # (trees, slots) int, -1 at leaves and unused slots
    cut: np.ndarray          # (trees, slots) float
    leaf_value: np.ndarray   # (trees, slots) float: depth + apl(size) at leaves
    depth: int
    psi: int

    @property
    def n_trees(self) -> int:
        return self.feature.shape[0]


def collect_forest(nodes: DataFrame, psi: int) -> FittedForest:
    """Lay the node table out as dense arrays; its size is bounded by the forest settings."""
    pdf = nodes.toPandas()
    n_trees = int(pdf["tree_id"].max()) + 1
    depth = int(pdf["depth"].max())
    slots = 2 ** (depth + 1)
    feature = np.full((n_trees, slots), -1, dtype=np.int32)
    cut = np.zeros((n_trees, slots), dtype=float)
    leaf_value = np.zeros((n_trees, slots), dtype=float)
    t = pdf["tree_id"].to_numpy(int)
    i = pdf["node_id"].to_numpy(int)
    leaf = pdf["is_leaf"].to_numpy(bool)
    feature[t[~leaf], i[~leaf]] = pdf["feature"].to_numpy()[~leaf].astype(np.int32)
    cut[t[~leaf], i[~leaf]] = pdf["cut"].to_numpy()[~leaf].astype(float)
    leaf_value[t[leaf], i[leaf]] = (pdf["depth"].to_numpy()[leaf]
                                    + average_path_length(pdf["size"].to_numpy()[leaf]))
    return FittedForest(feature, cut, leaf_value, depth, psi)


def walk_trees(feature: np.ndarray, cut: np.ndarray, leaf_value: np.ndarray, depth: int,
               psi: int, x: np.ndarray) -> np.ndarray:
    """s(x) = 2 ** (-mean path length / apl(psi)) for each row of ``x``, all trees at once."""
    n_trees, slots = feature.shape
    first = np.arange(n_trees) * slots
    # A leaf is its own next node: no value lies above its cut.
    here = np.arange(feature.size).reshape(feature.shape)
    inner = feature >= 0
    following = np.where(inner, 2 * here - first[:, None], here).ravel()
    feature, cut = np.where(inner, feature, 0).ravel(), np.where(inner, cut, np.inf).ravel()
    mean_h = np.zeros(len(x))
    for low in range(0, len(x), _ROWS_AT_ONCE):
        part = np.ascontiguousarray(x[low:low + _ROWS_AT_ONCE])
        values, rows = part.ravel(), np.arange(len(part))[:, None] * x.shape[1]
        node = np.tile(first + 1, (len(part), 1))
        for _ in range(depth):
            node = following.take(node) + (values.take(rows + feature.take(node)) > cut.take(node))
        mean_h[low:low + _ROWS_AT_ONCE] = leaf_value.ravel().take(node).mean(axis=1)
    c = float(average_path_length([psi])[0])
    if c == 0.0:
        return np.full(len(x), 0.5)
    return np.power(2.0, -mean_h / c)


def path_scores(forest: FittedForest, x: np.ndarray) -> np.ndarray:
    """s(x) for each row of ``x`` under a fitted forest."""
    return walk_trees(forest.feature, forest.cut, forest.leaf_value, forest.depth, forest.psi, x)


def forest_scorer(spark, forest: FittedForest):
    """A scalar pandas UDF mapping a ``features`` array column to s(x), with the forest broadcast."""
    shared = spark.sparkContext.broadcast(
        (forest.feature, forest.cut, forest.leaf_value, forest.depth, forest.psi))

    @F.pandas_udf(T.DoubleType())
    def score(vectors: pd.Series) -> pd.Series:
        if len(vectors) == 0:
            return pd.Series([], dtype=float)
        x = np.vstack(vectors.to_numpy()).astype(float)
        return pd.Series(walk_trees(*shared.value, x))

    return score


def score_vectors(df: DataFrame, forest: FittedForest, vector: str = "features",
                  out: str = "forest_score") -> DataFrame:
    """Add ``out`` = s(x) for the vector column; a narrow map, no shuffle."""
    return df.withColumn(out, forest_scorer(df.sparkSession, forest)(F.col(vector)))
