"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.tables import Workspace

#: Links that a task joins at a time.
JOINED = 1 << 20


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace links by one for each node, to the smallest node that they reach from it."""
    def joined(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ends = np.concatenate([x.column(k).to_numpy() for k in (0, 1) for x in held])
        nodes, at = np.unique(ends, return_inverse=True)
        a, b = np.split(at, 2)
        root = np.arange(len(nodes))
        while len(a):
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            a, b = root[a], root[b]
            a, b = a[a != b], b[a != b]
        linked = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], ["u", "v"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= JOINED:
            yield joined(held)
            held = []
    if held:
        yield joined(held)


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Distributed union-find: the smallest reachable node of every linked node.

    ``links`` has long columns a and b and should be a stored table, as it is read
    twice.  Tasks first join the links they hold, so that few links need no more.
    Each further round points every node's larger neighbours at its smallest one,
    then every node's smaller neighbours and the node itself (large star, small
    star), which halves long paths, until each node has one link, to its root.
    Minima are combined before rows are shuffled, so a node with very many links
    costs no more than its rows.  Returns node and component, one row per node
    that isn't its own root.
    """
    def joined(df: DataFrame) -> DataFrame:
        return work.store(df.coalesce(df.count() // JOINED + 1).mapInArrow(_forest, "u long, v long"))

    def settled(df: DataFrame) -> bool:
        ends = df.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(df.select("v", F.lit(0), F.lit(1)))
        return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()

    edges = joined(links.select("a", "b").where("a != b"))
    while not settled(edges):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        root = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(root, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        following = work.store(small.union(root).where("u != v").distinct())
        work.drop(edges)
        edges = joined(following)
        work.drop(following)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
