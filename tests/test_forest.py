"""Isolation forest invariants on vectors the tests build."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.operators.forest import (
    ForestSettings, average_path_length, collect_forest, fit_isolation_forest, grow_tree, max_depth_for, path_scores,
    score_vectors, walk_trees,
)


def vectors(spark, n=600, seed=3, outliers=5):
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 1, size=(n, 4))
    x[:outliers] += 12.0
    rows = [(i, [float(v) for v in x[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "record_id long, features array<double>")


def test_tree_structure_invariants():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(256, 3))
    nodes = grow_tree(7, x, 42, max_depth_for(256))
    by_id = {n[1]: n for n in nodes}
    leaves = [n for n in nodes if n[4]]
    assert sum(n[3] for n in leaves) == 256
    assert max(n[2] for n in nodes) <= 8
    for n in nodes:
        if not n[4]:
            left, right = by_id[2 * n[1]], by_id[2 * n[1] + 1]
            assert left[3] + right[3] == n[3]
            assert left[3] > 0 and right[3] > 0


def test_identical_rows_make_a_leaf():
    nodes = grow_tree(0, np.ones((10, 2)), 1, 4)
    assert nodes == [(0, 1, 0, 10, True, None, None)]


def test_forest_fit_and_outliers_rank_first(spark):
    df = vectors(spark)
    nodes, psi = fit_isolation_forest(df, ForestSettings(n_trees=60, max_samples=128, seed=5), ["record_id"])
    pdf = nodes.toPandas()
    assert psi == 128 and pdf["tree_id"].nunique() == 60
    roots = pdf[pdf.node_id == 1]
    assert (roots["size"] == 128).all()
    leaves = pdf[pdf.is_leaf]
    assert (leaves.groupby("tree_id")["size"].sum() == 128).all()
    forest = collect_forest(nodes, psi)
    scored = score_vectors(df, forest).orderBy(F.desc("forest_score")).limit(5).collect()
    assert {r["record_id"] for r in scored} == set(range(5))


def test_forest_does_not_depend_on_partitioning(spark):
    df = vectors(spark, n=400)
    settings = ForestSettings(n_trees=20, max_samples=64, seed=9)
    a, psi = fit_isolation_forest(df.repartition(1), settings, ["record_id"])
    b, _ = fit_isolation_forest(df.repartition(7), settings, ["record_id"])
    cols = ["tree_id", "node_id", "depth", "size", "is_leaf", "feature", "cut"]
    ta = sorted(tuple(r) for r in a.select(*cols).collect())
    tb = sorted(tuple(r) for r in b.select(*cols).collect())
    assert ta == tb
    fa = collect_forest(a, psi)
    x = np.vstack([np.array(r["features"]) for r in df.collect()])
    assert np.array_equal(path_scores(fa, x), path_scores(collect_forest(b, psi), x))


def test_scores_in_unit_interval_and_equal_vectors_equal(spark):
    df = vectors(spark, n=200)
    dup = df.union(df.limit(3).withColumn("record_id", F.col("record_id") + 10_000))
    nodes, psi = fit_isolation_forest(dup, ForestSettings(n_trees=30, max_samples=64), ["record_id"])
    out = {r["record_id"]: r["forest_score"] for r in score_vectors(dup, collect_forest(nodes, psi)).collect()}
    assert all(0.0 < s <= 1.0 for s in out.values())
    for i in range(3):
        assert out[i] == out[i + 10_000]


def test_small_training_set_uses_every_row(spark):
    df = vectors(spark, n=20, outliers=0)
    nodes, psi = fit_isolation_forest(df, ForestSettings(n_trees=5, max_samples=256), ["record_id"])
    assert psi == 20
    roots = nodes.where("node_id = 1").collect()
    assert all(r["size"] == 20 for r in roots)


@pytest.mark.parametrize("psi, depth", [(1, 1), (2, 1), (3, 2), (256, 8)])
def test_depth_limit(psi, depth):
    assert max_depth_for(psi) == depth


def test_scoring_many_rows_needs_memory_for_few_at_a_time():
    rng = np.random.default_rng(4)
    rows, feature, cut, leaf = rng.normal(size=(20_000, 3)), np.full((50, 4), -1, np.int32), np.zeros((50, 4)), np.ones((50, 4))
    feature[:, 1], leaf[:, 3] = rng.integers(0, 3, 50), 2.0
    tracemalloc.start()
    found = walk_trees(feature, cut, leaf, 1, 3, rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4_000_000
    mean = 1 + (rows[:, feature[:, 1]] > 0).mean(axis=1)
    assert np.allclose(found, 2 ** (-mean / average_path_length([3])[0]))
