"""Ties, hot values and wide ranges that large tables bring, on small rows built here."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from vigil.functions.quantiles import exact_quantile
from vigil.operators.forest import _pool
from vigil.operators.preprocess import fit_standardizer


@pytest.mark.parametrize("p, expected", [(0.5, 0.5), (0.25, 0.0), (0.75, 1.0), (0.0, 0.0), (1.0, 1.0)])
def test_quantile_at_the_edge_of_a_tie_needs_no_large_buffer(spark, p, expected):
    df = spark.range(20_000).select((F.col("id") % 2).cast("double").alias("x"))
    assert exact_quantile(df, "x", p, max_buffer=100) == expected


def test_identical_rows_without_keys_are_drawn_in_their_share(spark):
    df = spark.range(10_000).select(F.when(F.col("id") < 3_000, F.array(F.lit(-1.0))).otherwise(F.array(F.col("id").cast("double"))).alias("features"))
    for seed in (1, 2):
        pool = _pool(df, (), 10_000, 1_000, seed)
        share = pool.where(F.col("features")[0] == -1.0).count() / 1_000
        assert 0.24 < share < 0.36


def test_constant_and_huge_features_are_scaled(spark):
    df = spark.createDataFrame([(1 / 3, 2e12), (1 / 3, 0.0), (1 / 3, 1e12)], "same double, large double")
    means, scales = fit_standardizer(df, ["same", "large"])
    assert means == {"same": 1 / 3, "large": pytest.approx(1e12)}
    assert scales == {"same": 1.0, "large": pytest.approx((2 / 3) ** 0.5 * 1e12)}
