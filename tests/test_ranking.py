"""Global ranks when many rows share the first ordering key."""

from __future__ import annotations

from pyspark.sql import functions as F

from vigil.functions.ranking import _placed, asc, desc, global_row_number, running_sums
from vigil.operators.evaluate import feature_association


def test_a_shared_score_is_split_by_the_next_key(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, 0.5).when(F.col("id") % 7 > 0, F.rand(1)).alias("score"), F.col("id").alias("key"))
    rows = rows.persist()
    ranked = global_row_number(rows, [desc("score"), asc("key")], "rank", ranges=10)
    got = [(r["rank"], r["key"]) for r in ranked.orderBy("rank").collect()]
    expected = sorted(rows.collect(), key=lambda r: (r["score"] is None, -(r["score"] or 0), r["key"]))
    assert got == [(i, r["key"]) for i, r in enumerate(expected, 1)]
    largest = _placed(rows, [desc("score"), asc("key")], 10).groupBy("__range").count().agg(F.max("count")).first()[0]
    assert largest < 4_000
    rows.unpersist()


def test_running_sums_restart_nowhere(spark):
    rows = spark.range(1_000).select((F.col("id") * 7919 % 1_000).alias("key"), F.lit(2).alias("two"))
    summed = running_sums(rows, [asc("key")], {"count": F.lit(1), "sum": F.col("key")}, ranges=7).orderBy("key").collect()
    assert [(r["key"], r["two"], r["count"], r["sum"]) for r in summed] == [(k, 2, k + 1, k * (k + 1) // 2) for k in range(1_000)]


def test_association_equals_pandas(spark):
    rows = spark.range(3_000).select(F.round(F.rand(2), 2).alias("anomaly_score"), F.when(F.rand(3) < 0.8, F.floor(F.rand(4) * 5)).alias("steps"),
                                     F.when(F.rand(5) < 0.1, F.lit(float("nan"))).otherwise(F.randn(6)).alias("noise"), F.lit(1).alias("same"), F.lit(None).cast("double").alias("none"))
    rows = rows.withColumn("follows", F.col("anomaly_score") * 3 + F.col("steps")).persist()
    frame = rows.toPandas().astype(float)
    names = ["steps", "noise", "same", "none", "follows"]
    found = {r["feature"]: r["correlation"] for r in feature_association(rows, columns=names).collect()}
    assert set(found) == {"steps", "noise", "follows"}
    for name, correlation in found.items():
        both = frame[[name, "anomaly_score"]].dropna().rank()
        assert abs(both.corr().iloc[0, 1] - correlation) < 1e-12
    rows.unpersist()
