"""Worked examples with hand-computed results, on rows the tests build."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from vigil.functions.quantiles import exact_quantile, exact_quantiles, quantile_points
from vigil.operators import evaluate, features, preprocess, reports, risk
from vigil.operators.forest import average_path_length


def scores_frame(spark, values, extra=None):
    rows = [(i + 1, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "record_id long, anomaly_score double")


def test_median_fill_value(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert preprocess.fit_medians(df, ["x"]) == {"x": 2.5}


def test_standardizer_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    means, scales = preprocess.fit_standardizer(df, ["x"])
    assert means["x"] == pytest.approx(4.0)
    assert scales["x"] == pytest.approx(3.535534, abs=1e-6)


def test_constant_column_scale_is_one(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    _, scales = preprocess.fit_standardizer(df, ["x"])
    assert scales["x"] == 1.0


def test_average_path_length_values():
    assert list(average_path_length([1, 2])) == [0.0, 1.0]
    assert average_path_length([256])[0] == pytest.approx(10.244771, abs=1e-6)


@pytest.mark.parametrize("c, threshold, tiers", [
    (0.08, 4.68, ["Low", "Low", "Low", "Medium", "High"]),
    (0.25, 4.0, ["Low", "Low", "Low", "High", "High"]),
])
def test_threshold_and_tiers(spark, c, threshold, tiers):
    df = scores_frame(spark, [1, 2, 3, 4, 5])
    cut = risk.score_cutoffs(df, c)
    assert cut.threshold == pytest.approx(threshold)
    out = risk.assign_risk_tiers(df, cut).orderBy("record_id").collect()
    assert [r["risk_level"] for r in out] == tiers
    assert [r["predicted_anomaly"] for r in out] == [0, 0, 0, 0, 1]


def test_binary_metrics_published_confusion(spark):
    rows = ([(1, 1)] * 155 + [(0, 1)] * 45 + [(1, 0)] * 45 + [(0, 0)] * 2255)
    df = spark.createDataFrame(rows, "anomaly_label int, predicted_anomaly int")
    m = evaluate.binary_metrics(df).first()
    assert m["accuracy"] == pytest.approx(0.964)
    assert m["precision"] == pytest.approx(0.775)
    assert m["recall"] == pytest.approx(0.775)
    assert m["f1_score"] == pytest.approx(0.775)


def test_metrics_skip_unlabelled_and_zero_denominators(spark):
    df = spark.createDataFrame([(None, 1), (0, 0), (0, 0)], "anomaly_label int, predicted_anomaly int")
    m = evaluate.binary_metrics(df).first()
    assert m["labelled_records"] == 2 and m["accuracy"] == 1.0
    assert m["precision"] == 0.0 and m["recall"] == 0.0 and m["f1_score"] == 0.0


def test_classification_report_has_both_classes(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "anomaly_label int, predicted_anomaly int")
    rows = {r["label"]: r for r in evaluate.classification_report(df).collect()}
    assert set(rows) == {"Normal", "Anomaly", "accuracy", "macro avg", "weighted avg"}
    assert rows["Anomaly"]["support"] == 0 and rows["Normal"]["support"] == 2
    assert rows["accuracy"]["precision"] is None and rows["accuracy"]["f1_score"] == 1.0


def test_spearman_example(spark):
    rows = [(1, 1.0, 10.0), (2, 2.0, 30.0), (3, 2.0, 20.0), (4, 4.0, 40.0), (5, None, 50.0)]
    df = spark.createDataFrame(rows, "record_id long, f double, anomaly_score double")
    out = evaluate.feature_association(df, columns=["f"]).first()
    assert out["correlation"] == pytest.approx(0.948683, abs=1e-6)
    assert out["variance"] == pytest.approx(1.583333, abs=1e-6)


def test_spearman_skips_constant_feature(spark):
    df = spark.createDataFrame([(1, 3.0, 1.0), (2, 3.0, 2.0)], "record_id long, f double, anomaly_score double")
    assert evaluate.feature_association(df, columns=["f"]).count() == 0


def test_spike_cutoffs(spark):
    day = dt.date(2025, 1, 1)
    trend = spark.createDataFrame([(day + dt.timedelta(days=i), c) for i, c in enumerate([0, 0, 1, 2, 10])],
                                  "activity_day date, anomaly_count long")
    spikes = reports.anomaly_spikes(trend).collect()
    assert len(spikes) == 1 and spikes[0]["cutoff"] == pytest.approx(6.8)
    zeros = spark.createDataFrame([(day, 0), (day + dt.timedelta(days=1), 0)], "activity_day date, anomaly_count long")
    assert reports.anomaly_spikes(zeros).count() == 0


def test_histogram_counts_sum_and_last_bin(spark):
    df = scores_frame(spark, [0, 1, 2, 3, 3.5, 7])
    h = reports.score_histogram(df, 5.0, bins=35).orderBy("bin").collect()
    assert len(h) == 35 and sum(r["records"] for r in h) == 6
    assert h[-1]["records"] == 1 and h[0]["records"] == 1


def test_histogram_constant_scores_widen(spark):
    h = reports.score_histogram(scores_frame(spark, [2, 2, 2]), 2.0, bins=35).orderBy("bin").collect()
    assert h[0]["lower"] == pytest.approx(1.5) and h[-1]["upper"] == pytest.approx(2.5)
    assert sum(r["records"] for r in h) == 3


def test_exact_quantiles_bracketed_path_matches_direct(spark):
    rows = [(float((i * 7919) % 1000) / 7.0,) for i in range(3000)] + [(5.0,)] * 500 + [(None,)] * 10
    df = spark.createDataFrame(rows, "x double")
    probs = [0.0, 0.08, 0.25, 0.5, 0.75, 0.92, 1.0]
    direct = exact_quantiles(df, {"x": probs})["x"]
    bracketed = exact_quantiles(df, {"x": probs}, max_buffer=50, accuracy=100)["x"]
    assert direct == bracketed
    values = sorted(r[0] for r in rows if r[0] is not None)
    for p, q in zip(probs, direct):
        h = (len(values) - 1) * p
        lo, hi = math.floor(h), math.ceil(h)
        assert q == pytest.approx(values[lo] + (h - lo) * (values[hi] - values[lo]))


def test_quantile_of_shifted_values(spark):
    df = scores_frame(spark, [0.1, 0.2, 0.2, 0.4])
    point = quantile_points(df, {"anomaly_score": [0.92]})["anomaly_score"][0]
    shifted = df.withColumn("anomaly_score", F.col("anomaly_score") - F.lit(0.3))
    assert point.shifted(0.3) == exact_quantile(shifted, "anomaly_score", 0.92)


def test_feature_rows(spark):
    rows = [(1, "A", dt.datetime(2025, 1, 4), 7, 10.0, 4.0), (2, "A", dt.datetime(2025, 1, 6), 13, 30.0, None),
            (3, "B", dt.datetime(2025, 1, 6), 18, 6.0, 2.0), (4, "B", dt.datetime(2025, 1, 6), 23, 2.0, 0.0)]
    df = spark.createDataFrame(rows, "record_id long, user_id string, activity_date timestamp_ntz, login_hour int, "
                                     "file_access_count double, email_sent_count double")
    df = df.withColumns({"device_used": F.lit(None).cast("string"),
                         "session_duration_minutes": F.lit(None).cast("double"),
                         "failed_login_attempts": F.lit(None).cast("double"),
                         "anomaly_label": F.lit(None).cast("int")})
    got = {r["record_id"]: r for r in features.activity_features(df).collect()}
    expect = {
        1: (1, 1, 2.0, 14.0, 2.0, -10.0, 0.0, 3.0),
        2: (0, 0, 4.0, 30.0, 30.0, 10.0, -4.0, 3.0),
        3: (0, 0, 1.0, 8.0, 2.0, 2.0, 1.0, 2.5),
        4: (0, 1, 6.0, 2.0, 2.0, -2.0, -1.0, 2.5),
    }
    names = ["is_weekend", "off_hours_activity", "login_hour_deviation", "daily_activity_volume",
             "files_per_email_ratio", "file_access_user_delta", "email_sent_user_delta", "login_hour_user_delta"]
    for rid, values in expect.items():
        assert tuple(got[rid][n] for n in names) == pytest.approx(values)
    assert got[1]["device_used"] == "unknown"
    assert (got[1]["user_avg_file_access"], got[1]["user_avg_email_sent"], got[1]["user_avg_login_hour"],
            got[1]["user_activity_days"]) == (20.0, 4.0, 10.0, 2)
    assert (got[3]["user_avg_file_access"], got[3]["user_avg_email_sent"], got[3]["user_avg_login_hour"],
            got[3]["user_activity_days"]) == (4.0, 1.0, 20.5, 1)


def test_device_cap_keeps_top_values_and_ties_to_smaller(spark):
    rows = [(i, f"d{i % 30:02d}") for i in range(300)] + [(1000, None)] * 1
    df = spark.createDataFrame(rows, "record_id long, device_used string")
    out = features.cap_categories(df, "device_used", 25)
    kept = {r[0] for r in out.select("device_used").distinct().collect()}
    assert "other_device" in kept and len(kept) == 26
    assert "unknown" not in kept  # one null is rarer than every named device
    assert {f"d{i:02d}" for i in range(25)} <= kept


def _rank_bounds_hold(values, value, p, n, slack=0.001):
    below = sum(v < value for v in values)
    at_or_below = sum(v <= value for v in values)
    return value in values and below <= (p + slack) * n and at_or_below >= (p - slack) * n


def test_approx_thresholds_within_rank_error(spark):
    values = [float((i * 37) % 1009) + (i % 7) / 10 for i in range(20000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "record_id long, anomaly_score double")
    rows = reports.approx_risk_thresholds(df).orderBy("quantile_level").collect()
    got = [r["value"] for r in rows]
    assert got == sorted(got)
    for r in rows:
        assert _rank_bounds_hold(values, r["value"], r["quantile_level"], len(values))
    assert rows[-1]["flagged"] == sum(v > rows[-1]["value"] for v in values)


def test_approx_medians_within_rank_error(spark):
    values = [float((i * 7919) % 5003) for i in range(10001)]
    df = spark.createDataFrame([(v, None if i % 3 else v) for i, v in enumerate(values)], "a double, b double")
    got = preprocess.fit_medians(df, ["a", "b"], approximate=True)
    b_values = [v for i, v in enumerate(values) if i % 3 == 0]
    assert _rank_bounds_hold(values, got["a"], 0.5, len(values))
    assert _rank_bounds_hold(b_values, got["b"], 0.5, len(b_values))


def test_scatter_sample_exact_size_and_stable(spark):
    df = spark.range(5000).select(F.col("id").alias("record_id"), (F.col("id") % 24).cast("int").alias("login_hour"),
                                  F.lit(1.0).alias("file_access_count"), F.lit(0).alias("predicted_anomaly"))
    a = reports.scatter_sample(df, 700, 42)
    ids = [r["record_id"] for r in a.collect()]
    assert len(ids) == 700 and len(set(ids)) == 700
    b = reports.scatter_sample(df.repartition(9), 700, 42)
    assert sorted(ids) == sorted(r["record_id"] for r in b.collect())
    assert reports.scatter_sample(df, 6000, 42).count() == 5000


def test_vocabulary_caps_and_orders_slots(spark):
    rows = [(f"d{i:02d}",) for i in range(30) for _ in range(30 - i)] + [(None,)] * 3
    vocab = preprocess.fit_vocabulary(spark.createDataFrame(rows, "device_used string"), max_categories=25)
    assert vocab.has_infrequent and len(vocab.categories) == 24
    assert list(vocab.categories) == sorted(vocab.categories)
    assert sum(vocab.slot_records) == len(rows)
    assert vocab.slot_records[0] == 30 + 3
    small = preprocess.fit_vocabulary(spark.createDataFrame([("b",), ("a",), ("a",)], "device_used string"))
    assert small.categories == ("a", "b") and not small.has_infrequent
