"""Laws of a full detection run on the smallest activity tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from vigil.plans import jobs
from vigil.plans.detect import DetectionSettings, detect
from vigil.plans.tables import read_table

FAST = DetectionSettings(n_trees=60)


@pytest.fixture(scope="module")
def run(spark, small_folder):
    result = detect(read_table(spark, small_folder, "activity_daily"), FAST)
    yield result
    result.unpersist()


def test_flag_laws(run):
    s = run.scored
    n = s.count()
    flagged = s.where("predicted_anomaly = 1").count()
    assert 0 < flagged <= math.ceil(0.08 * (n - 1))
    assert s.where("predicted_anomaly = 1 AND risk_level <> 'High'").count() == 0
    assert s.where(F.col("anomaly_score") > F.lit(run.threshold)).count() == flagged


def test_labelled_anomalies_score_higher(run):
    means = dict(run.scored.groupBy("anomaly_label").agg(F.avg("anomaly_score")).collect())
    assert means[1] > means[0]


def test_training_offset_centres_scores(run):
    train = run.scored.where("anomaly_label = 0")
    share = train.where("anomaly_score > 0").count() / train.count()
    assert share == pytest.approx(0.08, abs=0.02)


def test_scores_do_not_depend_on_partitioning(spark, small_folder, run):
    other = detect(read_table(spark, small_folder, "activity_daily").repartition(5), FAST)
    a = dict(run.scored.select("record_id", "anomaly_score").collect())
    b = dict(other.scored.select("record_id", "anomaly_score").collect())
    assert a == b
    other.unpersist()


def test_metrics_row(run):
    m = run.metrics().first()
    assert m["isolation_forest_threshold"] == run.threshold
    assert m["top_suspicious_users_count"] == 10
    assert 0.0 <= m["f1_score"] <= 1.0


def test_export_detection_keeps_every_row(spark, small_folder):
    raw = read_table(spark, small_folder, "activity_export").count()
    out = jobs.detect_activity_export_job(spark, small_folder, FAST)
    assert out.count() == raw
    assert out.columns[-4:] == ["Notes", "anomaly_score", "predicted_anomaly", "risk_level"]


def test_logon_upload_detection(spark, small_folder):
    out = jobs.detect_logon_upload_job(spark, small_folder, FAST)
    n = out.count()
    assert out.select("user_id", "activity_date").distinct().count() == n
    assert out.where("predicted_anomaly = 1").count() <= math.ceil(0.08 * (n - 1))


def test_approximate_quantiles_agree_closely(spark, small_folder, run):
    approx = detect(read_table(spark, small_folder, "activity_daily"),
                    DetectionSettings(n_trees=60, approximate_quantiles=True))
    exact_flags = {r["record_id"] for r in run.scored.where("predicted_anomaly = 1").collect()}
    approx_flags = {r["record_id"] for r in approx.scored.where("predicted_anomaly = 1").collect()}
    assert len(exact_flags ^ approx_flags) <= 4
    approx.unpersist()


def test_combined_upload_detection(spark, small_folder):
    out = jobs.detect_combined_upload_job(spark, small_folder, FAST)
    n = out.count()
    assert out.select("user_id", "activity_date").distinct().count() == n
    assert out.where("predicted_anomaly = 1 AND risk_level <> 'High'").count() == 0
    assert out.where("predicted_anomaly = 1").count() <= math.ceil(0.08 * (n - 1))


def test_written_run_holds_model_and_outputs(spark, run, tmp_path):
    from vigil.plans.detect import write_detection
    paths = write_detection(run, str(tmp_path / "run"))
    import json
    nodes = spark.read.parquet(f"{paths['model']}/forest")
    assert nodes.select("tree_id").distinct().count() == 60
    model = json.loads((tmp_path / "run" / "model" / "model.json").read_text())
    assert {r["feature"] for r in model["numeric"]} == set(run.preprocessor.medians)
    assert len(model["kept_devices"]) <= 25
    metrics = json.loads((tmp_path / "run" / "metrics.json").read_text())
    assert metrics["isolation_forest_threshold"] == pytest.approx(run.threshold)
    scored = spark.read.option("header", True).csv(paths["scored"]).limit(1).first()
    assert float(scored["anomaly_score"]) == pytest.approx(run.scored.agg(F.max("anomaly_score")).first()[0])


def test_loaded_model_reproduces_scores(spark, small_folder, run, tmp_path):
    from vigil.plans.detect import write_detection
    from vigil.streaming.scoring import load_model, score_with
    paths = write_detection(run, str(tmp_path / "run"))
    model = load_model(spark, paths["model"])
    again = score_with(model, read_table(spark, small_folder, "activity_daily"))
    a = dict(run.scored.select("record_id", "anomaly_score").collect())
    b = dict(again.select("record_id", "anomaly_score").collect())
    assert a == b
    flags = dict(again.select("record_id", "predicted_anomaly").collect())
    assert flags == dict(run.scored.select("record_id", "predicted_anomaly").collect())


def test_dashboard_session_over_both_sources(spark, small_folder):
    out = jobs.dashboard_triage_job(spark, small_folder, contamination=0.1)
    rows = out.collect()
    assert {r["source"] for r in rows} == {"activity", "logon_upload"}
    for source in ("activity", "logon_upload"):
        mine = [r for r in rows if r["source"] == source]
        assert 0 < len(mine) <= 20
        assert [r["rank"] for r in mine] == sorted(r["rank"] for r in mine)
        assert all(r["anomaly_events"] >= 1 for r in mine)
        assert all(r["anomaly_pct"] == pytest.approx(100.0 * r["total_anomalies"] / r["total_records"]) for r in mine)
