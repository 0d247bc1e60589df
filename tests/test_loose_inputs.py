"""Loosely named or typed tables, exact CSV cells, uploads without counts, findings and batch names."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from vigil.__main__ import main
from vigil.operators.schema import standardize_columns
from vigil.plans import jobs
from vigil.plans.detect import DetectionSettings

FAST = DetectionSettings(n_trees=40)


# Made-up activity rows for the tests: loose names, and canonical names with US dates.
LOOSE = ["date,user,pc,activity"] + [f"2025-03-{d:02d} {8 + d % 9:02d}:15:00,user{u},PC-{u},Logon"
                                     for d in range(1, 21) for u in range(4)]
US_DATED = ["user_id,activity_date,login_hour,file_access_count,email_sent_count,device_used"] + [
    f"user{u},1/{d}/2025,{8 + d % 9},{d + u},{u},PC-{u}" for d in range(1, 21) for u in range(4)]


@pytest.mark.parametrize("lines", [LOOSE, US_DATED], ids=["loose names", "US dates"])
def test_loose_csv_is_scored_from_the_command_line(spark, tmp_path, lines):
    source = tmp_path / "activity.csv"
    source.write_text("\n".join(lines) + "\n")
    assert main(["detect", "--input", str(source), "--output", str(tmp_path / "out"), "--trees", "20"]) == 0
    scored = spark.read.option("header", True).csv(str(tmp_path / "out" / "scored"))
    assert scored.count() == len(lines) - 1
    assert scored.where("activity_date IS NULL OR user_id IS NULL").count() == 0
    report = json.loads((tmp_path / "out" / "metrics.json").read_text())
    assert "accuracy" not in report and report["detected_anomalies"] <= math.ceil(0.08 * (len(lines) - 2))


def test_tables_without_users_or_dates_get_surrogates(spark):
    df = spark.createDataFrame([("3", "x"), ("junk", "y")], "files_accessed string, Notes string").coalesce(1)
    rows = standardize_columns(df).orderBy("user_id").collect()
    assert [r["user_id"] for r in rows] == ["U0000", "U0001"]
    assert [r["file_access_count"] for r in rows] == [3.0, None]
    assert rows[1]["activity_date"] == dt.datetime(2025, 1, 1, 1)


def test_uploaded_log_scores_the_mail_rollup(spark, small_folder):
    out = jobs.detect_uploaded_log_job(spark, small_folder, FAST)
    rollup = jobs.rollup_email_user_day_job(spark, small_folder)
    mine = out.select(*rollup.columns)
    assert mine.exceptAll(rollup).count() == 0 and rollup.exceptAll(mine).count() == 0
    flagged = out.where("predicted_anomaly = 1")
    assert flagged.count() <= math.ceil(0.08 * (rollup.count() - 1))
    assert flagged.where("risk_level <> 'High'").count() == 0


def test_findings_of_a_run(spark, small_folder):
    row, = jobs.detection_findings_job(spark, small_folder, FAST).collect()
    n = spark.read.parquet(f"{small_folder}/activity_daily.parquet").count()
    assert 0 < row["anomaly_count"] <= math.ceil(0.08 * (n - 1))
    assert 0 <= row["off_hours_pct"] <= 100 and row["high_risk_users"] > 0
    assert row["top_indicator"] == row["strongest_feature"].replace("_", " ").title()


def test_blanked_values_leave_the_rest_as_it_is(spark, odd_folder):
    """Values not chosen stay, NaN included."""
    before = spark.read.parquet(f"{odd_folder}/activity_daily.parquet")
    after = jobs.inject_missing_values_job(spark, odd_folder)
    nan = F.count_if(F.isnan("session_duration_minutes"))
    had, left = before.agg(nan).first()[0], after.agg(nan).first()[0]
    assert left <= had and (had < 3 or left > 0)
    assert after.drop("device_used", "email_sent_count", "session_duration_minutes").exceptAll(
        before.select("record_id", "user_id", "activity_date", "login_hour", "file_access_count",
                      "failed_login_attempts", "anomaly_label")).count() == 0
