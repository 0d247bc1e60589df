"""The bulk-upload path on a small, loosely named log the test writes as CSV."""

from __future__ import annotations

import datetime as dt

import pytest

# Made-up raw events: e6 has no usable date and e7 no user.
LOG = """id,date,user,pc,activity,attachments
e1,01/02/2010 08:10:00,AAA0001,PC-2,Logon,1
e2,01/02/2010 09:50:00,AAA0001,PC-1,FAILED,2
e3,01/04/2010 09:00:00,AAA0001,PC-1,Logon,0
e4,01/04/2010 10:00:00,AAA0001,PC-1,Logoff,
e5,01/04/2010 22:30:00,BBB0002,,failed,4
e6,not a date,BBB0002,PC-3,Logon,9
e7,01/04/2010 11:00:00,,PC-3,Logon,9
"""


@pytest.fixture()
def log_path(tmp_path):
    path = tmp_path / "log.csv"
    path.write_text(LOG)
    return str(path)


def rows(df):
    return {(r["user_id"], r["activity_date"].date().isoformat()): r for r in df.collect()}


def test_command_line_detect(spark, tmp_path):
    from vigil.__main__ import main
    path = tmp_path / "activity.csv"
    lines = ["record_id,user_id,activity_date,login_hour,file_access_count,email_sent_count,device_used,anomaly_label"]
    # Made-up activity rows: twelve users over ten days, user U3 busy at night.
    for i in range(120):
        u, d = i % 12, i // 12
        if u == 3:
            hour, files, emails, label = 2, 90 + d, 40 + d % 3, 1
        else:
            hour, files, emails, label = 8 + (u * 7 + d * 3) % 4, 15 + (u * 5 + d * 11) % 12, 5 + (u * 3 + d * 7) % 9, 0
        lines.append(f"{i},U{u},2025-01-{d + 1:02d} 00:00:00,{hour},{files},{emails},laptop,{label}")
    path.write_text("\n".join(lines) + "\n")
    out = tmp_path / "out"
    assert main(["detect", "--input", str(path), "--output", str(out), "--trees", "30", "--master", "local[2]"]) == 0
    top = spark.read.option("header", True).csv(str(out / "top_users")).first()
    assert top["user_id"] == "U3"


def test_export_rollup_laws(spark, small_folder):
    from pyspark.sql import functions as F
    from vigil.plans import jobs
    out = jobs.rollup_activity_export_job(spark, small_folder)
    n = out.count()
    assert out.select("user_id", "activity_date").distinct().count() == n
    assert out.where(F.col("user_id").isNull()).count() == 0
    export = jobs.ingest_activity_export_job(spark, small_folder)
    usable = export.where(F.col("activity_date").isNotNull() & F.col("user_id").isNotNull())
    want = usable.agg(F.sum(F.coalesce("email_sent_count", F.lit(1.0)))).first()[0]
    assert out.agg(F.sum("email_sent_count")).first()[0] == pytest.approx(want)
