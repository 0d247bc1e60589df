"""CSV in and out, the activity export, column aliases, surrogate keys and blanked values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vigil.functions.ranking import asc
from vigil.operators.schema import alias_plan, assign_surrogate_keys, fill_missing_columns, resolve_aliases
from vigil.sources.synthetic import inject_nulls


def test_alias_priorities():
    assert alias_plan(["Employee", "Timestamp", "logon_hour", "files_accessed", "emails_sent", "PC", "malicious"]) == {
        "Employee": "user_id", "Timestamp": "activity_date", "logon_hour": "login_hour",
        "files_accessed": "file_access_count", "emails_sent": "email_sent_count", "PC": "device_used",
        "malicious": "anomaly_label"}
    assert alias_plan(["actor", "user", "date"]) == {"user": "user_id", "date": "activity_date"}
    assert alias_plan(["user_id", "user", "date"]) == {"date": "activity_date"}
    assert alias_plan(["User_ID"]) == {"User_ID": "user_id"}


def test_surrogate_keys(spark):
    df = spark.createDataFrame([(i * 3, None) for i in range(12000, 0, -1)], "record_id long, login_hour int")
    out = assign_surrogate_keys(df, [asc("record_id")]).orderBy("record_id").collect()
    assert out[0]["user_id"] == "U0000" and out[0]["activity_date"] == dt.datetime(2025, 1, 1)
    assert out[11999]["user_id"] == "U11999"
    assert out[11999]["activity_date"] == dt.datetime(2025, 1, 1) + dt.timedelta(hours=11999)
    assert len({r["user_id"] for r in out}) == 12000


def test_fill_missing_columns(spark):
    df = spark.createDataFrame([(1, "u", dt.datetime(2025, 1, 1, 7, 30)), (2, "u", None)],
                               "record_id long, user_id string, activity_date timestamp_ntz")
    out = fill_missing_columns(df).orderBy("record_id").collect()
    assert [r["login_hour"] for r in out] == [7, 12]
    assert out[0]["device_used"] == "unknown" and out[0]["file_access_count"] == 0.0
    assert "anomaly_label" not in out[0].asDict()


def test_inject_nulls_is_stable_and_near_rate(spark):
    df = spark.range(20000).select(F.col("id").alias("record_id"), F.lit(1.0).alias("x"), F.lit("d").alias("y"))
    a = inject_nulls(df, "record_id", ["x", "y"], 0.02, 42)
    b = inject_nulls(df.repartition(7), "record_id", ["x", "y"], 0.02, 42)
    sa = sorted(tuple(r) for r in a.collect())
    assert sa == sorted(tuple(r) for r in b.collect())
    for c in ("x", "y"):
        share = a.where(F.col(c).isNull()).count() / 20000
        assert abs(share - 0.02) < 4 * (0.02 * 0.98 / 20000) ** 0.5
    both = a.where(F.col("x").isNull() & F.col("y").isNull()).count()
    assert both < 40


def test_resolve_aliases_keeps_values(spark):
    df = spark.createDataFrame([("x", "1")], "Employee string, Notes string")
    out = resolve_aliases(df)
    assert out.columns == ["user_id", "Notes"] and out.first()["user_id"] == "x"


def test_prepare_pins_a_non_utc_session(spark):
    from vigil.session import prepare
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        prepare(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
