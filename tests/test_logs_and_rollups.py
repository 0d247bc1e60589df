"""Raw log cleaning, user-day rollups, the batch upsert and the streaming rollup."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

# Made-up logon events for the test; e6 has an unusable date and e7 no user.
EVENTS = [
    ("e1", "01/02/2010 08:10:00", "AAA0001", "PC-2", "Logon", None, "f1"),
    ("e2", "01/02/2010 09:50:00", "AAA0001", "PC-1", "FAILED", None, "f1"),
    ("e3", "01/04/2010 09:00:00", "AAA0001", "PC-1", "Logon", None, "f2"),
    ("e4", "01/04/2010 10:00:00", "AAA0001", "PC-1", "Logoff", None, "f2"),
    ("e5", "01/04/2010 22:30:00", "BBB0002", None, "failed", 1.0, "f2"),
    ("e6", "not a date", "BBB0002", "PC-3", "Logon", None, "f2"),
    ("e7", "01/04/2010 11:00:00", None, "PC-3", "Logon", None, "f3"),
]


@pytest.mark.parametrize("text, expected", [
    ("01/06/2025 09:12:33", dt.datetime(2025, 1, 6, 9, 12, 33)),
    ("1/6/2025 9:12", dt.datetime(2025, 1, 6, 9, 12)),
    ("1/6/2025", dt.datetime(2025, 1, 6)),
    ("2025-01-06 01:02:03", dt.datetime(2025, 1, 6, 1, 2, 3)),
    ("2025-01-06T01:02:03", dt.datetime(2025, 1, 6, 1, 2, 3)),
    ("2025-1-6", dt.datetime(2025, 1, 6)),
    (" 2025-01-06 ", None),
    ("02/30/2025 10:00:00", None),
    ("13/01/2025", None),
    ("01/06/2025 24:00:00", None),
    ("N/A", None),
    ("", None),
    ("not recorded", None),
    ("2025-01-06 01:02", None),
    (None, None),
])
def test_event_time_forms(spark, text, expected):
    from vigil.functions.parsing import parse_event_time
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_event_time(F.col("t")).alias("ts")).first()["ts"] == expected


@pytest.mark.parametrize("text, expected", [
    ("3", 3.0), (" 12", 12.0), ("2.0", 2.0), ("-1.5", -1.5), ("", None), ("NA", None),
    ("null", None), ("NaN", None), ("n/a", None), ("1e3", None), ("abc", None), (None, None),
])
def test_decimal_text(spark, text, expected):
    from vigil.functions.parsing import parse_decimal
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_decimal(F.col("t")).alias("v")).first()["v"] == expected
