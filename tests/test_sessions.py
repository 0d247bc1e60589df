"""Logon sessions on small event tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from vigil.operators.sessions import logon_sessions, mean_session_durations

SCHEMA = "user string, pc string, activity string, event_ts timestamp_ntz"
DAY = dt.datetime(2025, 3, 1)


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def found(spark, rows):
    sessions = logon_sessions(spark.createDataFrame(rows, SCHEMA))
    return sorted((r.user_id, r.device_used, r.session_start, r.session_end) for r in sessions.collect())


def test_a_second_logon_leaves_the_first_one_open(spark):
    rows = [("a", "pc", kind, at(h)) for kind, h in (("Logon", 9), ("LOGON", 10), ("Logoff", 10.5), ("logoff", 11))]
    assert found(spark, rows) == [("a", "pc", at(9), None), ("a", "pc", at(10), at(10.5))]


@pytest.mark.parametrize("end, closed", [(47.999, True), (48, True), (48.001, False), (24, False)])
def test_sessions_cross_midnight_but_last_a_day_at_most(spark, end, closed):
    rows = [("a", None, "Logon", at(24)), ("a", None, "Logoff", at(end)), ("b", None, "Logoff", at(25)), ("a", "pc", "Logoff", at(25))]
    assert found(spark, rows) == [("a", "unknown", at(24), at(end) if closed else None)]


def test_sessions_equal_a_search_through_all_events(spark):
    rng = random.Random(1)
    rows = [(rng.choice("ab"), rng.choice(["pc", None]), rng.choice(["Logon", "Logoff", "Failed", None]), at(rng.randrange(0, 400) / 2)) for _ in range(500)]
    expected = []
    for user, pc, start in {(u, p, t) for u, p, kind, t in rows if kind == "Logon"}:
        later = [(t, kind) for u, p, kind, t in rows if (u, p) == (user, pc) and t > start]
        end = min((t for t, kind in later if kind == "Logoff"), default=None)
        if end and (end - start > dt.timedelta(hours=24) or any(kind == "Logon" and t < end for t, kind in later)):
            end = None
        expected.append((user, pc or "unknown", start, end))
    assert sorted(map(str, found(spark, rows))) == sorted(map(str, expected))
    rng.shuffle(rows)
    assert sorted(map(str, found(spark, rows * 2))) == sorted(map(str, expected))


def test_mean_durations_count_closed_sessions_only(spark):
    rows = [("a", "x", "Logon", at(1)), ("a", "x", "Logoff", at(2)), ("a", "y", "Logon", at(3)), ("a", "y", "Logoff", at(6)), ("a", "z", "Logon", at(4)), ("b", "x", "Logon", at(5))]
    means = mean_session_durations(logon_sessions(spark.createDataFrame(rows, SCHEMA)))
    assert sorted((r.user_id, r.session_duration_minutes, r.sessions) for r in means.collect()) == [("a", 120.0, 3), ("b", None, 1)]
