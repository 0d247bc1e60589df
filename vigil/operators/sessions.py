"""Logon sessions: each logon paired with the logoff that ends it.

Only the very next event of the same user and machine can end a session, so
events are cut into days and each day also gets the first event of the day
after.  A service account that is always busy on one server is thus handled
a day at a time, never whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.columns import UNKNOWN_DEVICE

#: A logoff later than this after the logon doesn't belong to it.
LONGEST_HOURS = 24


def logon_sessions(events: DataFrame) -> DataFrame:
    """One row per distinct user, machine and logon time, with the session's end where it is known.

    ``events`` are clean logon events (``user``, ``pc``, ``activity``,
    ``event_ts``); activities other than Logon and Logoff are ignored, case
    doesn't matter, and a missing machine counts as ``unknown``.  A session
    ends at the earliest later logoff if that comes within a day and no other
    logon lies between; otherwise end and duration are null.  Repeated rows
    make no further session.
    """
    kind = F.lower("activity")
    place = ["user_id", "device_used", "day"]
    moments = (events.where(kind.isin("logon", "logoff"))
               .select(F.col("user").alias("user_id"), F.coalesce("pc", F.lit(UNKNOWN_DEVICE)).alias("device_used"),
                       F.to_date("event_ts").alias("day"), "event_ts", (kind == "logon").alias("on"), (kind == "logoff").alias("off"))
               .groupBy(*place, "event_ts").agg(F.max("on").alias("on"), F.max("off").alias("off")))
    first = moments.groupBy(*place).agg(F.min(F.struct("event_ts", "off")).alias("first"))
    ahead = first.select("user_id", "device_used", F.date_sub("day", 1).alias("day"), "first.event_ts", F.lit(False).alias("on"), "first.off")
    following = Window.partitionBy(*place).orderBy("event_ts")
    paired = moments.unionByName(ahead).withColumn("next", F.lead(F.struct("event_ts", "off")).over(following)).where("on")
    ends = F.col("next.off") & (F.col("next.event_ts") <= F.col("event_ts") + F.expr(f"interval {LONGEST_HOURS} hours"))
    closed = paired.withColumn("session_end", F.when(ends, F.col("next.event_ts")))
    minutes = F.expr("timestampdiff(MICROSECOND, event_ts, session_end)") / 60_000_000.0
    return closed.select("user_id", "device_used", F.col("event_ts").alias("session_start"), "session_end", minutes.alias("session_duration_minutes"))


def mean_session_durations(sessions: DataFrame) -> DataFrame:
    """Mean length of the closed sessions per user and start day, and how many sessions began; null if none closed."""
    return sessions.groupBy("user_id", F.to_date("session_start").alias("start_day")).agg(
        F.avg("session_duration_minutes").alias("session_duration_minutes"), F.count(F.lit(1)).alias("sessions"))
