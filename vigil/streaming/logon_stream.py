"""The user-day logon rollup kept current while raw events stream in.

The rollup is Spark's own stateful streaming aggregation: the exact median
hour and most frequent machine keep their buffers (at most one entry per
distinct hour or machine of a user-day) in the state store, and the
checkpoint lets a restarted query continue where it stopped.  By default
no watermark is set, so a row is never dropped for lateness, however late
it arrives, and the state holds one small entry per user-day; a stated
maximum lateness switches to a watermarked daily window whose state Spark
evicts.  Rows without a usable time or user go to a quarantine sink from
the same stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.functions.columns import CANONICAL_COLUMNS, UNKNOWN_DEVICE
from vigil.operators.rollup import logon_events, rollup_user_day
from vigil.session import prepare
from vigil.sources import raw_logs
from vigil.streaming.changelog import ChangeLogWriter, latest_rows

ROLLUP_SCHEMA = ("user_id string, activity_date timestamp_ntz, login_hour int, file_access_count double, "
                 "email_sent_count double, device_used string, session_duration_minutes double, "
                 "failed_login_attempts double, anomaly_label int")


@dataclass(frozen=True)
class StreamLayout:
    """Where a streaming job keeps its outputs and checkpoints."""
    root: str

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def read_logon_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw logon rows as a stream from Parquet files arriving under ``path``."""
    reader = spark.readStream.schema(raw_logs.LOGON_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_quarantine(parsed: DataFrame, layout: StreamLayout, trigger: dict | None = None) -> StreamingQuery:
    """Append rows without a usable time or user, with the reason, to the quarantine."""
    bad = raw_logs.quarantined_rows(parsed)
    writer = (bad.writeStream.format("parquet").outputMode("append")
                 .option("path", layout.quarantine)
                 .option("checkpointLocation", layout.checkpoint("quarantine")))
    return _trigger(writer, trigger).start()


def bounded_rollup(events: DataFrame, max_lateness: str) -> DataFrame:
    """The user-day rollup with state bounded by a watermark on event time.

    Events are grouped by user and a one-day event-time window, whose start
    is the activity date; once the watermark (the latest event time seen
    minus ``max_lateness``) passes a day's end, Spark drops that day's state.
    Events older than the watermark when they arrive are not counted, so
    this suits collectors with a guaranteed delivery delay.
    """
    # Watermarks need a zone-aware time; in the UTC session it is the same instant.
    timed = events.withColumn("__event_time", F.col("event_ts").cast("timestamp"))
    grouped = (timed.withWatermark("__event_time", max_lateness)
                    .groupBy(F.col("user_id"), F.window("__event_time", "1 day").alias("__day")).agg(
        F.median(F.hour("event_ts")).alias("__hour"),
        F.coalesce(F.sum("attachments"), F.lit(0.0)).alias("file_access_count"),
        F.coalesce(F.sum("is_email"), F.lit(0)).cast("double").alias("email_sent_count"),
        F.mode(F.coalesce(F.col("pc"), F.lit(UNKNOWN_DEVICE)), True).alias("device_used"),
        F.coalesce(F.sum("is_failed"), F.lit(0)).cast("double").alias("failed_login_attempts"),
        F.max("label").alias("__label")))
    return grouped.select(
        "user_id", F.col("__day.start").cast("timestamp_ntz").alias("activity_date"),
        F.bround("__hour", 0).cast("int").alias("login_hour"), "file_access_count", "email_sent_count",
        "device_used", F.lit(None).cast("double").alias("session_duration_minutes"),
        "failed_login_attempts", F.col("__label").try_cast("int").alias("anomaly_label"))


def start_logon_rollup(raw_stream: DataFrame, root: str, trigger: dict | None = None,
                       transform=None, max_lateness: str | None = None) -> list[StreamingQuery]:
    """Start the quarantine and the rollup queries over a raw logon stream.

    The rollup runs in update mode: every micro-batch emits the full
    current rollup of the user-days it changed, which the change log
    records under the micro-batch's epoch.  ``transform`` may turn those
    rows into something else first (for example scores).  By default no
    row is ever dropped for lateness and state keeps one entry per
    user-day; ``max_lateness`` (such as ``"11 days"``) bounds the state
    instead (see :func:`bounded_rollup`).
    """
    prepare(raw_stream.sparkSession)
    layout = StreamLayout(root.rstrip("/"))
    parsed = raw_logs.parse_logon(raw_stream)
    quarantine = start_quarantine(parsed, layout, trigger)
    events = logon_events(raw_logs.kept_rows(parsed, raw_logs.LOGON_COLUMNS))
    rollup = bounded_rollup(events, max_lateness) if max_lateness else rollup_user_day(events)
    writer = (rollup.writeStream.outputMode("update")
                    .option("checkpointLocation", layout.checkpoint("rollup"))
                    .foreachBatch(ChangeLogWriter(layout.changes, transform)))
    return [quarantine, _trigger(writer, trigger).start()]


def run_to_completion(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger to finish."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def current_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The user-day table as of the last completed micro-batch."""
    return latest_rows(spark, StreamLayout(root.rstrip("/")).changes, ["user_id", "activity_date"],
                       CANONICAL_COLUMNS, ROLLUP_SCHEMA)
