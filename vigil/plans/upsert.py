"""Incremental maintenance of the user-day table as logon batches arrive.

Layout under one state folder:

``partials/``  per-batch partial rollups, partitioned by ``activity_day`` and
               ``source_file``; a batch always rewrites exactly its own
               partitions, so writing it again changes nothing.
``user_day/``  the user-day table, partitioned by ``batch``: for each batch the
               new state of the user-days that it touched, from the partials
               of that batch and all earlier ones.
``_commits/``  one small JSON file per applied batch (its name and touched days),
               written last.

A user-day's current row is that of the latest committed batch with one, so
committing a batch inserts or replaces just the user-days that it touched.  The
rows of many waiting batches are therefore written in one job, however many
batches there are, and become visible batch by batch.

A stop at any point leaves either a committed batch or one whose writes can
be repeated: a restart skips committed batches and writes the others'
partitions again.  Rows of uncommitted batches are never read, so a crash
mid-write cannot lose or change rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions import storage
from vigil.functions.columns import CANONICAL_COLUMNS
from vigil.operators.rollup import batch_partials, merge_partials
from vigil.session import prepare


class UserDayUpsert:
    """Applies delivered batches of clean logon events to a user-day table, in order."""

    def __init__(self, spark: SparkSession, state_folder: str):
        self.spark = prepare(spark)
        self.root = state_folder.rstrip("/")
        self.partials_path = f"{self.root}/partials"
        self.table_path = f"{self.root}/user_day"
        self.commits_path = f"{self.root}/_commits"

    def applied_batches(self) -> set[str]:
        """Names of the batches whose upsert has committed."""
        names = storage.list_names(self.spark, self.commits_path)
        return {unquote(n.removesuffix(".json")) for n in names if n.endswith(".json")}

    def stage_partials(self, events: DataFrame, batches: Sequence[str]) -> dict[str, list[str]]:
        """Write the partial rollups of ``batches`` in one pass; returns each batch's touched days.

        Partials are derived state: writing them ahead of applying a batch
        is harmless, because a table update reads only the partials of
        batches up to the one being applied.
        """
        if not batches:
            return {}
        partial = (batch_partials(events.where(F.col("source_file").isin(list(batches))))
                   .withColumn("activity_day", F.to_date("activity_date")))
        # Rows of one partition meet in few tasks, or every task would write a file to every partition.
        (partial.hint("rebalance", "source_file", "activity_day")
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("activity_day", "source_file").parquet(self.partials_path))
        pairs = (self.spark.read.schema(_STORED_PARTIALS).parquet(self.partials_path)
                     .where(F.col("source_file").isin(list(batches)))
                     .select("source_file", "activity_day").distinct().collect())
        touched: dict[str, list[str]] = {b: [] for b in batches}
        for r in pairs:
            touched[r["source_file"]].append(r["activity_day"].isoformat())
        return {b: sorted(d) for b, d in touched.items()}

    def write_changes(self, touched: dict[str, list[str]]) -> None:
        """Write, for each staged batch, the user-days it touched as they are after it."""
        days = sorted({day for some in touched.values() for day in some})
        if not days:
            return
        paths = [f"{self.partials_path}/activity_day={d}" for d in days]
        partials = self.spark.read.schema(_STORED_PARTIALS).option("basePath", self.partials_path).parquet(*paths)
        # A partial counts in its own batch and in each later one that touches the same user-day.
        touching = F.collect_set("source_file").over(Window.partitionBy("user_id", "activity_date"))
        later = F.filter("__touching", lambda b: (b >= F.col("source_file")) & b.isin(list(touched)))
        counted = partials.withColumn("__touching", touching).withColumn("batch", F.explode(later))
        (merge_partials(counted, ["batch"]).hint("rebalance", "batch")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch").parquet(self.table_path))

    def commit(self, batch: str, days: Sequence[str]) -> None:
        """Make a batch's changes part of the table."""
        record = json.dumps({"batch": batch, "days": list(days)})
        storage.write_text(self.spark, f"{self.commits_path}/{_safe(batch)}.json", record)

    def run(self, events: DataFrame, batches: Iterable[str] | None = None,
            stop_after: int | None = None) -> list[str]:
        """Apply every uncommitted batch in ascending name order; returns those applied now.

        Batches must be applied in name order, so a batch named before one
        already committed is refused.  ``stop_after`` stops after that many
        batches, as an interrupted job would.
        """
        if batches is None:
            batches = [r[0] for r in events.select("source_file").distinct().collect()]
        done = self.applied_batches()
        pending = sorted(b for b in batches if b is not None and b not in done)
        if done and pending and pending[0] < max(done):
            raise ValueError(f"batch {pending[0]} arrives after {max(done)} was applied")
        if stop_after is not None:
            pending = pending[:stop_after]
        touched = self.stage_partials(events, pending)
        self.write_changes(touched)
        for batch in pending:
            self.commit(batch, touched[batch])
        return pending

    def table(self) -> DataFrame:
        """The current user-day table in canonical columns."""
        done = self.applied_batches()
        if not done or not storage.exists(self.spark, self.table_path):
            empty = self.spark.createDataFrame([], _PARTIAL_SCHEMA)
            return merge_partials(empty)
        changes = self.spark.read.schema(_STORED_CHANGES).parquet(self.table_path).where(F.col("batch").isin(sorted(done)))
        values = [c for c in CANONICAL_COLUMNS if c not in ("user_id", "activity_date")]
        latest = changes.groupBy("user_id", "activity_date").agg(F.max_by(F.struct(*values), "batch").alias("__row"))
        return latest.select("user_id", "activity_date", "__row.*").select(*CANONICAL_COLUMNS)


_PARTIAL_SCHEMA = ("source_file string, user_id string, activity_date timestamp_ntz, batch_hour double, "
                   "batch_failed bigint, batch_device string, batch_label double, batch_files double, "
                   "batch_emails bigint")
# Declared, so that batch names made of digits aren't read as numbers.
_STORED_PARTIALS = _PARTIAL_SCHEMA + ", activity_day date"
_STORED_CHANGES = ("user_id string, activity_date timestamp_ntz, login_hour int, file_access_count double, "
                   "email_sent_count double, device_used string, session_duration_minutes double, "
                   "failed_login_attempts double, anomaly_label int, batch string")


def _safe(name: str) -> str:
    """A batch name as a file name; different names stay different."""
    return quote(name, safe="")
