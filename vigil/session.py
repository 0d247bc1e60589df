"""Spark session defaults and the shared working folder.

Jobs that write intermediate tables (checkpoints, per-batch state, run
outputs) put them under the folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent, as in a local
test session, is a private temporary folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "vigil",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time keeps zone-free timestamps and calendar days stable;
    AQE coalesces small shuffles and splits skewed join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Zone names that already mean UTC, so a session using one needs no change.
UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00")


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime setting the jobs depend on to an existing session.

    Event times are zone-free; parsing and calendar days go through the
    session time zone, which is pinned to UTC, where every wall-clock time
    exists and no day is shifted.
    """
    if spark.conf.get("spark.sql.session.timeZone") not in UTC_NAMES:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset, a
    private folder is created once and registered as the checkpoint folder;
    only a local session may do so, any other raises an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().conf().get("spark.checkpoint.dir", "")
    if not root:
        root = getattr(spark.sparkContext, "_vigil_root", None)
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="vigil-")
        spark.sparkContext._vigil_root = root
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one run of a job."""
    return os.path.join(shared_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
