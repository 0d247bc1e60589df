"""An epoch-keyed change log as the sink of an update-mode streaming query.

Each micro-batch's updated rows are written to their own ``epoch=N``
folder, replacing it, so a micro-batch replayed after a restart rewrites
the same folder and nothing is applied twice.  The current table is the
latest change per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import storage


class ChangeLogWriter:
    """``foreachBatch`` target: writes a micro-batch's rows under ``epoch=<id>``."""

    def __init__(self, path: str, transform=None):
        self.path = path.rstrip("/")
        self.transform = transform

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        rows = self.transform(batch) if self.transform is not None else batch
        rows.write.mode("overwrite").parquet(f"{self.path}/epoch={int(epoch_id)}")


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str],
                empty_schema: str) -> DataFrame:
    """The most recent change per key across all epochs, in ``columns``."""
    if not storage.list_names(spark, path):
        return spark.createDataFrame([], empty_schema)
    changes = spark.read.parquet(path)
    values = [c for c in columns if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values]).select(*columns)
