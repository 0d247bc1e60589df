"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.hashing import text_bytes
from vigil.llm.packing import slices
from vigil.session import run_folder


class Workspace:
    """Tables that one call of an operator writes, so that lost executors cost no recomputation.

    They lie under ``spark.checkpoint.dir``.  ``drop`` removes a table that this
    workspace wrote and that nothing reads any more; those that a returned
    DataFrame still reads stay.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self._written = spark, run_folder(spark, name), {}

    def store(self, df: DataFrame) -> DataFrame:
        """Write the rows once and return a DataFrame that reads them."""
        path = f"{self.folder}/{len(self._written)}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._written[path] = out
        return out

    def drop(self, df: DataFrame) -> None:
        """Remove a table that ``store`` returned."""
        for path, kept in list(self._written.items()):
            if kept is df:
                where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)
                self._written[path] = None


def membership_bits(df: DataFrame, key: Column, log2_bits: int = 26) -> np.ndarray:
    """A bitmap of fixed size with the bit of every key set, for skipping rows before an exact join.

    ``key`` is a well mixed long.  A set bit may be shared by other keys, so the
    join stays; the size (8 MB at 26) doesn't depend on the rows.
    """
    slot = key.bitwiseAND((1 << log2_bits) - 1) + 1
    parts = df.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros((1 << log2_bits) // 8, np.uint8)
    for row in parts.toLocalIterator():
        at = (row["part"] - 1) * 4096
        out[at:at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return out


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit keys have their bit set in a bitmap of ``membership_bits``."""
    slot = keys & np.uint64(len(bits) * 8 - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def in_parts(batches: Iterator[pa.RecordBatch], most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, one row at least, which bounds a task's memory."""
    for batch in batches:
        for low, high in slices(np.diff(text_bytes(batch.column("text"))[1]), most):
            yield batch.slice(low, high - low)
