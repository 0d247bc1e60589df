"""Reading the activity tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.session import prepare


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` (a Parquet dataset) inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    prepare(spark)
    return spark.read.parquet(table_path(folder, name))
