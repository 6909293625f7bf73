"""Table sources: Parquet exports in one folder, read with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import TABLES


class TableSource:
    """Reads tables stored as ``<folder>/<name>.parquet`` (a file or a folder).

    Every read passes the table's declared schema, so Parquet never has its
    schema inferred and column pruning and filter pushdown reach the scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one exported table by name."""
    return TableSource(spark, folder).table(name)
