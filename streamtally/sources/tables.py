"""Batch readers of the landed Parquet tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one landed table at ``path`` with the fixed schema of ``name``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


class Tables:
    """The landed tables of one folder, ``<folder>/<name>.parquet`` each."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    @property
    def messages(self) -> DataFrame:
        return self.read("messages")

    @property
    def topics(self) -> DataFrame:
        return self.read("topics")

    @property
    def cells(self) -> DataFrame:
        return self.read("cells")

    @property
    def counter_exports(self) -> DataFrame:
        return self.read("counter_exports")

    @property
    def cell_families(self) -> DataFrame:
        return self.read("cell_families")

    @property
    def cell_changes(self) -> DataFrame:
        return self.read("cell_changes")

    @property
    def consumer_commits(self) -> DataFrame:
        return self.read("consumer_commits")

    @property
    def socket_lines(self) -> DataFrame:
        return self.read("socket_lines")

    @property
    def row_snapshots(self) -> DataFrame:
        return self.read("row_snapshots")
