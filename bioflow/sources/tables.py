"""Readers for the raw plant tables stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bioflow.session import use_utc
from bioflow.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one plant table under its fixed schema.

    The schema is applied at the scan, so only the columns a query uses are
    read and filters on them are pushed into the Parquet reader.
    """
    use_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


class PlantTables:
    """Lazy access to every plant table in a folder: ``PlantTables(spark, f).batches``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        use_utc(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def register_views(self) -> None:
        """Expose every table as a temporary view of the same name for SQL use."""
        for name in TABLES:
            read_table(self.spark, self.folder, name).createOrReplaceTempView(name)
