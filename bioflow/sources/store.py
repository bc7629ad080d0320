"""Versioned tables and models on a shared folder, using plain Parquet.

Every write goes to a new version folder and is then recorded in an
append-only version log, which acts as the commit: readers take the newest
logged version, so a half-written version is never read and nothing is ever
overwritten or deleted.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioflow.session import new_version_id

LOG_SCHEMA = "name string, version string, path string, created_at timestamp, meta string"


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty one before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


class TableStore:
    """Named, versioned tables below ``root`` (layers such as bronze, silver, gold)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_versions"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None, meta: dict | None = None,
              fmt: str = "parquet") -> str:
        version = new_version_id()
        path = f"{self.root}/{name}/v={version}"
        writer = df.write.format(fmt).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self._log(name, version, path, meta or {})
        return path

    def _log(self, name: str, version: str, path: str, meta: dict) -> None:
        row = [(name, version, path, datetime.now(timezone.utc), json.dumps(meta, default=str, sort_keys=True))]
        # A folder for each entry: jobs that log at the same time do not disturb each other.
        self.spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.parquet(f"{self.log_path}/{version}")

    def versions(self, name: str | None = None) -> DataFrame:
        log = read_or_empty(self.spark, f"{self.log_path}/*", LOG_SCHEMA)
        return log if name is None else log.where(F.col("name") == name)

    def latest(self, name: str) -> dict | None:
        """Path, version and metadata of the newest committed version, or ``None``."""
        rows = self.versions(name).orderBy(F.col("version").desc()).limit(1).collect()
        if not rows:
            return None
        r = rows[0]
        return {"path": r["path"], "version": r["version"], "meta": json.loads(r["meta"] or "{}")}

    def read(self, name: str, fmt: str = "parquet") -> DataFrame | None:
        found = self.latest(name)
        return None if found is None else self.spark.read.format(fmt).load(found["path"])

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Append to a growing table (for example an alert or signature table)."""
        path = f"{self.root}/{name}"
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def read_appended(self, name: str, schema) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/{name}", schema)
