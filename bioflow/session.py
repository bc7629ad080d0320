"""Session settings and the shared working folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All plant times are UTC instants; windows and dates are computed in UTC.

    Tables parted by date have many folders; as many tasks as there are cores list them, not one for each.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Written tables, model versions and stream checkpoints live below it, so
    they survive the loss of any executor.  A cluster session must name the
    folder; only a single-machine (``local``) session without one gets a fresh
    scratch folder of its own.  The folder is also registered for
    ``DataFrame.checkpoint``.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def lake_root(spark: SparkSession, source_folder: str) -> str:
    """Folder for the tables derived from one source folder."""
    tag = hashlib.sha1(source_folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/bioflow/{tag}"


def new_version_id() -> str:
    """Sortable, unique id for a written table or model version."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
