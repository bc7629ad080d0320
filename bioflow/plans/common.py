"""What every job needs: the plant tables of a folder and the layer store beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioflow.session import lake_root
from bioflow.sources.store import TableStore
from bioflow.sources.tables import PlantTables

# Close of the plant data extract, used as "now" unless a job is given its own as_of.
DEFAULT_AS_OF = "2025-05-06 00:00:00"
# End of the reference period for anomaly risk scaling and start of the scoring period.
DEFAULT_FIT_END = "2025-03-01 00:00:00"


def tables(spark: SparkSession, folder: str) -> PlantTables:
    return PlantTables(spark, folder)


def store(spark: SparkSession, folder: str) -> TableStore:
    """Versioned bronze, silver, gold and model tables derived from ``folder``."""
    return TableStore(spark, lake_root(spark, folder))


def written(spark: SparkSession, folder: str, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of layer table ``name`` and continue from the written copy.

    Reading back the committed files cuts the lineage, so a lost executor
    recomputes nothing upstream of the layer.  Rows of a partition are brought
    together before they are written, in as many files as their size asks for.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    path = store(spark, folder).write(df, name, partition_by=partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def written_by_date(spark: SparkSession, folder: str, df: DataFrame, name: str, time_col: str) -> DataFrame:
    """As ``written``, with a folder for each UTC date of ``time_col`` (``event_date``), which is not returned."""
    dated = df.withColumn("event_date", F.to_date(time_col))
    return written(spark, folder, dated, name, ["event_date"]).drop("event_date")
