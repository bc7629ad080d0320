"""Landing and refresh jobs: bronze tables from raw files, and the whole raw-to-gold refresh."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioflow.operators import batches as B
from bioflow.operators import equipment as E
from bioflow.operators import rollups as U
from bioflow.plans.batches import CURRENT_TABLE
from bioflow.plans.common import DEFAULT_AS_OF, store, tables, written, written_by_date
from bioflow.plans.readings import check_readings
from bioflow.sources.ingest import is_folder, land, required_batch_fields, split_batch_records
from bioflow.sources.schemas import EQUIPMENT_READINGS, SENSOR_READINGS
from bioflow.sources.tables import table_path

# Layer tables that a refresh writes at the same time.
WRITERS = 4


def _land(spark: SparkSession, folder: str, name: str, schema, source: str | None, fmt: str) -> DataFrame:
    """Land the files of folder ``source`` (default: the raw table of ``folder``) into bronze ``name``.

    A raw table may be one file or a folder of part files.

    The bronze folder and the stream checkpoint are fixed per source folder, so
    a rerun over files already landed appends nothing.
    """
    root = store(spark, folder).root
    bronze = f"{root}/bronze/{name}"
    pattern = None
    if not source:
        if is_folder(spark, table_path(folder, name)):
            source = table_path(folder, name)
        else:
            pattern = table_path("", name).lstrip("/")
    land(spark, source or folder, schema, bronze, f"{root}/_checkpoints/bronze_{name}", fmt,
         bad_records=f"{root}/bronze/{name}_unparsed", file_pattern=pattern)
    columns = [f.name for f in schema.fields] + ["ingest_date"]
    return spark.read.parquet(bronze).select(*columns)


def ingest_sensor_readings(spark: SparkSession, folder: str, source: str | None = None,
                           fmt: str = "parquet") -> DataFrame:
    """Bronze reactor readings, partitioned by the UTC date of ``sensor_timestamp``."""
    return _land(spark, folder, "sensor_readings", SENSOR_READINGS, source, fmt)


def ingest_equipment_readings(spark: SparkSession, folder: str, source: str | None = None,
                              fmt: str = "parquet") -> DataFrame:
    """Bronze machine telemetry, partitioned by the UTC date of ``sensor_timestamp``."""
    return _land(spark, folder, "equipment_readings", EQUIPMENT_READINGS, source, fmt)


def _append_new(spark: SparkSession, folder: str, records: DataFrame, name: str) -> None:
    """Append the batch records that table ``name`` does not hold yet, so a rerun repeats none."""
    s = store(spark, folder)
    same = [c for c in records.columns if c != "ingestion_timestamp"]
    held = s.read_appended(name, records.schema).select(F.xxhash64(*same).alias("_hash"), F.col("batch_id").alias("_id"))
    fresh = records.join(held, (F.xxhash64(*same) == F.col("_hash")) & records["batch_id"].eqNullSafe(F.col("_id")),
                         "left_anti")
    s.append(fresh, name)


def ingest_batch_records(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Append accepted batch records to the bronze batch table and rejected ones to their own table."""
    accepted, rejected = split_batch_records(tables(spark, folder).batches, as_of)
    _append_new(spark, folder, rejected, "bronze_batches_rejected")
    _append_new(spark, folder, accepted, "bronze_batches")
    return accepted


def medallion_refresh(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Land, validate, enrich and aggregate: every layer table rebuilt from the bronze landing.

    Returns one row per written table with its layer and row count.
    """
    raw = tables(spark, folder)
    readings = ingest_sensor_readings(spark, folder).drop("ingest_date")
    telemetry = ingest_equipment_readings(spark, folder).drop("ingest_date")
    ingest_batch_records(spark, folder, as_of)
    # Rejected records lack required fields; the silver batch layer keeps the accepted versions.
    complete = F.lit(True)
    for cond in required_batch_fields():
        complete = complete & F.coalesce(cond, F.lit(False))
    batches = raw.batches.where(complete)

    silver, quarantine = check_readings(spark, folder, readings, as_of)
    merged = B.merge_batch_versions(store(spark, folder).read(CURRENT_TABLE), batches)
    current = written(spark, folder, merged, CURRENT_TABLE)
    # The other layers do not need each other, so they are written side by side.
    layers = {
        ("silver", "batch_context"): (B.batch_context(silver, current), "sensor_timestamp"),
        ("silver", "equipment_health"): (E.equipment_health(telemetry), "sensor_timestamp"),
        ("gold", "hourly_metrics"): (U.hourly_metrics(silver), "hour_start"),
        ("gold", "contamination_risk"): (U.contamination_risk(silver), "window_start"),
        ("gold", "batch_analytics"): (B.profiled_batches(silver, current, as_of), None),
        ("gold", "maintenance_schedule"): (E.maintenance_schedule(telemetry, as_of), None),
        ("monitor", "data_quality"): (U.data_quality(readings), None),
    }

    def write(item) -> DataFrame:
        (layer, name), (df, time_col) = item
        if time_col:
            return written_by_date(spark, folder, df, f"{layer}_{name}", time_col)
        return written(spark, folder, df, f"{layer}_{name}")

    with ThreadPoolExecutor(WRITERS) as pool:
        made = dict(zip(layers, pool.map(inheritable_thread_target(spark)(write), layers.items())))
    out = {("bronze", "sensor_readings"): readings, ("bronze", "equipment_readings"): telemetry,
           ("silver", "readings"): silver, ("silver", "quarantine"): quarantine, ("silver", "current_batches"): current,
           **made}
    rows = [(layer, name, int(df.count())) for (layer, name), df in out.items()]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint").withColumn(
        "refreshed_at", F.lit(None).cast("timestamp") if as_of is None else F.to_timestamp(F.lit(as_of)))
