"""Silver and gold layers kept up to date from newly landed rows.

Each micro-batch stores its new rows by UTC date, works out again only the dates
that they touch, and writes those dates as a new load.  A small table of loads
is written last: it names the newest load of every date, so readers never see a
half-finished run, and a run that is repeated after a failure adds nothing twice.
Nothing is overwritten or deleted, and a row may land any time after its date.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bioflow.functions.frames import newest_per_key
from bioflow.operators import equipment as E
from bioflow.operators import readings as R
from bioflow.operators import rollups as U
from bioflow.operators.batches import current_batches
from bioflow.sources.ingest import read_landing_stream
from bioflow.sources.schemas import BATCHES, EQUIPMENT_READINGS, SENSOR_READINGS
from bioflow.sources.store import read_or_empty

LOADS = "number bigint, load string, event_date date"
# Read by layers that are built from raw rows without repeats.
ONCE = "once"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"
DATED = [T.StructField("load", T.StringType()), T.StructField("event_date", T.DateType())]


@dataclass(frozen=True)
class Layer:
    """An operator ``(rows, as_of)``, the column that dates its result, and the layer it reads (none: raw rows)."""

    build: Callable[[DataFrame, object], DataFrame]
    time: str
    reads: str | None = None


@dataclass(frozen=True)
class Source:
    """A raw table, the column that dates its rows, and its layers in the order in which they are written.

    ``once`` frees the raw rows of repeats, as the layers that read ``ONCE``
    would each do for themselves.
    ``moving_key`` names the key of records whose newer version may carry
    another date; their stored versions are then compared over all dates.
    """

    schema: T.StructType
    time: str
    layers: dict[str, Layer]
    once: Callable[[DataFrame], DataFrame] | None = None
    moving_key: str | None = None

    def layer_schema(self, spark: SparkSession, name: str | None) -> T.StructType:
        if name in (None, ONCE):
            return self.schema
        layer = self.layers[name]
        return layer.build(spark.createDataFrame([], self.layer_schema(spark, layer.reads)), None).schema


SOURCES = {
    "sensor_readings": Source(SENSOR_READINGS, "sensor_timestamp", {
        "validate_sensor_readings": Layer(R.validate_sensor_readings, "sensor_timestamp", ONCE),
        "quarantine_readings": Layer(lambda raw, as_of: R.quarantine_readings(raw), "sensor_timestamp", ONCE),
        "hourly_metrics": Layer(lambda valid, as_of: U.hourly_metrics(valid), "hour_start",
                                "validate_sensor_readings"),
        "contamination_risk": Layer(lambda valid, as_of: U.contamination_risk(valid), "window_start",
                                    "validate_sensor_readings"),
        "data_quality": Layer(lambda raw, as_of: U.data_quality(raw), "hour_start"),
    }, once=lambda raw: newest_per_key(raw, ["reading_id"], [F.col("ingested_at").desc()])),
    "equipment_readings": Source(EQUIPMENT_READINGS, "sensor_timestamp", {
        "equipment_health": Layer(lambda raw, as_of: E.equipment_health(raw), "sensor_timestamp", ONCE),
        "maintenance_schedule": Layer(E.maintenance_schedule, "sensor_timestamp", ONCE),
    }, once=E.equipment_health),
    "batches": Source(BATCHES, "start_date", {
        "current_batches": Layer(lambda raw, as_of: current_batches(raw), "start_date"),
    }, moving_key="batch_id"),
}


def _write_dated(df: DataFrame, time: str, path: str, load: str) -> None:
    """Write rows by date; the hint gathers each date into few files and splits a date that is too large."""
    dated = df.withColumn("event_date", F.to_date(time)).hint("rebalance", "event_date")
    dated.write.partitionBy("event_date").parquet(f"{path}/load={load}")


def _read_dated(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_or_empty(spark, path, T.StructType(schema.fields + DATED))


def _dates(written: DataFrame) -> list[date | None]:
    """The dates of a written load, from the names of its folders, so that none of its rows are read."""
    names = {path.rpartition("/event_date=")[2].partition("/")[0] for path in written.inputFiles()}
    return [None if name == NO_DATE else date.fromisoformat(name) for name in names]


def _of_loads(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Rows of the given loads; these few go to the rows, as a shuffle would bring all rows of a load into one task."""
    return rows.join(F.broadcast(loads), loads.columns, "left_semi")


def _refresh(source: Source, home: str, as_of) -> Callable[[DataFrame, int], None]:

    def run(landed: DataFrame, number: int) -> None:
        spark = landed.sparkSession
        loads = read_or_empty(spark, f"{home}/loads", LOADS)
        if not loads.where(F.col("number") == number).isEmpty():
            return  # finished before, but stopped ahead of the stream's own checkpoint
        load = f"{number:012d}-{uuid.uuid4().hex[:8]}"
        _write_dated(landed, source.time, f"{home}/landed", load)
        finished = loads.select("load").union(spark.createDataFrame([(load,)], "load string")).distinct()
        stored = _of_loads(_read_dated(spark, f"{home}/landed", source.schema), finished)
        # One value per calendar day, used to read only those days' folders.
        if source.moving_key:
            touched = stored.join(stored.where(F.col("load") == load).select(source.moving_key), source.moving_key, "left_semi")
            dates = [row["event_date"] for row in touched.select("event_date").distinct().collect()]
        else:
            dates = _dates(_read_dated(spark, f"{home}/landed/load={load}", source.schema))
        if not dates:
            return
        rows = stored if source.moving_key else stored.where(F.col("event_date").isin(dates))
        inputs = {None: rows.select(*source.schema.names)}
        if source.once:
            # Kept parted by reading id, so that the layers built from them neither read nor shuffle the raw rows again.
            inputs[ONCE] = source.once(inputs[None]).persist(StorageLevel.DISK_ONLY)
        try:
            for name, layer in source.layers.items():
                fresh = layer.build(inputs[layer.reads], as_of)
                path = f"{home}/layers/{name}"
                _write_dated(fresh.where(F.to_date(layer.time).isin(dates)), layer.time, path, load)
                inputs[name] = spark.read.schema(fresh.schema).parquet(f"{path}/load={load}").select(*fresh.columns)
        finally:
            if source.once:
                inputs[ONCE].unpersist()
        (spark.createDataFrame([(number, load, day) for day in dates], LOADS).coalesce(1)
         .write.mode("append").parquet(f"{home}/loads"))

    return run


def refresh_layers(spark: SparkSession, name: str, landing: str, root: str, as_of=None, fmt: str = "parquet",
                   max_files: int | None = None) -> None:
    """Bring the layers of raw table ``name`` up to date with the files landed since the last run.

    Raw rows, layers, loads and the stream's checkpoint live below ``root``.
    All copies of a reading carry the same time, so its date holds them all.
    """
    stream = read_landing_stream(spark, landing, SOURCES[name].schema, fmt, max_files)
    (stream.writeStream.foreachBatch(_refresh(SOURCES[name], f"{root}/{name}", as_of)).trigger(availableNow=True)
     .option("checkpointLocation", f"{root}/{name}/checkpoint").start().awaitTermination())


def read_layer(spark: SparkSession, root: str, layer: str) -> DataFrame:
    """The current rows of a layer with their ``event_date``: of every date, those of its newest load."""
    name = next(n for n, source in SOURCES.items() if layer in source.layers)
    schema = SOURCES[name].layer_schema(spark, layer)
    newest = (read_or_empty(spark, f"{root}/{name}/loads", LOADS)
              .groupBy("event_date").agg(F.max("load").alias("load")))
    rows = _read_dated(spark, f"{root}/{name}/layers/{layer}", schema)
    return _of_loads(rows, newest).select(*schema.names, "event_date")


def layer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows per layer and date, and the readings that they stand for."""
    parts = []
    for layer in [layer for source in SOURCES.values() for layer in source.layers]:
        rows = read_layer(spark, root, layer)
        counted = next((c for c in ("reading_count", "total_records") if c in rows.columns), None)
        readings = F.sum(counted) if counted else F.lit(None)
        parts.append(rows.groupBy(F.lit(layer).alias("layer"), "event_date").agg(
            F.count("*").alias("row_count"), readings.cast("bigint").alias("reading_count")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
