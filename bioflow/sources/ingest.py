"""Bronze landing: raw files or streams into typed, date-partitioned tables.

Landing runs as a Structured Streaming query with a checkpoint and a file
sink, so a stop and restart, or a rerun over files already taken, neither
loses nor repeats a row.  Text formats keep records that do not parse to the
schema, with their source text, in a separate bad-record sink.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQueryListener

from bioflow.functions.frames import as_of_literal
from bioflow.functions.rules import is_blank
from bioflow.session import use_utc

CORRUPT = "_corrupt_record"
TEXT_FORMATS = ("json", "csv")


def read_landing_stream(spark: SparkSession, source: str, schema: T.StructType, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """A stream over the files landed in folder ``source`` under a fixed schema.

    ``file_pattern`` limits the stream to matching file names.  Text formats
    also carry the raw record of each row.
    """
    use_utc(spark)
    reader = spark.readStream.format(fmt)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if fmt in TEXT_FORMATS:
        schema = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
        if fmt == "csv":
            reader = reader.option("header", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.schema(schema).load(source)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, in any file system that Spark reads, is a folder of part files."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def with_ingest_date(df: DataFrame, time_col: str = "sensor_timestamp") -> DataFrame:
    return df.withColumn("ingest_date", F.to_date(time_col))


class _Totals(StreamingQueryListener):
    """Adds up the counts of each micro-batch of a query as it ends, so that none is held."""

    def __init__(self):
        self.counts = Counter()
        self.ended: dict[str, Event] = defaultdict(Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        run, progress = str(event.progress.runId), event.progress
        self.counts[run, "batches"] += 1
        self.counts[run, "input_rows"] += progress.numInputRows or 0
        self.counts[run, "rows_dropped_by_watermark"] += sum(
            operator.numRowsDroppedByWatermark or 0 for operator in progress.stateOperators)

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()


def run_available(df: DataFrame, sink: str, checkpoint: str, partition_by: list[str] | None = None) -> dict:
    """Append everything currently available to a Parquet sink, then stop.

    Returns the summed progress counters of the run.
    """
    writer = (df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    totals = _Totals()
    df.sparkSession.streams.addListener(totals)
    try:
        query = writer.start(sink)
        query.awaitTermination()
        totals.ended[str(query.runId)].wait(timeout=60)
        return {name: totals.counts[str(query.runId), name]
                for name in ("batches", "input_rows", "rows_dropped_by_watermark")}
    finally:
        df.sparkSession.streams.removeListener(totals)


def land(spark: SparkSession, source: str, schema: T.StructType, bronze: str, checkpoint: str,
         fmt: str = "parquet", bad_records: str | None = None, time_col: str = "sensor_timestamp",
         max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> dict:
    """Land raw files into a bronze table partitioned by the UTC date of ``time_col``.

    For text input, records that fail to parse go to ``bad_records`` with their
    source text instead of being dropped.
    """
    stream = read_landing_stream(spark, source, schema, fmt, max_files_per_trigger, file_pattern)
    report = {}
    if fmt in TEXT_FORMATS:
        good = stream.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
        # The parsed fields ride along: a stream may not select the raw-record column alone.
        bad = stream.where(F.col(CORRUPT).isNotNull()).select(
            F.col(CORRUPT).alias("source_text"), F.current_timestamp().alias("rejected_at"),
            *[F.col(f.name) for f in schema.fields])
        if bad_records:
            report["bad"] = run_available(bad, bad_records, f"{checkpoint}/bad")
        stream = good
    report["bronze"] = run_available(with_ingest_date(stream, time_col), bronze, f"{checkpoint}/bronze",
                                     ["ingest_date"])
    return report


def required_batch_fields() -> list:
    """Fields a batch record must carry to be landed (text fields must not be blank)."""
    return [~is_blank(F.col(c)) for c in ("batch_id", "product_name", "bioreactor_id", "status")] + [
        F.col("start_date").isNotNull()]


def split_batch_records(batches: DataFrame, as_of=None) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected batch records; accepted rows are stamped with the load time."""
    ok = F.lit(True)
    for cond in required_batch_fields():
        ok = ok & F.coalesce(cond, F.lit(False))
    stamped = batches.withColumn("ingestion_timestamp", as_of_literal(as_of))
    accepted = stamped.where(ok).select("batch_id", "product_name", "start_date", "bioreactor_id", "status",
                                        "updated_at", "ingestion_timestamp")
    rejected = stamped.where(~ok)
    return accepted, rejected
