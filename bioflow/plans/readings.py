"""Reactor reading jobs: silver validation, quarantine, lookups and hourly and windowed rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioflow.operators import messages as M
from bioflow.operators import probes as P
from bioflow.operators import readings as R
from bioflow.operators import reconciliation as C
from bioflow.operators import rollups as U
from bioflow.plans.common import DEFAULT_AS_OF, store, tables, written, written_by_date


CHECKED_TABLE, SUMMARY_TABLE = "silver_checked_readings", "silver_daily_summaries"


def check_readings(spark: SparkSession, folder: str, raw: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Write ``raw`` once, checked and parted by validity and date; return its silver and quarantine parts."""
    checked = written(spark, folder, R.checked_readings(raw, as_of), CHECKED_TABLE, ["valid", "event_date"])
    return R.valid_rows(checked), R.rejected_rows(checked)


def newest_layers(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The silver and quarantine parts as last written; they are written first if there are none."""
    checked = store(spark, folder).read(CHECKED_TABLE)
    if checked is None:
        return check_readings(spark, folder, tables(spark, folder).sensor_readings, DEFAULT_AS_OF)
    checked = checked.withColumn("valid", F.col("valid").cast("boolean"))
    return R.valid_rows(checked), R.rejected_rows(checked)


def valid_readings(spark: SparkSession, folder: str, from_silver: bool) -> DataFrame:
    """Valid readings from the newest silver layer, or worked out anew from the raw table."""
    return newest_layers(spark, folder)[0] if from_silver else R.valid_readings(tables(spark, folder).sensor_readings)


def validate_sensor_readings(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver readings table; rows failing a drop rule go to the quarantine table, not lost."""
    return check_readings(spark, folder, tables(spark, folder).sensor_readings, as_of)[0]


def quarantine_readings(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quarantine table of rejected readings; the failure count per rule is written beside it."""
    quarantined = check_readings(spark, folder, tables(spark, folder).sensor_readings, as_of)[1]
    store(spark, folder).write(R.rule_failure_counts(quarantined), "quarantine_rule_counts")
    return quarantined


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, whether silver and quarantine hold every landed reading once; rows that differ are written as a table."""
    raw = tables(spark, folder).sensor_readings
    differences = C.layer_differences(raw, *newest_layers(spark, folder))
    # Written as grouped: folders for rows that differ would need one more shuffle of all rows.
    counted = written(spark, folder, differences.withColumn("differs", F.expr("missing + unexpected > 0")),
                      "layer_differences")
    return C.layer_reconciliation(counted)


def spec_flags(spark: SparkSession, folder: str) -> DataFrame:
    return R.spec_flags(tables(spark, folder).sensor_readings)


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    return R.dedupe_readings(tables(spark, folder).sensor_readings)


def latest_readings(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return R.latest_readings(tables(spark, folder).sensor_readings, as_of)


def current_status(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return R.current_status(tables(spark, folder).sensor_readings, as_of)


def sensor_history(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, hours: int = 24,
                   bioreactor_id: str | None = None) -> DataFrame:
    """Trailing readings before ``as_of``, of one reactor or (by default) of every reactor."""
    return R.sensor_history(tables(spark, folder).sensor_readings, as_of, hours, bioreactor_id)


def late_arrivals(spark: SparkSession, folder: str, delay_minutes: float = 60.0) -> DataFrame:
    return R.late_arrivals(tables(spark, folder).sensor_readings, delay_minutes)


def excursions(spark: SparkSession, folder: str) -> DataFrame:
    return R.excursions(tables(spark, folder).sensor_readings)


def hourly_metrics(spark: SparkSession, folder: str, from_silver: bool = False) -> DataFrame:
    """Gold hourly reactor table."""
    hours = U.hourly_metrics(valid_readings(spark, folder, from_silver))
    return written_by_date(spark, folder, hours, "gold_hourly_metrics", "hour_start")


def contamination_risk(spark: SparkSession, folder: str, from_silver: bool = False) -> DataFrame:
    """Gold 30-minute contamination risk table."""
    windows = U.contamination_risk(valid_readings(spark, folder, from_silver))
    return written_by_date(spark, folder, windows, "gold_contamination_risk", "window_start")


def data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly raw-data quality monitoring table."""
    return written(spark, folder, U.data_quality(tables(spark, folder).sensor_readings), "monitor_data_quality")


def reactor_profile(spark: SparkSession, folder: str, from_silver: bool = False) -> DataFrame:
    return U.reactor_profile(valid_readings(spark, folder, from_silver))


def probe_bursts(spark: SparkSession, folder: str, gap_seconds: int = 300) -> DataFrame:
    return P.probe_bursts(tables(spark, folder).sensor_readings, gap_seconds)


def parameter_percentiles(spark: SparkSession, folder: str, from_date: str | None = None,
                          to_date: str | None = None) -> DataFrame:
    """Percentiles of a range of days from the daily summaries, which are written first if there are none."""
    summaries = store(spark, folder).read(SUMMARY_TABLE)
    if summaries is None:
        summaries = summarize_days(spark, folder)
    return P.parameter_percentiles(summaries, from_date, to_date)


def summarize_days(spark: SparkSession, folder: str) -> DataFrame:
    """Daily summaries of each reactor's process parameters, anew from the raw table."""
    daily = P.daily_summaries(tables(spark, folder).sensor_readings)
    return written(spark, folder, daily, SUMMARY_TABLE, ["event_date"])


def landed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Controller messages with typed readings; the unreadable ones are also written to a table of their own."""
    parsed = written(spark, folder, M.landed_payloads(tables(spark, folder).device_messages), "bronze_device_messages",
                     ["readable"])
    unreadable = parsed.where("not readable").select("message_id", "received_at", "unreadable_payload")
    store(spark, folder).write(unreadable, "bronze_unreadable_messages")
    return parsed


def reading_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return R.reading_coverage(tables(spark, folder).sensor_readings)
