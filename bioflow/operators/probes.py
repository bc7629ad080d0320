"""How reactor probes report: bursts of readings, and daily summaries that answer percentiles of any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bioflow.functions.rules import is_number
from bioflow.operators.readings import distinct_readings, valid_readings

SUMMARY_PARAMETERS = ("temperature", "ph", "dissolved_oxygen", "cell_density", "glucose", "lactate")
PERCENTILES = {"p05": 0.05, "p50": 0.50, "p95": 0.95}
#: Size of a quantile sketch: ranks are right within 1 % however many days are merged, at a few kilobytes a day.
SKETCH_SIZE = 400


def probe_bursts(readings: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Bursts of readings per reactor, with the silence before each.

    A reading ``gap_seconds`` or more after the one before it opens a new burst.
    Session windows find the bursts inside each UTC day, so a reactor with a
    large share of the readings spreads over as many tasks as days.  Only the
    first and last times of each day are then ordered over a reactor's history,
    to join bursts that cross midnight.
    """
    r = distinct_readings(readings).select("bioreactor_id", "sensor_timestamp").withColumn(
        "day", F.to_date("sensor_timestamp"))
    # The time of a session ends one microsecond early: readings exactly a gap apart are in different bursts.
    gap = f"{gap_seconds * 1_000_000 - 1} microseconds"
    bursts = r.groupBy("bioreactor_id", "day", F.session_window("sensor_timestamp", gap)).agg(
        F.min("sensor_timestamp").alias("start"), F.max("sensor_timestamp").alias("end"), F.count("*").alias("readings"))

    inside = Window.partitionBy("bioreactor_id", "day").orderBy("start")
    earlier = Window.partitionBy("bioreactor_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    width = F.lit(gap_seconds * 1_000_000)

    def silence(since: str):
        return F.unix_micros("start") - F.unix_micros(since)

    # A day's first burst goes on from the day before if it starts in time; all others are bursts of their own.
    ordered = bursts.withColumn("since", F.lag("end").over(inside))
    days = ordered.groupBy("bioreactor_id", "day").agg(
        F.min("start").alias("start"), F.max("end").alias("last_end"),
        F.max(F.when(F.col("since").isNotNull(), F.col("start"))).alias("last_own")).withColumn(
        "day_before", F.max("last_end").over(earlier)).withColumn(
        "goes_on", F.coalesce(silence("day_before") < width, F.lit(False))).withColumn(
        "last_own", F.coalesce("last_own", F.when(~F.col("goes_on"), F.col("start"))))
    days = days.select("bioreactor_id", "day", "day_before", "goes_on", F.max("last_own").over(earlier).alias("open_burst"))
    placed = (ordered.join(days, ["bioreactor_id", "day"])
              .withColumn("first", F.col("since").isNull()).withColumn("since", F.coalesce("since", "day_before"))
              .withColumn("goes_on", F.col("first") & F.col("goes_on"))
              .withColumn("burst_start", F.when(F.col("goes_on"), F.col("open_burst")).otherwise(F.col("start"))))
    return placed.groupBy("bioreactor_id", "burst_start").agg(
        F.max("end").alias("burst_end"), F.sum("readings").alias("reading_count"),
        F.max(F.when(~F.col("goes_on"), silence("since"))).alias("silence")).select(
        "bioreactor_id", "burst_start", "burst_end", "reading_count",
        ((F.unix_micros("burst_end") - F.unix_micros("burst_start")) / F.lit(1e6)).alias("duration_seconds"),
        (F.col("silence") / F.lit(6e7)).alias("silence_minutes"))


def daily_summaries(readings: DataFrame) -> DataFrame:
    """Per reactor, UTC day and process parameter: count, least and greatest value and a quantile sketch.

    All parameters are summed up in one pass over the valid readings, before
    they are shuffled.  NULL and NaN count for nothing.
    """
    def summary(parameter: str):
        value = F.when(is_number(F.col(parameter)), F.col(parameter))
        return F.struct(F.lit(parameter).alias("parameter"), F.count(value).alias("value_count"),
                        F.min(value).alias("min_value"), F.max(value).alias("max_value"),
                        F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"))

    daily = valid_readings(readings).groupBy("bioreactor_id", F.to_date("sensor_timestamp").alias("event_date")).agg(
        F.array(*map(summary, SUMMARY_PARAMETERS)).alias("summaries"))
    return daily.select("bioreactor_id", "event_date", F.explode("summaries").alias("summary")).select(
        "bioreactor_id", "summary.*", "event_date").where("value_count > 0")


def parameter_percentiles(summaries: DataFrame, from_date: str | None = None, to_date: str | None = None) -> DataFrame:
    """Percentiles per reactor and parameter over the UTC days from ``from_date`` to ``to_date``, both included.

    Only the summaries of those days are read.  Counts and extremes are exact;
    percentiles are values that stand within 3 % of the asked rank.
    """
    if from_date is not None:
        summaries = summaries.where(F.col("event_date") >= F.to_date(F.lit(from_date)))
    if to_date is not None:
        summaries = summaries.where(F.col("event_date") <= F.to_date(F.lit(to_date)))
    merged = summaries.groupBy("bioreactor_id", "parameter").agg(
        F.sum("value_count").alias("value_count"), F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("bioreactor_id", "parameter", "value_count", "min_value", "max_value", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in PERCENTILES.items()])


PROBE_BURSTS_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) reading_id, bioreactor_id, sensor_timestamp AS ts
           FROM sensor_readings ORDER BY reading_id, ingested_at DESC),
g AS (SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER w) AS gap FROM r
      WINDOW w AS (PARTITION BY bioreactor_id ORDER BY ts, reading_id)),
b AS (SELECT *, sum(CASE WHEN gap < 300000000 THEN 0 ELSE 1 END) OVER (
        PARTITION BY bioreactor_id ORDER BY ts, reading_id ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT bioreactor_id, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS reading_count,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds,
       max(CASE WHEN gap >= 300000000 THEN gap END) / 6e7 AS silence_minutes
FROM b GROUP BY bioreactor_id, burst
"""
