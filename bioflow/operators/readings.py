"""Reactor readings: silver validation, quarantine, deduplication and lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bioflow.functions.frames import as_of_literal, newest_per_key
from bioflow.functions.rules import (
    AGITATION_SPEC, DROP_RULES, PROCESS_SPEC, failed_rule_names, in_range, passes_drop_rules,
    spec_flag_columns,
)
from bioflow.sources.schemas import READING_VALUES


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Each ``reading_id`` once: its most recently landed copy, landing metadata dropped.

    Redeliveries normally repeat a reading with equal values; when they do
    not, the latest landed copy wins, so every reading id has exactly one
    version and the valid and quarantined sets partition the reading ids.
    Planned as a top-1 per key, computed partially before the shuffle.
    """
    return newest_per_key(readings, ["reading_id"], [F.col("ingested_at").desc()]).select(*READING_VALUES)


def with_spec_flags(df: DataFrame) -> DataFrame:
    return df.withColumns(spec_flag_columns(PROCESS_SPEC))


def checked_readings(readings: DataFrame, as_of=None) -> DataFrame:
    """Every distinct reading with the names of the drop rules it fails, its process-spec flags and its UTC date.

    ``valid_rows`` and ``rejected_rows`` are the two parts of this table.
    """
    checked = with_spec_flags(distinct_readings(readings)).withColumns({
        "validation_timestamp": as_of_literal(as_of), "failed_rules": failed_rule_names(DROP_RULES)})
    return checked.withColumn("valid", F.size("failed_rules") == 0).withColumn("event_date", F.to_date("sensor_timestamp"))


def valid_rows(checked: DataFrame) -> DataFrame:
    return checked.where("valid").drop("failed_rules", "valid", "event_date")


def rejected_rows(checked: DataFrame) -> DataFrame:
    return checked.where("not valid").select("reading_id", "sensor_timestamp", "bioreactor_id", "temperature", "ph",
                                             "dissolved_oxygen", "failed_rules")


def valid_readings(readings: DataFrame) -> DataFrame:
    """The distinct readings that pass the three drop rules, with the process-spec flags."""
    return with_spec_flags(distinct_readings(readings).where(passes_drop_rules(DROP_RULES)))


def validate_sensor_readings(readings: DataFrame, as_of=None) -> DataFrame:
    """Silver reading layer: valid readings with spec flags and the validation time."""
    return valid_readings(readings).withColumn("validation_timestamp", as_of_literal(as_of))


def spec_flags(readings: DataFrame) -> DataFrame:
    """Every distinct reading flagged against the tight process specification."""
    flagged = with_spec_flags(distinct_readings(readings))
    return flagged.select("reading_id", "bioreactor_id", "sensor_timestamp", "within_spec_temp",
                          "within_spec_ph", "within_spec_do", "all_specs_met")


def quarantine_readings(readings: DataFrame) -> DataFrame:
    return rejected_rows(checked_readings(readings))


def rule_failure_counts(quarantine: DataFrame) -> DataFrame:
    """Number of quarantined readings failing each rule (every rule listed, zero included)."""
    counts = {name: F.count_if(F.array_contains("failed_rules", name)) for name, *_ in DROP_RULES}
    wide = quarantine.agg(*[c.alias(n) for n, c in counts.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in counts)
    return wide.selectExpr(f"stack({len(counts)}, {stack}) as (rule, failed_count)")


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One reading per reactor and time: the latest landed, then the greatest reading id."""
    return newest_per_key(readings, ["bioreactor_id", "sensor_timestamp"],
                          [F.col("ingested_at").desc(), F.col("reading_id").desc()]).select(
        *READING_VALUES, "ingested_at")


def latest_readings(readings: DataFrame, as_of=None) -> DataFrame:
    """The newest reading of every reactor (greatest time, then greatest reading id)."""
    src = readings if as_of is None else readings.where(F.col("sensor_timestamp") < as_of_literal(as_of))
    latest = newest_per_key(src.select(*READING_VALUES), ["bioreactor_id"],
                            [F.col("sensor_timestamp").desc(), F.col("reading_id").desc()])
    return latest.select("bioreactor_id", "reading_id", "sensor_timestamp", "temperature", "ph",
                         "dissolved_oxygen", "agitation_rpm", "pressure", "cell_density",
                         "viable_cell_count", "glucose", "lactate")


def current_status(readings: DataFrame, as_of=None) -> DataFrame:
    """Latest reading per reactor with a spec check per parameter and an overall status."""
    latest = latest_readings(readings, as_of)
    temp_ok = in_range(F.col("temperature"), 36.9, 37.1)
    ph_ok = in_range(F.col("ph"), 6.95, 7.05)
    do_ok = in_range(F.col("dissolved_oxygen"), 40.0, 50.0)
    agit_ok = in_range(F.col("agitation_rpm"), *AGITATION_SPEC)
    return latest.select(
        "bioreactor_id", "sensor_timestamp",
        "temperature", temp_ok.alias("temperature_in_spec"),
        "ph", ph_ok.alias("ph_in_spec"),
        "dissolved_oxygen", do_ok.alias("do_in_spec"),
        "agitation_rpm", agit_ok.alias("agitation_in_spec"),
        "cell_density", "viable_cell_count",
        F.when(temp_ok & ph_ok & do_ok, F.lit("Operational")).otherwise(F.lit("Warning")).alias("status"),
    )


def sensor_history(readings: DataFrame, as_of, hours: int = 24, bioreactor_id: str | None = None) -> DataFrame:
    """Readings in ``[as_of - hours, as_of)``, oldest first; ``hours`` must be 1 to 168."""
    if not isinstance(hours, int) or not 1 <= hours <= 168:
        raise ValueError("hours must be an integer from 1 to 168")
    end = as_of_literal(as_of)
    start = end - F.make_dt_interval(F.lit(0), F.lit(hours))
    src = readings
    if bioreactor_id is not None:
        src = src.where(F.col("bioreactor_id") == bioreactor_id)
    window = src.where((F.col("sensor_timestamp") >= start) & (F.col("sensor_timestamp") < end))
    return distinct_readings(window).orderBy("sensor_timestamp", "reading_id")


def late_arrivals(readings: DataFrame, delay_minutes: float = 60.0) -> DataFrame:
    """Per reactor and day, readings whose first landing came later than ``delay``."""
    landing = F.struct("ingested_at", "sensor_timestamp", "bioreactor_id")
    first = (readings.groupBy("reading_id").agg(F.min_by(landing, F.col("ingested_at")).alias("first"))
             .select("reading_id", "first.*"))
    delay = (F.unix_micros("ingested_at") - F.unix_micros("sensor_timestamp")) / F.lit(6e7)
    per_day = (first.withColumn("delay_min", delay)
               .groupBy("bioreactor_id", F.to_date("sensor_timestamp").alias("reading_date"))
               .agg(F.count_if(F.col("delay_min") > delay_minutes).alias("late_count"),
                    F.count("*").alias("total_count"),
                    F.max(F.when(F.col("delay_min") > delay_minutes, F.col("delay_min"))).alias("max_delay_minutes")))
    return per_day.where(F.col("late_count") > 0).select(
        "bioreactor_id", "reading_date", "late_count", "total_count", "max_delay_minutes")


def reading_coverage(readings: DataFrame) -> DataFrame:
    """Per reactor and UTC day: readings, active clock hours, first and last reading and the longest silence.

    A probe that goes silent shows as few active hours or a long gap before
    its hourly metrics look wrong.  Silence since an earlier day counts on the
    day it ends, and on every day without readings that it spans, which gets a
    row of its own.  Readings are ordered inside a reactor-day; only the daily
    rows are ordered over a reactor's whole history.
    """
    r = (distinct_readings(readings).select("reading_id", "bioreactor_id", "sensor_timestamp")
         .withColumn("reading_date", F.to_date("sensor_timestamp")))
    w = Window.partitionBy("bioreactor_id", "reading_date").orderBy("sensor_timestamp", "reading_id")
    ts = F.col("sensor_timestamp")

    def minutes(later: Column, earlier: Column) -> Column:
        return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(6e7)

    daily = (r.withColumn("gap", minutes(ts, F.lag(ts).over(w))).groupBy("bioreactor_id", "reading_date")
             .agg(F.count("*").alias("reading_count"),
                  F.count_distinct(F.date_trunc("hour", ts)).alias("active_hours"),
                  F.min(ts).alias("first_reading"), F.max(ts).alias("last_reading"), F.max("gap").alias("gap")))
    before = F.lag("last_reading").over(Window.partitionBy("bioreactor_id").orderBy("reading_date"))
    days = F.sequence(F.coalesce(F.date_add(F.to_date("before"), 1), F.col("reading_date")), F.col("reading_date"))
    spanned = (daily.withColumn("before", before).withColumn("silence", minutes(F.col("first_reading"), F.col("before")))
               .withColumn("day", F.explode(days)))
    read = F.col("day") == F.col("reading_date")
    return spanned.select(
        "bioreactor_id", F.col("day").alias("reading_date"),
        *[F.when(read, F.col(c)).otherwise(0).alias(c) for c in ("reading_count", "active_hours")],
        *[F.when(read, F.col(c)).alias(c) for c in ("first_reading", "last_reading")],
        F.greatest("silence", F.when(read, F.col("gap"))).alias("max_gap_minutes"))


# Specification per excursion parameter: (parameter, low, high).
EXCURSION_SPECS = (("temperature", 36.9, 37.1), ("ph", 6.95, 7.05), ("dissolved_oxygen", 40.0, 50.0))


def excursions(readings: DataFrame, bucket: str = "hour") -> DataFrame:
    """Maximal runs of consecutive out-of-spec valid readings per reactor and parameter."""
    minutes = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(6e7)
    return excursion_runs(valid_readings(readings), bucket).select(
        "bioreactor_id", "parameter", "start_time", "end_time", "reading_count", minutes.alias("duration_minutes"), "peak_value")


def excursion_runs(valid: DataFrame, bucket: str = "hour") -> DataFrame:
    """The excursions of valid readings, with how far the peak is out of specification.

    ``from_first`` and ``to_last`` tell whether a run has its reactor's first
    and last reading, and so may go on in readings before or after these.

    Readings are first split by reactor and UTC time ``bucket``
    (an hour by default), so a reactor holding a large share of all rows
    still spreads over many tasks.  Runs are found inside each bucket; runs
    touching a bucket edge are then stitched on the much smaller table of
    edge runs.  A bucket that begins in specification has a row there too, so
    that a run's neighbours are the rows before and after it.
    """
    day = F.date_trunc(bucket, "sensor_timestamp")
    # Dealt out here, so that only the readings travel and not what is worked out from them.
    valid = (valid.select("bioreactor_id", "sensor_timestamp", "reading_id", *[name for name, *_ in EXCURSION_SPECS])
             .repartition("bioreactor_id", day).withColumn("day", day))
    whole_w = Window.partitionBy("bioreactor_id", "day")
    day_w = whole_w.orderBy("sensor_timestamp", "reading_id")
    so_far = day_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def check(parameter: str, low: float, high: float) -> Column:
        value = F.col(parameter)
        inside = value.between(low, high)
        return F.struct(F.lit(parameter).alias("parameter"), value.alias("value"), (~inside).alias("out"),
                        F.greatest(low - value, value - high).alias("distance"),
                        F.sum(F.when(inside, 1).otherwise(0)).over(so_far).alias("breaks"))

    # All parameters share one ordered pass; only readings out of a specification, and the first of a bucket, get a
    # row per parameter.
    checks = valid.select("bioreactor_id", "day", "sensor_timestamp", "reading_id",
                          F.row_number().over(day_w).alias("pos"), F.count("*").over(whole_w).alias("day_rows"),
                          F.array(*[check(*spec) for spec in EXCURSION_SPECS]).alias("checks"))
    marked = checks.withColumn("c", F.explode(F.filter("checks", lambda c: c["out"] | (F.col("pos") == 1)))).select(
        "bioreactor_id", "day", "sensor_timestamp", "reading_id", "pos", "day_rows", "c.*")
    peak_order = F.struct(F.col("distance"), -F.unix_micros("sensor_timestamp"), -F.col("reading_id"))
    local = (marked
             .groupBy("bioreactor_id", "parameter", "day", "breaks", "out")
             .agg(F.min("sensor_timestamp").alias("start_time"),
                  F.max("sensor_timestamp").alias("end_time"),
                  F.count("*").alias("reading_count"),
                  F.max_by("value", peak_order).alias("peak_value"),
                  F.max_by("distance", peak_order).alias("peak_distance"),
                  F.max_by("sensor_timestamp", peak_order).alias("peak_time"),
                  F.min("pos").alias("first_pos"),
                  (F.max("pos") == F.max("day_rows")).alias("touches_end")))
    # Runs touching no bucket edge are whole episodes.  Only rows at an edge
    # (at most two per reactor, parameter and bucket) are stitched, so the
    # ordered pass below grows with the number of buckets, not of readings.
    touches_start = F.col("first_pos") == 1
    edge = touches_start | F.col("touches_end")
    inner = local.where(~edge).select("bioreactor_id", "parameter", "start_time", "end_time", "reading_count",
                                      "peak_value", "peak_distance", F.lit(False).alias("from_first"),
                                      F.lit(False).alias("to_last"))
    in_order = Window.partitionBy("bioreactor_id", "parameter").orderBy("day", "first_pos")
    # Buckets without a reactor or a time have no neighbours.
    placed = F.col("bioreactor_id").isNotNull() & F.col("day").isNotNull()
    linked = local.where(edge).withColumns({
        "prev_day": F.when(placed, F.lag("day").over(in_order)), "next_day": F.when(placed, F.lead("day").over(in_order)),
        "prev_open": F.lag(F.col("out") & F.col("touches_end")).over(in_order)})
    continues = touches_start & F.col("prev_day").isNotNull() & F.col("prev_open")
    run_w = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stitched = linked.withColumn("episode", F.sum(F.when(continues, 0).otherwise(1)).over(run_w)).where("out")
    joined = (stitched.groupBy("bioreactor_id", "parameter", "episode")
              .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
                   F.sum("reading_count").alias("reading_count"),
                   F.max_by("peak_value", F.struct(F.col("peak_distance"), -F.unix_micros("peak_time")))
                   .alias("peak_value"),
                   F.max("peak_distance").alias("peak_distance"),
                   F.bool_or(touches_start & F.col("prev_day").isNull()).alias("from_first"),
                   F.bool_or(F.col("touches_end") & F.col("next_day").isNull()).alias("to_last"))
              .drop("episode"))
    return inner.unionByName(joined)


VALIDATE_SENSOR_READINGS_SQL = """
WITH r AS (
  SELECT reading_id, sensor_timestamp, bioreactor_id, temperature, ph,
         dissolved_oxygen, agitation_rpm, pressure, cell_density, viable_cell_count, glucose, lactate
  FROM (SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) = 1) latest_copy
), v AS (
  SELECT * FROM r
  WHERE coalesce(temperature BETWEEN 30 AND 42 AND NOT isnan(temperature), false)
    AND coalesce(ph BETWEEN 5 AND 9 AND NOT isnan(ph), false)
    AND coalesce(dissolved_oxygen BETWEEN 0 AND 100 AND NOT isnan(dissolved_oxygen), false)
)
SELECT *, temperature BETWEEN 36.9 AND 37.1 AS within_spec_temp,
       ph BETWEEN 6.95 AND 7.05 AS within_spec_ph,
       dissolved_oxygen BETWEEN 40 AND 50 AS within_spec_do,
       (temperature BETWEEN 36.9 AND 37.1) AND (ph BETWEEN 6.95 AND 7.05)
         AND (dissolved_oxygen BETWEEN 40 AND 50) AS all_specs_met,
       TIMESTAMPTZ '2025-05-06 00:00:00+00' AS validation_timestamp
FROM v
"""

SPEC_FLAGS_SQL = """
WITH r AS (SELECT reading_id, bioreactor_id, sensor_timestamp, temperature, ph,
                  dissolved_oxygen FROM (SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) = 1) latest_copy)
SELECT reading_id, bioreactor_id, sensor_timestamp,
  coalesce(temperature BETWEEN 36.9 AND 37.1 AND NOT isnan(temperature), false) AS within_spec_temp,
  coalesce(ph BETWEEN 6.95 AND 7.05 AND NOT isnan(ph), false) AS within_spec_ph,
  coalesce(dissolved_oxygen BETWEEN 40 AND 50 AND NOT isnan(dissolved_oxygen), false) AS within_spec_do,
  coalesce(temperature BETWEEN 36.9 AND 37.1 AND NOT isnan(temperature), false)
    AND coalesce(ph BETWEEN 6.95 AND 7.05 AND NOT isnan(ph), false)
    AND coalesce(dissolved_oxygen BETWEEN 40 AND 50 AND NOT isnan(dissolved_oxygen), false) AS all_specs_met
FROM r
"""

QUARANTINE_READINGS_SQL = """
WITH r AS (SELECT reading_id, sensor_timestamp, bioreactor_id, temperature, ph,
                  dissolved_oxygen FROM (SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) = 1) latest_copy),
f AS (
  SELECT *, list_filter([
      CASE WHEN NOT coalesce(temperature BETWEEN 30 AND 42 AND NOT isnan(temperature), false) THEN 'valid_temperature' END,
      CASE WHEN NOT coalesce(ph BETWEEN 5 AND 9 AND NOT isnan(ph), false) THEN 'valid_ph' END,
      CASE WHEN NOT coalesce(dissolved_oxygen BETWEEN 0 AND 100 AND NOT isnan(dissolved_oxygen), false) THEN 'valid_do' END
    ], lambda x: x IS NOT NULL) AS failed_rules
  FROM r)
SELECT * FROM f WHERE len(failed_rules) > 0
"""

DEDUPE_READINGS_SQL = """
SELECT reading_id, sensor_timestamp, bioreactor_id, temperature, ph, dissolved_oxygen, agitation_rpm,
       pressure, cell_density, viable_cell_count, glucose, lactate, ingested_at
FROM sensor_readings
QUALIFY row_number() OVER (PARTITION BY bioreactor_id, sensor_timestamp
                           ORDER BY ingested_at DESC, reading_id DESC) = 1
"""

LATEST_READINGS_SQL = """
SELECT bioreactor_id, reading_id, sensor_timestamp, temperature, ph, dissolved_oxygen, agitation_rpm,
       pressure, cell_density, viable_cell_count, glucose, lactate
FROM sensor_readings
WHERE sensor_timestamp < TIMESTAMPTZ '2025-05-06 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY bioreactor_id ORDER BY sensor_timestamp DESC, reading_id DESC) = 1
"""

CURRENT_STATUS_SQL = """
WITH l AS (""" + LATEST_READINGS_SQL + """),
f AS (SELECT *,
  coalesce(temperature BETWEEN 36.9 AND 37.1 AND NOT isnan(temperature), false) AS t_ok,
  coalesce(ph BETWEEN 6.95 AND 7.05 AND NOT isnan(ph), false) AS p_ok,
  coalesce(dissolved_oxygen BETWEEN 40 AND 50 AND NOT isnan(dissolved_oxygen), false) AS d_ok,
  coalesce(agitation_rpm BETWEEN 115 AND 125, false) AS a_ok FROM l)
SELECT bioreactor_id, sensor_timestamp, temperature, t_ok AS temperature_in_spec, ph, p_ok AS ph_in_spec,
       dissolved_oxygen, d_ok AS do_in_spec, agitation_rpm, a_ok AS agitation_in_spec, cell_density,
       viable_cell_count, CASE WHEN t_ok AND p_ok AND d_ok THEN 'Operational' ELSE 'Warning' END AS status
FROM f
"""

SENSOR_HISTORY_SQL = """
SELECT reading_id, sensor_timestamp, bioreactor_id, temperature, ph,
       dissolved_oxygen, agitation_rpm, pressure, cell_density, viable_cell_count, glucose, lactate
FROM (SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) = 1) latest_copy
WHERE sensor_timestamp >= TIMESTAMPTZ '2025-05-06 00:00:00+00' - INTERVAL 24 HOUR
  AND sensor_timestamp < TIMESTAMPTZ '2025-05-06 00:00:00+00'
"""

LATE_ARRIVALS_SQL = """
WITH f AS (
  SELECT reading_id, min(ingested_at) AS ingested_at, arg_min(sensor_timestamp, ingested_at) AS sensor_timestamp,
         arg_min(bioreactor_id, ingested_at) AS bioreactor_id
  FROM sensor_readings GROUP BY reading_id),
d AS (SELECT *, (epoch_us(ingested_at) - epoch_us(sensor_timestamp)) / 6e7 AS delay_min FROM f)
SELECT bioreactor_id, CAST(timezone('UTC', sensor_timestamp) AS DATE) AS reading_date,
       CAST(count(*) FILTER (WHERE delay_min > 60) AS BIGINT) AS late_count,
       CAST(count(*) AS BIGINT) AS total_count,
       max(delay_min) FILTER (WHERE delay_min > 60) AS max_delay_minutes
FROM d GROUP BY 1, 2 HAVING count(*) FILTER (WHERE delay_min > 60) > 0
"""

EXCURSIONS_SQL = """
WITH r AS (
  SELECT reading_id, sensor_timestamp, bioreactor_id, temperature, ph, dissolved_oxygen
  FROM (SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) = 1) latest_copy
  WHERE coalesce(temperature BETWEEN 30 AND 42 AND NOT isnan(temperature), false)
    AND coalesce(ph BETWEEN 5 AND 9 AND NOT isnan(ph), false)
    AND coalesce(dissolved_oxygen BETWEEN 0 AND 100 AND NOT isnan(dissolved_oxygen), false)),
l AS (
  SELECT bioreactor_id, sensor_timestamp, reading_id, 'temperature' AS parameter, temperature AS value, 36.9 AS lo, 37.1 AS hi FROM r
  UNION ALL SELECT bioreactor_id, sensor_timestamp, reading_id, 'ph', ph, 6.95, 7.05 FROM r
  UNION ALL SELECT bioreactor_id, sensor_timestamp, reading_id, 'dissolved_oxygen', dissolved_oxygen, 40, 50 FROM r),
m AS (
  SELECT *, NOT (value BETWEEN lo AND hi) AS out_spec, greatest(lo - value, value - hi) AS dist,
         sum(CASE WHEN value BETWEEN lo AND hi THEN 1 ELSE 0 END)
           OVER (PARTITION BY bioreactor_id, parameter ORDER BY sensor_timestamp, reading_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM l)
SELECT bioreactor_id, parameter, min(sensor_timestamp) AS start_time, max(sensor_timestamp) AS end_time,
       CAST(count(*) AS BIGINT) AS reading_count,
       (epoch_us(max(sensor_timestamp)) - epoch_us(min(sensor_timestamp))) / 6e7 AS duration_minutes,
       arg_max(value, (dist, -epoch_us(sensor_timestamp), -reading_id)) AS peak_value
FROM m WHERE out_spec GROUP BY bioreactor_id, parameter, grp
"""

READING_COVERAGE_SQL = """
WITH r AS (SELECT reading_id, bioreactor_id, sensor_timestamp FROM sensor_readings
           QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) = 1),
d AS (SELECT *, CAST(timezone('UTC', sensor_timestamp) AS DATE) AS reading_date FROM r),
g AS (SELECT *, (epoch_us(sensor_timestamp) - epoch_us(lag(sensor_timestamp) OVER (
                  PARTITION BY bioreactor_id, reading_date ORDER BY sensor_timestamp, reading_id))) / 6e7 AS gap
      FROM d),
day AS (
  SELECT bioreactor_id, reading_date, count(*) AS n, count(DISTINCT date_trunc('hour', sensor_timestamp)) AS hours,
         min(sensor_timestamp) AS first, max(sensor_timestamp) AS last, max(gap) AS gap
  FROM g GROUP BY 1, 2),
spell AS (
  SELECT *, lag(reading_date) OVER reactor AS day_before,
         (epoch_us(first) - epoch_us(lag(last) OVER reactor)) / 6e7 AS silence
  FROM day WINDOW reactor AS (PARTITION BY bioreactor_id ORDER BY reading_date)),
silent AS (
  SELECT bioreactor_id, silence, CAST(unnest(generate_series(
           CAST(day_before + 1 AS TIMESTAMP), CAST(reading_date - 1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS reading_date
  FROM spell WHERE reading_date > day_before + 1)
SELECT bioreactor_id, reading_date, CAST(n AS BIGINT) AS reading_count, CAST(hours AS BIGINT) AS active_hours,
       first AS first_reading, last AS last_reading, greatest(gap, silence) AS max_gap_minutes
FROM spell
UNION ALL
SELECT bioreactor_id, reading_date, 0, 0, NULL, NULL, silence FROM silent
"""
