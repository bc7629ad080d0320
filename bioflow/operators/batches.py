"""Batch records: current versions, attribution of readings to runs, yield analytics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bioflow.functions.frames import as_of_literal, newest_per_key
from bioflow.functions.rules import (
    GROWTH_CUTS, contains_ci, growth_factor, growth_phase, hours_between, no_filter,
)
from bioflow.operators.readings import valid_readings
from bioflow.operators.rollups import reactor_profile

BATCH_STATUSES = ("In Progress", "QC Review", "QA Review", "Released", "Rejected", "On Hold")
PRODUCT_TYPES = ("Monoclonal Antibody", "Vaccine", "Insulin", "Biosimilar", "Cell Therapy")
TARGET_YIELD = 90.0


def current_batches(batches: DataFrame) -> DataFrame:
    """Newest version (greatest ``updated_at``) of every batch record."""
    return newest_per_key(batches, ["batch_id"], [F.col("updated_at").desc()])


def merge_batch_versions(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert: the newest version per batch over the stored table and new records.

    Applying the same records again, or in slices in any order, gives the same
    table, and an older version never replaces a newer one.
    """
    both = incoming if current is None else current.unionByName(incoming)
    return current_batches(both)


def predicted_yield(max_density: Column) -> Column:
    """Formula yield from peak cell density, at the expected value of its noise term."""
    return F.lit(90.0) + F.lit(5.0) * (max_density - F.lit(4.0)) + F.lit(1.5)


# ---------------------------------------------------------------------------
# Attribution of readings to the batch running on their reactor


def run_segments(current: DataFrame) -> DataFrame:
    """Split each reactor's timeline into segments with one running batch.

    Breakpoints are all batch starts and ends; inside a segment the set of
    running batches is constant, so its winner (latest start, then smallest
    batch id) holds for the whole segment.  Segments are disjoint, so a reading
    later matches at most one and no deduplication follows the join.  Batches
    are matched to segments on reactor and the UTC day of the segment start,
    so a segment meets only the batches running that day, never every batch of
    its reactor.  An open batch can own segments up to the reactor's last
    breakpoint; the segment that begins there has no end.
    """
    b = current.select("bioreactor_id", "batch_id", "start_date", "end_date")
    points = (b.select("bioreactor_id", F.col("start_date").alias("seg_start"))
              .union(b.where(F.col("end_date").isNotNull())
                     .select("bioreactor_id", F.col("end_date").alias("seg_start")))
              .where(F.col("seg_start").isNotNull())
              .distinct())
    segs = points.withColumn("seg_end", F.lead("seg_start").over(
        Window.partitionBy("bioreactor_id").orderBy("seg_start"))).withColumn("day", F.to_date("seg_start"))
    last_point = F.max(F.greatest("start_date", "end_date")).over(Window.partitionBy("bioreactor_id"))
    last = F.coalesce(F.col("end_date"), last_point)
    batch_days = b.withColumn("last", last).where(F.col("last") >= F.col("start_date")).withColumn(
        "day", F.explode(F.sequence(F.to_date("start_date"), F.to_date("last")))).drop("last")
    running = segs.join(batch_days, ["bioreactor_id", "day"]).where(
        (F.col("start_date") <= F.col("seg_start"))
        & (F.col("end_date").isNull() | (F.col("end_date") > F.col("seg_start"))))
    winners = newest_per_key(running, ["bioreactor_id", "seg_start"],
                             [F.col("start_date").desc(), F.col("batch_id").asc()])
    return winners.select("bioreactor_id", "seg_start", "seg_end", "batch_id", "start_date")


def attribute_times(events: DataFrame, time_col: str, current: DataFrame) -> DataFrame:
    """Add ``batch_id`` and ``batch_start`` of the batch running at ``time_col`` on the reactor.

    One join on reactor and UTC day, so a reactor with a large share of the
    readings spreads over as many tasks as it has days.  A segment without end
    has a row for each day up to the last day that matters, the later of today
    and the last start or end of a batch; events after that day look there.
    """
    segments = run_segments(current)
    known = current.agg(F.max(F.to_date(F.greatest("start_date", "end_date")))).first()[0]
    last_day = F.lit(max(filter(None, (known, date.today()))))
    first = F.to_date("seg_start")
    until = F.coalesce(F.to_date("seg_end"), F.greatest(last_day, first))
    days = segments.withColumn("day", F.explode(F.sequence(first, until))).alias("s")
    e = events.withColumn("_day", F.least(F.to_date(time_col), last_day)).alias("e")
    time = F.col(f"e.{time_col}")
    joined = e.join(days, (F.col("e.bioreactor_id") == F.col("s.bioreactor_id")) & (F.col("e._day") == F.col("s.day"))
                    & (time >= F.col("s.seg_start")) & (F.col("s.seg_end").isNull() | (time < F.col("s.seg_end"))), "left")
    return joined.select("e.*", "s.batch_id", F.col("s.start_date").alias("batch_start")).drop("_day")


def attributed_readings(readings: DataFrame, batches: DataFrame) -> DataFrame:
    """Valid readings with the batch running at their time and the culture age in hours."""
    attributed = attribute_times(valid_readings(readings), "sensor_timestamp", current_batches(batches))
    return attributed.withColumn("culture_age_hours", hours_between(F.col("sensor_timestamp"), F.col("batch_start")))


def attribute_readings(readings: DataFrame, batches: DataFrame) -> DataFrame:
    return attributed_readings(readings, batches).select(
        "reading_id", "sensor_timestamp", "bioreactor_id", "batch_id", "culture_age_hours")


def batch_context(flagged: DataFrame, batches: DataFrame) -> DataFrame:
    """Readings with the product and status of the batch running at their time and an expected health score.

    ``flagged`` holds readings with their specification flags, as a table or a
    stream; each row gives one row, so the result grows with the readings alone.
    """
    current = current_batches(batches)
    known = current.select("batch_id", "product_name", F.col("status").alias("batch_status"))
    landing = [c for c in ("ingested_at",) if c in flagged.columns]
    return attribute_times(flagged, "sensor_timestamp", current).join(known, "batch_id", "left").select(
        "reading_id", "sensor_timestamp", "bioreactor_id", "temperature", "ph", "dissolved_oxygen", "cell_density",
        "all_specs_met", "batch_id", "product_name", "batch_status", health_of_specs().alias("health_score"), *landing)


def growth_phases(readings: DataFrame, batches: DataFrame, cuts=GROWTH_CUTS) -> DataFrame:
    """Culture age, growth phase and growth factor of every attributed valid reading."""
    a = attribute_readings(readings, batches)
    age = F.col("culture_age_hours")
    return a.select("reading_id", "bioreactor_id", "batch_id", "culture_age_hours",
                    growth_phase(age, cuts).alias("phase"), growth_factor(age, cuts).alias("growth_factor"))


def batch_process_summary(readings: DataFrame, batches: DataFrame) -> DataFrame:
    """Per current batch, the profile of readings taken while it ran (time-aware analytics)."""
    current = current_batches(batches)
    a = attribute_times(valid_readings(readings), "sensor_timestamp", current).where(F.col("batch_id").isNotNull())
    per_batch = a.groupBy("batch_id").agg(
        F.count("*").alias("reading_count"),
        F.max("cell_density").alias("max_cell_density"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("ph").alias("avg_ph"),
        F.avg(F.col("all_specs_met").cast("int")).alias("compliance_rate"))
    out = current.select("batch_id", "bioreactor_id").join(per_batch, "batch_id", "left")
    return out.select("batch_id", "bioreactor_id",
                      F.coalesce(F.col("reading_count"), F.lit(0)).cast("bigint").alias("reading_count"),
                      "max_cell_density", "avg_temperature", "avg_ph", "compliance_rate",
                      predicted_yield(F.col("max_cell_density")).alias("predicted_yield"))


# ---------------------------------------------------------------------------
# Reactor-level joins kept as the plant defines them (every batch of the reactor)


def health_of_specs() -> Column:
    """Expected health score of a reading, by whether it meets all specifications."""
    return F.when(F.col("all_specs_met"), F.lit(97.5)).otherwise(F.lit(75.0))


def enrich_readings(readings: DataFrame, batches: DataFrame) -> DataFrame:
    """Valid readings paired with every current batch of their reactor, regardless of time."""
    valid = valid_readings(readings)
    cur = current_batches(batches).select(
        "bioreactor_id", "batch_id", "product_name", F.col("status").alias("batch_status"))
    joined = valid.join(cur, "bioreactor_id", "left")
    return joined.select(
        "reading_id", "sensor_timestamp", "bioreactor_id", "temperature", "ph", "dissolved_oxygen",
        "cell_density", "all_specs_met", "batch_id", "product_name", "batch_status",
        health_of_specs().alias("health_score"))


def batch_analytics(readings: DataFrame, batches: DataFrame, as_of=None) -> DataFrame:
    """Current batches with their reactor's all-time profile, formula yield and age in days."""
    return profiled_batches(valid_readings(readings), batches, as_of)


def profiled_batches(valid: DataFrame, batches: DataFrame, as_of=None) -> DataFrame:
    """The same from readings that are valid already, such as the silver table."""
    joined = current_batches(batches).join(reactor_profile(valid), "bioreactor_id", "left")
    return joined.select(
        "batch_id", "product_name", "start_date", "status", "bioreactor_id",
        "max_cell_density_achieved", "avg_temperature", "avg_ph", "process_compliance_rate",
        predicted_yield(F.col("max_cell_density_achieved")).alias("predicted_yield"),
        F.datediff(F.to_date(as_of_literal(as_of)), F.to_date("start_date")).alias("batch_duration_days"))


def yield_advice(readings: DataFrame, batches: DataFrame, as_of=None) -> DataFrame:
    """Whether actual yield met target, and feed advice from the predicted yield."""
    ba = batch_analytics(readings, batches, as_of)
    cur = current_batches(batches).select("batch_id", "yield_percent")
    p = F.col("predicted_yield")
    return ba.join(cur, "batch_id").select(
        "batch_id", "yield_percent", "predicted_yield",
        (F.col("yield_percent") >= TARGET_YIELD).alias("on_target"),
        F.when(p > TARGET_YIELD, F.lit("maintain_parameters")).when(p.isNotNull(), F.lit("adjust_feed")).alias("advice"))


# ---------------------------------------------------------------------------
# Listings and yield summaries


def list_batches(batches: DataFrame, status=None, product=None, limit: int = 50) -> DataFrame:
    """Current batches filtered by exact status and product-name substring, by batch id."""
    if not isinstance(limit, int) or not 1 <= limit <= 500:
        raise ValueError("limit must be an integer from 1 to 500")
    cur = current_batches(batches)
    if not no_filter(status):
        cur = cur.where(F.col("status") == status)
    if not no_filter(product):
        cur = cur.where(contains_ci(F.col("product_name"), product))
    return cur.select("batch_id", "product_name", "product_type", "status", "bioreactor_id",
                      "manufacturing_site", "start_date", "end_date", "yield_percent").orderBy("batch_id").limit(limit)


def recent_batches(batches: DataFrame, n: int = 10) -> DataFrame:
    cur = current_batches(batches)
    return (cur.select("batch_id", "product_name", "status", "bioreactor_id", "start_date", "yield_percent")
            .orderBy(F.col("start_date").desc(), F.col("batch_id").asc()).limit(n))


def _yield_measures(y: Column) -> list[Column]:
    """Yield measures over yields that are neither NULL nor zero; 0 when none qualify."""
    q = F.when(y.isNotNull() & (y != 0) & ~F.isnan(y), y)
    n = F.count(q)
    return [
        F.coalesce(F.round(F.avg(q), 1), F.lit(0.0)).alias("avg_yield"),
        F.coalesce(F.round(F.min(q), 1), F.lit(0.0)).alias("min_yield"),
        F.coalesce(F.round(F.max(q), 1), F.lit(0.0)).alias("max_yield"),
        F.count_if(q < TARGET_YIELD).alias("below_target_count"),
        F.coalesce(F.round(F.try_divide(F.lit(100.0) * F.count_if(q >= TARGET_YIELD), n), 1), F.lit(0.0)).alias("success_rate"),
    ]


def yield_trends(batches: DataFrame, as_of=None, days: int = 90, product=None) -> DataFrame:
    """One-row yield summary of current batches started in ``[as_of - days, as_of)``."""
    end = as_of_literal(as_of)
    cur = current_batches(batches).where(
        (F.col("start_date") >= end - F.make_dt_interval(F.lit(days))) & (F.col("start_date") < end))
    if not no_filter(product):
        cur = cur.where(contains_ci(F.col("product_name"), product))
    return cur.agg(F.count("*").alias("total_batches"), *_yield_measures(F.col("yield_percent")))


def site_comparison(batches: DataFrame) -> DataFrame:
    """Yield measures per site and product type, site subtotals and a grand total."""
    cur = current_batches(batches)
    agg = (cur.rollup("manufacturing_site", "product_type")
           .agg(F.grouping_id().alias("gid"), F.count("*").alias("total_batches"),
                *_yield_measures(F.col("yield_percent"))))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return agg.select("manufacturing_site", "product_type", level.cast("int").alias("level"), "total_batches",
                      "avg_yield", "min_yield", "max_yield", "below_target_count", "success_rate")


def batch_deviations(batches: DataFrame) -> DataFrame:
    """Every deviation of every current batch, with the batch's corrective-action flag."""
    cur = current_batches(batches).select(
        "batch_id", "deviations",
        F.coalesce(F.exists("deviations", lambda d: F.upper(F.trim(d["severity"])) == "MAJOR"),
                   F.lit(False)).alias("capa_required"))
    d = cur.select("batch_id", "capa_required", F.explode("deviations").alias("d"))
    return d.select("batch_id", "d.deviation_id", "d.description", "d.severity", "d.investigation_required",
                    "capa_required")


_CURRENT_CTE = """
WITH cb AS (SELECT * FROM batches QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY updated_at DESC) = 1)
"""

CURRENT_BATCHES_SQL = _CURRENT_CTE + "SELECT * FROM cb"

_VALID_FLAGGED_CTE = """
v AS (
  SELECT reading_id, sensor_timestamp, bioreactor_id, temperature, ph,
         dissolved_oxygen, cell_density, glucose, lactate,
         (temperature BETWEEN 36.9 AND 37.1) AND (ph BETWEEN 6.95 AND 7.05)
           AND (dissolved_oxygen BETWEEN 40 AND 50) AS all_specs_met
  FROM (SELECT * FROM sensor_readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) = 1) latest_copy
  WHERE coalesce(temperature BETWEEN 30 AND 42 AND NOT isnan(temperature), false)
    AND coalesce(ph BETWEEN 5 AND 9 AND NOT isnan(ph), false)
    AND coalesce(dissolved_oxygen BETWEEN 0 AND 100 AND NOT isnan(dissolved_oxygen), false))
"""

ATTRIBUTE_READINGS_SQL = _CURRENT_CTE + "," + _VALID_FLAGGED_CTE + """,
m AS (
  SELECT v.reading_id, v.sensor_timestamp, v.bioreactor_id, cb.batch_id, cb.start_date
  FROM v LEFT JOIN cb ON v.bioreactor_id = cb.bioreactor_id AND v.sensor_timestamp >= cb.start_date
       AND (cb.end_date IS NULL OR v.sensor_timestamp < cb.end_date)
  QUALIFY row_number() OVER (PARTITION BY v.reading_id ORDER BY cb.start_date DESC NULLS LAST, cb.batch_id) = 1)
SELECT reading_id, sensor_timestamp, bioreactor_id, batch_id,
       (epoch_us(sensor_timestamp) - epoch_us(start_date)) / 3.6e9 AS culture_age_hours
FROM m
"""

ENRICH_READINGS_SQL = _CURRENT_CTE + "," + _VALID_FLAGGED_CTE + """
SELECT v.reading_id, v.sensor_timestamp, v.bioreactor_id, v.temperature, v.ph, v.dissolved_oxygen,
       v.cell_density, v.all_specs_met, cb.batch_id, cb.product_name, cb.status AS batch_status,
       CASE WHEN v.all_specs_met THEN 97.5 ELSE 75.0 END AS health_score
FROM v LEFT JOIN cb ON v.bioreactor_id = cb.bioreactor_id
"""

BATCH_ANALYTICS_SQL = _CURRENT_CTE + "," + _VALID_FLAGGED_CTE + """,
p AS (SELECT bioreactor_id, max(cell_density) AS max_cell_density_achieved, avg(temperature) AS avg_temperature,
             avg(ph) AS avg_ph, avg(CAST(all_specs_met AS INTEGER)) AS process_compliance_rate
      FROM v GROUP BY 1)
SELECT cb.batch_id, cb.product_name, cb.start_date, cb.status, cb.bioreactor_id, p.max_cell_density_achieved,
       p.avg_temperature, p.avg_ph, p.process_compliance_rate,
       90 + 5 * (p.max_cell_density_achieved - 4) + 1.5 AS predicted_yield,
       CAST(DATE '2025-05-06' - CAST(timezone('UTC', cb.start_date) AS DATE) AS INTEGER) AS batch_duration_days
FROM cb LEFT JOIN p ON cb.bioreactor_id = p.bioreactor_id
"""

BATCH_PROCESS_SUMMARY_SQL = _CURRENT_CTE + "," + _VALID_FLAGGED_CTE + """,
m AS (
  SELECT v.*, cb.batch_id
  FROM v JOIN cb ON v.bioreactor_id = cb.bioreactor_id AND v.sensor_timestamp >= cb.start_date
       AND (cb.end_date IS NULL OR v.sensor_timestamp < cb.end_date)
  QUALIFY row_number() OVER (PARTITION BY v.reading_id ORDER BY cb.start_date DESC, cb.batch_id) = 1),
a AS (SELECT batch_id, count(*) AS n, max(cell_density) AS mx, avg(temperature) AS t, avg(ph) AS p,
             avg(CAST(all_specs_met AS INTEGER)) AS c FROM m GROUP BY 1)
SELECT cb.batch_id, cb.bioreactor_id, CAST(coalesce(a.n, 0) AS BIGINT) AS reading_count, a.mx AS max_cell_density,
       a.t AS avg_temperature, a.p AS avg_ph, a.c AS compliance_rate, 90 + 5 * (a.mx - 4) + 1.5 AS predicted_yield
FROM cb LEFT JOIN a ON cb.batch_id = a.batch_id
"""

LIST_BATCHES_SQL = _CURRENT_CTE + """
SELECT batch_id, product_name, product_type, status, bioreactor_id, manufacturing_site, start_date, end_date,
       yield_percent
FROM cb ORDER BY batch_id LIMIT 50
"""

RECENT_BATCHES_SQL = _CURRENT_CTE + """
SELECT batch_id, product_name, status, bioreactor_id, start_date, yield_percent
FROM cb ORDER BY start_date DESC, batch_id LIMIT 10
"""

YIELD_TRENDS_SQL = _CURRENT_CTE + """,
f AS (SELECT *, CASE WHEN yield_percent IS NOT NULL AND yield_percent <> 0 THEN yield_percent END AS q FROM cb
      WHERE start_date >= TIMESTAMPTZ '2025-05-06 00:00:00+00' - INTERVAL 90 DAY
        AND start_date < TIMESTAMPTZ '2025-05-06 00:00:00+00')
SELECT CAST(count(*) AS BIGINT) AS total_batches, coalesce(round(avg(q), 1), 0) AS avg_yield,
       coalesce(round(min(q), 1), 0) AS min_yield, coalesce(round(max(q), 1), 0) AS max_yield,
       CAST(count(*) FILTER (WHERE q < 90) AS BIGINT) AS below_target_count,
       coalesce(round(100.0 * count(*) FILTER (WHERE q >= 90) / nullif(count(q), 0), 1), 0) AS success_rate
FROM f
"""

SITE_COMPARISON_SQL = _CURRENT_CTE + """,
f AS (SELECT *, CASE WHEN yield_percent IS NOT NULL AND yield_percent <> 0 THEN yield_percent END AS q FROM cb)
SELECT manufacturing_site, product_type,
       CAST(CASE grouping(manufacturing_site, product_type) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       CAST(count(*) AS BIGINT) AS total_batches, coalesce(round(avg(q), 1), 0) AS avg_yield,
       coalesce(round(min(q), 1), 0) AS min_yield, coalesce(round(max(q), 1), 0) AS max_yield,
       CAST(count(*) FILTER (WHERE q < 90) AS BIGINT) AS below_target_count,
       coalesce(round(100.0 * count(*) FILTER (WHERE q >= 90) / nullif(count(q), 0), 1), 0) AS success_rate
FROM f GROUP BY ROLLUP (manufacturing_site, product_type)
"""

BATCH_DEVIATIONS_SQL = _CURRENT_CTE + """,
c AS (SELECT batch_id, deviations,
             coalesce(len(list_filter(deviations, lambda d: upper(trim(d.severity)) = 'MAJOR')) > 0, false) AS capa_required
      FROM cb),
e AS (SELECT batch_id, capa_required, unnest(deviations) AS d FROM c)
SELECT batch_id, d.deviation_id, d.description, d.severity, d.investigation_required, capa_required FROM e
"""

YIELD_ADVICE_SQL = """
SELECT ba.batch_id, c.yield_percent, ba.predicted_yield, c.yield_percent >= 90 AS on_target,
       CASE WHEN ba.predicted_yield > 90 THEN 'maintain_parameters'
            WHEN ba.predicted_yield IS NOT NULL THEN 'adjust_feed' END AS advice
FROM (""" + BATCH_ANALYTICS_SQL + """) ba
JOIN (""" + CURRENT_BATCHES_SQL + """) c ON ba.batch_id = c.batch_id
"""
