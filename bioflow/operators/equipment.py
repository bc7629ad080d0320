"""Machine telemetry, equipment health and maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bioflow.functions.frames import as_of_literal, newest_per_key
from bioflow.functions.rules import (
    HEALTHY_SCORE, WARNING_SCORE, contains_ci, growth_phase, health_status, hours_between, is_number,
    no_filter,
)
from bioflow.operators.batches import current_batches

MAINTENANCE_TYPES = ("Preventive Maintenance", "Corrective Maintenance")
VIBRATION_LIMIT = 10.0


def equipment_health(equipment_readings: DataFrame) -> DataFrame:
    """Silver equipment layer: readings with vibration below 10, scored and banded.

    Repeats of a reading id are copies, so the vibration filter runs before
    the deduplication shuffle.
    """
    v = F.col("vibration_level")
    kept = (equipment_readings
            .select("reading_id", "sensor_timestamp", "equipment_id", "equipment_type", "runtime_hours",
                    "vibration_level")
            .where(is_number(v) & (v < VIBRATION_LIMIT))
            .dropDuplicates(["reading_id"]))
    score = F.lit(100.0) - F.lit(10.0) * v - F.col("runtime_hours") / F.lit(500.0)
    return kept.withColumn("health_score", score).withColumn("health_status", health_status(F.col("health_score")))


def _urgency_days(score):
    urgent = score < WARNING_SCORE
    return (F.when(urgent, F.lit("High")).otherwise(F.lit("Medium")),
            F.when(urgent, F.lit(7)).otherwise(F.lit(30)))


def maintenance_schedule(equipment_readings: DataFrame, as_of=None) -> DataFrame:
    """Gold predictive-maintenance table: one alert per scored reading below 85."""
    h = equipment_health(equipment_readings).where(F.col("health_score") < HEALTHY_SCORE)
    urgency, days = _urgency_days(F.col("health_score"))
    return h.select(
        F.concat(F.lit("PM-"), F.col("equipment_id"), F.lit("-"),
                 F.date_format("sensor_timestamp", "yyyyMMdd")).alias("alert_id"),
        "reading_id", "equipment_id", "equipment_type", "sensor_timestamp", "health_score",
        urgency.alias("urgency"), days.alias("recommended_maintenance_days"),
        as_of_literal(as_of).alias("alert_created"))


def equipment_risk(equipment_readings: DataFrame) -> DataFrame:
    """Per machine, health from its latest kept reading: status, urgency, failure odds, days."""
    latest = newest_per_key(equipment_health(equipment_readings), ["equipment_id"],
                            [F.col("sensor_timestamp").desc(), F.col("reading_id").desc()])
    s = F.col("health_score")
    urgency = F.when(s >= HEALTHY_SCORE, "Low").when(s >= WARNING_SCORE, "Medium").otherwise("High")
    return latest.select(
        "equipment_id", "sensor_timestamp", "health_score", "health_status",
        urgency.alias("urgency"),
        F.round((F.lit(100.0) - s) / F.lit(100.0), 2).alias("failure_probability"),
        F.when(s >= HEALTHY_SCORE, 90).when(s >= WARNING_SCORE, 30).otherwise(7).alias("recommended_days"),
        F.when(s >= HEALTHY_SCORE, 1).otherwise(3).alias("recommendation_count"))


def list_equipment(equipment: DataFrame, status=None, equipment_type=None) -> DataFrame:
    """Equipment filtered by exact status and case-insensitive type substring, by id."""
    df = equipment
    if not no_filter(status):
        df = df.where(F.col("status") == status)
    if not no_filter(equipment_type):
        df = df.where(contains_ci(F.col("equipment_type"), equipment_type))
    return df.select("equipment_id", "name", "equipment_type", "status", "location", "health_score",
                     "last_maintenance", "next_maintenance").orderBy("equipment_id")


def maintenance_alerts(equipment: DataFrame, as_of=None, severity=None) -> DataFrame:
    """One alert per machine whose recorded health score is below 85, most urgent first."""
    s = F.col("health_score")
    df = equipment.where(s < HEALTHY_SCORE).select(
        F.concat(F.lit("MA-"), F.col("equipment_id"), F.lit("-"),
                 F.date_format(as_of_literal(as_of), "yyyyMMdd")).alias("alert_id"),
        "equipment_id", F.col("name").alias("equipment_name"), "health_score",
        F.when(s < WARNING_SCORE, "Critical").otherwise("Warning").alias("severity"),
        F.when(s < WARNING_SCORE, 7).otherwise(30).alias("recommended_days"),
        F.lit(False).alias("acknowledged"))
    df = df.withColumn("message", F.format_string(
        "%s (%s) health score %.1f: schedule maintenance within %d days",
        F.col("equipment_name"), F.col("equipment_id"), F.col("health_score"), F.col("recommended_days")))
    if not no_filter(severity):
        df = df.where(F.col("severity") == severity)
    return df.orderBy(F.col("health_score").asc(), F.col("equipment_id").asc())


def equipment_history(events: DataFrame, as_of=None) -> DataFrame:
    """Per machine with events before ``as_of``: ordered maintenance history, cycles since the
    last maintenance (all cycles when there was none) and errors in the last seven days."""
    end = as_of_literal(as_of)
    ev = events.where(F.col("event_time") < end).dropDuplicates(["event_id"])
    is_maint = F.col("event_type").isin(*MAINTENANCE_TYPES)
    last = ev.groupBy("equipment_id").agg(
        F.max(F.when(is_maint, F.col("event_time"))).alias("last_maintenance"),
        F.transform(
            F.sort_array(F.collect_list(F.when(is_maint, F.struct(
                "event_time", "event_id", "event_type", "performed_by")))),
            lambda x: F.struct(x["event_time"].alias("event_time"), x["event_type"].alias("event_type"),
                               x["performed_by"].alias("performed_by"), x["event_id"].alias("event_id")),
        ).alias("maintenance_history"),
        F.count_if((F.col("event_type") == "Error")
                   & (F.col("event_time") >= end - F.make_dt_interval(F.lit(7)))).alias("errors_7d"))
    cycles = (ev.where(F.col("event_type") == "Cycle").select("equipment_id", "event_time")
              .join(last.select("equipment_id", "last_maintenance"), "equipment_id")
              .where(F.col("last_maintenance").isNull() | (F.col("event_time") > F.col("last_maintenance")))
              .groupBy("equipment_id").agg(F.count("*").alias("cycles_since_maintenance")))
    out = last.join(cycles, "equipment_id", "left")
    return out.select("equipment_id", "maintenance_history", "last_maintenance",
                      F.coalesce("cycles_since_maintenance", F.lit(0)).cast("bigint").alias("cycles_since_maintenance"),
                      "errors_7d")


def bioreactors(equipment: DataFrame) -> DataFrame:
    """Reactor rows of the equipment table (type ``Bioreactor``, ignoring case and blanks)."""
    return equipment.where(F.lower(F.trim(F.col("equipment_type"))) == "bioreactor")


def batch_at(batches: DataFrame, as_of=None) -> DataFrame:
    """Per reactor, the current batch record running at ``as_of`` (latest start, then smallest id)."""
    t = as_of_literal(as_of)
    running = current_batches(batches).where(
        (F.col("start_date") <= t) & (F.col("end_date").isNull() | (F.col("end_date") > t)))
    top = newest_per_key(running, ["bioreactor_id"], [F.col("start_date").desc(), F.col("batch_id").asc()])
    return top.select("bioreactor_id", F.col("batch_id").alias("current_batch_id"),
                      hours_between(t, F.col("start_date")).alias("culture_age_hours"))


def list_bioreactors(equipment: DataFrame, batches: DataFrame, as_of=None, site=None, status=None) -> DataFrame:
    """Reactors with status, site, volume, the batch running at ``as_of`` and its growth phase."""
    r = bioreactors(equipment)
    if not no_filter(site):
        r = r.where(F.col("location") == site)
    if not no_filter(status):
        r = r.where(F.col("status") == status)
    joined = r.select(F.col("equipment_id").alias("bioreactor_id"), "name", "status",
                      F.col("location").alias("site"), "working_volume_l").join(
        batch_at(batches, as_of), "bioreactor_id", "left")
    return joined.select("bioreactor_id", "name", "status", "site", "working_volume_l", "current_batch_id",
                         "culture_age_hours", growth_phase(F.col("culture_age_hours")).alias("phase"))


_EQUIP_HEALTH_CTE = """
WITH h AS (
  SELECT DISTINCT ON (reading_id) reading_id, sensor_timestamp, equipment_id, equipment_type, runtime_hours,
         vibration_level, 100 - 10 * vibration_level - runtime_hours / 500 AS health_score
  FROM equipment_readings
  WHERE vibration_level IS NOT NULL AND NOT isnan(vibration_level) AND vibration_level < 10)
"""

EQUIPMENT_HEALTH_SQL = _EQUIP_HEALTH_CTE + """
SELECT *, CASE WHEN health_score >= 85 THEN 'Operational' WHEN health_score >= 70 THEN 'Warning'
               ELSE 'Critical' END AS health_status
FROM h
"""

MAINTENANCE_SCHEDULE_SQL = _EQUIP_HEALTH_CTE + """
SELECT 'PM-' || equipment_id || '-' || strftime(sensor_timestamp, '%Y%m%d') AS alert_id, reading_id, equipment_id,
       equipment_type, sensor_timestamp, health_score,
       CASE WHEN health_score < 70 THEN 'High' ELSE 'Medium' END AS urgency,
       CAST(CASE WHEN health_score < 70 THEN 7 ELSE 30 END AS INTEGER) AS recommended_maintenance_days,
       TIMESTAMPTZ '2025-05-06 00:00:00+00' AS alert_created
FROM h WHERE health_score < 85
"""

EQUIPMENT_RISK_SQL = _EQUIP_HEALTH_CTE + """,
l AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY equipment_id
                                                ORDER BY sensor_timestamp DESC, reading_id DESC) = 1)
SELECT equipment_id, sensor_timestamp, health_score,
       CASE WHEN health_score >= 85 THEN 'Operational' WHEN health_score >= 70 THEN 'Warning' ELSE 'Critical' END
         AS health_status,
       CASE WHEN health_score >= 85 THEN 'Low' WHEN health_score >= 70 THEN 'Medium' ELSE 'High' END AS urgency,
       round((100 - health_score) / 100, 2) AS failure_probability,
       CAST(CASE WHEN health_score >= 85 THEN 90 WHEN health_score >= 70 THEN 30 ELSE 7 END AS INTEGER)
         AS recommended_days,
       CAST(CASE WHEN health_score >= 85 THEN 1 ELSE 3 END AS INTEGER) AS recommendation_count
FROM l
"""

LIST_EQUIPMENT_SQL = """
SELECT equipment_id, name, equipment_type, status, location, health_score, last_maintenance, next_maintenance
FROM equipment ORDER BY equipment_id
"""

EQUIPMENT_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM equipment_events
           WHERE event_time < TIMESTAMPTZ '2025-05-06 00:00:00+00'),
g AS (
  SELECT equipment_id,
         coalesce(list({'event_time': event_time, 'event_type': event_type, 'performed_by': performed_by,
               'event_id': event_id} ORDER BY event_time, event_id)
           FILTER (WHERE event_type IN ('Preventive Maintenance', 'Corrective Maintenance')), []) AS maintenance_history,
         max(event_time) FILTER (WHERE event_type IN ('Preventive Maintenance', 'Corrective Maintenance'))
           AS last_maintenance,
         CAST(count(*) FILTER (WHERE event_type = 'Error'
                AND event_time >= TIMESTAMPTZ '2025-05-06 00:00:00+00' - INTERVAL 7 DAY) AS BIGINT) AS errors_7d
  FROM e GROUP BY 1)
SELECT g.equipment_id, g.maintenance_history, g.last_maintenance,
       CAST((SELECT count(*) FROM e WHERE e.equipment_id = g.equipment_id AND e.event_type = 'Cycle'
              AND (g.last_maintenance IS NULL OR e.event_time > g.last_maintenance)) AS BIGINT)
         AS cycles_since_maintenance,
       g.errors_7d
FROM g
"""

LIST_BIOREACTORS_SQL = """
WITH cb AS (SELECT * FROM batches QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY updated_at DESC) = 1),
run AS (SELECT bioreactor_id, batch_id, start_date FROM cb
        WHERE start_date <= TIMESTAMPTZ '2025-05-06 00:00:00+00'
          AND (end_date IS NULL OR end_date > TIMESTAMPTZ '2025-05-06 00:00:00+00')
        QUALIFY row_number() OVER (PARTITION BY bioreactor_id ORDER BY start_date DESC, batch_id) = 1),
r AS (SELECT e.equipment_id AS bioreactor_id, e.name, e.status, e.location AS site, e.working_volume_l,
             run.batch_id AS current_batch_id,
             (epoch_us(TIMESTAMPTZ '2025-05-06 00:00:00+00') - epoch_us(run.start_date)) / 3.6e9 AS culture_age_hours
      FROM equipment e LEFT JOIN run ON e.equipment_id = run.bioreactor_id
      WHERE lower(trim(e.equipment_type)) = 'bioreactor')
SELECT *, CASE WHEN culture_age_hours < 24 THEN 'lag' WHEN culture_age_hours < 96 THEN 'exponential'
               WHEN culture_age_hours < 144 THEN 'stationary' WHEN culture_age_hours IS NOT NULL THEN 'death' END AS phase
FROM r
"""

MAINTENANCE_ALERTS_KEYS_SQL = """
SELECT 'MA-' || equipment_id || '-20250506' AS alert_id, equipment_id, name AS equipment_name, health_score,
       CASE WHEN health_score < 70 THEN 'Critical' ELSE 'Warning' END AS severity,
       CAST(CASE WHEN health_score < 70 THEN 7 ELSE 30 END AS INTEGER) AS recommended_days, false AS acknowledged
FROM equipment WHERE health_score < 85 ORDER BY health_score, equipment_id
"""
