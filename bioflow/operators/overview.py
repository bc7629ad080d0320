"""Plant overview: one-row KPIs and one state document per reactor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bioflow.functions.frames import as_of_literal, side_by_side
from bioflow.functions.rules import growth_phase
from bioflow.operators.alerts import HIGH_RISK, distinct_alerts
from bioflow.operators.batches import current_batches, predicted_yield
from bioflow.operators.equipment import MAINTENANCE_TYPES, batch_at, bioreactors, equipment_risk
from bioflow.operators.readings import current_status, valid_readings

ATTENTION_SCORE = 80.0


def plant_kpis(batches: DataFrame, equipment: DataFrame, readings: DataFrame) -> DataFrame:
    """Running batches, mean yield, machines needing attention, operational reactors, latest density.

    Every part is a global aggregate of one row, folded side by side into the result row.
    """
    cur = current_batches(batches).agg(
        F.count_if(F.col("status") == "In Progress").alias("in_progress_batches"),
        F.avg("yield_percent").alias("avg_yield"))
    machines = equipment.agg(F.count_if(F.col("health_score") < ATTENTION_SCORE).alias("machines_attention"))
    reactors = current_status(readings).agg(
        F.count_if(F.col("status") == "Operational").alias("operational_reactors"))
    density = (readings.where(F.col("cell_density").isNotNull())
               .agg(F.max_by("cell_density", F.struct("sensor_timestamp", "reading_id", "ingested_at"))
                    .alias("latest_cell_density")))
    return side_by_side(cur, machines, reactors, density).select(
        "in_progress_batches", "avg_yield", "machines_attention", "operational_reactors", "latest_cell_density")


def reactor_snapshot(equipment: DataFrame, events: DataFrame, readings: DataFrame, batches: DataFrame,
                     alerts: DataFrame, equipment_readings: DataFrame, as_of=None) -> DataFrame:
    """One nested state document per reactor at ``as_of``.

    Each part is reduced to one row per reactor before the joins, so the
    document never multiplies and every join is on small per-reactor tables.
    """
    t = as_of_literal(as_of)
    vessel = bioreactors(equipment).select(
        F.col("equipment_id").alias("bioreactor_id"),
        F.struct("name", "status", F.col("location").alias("site"), "manufacturer", "working_volume_l",
                 "installed_on", F.col("health_score").alias("recorded_health_score")).alias("vessel"))
    running = batch_at(batches, as_of)
    cur = current_batches(batches).select(F.col("batch_id").alias("current_batch_id"), "product_name",
                                          "start_date", F.col("status").alias("batch_status"))
    process = running.join(cur, "current_batch_id", "left").select(
        "bioreactor_id",
        F.struct("current_batch_id", "product_name", "batch_status", "start_date", "culture_age_hours",
                 growth_phase(F.col("culture_age_hours")).alias("phase")).alias("process_state"))
    ev = events.where((F.col("event_time") < t) & F.col("event_type").isin(*MAINTENANCE_TYPES))
    maint = ev.groupBy(F.col("equipment_id").alias("bioreactor_id")).agg(F.struct(
        F.max(F.when(F.col("event_type") == MAINTENANCE_TYPES[0], F.col("event_time"))).alias("preventive"),
        F.max(F.when(F.col("event_type") == MAINTENANCE_TYPES[1], F.col("event_time"))).alias("corrective"),
    ).alias("last_maintenance"))
    sensors = current_status(readings.where(F.col("sensor_timestamp") < t)).select(
        "bioreactor_id", F.struct(*[c for c in current_status(readings).columns if c != "bioreactor_id"])
        .alias("latest_sensors"))
    health = equipment_risk(equipment_readings.where(F.col("sensor_timestamp") < t)).select(
        F.col("equipment_id").alias("bioreactor_id"),
        F.struct("health_score", "health_status", "urgency", "failure_probability", "recommended_days")
        .alias("health"))
    week = distinct_alerts(alerts.where((F.col("alert_time") < t)
                                        & (F.col("alert_time") >= t - F.make_dt_interval(F.lit(7)))))
    alert_doc = week.groupBy("bioreactor_id").agg(F.struct(
        F.count("*").alias("alerts_7d"),
        F.count_if(F.col("risk_score") >= HIGH_RISK).alias("high_alerts_7d"),
        F.max_by("risk_score", F.struct("alert_time", "alert_id")).alias("latest_risk_score"),
        F.max("alert_time").alias("latest_alert_time")).alias("alerts"))
    valid = valid_readings(readings.where(F.col("sensor_timestamp") < t))
    peak = valid.where(F.col("cell_density").isNotNull()).groupBy("bioreactor_id").agg(
        F.max("cell_density").alias("peak_cell_density"),
        F.max_by("sensor_timestamp", F.struct("cell_density", "sensor_timestamp")).alias("peak_time"))
    predictions = peak.select("bioreactor_id", F.struct(
        "peak_cell_density", "peak_time",
        predicted_yield(F.col("peak_cell_density")).alias("predicted_yield")).alias("predictions"))
    doc = vessel
    for part in (process, maint, sensors, health, alert_doc, predictions):
        doc = doc.join(part, "bioreactor_id", "left")
    return doc.withColumn("as_of", t)


PLANT_KPIS_SQL = """
WITH cb AS (SELECT * FROM batches QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY updated_at DESC) = 1),
latest AS (SELECT * FROM sensor_readings QUALIFY row_number() OVER (
             PARTITION BY bioreactor_id ORDER BY sensor_timestamp DESC, reading_id DESC) = 1)
SELECT (SELECT count(*) FROM cb WHERE status = 'In Progress') AS in_progress_batches,
       (SELECT avg(yield_percent) FROM cb) AS avg_yield,
       (SELECT count(*) FROM equipment WHERE health_score < 80) AS machines_attention,
       (SELECT count(*) FROM latest WHERE temperature BETWEEN 36.9 AND 37.1 AND ph BETWEEN 6.95 AND 7.05
                                      AND dissolved_oxygen BETWEEN 40 AND 50) AS operational_reactors,
       (SELECT arg_max(cell_density, (sensor_timestamp, reading_id)) FROM sensor_readings
        WHERE cell_density IS NOT NULL) AS latest_cell_density
"""
