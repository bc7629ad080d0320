"""Sweeps over points in time: overlapping intervals and the state at a moment, without pairing rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bioflow.functions.frames import as_of_literal, newest_per_key
from bioflow.functions.rules import is_blank
from bioflow.operators.readings import valid_readings

# Measures shown with an alert.
CONTEXT_MEASURES = ("temperature", "ph", "dissolved_oxygen", "cell_density")


def overlapping_steps(process_steps: DataFrame, as_of=None) -> DataFrame:
    """Process steps whose performer is recorded as performing other steps at the same time.

    A step without end lasts until ``as_of``.  Starts and ends are put in one
    order per person.  A step overlaps all that start before its end, except
    those that ended by its start, so two running counts tell how many; a third
    total holds the time in which two or more were going on.  The totals run
    within a day and continue from those of earlier days, so a person with a
    large share of all steps spreads over as many tasks as days.
    """
    ended = F.coalesce("completed_at", as_of_literal(as_of))
    steps = process_steps.withColumn("ended_at", ended).where(
        ~is_blank(F.col("performed_by")) & (F.col("started_at") < F.col("ended_at")))
    ends = F.array(F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change")),
                   F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change")))
    points = steps.select("step_id", "performed_by", F.explode(ends).alias("point")).select(
        "step_id", "performed_by", "point.*").withColumn("day", F.to_date("at"))

    whole = Window.partitionBy("performed_by", "day")
    inside = whole.orderBy("at", "change", "step_id")  # ends come first: steps that only touch do not overlap
    earlier = Window.partitionBy("performed_by").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)

    def so_far(value: Column, over) -> Column:
        return F.coalesce(F.sum(value).over(over), F.lit(0))

    days = points.groupBy("performed_by", "day").agg(
        F.count_if(F.col("change") == 1).alias("starts"), F.count_if(F.col("change") == -1).alias("stops"),
        F.max("at").alias("last_at")).select(
        "performed_by", "day", so_far(F.col("starts"), earlier).alias("starts_before"),
        so_far(F.col("stops"), earlier).alias("stops_before"), F.max("last_at").over(earlier).alias("day_before"))
    running = (points.join(days, ["performed_by", "day"])
               .withColumn("starts", F.col("starts_before") + so_far((F.col("change") == 1).cast("long"), before))
               .withColumn("stops", F.col("stops_before") + so_far((F.col("change") == -1).cast("long"), before))
               .withColumn("since", F.coalesce(F.lag("at").over(inside), "day_before"))
               .withColumn("shared", F.when(F.col("starts") - F.col("stops") >= 2,
                                            F.unix_micros("at") - F.unix_micros("since")).otherwise(0))
               .withColumn("shared_today", F.sum("shared").over(inside.rowsBetween(Window.unboundedPreceding, 0))))
    shared_before = running.groupBy("performed_by", "day").agg(F.sum("shared").alias("day_shared")).select(
        "performed_by", "day", so_far(F.col("day_shared"), earlier).alias("shared_before"))
    totals = running.join(shared_before, ["performed_by", "day"]).withColumn(
        "shared_total", F.col("shared_today") + F.col("shared_before"))

    def at_end(value: str) -> Column:
        return F.max(F.when(F.col("change") == -1, F.col(value)))

    def at_start(value: str) -> Column:
        return F.max(F.when(F.col("change") == 1, F.col(value)))

    counts = totals.groupBy("step_id").agg(
        (at_end("starts") - at_start("stops") - 1).cast("long").alias("overlapping_steps"),
        ((at_end("shared_total") - at_start("shared_total")) / F.lit(3.6e9)).alias("overlap_hours"))
    return steps.join(counts.where("overlapping_steps > 0"), "step_id").select(
        "step_id", "batch_id", "step_name", "performed_by", "started_at", "ended_at", "overlapping_steps", "overlap_hours")


def alert_context(alerts: DataFrame, readings: DataFrame, max_age_minutes: float = 60.0) -> DataFrame:
    """Each contamination alert with the newest valid reading of its reactor at or before it.

    Time is cut into stretches of ``max_age_minutes``, so that reading lies in
    the alert's stretch or the one before.  An alert looks into both, at its own
    time and at the end of the earlier one; in each, one ordered pass over
    readings and alerts carries the newest reading along.  A reactor with a
    large share of the readings spreads over as many tasks as there are stretches.
    """
    if max_age_minutes <= 0:
        raise ValueError("max_age_minutes must be above 0")
    width = round(max_age_minutes * 6e7)
    micros = F.unix_micros("sensor_timestamp")
    known = valid_readings(readings).select(
        "bioreactor_id", F.floor(micros / width).alias("stretch"), micros.alias("at"), F.struct(*[
            F.col(c) for c in ("sensor_timestamp", "reading_id", *CONTEXT_MEASURES)]).alias("reading"))
    once = newest_per_key(alerts, ["alert_id"], [F.col("alert_time").desc(), F.col("bioreactor_id").asc()]).select(
        "alert_id", "bioreactor_id", "alert_time", "risk_score")
    own = F.floor(F.unix_micros("alert_time") / width)
    asked = once.select("alert_id", "bioreactor_id", F.unix_micros("alert_time").alias("at"),
                        F.explode(F.array(own, own - 1)).alias("stretch"))
    # Readings of the alert's own microsecond come before it.
    order = (Window.partitionBy("bioreactor_id", "stretch").orderBy("at", F.col("alert_id").isNotNull(), "reading.reading_id")
             .rowsBetween(Window.unboundedPreceding, 0))
    carried = known.unionByName(asked, allowMissingColumns=True).withColumn(
        "reading", F.last("reading", ignorenulls=True).over(order)).where("alert_id is not null")
    found = carried.groupBy("alert_id").agg(F.max("reading").alias("reading"))
    age = F.unix_micros("alert_time") - F.unix_micros("reading.sensor_timestamp")
    fresh = once.join(found, "alert_id", "left").withColumn("reading", F.when(age <= width, F.col("reading")))
    return fresh.select("alert_id", "bioreactor_id", "alert_time", "risk_score", "reading.reading_id",
                        "reading.sensor_timestamp", (age / F.lit(6e7)).alias("age_minutes"),
                        *[f"reading.{c}" for c in CONTEXT_MEASURES])


OVERLAPPING_STEPS_SQL = """
WITH s AS (SELECT *, coalesce(completed_at, TIMESTAMPTZ '2025-05-06 00:00:00+00') AS ended_at FROM process_steps
           WHERE trim(coalesce(performed_by, '')) <> ''),
t AS (SELECT * FROM s WHERE started_at < ended_at),
pairs AS (SELECT a.step_id, greatest(a.started_at, b.started_at) AS low, least(a.ended_at, b.ended_at) AS high
          FROM t a JOIN t b ON a.performed_by = b.performed_by AND a.step_id <> b.step_id
                           AND a.started_at < b.ended_at AND b.started_at < a.ended_at),
-- Time shared with any other step, each moment counted once.
seen AS (SELECT *, max(high) OVER (PARTITION BY step_id ORDER BY low, high
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered FROM pairs),
g AS (SELECT step_id, count(*) AS overlapping_steps,
             sum(greatest(epoch_us(high) - greatest(epoch_us(low), coalesce(epoch_us(covered), epoch_us(low))), 0)) / 3.6e9
               AS overlap_hours
      FROM seen GROUP BY 1)
SELECT step_id, batch_id, step_name, performed_by, started_at, ended_at, overlapping_steps, overlap_hours
FROM t JOIN g USING (step_id)
"""

ALERT_CONTEXT_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM sensor_readings ORDER BY reading_id, ingested_at DESC),
v AS (SELECT * FROM r WHERE temperature BETWEEN 30 AND 42 AND ph BETWEEN 5 AND 9 AND dissolved_oxygen BETWEEN 0 AND 100),
a AS (SELECT DISTINCT ON (alert_id) * FROM alerts),
m AS (SELECT a.alert_id, v.*, row_number() OVER (PARTITION BY a.alert_id
                                                 ORDER BY v.sensor_timestamp DESC, v.reading_id DESC) AS k
      FROM a JOIN v ON v.bioreactor_id = a.bioreactor_id AND v.sensor_timestamp <= a.alert_time
                   AND v.sensor_timestamp >= a.alert_time - INTERVAL 1 HOUR)
SELECT a.alert_id, a.bioreactor_id, a.alert_time, a.risk_score, m.reading_id, m.sensor_timestamp,
       (epoch_us(a.alert_time) - epoch_us(m.sensor_timestamp)) / 6e7 AS age_minutes,
       m.temperature, m.ph, m.dissolved_oxygen, m.cell_density
FROM a LEFT JOIN m ON m.alert_id = a.alert_id AND m.k = 1
"""
