"""Model features computed from readings and batch records, labels and splits."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bioflow.functions.rules import epoch_hours
from bioflow.operators.batches import attribute_times, attributed_readings, current_batches
from bioflow.operators.readings import valid_readings

CONTAMINATION_FEATURES = ("ph_mean", "ph_std", "temp_mean", "temp_std", "do_mean", "do_std",
                          "cell_density_growth_rate", "glucose_consumption_rate", "lactate_production_rate")
WINDOW_INPUTS = ("bioreactor_id", "sensor_timestamp", "ph", "temperature", "dissolved_oxygen", "cell_density", "glucose",
                 "lactate")
YIELD_FEATURES = ("cell_density_24h", "cell_density_48h", "viability_24h", "viability_48h",
                  "glucose_consumption_rate", "lactate_production_rate", "temp_variance_24h", "ph_variance_24h",
                  "media_lot_quality_score", "cell_line_passage_number", "inoculation_density")
BATCH_ATTRIBUTES = ("viability_24h", "viability_48h", "media_lot_quality_score", "cell_line_passage_number",
                    "inoculation_density")
EARLY_HOURS = 48.0
DAY_ONE_HOURS = 24.0


def window_features(valid: DataFrame) -> DataFrame:
    """Nine contamination features per reactor and 30-minute window (batch or stream input)."""
    x = epoch_hours(F.col("sensor_timestamp"))
    agg = (valid.groupBy(F.window("sensor_timestamp", "30 minutes").alias("w"), "bioreactor_id")
           .agg(F.avg("ph").alias("ph_mean"), F.stddev_samp("ph").alias("ph_std"),
                F.avg("temperature").alias("temp_mean"), F.stddev_samp("temperature").alias("temp_std"),
                F.avg("dissolved_oxygen").alias("do_mean"), F.stddev_samp("dissolved_oxygen").alias("do_std"),
                F.regr_slope("cell_density", x).alias("cell_density_growth_rate"),
                (-F.regr_slope("glucose", x)).alias("glucose_consumption_rate"),
                F.regr_slope("lactate", x).alias("lactate_production_rate"),
                F.count("*").alias("reading_count")))
    return agg.select("bioreactor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *CONTAMINATION_FEATURES, "reading_count")


def contamination_features(readings: DataFrame) -> DataFrame:
    return window_features(valid_readings(readings))


def label_windows(features: DataFrame, batches: DataFrame) -> DataFrame:
    """Attach the batch running at each window's start and its confirmed-contamination label."""
    cur = current_batches(batches)
    attributed = attribute_times(features, "window_start", cur)
    labels = cur.select("batch_id", "contamination_confirmed")
    out = attributed.join(labels, "batch_id", "left").where(F.col("contamination_confirmed").isNotNull())
    return out.withColumn("contaminated", F.col("contamination_confirmed").cast("int")).drop(
        "contamination_confirmed", "batch_start")


def training_set(readings: DataFrame, batches: DataFrame, seed: int = 42) -> DataFrame:
    """Labelled windows, normal and contaminated together, in a seeded shuffled order."""
    labelled = label_windows(contamination_features(readings), batches)
    shuffled = labelled.orderBy(F.xxhash64(F.lit(seed), "bioreactor_id", "window_start"))
    return shuffled.select("bioreactor_id", "window_start", "batch_id", *CONTAMINATION_FEATURES, "contaminated")


def label_profile(training: DataFrame, label: str = "contaminated") -> DataFrame:
    return training.agg(F.count(label).alias("count"), F.avg(label).alias("mean"), F.min(label).alias("min"),
                        F.max(label).alias("max"))


def split_column(seed: int, test_fraction: float, *keys: str) -> Column:
    """``train``/``test`` from a hash of the seed and the key alone (stable under any partitioning)."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(1_000_000))
    return F.when(bucket < F.lit(int(round(test_fraction * 1_000_000))), F.lit("test")).otherwise(F.lit("train"))


def holdout_split(batches: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Repeatable split of labelled current batches (yield neither NULL nor zero)."""
    cur = current_batches(batches).where(F.col("yield_percent").isNotNull() & (F.col("yield_percent") != 0))
    return cur.select("batch_id", split_column(seed, test_fraction, "batch_id").alias("split"))


def yield_features(readings: DataFrame, batches: DataFrame) -> DataFrame:
    """Eleven early-culture features per current batch and its yield label.

    Only readings up to culture hour 48 are used, so nothing recorded later can
    leak into a forecast made at that point.  Days on which no batch of a
    reactor is that young are left out before anything is shuffled.
    """
    first_days = current_batches(batches).select("bioreactor_id", F.explode(F.sequence(
        F.to_date("start_date"), F.date_add(F.to_date("start_date"), math.ceil(EARLY_HOURS / 24)))).alias("day"))
    early = readings.withColumn("day", F.to_date("sensor_timestamp")).join(
        first_days.distinct(), ["bioreactor_id", "day"], "left_semi").drop("day")
    a = attributed_readings(early, batches).where(
        F.col("batch_id").isNotNull() & (F.col("culture_age_hours") <= EARLY_HOURS))
    age = F.col("culture_age_hours")
    day_one = age <= DAY_ONE_HOURS
    latest = F.struct("sensor_timestamp", "reading_id")
    has_density = F.col("cell_density").isNotNull()
    per = a.groupBy("batch_id").agg(
        F.max_by("cell_density", F.when(day_one & has_density, latest)).alias("cell_density_24h"),
        F.max_by("cell_density", F.when(has_density, latest)).alias("cell_density_48h"),
        (-F.regr_slope("glucose", age)).alias("glucose_consumption_rate"),
        F.regr_slope("lactate", age).alias("lactate_production_rate"),
        F.var_samp(F.when(day_one, F.col("temperature"))).alias("temp_variance_24h"),
        F.var_samp(F.when(day_one, F.col("ph"))).alias("ph_variance_24h"))
    cur = current_batches(batches).select("batch_id", *BATCH_ATTRIBUTES, "yield_percent")
    out = cur.join(per, "batch_id", "left")
    return out.select("batch_id", *YIELD_FEATURES, "yield_percent")


def baseline_yield_column() -> Column:
    """Formula yield from early-culture features, clipped to 75-98; NULL when any input is NULL."""
    raw = (F.lit(90.0) + F.lit(10.0) * (F.col("cell_density_48h") - 1.2)
           + F.lit(0.5) * (F.col("viability_48h") - 96) + F.lit(0.3) * (F.col("media_lot_quality_score") - 95)
           - F.lit(15.0) * (F.col("lactate_production_rate") - 0.2) - F.lit(20.0) * F.col("temp_variance_24h")
           - F.lit(15.0) * F.col("ph_variance_24h") - F.lit(0.1) * (F.col("cell_line_passage_number") - 15))
    return F.when(raw.isNotNull(), F.least(F.greatest(raw, F.lit(75.0)), F.lit(98.0)))


def baseline_yield(readings: DataFrame, batches: DataFrame) -> DataFrame:
    return yield_features(readings, batches).select("batch_id", baseline_yield_column().alias("baseline_yield"),
                                                    "yield_percent")


_VALID = """
v AS (
  SELECT * FROM (SELECT * FROM sensor_readings
                 QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) = 1)
  WHERE coalesce(temperature BETWEEN 30 AND 42 AND NOT isnan(temperature), false)
    AND coalesce(ph BETWEEN 5 AND 9 AND NOT isnan(ph), false)
    AND coalesce(dissolved_oxygen BETWEEN 0 AND 100 AND NOT isnan(dissolved_oxygen), false))
"""

CONTAMINATION_FEATURES_SQL = "WITH " + _VALID + """,
x AS (SELECT *, epoch_us(sensor_timestamp) / 3.6e9 AS hx FROM v)
SELECT bioreactor_id, time_bucket(INTERVAL 30 MINUTE, sensor_timestamp) AS window_start,
       time_bucket(INTERVAL 30 MINUTE, sensor_timestamp) + INTERVAL 30 MINUTE AS window_end,
       avg(ph) AS ph_mean, stddev_samp(ph) AS ph_std, avg(temperature) AS temp_mean,
       stddev_samp(temperature) AS temp_std, avg(dissolved_oxygen) AS do_mean,
       stddev_samp(dissolved_oxygen) AS do_std, regr_slope(cell_density, hx) AS cell_density_growth_rate,
       -regr_slope(glucose, hx) AS glucose_consumption_rate, regr_slope(lactate, hx) AS lactate_production_rate,
       CAST(count(*) AS BIGINT) AS reading_count
FROM x GROUP BY 1, 2, 3
"""

YIELD_FEATURES_SQL = """
WITH cb AS (SELECT * FROM batches QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY updated_at DESC) = 1),
""" + _VALID + """,
m AS (
  SELECT v.*, cb.batch_id, (epoch_us(v.sensor_timestamp) - epoch_us(cb.start_date)) / 3.6e9 AS age
  FROM v JOIN cb ON v.bioreactor_id = cb.bioreactor_id AND v.sensor_timestamp >= cb.start_date
       AND (cb.end_date IS NULL OR v.sensor_timestamp < cb.end_date)
  QUALIFY row_number() OVER (PARTITION BY v.reading_id ORDER BY cb.start_date DESC, cb.batch_id) = 1),
e AS (SELECT * FROM m WHERE age <= 48),
f AS (
  SELECT batch_id,
         arg_max(cell_density, (sensor_timestamp, reading_id)) FILTER (WHERE age <= 24 AND cell_density IS NOT NULL)
           AS cell_density_24h,
         arg_max(cell_density, (sensor_timestamp, reading_id)) FILTER (WHERE cell_density IS NOT NULL)
           AS cell_density_48h,
         -regr_slope(glucose, age) AS glucose_consumption_rate, regr_slope(lactate, age) AS lactate_production_rate,
         var_samp(temperature) FILTER (WHERE age <= 24) AS temp_variance_24h,
         var_samp(ph) FILTER (WHERE age <= 24) AS ph_variance_24h
  FROM e GROUP BY 1)
SELECT cb.batch_id, f.cell_density_24h, f.cell_density_48h, cb.viability_24h, cb.viability_48h,
       f.glucose_consumption_rate, f.lactate_production_rate, f.temp_variance_24h, f.ph_variance_24h,
       cb.media_lot_quality_score, cb.cell_line_passage_number, cb.inoculation_density, cb.yield_percent
FROM cb LEFT JOIN f USING (batch_id)
"""

BASELINE_YIELD_SQL = """
WITH y AS (""" + YIELD_FEATURES_SQL + """),
r AS (SELECT batch_id, yield_percent,
             90 + 10 * (cell_density_48h - 1.2) + 0.5 * (viability_48h - 96) + 0.3 * (media_lot_quality_score - 95)
             - 15 * (lactate_production_rate - 0.2) - 20 * temp_variance_24h - 15 * ph_variance_24h
             - 0.1 * (cell_line_passage_number - 15) AS raw FROM y)
SELECT batch_id, CASE WHEN raw IS NOT NULL THEN least(greatest(raw, 75), 98) END AS baseline_yield, yield_percent
FROM r
"""

TRAINING_SET_SQL = """
WITH w AS (""" + CONTAMINATION_FEATURES_SQL + """),
cb AS (SELECT * FROM batches QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY updated_at DESC) = 1),
m AS (
  SELECT w.*, cb.batch_id, cb.contamination_confirmed
  FROM w JOIN cb ON w.bioreactor_id = cb.bioreactor_id AND w.window_start >= cb.start_date
       AND (cb.end_date IS NULL OR w.window_start < cb.end_date)
  QUALIFY row_number() OVER (PARTITION BY w.bioreactor_id, w.window_start
                             ORDER BY cb.start_date DESC, cb.batch_id) = 1)
SELECT bioreactor_id, window_start, batch_id, """ + ", ".join(CONTAMINATION_FEATURES) + """,
       CAST(contamination_confirmed AS INT) AS contaminated
FROM m WHERE contamination_confirmed IS NOT NULL
"""
