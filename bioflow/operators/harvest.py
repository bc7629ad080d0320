"""When to harvest each running batch, from its growth so far and how finished batches grew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bioflow.functions.frames import as_of_literal
from bioflow.functions.rules import hours_between, is_number
from bioflow.operators.batches import attributed_readings, current_batches

STEP_HOURS = 6
#: A batch may run this many steps ahead of the usual course of its product type, or behind it.
MAX_DELAY = 8
#: A smaller delay is preferred where it explains the growth to within this relative error.
FIT_ERROR = 0.03
#: Waiting for the last percent of density is not worth the reactor's time.
NEAR_PEAK = 0.99


def growth_courses(readings: DataFrame, batches: DataFrame, as_of) -> DataFrame:
    """Mean cell density per batch and six hours of culture age, from readings before ``as_of``."""
    before = readings.where(F.col("sensor_timestamp") < as_of_literal(as_of))
    density = F.col("cell_density")
    return (attributed_readings(before, batches).where(F.col("batch_id").isNotNull() & is_number(density))
            .groupBy("batch_id", F.floor(F.col("culture_age_hours") / STEP_HOURS).cast("int").alias("step"))
            .agg(F.avg(density).alias("density")))


def harvest_forecast(courses: DataFrame, batches: DataFrame, as_of) -> DataFrame:
    """Per running batch, the earliest time from ``as_of`` on at which it is about as dense as it will get.

    The finished, uncontaminated batches of a product type give its usual
    course.  A running batch follows that course at its own scale and delay.
    One without readings is taken to follow it exactly; where no batch of the
    product type has finished, the forecast is NULL.
    """
    current, now = current_batches(batches), as_of_literal(as_of)
    clean = ~F.coalesce("contamination_confirmed", F.lit(False))
    finished = current.where((F.col("end_date") <= now) & clean).select("batch_id", "product_type")
    # Relative to each batch's own peak, so a step that few batches were measured at is not off by their height.
    top = F.max("density").over(Window.partitionBy("batch_id"))
    usual = (courses.join(finished, "batch_id").withColumn("top", top).groupBy("product_type", "step")
             .agg(F.avg(F.try_divide("density", "top")).alias("usual"), F.avg("top").alias("top")))
    running = current.where((F.col("status") == "In Progress") & (F.col("start_date") <= now)).select(
        "batch_id", "bioreactor_id", "product_type", "start_date",
        hours_between(now, F.col("start_date")).alias("culture_age_hours"))

    own, expected = F.col("density"), F.col("usual")
    shifted = (courses.join(running.select("batch_id", "product_type"), "batch_id")
               .withColumn("delay", F.explode(F.sequence(F.lit(-MAX_DELAY), F.lit(MAX_DELAY))))
               .withColumn("step", F.greatest(F.col("step") - F.col("delay"), F.lit(0))))
    fits = (shifted.join(usual, ["product_type", "step"]).groupBy("batch_id", "delay")
            .agg(F.sum(own * expected).alias("both"), F.sum(own * own).alias("own"),
                 F.sum(expected * expected).alias("usual")))
    error = F.sqrt(F.greatest(1 - F.try_divide(F.col("both") ** 2, F.col("own") * F.col("usual")), F.lit(0.0)))
    chosen = fits.groupBy("batch_id").agg(F.min_by(
        F.struct("delay", F.try_divide("both", "usual").alias("scale")),
        F.struct(F.greatest(error, F.lit(FIT_ERROR)), F.abs("delay"), "delay")).alias("fit"))

    # A course has one entry per six hours of a culture, so it fits in a row.
    course = usual.groupBy("product_type").agg(F.sort_array(F.collect_list(F.struct("step", "usual"))).alias("course"),
                                             F.avg("top").alias("top"))
    placed = (running.join(chosen, "batch_id", "left").join(course, "product_type", "left")
              .withColumn("delay", F.coalesce("fit.delay", F.lit(0)))
              .withColumn("scale", F.coalesce("fit.scale", "top"))
              .withColumn("now_step", F.floor(F.col("culture_age_hours") / STEP_HOURS) - F.col("delay")))
    # The latest known step up to now stands for now, also in a culture older than every finished one.
    reached = F.array_max(F.transform(F.filter("course", lambda c: c["step"] <= F.col("now_step")), lambda c: c["step"]))
    ahead = F.filter("course", lambda c: c["step"] >= F.coalesce("reached", F.lit(0)))
    peak = F.array_max(F.transform("ahead", lambda c: c["usual"]))
    best = F.try_element_at(F.filter("ahead", lambda c: c["usual"] >= NEAR_PEAK * F.col("peak")), F.lit(1))
    found = placed.withColumn("reached", reached).withColumn("ahead", ahead).withColumn("peak", peak).withColumn("best", best)
    due = F.timestamp_add("HOUR", ((F.col("best.step") + F.col("delay")) * STEP_HOURS).cast("int"), F.col("start_date"))
    return found.select(
        "batch_id", "bioreactor_id", "product_type", "culture_age_hours",
        (F.col("delay") * STEP_HOURS).alias("delay_hours"),
        F.when(due.isNotNull(), F.greatest(due, now)).alias("harvest_at"),
        (F.col("scale") * F.col("best.usual")).alias("expected_density"), (due <= now).alias("harvest_now"))
