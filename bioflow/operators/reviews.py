"""Decisions over whole batches: release readiness, yearly product review, detector monitoring, golden courses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bioflow.functions.rules import is_number
from bioflow.operators.alerts import distinct_alerts
from bioflow.operators.batches import (
    TARGET_YIELD, attribute_times, attributed_readings, batch_deviations, current_batches,
)
from bioflow.operators.records import expired_at_use, qc_results, verify_signatures

AWAITING_RELEASE = ("qc review", "qa review", "on hold")
COURSE_PARAMETERS = ("temperature", "ph", "dissolved_oxygen", "cell_density", "glucose", "lactate")
DAY_MICROS = 86_400_000_000
#: Spreads and deviations below this are rounding, not differences between batches.
NEGLIGIBLE = 1e-9


def _plain(text: str | Column) -> Column:
    """Text without outer spaces and in lower case, as status and severity texts are compared."""
    return F.lower(F.trim(text))


def release_readiness(batches: DataFrame, qc_tests: DataFrame, process_steps: DataFrame, material_usage: DataFrame,
                      signatures: DataFrame) -> DataFrame:
    """What blocks the release of each batch that awaits a decision.

    A batch without tests, steps or signatures is blocked by their absence.
    Child records are narrowed to the waiting batches before they are grouped.
    """
    waiting = current_batches(batches).where(_plain("status").isin(*AWAITING_RELEASE))
    ids = waiting.select("batch_id")
    tests, steps, uses, signed = (child.join(ids, "batch_id", "left_semi")
                                  for child in (qc_tests, process_steps, material_usage, signatures))
    tested = qc_results(tests).groupBy("batch_id").agg(F.bool_and("batch_pass").alias("tests_pass"))
    done = F.coalesce(_plain("status") == "completed", F.lit(False))
    stepped = steps.groupBy("batch_id").agg(F.bool_and(done).alias("steps_done"))
    deviating = batch_deviations(waiting).groupBy("batch_id").agg(F.bool_or("capa_required").alias("capa"))
    supplied = uses.groupBy("batch_id").agg(F.bool_or(expired_at_use()).alias("expired"))
    verified = verify_signatures(signed, waiting).select("batch_id", (F.col("verdict") == "valid").alias("signed"))
    checked = waiting
    for child in (tested, stepped, deviating, supplied, verified):
        checked = checked.join(child, "batch_id", "left")

    def unless(name: str, passed: Column) -> Column:
        return F.when(~F.coalesce(passed, F.lit(False)), F.lit(name))

    blockers = F.array_compact(F.array(
        unless("qc_tests", F.col("tests_pass")), unless("process_steps", F.col("steps_done")),
        F.when(F.col("capa"), F.lit("deviations")), F.when(F.col("expired"), F.lit("materials")),
        unless("signatures", F.col("signed"))))
    return checked.select("batch_id", "product_name", "status", blockers.alias("blockers"),
                          (F.size(blockers) == 0).alias("ready"))


def annual_product_review(batches: DataFrame, qc_tests: DataFrame, material_usage: DataFrame) -> DataFrame:
    """Per product and year of start: batches and their yield, deviations, failed tests and expired materials."""
    failed = qc_results(qc_tests).groupBy("batch_id").agg((~F.bool_and("batch_pass")).alias("failed"))
    expired = material_usage.groupBy("batch_id").agg(F.bool_or(expired_at_use()).alias("expired"))
    y = F.col("yield_percent")
    measured = F.when(is_number(y) & (y != 0), y)
    found = F.filter("deviations", lambda d: d.isNotNull())
    major = F.filter("deviations", lambda d: _plain(d["severity"]) == "major")

    def total(items: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("deviations").isNotNull(), F.size(items))), F.lit(0)).cast("bigint")

    return (current_batches(batches).join(failed, "batch_id", "left").join(expired, "batch_id", "left")
            .groupBy(_plain("product_name").alias("product"), F.year("start_date").alias("review_year"))
            .agg(F.count("*").alias("batch_count"),
                 F.count_if(_plain("status") == "released").alias("released"),
                 F.count_if(_plain("status") == "rejected").alias("rejected"),
                 F.avg(measured).alias("avg_yield"),
                 F.count_if(measured < TARGET_YIELD).alias("below_target"),
                 total(found).alias("deviation_count"),
                 total(major).alias("major_deviations"),
                 F.count_if("failed").alias("qc_failed"),
                 F.count_if("contamination_confirmed").alias("contaminated"),
                 F.count_if("expired").alias("expired_material")))


def detector_monitoring(alerts: DataFrame, batches: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Weekly error rates of each detector version against the confirmed outcome of the running batch.

    Alerts without a known outcome or score are counted apart and enter no rate.
    """
    current = current_batches(batches)
    outcome = current.select("batch_id", "contamination_confirmed")
    judged = attribute_times(distinct_alerts(alerts), "alert_time", current).join(outcome, "batch_id", "left")
    actual = F.col("contamination_confirmed")
    known = actual.isNotNull() & is_number(F.col("risk_score"))
    flagged = F.col("risk_score") > threshold
    counts = judged.groupBy("model_version", F.to_date(F.date_trunc("week", "alert_time")).alias("week_start")).agg(
        F.count("*").alias("alert_count"), F.count_if(~known).alias("unlabelled"),
        F.count_if(known & flagged & actual).alias("true_positives"),
        F.count_if(known & flagged & ~actual).alias("false_positives"),
        F.count_if(known & ~flagged & actual).alias("false_negatives"),
        F.count_if(known & ~flagged & ~actual).alias("true_negatives"))

    def share(part: str, rest: str) -> Column:
        return F.try_divide(F.col(part).cast("double"), F.col(part) + F.col(rest))

    return counts.withColumns({"false_positive_rate": share("false_positives", "true_negatives"),
                               "false_negative_rate": share("false_negatives", "true_positives")})


def daily_courses(readings: DataFrame, batches: DataFrame) -> DataFrame:
    """Mean of every process parameter per batch and whole day since its start."""
    age = F.unix_micros("sensor_timestamp") - F.unix_micros("batch_start")
    means = (attributed_readings(readings, batches).where(F.col("batch_id").isNotNull())
             .groupBy("batch_id", F.floor(age / F.lit(DAY_MICROS)).cast("int").alias("culture_day"))
             .agg(*[F.avg(F.when(is_number(F.col(p)), F.col(p))).alias(p) for p in COURSE_PARAMETERS]))
    return means.unpivot(["batch_id", "culture_day"], list(COURSE_PARAMETERS), "parameter", "batch_mean").where(
        F.col("batch_mean").isNotNull())


def golden_courses(courses: DataFrame, batches: DataFrame) -> DataFrame:
    """Reference course per product type, each released batch of at least the target yield weighing the same."""
    y = F.col("yield_percent")
    golden = current_batches(batches).where((F.col("status") == "Released") & is_number(y) & (y >= TARGET_YIELD))
    return (courses.join(golden.select("batch_id", "product_type"), "batch_id")
            .groupBy("product_type", "culture_day", "parameter")
            .agg(F.count("*").alias("golden_batches"), F.avg("batch_mean").alias("golden_mean"),
                 F.stddev_samp("batch_mean").alias("golden_std")))


def compare_courses(courses: DataFrame, golden: DataFrame, batches: DataFrame) -> DataFrame:
    """How many standard deviations each batch lies from its product type's reference, day by day."""
    typed = courses.join(current_batches(batches).select("batch_id", "product_type"), "batch_id")
    off = (F.col("batch_mean") - F.col("golden_mean")) / F.col("golden_std")
    deviation = F.when(F.col("golden_std") >= NEGLIGIBLE, F.when(F.abs(off) < NEGLIGIBLE, 0.0).otherwise(off))
    return typed.join(golden, ["product_type", "culture_day", "parameter"], "left").select(
        "batch_id", "product_type", "culture_day", "parameter", "batch_mean",
        F.coalesce("golden_batches", F.lit(0)).cast("bigint").alias("golden_batches"), "golden_mean", "golden_std",
        deviation.alias("deviation"))
