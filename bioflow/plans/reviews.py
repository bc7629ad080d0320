"""Review jobs over whole batches, products and detector versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bioflow.operators import reviews as V
from bioflow.plans.common import tables, written


def release_readiness(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return V.release_readiness(t.batches, t.qc_tests, t.process_steps, t.material_usage, t.signatures)


def annual_product_review(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return V.annual_product_review(t.batches, t.qc_tests, t.material_usage)


def detector_monitoring(spark: SparkSession, folder: str, threshold: float = 0.75) -> DataFrame:
    t = tables(spark, folder)
    return V.detector_monitoring(t.alerts, t.batches, threshold)


def golden_batch_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Every batch against its product type's reference course, which is written as a gold table."""
    t = tables(spark, folder)
    courses = written(spark, folder, V.daily_courses(t.sensor_readings, t.batches), "gold_batch_courses")
    golden = written(spark, folder, V.golden_courses(courses, t.batches), "gold_reference_courses")
    return V.compare_courses(courses, golden, t.batches)
