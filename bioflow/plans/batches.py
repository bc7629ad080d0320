"""Batch record jobs: current versions, reading attribution, yield analytics and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bioflow.operators import batches as B
from bioflow.operators import harvest as H
from bioflow.plans.common import DEFAULT_AS_OF, store, tables, written

CURRENT_TABLE = "silver_current_batches"


def current_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every exported version into the stored current-batch table and return it.

    The stored table and the new records are merged newest-wins, so a rerun or
    slices applied in any order leave the same table.
    """
    stored = store(spark, folder).read(CURRENT_TABLE)
    merged = B.merge_batch_versions(stored, tables(spark, folder).batches)
    return written(spark, folder, merged, CURRENT_TABLE)


def attribute_readings(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return B.attribute_readings(t.sensor_readings, t.batches)


def growth_phase(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return B.growth_phases(t.sensor_readings, t.batches)


def enrich_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Silver enriched-readings table."""
    t = tables(spark, folder)
    return written(spark, folder, B.enrich_readings(t.sensor_readings, t.batches), "silver_enriched_readings")


def batch_analytics(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Gold batch analytics table."""
    t = tables(spark, folder)
    return written(spark, folder, B.batch_analytics(t.sensor_readings, t.batches, as_of), "gold_batch_analytics")


def batch_process_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return B.batch_process_summary(t.sensor_readings, t.batches)


def yield_advice(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = tables(spark, folder)
    return B.yield_advice(t.sensor_readings, t.batches, as_of)


def list_batches(spark: SparkSession, folder: str, status=None, product=None, limit: int = 50) -> DataFrame:
    return B.list_batches(tables(spark, folder).batches, status, product, limit)


def recent_batches(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return B.recent_batches(tables(spark, folder).batches, n)


def yield_trends(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 90, product=None) -> DataFrame:
    return B.yield_trends(tables(spark, folder).batches, as_of, days, product)


def site_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return B.site_comparison(tables(spark, folder).batches)


def batch_deviations(spark: SparkSession, folder: str) -> DataFrame:
    return B.batch_deviations(tables(spark, folder).batches)


def harvest_forecast(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Best harvest time of every running batch; the growth courses behind it are written as a gold table."""
    t = tables(spark, folder)
    courses = written(spark, folder, H.growth_courses(t.sensor_readings, t.batches, as_of), "gold_growth_courses")
    return H.harvest_forecast(courses, t.batches, as_of)
