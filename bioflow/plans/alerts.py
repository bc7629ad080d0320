"""Contamination alert jobs: bands, listings, summaries, rankings and trailing history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bioflow.operators import alerts as A
from bioflow.operators import intervals as I
from bioflow.plans.common import DEFAULT_AS_OF, tables


def alert_context(spark: SparkSession, folder: str, max_age_minutes: float = 60.0) -> DataFrame:
    """Each alert with the state of its reactor just before it."""
    t = tables(spark, folder)
    return I.alert_context(t.alerts, t.sensor_readings, max_age_minutes)


def risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    return A.risk_bands(tables(spark, folder).alerts)


def list_alerts(spark: SparkSession, folder: str, bioreactor_id=None, band=None, limit: int = 20) -> DataFrame:
    return A.list_alerts(tables(spark, folder).alerts, bioreactor_id, band, limit)


def alert_summary(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return A.alert_summary(tables(spark, folder).alerts, as_of, days)


def risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return A.risk_ranking(tables(spark, folder).alerts)


def risk_history(spark: SparkSession, folder: str) -> DataFrame:
    return A.risk_history(tables(spark, folder).alerts)
