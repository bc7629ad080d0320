"""Machine and reactor jobs: silver health scores, maintenance tables and equipment listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bioflow.operators import equipment as E
from bioflow.plans.common import DEFAULT_AS_OF, tables, written, written_by_date


def equipment_health(spark: SparkSession, folder: str) -> DataFrame:
    """Silver equipment table."""
    return written_by_date(spark, folder, E.equipment_health(tables(spark, folder).equipment_readings),
                           "silver_equipment_health", "sensor_timestamp")


def maintenance_schedule(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Gold predictive-maintenance table."""
    return written(spark, folder, E.maintenance_schedule(tables(spark, folder).equipment_readings, as_of),
                   "gold_maintenance_schedule")


def equipment_risk(spark: SparkSession, folder: str) -> DataFrame:
    return E.equipment_risk(tables(spark, folder).equipment_readings)


def list_equipment(spark: SparkSession, folder: str, status=None, equipment_type=None) -> DataFrame:
    return E.list_equipment(tables(spark, folder).equipment, status, equipment_type)


def maintenance_alerts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, severity=None) -> DataFrame:
    return E.maintenance_alerts(tables(spark, folder).equipment, as_of, severity)


def equipment_history(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return E.equipment_history(tables(spark, folder).equipment_events, as_of)


def list_bioreactors(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, site=None, status=None) -> DataFrame:
    t = tables(spark, folder)
    return E.list_bioreactors(t.equipment, t.batches, as_of, site, status)
