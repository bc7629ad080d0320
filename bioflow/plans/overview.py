"""Plant overview jobs: one-row KPIs, per-reactor state documents and data-contract checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bioflow.operators import overview as O
from bioflow.operators import quality as Q
from bioflow.plans.common import DEFAULT_AS_OF, tables


def plant_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return O.plant_kpis(t.batches, t.equipment, t.sensor_readings)


def reactor_snapshot(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = tables(spark, folder)
    return O.reactor_snapshot(t.equipment, t.equipment_events, t.sensor_readings, t.batches, t.alerts,
                              t.equipment_readings, as_of)


def contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return Q.contract_violations(t.sensor_readings, t.batches, t.audit_log)
