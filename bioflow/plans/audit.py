"""Audit trail jobs: search, entity history, user activity, integrity and compliance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bioflow.operators import audit as A
from bioflow.plans.common import DEFAULT_AS_OF, tables


def audit_search(spark: SparkSession, folder: str, entity_type=None, entity_id=None, user_id=None, action=None,
                 start_date=None, end_date=None, limit: int = 100) -> DataFrame:
    return A.audit_search(tables(spark, folder).audit_log, entity_type, entity_id, user_id, action,
                          start_date, end_date, limit)


def entity_history(spark: SparkSession, folder: str, entity_type=None, entity_id=None) -> DataFrame:
    return A.entity_history(tables(spark, folder).audit_log, entity_type, entity_id)


def user_activity(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return A.user_activity(tables(spark, folder).audit_log, as_of, days)


def recent_user_actions(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return A.recent_user_actions(tables(spark, folder).audit_log, n)


def recent_entity_type_actions(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return A.recent_entity_type_actions(tables(spark, folder).audit_log, n)


def integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    return A.integrity_check(tables(spark, folder).audit_log)


def compliance_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return A.compliance_report(tables(spark, folder).audit_log, as_of, days)
