"""Operator training exercise jobs: checklist scoring of actions and per-session summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bioflow.operators import conformance as X
from bioflow.plans.common import tables


def score_actions(spark: SparkSession, folder: str) -> DataFrame:
    return X.score_actions(tables(spark, folder).session_actions)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return X.session_summary(tables(spark, folder).session_actions)
