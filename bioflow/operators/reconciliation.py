"""Proof that every landed reading is in the silver layer or in quarantine, unchanged, and nothing else is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bioflow.operators.readings import distinct_readings

COMPARED = ("reading_id", "sensor_timestamp", "bioreactor_id", "temperature", "ph", "dissolved_oxygen")
LAYERS = ("landed", "silver", "quarantine")


def layer_differences(readings: DataFrame, silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Equal rows of the three tables counted together, with how many are missing from the layers or unexpected there.

    Grouping takes NULL for equal to NULL and NaN to NaN.  As the reading's id
    is part of the group, no group is large, and every row travels once.
    """
    tables = zip(LAYERS, (distinct_readings(readings), silver, quarantine))
    together = None
    for name, table in tables:
        rows = table.select(*COMPARED, *[F.lit(int(name == layer)).alias(layer) for layer in LAYERS])
        together = rows if together is None else together.unionByName(rows)
    counted = together.groupBy(*COMPARED).agg(*[F.sum(layer).alias(layer) for layer in LAYERS])
    surplus = F.col("silver") + F.col("quarantine") - F.col("landed")
    return counted.withColumn("missing", F.greatest(-surplus, F.lit(0))).withColumn(
        "unexpected", F.greatest(surplus, F.lit(0)))


def layer_reconciliation(differences: DataFrame) -> DataFrame:
    """Per UTC day: rows landed, in silver and in quarantine, and those missing from or unexpected in the two layers."""
    return differences.groupBy(F.to_date("sensor_timestamp").alias("event_date")).agg(
        *[F.sum(c).alias(f"{c}_count") for c in (*LAYERS, "missing", "unexpected")])
