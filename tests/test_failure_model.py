"""Machine failure forecast: features and labels on rows made up for the test, and the saved model on real tables."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from bioflow.models import failure_model as FM
from bioflow.plans import models
from bioflow.plans.common import store
from bioflow.sources import schemas as S


def test_features_end_with_the_day_and_labels_start_after_it(spark):
    readings = spark.createDataFrame(
        [(i, datetime(2025, 1, day, 12), "EQ", "Centrifuge", 100.0 * day, day / 10, None, None)
         for i, day in enumerate((6, 7, 20))], S.EQUIPMENT_READINGS)
    repair = (1, "EQ", "Corrective Maintenance", datetime(2025, 1, 14, 23), None, None)
    events = spark.createDataFrame([repair, repair, (2, "EQ", "Error", datetime(2025, 1, 7, 23), None, None)],
                                   S.EQUIPMENT_EVENTS)
    rows = {r["day"].day: r for r in FM.machine_days(readings, events, horizon=7).collect()}
    assert set(rows) == {6, 7, 20}
    # The repair of the 14th is eight days after the 6th and seven after the 7th.
    assert [rows[d]["needs_repair"] for d in (6, 7, 20)] == [0.0, 1.0, 0.0]
    assert [rows[d]["errors_month"] for d in (6, 7, 20)] == [FM.UNKNOWN, 1.0, 1.0]
    assert [rows[d]["days_since_maintenance"] for d in (6, 7, 20)] == [FM.UNKNOWN, FM.UNKNOWN, 6.0]
    assert [rows[d]["vibration_week"] for d in (6, 7, 20)] == pytest.approx([0.6, 0.65, 2.0])


def test_forecast_is_calibrated_and_ignores_later_rows(spark, sf_dir):
    as_of = "2025-04-20 00:00:00"
    forecast = models.failure_forecast(spark, sf_dir, as_of=as_of)
    assert forecast.where(~F.col("failure_probability").between(0, 1) | F.col("failure_probability").isNull()).isEmpty()
    assert forecast.where(F.col("last_reading_at") >= as_of).isEmpty()
    s = store(spark, sf_dir)
    test = s.latest(FM.MODEL_NAME)["meta"]["test"]
    assert test["mean_probability"] == pytest.approx(test["positives"] / test["n_rows"], abs=0.1)
    again = {r["equipment_id"]: r["failure_probability"] for r in FM.forecast_failures(s, s.read("model_machine_days")).collect()}
    assert again == {r["equipment_id"]: r["failure_probability"] for r in forecast.collect()}
    examples = s.read("model_failure_examples").groupBy("split").agg(F.min("day").alias("low"), F.max("day").alias("high"))
    span = {r["split"]: r for r in examples.collect()}
    assert (span["test"]["low"] - span["train"]["high"]).days > 7
