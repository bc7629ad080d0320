"""Jobs without a SQL statement of their result: models checked on held-out data and by
their stated properties, layer jobs by exact round trips and reruns."""

from __future__ import annotations

import json
import math
import os
import tempfile
from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F
from bioflow.models import features as FE
from bioflow.operators.readings import valid_readings
from bioflow.plans import landing, models, readings, records
from bioflow.plans.common import store
from bioflow.sources.ingest import land
from bioflow.sources.schemas import SENSOR_READINGS
from bioflow.sources.tables import PlantTables
from bioflow.streaming import layers
from tests.conftest import duck


def test_anomaly_scores_survive_reload_and_separate_classes(spark, sf_dir):
    first = models.score_anomalies(spark, sf_dir)
    again = models.score_anomalies(spark, sf_dir)
    a = {(r.bioreactor_id, r.window_start): r.anomaly_score for r in first.collect()}
    b = {(r.bioreactor_id, r.window_start): r.anomaly_score for r in again.collect()}
    assert a == b
    t = PlantTables(spark, sf_dir)
    labelled = FE.label_windows(FE.contamination_features(t.sensor_readings), t.batches)
    shares = (first.join(labelled.select("bioreactor_id", "window_start", "contaminated"),
                         ["bioreactor_id", "window_start"])
              .where(F.col("is_anomaly").isNotNull())
              .groupBy("contaminated").agg(F.avg("is_anomaly").alias("share")).collect())
    by_label = {r.contaminated: r.share for r in shares}
    assert by_label[1] > by_label[0]


def test_risk_factor_shares_sum_to_one(spark, sf_dir):
    sums = (models.risk_factors(spark, sf_dir).groupBy("bioreactor_id", "window_start")
            .agg(F.sum("share").alias("total"), F.min("factor_rank").alias("first")).collect())
    assert sums and all(math.isclose(r.total, 1.0, abs_tol=1e-9) and r.first == 1 for r in sums)


def test_yield_model_fit_reports_held_out_metrics(spark, sf_dir):
    summary = models.fit_yield_model(spark, sf_dir).first()
    assert (summary.n_trees, summary.max_depth, summary.learning_rate) == (200, 6, 0.1)
    split = FE.holdout_split(PlantTables(spark, sf_dir).batches)
    assert summary.test_rows == split.where("split = 'test'").count()
    assert summary.train_rows == split.where("split = 'train'").count()
    for name in ("train_rmse", "test_rmse", "train_r2", "test_r2", "test_mae"):
        assert math.isfinite(getattr(summary, name))
    assert summary.train_r2 >= summary.test_r2
    top = models.feature_importance(spark, sf_dir).collect()
    assert [r.importance_rank for r in top] == [1, 2, 3, 4, 5]
    assert all(a.importance >= b.importance for a, b in zip(top, top[1:]))
    first = {r.batch_id: r.predicted_yield for r in models.predict_yield(spark, sf_dir).collect()}
    again = {r.batch_id: r.predicted_yield for r in models.predict_yield(spark, sf_dir).collect()}
    assert first == again and all(v is not None for v in first.values())


def test_running_batches_get_the_forecast_of_the_saved_model(spark, sf_dir):
    found = {r.batch_id: r for r in models.running_batch_forecast(spark, sf_dir, "2025-05-06 00:00:00").collect()}
    running = duck(sf_dir).execute("""
        SELECT batch_id, bioreactor_id FROM (SELECT * FROM batches
            QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY updated_at DESC) = 1)
        WHERE status = 'In Progress' AND start_date <= TIMESTAMP '2025-05-04 00:00:00'""").fetchall()
    assert running and {(k, r.bioreactor_id) for k, r in found.items()} == set(running)
    predicted = {r.batch_id: r for r in models.predict_yield(spark, sf_dir).collect()}
    for batch, row in found.items():
        want = predicted[batch]
        assert (row.predicted_yield, row.lower_bound, row.upper_bound, row.advice) == (
            want.predicted_yield, want.lower_bound, want.upper_bound, want.advice)
        assert row.advice == ("maintain_parameters" if row.predicted_yield > 90 else "adjust_feed")
    assert models.running_batch_forecast(spark, sf_dir, "2020-01-01 00:00:00").isEmpty()


def test_bronze_landing_is_an_exact_round_trip_and_rerun_safe(spark, sf_dir):
    raw = PlantTables(spark, sf_dir).sensor_readings
    bronze = landing.ingest_sensor_readings(spark, sf_dir)
    assert bronze.drop("ingest_date").exceptAll(raw).count() == 0
    assert raw.exceptAll(bronze.drop("ingest_date")).count() == 0
    assert bronze.where(F.col("ingest_date") != F.to_date("sensor_timestamp")).count() == 0
    assert landing.ingest_sensor_readings(spark, sf_dir).count() == raw.count()


def test_landing_keeps_unparsable_text_apart(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(folder, "landing")
    os.makedirs(src)
    # Made-up landed records: one good, one whose reading_id is not a number.
    good = {"reading_id": 1, "sensor_timestamp": "2025-02-01T10:00:00Z", "bioreactor_id": "BR-T",
            "temperature": 37.0, "ph": 7.0, "dissolved_oxygen": 45.0, "ingested_at": "2025-02-01T10:01:00Z"}
    bad = dict(good, reading_id="not-a-number")
    with open(os.path.join(src, "part-0.json"), "w") as fh:
        fh.write(json.dumps(good) + "\n" + json.dumps(bad) + "\n")
    out = os.path.join(folder, "out")
    land(spark, src, SENSOR_READINGS, f"{out}/bronze", f"{out}/checkpoint", fmt="json",
         bad_records=f"{out}/unparsed")
    assert spark.read.parquet(f"{out}/bronze").count() == 1
    texts = [r.source_text for r in spark.read.parquet(f"{out}/unparsed").collect()]
    assert len(texts) == 1 and "not-a-number" in texts[0]


def test_validation_splits_the_readings(spark, sf_dir):
    silver = readings.validate_sensor_readings(spark, sf_dir)
    quarantine = readings.newest_layers(spark, sf_dir)[1]
    ids = silver.select("reading_id").unionAll(quarantine.select("reading_id"))
    raw = PlantTables(spark, sf_dir).sensor_readings.select("reading_id").distinct()
    assert ids.count() == raw.count() == ids.intersect(raw).count() and not quarantine.isEmpty()


def test_signature_rows_append_once(spark, sf_dir):
    rows = records.sign_records(spark, sf_dir)
    records.sign_records(spark, sf_dir)
    table = store(spark, sf_dir).read_appended(records.SIGNATURE_TABLE, rows.schema)
    assert table.count() == rows.count() == table.select("audit_id").distinct().count()


def test_anomaly_alerts_append_once(spark, sf_dir):
    alerts = models.anomaly_detection_job(spark, sf_dir)
    models.anomaly_detection_job(spark, sf_dir)
    table = store(spark, sf_dir).read_appended(models.ANOMALY_ALERTS, alerts.schema)
    assert table.select("bioreactor_id", "window_start").distinct().count() == table.count()
    assert alerts.where(F.col("risk") <= models.ALERT_RISK).count() == 0


def test_exported_records_are_one_json_document_per_batch(spark, sf_dir):
    docs = records.export_batch_records(spark, sf_dir)
    batches = PlantTables(spark, sf_dir).batches.select("batch_id").distinct()
    assert docs.count() == batches.count()
    assert docs.join(batches, "batch_id", "left_anti").count() == 0
    one = json.loads(docs.first().document)
    assert {"header", "raw_materials", "process_steps", "quality_control", "deviations", "signatures",
            "checksums"} <= set(one)


def test_refresh_writes_every_layer(spark, sf_dir):
    summary = {(r.layer, r.table_name): r.row_count for r in landing.medallion_refresh(spark, sf_dir).collect()}
    assert len(summary) == 12 and all(v > 0 for v in summary.values())
    assert summary[("bronze", "sensor_readings")] == PlantTables(spark, sf_dir).sensor_readings.count()


def test_layers_are_read_without_a_shuffle_of_their_rows(spark):
    root = tempfile.mkdtemp(prefix="bioflow-test-")
    rows = spark.range(50).selectExpr(
        "id AS reading_id", "timestamp_seconds(1736500000 + 60 * id) AS sensor_timestamp", "'BR-1' AS bioreactor_id",
        "37D AS temperature", "7D AS ph", "50D AS dissolved_oxygen", "timestamp_seconds(1736600000) AS ingested_at")
    rows.write.parquet(f"{root}/landing")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():  # as with tables too large to be sent around
            spark.conf.set(name, value)
        layers.refresh_layers(spark, "sensor_readings", f"{root}/landing", f"{root}/layers")
        layer = layers.read_layer(spark, f"{root}/layers", "validate_sensor_readings")
        assert layer.count() == 50
        assert "SortMergeJoin" not in layer._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_layers_of_single_readings_share_one_removal_of_repeats(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="bioflow-test-")
    # Made-up readings: 1 was corrected, 2 was spoilt, 3 came twice, 4 has no time and 5 no temperature.
    rows = spark.createDataFrame(
        [(1, 10, 99.0, 1), (1, 10, 37.0, 2), (2, 20, 37.0, 1), (2, 20, 99.0, 2), (3, 90000, 37.0, 1), (3, 90000, 37.0, 1),
         (4, None, 37.0, 1), (5, 50, None, 1)], "reading_id bigint, s bigint, temperature double, landed bigint")
    rows.selectExpr("reading_id", "timestamp_seconds(s) AS sensor_timestamp", "'BR-1' AS bioreactor_id", "temperature",
                    "7D AS ph", "50D AS dissolved_oxygen", "timestamp_seconds(landed) AS ingested_at"
                    ).write.parquet(f"{root}/landing")
    source, built = layers.SOURCES["sensor_readings"], {}

    def watched(name, layer):
        def build(raw, as_of):
            built[name] = raw.storageLevel.useDisk
            return layer.build(raw, as_of)
        return replace(layer, build=build)

    monkeypatch.setitem(layers.SOURCES, "sensor_readings",
                        replace(source, layers={name: watched(name, layer) for name, layer in source.layers.items()}))
    layers.refresh_layers(spark, "sensor_readings", f"{root}/landing", f"{root}/layers")
    assert {name for name, kept in built.items() if kept} == {"validate_sensor_readings", "quarantine_readings"}

    def ids(layer):
        return sorted(r.reading_id for r in layers.read_layer(spark, f"{root}/layers", layer).collect())

    assert ids("validate_sensor_readings") == [1, 3] and ids("quarantine_readings") == [2, 5]
    quality = layers.read_layer(spark, f"{root}/layers", "data_quality")
    assert sorted(r.total_records for r in quality.collect()) == [2, 5]


class _EveryWindowFlagged:
    def score(self, windows, keep):
        return windows.select(*keep, F.lit(-1.0).alias("anomaly_score"), F.lit(1).alias("is_anomaly"))
