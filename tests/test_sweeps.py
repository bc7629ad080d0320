"""Overlapping steps, alert context, bursts, percentiles, payloads and reconciliation against SQL and hand-worked rows."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from bioflow.operators import intervals, messages, probes, reconciliation
from bioflow.operators.readings import checked_readings, rejected_rows, valid_rows
from bioflow.plans import readings as plans
from bioflow.plans.common import DEFAULT_AS_OF, store
from bioflow.sources.schemas import ALERTS, DEVICE_MESSAGES, PROCESS_STEPS, SENSOR_READINGS
from bioflow.sources.tables import read_table
from tests.conftest import assert_frames_match, duck

NOON = datetime(2025, 3, 1, 12)


def minutes(n: float) -> datetime:
    return NOON + timedelta(minutes=n)


def table(spark, schema, rows):
    """Rows given by some of their columns; the others are NULL."""
    return spark.createDataFrame([[r.get(f.name) for f in schema.fields] for r in rows], schema)


def reading(number: int, at: float, reactor: str = "BR-1", **values) -> dict:
    sound = {"temperature": 37.0, "ph": 7.0, "dissolved_oxygen": 45.0}
    return {"reading_id": number, "sensor_timestamp": minutes(at), "bioreactor_id": reactor,
            "ingested_at": minutes(at), **sound, **values}


@pytest.fixture(params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_sweeps_equal_pairwise_sql(spark, folder):
    steps, alerts, readings = (read_table(spark, folder, t) for t in ("process_steps", "alerts", "sensor_readings"))
    con = duck(folder)
    assert_frames_match(intervals.overlapping_steps(steps, DEFAULT_AS_OF), con.sql(intervals.OVERLAPPING_STEPS_SQL).df(),
                        ["step_id"])
    assert_frames_match(intervals.alert_context(alerts, readings), con.sql(intervals.ALERT_CONTEXT_SQL).df(), ["alert_id"])
    assert_frames_match(probes.probe_bursts(readings), con.sql(probes.PROBE_BURSTS_SQL).df(),
                        ["bioreactor_id", "burst_start"])


def test_overlaps_count_each_moment_once(spark):
    spans = [("ann", 0, 60), ("ann", 30, 90), ("ann", 40, 50), ("ann", 90, 95), ("ann", 2000, None), ("ann", 2100, 2160),
             ("bob", 0, 60), (" ", 0, 60), (" ", 0, 60), (None, 0, 60), ("eve", 5, 5), ("eve", 0, 10)]
    steps = table(spark, PROCESS_STEPS, [
        {"step_id": i, "performed_by": who, "started_at": minutes(a), "completed_at": None if b is None else minutes(b)}
        for i, (who, a, b) in enumerate(spans)])
    found = {r["step_id"]: (r["overlapping_steps"], round(r["overlap_hours"] * 60))
             for r in intervals.overlapping_steps(steps, minutes(2130)).collect()}
    assert found == {0: (2, 30), 1: (2, 30), 2: (2, 10), 4: (1, 30), 5: (1, 30)}


def test_context_is_the_newest_valid_reading_before_the_alert(spark):
    readings = table(spark, SENSOR_READINGS, [
        reading(1, 0), reading(2, 50, ph=6.9), reading(3, 50), reading(4, 55, ph=3.0), reading(5, 61),
        reading(6, 58, "BR-2"), reading(7, 59), {**reading(7, 59, ph=2.0), "ingested_at": minutes(90)}])
    at = {"a": 60, "b": 49, "c": 61, "d": 121, "e": 122, "f": -1}
    alerts = table(spark, ALERTS, [{"alert_id": k, "bioreactor_id": "BR-1", "alert_time": minutes(t)}
                                   for k, t in at.items()] * 2)
    found = {r["alert_id"]: (r["reading_id"], r["age_minutes"]) for r in intervals.alert_context(alerts, readings).collect()}
    assert found == {"a": (3, 10.0), "b": (1, 49.0), "c": (5, 0.0), "d": (5, 60.0), "e": (None, None), "f": (None, None)}
    wide = {r["alert_id"]: r["reading_id"] for r in intervals.alert_context(alerts, readings, 600).collect()}
    assert wide == {"a": 3, "b": 1, "c": 5, "d": 5, "e": 5, "f": None}


def test_bursts_cross_midnight(spark):
    times = [0, 4, 8.999, 14, 700, 704, 719, 722, 723, 2000, 5039, 5041]  # midnight is 720 minutes after noon
    found = probes.probe_bursts(table(spark, SENSOR_READINGS, [reading(i, t) for i, t in enumerate(times)] * 2))
    starts = {(r["burst_start"] - NOON).total_seconds() / 60: (r["reading_count"], r["silence_minutes"])
              for r in found.collect()}
    assert {k: n for k, (n, _) in starts.items()} == {0: 3, 14: 1, 700: 2, 719: 3, 2000: 1, 5039: 2}
    assert starts[0][1] is None and starts[14][1] == pytest.approx(5.001) and starts[719][1] == 15


@pytest.mark.parametrize("days", [(None, None), ("2025-02-03", "2025-02-03"), ("2025-01-20", "2025-04-11")])
def test_percentiles_keep_their_error_bound(spark, sf_dir, days):
    readings = read_table(spark, sf_dir, "sensor_readings")
    found = probes.parameter_percentiles(probes.daily_summaries(readings), *days).collect()
    low, high = days[0] or "2000-01-01", days[1] or "2100-01-01"
    values = {}
    for row in valid_rows(checked_readings(readings)).where(F.to_date("sensor_timestamp").between(low, high)).collect():
        for parameter in probes.SUMMARY_PARAMETERS:
            if row[parameter] is not None:
                values.setdefault((row["bioreactor_id"], parameter), []).append(row[parameter])
    assert {(r["bioreactor_id"], r["parameter"]) for r in found} == set(values)
    for r in found:
        known = values[r["bioreactor_id"], r["parameter"]]
        assert (r["value_count"], r["min_value"], r["max_value"]) == (len(known), min(known), max(known))
        for name, share in probes.PERCENTILES.items():
            assert sum(v <= r[name] for v in known) >= (share - 0.03) * len(known)
            assert sum(v < r[name] for v in known) <= (share + 0.03) * len(known)


GOOD = {"reading_id": 5, "sensor_timestamp": "2025-03-01T13:00:00.250+01:00", "bioreactor_id": "BR-1"}


@pytest.mark.parametrize("payload, expected", [
    (json.dumps(GOOD | {"ph": 7.1, "agitation_rpm": 120}), {"ph": 7.1, "agitation_rpm": 120, "other_fields": {}}),
    (json.dumps(GOOD | {"ph": "7.1", "pressure": None, "agitation_rpm": 120.5, "new": {"a": [1, None]}}),
     {"ph": None, "agitation_rpm": None, "other_fields": {"ph": "7.1", "agitation_rpm": 120.5, "new": {"a": [1, None]}}}),
    (json.dumps(GOOD | {"sensor_timestamp": "2025-03-01T12:00Z"}), {"sensor_timestamp": NOON}),
    (" " + json.dumps(GOOD, indent=2) + "\n", {"reading_id": 5}),
])
def test_readable_payloads(spark, payload, expected):
    found = messages.landed_payloads(table(spark, DEVICE_MESSAGES, [{"message_id": 1, "payload": payload}] * 2)).collect()
    assert len(found) == 1 and found[0]["readable"] and found[0]["unreadable_payload"] is None
    row = found[0].asDict() | {"other_fields": json.loads(found[0]["other_fields"])}
    assert {k: row[k] for k in expected} == expected
    if "sensor_timestamp" not in expected:
        assert row["sensor_timestamp"] == NOON + timedelta(milliseconds=250)


def test_unreadable_payloads_keep_their_text(spark):
    texts = [None, "", "null", "[1]", "gateway timeout", json.dumps(GOOD)[:-3], json.dumps(GOOD) + " x",
             json.dumps(GOOD) + ", {}", json.dumps([GOOD]),
             *(json.dumps({k: v for k, v in GOOD.items() if k != gone}) for gone in GOOD),
             *(json.dumps(GOOD | bad) for bad in (
                 {"reading_id": "5"}, {"reading_id": 5.5}, {"bioreactor_id": 1}, {"sensor_timestamp": "2025-03-01T12:00:00"},
                 {"sensor_timestamp": "2025-13-01T12:00:00Z"}, {"sensor_timestamp": 1740830400}))]
    rows = [{"message_id": i, "payload": text} for i, text in enumerate(texts)]
    found = messages.landed_payloads(table(spark, DEVICE_MESSAGES, rows)).collect()
    assert {r["message_id"]: (r["readable"], r["unreadable_payload"]) for r in found} == {
        i: (False, text) for i, text in enumerate(texts)}
    assert all(r[c] is None for r in found for c in (*messages.REQUIRED, *messages.MEASURES, "other_fields"))


def test_reconciliation_counts_what_differs(spark):
    nan = float("nan")
    readings = table(spark, SENSOR_READINGS, [reading(1, 0), reading(2, 1), reading(2, 1), reading(3, 2, ph=None),
                                              reading(4, 3, temperature=nan), reading(5, 800)])
    checked = checked_readings(readings)
    silver, quarantine = valid_rows(checked), rejected_rows(checked)

    def sums(silver_rows):
        differences = reconciliation.layer_differences(readings, silver_rows, quarantine)
        return [tuple(r)[1:] for r in reconciliation.layer_reconciliation(differences).orderBy("event_date").collect()]

    assert sums(silver) == [(4, 2, 2, 0, 0), (1, 1, 0, 0, 0)]
    assert sums(silver.where("reading_id <> 1")) == [(4, 1, 2, 1, 0), (1, 1, 0, 0, 0)]
    assert sums(silver.union(silver.where("reading_id = 5"))) == [(4, 2, 2, 0, 0), (1, 2, 0, 0, 1)]
    changed = silver.withColumn("ph", F.when(F.col("reading_id") == 2, 7.01).otherwise(F.col("ph")))
    assert sums(changed) == [(4, 2, 2, 1, 1), (1, 1, 0, 0, 0)]


def test_reconciliation_keeps_the_rows_that_differ(spark):
    folder = tempfile.mkdtemp(prefix="bioflow-test-")
    table(spark, SENSOR_READINGS, [reading(1, 0), reading(2, 1, ph=None)]).write.parquet(f"{folder}/sensor_readings.parquet")
    assert [tuple(r)[1:] for r in plans.layer_reconciliation(spark, folder).collect()] == [(2, 1, 1, 0, 0)]
    # A reading that lands after the layers were written is in neither.
    table(spark, SENSOR_READINGS, [reading(3, 2)]).write.mode("append").parquet(f"{folder}/sensor_readings.parquet")
    assert [tuple(r)[1:] for r in plans.layer_reconciliation(spark, folder).collect()] == [(3, 1, 1, 1, 0)]
    stored = store(spark, folder).read("layer_differences")
    assert stored.count() == 3 and [(r.reading_id, r.missing) for r in stored.where("differs").collect()] == [(3, 1)]
    # The rows are written where they were counted, not shuffled once more by whether they differ.
    assert not any("/differs=" in path for path in stored.inputFiles())
