"""Reactor state documents, batch records and model runs on hand-worked rows; filters and limits of the listings."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from bioflow.functions.digests import content_digest
from bioflow.operators import alerts, audit, equipment, overview, readings, records
from bioflow.operators.batches import list_batches
from bioflow.sources import schemas as S
from pyspark.sql import functions as F

NOW = datetime(2025, 3, 10, 12)


def ago(hours: float) -> datetime:
    return NOW - timedelta(hours=hours)


def table(spark, schema, *rows):
    """Rows given by some of their columns; the others are NULL."""
    return spark.createDataFrame([[r.get(f.name) for f in schema.fields] for r in rows], schema)


BATCH = {"batch_id": "B-1", "product_name": "mAb one", "product_type": "Vaccine", "status": "In Progress",
         "bioreactor_id": "BR-1", "manufacturing_site": "Basel", "responsible_person": "Ann", "start_date": ago(60),
         "target_yield": 90.0, "updated_at": ago(1)}
READING = {"bioreactor_id": "BR-1", "temperature": 37.0, "ph": 7.0, "dissolved_oxygen": 45.0, "agitation_rpm": 120}


def test_reactor_snapshot_holds_the_state_at_that_time(spark):
    vessels = table(spark, S.EQUIPMENT, {
        "equipment_id": "BR-1", "name": "Tank", "equipment_type": "Bioreactor", "status": "Operational", "location": "Basel",
        "working_volume_l": 500.0, "installed_on": date(2020, 1, 1), "health_score": 91.0},
        {"equipment_id": "BR-2", "name": "Spare", "equipment_type": "Bioreactor", "status": "Offline", "location": "Basel"},
        {"equipment_id": "EQ-1", "name": "Spinner", "equipment_type": "Centrifuge", "status": "Operational"})
    events = table(spark, S.EQUIPMENT_EVENTS, *(
        {"event_id": i, "equipment_id": "BR-1", "event_type": kind, "event_time": at} for i, (kind, at) in enumerate([
            ("Preventive Maintenance", ago(99)), ("Preventive Maintenance", ago(50)), ("Corrective Maintenance", ago(70)),
            ("Corrective Maintenance", ago(-1)), ("Cycle", ago(2))])))
    sensed = table(spark, S.SENSOR_READINGS, *(
        READING | {"reading_id": i, "sensor_timestamp": at, "ingested_at": at, "cell_density": density} | more
        for i, (at, density, more) in enumerate([
            (ago(30), 4.0, {}), (ago(20), 6.0, {}), (ago(10), 9.0, {"ph": 3.0}), (ago(3), None, {"ph": 6.8}),
            (ago(-1), 8.0, {})])))
    warned = table(spark, S.ALERTS, *(
        {"alert_id": str(i), "bioreactor_id": "BR-1", "alert_time": at, "risk_score": score}
        for i, (at, score) in enumerate([(ago(200), 0.9), (ago(100), 0.8), (ago(5), 0.2), (ago(-2), 0.9)])))
    telemetry = table(spark, S.EQUIPMENT_READINGS, *(
        {"reading_id": i, "equipment_id": "BR-1", "equipment_type": "Bioreactor", "sensor_timestamp": at,
         "vibration_level": level, "runtime_hours": 500.0, "ingested_at": at}
        for i, (at, level) in enumerate([(ago(9), 1.0), (ago(4), 2.0), (ago(-1), 5.0)])))
    found = {r["bioreactor_id"]: r.asDict(True) for r in overview.reactor_snapshot(
        vessels, events, sensed, table(spark, S.BATCHES, BATCH), warned, telemetry, NOW).collect()}
    assert set(found) == {"BR-1", "BR-2"}
    state = found["BR-1"]
    assert state["vessel"] == {"name": "Tank", "status": "Operational", "site": "Basel", "manufacturer": None,
                               "working_volume_l": 500.0, "installed_on": date(2020, 1, 1), "recorded_health_score": 91.0}
    assert state["process_state"] == {"current_batch_id": "B-1", "product_name": "mAb one", "batch_status": "In Progress",
                                      "start_date": ago(60), "culture_age_hours": 60.0, "phase": "exponential"}
    assert state["last_maintenance"] == {"preventive": ago(50), "corrective": ago(70)}
    assert {k: state["latest_sensors"][k] for k in ("sensor_timestamp", "ph", "ph_in_spec", "temperature_in_spec", "status")} == {
        "sensor_timestamp": ago(3), "ph": 6.8, "ph_in_spec": False, "temperature_in_spec": True, "status": "Warning"}
    assert state["health"]["health_score"] == 100 - 10 * 2.0 - 500 / 500
    assert state["alerts"] == {"alerts_7d": 2, "high_alerts_7d": 1, "latest_risk_score": 0.2, "latest_alert_time": ago(5)}
    assert state["predictions"] == {"peak_cell_density": 6.0, "peak_time": ago(20), "predicted_yield": 90 + 5 * 2 + 1.5}
    assert all(found["BR-2"][part] is None for part in ("process_state", "latest_sensors", "alerts", "predictions"))


def test_batch_record_orders_its_parts(spark):
    flaw = {"deviation_id": "D-1", "description": "late feed", "severity": "Minor", "investigation_required": False}
    batches = table(spark, S.BATCHES, BATCH | {"deviations": [flaw]}, BATCH | {"batch_id": "B-2", "status": "On Hold"})
    tests = table(spark, S.QC_TESTS, *({"test_id": f"T{i}", "batch_id": "B-1", "test_name": name, "result_value": value,
                                        "tested_at": ago(i)}
                                       for i, (name, value) in enumerate([("Purity", 96.0), ("Potency", 80.0), ("Purity", 94.0)])))
    lots = table(spark, S.MATERIAL_USAGE, *({"usage_id": i, "batch_id": "B-1", "material_name": name, "lot_number": "L",
                                             "expiry_date": day, "used_at": ago(0)}
                                            for i, (name, day) in enumerate([("Salt", date(2025, 3, 9)), ("Acid", date(2025, 3, 10))])))
    steps = table(spark, S.PROCESS_STEPS, *({"step_id": i, "batch_id": "B-1", "step_number": n, "step_name": f"step {n}",
                                             "critical_parameters": {"rpm": str(n)}} for i, n in enumerate([3, 1, 2])))
    signed = table(spark, S.SIGNATURES, {"signature_id": "S", "batch_id": "B-1", "user_id": "u", "signed_at": ago(1),
                                         "digital_signature": "not the digest"})
    record = records.batch_record(batches, tests, lots, steps, signed, NOW)
    found = {r["batch_id"]: r.asDict(True) for r in record.collect()}
    whole = found["B-1"]
    assert whole["header"]["product_name"] == "mAb one" and whole["header"]["target_yield"] == 90.0
    assert [(t["test_name"], t["test_id"], t["pass_fail"]) for t in whole["quality_control"]] == [
        ("Potency", "T1", "Fail"), ("Purity", "T2", "Fail"), ("Purity", "T0", "Pass")]
    assert [(m["material_name"], m["expired_at_use"]) for m in whole["raw_materials"]] == [("Acid", False), ("Salt", True)]
    assert [(s["step_number"], s["critical_parameters"]) for s in whole["process_steps"]] == [
        (n, {"rpm": str(n)}) for n in (1, 2, 3)]
    assert whole["deviations"] == [flaw] and [s["signature_valid"] for s in whole["signatures"]] == [False]
    parts = ("raw_materials", "process_steps", "quality_control", "deviations", "signatures")
    assert all(found["B-2"][part] == [] for part in parts)
    digest = record.select("batch_id", content_digest(F.struct("header", *parts)).alias("d")).collect()
    assert {r["batch_id"]: r["d"] for r in digest} == {k: r["checksums"]["content_digest"] for k, r in found.items()}


def test_listings_filter_before_they_cut(spark):
    batches = table(spark, S.BATCHES, *(BATCH | {"batch_id": f"B-{i}", "product_name": name, "status": status,
                                                 "start_date": ago(i)}
                                        for i, (name, status) in enumerate([
                                            ("mAb 50%", "Released"), ("MAB 500", "Released"), ("m_b", "On Hold")])))

    def names(**filters):
        return {r["product_name"] for r in list_batches(batches, **filters).collect()}

    assert names() == {"mAb 50%", "MAB 500", "m_b"} and names(status="released") == set()
    assert names(product="mab 50") == {"mAb 50%", "MAB 500"} and names(product="50%") == {"mAb 50%"}
    assert names(product="M_B") == {"m_b"} and names(status="On Hold", limit=1) == {"m_b"}
    machines = table(spark, S.EQUIPMENT, *({"equipment_id": f"EQ-{i}", "name": "n", "equipment_type": kind, "status": status}
                                           for i, (kind, status) in enumerate([
                                               ("CENTRIFUGE ", "Warning"), ("Mixing Tank", "Warning"), ("Mixing Tank", "Offline")])))
    assert {r["equipment_id"] for r in equipment.list_equipment(machines, "Warning", "centri").collect()} == {"EQ-0"}
    assert {r["equipment_id"] for r in equipment.list_equipment(machines, None, "tank").collect()} == {"EQ-1", "EQ-2"}
    warned = table(spark, S.ALERTS, *({"alert_id": str(i), "bioreactor_id": f"BR-{i % 2}", "alert_time": ago(i), "risk_score": s}
                                      for i, s in enumerate([0.1, 0.75, 0.8, 0.9])))
    assert [r["alert_id"] for r in alerts.list_alerts(warned, "BR-1", "High", 5).collect()] == ["1", "3"]
    assert [r["alert_id"] for r in alerts.list_alerts(warned, None, "High", 2).collect()] == ["1", "2"]


@pytest.mark.parametrize("hours", [0, 169, -1, 2.5])
def test_history_refuses_other_spans(spark, hours):
    with pytest.raises(ValueError):
        readings.sensor_history(table(spark, S.SENSOR_READINGS), NOW, hours)


def test_recent_actions_keep_the_newest_of_each_user(spark):
    log = table(spark, S.AUDIT_LOG, *({"audit_id": f"{i:02d}", "event_time": ago(i), "user_id": user, "action": "READ",
                                       "entity_type": "batch", "entity_id": "B-1"}
                                      for i, user in enumerate(["ann"] * 12 + ["bob"] * 2)))
    found = {}
    for r in audit.recent_user_actions(log).collect():
        found.setdefault(r["user_id"], set()).add(r["audit_id"])
    assert found == {"ann": {f"{i:02d}" for i in range(10)}, "bob": {"12", "13"}}
