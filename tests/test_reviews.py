"""Batch reviews on small plant records made up for the test."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from bioflow.operators import reviews as V
from bioflow.operators.readings import reading_coverage
from bioflow.sources import schemas as S


def table(spark, schema, *rows):
    """Rows given as dictionaries; columns left out are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def batch(batch_id, status, **more):
    record = {"batch_id": batch_id, "product_name": "P", "product_type": "Vaccine", "status": status,
              "bioreactor_id": f"R-{batch_id}", "start_date": datetime(2025, 1, 6), "updated_at": datetime(2025, 2, 1)}
    return record | more


def deviation(severity):
    return ("D", "text", severity, None)


def purity(batch_id, value):
    return {"batch_id": batch_id, "test_name": "Purity", "test_id": f"T-{batch_id}", "result_value": value,
            "tested_at": datetime(2025, 1, 20)}


def use(batch_id, used_day):
    return {"batch_id": batch_id, "lot_number": "L", "used_at": datetime(2025, 1, used_day), "expiry_date": date(2025, 1, 10)}


def test_release_blockers(spark):
    batches = table(
        spark, S.BATCHES, batch("good", " qc review"), batch("bare", "On Hold"),
        batch("bad", "QA Review", deviations=[deviation("major"), None]),
        batch("gone", "QA Review", updated_at=datetime(2025, 1, 1)), batch("gone", "Released"))
    tests = table(spark, S.QC_TESTS, purity("good", 99.0), purity("bad", 80.0), purity("gone", 10.0))
    steps = table(spark, S.PROCESS_STEPS, {"batch_id": "good", "status": "completed "},
                  {"batch_id": "bad", "status": "Completed"}, {"batch_id": "bad"})
    uses = table(spark, S.MATERIAL_USAGE, use("good", 10), use("bad", 10), use("bad", 11))
    signed = {"user_id": "u", "signed_at": datetime(2025, 1, 30)}
    digest = spark.sql("SELECT sha2('u:good:SIGN:2025-01-30T00:00:00', 256)").first()[0]
    signatures = table(spark, S.SIGNATURES, signed | {"batch_id": "good", "digital_signature": digest},
                       signed | {"batch_id": "bad", "digital_signature": digest})
    found = {r["batch_id"]: r for r in V.release_readiness(batches, tests, steps, uses, signatures).collect()}
    assert set(found) == {"good", "bare", "bad"}
    assert found["good"]["blockers"] == [] and found["good"]["ready"]
    assert found["bare"]["blockers"] == ["qc_tests", "process_steps", "signatures"] and not found["bare"]["ready"]
    assert found["bad"]["blockers"] == ["qc_tests", "process_steps", "deviations", "materials", "signatures"]


def test_yearly_review(spark):
    batches = table(
        spark, S.BATCHES, batch("a", "Released", yield_percent=95.0, deviations=[deviation("Major"), deviation("Minor"), None]),
        batch("b", "rejected ", product_name=" p", yield_percent=85.0, contamination_confirmed=True),
        batch("c", "Rejected", yield_percent=0.0), batch("d", "On Hold", yield_percent=float("nan")),
        batch("e", "Released", start_date=datetime(2024, 12, 31)))
    rows = V.annual_product_review(batches, table(spark, S.QC_TESTS, purity("a", 99.0), purity("b", 80.0)),
                                   table(spark, S.MATERIAL_USAGE, use("a", 11), use("a", 12), use("b", 1)))
    found = {r["review_year"]: tuple(r) for r in rows.collect()}
    assert found == {2025: ("p", 2025, 4, 1, 2, 90.0, 1, 2, 1, 1, 1, 1),
                     2024: ("p", 2024, 1, 1, 0, None, 0, 0, 0, 0, 0, 0)}


def test_detector_rates(spark):
    batches = table(spark, S.BATCHES, batch("sick", "Rejected", contamination_confirmed=True),
                    batch("well", "Released", contamination_confirmed=False), batch("open", "On Hold"))

    def alert(alert_id, batch_id, score, day=8):
        return {"alert_id": alert_id, "bioreactor_id": f"R-{batch_id}", "alert_time": datetime(2025, 1, day, 12),
                "risk_score": score, "model_version": "m"}

    alerts = table(spark, S.ALERTS, alert("1", "sick", 0.9), alert("1", "sick", 0.9), alert("2", "sick", 0.75),
                   alert("3", "well", 0.8), alert("4", "well", 0.1), alert("5", "well", 0.2), alert("6", "open", 0.9),
                   alert("7", "well", float("nan")), alert("8", "none", 0.9), alert("9", "well", 0.1, day=13))
    found = {r["week_start"]: tuple(r)[2:] for r in V.detector_monitoring(alerts, batches).collect()}
    assert found[date(2025, 1, 6)] == (8, 3, 1, 1, 1, 2, pytest.approx(1 / 3), 0.5)
    assert found[date(2025, 1, 13)] == (1, 0, 0, 0, 0, 1, 0.0, None)


def test_golden_course(spark):
    batches = table(spark, S.BATCHES, batch("a", "Released", yield_percent=90.0), batch("b", "Released", yield_percent=99.0),
                    batch("c", "Rejected", yield_percent=99.0), batch("d", "Released", product_type="Insulin"))
    values = {"a": [36.0, 38.0], "b": [39.0], "c": [40.0], "d": [37.0]}
    readings = table(spark, S.SENSOR_READINGS, *[
        {"reading_id": ord(b) * 10 + i, "bioreactor_id": f"R-{b}", "sensor_timestamp": datetime(2025, 1, 7, i),
         "temperature": v, "ph": 7.0, "dissolved_oxygen": 45.0, "glucose": float("nan"), "ingested_at": datetime(2025, 1, 8)}
        for b, temperatures in values.items() for i, v in enumerate(temperatures)])
    courses = V.daily_courses(readings, batches)
    rows = V.compare_courses(courses, V.golden_courses(courses, batches), batches).collect()
    assert {r["parameter"] for r in rows} == {"temperature", "ph", "dissolved_oxygen"}
    assert {r["culture_day"] for r in rows} == {1}
    found = {r["batch_id"]: tuple(r)[4:] for r in rows if r["parameter"] == "temperature"}
    spread = 2 ** 0.5
    assert found["a"] == (37.0, 2, 38.0, pytest.approx(spread), pytest.approx(-1 / spread))
    assert found["c"] == (40.0, 2, 38.0, pytest.approx(spread), pytest.approx(2 / spread))
    assert found["d"] == (37.0, 0, None, None, None)
    assert {r["deviation"] for r in rows if r["parameter"] == "ph"} == {None}


def test_coverage_spans_midnight_and_silent_days(spark):
    times = [datetime(2025, 1, 6, 22), datetime(2025, 1, 6, 23), datetime(2025, 1, 7, 2), datetime(2025, 1, 10, 2)]
    readings = table(spark, S.SENSOR_READINGS, *[
        {"reading_id": i, "bioreactor_id": "R", "sensor_timestamp": t, "ingested_at": t} for i, t in enumerate(times)])
    found = {r["reading_date"].day: (r["reading_count"], r["active_hours"], r["max_gap_minutes"])
             for r in reading_coverage(readings).collect()}
    assert found == {6: (2, 2, 60.0), 7: (1, 1, 180.0), 8: (0, 0, 4320.0), 9: (0, 0, 4320.0), 10: (1, 1, 4320.0)}
