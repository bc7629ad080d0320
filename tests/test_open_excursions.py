"""Episodes reported while readings arrive, in any order, against one pass over all of them."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from bioflow.operators.readings import excursions
from bioflow.sources.schemas import SENSOR_READINGS
from bioflow.streaming.open_excursions import Episode, ExcursionReports, ReactorState, current_excursions, follow


def made_up_readings(rng: random.Random) -> list[dict]:
    return [{"reading_id": i, "at": (i // 2) * 60, "landed": 0, "valid": rng.random() < 0.9, "temperature": 37.0,
             "ph": rng.choice([7.0, 7.0, 6.9, 7.2]), "dissolved_oxygen": rng.choice([45.0, 38.0])} for i in range(80)]


def test_last_reports_equal_one_pass():
    for seed in range(60):
        rng = random.Random(seed)
        readings = made_up_readings(rng)
        ended, running = follow({}, readings)
        # Each reading lands up to 600 later than measured, some of them twice.
        landing = sorted(((r["at"] + rng.randrange(600), r) for r in readings + rng.sample(readings, 9)), key=lambda x: x[0])
        state, reports, newest = ReactorState(), {}, 0
        while landing:
            size = rng.randint(1, 30)
            part, landing = landing[:size], landing[size:]
            state = ReactorState(state.saved())
            state.add(r for _, r in part)
            for e in state.changes(newest - 600, newest - 900):
                reports[e.parameter, e.start] = e
            newest = max([newest, *(r["at"] for _, r in part)])
        for e in state.changes(newest - 600, -1):
            reports[e.parameter, e.start] = e
        assert {k: e for k, e in reports.items() if e.count} == {(e.parameter, e.start): e for e in (*ended, *running.values())}


def test_silence_closes_and_a_reading_reopens():
    low = {"landed": 0, "valid": True, "temperature": 37.0, "ph": 6.9, "dissolved_oxygen": 45.0}
    state = ReactorState()
    state.add([low | {"reading_id": 1, "at": 100}])
    assert [(e.count, e.closed) for e in state.changes(0, 0)] == [(1, False)]
    assert state.next_silence() == 100
    assert [(e.count, e.closed) for e in state.changes(150, 101)] == [(1, True)]
    assert state.next_silence() is None and state.changes(160, 120) == []
    state.add([low | {"reading_id": 2, "at": 170}, low | {"reading_id": 3, "at": 90}])  # the second comes too late
    assert state.changes(165, 110) == [Episode("ph", 100, 170, 2, 6.9, 6.95 - 6.9)]


def test_reports_of_landed_readings_equal_the_batch_job(spark, tmp_path):
    rng, start = random.Random(3), datetime(2025, 3, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(400):  # made-up readings: one reactor has most of them, R-2 falls silent after two hours
        reactor = "R-2" if i % 10 == 0 and i < 120 else "R-1"
        at = start + timedelta(minutes=i)
        rows.append({"reading_id": i, "bioreactor_id": reactor, "sensor_timestamp": at,
                     "ingested_at": at + timedelta(minutes=rng.randrange(50)), "temperature": rng.choice([37.0, 37.0, 50.0]),
                     "ph": 6.9 if reactor == "R-2" or i > 150 else rng.choice([7.0, 7.2]),
                     "dissolved_oxygen": rng.choice([45.0, 38.0, 39.0])})
    rows.sort(key=lambda r: r["ingested_at"])
    parts = [rows[:130], rows[120:260], rows[260:]]  # ten readings land twice
    frames = [spark.createDataFrame([[r.get(f.name) for f in SENSOR_READINGS] for r in part], SENSOR_READINGS) for part in parts]
    sink, landed = str(tmp_path / "sink"), None
    for number, frame in enumerate(frames):
        landed = frame if landed is None else landed.unionByName(frame)
        # The second part is run twice, as after a failure, and each part by a job that was started anew.
        for _ in range(2 if number == 1 else 1):
            ExcursionReports(sink, str(tmp_path / "held")).append(frame, number)
        got = current_excursions(spark.read.parquet(sink))
        assert sorted(map(tuple, got.drop("closed").collect())) == sorted(map(tuple, excursions(landed).collect()))
    silent = got.where((F.col("bioreactor_id") == "R-2") & (F.col("parameter") == "ph")).collect()
    valid = sum(r["bioreactor_id"] == "R-2" and r["temperature"] == 37.0 for r in rows)
    assert [(e.reading_count, e.closed) for e in silent] == [(valid, True)]
    assert [e.bioreactor_id for e in got.where("not closed and parameter = 'ph'").collect()] == ["R-1"]
