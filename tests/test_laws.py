"""Rules stated as laws, checked on small rows built here and on the plant tables.

Rows built in these tests are made up for the test; odd values (NULL, NaN,
boundary scores, repeated keys) are included on purpose.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from bioflow.functions.digests import signature_digest
from bioflow.functions.rules import in_range, risk_action, risk_band
from bioflow.models.features import baseline_yield_column, holdout_split, split_column
from bioflow.operators import batches as B
from bioflow.operators import conformance as X
from bioflow.sources.schemas import BATCHES, SESSION_ACTIONS
from bioflow.sources.tables import PlantTables


def _ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _rows(schema, records):
    """Full-width rows of ``schema`` from partial dicts (missing fields are NULL)."""
    return [tuple(r.get(f.name) for f in schema.fields) for r in records]


def test_baseline_yield_formula(spark):
    df = spark.createDataFrame(
        [(1.35, 97.0, 97.0, 0.18, 0.03, 0.02, 12), (None, 97.0, 97.0, 0.18, 0.03, 0.02, 12),
         (9.0, 99.0, 99.0, 0.0, 0.0, 0.0, 1)],
        "cell_density_48h double, viability_48h double, media_lot_quality_score double, "
        "lactate_production_rate double, temp_variance_24h double, ph_variance_24h double, "
        "cell_line_passage_number int")
    got = [r[0] for r in df.select(baseline_yield_column()).collect()]
    assert math.isclose(got[0], 92.3, abs_tol=1e-9)
    assert got[1] is None
    assert got[2] == 98.0  # clipped at the top of the range


def test_signature_digest_example(spark):
    df = spark.createDataFrame([("USR-001", "B2024-001", _ts("2024-12-05 14:30:00"))],
                               "user_id string, batch_id string, signed_at timestamp")
    digest = df.select(signature_digest(F.col("user_id"), F.col("batch_id"), F.col("signed_at"))).first()[0]
    assert digest == "62c8726c0060ea104cc24b3bcfe7642f7ec143095ce65cb1010ddd25101128ec"


def test_signature_digest_keeps_fraction(spark):
    df = spark.createDataFrame([("U", "B", _ts("2024-12-05 14:30:00.250000"))],
                               "user_id string, batch_id string, signed_at timestamp")
    digest = df.select(signature_digest(F.col("user_id"), F.col("batch_id"), F.col("signed_at"))).first()[0]
    import hashlib
    assert digest == hashlib.sha256(b"U:B:SIGN:2024-12-05T14:30:00.250000").hexdigest()


def test_risk_band_boundaries(spark):
    df = spark.createDataFrame([(0.29,), (0.3,), (0.69,), (0.7,), (None,)], "s double")
    got = [(r[0], r[1]) for r in df.select(risk_band(F.col("s")), risk_action(F.col("s"))).collect()]
    assert got == [("Low", "Monitor"), ("Medium", "Investigate"), ("Medium", "Investigate"),
                   ("High", "Immediate Action"), (None, None)]


def test_range_rule_is_false_for_null_and_nan(spark):
    df = spark.createDataFrame([(37.0,), (None,), (float("nan"),), (30.0,), (42.0,), (42.0001,)], "t double")
    got = [r[0] for r in df.select(in_range(F.col("t"), 30.0, 42.0)).collect()]
    assert got == [True, False, False, True, True, False]


def test_yield_trends_example(spark):
    as_of = "2025-05-06 00:00:00"
    base = {"product_name": "Made-up mAb", "status": "Released", "updated_at": _ts("2025-05-01 00:00:00"),
            "start_date": _ts("2025-04-01 00:00:00")}
    rows = [dict(base, batch_id=f"B{i}", yield_percent=y) for i, y in enumerate([90.0, 80.0, 0.0, None])]
    # An older version of B0 with another yield is superseded by the newer one.
    rows.append(dict(base, batch_id="B0", yield_percent=10.0, updated_at=_ts("2025-04-02 00:00:00")))
    df = spark.createDataFrame(_rows(BATCHES, rows), BATCHES)
    r = B.yield_trends(df, as_of, 90).first()
    assert (r.total_batches, r.avg_yield, r.min_yield, r.max_yield, r.below_target_count, r.success_rate) == \
        (4, 85.0, 80.0, 90.0, 1, 50.0)


@pytest.mark.parametrize("difficulty,score,grade", [("easy", 50, "C"), ("medium", 75, "B"), ("hard", 100, "A")])
def test_session_grades_for_a_clean_run(spark, difficulty, score, grade):
    steps = X.CHECKLISTS["maintenance"]
    rows = [{"action_id": i, "session_id": "S1", "scenario": "maintenance", "difficulty": difficulty,
             "action": a, "performed_by": "trainee", "seq": i + 1,
             "action_time": _ts(f"2025-02-01 10:{i:02d}:00")} for i, a in enumerate(steps)]
    # A repeated row and an action after completion, which must not count.
    rows.append(dict(rows[0]))
    rows.append({**rows[1], "action_id": 99, "seq": 99, "action": "made_up_extra_step"})
    df = spark.createDataFrame(_rows(SESSION_ACTIONS, rows), SESSION_ACTIONS)
    r = X.session_summary(df).first()
    assert (r.score, r.grade, r.status, r.correct_count, r.incorrect_count) == (score, grade, "completed", 5, 0)
    assert r.elapsed_minutes == 4.0


def test_running_score_blocks_do_not_change_result(spark, sf_dir):
    acts = PlantTables(spark, sf_dir).session_actions
    whole = X.score_actions(acts).orderBy("action_id").collect()
    blocked = X.score_actions(acts, bucket_rows=2).orderBy("action_id").collect()
    assert whole == blocked


def test_holdout_split_is_repeatable_and_balanced(spark, sf_dir):
    batches = PlantTables(spark, sf_dir).batches
    a = {r.batch_id: r.split for r in holdout_split(batches).collect()}
    b = {r.batch_id: r.split for r in holdout_split(batches.repartition(7)).collect()}
    assert a == b
    n = len(a)
    share = sum(v == "test" for v in a.values()) / n
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / n)
    # A batch keeps its side when other batches are left out.
    ids = sorted(a)[: n // 2]
    sub = batches.where(F.col("batch_id").isin(ids))
    assert {r.batch_id: r.split for r in holdout_split(sub).collect()} == {k: a[k] for k in ids}


def test_split_depends_on_seed(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    one = [r[0] for r in df.select(split_column(42, 0.2, "k")).collect()]
    two = [r[0] for r in df.select(split_column(7, 0.2, "k")).collect()]
    assert one != two


def test_current_batches_merge_is_order_free(spark, sf_dir):
    batches = PlantTables(spark, sf_dir).batches
    full = B.current_batches(batches)
    left = batches.where(F.col("updated_at") < F.lit("2025-03-01").cast("timestamp"))
    right = batches.where(F.col("updated_at") >= F.lit("2025-03-01").cast("timestamp"))
    forward = B.merge_batch_versions(B.merge_batch_versions(None, left), right)
    backward = B.merge_batch_versions(B.merge_batch_versions(None, right), left)
    again = B.merge_batch_versions(forward, batches)
    key = ["batch_id"]
    expect = sorted(full.collect())
    assert sorted(forward.collect()) == expect
    assert sorted(backward.collect()) == expect
    assert sorted(again.collect()) == expect
    assert full.count() == batches.select("batch_id").distinct().count()
    assert full.select(*key).distinct().count() == full.count()


def test_risk_history_against_brute_force(spark):
    from datetime import timedelta

    from bioflow.operators.alerts import risk_history
    from bioflow.sources.schemas import ALERTS
    t0 = _ts("2025-01-10 06:00:00")
    # Made-up alerts on two reactors: exact 7- and 90-day edges, equal times, NULL scores, a repeated row.
    offsets = [(0, 0.8), (7 * 24 * 60, 0.2), (7 * 24 * 60, None), (7 * 24 * 60 + 1, 0.75), (90 * 24 * 60, 0.1),
               (90 * 24 * 60 + 1, 0.9), (91 * 24 * 60, 0.71), (3, None), (18 * 60, 0.69), (23 * 60 + 59, 0.7)]
    recs = []
    for reactor in ("BR-A", "BR-B"):
        for i, (minutes, score) in enumerate(offsets):
            recs.append({"alert_id": f"{reactor}-{i}", "bioreactor_id": reactor,
                         "alert_time": t0 + timedelta(minutes=minutes), "risk_score": score,
                         "confidence": 0.9, "alert_type": "made-up", "model_version": "test"})
    recs.append(dict(recs[3]))
    got = {r.alert_id: r for r in risk_history(spark.createDataFrame(_rows(ALERTS, recs), ALERTS)).collect()}
    distinct = {r["alert_id"]: r for r in recs}
    assert len(got) == len(distinct)
    for aid, r in distinct.items():
        same = [x for x in distinct.values() if x["bioreactor_id"] == r["bioreactor_id"]]
        week = [x["risk_score"] for x in same if r["alert_time"] - timedelta(days=7) <= x["alert_time"] <= r["alert_time"]
                and x["risk_score"] is not None]
        high = [x for x in same if r["alert_time"] - timedelta(days=90) <= x["alert_time"] <= r["alert_time"]
                and x["risk_score"] is not None and x["risk_score"] >= 0.7]
        g = got[aid]
        assert (g.mean_7d is None) == (not week)
        if week:
            assert math.isclose(g.mean_7d, sum(week) / len(week)) and g.max_7d == max(week)
        assert g.high_count_90d == len(high), aid


@pytest.mark.parametrize("bucket", ["hour", "day"])
def test_excursions_across_bucket_edges_against_brute_force(spark, bucket):
    from datetime import timedelta

    from bioflow.operators.readings import excursions
    from bioflow.sources.schemas import SENSOR_READINGS
    t0 = _ts("2025-02-01 22:10:00")
    # Made-up temperatures every 20 minutes for a day and a half: runs that cross hour and day edges,
    # a whole out-of-spec stretch spanning several buckets, and a lone in-spec reading splitting two runs.
    temps = ([37.0] * 2 + [38.0, 38.5, 37.9] + [37.0] + [36.0] * 14 + [37.05] + [39.0, 36.5] + [37.0] * 3
             + [36.8] * 30 + [37.1, 37.2, 37.0])
    recs = [{"reading_id": i, "sensor_timestamp": t0 + timedelta(minutes=20 * i), "bioreactor_id": "BR-T",
             "temperature": v, "ph": 7.0, "dissolved_oxygen": 45.0, "ingested_at": t0 + timedelta(minutes=20 * i + 1)}
            for i, v in enumerate(temps)]
    got = excursions(spark.createDataFrame(_rows(SENSOR_READINGS, recs), SENSOR_READINGS), bucket)
    got = sorted((r.start_time.replace(tzinfo=timezone.utc), r.end_time.replace(tzinfo=timezone.utc),
                  r.reading_count, r.peak_value) for r in got.where("parameter = 'temperature'").collect())
    want, run = [], []
    for r in recs + [None]:
        if r is not None and not 36.9 <= r["temperature"] <= 37.1:
            run.append(r)
            continue
        if run:
            peak = max(run, key=lambda x: (max(36.9 - x["temperature"], x["temperature"] - 37.1),
                                           -x["sensor_timestamp"].timestamp()))
            want.append((run[0]["sensor_timestamp"], run[-1]["sensor_timestamp"], len(run), peak["temperature"]))
            run = []
    assert got == sorted(want)


def test_excursions_are_stitched_from_one_pass_over_the_hours(spark):
    from bioflow.operators.readings import excursion_runs
    # Made-up minutes of the day and temperatures; rows without a reactor or a time are never joined over an hour's edge.
    rows = [("BR-1", 50, 39.0), ("BR-1", 70, 38.0), ("BR-1", None, 39.0), ("BR-2", 50, 38.0), ("BR-2", 70, 37.0),
            ("BR-2", 130, 38.0), ("BR-2", 310, 39.0), (None, 50, 38.0), (None, 70, 38.0)]
    valid = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                  "reading_id bigint, bioreactor_id string, minute int, temperature double").selectExpr(
        "*", "timestamp_seconds(60 * minute) AS sensor_timestamp", "7D AS ph", "45D AS dissolved_oxygen")
    runs = excursion_runs(valid)
    assert "Join" not in runs._jdf.queryExecution().executedPlan().toString()
    got = {(r.bioreactor_id, r.minute, r.reading_count, r.peak_value, r.from_first, r.to_last)
           for r in runs.withColumn("minute", F.unix_seconds("start_time") / 60).collect()}
    assert got == {("BR-1", 50, 2, 39.0, True, True), ("BR-1", None, 1, 39.0, True, True),
                   ("BR-2", 50, 1, 38.0, True, False), ("BR-2", 130, 2, 39.0, False, True),
                   (None, 50, 1, 38.0, True, True), (None, 70, 1, 38.0, True, True)}


def test_growth_phase_and_factor_follow_the_cut_points(spark):
    from bioflow.functions.rules import growth_factor, growth_phase
    ages = [None, -1.0, 0.0, 23.999, 24.0, 60.0, 95.999, 96.0, 143.5, 144.0, 168.0, 500.0]

    def expect(h):
        if h is None:
            return None, None
        if h < 24:
            return "lag", 0.1
        if h < 96:
            return "exponential", (h - 24) / 72
        if h < 144:
            return "stationary", 1.0
        return "death", 1 - 0.3 * (h - 144) / 24

    df = spark.createDataFrame([(a,) for a in ages], "h double")
    got = df.select(growth_phase(F.col("h")), growth_factor(F.col("h"))).collect()
    for h, (phase, factor) in zip(ages, got):
        want_phase, want_factor = expect(h)
        assert phase == want_phase
        assert (factor is None and want_factor is None) or math.isclose(factor, want_factor, abs_tol=1e-12)
