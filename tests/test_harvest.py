"""Harvest forecasts on growth courses made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from bioflow.operators.harvest import harvest_forecast
from bioflow.plans import batches as plans
from bioflow.sources import schemas as S

AS_OF = "2025-02-01 00:00:00"
#: Density per six hours: flat, growing, level for a day, falling.
COURSE = [1.0] * 4 + [1.5, 2.0, 2.5, 3.0, 3.5, 4.0] + [4.5] * 4 + [4.0, 3.5, 3.0]


def batch(batch_id, start, end=None, **more):
    record = {"batch_id": batch_id, "product_type": "Vaccine", "status": "Released" if end else "In Progress",
              "bioreactor_id": f"R-{batch_id}", "start_date": start, "end_date": end, "updated_at": datetime(2025, 1, 30)}
    return record | more


def test_forecast_follows_scale_and_delay(spark):
    done = datetime(2025, 1, 1), datetime(2025, 1, 20)
    records = [
        batch("done", *done), batch("sick", *done, contamination_confirmed=True),
        batch("usual", datetime(2025, 1, 30)), batch("slow", datetime(2025, 1, 29)), batch("late", datetime(2025, 1, 28)),
        batch("ancient", datetime(2025, 1, 2)), batch("silent", datetime(2025, 1, 31)),
        batch("new type", datetime(2025, 1, 30), product_type="Insulin"), batch("future", datetime(2025, 2, 2))]
    batches = spark.createDataFrame([tuple(r.get(f.name) for f in S.BATCHES.fields) for r in records], S.BATCHES)
    grown = {"done": COURSE, "sick": [9.0] * 30, "usual": [2 * d for d in COURSE[:8]],
             "slow": [1.0] * 4 + COURSE[:8], "late": COURSE[:16], "ancient": COURSE, "new type": COURSE[:8]}
    courses = spark.createDataFrame([(b, i, d) for b, densities in grown.items() for i, d in enumerate(densities)],
                                    "batch_id string, step int, density double")
    found = {r["batch_id"]: tuple(r)[4:] for r in harvest_forecast(courses, batches, AS_OF).collect()}
    now = datetime(2025, 2, 1)
    assert found == {
        "usual": (0, datetime(2025, 2, 1, 12), pytest.approx(9.0), False),
        "slow": (24, datetime(2025, 2, 1, 12), pytest.approx(4.5), False),
        "late": (0, now, pytest.approx(3.0), True),
        "ancient": (0, now, pytest.approx(3.0), True),
        "silent": (0, datetime(2025, 2, 2, 12), pytest.approx(4.5), False),
        "new type": (0, None, None, None)}


def test_running_batches_of_the_plant(spark, sf_dir):
    rows = plans.harvest_forecast(spark, sf_dir).collect()
    assert rows and len({r["batch_id"] for r in rows}) == len(rows)
    # Cultures of this plant level off on their fifth day and thin out from the seventh.
    assert all(not r["harvest_now"] for r in rows if r["culture_age_hours"] < 84)
    assert all(r["harvest_now"] for r in rows if r["culture_age_hours"] > 180 and r["delay_hours"] == 0)
