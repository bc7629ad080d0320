"""The yield model on enough batches to learn from, and maintenance alerts from landed telemetry."""

from __future__ import annotations

import tempfile
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import numpy as np
import pandas as pd

from bioflow.models.features import YIELD_FEATURES
from bioflow.models.yield_model import GBT_PARAMS, fit_yield_model
from bioflow.plans import models
from bioflow.sources.store import TableStore

# Mean and spread of made-up early-culture features.
SPREAD = {"cell_density_24h": (0.45, 0.09), "cell_density_48h": (1.76, 0.19), "viability_24h": (97, 2.0),
          "viability_48h": (96, 2.4), "glucose_consumption_rate": (0.054, 0.006), "lactate_production_rate": (0.02, 0.003),
          "temp_variance_24h": (0.004, 0.01), "ph_variance_24h": (0.0006, 0.0017), "media_lot_quality_score": (95, 5.4),
          "cell_line_passage_number": (15, 5.7), "inoculation_density": (0.3, 0.05)}


def made_up_batches(n: int) -> pd.DataFrame:
    """Batches whose yield depends on density, viability, medium and passage; noise makes up half of its variance."""
    rng = np.random.default_rng(0)
    x = pd.DataFrame({name: rng.normal(*SPREAD[name], n) for name in YIELD_FEATURES})
    x["yield_percent"] = (87 + 10 * (x.cell_density_48h - 1.76) + 0.5 * (x.viability_48h - 96)
                          + 0.3 * (x.media_lot_quality_score - 95) - 0.1 * (x.cell_line_passage_number - 15)
                          + rng.normal(0, 2.6, n))
    return x.assign(batch_id=[f"B-{i}" for i in range(n)])


def test_yield_model_beats_the_mean_yield(spark):
    batches = spark.createDataFrame(made_up_batches(800))
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    with ThreadPoolExecutor(5) as pool:
        r2 = list(pool.map(lambda seed: fit_yield_model(spark, store, batches, seed)[0].first().test_r2, [1, 2, 3, 4, 42]))
    assert sum(r2) / len(r2) > 0.1, r2


def test_first_forecast_reads_the_readings_once(spark, tmp_path, monkeypatch):
    read = []

    def features(spark, folder):
        read.append(folder)
        return spark.createDataFrame(made_up_batches(60))

    monkeypatch.setattr(models, "yield_features", features)
    monkeypatch.setitem(GBT_PARAMS, "maxIter", 2)
    forecasts = models.predict_yield(spark, str(tmp_path)).collect()
    assert len(forecasts) == 60 and all(f.predicted_yield for f in forecasts)
    assert read == [str(tmp_path)]
