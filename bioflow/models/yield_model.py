"""Batch yield model: boosted regression trees on early-culture features, metrics and forecasts."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bioflow.models.features import BASELINE_YIELD_SQL, YIELD_FEATURES, split_column
from bioflow.session import new_version_id
from bioflow.sources.store import TableStore

MODEL_NAME = "yield_model"
# Training rows per partition of the boosting input.
ROWS_PER_PARTITION = 10_000
LABEL = "yield_percent"
# Boosting parameters: squared error, 200 rounds, depth 6, rate 0.1, 80% row and feature sampling.
GBT_PARAMS = {"maxIter": 200, "maxDepth": 6, "stepSize": 0.1, "subsamplingRate": 0.8,
              "featureSubsetStrategy": "0.8", "seed": 42}


def labelled(features: DataFrame) -> DataFrame:
    return features.where(F.col(LABEL).isNotNull() & (F.col(LABEL) != 0))


def as_doubles(features: DataFrame) -> DataFrame:
    """Features as doubles, the input type of the imputer and the assembler."""
    return features.withColumns({c: F.col(c).cast("double") for c in YIELD_FEATURES})


def yield_pipeline(params: dict) -> Pipeline:
    """Median imputation of missing features, fitted on the training side, then boosted trees.

    Missing early-culture measurements (an assay not taken, a reactor that read
    rarely) are filled with the training median, so every batch is scored.
    """
    filled = [f"{c}__filled" for c in YIELD_FEATURES]
    imputer = Imputer(inputCols=list(YIELD_FEATURES), outputCols=filled, strategy="median")
    assembler = VectorAssembler(inputCols=filled, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol=LABEL, lossType="squared", **params)
    return Pipeline(stages=[imputer, assembler, gbt])


def regression_metrics(df: DataFrame, prediction: str, label: str = LABEL) -> DataFrame:
    """n, RMSE, MAE and R^2 in one aggregate; R^2 is NULL when the label has no spread."""
    err = F.col(prediction) - F.col(label)
    m = df.agg(F.count("*").alias("n_rows"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
               F.sum(err * err).alias("sse"), (F.var_pop(label) * F.count("*")).alias("sst"))
    return m.select("n_rows", F.sqrt("mse").alias("rmse"), "mae",
                    (F.lit(1.0) - F.try_divide(F.col("sse"), F.when(F.col("sst") != 0, F.col("sst")))).alias("r2"))


def fit_yield_model(spark: SparkSession, store: TableStore, features: DataFrame, seed: int = 42,
                    test_fraction: float = 0.2, params: dict | None = None) -> tuple[DataFrame, dict]:
    """Split labelled batches by hash, fit boosted trees on the training side, save a version.

    Returns the one-row summary and the run metadata.
    """
    p = {**GBT_PARAMS, **(params or {})}
    rows = as_doubles(labelled(features)).withColumn("split", split_column(seed, test_fraction, "batch_id"))
    # One row per batch, reused by every boosting round: cut its lineage once, in as few
    # partitions as its size allows, so each round's jobs are not dominated by task overhead.
    parts = max(1, math.ceil(rows.count() / ROWS_PER_PARTITION))
    rows = rows.repartition(parts).checkpoint(eager=True)
    model = yield_pipeline(p).fit(rows.where(F.col("split") == "train"))
    scored = model.transform(rows)
    metrics = {}
    for side in ("train", "test"):
        r = regression_metrics(scored.where(F.col("split") == side), "prediction").first()
        metrics[side] = r.asDict()
    version = new_version_id()
    path = f"{store.root}/{MODEL_NAME}/v={version}"
    model.save(path)
    importances = list(model.stages[-1].featureImportances.toArray())
    meta = {"params": p, "features": list(YIELD_FEATURES), "train_rows": metrics["train"]["n_rows"],
            "test_rows": metrics["test"]["n_rows"], "train_rmse": metrics["train"]["rmse"],
            "test_rmse": metrics["test"]["rmse"], "train_r2": metrics["train"]["r2"],
            "test_r2": metrics["test"]["r2"], "test_mae": metrics["test"]["mae"],
            "importances": dict(zip(YIELD_FEATURES, importances)), "path": path}
    store._log(MODEL_NAME, version, path, meta)
    summary = spark.createDataFrame(
        [(version, p["maxIter"], p["maxDepth"], float(p["stepSize"]), int(meta["train_rows"]),
          int(meta["test_rows"]), meta["train_rmse"], meta["test_rmse"], meta["train_r2"], meta["test_r2"],
          meta["test_mae"])],
        "model_version string, n_trees int, max_depth int, learning_rate double, train_rows bigint, "
        "test_rows bigint, train_rmse double, test_rmse double, train_r2 double, test_r2 double, test_mae double")
    return summary, {"version": version, **meta}


def load_yield_model(store: TableStore) -> tuple[PipelineModel, dict] | None:
    found = store.latest(MODEL_NAME)
    if found is None:
        return None
    return PipelineModel.load(found["path"]), {"version": found["version"], **found["meta"]}


def predict_yield(model: PipelineModel, meta: dict, features: DataFrame) -> DataFrame:
    """Prediction with a 95% band from the model's test RMSE; missing features are imputed."""
    out = model.transform(as_doubles(features)).select("batch_id", F.col("prediction").alias("predicted_yield"))
    band = F.lit(1.96 * float(meta.get("test_rmse") or 0.0))
    p = F.col("predicted_yield")
    return out.select(
        "batch_id", "predicted_yield", (p - band).alias("lower_bound"), (p + band).alias("upper_bound"),
        F.when(p.isNotNull(), F.lit(meta["version"])).alias("model_version"),
        F.when(p > 90, F.lit("maintain_parameters")).when(p.isNotNull(), F.lit("adjust_feed")).alias("advice"))


def feature_importance(spark: SparkSession, meta: dict, top: int = 5) -> DataFrame:
    """Top features of a saved model by importance; importances are non-negative and sum to one."""
    rows = [(name, float(v)) for name, v in meta["importances"].items()]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    ranked = df.withColumn("importance_rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("importance_rank") <= top).select("importance_rank", "feature", "importance")


REGRESSION_METRICS_SQL = """
WITH b AS (SELECT *, baseline_yield - yield_percent AS e FROM (""" + BASELINE_YIELD_SQL + """)
           WHERE baseline_yield IS NOT NULL AND yield_percent <> 0)
SELECT count(*) AS n_rows, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       1 - sum(e * e) / nullif(var_pop(yield_percent) * count(*), 0) AS r2
FROM b
"""
