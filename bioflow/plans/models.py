"""Model jobs: contamination windows and labels, the anomaly model, the yield model and their metrics.

Fitted models are saved as versions in the layer store; scoring jobs take the
newest version and fit one first only when none has been saved yet.  A model
belongs to the folder it was trained on; ``trained_on`` names that folder where
a job scores the tables of another one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bioflow.functions.frames import as_of_literal, side_by_side
from bioflow.models import anomaly as M
from bioflow.models import failure_model as FM
from bioflow.models import features as FE
from bioflow.models import yield_model as Y
from bioflow.operators.batches import current_batches
from bioflow.plans.common import DEFAULT_AS_OF, DEFAULT_FIT_END, store, tables, written
from bioflow.plans.readings import contamination_risk

SEED = 42
TEST_FRACTION = 0.2
ALERT_RISK = 0.75
ANOMALY_ALERTS = "anomaly_alerts"
WINDOW_KEY = ["bioreactor_id", "window_start"]


def contamination_features(spark: SparkSession, folder: str) -> DataFrame:
    return FE.contamination_features(tables(spark, folder).sensor_readings)


def yield_features(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return FE.yield_features(t.sensor_readings, t.batches)


def _labelled_windows(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Written feature windows and their labelled subset (batch running at window start)."""
    t = tables(spark, folder)
    windows = written(spark, folder, FE.contamination_features(t.sensor_readings), "model_window_features")
    return windows, written(spark, folder, FE.label_windows(windows, t.batches), "anomaly_training_windows")


def training_set(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Labelled training windows in a seeded shuffle; the label profile is written beside them."""
    t = tables(spark, folder)
    rows = written(spark, folder, FE.training_set(t.sensor_readings, t.batches, seed), "model_training_set")
    store(spark, folder).write(FE.label_profile(rows), "model_training_label_profile")
    return rows


def holdout_split(spark: SparkSession, folder: str, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    return FE.holdout_split(tables(spark, folder).batches, seed, test_fraction)


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores of every window, with the scaler fitted on normal labelled windows and saved."""
    windows, labelled = _labelled_windows(spark, folder)
    scaler = written(spark, folder, M.fit_scaler(labelled.where(F.col("contaminated") == 0)), "anomaly_scaler")
    return M.apply_scaler(windows, scaler)


def fit_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit scaler and isolation forest on every normal labelled window and save them as a version."""
    _, labelled = _labelled_windows(spark, folder)
    normal = labelled.where(F.col("contaminated") == 0)
    _, summary = M.train_anomaly_model(spark, store(spark, folder), normal, normal, seed=SEED)
    return summary


def anomaly_model(spark: SparkSession, folder: str) -> M.AnomalyModel:
    """Newest saved anomaly model, fitting one first when none exists."""
    found = M.load_anomaly_model(spark, store(spark, folder))
    if found is None:
        fit_anomaly_model(spark, folder)
        found = M.load_anomaly_model(spark, store(spark, folder))
    return found


def score_anomalies(spark: SparkSession, folder: str, trained_on: str | None = None) -> DataFrame:
    model = anomaly_model(spark, trained_on or folder)
    scored = model.score(FE.contamination_features(tables(spark, folder).sensor_readings))
    return scored.select("bioreactor_id", "window_start", "anomaly_score", "is_anomaly")


def anomaly_risk(spark: SparkSession, folder: str, fit_end=DEFAULT_FIT_END) -> DataFrame:
    return M.anomaly_risk(contamination_risk(spark, folder), fit_end)


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The rule-based High risk level judged against confirmed contamination of the running batch."""
    labelled = FE.label_windows(contamination_risk(spark, folder), tables(spark, folder).batches)
    labelled = written(spark, folder, labelled.withColumn("predicted", F.col("risk_level") == "High"),
                       "judged_risk_windows")
    return M.binary_metrics(labelled, "contaminated", "predicted", "contamination_risk_score")


def baseline_yield(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return FE.baseline_yield(t.sensor_readings, t.batches)


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    rows = baseline_yield(spark, folder).where(
        F.col("baseline_yield").isNotNull() & F.col("yield_percent").isNotNull() & (F.col("yield_percent") != 0))
    return Y.regression_metrics(rows, "baseline_yield", "yield_percent")


def risk_factors(spark: SparkSession, folder: str) -> DataFrame:
    return M.risk_factors(standardize(spark, folder))


def anomaly_feature_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return M.feature_ranking(risk_factors(spark, folder))


def fit_yield_model(spark: SparkSession, folder: str, features: DataFrame | None = None) -> DataFrame:
    """Fit and save a model on the folder's yield features, computed here unless they are given."""
    if features is None:
        features = written(spark, folder, yield_features(spark, folder), "model_yield_features")
    summary, _ = Y.fit_yield_model(spark, store(spark, folder), features, SEED, TEST_FRACTION)
    return summary


def yield_model(spark: SparkSession, folder: str, features: DataFrame | None = None):
    """Newest saved yield model and its metadata, fitting one first (on ``features``, if given) when none exists."""
    found = Y.load_yield_model(store(spark, folder))
    if found is None:
        fit_yield_model(spark, folder, features)
        found = Y.load_yield_model(store(spark, folder))
    return found


def predict_yield(spark: SparkSession, folder: str, trained_on: str | None = None) -> DataFrame:
    # Written once: a first model is fitted on the same features that are then scored.
    features = written(spark, folder, yield_features(spark, folder), "model_yield_features")
    model, meta = yield_model(spark, trained_on or folder, features if trained_on in (None, folder) else None)
    return Y.predict_yield(model, meta, features)


def feature_importance(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    _, meta = yield_model(spark, folder)
    return Y.feature_importance(spark, meta, top)


def running_batch_forecast(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                           trained_on: str | None = None) -> DataFrame:
    """Yield forecast of batches still in progress and past culture hour 48 at ``as_of``."""
    t = tables(spark, folder)
    cutoff = as_of_literal(as_of) - F.expr("INTERVAL 48 HOURS")
    running = (current_batches(t.batches)
               .where((F.col("status") == "In Progress") & (F.col("start_date") <= cutoff))
               .select("batch_id", "bioreactor_id"))
    model, meta = yield_model(spark, trained_on or folder)
    features = FE.yield_features(t.sensor_readings, t.batches).join(running.select("batch_id"), "batch_id",
                                                                     "left_semi")
    predicted = Y.predict_yield(model, meta, features)
    return running.join(predicted, "batch_id").select(
        "batch_id", "bioreactor_id", "predicted_yield", "lower_bound", "upper_bound", "advice")


def model_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved version of the two models with its parameters and metrics, newest first per model.

    ``is_newest`` marks the version the scoring jobs use.
    """
    anomaly_model(spark, folder)
    yield_model(spark, folder)
    versions = store(spark, folder).versions().where(F.col("name").isin(M.MODEL_NAME, Y.MODEL_NAME))
    newest = F.row_number().over(Window.partitionBy("name").orderBy(F.col("version").desc()))
    return versions.select(F.col("name").alias("model"), "version", "created_at", "path",
                           F.col("meta").alias("parameters_and_metrics"), (newest == 1).alias("is_newest"))


def anomaly_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Whole anomaly training run: features, labels, window split, scaler and forest, held-out evaluation."""
    s = store(spark, folder)
    _, labelled = _labelled_windows(spark, folder)
    s.write(FE.label_profile(labelled), "model_training_label_profile")
    split = labelled.withColumn("split", FE.split_column(SEED, TEST_FRACTION, *WINDOW_KEY))
    normal_train = split.where((F.col("split") == "train") & (F.col("contaminated") == 0))
    model, fit_summary = M.train_anomaly_model(spark, s, normal_train, normal_train, seed=SEED,
                                               extra_meta={"split": "window", "test_fraction": TEST_FRACTION})
    test = split.where(F.col("split") == "test")
    # A window that lacks a feature has no score: it is not flagged, and less suspicious than all others.
    scored = (model.score(test, keep=(*WINDOW_KEY, "contaminated"))
              .withColumn("predicted", F.coalesce(F.col("is_anomaly") == 1, F.lit(False)))
              .withColumn("positive_score", F.coalesce(-F.col("anomaly_score"), F.lit(-1.0))))
    metrics = M.binary_metrics(scored, "contaminated", "predicted", "positive_score")
    summary = side_by_side(fit_summary.select("model_version", "training_rows"),
                                metrics.select(F.col("n_rows").alias("test_rows"), "precision", "recall", "f1",
                                               "roc_auc", "false_positive_rate", "false_discovery_rate"))
    return written(spark, folder, summary, "anomaly_training_runs")


def anomaly_detection_job(spark: SparkSession, folder: str, since=DEFAULT_FIT_END,
                          trained_on: str | None = None) -> DataFrame:
    """Score windows starting at or after ``since`` and append high-risk ones to the alert table.

    Risk rescales the anomaly score with the training score range saved with
    the model.  Windows already in the alert table are not appended again.
    """
    model, start = anomaly_model(spark, trained_on or folder), as_of_literal(since)
    recent = tables(spark, folder).sensor_readings.where(F.col("sensor_timestamp") >= start)
    windows = FE.contamination_features(recent).where(F.col("window_start") >= start)
    risk = M.score_to_risk(model.score(windows), float(model.meta["min_s"]), float(model.meta["max_s"]))
    alerts = risk.where(F.col("risk") > ALERT_RISK).select(
        *WINDOW_KEY, "anomaly_score", "risk", "band", "action", F.lit(model.version).alias("model_version"))
    alerts = written(spark, folder, alerts, "anomaly_alert_candidates")
    s = store(spark, folder)
    existing = s.read_appended(ANOMALY_ALERTS, alerts.schema).select(*WINDOW_KEY)
    s.append(alerts.join(existing, WINDOW_KEY, "left_anti"), ANOMALY_ALERTS)
    return alerts


def yield_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Whole yield training run: features, batch split, boosted trees, metrics and top importances."""
    s = store(spark, folder)
    features = written(spark, folder, yield_features(spark, folder), "model_yield_features")
    summary, meta = Y.fit_yield_model(spark, s, features, SEED, TEST_FRACTION)
    s.write(Y.feature_importance(spark, meta), "yield_model_importances", meta={"version": meta["version"]})
    return summary.select("model_version", "train_rows", "test_rows", "train_rmse", "test_rmse", "train_r2",
                          "test_r2", "test_mae")


def failure_forecast(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, horizon: int = 7) -> DataFrame:
    """Train and save the machine failure model, then forecast each machine's need for repair with it."""
    t, s = tables(spark, folder), store(spark, folder)
    now = as_of_literal(as_of)
    days = written(spark, folder, FM.machine_days(t.equipment_readings.where(F.col("sensor_timestamp") < now),
                                                  t.equipment_events.where(F.col("event_time") < now), horizon),
                   "model_machine_days")
    examples = written(spark, folder, FM.labelled_days(days, now, horizon), "model_failure_examples")
    FM.fit_failure_model(s, examples, horizon)
    return FM.forecast_failures(s, days)
