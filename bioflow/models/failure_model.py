"""Machine failure model: daily telemetry and maintenance history against the need for repair soon after."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bioflow.models.anomaly import binary_metrics
from bioflow.operators.equipment import MAINTENANCE_TYPES, equipment_health
from bioflow.session import new_version_id
from bioflow.sources.store import TableStore

MODEL_NAME = "failure_model"
FAILURE_FEATURES = ("runtime_hours", "vibration_mean", "vibration_max", "vibration_week", "errors_month",
                    "repairs_quarter", "days_since_maintenance")
FOREST_PARAMS = {"numTrees": 100, "maxDepth": 5, "minInstancesPerNode": 20, "seed": 42}
#: The share of the labelled time span that trains the model; later days test it.
TRAIN_SPAN = 0.7
#: Stands for a feature without a value, such as the days since a maintenance that never was.
UNKNOWN = -1.0


def machine_days(equipment_readings: DataFrame, equipment_events: DataFrame, horizon: int = 7) -> DataFrame:
    """One row per machine and UTC day with readings: features up to the day's end and repairs in the horizon after.

    Readings and events are first summed up by day, so the ordered pass over a
    machine's history holds one row a day.
    """
    health = equipment_health(equipment_readings)
    newest = F.struct("sensor_timestamp", "reading_id")
    read = health.groupBy("equipment_id", F.to_date("sensor_timestamp").alias("day")).agg(
        F.max("sensor_timestamp").alias("last_reading_at"), F.max_by("runtime_hours", newest).alias("runtime_hours"),
        F.avg("vibration_level").alias("vibration_mean"), F.max("vibration_level").alias("vibration_max"))
    kind = F.col("event_type")
    happened = (equipment_events.dropDuplicates(["event_id"])
                .groupBy("equipment_id", F.to_date("event_time").alias("day"))
                .agg(F.count_if(kind == "Error").alias("errors"),
                     F.count_if(kind == "Corrective Maintenance").alias("repairs"),
                     F.count_if(kind.isin(*MAINTENANCE_TYPES)).alias("maintenances")))
    days = read.join(happened, ["equipment_id", "day"], "full").withColumn("number", F.unix_date("day"))
    history = Window.partitionBy("equipment_id").orderBy("number")

    def past(length: int):
        return history.rangeBetween(1 - length, 0)

    maintained = F.max(F.when(F.col("maintenances") > 0, F.col("number"))).over(
        history.rangeBetween(Window.unboundedPreceding, 0))
    out = days.withColumns({
        "vibration_week": F.avg("vibration_mean").over(past(7)),
        "errors_month": F.sum("errors").over(past(30)),
        "repairs_quarter": F.sum("repairs").over(past(90)),
        "days_since_maintenance": F.col("number") - maintained,
        "repairs_ahead": F.coalesce(F.sum("repairs").over(history.rangeBetween(1, horizon)), F.lit(0)),
    }).where(F.col("last_reading_at").isNotNull())
    return out.select("equipment_id", "day", "last_reading_at",
                      *[F.coalesce(F.col(c).cast("double"), F.lit(UNKNOWN)).alias(c) for c in FAILURE_FEATURES],
                      (F.col("repairs_ahead") > 0).cast("double").alias("needs_repair"))


def labelled_days(days: DataFrame, as_of: Column, horizon: int = 7) -> DataFrame:
    """Days whose horizon had passed at ``as_of``, split by time so that no training horizon reaches a test day."""
    ended = days.where(F.timestamp_add("DAY", F.lit(horizon + 1), F.col("day").cast("timestamp")) <= as_of)
    first, last = ended.agg(F.min(F.unix_date("day")), F.max(F.unix_date("day"))).first()
    if first is None:
        raise ValueError("no machine day has a horizon that ended before as_of")
    cut = first + round(TRAIN_SPAN * (last - first))
    number = F.unix_date("day")
    split = F.when(number >= cut, "test").when(number + horizon < cut, "train")
    return ended.withColumn("split", split).where(F.col("split").isNotNull())


def fit_failure_model(store: TableStore, examples: DataFrame, horizon: int = 7) -> str:
    """Fit a random forest on the training days, judge it on the test days, save it and return its version.

    A forest of regression trees on 0 and 1 gives the share of positives in
    each leaf, which is the probability asked for.
    """
    assembler = VectorAssembler(inputCols=list(FAILURE_FEATURES), outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol="needs_repair", **FOREST_PARAMS)
    training = examples.where(F.col("split") == "train")
    model = Pipeline(stages=[assembler, forest]).fit(training)
    share = training.agg(F.avg("needs_repair")).first()[0]
    test = model.transform(examples.where(F.col("split") == "test"))
    # A machine is flagged when its risk is at least twice that of an average training day.
    judged = test.withColumn("flagged", F.col("prediction") >= 2 * share)
    metrics = binary_metrics(judged, "needs_repair", "flagged", "prediction").first().asDict()
    metrics["mean_probability"] = test.agg(F.avg("prediction")).first()[0]
    version = new_version_id()
    path = f"{store.root}/{MODEL_NAME}/v={version}"
    model.save(path)
    store._log(MODEL_NAME, version, path, {"params": FOREST_PARAMS, "features": list(FAILURE_FEATURES),
                                           "horizon_days": horizon, "training_share": share, "test": metrics})
    return version


def forecast_failures(store: TableStore, days: DataFrame) -> DataFrame:
    """Probability of a repair after each machine's last day with readings, from the newest saved model."""
    found = store.latest(MODEL_NAME)
    newest = days.groupBy("equipment_id").agg(
        F.max_by(F.struct("last_reading_at", *FAILURE_FEATURES), "day").alias("d")).select("equipment_id", "d.*")
    return PipelineModel.load(found["path"]).transform(newest).select(
        "equipment_id", "last_reading_at", F.col("prediction").alias("failure_probability"),
        F.lit(found["version"]).alias("model_version"))
