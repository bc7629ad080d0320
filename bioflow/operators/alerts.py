"""Contamination alerts from the deployed scorer: bands, listings, summaries, history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bioflow.functions.frames import as_of_literal
from bioflow.functions.rules import no_filter, risk_action, risk_band

HIGH_RISK = 0.7
DAY_MICROS = 86_400_000_000


def distinct_alerts(alerts: DataFrame) -> DataFrame:
    """Each alert id once (repeats are exact copies)."""
    return alerts.dropDuplicates(["alert_id"])


def risk_bands(alerts: DataFrame) -> DataFrame:
    s = F.col("risk_score")
    return distinct_alerts(alerts).select("alert_id", "bioreactor_id", "alert_time", "risk_score",
                                          risk_band(s).alias("band"), risk_action(s).alias("action"))


def list_alerts(alerts: DataFrame, bioreactor_id=None, band=None, limit: int = 20) -> DataFrame:
    """Newest alerts after filtering by reactor and band; ties broken by alert id."""
    if not isinstance(limit, int) or not 1 <= limit <= 100:
        raise ValueError("limit must be an integer from 1 to 100")
    df = alerts.withColumn("band", risk_band(F.col("risk_score")))
    if not no_filter(bioreactor_id):
        df = df.where(F.col("bioreactor_id") == bioreactor_id)
    if not no_filter(band):
        df = df.where(F.col("band") == band)
    return (distinct_alerts(df).select("alert_id", "bioreactor_id", "alert_time", "risk_score", "band", "confidence", "alert_type",
                      "model_version")
            .orderBy(F.col("alert_time").desc(), F.col("alert_id").asc()).limit(limit))


def alert_summary(alerts: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """One row: alert counts by band and the mean score over ``[as_of - days, as_of)``."""
    end = as_of_literal(as_of)
    df = distinct_alerts(alerts.where(
        (F.col("alert_time") >= end - F.make_dt_interval(F.lit(days))) & (F.col("alert_time") < end)))
    band = risk_band(F.col("risk_score"))
    return df.agg(F.count("*").alias("total_alerts"),
                  F.count_if(band == "High").alias("high_count"),
                  F.count_if(band == "Medium").alias("medium_count"),
                  F.count_if(band == "Low").alias("low_count"),
                  F.coalesce(F.round(F.avg("risk_score"), 3), F.lit(0.0)).alias("avg_risk_score"))


def risk_ranking(alerts: DataFrame) -> DataFrame:
    """Reactors ranked by mean risk (ties share a rank, NULL means last), with alert counts."""
    per = distinct_alerts(alerts).groupBy("bioreactor_id").agg(
        F.avg("risk_score").alias("avg_risk_score"),
        F.count("*").alias("alert_count"),
        F.count_if(F.col("risk_score") >= HIGH_RISK).alias("high_count"))
    # One row per reactor: the ranking window runs over the small per-reactor table.
    w = Window.orderBy(F.col("avg_risk_score").desc_nulls_last())
    return per.withColumn("risk_rank", F.rank().over(w).cast("int"))


def risk_history(alerts: DataFrame) -> DataFrame:
    """Per alert, the reactor's trailing 7-day mean and max risk and 90-day count of high alerts.

    A trailing span [t - k days, t] splits into three parts: alerts earlier on
    the same UTC day up to t, the whole days in between, and the tail of the
    day k days back from t - k days on.  The first is a running aggregate
    inside a (reactor, day) bucket, the second a window over one row per
    reactor and day, and the third a running aggregate from a probe row placed
    in the bucket k days back.  So every bucket holds one reactor-day (plus
    its probes) whatever the reactor's share of alerts, and the rows grow
    three-fold, not with the span.
    """
    a = distinct_alerts(alerts).select("alert_id", "bioreactor_id", "alert_time", "risk_score")
    us = F.unix_micros("alert_time")
    day = F.floor(us / F.lit(DAY_MICROS))
    high = (F.col("risk_score") >= HIGH_RISK).cast("int")
    targets = a.select("alert_id", "bioreactor_id", day.alias("day"), us.alias("t"), "risk_score",
                       F.coalesce(high, F.lit(0)).alias("high"), F.lit(0).alias("back"))

    def probes(k: int) -> DataFrame:
        return a.select("alert_id", "bioreactor_id", (day - k).alias("day"), (us - k * DAY_MICROS).alias("t"),
                        F.lit(None).cast("double").alias("risk_score"), F.lit(0).alias("high"),
                        F.lit(k).alias("back"))

    rows = targets.unionByName(probes(7)).unionByName(probes(90))
    bucket = Window.partitionBy("bioreactor_id", "day").orderBy("t")
    upto = bucket.rangeBetween(Window.unboundedPreceding, 0)
    onward = bucket.rangeBetween(0, Window.unboundedFollowing)
    s = F.col("risk_score")
    parts = rows.select(
        "alert_id", "bioreactor_id", "day", "back",
        F.when(F.col("back") == 0, F.sum(s).over(upto)).otherwise(F.sum(s).over(onward)).alias("p_sum"),
        F.when(F.col("back") == 0, F.count(s).over(upto)).otherwise(F.count(s).over(onward)).alias("p_cnt"),
        F.when(F.col("back") == 0, F.max(s).over(upto)).otherwise(F.max(s).over(onward)).alias("p_max"),
        F.when(F.col("back") == 0, F.sum("high").over(upto)).otherwise(F.sum("high").over(onward)).alias("p_high"))
    daily = targets.groupBy("bioreactor_id", "day").agg(
        F.sum(s).alias("d_sum"), F.count(s).alias("d_cnt"), F.max(s).alias("d_max"), F.sum("high").alias("d_high"))
    by_day = Window.partitionBy("bioreactor_id").orderBy("day")
    week, quarter = by_day.rangeBetween(-6, -1), by_day.rangeBetween(-89, -1)
    between = daily.select(
        "bioreactor_id", "day", F.sum("d_sum").over(week).alias("m_sum"), F.sum("d_cnt").over(week).alias("m_cnt"),
        F.max("d_max").over(week).alias("m_max"), F.sum("d_high").over(quarter).alias("m_high"))
    end = parts.where("back = 0").drop("back")
    tail7 = parts.where("back = 7").select("alert_id", F.col("p_sum").alias("t_sum"), F.col("p_cnt").alias("t_cnt"),
                                           F.col("p_max").alias("t_max"))
    tail90 = parts.where("back = 90").select("alert_id", F.col("p_high").alias("t_high"))
    out = (end.join(between, ["bioreactor_id", "day"], "left").join(tail7, "alert_id", "left")
           .join(tail90, "alert_id", "left").join(a, ["alert_id", "bioreactor_id"]))

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    total, count = z("p_sum") + z("m_sum") + z("t_sum"), z("p_cnt") + z("m_cnt") + z("t_cnt")
    return out.select(
        "alert_id", "bioreactor_id", "alert_time", "risk_score",
        F.when(count > 0, total / count).alias("mean_7d"),
        F.greatest("p_max", "m_max", "t_max").alias("max_7d"),
        (z("p_high") + z("m_high") + z("t_high")).cast("bigint").alias("high_count_90d"))


_ALERTS_CTE = "WITH a AS (SELECT DISTINCT ON (alert_id) * FROM alerts)\n"

RISK_BANDS_SQL = _ALERTS_CTE + """
SELECT alert_id, bioreactor_id, alert_time, risk_score,
       CASE WHEN risk_score < 0.3 THEN 'Low' WHEN risk_score < 0.7 THEN 'Medium'
            WHEN risk_score IS NOT NULL THEN 'High' END AS band,
       CASE WHEN risk_score < 0.3 THEN 'Monitor' WHEN risk_score < 0.7 THEN 'Investigate'
            WHEN risk_score IS NOT NULL THEN 'Immediate Action' END AS action
FROM a
"""

LIST_ALERTS_SQL = _ALERTS_CTE + """
SELECT alert_id, bioreactor_id, alert_time, risk_score,
       CASE WHEN risk_score < 0.3 THEN 'Low' WHEN risk_score < 0.7 THEN 'Medium'
            WHEN risk_score IS NOT NULL THEN 'High' END AS band, confidence, alert_type, model_version
FROM a ORDER BY alert_time DESC, alert_id LIMIT 20
"""

ALERT_SUMMARY_SQL = _ALERTS_CTE + """
SELECT CAST(count(*) AS BIGINT) AS total_alerts,
       CAST(count(*) FILTER (WHERE risk_score >= 0.7) AS BIGINT) AS high_count,
       CAST(count(*) FILTER (WHERE risk_score >= 0.3 AND risk_score < 0.7) AS BIGINT) AS medium_count,
       CAST(count(*) FILTER (WHERE risk_score < 0.3) AS BIGINT) AS low_count,
       coalesce(round(avg(risk_score), 3), 0) AS avg_risk_score
FROM a WHERE alert_time >= TIMESTAMPTZ '2025-05-06 00:00:00+00' - INTERVAL 30 DAY
  AND alert_time < TIMESTAMPTZ '2025-05-06 00:00:00+00'
"""

RISK_RANKING_SQL = _ALERTS_CTE + """,
p AS (SELECT bioreactor_id, avg(risk_score) AS avg_risk_score, CAST(count(*) AS BIGINT) AS alert_count,
             CAST(count(*) FILTER (WHERE risk_score >= 0.7) AS BIGINT) AS high_count FROM a GROUP BY 1)
SELECT *, CAST(rank() OVER (ORDER BY avg_risk_score DESC NULLS LAST) AS INTEGER) AS risk_rank FROM p
"""

RISK_HISTORY_SQL = _ALERTS_CTE + """
SELECT x.alert_id, x.bioreactor_id, x.alert_time, x.risk_score,
       (SELECT avg(y.risk_score) FROM a y WHERE y.bioreactor_id = x.bioreactor_id
          AND y.alert_time BETWEEN x.alert_time - INTERVAL 7 DAY AND x.alert_time) AS mean_7d,
       (SELECT max(y.risk_score) FROM a y WHERE y.bioreactor_id = x.bioreactor_id
          AND y.alert_time BETWEEN x.alert_time - INTERVAL 7 DAY AND x.alert_time) AS max_7d,
       CAST((SELECT count(*) FROM a y WHERE y.bioreactor_id = x.bioreactor_id AND y.risk_score >= 0.7
          AND y.alert_time BETWEEN x.alert_time - INTERVAL 90 DAY AND x.alert_time) AS BIGINT) AS high_count_90d
FROM a x
"""
