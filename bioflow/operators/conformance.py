"""Procedure conformance of logged operator training exercises.

Each action in a session is scored against its scenario's checklist; a
session completes once every checklist action has appeared, and later
actions no longer count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Checklist actions per training scenario, as the exercises define them.
CHECKLISTS = {
    "contamination": ("stop_feeding", "increase_sampling_frequency", "create_deviation_report", "notify_qa",
                      "prepare_batch_disposal"),
    "deviation": ("record_exact_temperature_and_time", "check_historical_data", "assess_impact_on_yield",
                  "create_deviation", "request_qa_review"),
    "maintenance": ("schedule_immediate_inspection", "plan_batch_transfer", "notify_maintenance",
                    "create_work_order", "update_equipment_status"),
}
OBJECTIVES = 5
POINTS = {"hard": 20, "medium": 15}
DEFAULT_POINTS = 10
WRONG_POINTS = -5
# Consecutive seq values per block of the running-score prefix sum.
SEQ_BUCKET = 4096


def checklist_table(spark: SparkSession) -> DataFrame:
    """The checklists as a 15-row table, small enough to broadcast to any action log."""
    rows = [(scenario, action) for scenario, actions in CHECKLISTS.items() for action in actions]
    return spark.createDataFrame(rows, "scenario string, action string").withColumn("on_list", F.lit(True))


def score_actions(session_actions: DataFrame, bucket_rows: int = SEQ_BUCKET) -> DataFrame:
    """Per action: correctness, points, whether it counted, running score and completion.

    Completion is found by aggregation: the first use of each checklist action,
    then per session the latest of those first uses once all five appeared.
    The running score is a two-level prefix sum: within blocks of
    ``bucket_rows`` consecutive ``seq`` values, plus the totals of the earlier
    blocks, so no task ever orders a whole session.
    """
    spark = session_actions.sparkSession
    acts = session_actions.dropDuplicates(["action_id"])
    acts = acts.join(F.broadcast(checklist_table(spark)), ["scenario", "action"], "left")
    correct = F.coalesce(F.col("on_list"), F.lit(False))
    points = (F.when(~correct, F.lit(WRONG_POINTS))
              .when(F.col("difficulty") == "hard", F.lit(POINTS["hard"]))
              .when(F.col("difficulty") == "medium", F.lit(POINTS["medium"]))
              .otherwise(F.lit(DEFAULT_POINTS)))
    acts = (acts.withColumn("correct", correct).withColumn("points", points.cast("int"))
            .withColumn("_pos", F.struct("seq", "action_id")))
    first_uses = acts.where("correct").groupBy("session_id", "action").agg(F.min("_pos").alias("_first"))
    done = (first_uses.groupBy("session_id")
            .agg(F.count("*").alias("_found"), F.max("_first").alias("_done_at"))
            .where(F.col("_found") >= OBJECTIVES).select("session_id", "_done_at"))
    pos, done_at = F.col("_pos"), F.col("_done_at")
    counted = done_at.isNull() | (pos <= done_at)
    scored = (acts.join(done, "session_id", "left")
              .withColumn("counted", counted)
              .withColumn("completed", done_at.isNotNull() & (pos >= done_at))
              .withColumn("_pts", F.when(F.col("counted"), F.col("points")).otherwise(0).cast("bigint"))
              .withColumn("_block", F.floor(F.col("seq") / F.lit(bucket_rows))))
    block_totals = scored.groupBy("session_id", "_block").agg(F.sum("_pts").alias("_block_pts"))
    earlier = Window.partitionBy("session_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_totals.select("session_id", "_block",
                                  F.coalesce(F.sum("_block_pts").over(earlier), F.lit(0)).alias("_offset"))
    inside = (Window.partitionBy("session_id", "_block").orderBy("seq", "action_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = scored.withColumn("_inside", F.sum("_pts").over(inside)).join(offsets, ["session_id", "_block"])
    return running.select("action_id", "session_id", "seq", "action", "correct", "points", "counted",
                          (F.col("_inside") + F.col("_offset")).cast("bigint").alias("running_score"), "completed")


def session_summary(session_actions: DataFrame) -> DataFrame:
    """Per session: score, counts, elapsed time, progress, grade, advancement and status."""
    scored = score_actions(session_actions)
    meta = session_actions.dropDuplicates(["action_id"]).select("action_id", "scenario", "difficulty", "action_time")
    counted = scored.join(meta, "action_id")
    per = counted.groupBy("session_id").agg(
        F.min("scenario").alias("scenario"), F.min("difficulty").alias("difficulty"),
        F.sum(F.when(F.col("counted"), F.col("points")).otherwise(0)).cast("bigint").alias("score"),
        F.count_if(F.col("counted") & F.col("correct")).alias("correct_count"),
        F.count_if(F.col("counted") & ~F.col("correct")).alias("incorrect_count"),
        ((F.unix_micros(F.max(F.when(F.col("counted"), F.col("action_time"))))
          - F.unix_micros(F.min(F.when(F.col("counted"), F.col("action_time"))))) / F.lit(6e7)).alias("elapsed_minutes"),
        F.bool_or("completed").alias("_done"))
    s = F.col("score")
    grade = F.when(s >= 80, "A").when(s >= 60, "B").when(s >= 40, "C").otherwise("D")
    return per.select(
        "session_id", "scenario", "difficulty", "score", "correct_count", "incorrect_count", "elapsed_minutes",
        (F.lit(100.0) * F.col("correct_count") / F.lit(OBJECTIVES)).alias("progress_percent"),
        grade.alias("grade"), (s >= 70).alias("advance"),
        F.when(F.col("_done"), "completed").otherwise("active").alias("status"),
        (F.col("correct_count") > 2).alias("strength"), (F.col("incorrect_count") > 1).alias("weakness"))


_CHECKLIST_VALUES = ",\n".join(f"('{s}', '{a}')" for s, acts in CHECKLISTS.items() for a in acts)

SCORE_ACTIONS_SQL = """
WITH cl(scenario, action) AS (VALUES """ + _CHECKLIST_VALUES + """),
a AS (SELECT DISTINCT ON (action_id) * FROM session_actions),
s AS (SELECT a.*, cl.action IS NOT NULL AS correct FROM a LEFT JOIN cl USING (scenario, action)),
p AS (SELECT *, CAST(CASE WHEN NOT correct THEN -5 WHEN difficulty = 'hard' THEN 20 WHEN difficulty = 'medium' THEN 15
                         ELSE 10 END AS INTEGER) AS points,
             CASE WHEN correct AND row_number() OVER (PARTITION BY session_id, action ORDER BY seq, action_id) = 1
                  THEN 1 ELSE 0 END AS new_item FROM s),
q AS (SELECT *, sum(new_item) OVER (PARTITION BY session_id ORDER BY seq, action_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen FROM p),
r AS (SELECT *, seen - new_item < 5 AS counted FROM q)
SELECT action_id, session_id, seq, action, correct, points, counted,
       CAST(sum(CASE WHEN counted THEN points ELSE 0 END) OVER (PARTITION BY session_id ORDER BY seq, action_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_score,
       seen >= 5 AS completed
FROM r
"""

SESSION_SUMMARY_SQL = """
WITH sc AS (""" + SCORE_ACTIONS_SQL + """),
a AS (SELECT DISTINCT ON (action_id) action_id, scenario, difficulty, action_time FROM session_actions),
j AS (SELECT * FROM sc JOIN a USING (action_id)),
g AS (SELECT session_id, min(scenario) AS scenario, min(difficulty) AS difficulty,
             CAST(sum(CASE WHEN counted THEN points ELSE 0 END) AS BIGINT) AS score,
             CAST(count(*) FILTER (WHERE counted AND correct) AS BIGINT) AS correct_count,
             CAST(count(*) FILTER (WHERE counted AND NOT correct) AS BIGINT) AS incorrect_count,
             (epoch_us(max(action_time) FILTER (WHERE counted)) - epoch_us(min(action_time) FILTER (WHERE counted)))
               / 6e7 AS elapsed_minutes,
             bool_or(completed) AS done
      FROM j GROUP BY 1)
SELECT session_id, scenario, difficulty, score, correct_count, incorrect_count, elapsed_minutes,
       100.0 * correct_count / 5 AS progress_percent,
       CASE WHEN score >= 80 THEN 'A' WHEN score >= 60 THEN 'B' WHEN score >= 40 THEN 'C' ELSE 'D' END AS grade,
       score >= 70 AS advance, CASE WHEN done THEN 'completed' ELSE 'active' END AS status,
       correct_count > 2 AS strength, incorrect_count > 1 AS weakness
FROM g
"""
