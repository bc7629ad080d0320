"""Audit trail: search, history, activity, data-integrity checks and compliance reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bioflow.functions.frames import as_of_literal, newest_per_key, side_by_side
from bioflow.functions.rules import is_blank, no_filter

# Data-integrity (ALCOA+) flags, in the order failures are listed.
INTEGRITY_FLAGS = ("attributable", "legible", "complete", "original", "accurate", "contemporaneous",
                   "consistent", "enduring", "available")
# Flags that the audit rows cannot evaluate; they hold unless a caller supplies a rule.
NOT_EVALUATED = ("contemporaneous", "original", "accurate", "consistent")


def distinct_audit(audit_log: DataFrame) -> DataFrame:
    """Each audit id once (repeats are exact copies)."""
    return audit_log.dropDuplicates(["audit_id"])


def _in_days(df: DataFrame, as_of, days: int) -> DataFrame:
    end = as_of_literal(as_of)
    return df.where((F.col("event_time") >= end - F.make_dt_interval(F.lit(days))) & (F.col("event_time") < end))


def audit_search(audit_log: DataFrame, entity_type=None, entity_id=None, user_id=None, action=None,
                 start_date=None, end_date=None, limit: int = 100) -> DataFrame:
    """ANDed exact filters and a time range, newest first, ties by audit id, up to ``limit``."""
    if not isinstance(limit, int) or not 1 <= limit <= 1000:
        raise ValueError("limit must be an integer from 1 to 1000")
    df = audit_log
    for col, value in (("entity_type", entity_type), ("entity_id", entity_id), ("user_id", user_id),
                       ("action", action)):
        if not no_filter(value):
            df = df.where(F.col(col) == value)
    if not no_filter(start_date):
        df = df.where(F.col("event_time") >= as_of_literal(start_date))
    if not no_filter(end_date):
        df = df.where(F.col("event_time") < as_of_literal(end_date))
    return (distinct_audit(df)
            .select("audit_id", "event_time", "user_id", "user_name", "action", "entity_type", "entity_id",
                    "change_reason", "severity")
            .orderBy(F.col("event_time").desc(), F.col("audit_id").asc()).limit(limit))


def entity_history(audit_log: DataFrame, entity_type=None, entity_id=None) -> DataFrame:
    """Every audit row of the selected entities, newest first within each entity."""
    df = audit_log
    if entity_type is not None:
        df = df.where(F.col("entity_type") == entity_type)
    if entity_id is not None:
        df = df.where(F.col("entity_id") == entity_id)
    return (distinct_audit(df)
            .select("entity_type", "entity_id", "audit_id", "event_time", "user_id", "action", "change_reason",
                    "old_value", "new_value")
            .orderBy("entity_type", "entity_id", F.col("event_time").desc(), "audit_id"))


def _action_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Map from action text to its count per key; bounded by the number of distinct actions."""
    per = df.groupBy(*keys, "action").agg(F.count("*").alias("n"))
    return per.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("action", "n"))).alias("actions_by_type"))


def user_activity(audit_log: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Per user over the trailing days: totals, counts by action, distinct entities, last activity."""
    df = distinct_audit(_in_days(audit_log, as_of, days)).where(~is_blank(F.col("user_id")))
    totals = df.groupBy("user_id").agg(
        F.count("*").alias("total_actions"),
        F.count_distinct("entity_id").alias("distinct_entities"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical_count"),
        F.max("event_time").alias("last_activity"))
    out = totals.join(_action_counts(df, ["user_id"]), "user_id")
    return out.select("user_id", "total_actions", "actions_by_type", "distinct_entities", "critical_count",
                      "last_activity")


def recent_user_actions(audit_log: DataFrame, n: int = 10) -> DataFrame:
    df = distinct_audit(audit_log).where(~is_blank(F.col("user_id")))
    top = newest_per_key(df, ["user_id"], [F.col("event_time").desc(), F.col("audit_id").asc()], n, "rank")
    return top.select("user_id", "rank", "audit_id", "event_time", "action", "entity_type", "entity_id")


def recent_entity_type_actions(audit_log: DataFrame, n: int = 5) -> DataFrame:
    top = newest_per_key(distinct_audit(audit_log), ["entity_type"],
                         [F.col("event_time").desc(), F.col("audit_id").asc()], n, "rank")
    return top.select("entity_type", "rank", "audit_id", "event_time", "user_id", "action", "entity_id")


def integrity_flags(audit_rows: DataFrame) -> DataFrame:
    """Per entity, the nine integrity flags over all its rows, their AND and the failed names.

    ``bool_and`` skips NULL, so every per-row test is made NULL-free first.
    """
    def ok(c):
        return F.bool_and(F.coalesce(c, F.lit(False)))

    agg = audit_rows.groupBy("entity_type", "entity_id").agg(
        ok(~is_blank(F.col("user_id"))).alias("attributable"),
        ok(F.col("event_time").isNotNull()).alias("legible"),
        ok(~is_blank(F.col("change_reason"))).alias("complete"),
        ok(F.col("retention_until").isNotNull()).alias("enduring"),
        F.count("*").alias("row_count"))
    flags = {name: F.lit(True) for name in NOT_EVALUATED}
    flags["available"] = F.col("row_count") > 0
    agg = agg.withColumns(flags)
    all_ok = F.lit(True)
    for name in INTEGRITY_FLAGS:
        all_ok = all_ok & F.col(name)
    issues = F.array_compact(F.array(*[F.when(~F.col(name), F.lit(name)) for name in INTEGRITY_FLAGS]))
    return agg.select("entity_type", "entity_id", "attributable", "legible", "contemporaneous", "original",
                      "accurate", "complete", "consistent", "enduring", "available",
                      all_ok.alias("all_compliant"), issues.alias("issues"), "row_count")


def integrity_check(audit_log: DataFrame) -> DataFrame:
    return integrity_flags(distinct_audit(audit_log))


def compliance_report(audit_log: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """One audit compliance summary over the trailing days, with the entity integrity pass rate."""
    end = as_of_literal(as_of)
    df = distinct_audit(_in_days(audit_log, as_of, days))
    totals = df.agg(
        F.count("*").alias("total_entries"),
        F.count_distinct(F.when(~is_blank(F.col("user_id")), F.col("user_id"))).alias("distinct_users"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical_count"))
    actions = (df.groupBy("action").agg(F.count("*").alias("n"))
               .agg(F.map_from_entries(F.collect_list(F.struct("action", "n"))).alias("actions_by_type")))
    integrity = integrity_flags(df).agg(
        F.count_if("all_compliant").alias("integrity_passed"),
        F.count_if(~F.col("all_compliant")).alias("integrity_failed"))
    out = side_by_side(totals, actions, integrity)
    rate = F.coalesce(F.try_divide(F.lit(100.0) * F.col("integrity_passed"),
                                   F.col("integrity_passed") + F.col("integrity_failed")), F.lit(0.0))
    return out.select(
        F.concat(F.lit("COMP-RPT-"), F.date_format(end, "yyyyMMdd")).alias("report_id"),
        "total_entries", "distinct_users", "critical_count", "actions_by_type", "integrity_passed",
        "integrity_failed", rate.alias("compliance_rate"))


_AUDIT_CTE = "WITH a AS (SELECT DISTINCT ON (audit_id) * FROM audit_log)\n"
_RANGE = ("event_time >= TIMESTAMPTZ '2025-05-06 00:00:00+00' - INTERVAL 30 DAY "
          "AND event_time < TIMESTAMPTZ '2025-05-06 00:00:00+00'")

AUDIT_SEARCH_SQL = _AUDIT_CTE + """
SELECT audit_id, event_time, user_id, user_name, action, entity_type, entity_id, change_reason, severity
FROM a ORDER BY event_time DESC, audit_id LIMIT 100
"""

ENTITY_HISTORY_SQL = _AUDIT_CTE + """
SELECT entity_type, entity_id, audit_id, event_time, user_id, action, change_reason, old_value, new_value
FROM a ORDER BY entity_type, entity_id, event_time DESC, audit_id
"""

USER_ACTIVITY_SQL = _AUDIT_CTE + """,
r AS (SELECT * FROM a WHERE """ + _RANGE + """ AND user_id IS NOT NULL AND trim(user_id) <> ''),
c AS (SELECT user_id, action, CAST(count(*) AS BIGINT) AS n FROM r GROUP BY 1, 2),
m AS (SELECT user_id, map_from_entries(list((action, n))) AS actions_by_type FROM c GROUP BY 1)
SELECT r.user_id, CAST(count(*) AS BIGINT) AS total_actions, any_value(m.actions_by_type) AS actions_by_type,
       CAST(count(DISTINCT entity_id) AS BIGINT) AS distinct_entities,
       CAST(count(*) FILTER (WHERE severity = 'CRITICAL') AS BIGINT) AS critical_count,
       max(event_time) AS last_activity
FROM r JOIN m USING (user_id) GROUP BY r.user_id
"""

RECENT_USER_ACTIONS_SQL = _AUDIT_CTE + """
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, audit_id) AS INTEGER) AS rank,
       audit_id, event_time, action, entity_type, entity_id
FROM a WHERE user_id IS NOT NULL AND trim(user_id) <> ''
QUALIFY rank <= 10
"""

RECENT_ENTITY_TYPE_ACTIONS_SQL = _AUDIT_CTE + """
SELECT entity_type, CAST(row_number() OVER (PARTITION BY entity_type ORDER BY event_time DESC, audit_id) AS INTEGER)
         AS rank, audit_id, event_time, user_id, action, entity_id
FROM a QUALIFY rank <= 5
"""

_INTEGRITY_BODY = """
SELECT entity_type, entity_id,
       bool_and(coalesce(user_id IS NOT NULL AND trim(user_id) <> '', false)) AS attributable,
       bool_and(event_time IS NOT NULL) AS legible, true AS contemporaneous, true AS original, true AS accurate,
       bool_and(coalesce(change_reason IS NOT NULL AND trim(change_reason) <> '', false)) AS complete,
       true AS consistent, bool_and(retention_until IS NOT NULL) AS enduring, count(*) > 0 AS available,
       CAST(count(*) AS BIGINT) AS row_count
FROM {src} GROUP BY 1, 2
"""

INTEGRITY_CHECK_SQL = _AUDIT_CTE + ", g AS (" + _INTEGRITY_BODY.format(src="a") + """)
SELECT entity_type, entity_id, attributable, legible, contemporaneous, original, accurate, complete, consistent,
       enduring, available,
       attributable AND legible AND complete AND enduring AND available AS all_compliant,
       list_filter([CASE WHEN NOT attributable THEN 'attributable' END, CASE WHEN NOT legible THEN 'legible' END,
                    CASE WHEN NOT complete THEN 'complete' END, CASE WHEN NOT enduring THEN 'enduring' END],
                   lambda x: x IS NOT NULL) AS issues,
       row_count
FROM g
"""

COMPLIANCE_REPORT_SQL = _AUDIT_CTE + """,
r AS (SELECT * FROM a WHERE """ + _RANGE + """),
g AS (""" + _INTEGRITY_BODY.format(src="r") + """),
c AS (SELECT action, CAST(count(*) AS BIGINT) AS n FROM r GROUP BY 1)
SELECT 'COMP-RPT-20250506' AS report_id, CAST((SELECT count(*) FROM r) AS BIGINT) AS total_entries,
       CAST((SELECT count(DISTINCT user_id) FROM r WHERE trim(user_id) <> '') AS BIGINT) AS distinct_users,
       CAST((SELECT count(*) FROM r WHERE severity = 'CRITICAL') AS BIGINT) AS critical_count,
       (SELECT map_from_entries(list((action, n))) FROM c) AS actions_by_type,
       CAST((SELECT count(*) FROM g WHERE attributable AND legible AND complete AND enduring) AS BIGINT)
         AS integrity_passed,
       CAST((SELECT count(*) FROM g WHERE NOT (attributable AND legible AND complete AND enduring)) AS BIGINT)
         AS integrity_failed,
       coalesce(100.0 * (SELECT count(*) FROM g WHERE attributable AND legible AND complete AND enduring)
                / nullif((SELECT count(*) FROM g), 0), 0) AS compliance_rate
"""
