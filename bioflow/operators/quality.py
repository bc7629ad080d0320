"""Data-contract checks over readings, current batch records and audit entries.

Every table is scanned once: each row yields an array of the violations it
carries, which is exploded, so no per-rule union or second pass is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bioflow.functions.rules import is_blank, out_of_range
from bioflow.operators.audit import distinct_audit
from bioflow.operators.batches import BATCH_STATUSES, PRODUCT_TYPES, current_batches
from bioflow.operators.readings import distinct_readings

# Range rules on readings: (column, low, high); None is an open bound.
READING_RANGES = (
    ("temperature", 30.0, 42.0), ("ph", 5.0, 9.0), ("dissolved_oxygen", 0.0, 100.0),
    ("agitation_rpm", 0.0, 500.0), ("pressure", 0.0, 2.0), ("cell_density", 0.0, None),
    ("viable_cell_count", 0.0, None),
)
BATCH_RANGES = (("yield_percent", 0.0, 100.0), ("quality_score", 0.0, 100.0), ("purity_percent", 0.0, 100.0),
                ("potency_percent", 0.0, 120.0))
BATCH_REQUIRED = ("batch_id", "product_name", "status", "bioreactor_id", "start_date")
DEVIATION_SEVERITIES = ("Minor", "Major")
AUDIT_ACTIONS = ("CREATE", "READ", "UPDATE", "DELETE", "APPROVE", "REJECT", "ELECTRONIC_SIGNATURE")
AUDIT_ENTITY_TYPES = ("batch", "bioreactor", "equipment", "test_result", "deviation")
AUDIT_SEVERITIES = ("INFO", "WARNING", "CRITICAL")

_OPEN_HIGH = 1.0e308


def _violation(cond: Column, column: str, rule: str, value: Column) -> Column:
    return F.when(cond, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                                 value.cast("string").alias("bad_value")))


def _range(column: str, low, high) -> Column:
    c = F.col(column)
    return _violation(out_of_range(c, low, _OPEN_HIGH if high is None else high), column, "range", c)


def _required(column: str) -> Column:
    c = F.col(column)
    missing = c.isNull() | (is_blank(c) if column != "start_date" else F.lit(False))
    return _violation(missing, column, "required", c)


def _enum(column: str, values) -> Column:
    c = F.col(column)
    return _violation(c.isNotNull() & ~c.isin(*values), column, "enum", c)


def _explode(df: DataFrame, source: str, record_id: Column, checks: list[Column]) -> DataFrame:
    rows = df.select(record_id.cast("string").alias("record_id"),
                     F.explode(F.array_compact(F.array(*checks))).alias("v"))
    return rows.select(F.lit(source).alias("source_table"), "record_id", "v.column_name", "v.rule", "v.bad_value")


def contract_violations(readings: DataFrame, batches: DataFrame, audit_log: DataFrame) -> DataFrame:
    """One row per (table, record, column, rule) violated, with the offending value as text."""
    r = _explode(distinct_readings(readings), "sensor_readings", F.col("reading_id"),
                 [_range(c, lo, hi) for c, lo, hi in READING_RANGES])
    cur = current_batches(batches)
    bad_severity = F.filter(F.col("deviations"), lambda d: ~d["severity"].isin(*DEVIATION_SEVERITIES))
    first_bad = F.get(F.transform(bad_severity, lambda d: d["severity"]), 0)
    b_checks = ([_required(c) for c in BATCH_REQUIRED]
                + [_enum("status", BATCH_STATUSES), _enum("product_type", PRODUCT_TYPES)]
                + [_violation(F.coalesce(F.size(bad_severity) > 0, F.lit(False)), "deviations.severity", "enum",
                              first_bad)]
                + [_range(c, lo, hi) for c, lo, hi in BATCH_RANGES])
    b = _explode(cur, "batches", F.col("batch_id"), b_checks)
    a_checks = [_required("user_id"), _enum("action", AUDIT_ACTIONS), _enum("entity_type", AUDIT_ENTITY_TYPES),
                _enum("severity", AUDIT_SEVERITIES)]
    a = _explode(distinct_audit(audit_log), "audit_log", F.col("audit_id"), a_checks)
    # The key is (table, record, column, rule); records without an id collapse into one row per rule.
    return r.unionByName(b).unionByName(a).dropDuplicates(["source_table", "record_id", "column_name", "rule"])


CONTRACT_VIOLATIONS_KEYS_SQL = """
WITH r AS (SELECT * FROM sensor_readings
           QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) = 1),
rv AS (
  SELECT 'sensor_readings' AS source_table, CAST(reading_id AS VARCHAR) AS record_id, c AS column_name,
         'range' AS rule
  FROM (SELECT reading_id, unnest([
      CASE WHEN temperature IS NOT NULL AND (isnan(temperature) OR temperature NOT BETWEEN 30 AND 42) THEN 'temperature' END,
      CASE WHEN ph IS NOT NULL AND (isnan(ph) OR ph NOT BETWEEN 5 AND 9) THEN 'ph' END,
      CASE WHEN dissolved_oxygen IS NOT NULL AND (isnan(dissolved_oxygen) OR dissolved_oxygen NOT BETWEEN 0 AND 100)
           THEN 'dissolved_oxygen' END,
      CASE WHEN agitation_rpm NOT BETWEEN 0 AND 500 THEN 'agitation_rpm' END,
      CASE WHEN pressure IS NOT NULL AND (isnan(pressure) OR pressure NOT BETWEEN 0 AND 2) THEN 'pressure' END,
      CASE WHEN cell_density IS NOT NULL AND (isnan(cell_density) OR cell_density < 0) THEN 'cell_density' END,
      CASE WHEN viable_cell_count < 0 THEN 'viable_cell_count' END]) AS c FROM r)
  WHERE c IS NOT NULL),
cb AS (SELECT * FROM batches QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY updated_at DESC) = 1),
bv AS (
  SELECT DISTINCT 'batches' AS source_table, batch_id AS record_id, x.c AS column_name, x.r AS rule
  FROM (SELECT batch_id, unnest([
      CASE WHEN batch_id IS NULL OR trim(batch_id) = '' THEN {'c': 'batch_id', 'r': 'required'} END,
      CASE WHEN product_name IS NULL OR trim(product_name) = '' THEN {'c': 'product_name', 'r': 'required'} END,
      CASE WHEN status IS NULL OR trim(status) = '' THEN {'c': 'status', 'r': 'required'} END,
      CASE WHEN bioreactor_id IS NULL OR trim(bioreactor_id) = '' THEN {'c': 'bioreactor_id', 'r': 'required'} END,
      CASE WHEN start_date IS NULL THEN {'c': 'start_date', 'r': 'required'} END,
      CASE WHEN status NOT IN ('In Progress', 'QC Review', 'QA Review', 'Released', 'Rejected', 'On Hold')
           THEN {'c': 'status', 'r': 'enum'} END,
      CASE WHEN product_type NOT IN ('Monoclonal Antibody', 'Vaccine', 'Insulin', 'Biosimilar', 'Cell Therapy')
           THEN {'c': 'product_type', 'r': 'enum'} END,
      CASE WHEN len(list_filter(deviations, lambda d: d.severity IS NULL OR d.severity NOT IN ('Minor', 'Major'))) > 0
           THEN {'c': 'deviations.severity', 'r': 'enum'} END,
      CASE WHEN yield_percent IS NOT NULL AND (isnan(yield_percent) OR yield_percent NOT BETWEEN 0 AND 100)
           THEN {'c': 'yield_percent', 'r': 'range'} END,
      CASE WHEN quality_score IS NOT NULL AND (isnan(quality_score) OR quality_score NOT BETWEEN 0 AND 100)
           THEN {'c': 'quality_score', 'r': 'range'} END,
      CASE WHEN purity_percent IS NOT NULL AND (isnan(purity_percent) OR purity_percent NOT BETWEEN 0 AND 100)
           THEN {'c': 'purity_percent', 'r': 'range'} END,
      CASE WHEN potency_percent IS NOT NULL AND (isnan(potency_percent) OR potency_percent NOT BETWEEN 0 AND 120)
           THEN {'c': 'potency_percent', 'r': 'range'} END]) AS x FROM cb)
  WHERE x IS NOT NULL),
a AS (SELECT DISTINCT ON (audit_id) * FROM audit_log),
av AS (
  SELECT 'audit_log' AS source_table, audit_id AS record_id, x.c AS column_name, x.r AS rule
  FROM (SELECT audit_id, unnest([
      CASE WHEN user_id IS NULL OR trim(user_id) = '' THEN {'c': 'user_id', 'r': 'required'} END,
      CASE WHEN action NOT IN ('CREATE', 'READ', 'UPDATE', 'DELETE', 'APPROVE', 'REJECT', 'ELECTRONIC_SIGNATURE')
           THEN {'c': 'action', 'r': 'enum'} END,
      CASE WHEN entity_type NOT IN ('batch', 'bioreactor', 'equipment', 'test_result', 'deviation')
           THEN {'c': 'entity_type', 'r': 'enum'} END,
      CASE WHEN severity NOT IN ('INFO', 'WARNING', 'CRITICAL') THEN {'c': 'severity', 'r': 'enum'} END]) AS x
        FROM a)
  WHERE x IS NOT NULL)
SELECT * FROM rv UNION ALL SELECT * FROM bv UNION ALL SELECT * FROM av
"""
