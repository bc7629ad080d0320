"""Batch records: QC results, material traceability, signatures, checksums and the assembled record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bioflow.functions.digests import (
    approval_digest, content_digest, dated_record_digest, signature_digest, signature_id,
)
from bioflow.functions.frames import as_of_literal, newest_per_key
from bioflow.functions.rules import is_blank, is_number
from bioflow.operators.batches import current_batches

# QC limits fixed by test name: (low, low inclusive, high, high inclusive); None is open.
QC_LIMITS = {
    "Potency": (90.0, True, 110.0, True),
    "Purity": (95.0, False, None, False),
    "Endotoxin": (None, False, 0.5, False),
    "Cell Density 24h": (0.4, True, 0.7, True),
    "Viability 48h": (95.0, False, None, False),
}


def _limit_check(v: Column, low, low_inc, high, high_inc) -> Column:
    cond = F.lit(True)
    if low is not None:
        cond = cond & ((v >= low) if low_inc else (v > low))
    if high is not None:
        cond = cond & ((v <= high) if high_inc else (v < high))
    return cond


def qc_passes(name: Column, value: Column, spec_min: Column, spec_max: Column) -> Column:
    """Pass test for one QC result: fixed limits for known tests, else the recorded bounds."""
    expr = None
    for test, limits in QC_LIMITS.items():
        check = _limit_check(value, *limits)
        expr = F.when(name == test, check) if expr is None else expr.when(name == test, check)
    recorded = ((spec_min.isNull() | (value >= spec_min)) & (spec_max.isNull() | (value <= spec_max)))
    return F.coalesce(is_number(value) & expr.otherwise(recorded), F.lit(False))


def pass_fail(c: Column) -> Column:
    return F.when(c, F.lit("Pass")).otherwise(F.lit("Fail"))


def qc_results(qc_tests: DataFrame) -> DataFrame:
    """Latest result per batch and test (retests win), its verdict, and the batch verdict."""
    latest = newest_per_key(qc_tests, ["batch_id", "test_name"],
                            [F.col("tested_at").desc(), F.col("test_id").desc()])
    ok = qc_passes(F.col("test_name"), F.col("result_value"), F.col("specification_min"),
                   F.col("specification_max"))
    # A batch has a handful of tests, so the batch-wide window is small.
    batch_pass = F.min(ok.cast("int")).over(Window.partitionBy("batch_id")) == 1
    return latest.select("batch_id", "test_name", "test_id", "result_value", pass_fail(ok).alias("pass_fail"),
                         batch_pass.alias("batch_pass"))


def qc_pass_rates(qc_tests: DataFrame, batches: DataFrame) -> DataFrame:
    """Per product type and QC test: batches tested, batches passing on their latest result, and the pass rate.

    Only tests of batches with a batch record count; a retest replaces the
    earlier result of the same test.
    """
    cur = current_batches(batches).select("batch_id", "product_type")
    latest = qc_results(qc_tests).join(cur, "batch_id")
    per = latest.groupBy("product_type", "test_name").agg(
        F.count("*").alias("batches_tested"), F.count_if(F.col("pass_fail") == "Pass").alias("batches_passed"))
    return per.withColumn("pass_rate", F.round(F.lit(100.0) * F.col("batches_passed") / F.col("batches_tested"), 1))


def expired_at_use() -> Column:
    """Whether a lot was used on a UTC date after its expiry date."""
    return F.to_date("used_at") > F.col("expiry_date")


def material_trace(material_usage: DataFrame, batches: DataFrame) -> DataFrame:
    """Each use of a material lot by a known batch, expiry at use, and batches per lot."""
    known = batches.select("batch_id").distinct()
    per_lot = material_usage.groupBy("lot_number").agg(F.count_distinct("batch_id").alias("lot_batch_count"))
    uses = material_usage.join(known, "batch_id", "left_semi").join(per_lot, "lot_number", "left")
    return uses.select("usage_id", "batch_id", "lot_number", "material_name", "quantity_used", "used_at",
                       "expiry_date", expired_at_use().alias("expired_at_use"),
                       "lot_batch_count")


def batch_genealogy(material_usage: DataFrame, batches: DataFrame, qc_tests: DataFrame) -> DataFrame:
    """Per material lot, every batch it reached with the batch's QC and contamination outcome, to scope a recall.

    A batch without record or tests stays, with its outcome NULL; unknown
    outcomes count neither as failed nor as contaminated.
    """
    late = F.coalesce(expired_at_use(), F.lit(False))
    uses = material_usage.dropna(subset=["lot_number", "batch_id"]).groupBy("lot_number", "batch_id").agg(
        F.sort_array(F.collect_set("material_name")).alias("material_names"),
        F.min("used_at").alias("first_used_at"), F.bool_or(late).alias("expired_at_use"))
    record = current_batches(batches).select("batch_id", "product_name", F.col("status").alias("batch_status"),
                                             "contamination_confirmed")
    verdict = qc_results(qc_tests).groupBy("batch_id").agg(F.bool_and("batch_pass").alias("qc_pass"))
    reached = uses.join(record, "batch_id", "left").join(verdict, "batch_id", "left")
    per_lot = reached.groupBy("lot_number").agg(
        F.count("*").alias("batches_reached"), F.count_if(~F.col("qc_pass")).alias("batches_failed_qc"),
        F.count_if("contamination_confirmed").alias("batches_contaminated"))
    return reached.join(per_lot, "lot_number").select(
        "lot_number", "batch_id", "material_names", "first_used_at", "expired_at_use", "product_name", "batch_status",
        "qc_pass", "contamination_confirmed", "batches_reached", "batches_failed_qc", "batches_contaminated")


def _children(df: DataFrame, key: str, sort_fields: list[str], out_fields: list[str], name: str) -> DataFrame:
    """One sorted array of structs per parent key; the children of one batch are few.

    Aggregating before the join keeps every parent row single.  The array is
    ordered by ``sort_fields`` alone, so children may carry maps, which have no
    order of their own.
    """
    items = F.collect_list(F.struct(*[F.col(c) for c in dict.fromkeys(sort_fields + out_fields)]))

    def compare(left, right):
        order = F.lit(0)
        for c in reversed(sort_fields):
            order = F.when(left[c] < right[c], -1).when(left[c] > right[c], 1).otherwise(order)
        return order

    arr = F.array_sort(items, compare)
    return df.groupBy(key).agg(
        F.transform(arr, lambda x: F.struct(*[x[c].alias(c) for c in out_fields])).alias(name))


def _empty_if_null(name: str) -> Column:
    return F.coalesce(F.col(name), F.array()).alias(name)


def batch_detail(batches: DataFrame, qc_tests: DataFrame, material_usage: DataFrame, batch_id=None) -> DataFrame:
    """One document per current batch: header, every QC result and every material use."""
    cur = current_batches(batches)
    qc, mu = qc_tests, material_usage
    if batch_id is not None:
        cur, qc, mu = (d.where(F.col("batch_id") == batch_id) for d in (cur, qc, mu))
    qc = qc.withColumn("pass_fail", pass_fail(qc_passes(F.col("test_name"), F.col("result_value"),
                                                         F.col("specification_min"), F.col("specification_max"))))
    tests = _children(qc, "batch_id", ["test_name", "tested_at", "test_id"],
                      ["test_name", "test_id", "result_value", "tested_at", "pass_fail"], "qc_tests")
    mats = _children(mu, "batch_id", ["material_name", "lot_number", "usage_id"],
                     ["material_name", "lot_number", "quantity_used", "usage_id"], "materials")
    doc = cur.join(tests, "batch_id", "left").join(mats, "batch_id", "left")
    return doc.select("batch_id", "product_name", "status", "bioreactor_id", "start_date", "end_date",
                      "yield_percent", _empty_if_null("qc_tests"), _empty_if_null("materials"))


def sign_records(audit_log: DataFrame) -> DataFrame:
    """Signature rows from electronic-signature audit entries on batches, with their digests."""
    src = (audit_log.where((F.col("action") == "ELECTRONIC_SIGNATURE") & (F.col("entity_type") == "batch")
                           & ~is_blank(F.col("user_id")))
           .dropDuplicates(["audit_id"]))
    b, t = F.col("entity_id"), F.col("event_time")
    return src.select("audit_id", signature_id(b, t).alias("signature_id"), b.alias("batch_id"), "user_id",
                      t.alias("signed_at"), signature_digest(F.col("user_id"), b, t).alias("digital_signature"))


def verify_signatures(signatures: DataFrame, batches: DataFrame) -> DataFrame:
    """Recompute every stored digest; per batch count valid and mismatched signatures."""
    checked = signatures.select(
        "batch_id",
        F.coalesce(F.col("digital_signature") == signature_digest(F.col("user_id"), F.col("batch_id"),
                                                                  F.col("signed_at")),
                   F.lit(False)).alias("valid"))
    per = checked.groupBy("batch_id").agg(F.count("*").alias("signature_count"),
                                          F.count_if("valid").alias("valid_count"),
                                          F.count_if(~F.col("valid")).alias("mismatched_count"))
    ids = current_batches(batches).select("batch_id").unionByName(signatures.select("batch_id")).distinct()
    out = ids.join(per, "batch_id", "left").na.fill(0, ["signature_count", "valid_count", "mismatched_count"])
    verdict = (F.when(F.col("signature_count") == 0, F.lit("unsigned"))
               .when(F.col("mismatched_count") == 0, F.lit("valid")).otherwise(F.lit("mismatch")))
    return out.select("batch_id", "signature_count", "valid_count", "mismatched_count", verdict.alias("verdict"))


def record_checksums(batches: DataFrame, as_of=None) -> DataFrame:
    cur = current_batches(batches)
    return cur.select("batch_id",
                      approval_digest(F.col("batch_id"), F.col("responsible_person")).alias("approval_digest"),
                      dated_record_digest(F.col("batch_id"), as_of_literal(as_of)).alias("record_digest"))


def batch_record(batches: DataFrame, qc_tests: DataFrame, material_usage: DataFrame, process_steps: DataFrame,
                 signatures: DataFrame, as_of=None) -> DataFrame:
    """The electronic batch record of every current batch as one nested row.

    Each child table is aggregated to one sorted array per batch before the
    joins, so joins cannot multiply rows and the content digest is stable.
    """
    cur = current_batches(batches)
    qc = qc_tests.withColumn("pass_fail", pass_fail(qc_passes(
        F.col("test_name"), F.col("result_value"), F.col("specification_min"), F.col("specification_max"))))
    tests = _children(qc, "batch_id", ["test_name", "tested_at", "test_id"],
                      ["test_name", "test_id", "test_type", "result_value", "specification_min",
                       "specification_max", "unit", "tested_by", "approved_by", "tested_at", "approved_at",
                       "pass_fail"], "quality_control")
    mats = _children(material_usage.withColumn("expired_at_use", F.to_date("used_at") > F.col("expiry_date")),
                     "batch_id", ["material_name", "lot_number", "usage_id"],
                     ["material_name", "lot_number", "quantity_used", "expiry_date", "verified_by", "used_at",
                      "usage_id", "expired_at_use"], "raw_materials")
    steps = _children(process_steps, "batch_id", ["step_number", "step_id"],
                      ["step_number", "step_id", "step_name", "sop_reference", "status", "performed_by",
                       "verified_by", "started_at", "completed_at", "critical_parameters"], "process_steps")
    sigs = _children(signatures.withColumn("signature_valid", F.coalesce(
        F.col("digital_signature") == signature_digest(F.col("user_id"), F.col("batch_id"), F.col("signed_at")),
        F.lit(False))), "batch_id", ["signed_at", "signature_id"],
        ["signed_at", "signature_id", "signed_by", "user_id", "user_role", "signature_meaning",
         "reason_for_signature", "digital_signature", "signature_valid"], "signatures")
    doc = (cur.join(mats, "batch_id", "left").join(steps, "batch_id", "left")
           .join(tests, "batch_id", "left").join(sigs, "batch_id", "left"))
    header = F.struct("product_name", "product_type", "manufacturing_site", "responsible_person",
                      "bioreactor_id", "start_date", "end_date", "status", "target_yield", "actual_yield",
                      "yield_percent", "quality_score", "purity_percent", "potency_percent").alias("header")
    deviations = F.coalesce(F.sort_array(F.col("deviations")), F.array()).alias("deviations")
    body = doc.select("batch_id", header, _empty_if_null("raw_materials"), _empty_if_null("process_steps"),
                      _empty_if_null("quality_control"), deviations, _empty_if_null("signatures"))
    content = F.struct("header", "raw_materials", "process_steps", "quality_control", "deviations", "signatures")
    return body.select(
        "*",
        F.struct(approval_digest(F.col("batch_id"), F.col("header.responsible_person")).alias("approval_digest"),
                 dated_record_digest(F.col("batch_id"), as_of_literal(as_of)).alias("record_digest"),
                 content_digest(content).alias("content_digest")).alias("checksums"))


_CURRENT_CTE = """
WITH cb AS (SELECT * FROM batches QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY updated_at DESC) = 1)
"""

_QC_PASS = """coalesce(result_value IS NOT NULL AND NOT isnan(result_value) AND CASE test_name
    WHEN 'Potency' THEN result_value BETWEEN 90 AND 110
    WHEN 'Purity' THEN result_value > 95
    WHEN 'Endotoxin' THEN result_value < 0.5
    WHEN 'Cell Density 24h' THEN result_value BETWEEN 0.4 AND 0.7
    WHEN 'Viability 48h' THEN result_value > 95
    ELSE (specification_min IS NULL OR result_value >= specification_min)
     AND (specification_max IS NULL OR result_value <= specification_max) END, false)"""

QC_RESULTS_SQL = """
WITH l AS (SELECT *, """ + _QC_PASS + """ AS ok FROM qc_tests
           QUALIFY row_number() OVER (PARTITION BY batch_id, test_name ORDER BY tested_at DESC, test_id DESC) = 1)
SELECT batch_id, test_name, test_id, result_value, CASE WHEN ok THEN 'Pass' ELSE 'Fail' END AS pass_fail,
       bool_and(ok) OVER (PARTITION BY batch_id) AS batch_pass
FROM l
"""

MATERIAL_TRACE_SQL = """
WITH lots AS (SELECT lot_number, CAST(count(DISTINCT batch_id) AS BIGINT) AS lot_batch_count
              FROM material_usage GROUP BY 1)
SELECT m.usage_id, m.batch_id, m.lot_number, m.material_name, m.quantity_used, m.used_at, m.expiry_date,
       CAST(timezone('UTC', m.used_at) AS DATE) > m.expiry_date AS expired_at_use, lots.lot_batch_count
FROM material_usage m JOIN lots USING (lot_number)
WHERE m.batch_id IN (SELECT batch_id FROM batches)
"""

_ISO = ("regexp_replace(strftime(timezone('UTC', {t}), '%Y-%m-%dT%H:%M:%S.%f'), '\\.000000$', '')")

SIGN_RECORDS_SQL = """
SELECT DISTINCT ON (audit_id) audit_id,
       'SIG-' || entity_id || '-' || strftime(timezone('UTC', event_time), '%Y%m%d%H%M%S') AS signature_id,
       entity_id AS batch_id, user_id, event_time AS signed_at,
       sha256(user_id || ':' || entity_id || ':SIGN:' || """ + _ISO.format(t="event_time") + """) AS digital_signature
FROM audit_log
WHERE action = 'ELECTRONIC_SIGNATURE' AND entity_type = 'batch' AND user_id IS NOT NULL AND trim(user_id) <> ''
"""

VERIFY_SIGNATURES_SQL = _CURRENT_CTE + """,
s AS (SELECT batch_id, coalesce(digital_signature = sha256(user_id || ':' || batch_id || ':SIGN:' || """ + \
    _ISO.format(t="signed_at") + """), false) AS valid FROM signatures),
p AS (SELECT batch_id, count(*) AS n, count(*) FILTER (WHERE valid) AS v, count(*) FILTER (WHERE NOT valid) AS m
      FROM s GROUP BY 1),
ids AS (SELECT batch_id FROM cb UNION SELECT batch_id FROM signatures)
SELECT ids.batch_id, CAST(coalesce(n, 0) AS BIGINT) AS signature_count, CAST(coalesce(v, 0) AS BIGINT) AS valid_count,
       CAST(coalesce(m, 0) AS BIGINT) AS mismatched_count,
       CASE WHEN coalesce(n, 0) = 0 THEN 'unsigned' WHEN coalesce(m, 0) = 0 THEN 'valid' ELSE 'mismatch' END AS verdict
FROM ids LEFT JOIN p USING (batch_id)
"""

RECORD_CHECKSUMS_SQL = _CURRENT_CTE + """
SELECT batch_id, sha256(batch_id || '-' || responsible_person) AS approval_digest,
       sha256(batch_id || '-2025-05-06') AS record_digest
FROM cb
"""

BATCH_DETAIL_SQL = _CURRENT_CTE + """,
q AS (SELECT batch_id, list({'test_name': test_name, 'test_id': test_id, 'result_value': result_value,
                             'tested_at': tested_at,
                             'pass_fail': CASE WHEN """ + _QC_PASS + """ THEN 'Pass' ELSE 'Fail' END}
                            ORDER BY test_name, tested_at, test_id) AS qc_tests
      FROM qc_tests GROUP BY 1),
m AS (SELECT batch_id, list({'material_name': material_name, 'lot_number': lot_number,
                             'quantity_used': quantity_used, 'usage_id': usage_id}
                            ORDER BY material_name, lot_number, usage_id) AS materials
      FROM material_usage GROUP BY 1)
SELECT cb.batch_id, product_name, status, bioreactor_id, start_date, end_date, yield_percent,
       coalesce(q.qc_tests, []) AS qc_tests, coalesce(m.materials, []) AS materials
FROM cb LEFT JOIN q USING (batch_id) LEFT JOIN m USING (batch_id)
"""

QC_PASS_RATES_SQL = _CURRENT_CTE + """,
l AS (""" + QC_RESULTS_SQL + """)
SELECT cb.product_type, l.test_name, CAST(count(*) AS BIGINT) AS batches_tested,
       CAST(count(*) FILTER (WHERE l.pass_fail = 'Pass') AS BIGINT) AS batches_passed,
       round(100.0 * count(*) FILTER (WHERE l.pass_fail = 'Pass') / count(*), 1) AS pass_rate
FROM l JOIN cb USING (batch_id) GROUP BY 1, 2
"""
