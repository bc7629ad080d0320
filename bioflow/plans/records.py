"""Batch record jobs: QC verdicts, material traceability, signatures, checksums and the full record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioflow.operators import intervals as I
from bioflow.operators import records as C
from bioflow.plans.common import DEFAULT_AS_OF, store, tables
from bioflow.session import new_version_id

SIGNATURE_TABLE = "signature_rows"


def overlapping_steps(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Process steps recorded as performed by one person at the same time as others."""
    return I.overlapping_steps(tables(spark, folder).process_steps, as_of)


def qc_results(spark: SparkSession, folder: str) -> DataFrame:
    return C.qc_results(tables(spark, folder).qc_tests)


def qc_pass_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return C.qc_pass_rates(t.qc_tests, t.batches)


def material_trace(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return C.material_trace(t.material_usage, t.batches)


def batch_genealogy(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return C.batch_genealogy(t.material_usage, t.batches, t.qc_tests)


def batch_detail(spark: SparkSession, folder: str, batch_id=None) -> DataFrame:
    t = tables(spark, folder)
    return C.batch_detail(t.batches, t.qc_tests, t.material_usage, batch_id)


def sign_records(spark: SparkSession, folder: str) -> DataFrame:
    """Append the signature rows of signing audit entries to the signature table, once per audit id.

    Entries already in the table are left out of the append, so a rerun adds
    nothing; the rows derived from the audit trail are returned.
    """
    rows = C.sign_records(tables(spark, folder).audit_log)
    s = store(spark, folder)
    existing = s.read_appended(SIGNATURE_TABLE, rows.schema).select("audit_id")
    s.append(rows.join(existing, "audit_id", "left_anti"), SIGNATURE_TABLE)
    return rows


def verify_signatures(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return C.verify_signatures(t.signatures, t.batches)


def record_checksums(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return C.record_checksums(tables(spark, folder).batches, as_of)


def batch_record(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = tables(spark, folder)
    return C.batch_record(t.batches, t.qc_tests, t.material_usage, t.process_steps, t.signatures, as_of)


def export_batch_records(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Write each electronic batch record as one JSON document (one line per record) to a folder.

    ``target`` defaults to a new export folder in the layer store.  Returns the
    written documents, read back from the folder, with their batch ids.
    """
    path = target or f"{store(spark, folder).root}/exports/batch_records/{new_version_id()}"
    record = batch_record(spark, folder, as_of)
    docs = record.select("batch_id", F.to_json(F.struct(*record.columns)).alias("document"))
    docs.select("document").write.mode("errorifexists").text(path)
    back = spark.read.text(path).select(F.col("value").alias("document"))
    return back.select(F.get_json_object("document", "$.batch_id").alias("batch_id"), "document")
