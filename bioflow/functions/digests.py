"""Record checksums and signature digests as Spark columns.

These are SHA-256 checksums over documented text; they prove neither
authorship nor regulatory compliance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff`` in UTC, dropping a zero fraction and its dot."""
    full = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def signature_digest(user_id: Column, batch_id: Column, signed_at: Column) -> Column:
    """Lower-case hex SHA-256 of ``user:batch:SIGN:time``; NULL when any part is NULL."""
    text = F.concat(user_id, F.lit(":"), batch_id, F.lit(":SIGN:"), iso_text(signed_at))
    return F.sha2(text, 256)


def signature_id(batch_id: Column, signed_at: Column) -> Column:
    return F.concat(F.lit("SIG-"), batch_id, F.lit("-"), F.date_format(signed_at, "yyyyMMddHHmmss"))


def approval_digest(batch_id: Column, responsible_person: Column) -> Column:
    return F.sha2(F.concat(batch_id, F.lit("-"), responsible_person), 256)


def dated_record_digest(batch_id: Column, as_of: Column) -> Column:
    return F.sha2(F.concat(batch_id, F.lit("-"), F.date_format(as_of, "yyyy-MM-dd")), 256)


def content_digest(document: Column) -> Column:
    """SHA-256 of a document's JSON text; arrays must be sorted beforehand."""
    return F.sha2(F.to_json(document), 256)
