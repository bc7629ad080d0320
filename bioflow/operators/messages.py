"""Messages of reactor controllers, whose fields change with the firmware."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bioflow.functions.frames import newest_per_key
from bioflow.sources.schemas import SENSOR_READINGS

REQUIRED = ("reading_id", "sensor_timestamp", "bioreactor_id")
MEASURES = {f.name: f.dataType.simpleString() for f in SENSOR_READINGS if f.name not in (*REQUIRED, "ingested_at")}
#: ISO 8601 date and time with an offset; seconds may be missing.
ISO_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)$"


def _has_type(value: Column, *types: str) -> Column:
    return F.coalesce(F.regexp_extract(F.schema_of_variant(value), r"^\w+", 0).isin(*types), F.lit(False))


def _number(value: Column, kind: str) -> Column:
    """A field that is a JSON number as ``kind``, and NULL for any other; a whole kind takes whole numbers only."""
    fits = _has_type(value, "BIGINT", "DECIMAL", "DOUBLE", "FLOAT")
    if kind != "double":
        real = F.try_variant_get(value, "$", "double")
        fits = fits & (real == F.floor(real))
    return F.when(fits, F.try_variant_get(value, "$", kind))


def landed_payloads(messages: DataFrame) -> DataFrame:
    """Each message once, with known fields typed and all others kept as JSON in ``other_fields``.

    A message is readable if its payload is one JSON object with a whole
    ``reading_id``, a text ``bioreactor_id`` and a ``sensor_timestamp`` with
    offset.  A measure that is not a number, text for example, stays among the
    other fields.  Of an unreadable message only the text is kept; one that
    names a field twice counts as such.
    """
    once = newest_per_key(messages, ["message_id"], [F.col("received_at").desc(), F.col("payload").desc()])
    # As the only entry of a list, text behind the object makes the whole unreadable.
    entries = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]"))), "$", "array<variant>")
    fields = F.when(F.size(entries) == 1, F.try_variant_get(entries[0], "$", "map<string,variant>"))
    parsed = once.withColumn("fields", fields)

    def field(name: str) -> Column:
        return F.col("fields")[name]

    time = F.when(_has_type(field("sensor_timestamp"), "STRING"), F.try_variant_get(field("sensor_timestamp"), "$", "string"))
    with_seconds = F.regexp_replace(time, r"T(\d\d:\d\d)(?=[Z+-])", "T$1:00")
    typed = parsed.select("message_id", "received_at", "payload", "fields", F.struct(
        _number(field("reading_id"), "bigint").alias("reading_id"),
        F.when(time.rlike(ISO_INSTANT), with_seconds.try_cast("timestamp")).alias("sensor_timestamp"),
        F.when(_has_type(field("bioreactor_id"), "STRING"), F.try_variant_get(field("bioreactor_id"), "$", "string"))
        .alias("bioreactor_id"),
        *[_number(field(name), kind).alias(name) for name, kind in MEASURES.items()]).alias("typed"))
    readable = F.lit(True)
    for name in REQUIRED:
        readable = readable & F.col("typed")[name].isNotNull()
    taken = F.array_compact(F.array(*map(F.lit, REQUIRED), *[
        F.when(F.col("typed")[name].isNotNull(), F.lit(name)) for name in MEASURES]))
    others = F.map_filter("fields", lambda k, v: ~F.array_contains(taken, k) & ~F.is_variant_null(v))
    checked = typed.withColumn("readable", readable)
    return checked.select(
        "message_id", "received_at", "readable",
        *[F.when(F.col("readable"), F.col("typed")[name]).alias(name) for name in (*REQUIRED, *MEASURES)],
        F.when(F.col("readable"), F.to_json(others)).alias("other_fields"),
        F.when(~F.col("readable"), F.col("payload")).alias("unreadable_payload"))
