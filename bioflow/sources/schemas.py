"""Fixed schemas of the raw plant tables.

Every reader applies these, so a file with a drifting type fails loudly at the
scan instead of producing silently different results further down.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _I, _L, _B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType()
_TS, _DATE = T.TimestampType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SENSOR_READINGS = _schema(
    ("reading_id", _L), ("sensor_timestamp", _TS), ("bioreactor_id", _S),
    ("temperature", _D), ("ph", _D), ("dissolved_oxygen", _D), ("agitation_rpm", _I),
    ("pressure", _D), ("cell_density", _D), ("viable_cell_count", _L), ("glucose", _D),
    ("lactate", _D), ("ingested_at", _TS),
)

EQUIPMENT_READINGS = _schema(
    ("reading_id", _L), ("sensor_timestamp", _TS), ("equipment_id", _S), ("equipment_type", _S),
    ("runtime_hours", _D), ("vibration_level", _D), ("equipment_temperature", _D),
    ("ingested_at", _TS),
)

EQUIPMENT = _schema(
    ("equipment_id", _S), ("name", _S), ("equipment_type", _S), ("status", _S), ("location", _S),
    ("manufacturer", _S), ("health_score", _D), ("last_maintenance", _TS),
    ("next_maintenance", _TS), ("total_runtime_hours", _I), ("cycles_completed", _I),
    ("working_volume_l", _D), ("installed_on", _DATE),
)

EQUIPMENT_EVENTS = _schema(
    ("event_id", _L), ("equipment_id", _S), ("event_type", _S), ("event_time", _TS),
    ("description", _S), ("performed_by", _S),
)

DEVIATION = T.StructType([
    T.StructField("deviation_id", _S), T.StructField("description", _S),
    T.StructField("severity", _S), T.StructField("investigation_required", _B),
])

BATCHES = _schema(
    ("batch_id", _S), ("product_name", _S), ("product_type", _S), ("status", _S),
    ("bioreactor_id", _S), ("manufacturing_site", _S), ("responsible_person", _S),
    ("start_date", _TS), ("end_date", _TS), ("target_yield", _D), ("actual_yield", _D),
    ("yield_percent", _D), ("quality_score", _D), ("purity_percent", _D),
    ("potency_percent", _D), ("deviations", T.ArrayType(DEVIATION)), ("viability_24h", _D),
    ("viability_48h", _D), ("media_lot_quality_score", _D), ("cell_line_passage_number", _I),
    ("inoculation_density", _D), ("contamination_confirmed", _B), ("updated_at", _TS),
)

QC_TESTS = _schema(
    ("test_id", _S), ("batch_id", _S), ("test_name", _S), ("test_type", _S),
    ("result_value", _D), ("specification_min", _D), ("specification_max", _D), ("unit", _S),
    ("tested_by", _S), ("approved_by", _S), ("tested_at", _TS), ("approved_at", _TS),
)

MATERIAL_USAGE = _schema(
    ("usage_id", _L), ("batch_id", _S), ("material_name", _S), ("lot_number", _S),
    ("quantity_used", _S), ("expiry_date", _DATE), ("verified_by", _S), ("used_at", _TS),
)

PROCESS_STEPS = _schema(
    ("step_id", _L), ("batch_id", _S), ("step_number", _I), ("step_name", _S),
    ("sop_reference", _S), ("status", _S), ("performed_by", _S), ("verified_by", _S),
    ("started_at", _TS), ("completed_at", _TS), ("critical_parameters", T.MapType(_S, _S)),
)

SIGNATURES = _schema(
    ("signature_id", _S), ("batch_id", _S), ("signed_by", _S), ("user_id", _S),
    ("user_role", _S), ("signature_meaning", _S), ("reason_for_signature", _S),
    ("digital_signature", _S), ("signed_at", _TS), ("ip_address", _S), ("session_id", _S),
)

ALERTS = _schema(
    ("alert_id", _S), ("bioreactor_id", _S), ("alert_time", _TS), ("risk_score", _D),
    ("confidence", _D), ("alert_type", _S), ("model_version", _S), ("acknowledged", _B),
)

AUDIT_LOG = _schema(
    ("audit_id", _S), ("event_time", _TS), ("user_id", _S), ("user_name", _S), ("user_role", _S),
    ("action", _S), ("entity_type", _S), ("entity_id", _S), ("change_reason", _S),
    ("old_value", T.MapType(_S, _S)), ("new_value", T.MapType(_S, _S)), ("ip_address", _S),
    ("session_id", _S), ("severity", _S), ("hash_signature", _S), ("retention_until", _TS),
)

SESSION_ACTIONS = _schema(
    ("action_id", _L), ("session_id", _S), ("scenario", _S), ("difficulty", _S), ("action", _S),
    ("performed_by", _S), ("seq", _L), ("action_time", _TS),
)

PROBE_READINGS = _schema(
    ("probe_reading_id", _L), ("sensor_timestamp", _TS), ("bioreactor_id", _S), ("probe_id", _S), ("parameter", _S),
    ("value", _D), ("ingested_at", _TS),
)

PROBE_CALIBRATIONS = _schema(
    ("calibration_id", _L), ("probe_id", _S), ("calibrated_at", _TS), ("reference_value", _D), ("measured_value", _D),
    ("tolerance", _D), ("adjusted", _B), ("performed_by", _S),
)

DEVICE_MESSAGES = _schema(("message_id", _L), ("received_at", _TS), ("payload", _S))

TABLES: dict[str, T.StructType] = {
    "sensor_readings": SENSOR_READINGS,
    "equipment_readings": EQUIPMENT_READINGS,
    "equipment": EQUIPMENT,
    "equipment_events": EQUIPMENT_EVENTS,
    "batches": BATCHES,
    "qc_tests": QC_TESTS,
    "material_usage": MATERIAL_USAGE,
    "process_steps": PROCESS_STEPS,
    "signatures": SIGNATURES,
    "alerts": ALERTS,
    "audit_log": AUDIT_LOG,
    "session_actions": SESSION_ACTIONS,
    "probe_readings": PROBE_READINGS,
    "probe_calibrations": PROBE_CALIBRATIONS,
    "device_messages": DEVICE_MESSAGES,
}

READING_VALUES = [
    "reading_id", "sensor_timestamp", "bioreactor_id", "temperature", "ph", "dissolved_oxygen",
    "agitation_rpm", "pressure", "cell_density", "viable_cell_count", "glucose", "lactate",
]
