"""Explicit schemas of the source tables.

Reading with a fixed schema keeps a job independent of what a given file
happens to infer (numeric codes read as text, timestamps with or without a
time zone), and lets the scan prune to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, F, TS, B = (T.StringType(), T.DateType(), T.LongType(), T.DoubleType(),
                     T.TimestampType(), T.BooleanType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DELIVERIES = _schema(
    ("txn_id", L), ("mcs_date", D), ("plant", S), ("hpc_code", S), ("hpc_name", S),
    ("plant_name", S), ("area", S), ("region_code", S), ("region", S), ("zone", S),
    ("route_code", S), ("shift", S), ("vendor", S), ("farmer_code", S), ("farmer_name", S),
    ("milk_type", L), ("milk_type_desc", S), ("qty_ltr", F), ("qty_kg", F), ("fat", F),
    ("snf", F), ("fat_kg", F), ("snf_kg", F), ("base_price", F), ("mcc_incentive", F),
    ("qty_incentive", F), ("bonus", F), ("dumping_amt", F), ("net_price", F),
    ("entered_at", TS),
)

CONTACT_SHEET = _schema(
    ("line_no", L), ("plant_code", S), ("hpc_code", S), ("hpr_name", S), ("mobile_no", S),
)

CONTACT_EDITS = _schema(
    ("edit_id", L), ("hpc_plant_key", S), ("hpr_name", S), ("mobile_no", S),
    ("edited_at", TS), ("edited_by", L),
)

STAFF = _schema(
    ("user_id", L), ("username", S), ("full_name", S), ("role", S), ("scope_zone", S),
    ("scope_region", S), ("scope_plant", S), ("is_active", L), ("created_at", TS),
    ("last_login", TS),
)

TARGETS = _schema(
    ("metric_key", S), ("scope_type", S), ("scope_value", S), ("milk_type", S),
    ("target_value", F), ("unit", S), ("description", S), ("updated_at", TS),
    ("updated_by", L),
)

TARGET_EDITS = _schema(
    ("edit_id", L), ("metric_key", S), ("scope_type", S), ("scope_value", S),
    ("milk_type", S), ("target_value", F), ("reset", B), ("edited_at", TS), ("edited_by", L),
)

LANDED_DAYS = _schema(
    ("proc_date", D), ("file_name", S), ("row_count", L), ("written_at", TS),
)

RUN_LOG = _schema(
    ("run_id", L), ("run_at", TS), ("trigger", S), ("stage", S), ("status", S),
    ("rows_processed", L), ("duration_sec", F), ("message", S),
)

SOURCE_SCHEMAS = {
    "deliveries": DELIVERIES,
    "contact_sheet": CONTACT_SHEET,
    "contact_edits": CONTACT_EDITS,
    "staff": STAFF,
    "targets": TARGETS,
    "target_edits": TARGET_EDITS,
    "landed_days": LANDED_DAYS,
    "run_log": RUN_LOG,
}
