"""Explicit schemas for the landed source tables and the stored history.

Every reader in the library binds columns by name against these types, so a
landed file with extra or reordered columns still reads the same way and a
missing column reads as null instead of shifting values.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
I = T.IntegerType()
B = T.BooleanType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 17 columns of the source hold row, in source order.  They are the whole
# content of a hold version: the fingerprint covers exactly these.
HOLD_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", L),
    ("patron_record_id", L),
    ("record_id", L),
    ("placed_gmt", TS),
    ("expires_gmt", TS),
    ("is_frozen", B),
    ("delay_days", L),
    ("status", S),
    ("is_ir", B),
    ("pickup_location_code", S),
    ("is_ill", B),
    ("note", S),
    ("ir_pickup_location_code", S),
    ("ir_print_name", S),
    ("is_ir_converted_request", B),
    ("patron_records_display_order", L),
    ("records_display_order", L),
]
HOLD_COLUMNS = [n for n, _ in HOLD_FIELDS]

# One row per hold per poll that read it, as landed.
HOLD_SNAPSHOTS = _struct(("poll_id", L), ("polled_gmt", TS), ("landed_gmt", TS), *HOLD_FIELDS)

RECORD_METADATA = _struct(("id", L), ("record_type_code", S), ("record_num", L))

ITEM_STATES = _struct(
    ("record_id", L),
    ("updated_gmt", TS),
    ("location_code", S),
    ("agency_code_num", L),
    ("checkin_statistics_group_code_num", L),
)

STATISTIC_GROUPS = _struct(("code", L), ("location_code", S), ("name", S))

LOCATIONS = _struct(("code", S), ("name", S))

LOCATION_FEED = _struct(("line_no", L), ("line", S))

POLL_RUNS = _struct(
    ("poll_id", L), ("started_gmt", TS), ("finished_gmt", TS), ("status", S), ("error_text", S)
)

# Exports of the source tables: the log of exports, then each table as it stood at each of them.
SOURCE_POLLS = _struct(("poll_id", L), ("started_gmt", TS), ("finished_gmt", TS))
SOURCE_HOLDS = _struct(("poll_id", L), *HOLD_FIELDS)
SOURCE_RECORDS = _struct(("poll_id", L), ("id", L), ("record_type_code", S), ("record_num", L))
SOURCE_ITEMS = _struct(
    ("poll_id", L),
    ("record_id", L),
    ("location_code", S),
    ("agency_code_num", L),
    ("checkin_statistics_group_code_num", L),
)
SOURCE_GROUPS = _struct(("poll_id", L), ("code", L), ("location_code", S), ("name", S))

# The stored history: one row per distinct hold version, stamped with the
# epoch second of the poll that first saw it.
HISTORY = _struct(
    ("hold_id", L),
    ("local_hold_id", L),
    ("hash_row", S),
    ("placed_epoch", L),
    ("patron_record_id", L),
    ("patron_record_num", L),
    ("record_id", L),
    ("record_type_code", S),
    ("record_num", L),
    ("item_location_code", S),
    ("agency_code_num", L),
    ("checkin_statistics_group_code_num", L),
    ("checkin_statistics_group_name", S),
    ("s_location_code", S),
    ("is_frozen", I),
    ("delay_days", L),
    ("expires_epoch", L),
    ("status", S),
    ("is_ir", I),
    ("pickup_location_code", S),
    ("is_ill", I),
    ("note", S),
    ("ir_pickup_location_code", S),
    ("ir_print_name", S),
    ("is_ir_converted_request", I),
    ("patron_records_display_order", L),
    ("records_display_order", L),
    ("is_deleted", I),
    ("deleted_epoch", L),
    ("modified_epoch", L),
)
HISTORY_COLUMNS = HISTORY.fieldNames()

# The columns a capture fills; the other three history columns take defaults.
UNFILLED_HISTORY_COLUMNS = ("checkin_statistics_group_name", "is_deleted", "deleted_epoch")
CAPTURED_COLUMNS = [c for c in HISTORY_COLUMNS if c not in UNFILLED_HISTORY_COLUMNS]

TABLES: dict[str, T.StructType] = {
    "hold_snapshots": HOLD_SNAPSHOTS,
    "hold_history": HISTORY,
    "record_metadata": RECORD_METADATA,
    "item_states": ITEM_STATES,
    "statistic_groups": STATISTIC_GROUPS,
    "locations": LOCATIONS,
    "location_feed": LOCATION_FEED,
    "poll_runs": POLL_RUNS,
    "source_polls": SOURCE_POLLS,
    "source_holds": SOURCE_HOLDS,
    "source_records": SOURCE_RECORDS,
    "source_items": SOURCE_ITEMS,
    "source_groups": SOURCE_GROUPS,
}

# Status letters that mean "ready for pickup" at item, bib and volume level.
READY_STATUSES = ("i", "j", "b")
