"""Snapshot change capture: enrich landed polls and keep first-seen versions.

The capture is four DataFrame steps:

1. ``ready_base``: the ready-for-pickup rows of the landed polls, fingerprinted
   on the hold columns alone and joined to the held record and the patron.
2. ``first_seen``: one row per fingerprint, from the earliest poll that saw it.
   It is a ``min`` over a struct led by the ordering columns, so copies of a
   version seen in thousands of polls collapse map-side before any shuffle.
3. ``with_item_state``: the chosen rows get the item's state at poll time and
   its check-in location, looked up once per item and poll time.
4. Fingerprints absent from the stored history are added; a stored
   fingerprint is never updated, so a hold that goes A, B, A keeps B as latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfflow.functions.expressions import (
    epoch_seconds,
    flag_to_int,
    local_hold_id,
    row_fingerprint,
)
from shelfflow.operators.asof import asof_states
from shelfflow.schemas import CAPTURED_COLUMNS, HISTORY, HISTORY_COLUMNS, READY_STATUSES

ITEM_STATE_COLUMNS = ["location_code", "agency_code_num", "checkin_statistics_group_code_num"]

# Columns of one captured poll row: the poll, then the 27 captured columns.
SNAPSHOT_COLUMNS = ["poll_id", *CAPTURED_COLUMNS]


def ready_filter() -> F.Column:
    """Status exactly 'i', 'j' or 'b'; a null status is dropped.  Reaches the Parquet scan."""
    return F.col("status").isin(*READY_STATUSES)


def fingerprinted(snapshots: DataFrame) -> DataFrame:
    """Landed rows with ``hash_row`` over the 17 hold content columns."""
    return snapshots.withColumn("hash_row", row_fingerprint())


def ready_base(snapshots: DataFrame, records: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Ready landed rows with their fingerprint, headers and derived columns."""
    return with_headers(fingerprinted(snapshots.where(ready_filter())), records, extra_columns)


def with_headers(
    ready: DataFrame, records: DataFrame, extra_columns: tuple[str, ...] = (), within_poll: bool = False
) -> DataFrame:
    """Fingerprinted rows with their record and patron headers, and derived columns.

    Everything of a captured row except the item state at poll time.  Rows
    whose record or patron has no header are dropped by the inner joins.  With
    ``within_poll``, ``records`` has the headers of each poll, and a row finds those of its own.
    """
    poll = [F.col("poll_id")] if within_poll else []
    held = records.select(*[c.alias("_r_poll") for c in poll], F.col("id").alias("_r_id"), "record_type_code", "record_num")
    patrons = records.select(
        *[c.alias("_p_poll") for c in poll], F.col("id").alias("_p_id"), F.col("record_num").alias("patron_record_num")
    )
    same_record = [ready["record_id"] == held["_r_id"], *[c == held["_r_poll"] for c in poll]]
    same_patron = [ready["patron_record_id"] == patrons["_p_id"], *[c == patrons["_p_poll"] for c in poll]]
    joined = ready.join(held, same_record, "inner").join(patrons, same_patron, "inner")
    placed = epoch_seconds("placed_gmt")
    return joined.select(
        "poll_id",
        F.col("id").alias("hold_id"),
        local_hold_id(placed, F.col("id")).alias("local_hold_id"),
        "hash_row",
        placed.alias("placed_epoch"),
        "patron_record_id",
        "patron_record_num",
        "record_id",
        "record_type_code",
        "record_num",
        flag_to_int("is_frozen").alias("is_frozen"),
        "delay_days",
        epoch_seconds("expires_gmt").alias("expires_epoch"),
        "status",
        flag_to_int("is_ir").alias("is_ir"),
        "pickup_location_code",
        flag_to_int("is_ill").alias("is_ill"),
        "note",
        "ir_pickup_location_code",
        "ir_print_name",
        flag_to_int("is_ir_converted_request").alias("is_ir_converted_request"),
        "patron_records_display_order",
        "records_display_order",
        epoch_seconds("polled_gmt").alias("modified_epoch"),
        F.col("polled_gmt").alias("_polled_gmt"),
        *extra_columns,
    )


def with_item_state(
    rows: DataFrame, item_states: DataFrame, groups: DataFrame, by_merging: bool = False
) -> DataFrame:
    """Attach the item's state at poll time and its check-in location, for item records only.

    The state is the item's row with the latest ``updated_gmt`` not after the
    poll; the check-in location is that state's statistics group's location.
    Only distinct (item, poll time) pairs go through the as-of window, so an
    item with a large share of all holds brings no more than one row per poll.
    With ``by_merging`` the states found are not broadcast, however few they are.
    """
    items_at_poll = asof_states(
        rows.where(F.col("record_type_code") == "i"),
        item_states,
        key="record_id",
        probe_time="_polled_gmt",
        state_time="updated_gmt",
        value_columns=ITEM_STATE_COLUMNS,
    ).withColumnsRenamed({"record_id": "_i_record_id", "_polled_gmt": "_i_polled_gmt"})
    if by_merging:
        items_at_poll = items_at_poll.hint("merge")
    with_items = rows.join(
        items_at_poll,
        (rows["record_id"] == items_at_poll["_i_record_id"])
        & (rows["_polled_gmt"] == items_at_poll["_i_polled_gmt"])
        & (rows["record_type_code"] == F.lit("i")),
        "left",
    ).drop("_i_record_id", "_i_polled_gmt")
    return _with_group(with_items, groups)


def _with_group(with_items: DataFrame, groups: DataFrame) -> DataFrame:
    group_lookup = groups.select(F.col("code").alias("_g_code"), F.col("location_code").alias("s_location_code"))
    return (
        with_items.join(
            group_lookup, F.col("state.checkin_statistics_group_code_num") == group_lookup["_g_code"], "left"
        )
        .withColumn("item_location_code", F.col("state.location_code"))
        .withColumn("agency_code_num", F.col("state.agency_code_num"))
        .withColumn("checkin_statistics_group_code_num", F.col("state.checkin_statistics_group_code_num"))
        .drop("state", "_g_code")
    )


def item_histories(item_states: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per item: its states in time order, each with its group's check-in location."""
    located = item_states.where(F.col("updated_gmt").isNotNull()).join(
        groups.select(F.col("code").alias("_g_code"), F.col("location_code").alias("s_location_code")),
        F.col("checkin_statistics_group_code_num") == F.col("_g_code"),
        "left",
    )
    state = F.struct(
        "updated_gmt",
        F.col("location_code").alias("item_location_code"),
        *ITEM_STATE_COLUMNS[1:],
        "s_location_code",
    )
    return located.groupBy(F.col("record_id").alias("_i_id")).agg(F.sort_array(F.collect_set(state)).alias("_states"))


def versions_of_holds(ready: DataFrame, records: DataFrame, item_states: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per hold: ``_versions``, its different contents with headers and the item's states meanwhile.

    ``_states`` of a version begins with the item's state when the version was first seen
    and ends with the state when it was last seen.
    """
    contents = [c for c in ready.columns if c not in ("hash_row", "polled_gmt", "landed_gmt")]
    versions = (
        ready.groupBy("hash_row")
        .agg(F.min(F.struct("polled_gmt", *contents)).alias("_v"), F.max("polled_gmt").alias("_last_gmt"))
        .select("hash_row", "_v.*", "_last_gmt")
    )
    held = with_headers(versions, records, ("_last_gmt",))
    items = item_histories(item_states, groups)
    same_item = (held["record_id"] == items["_i_id"]) & (held["record_type_code"] == F.lit("i"))
    at_first = F.filter("_states", lambda s: s["updated_gmt"] <= F.col("_polled_gmt"))
    later = F.filter(
        "_states", lambda s: (s["updated_gmt"] > F.col("_polled_gmt")) & (s["updated_gmt"] <= F.col("_last_gmt"))
    )
    fields = [c for c in held.columns if c in SNAPSHOT_COLUMNS and c not in ("poll_id", "hold_id", "modified_epoch")]
    version = F.struct(
        F.xxhash64("hash_row").alias("_content"), *fields, F.concat(F.slice(at_first, -1, 1), later).alias("_states")
    )
    return held.join(items, same_item, "left").groupBy("hold_id").agg(F.collect_list(version).alias("_versions"))


def ready_rows(
    snapshots: DataFrame,
    records: DataFrame,
    item_states: DataFrame,
    groups: DataFrame,
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Ready rows of every landed poll, enriched into the captured columns: one row per ``(poll_id, hold_id)``.

    A hold looks the same in most polls that see it.  So each of its contents is enriched
    once, and a sighting moves between machines only once, as its poll and a number for its
    content.  The result is partitioned by hold.  ``extra_columns`` carries further landed
    columns (such as ``polled_gmt`` or ``landed_gmt``) through to the output.
    """
    ready = fingerprinted(snapshots.where(ready_filter()))
    seen = [*dict.fromkeys(("poll_id", "polled_gmt", *extra_columns))]
    # Sightings are small until their contents join them, so a number of parts is given:
    # by their size alone, adaptive execution would put too many of them into one task.
    parts = int(snapshots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Landed rows equal in poll and hold are copies.
    sightings = (
        ready.select("id", F.xxhash64("hash_row").alias("_seen_content"), *seen)
        .repartition(parts, "id")
        .dropDuplicates(["poll_id", "id"])
    )
    holds = versions_of_holds(ready, records, item_states, groups)
    of_sighting = F.filter("_versions", lambda v: v["_content"] == F.col("_seen_content"))
    found = sightings.join(holds, sightings["id"] == holds["hold_id"]).select(
        F.col("id").alias("hold_id"), *seen, F.inline(of_sighting)
    )
    state = F.try_element_at(F.filter("_states", lambda s: s["updated_gmt"] <= F.col("polled_gmt")), F.lit(-1))
    at_poll = found.withColumn("_state", state).withColumn("modified_epoch", epoch_seconds("polled_gmt"))
    of_item = ("item_location_code", *ITEM_STATE_COLUMNS[1:], "s_location_code")
    return at_poll.select(
        *[F.col(f"_state.{c}").alias(c) if c in of_item else F.col(c) for c in SNAPSHOT_COLUMNS], *extra_columns
    )


def first_seen_versions(
    snapshots: DataFrame,
    records: DataFrame,
    item_states: DataFrame,
    groups: DataFrame,
    order: tuple[str, ...] = ("modified_epoch", "poll_id"),
    extra_columns: tuple[str, ...] = (),
    stored: DataFrame | None = None,
    by_merging: bool = False,
) -> DataFrame:
    """One enriched row per fingerprint, from the row that sorts first by ``order``.

    The item state depends only on the chosen row's record and poll time, so
    versions are chosen first and only the chosen rows (one per version, not
    one per sighting) go through the as-of join.  Fingerprints present in
    ``stored`` (a frame with ``hash_row``) are dropped right after the choice,
    while rows are still partitioned by fingerprint, so only the stored side
    is shuffled for that anti-join and only unseen versions are enriched.

    With ``by_merging`` stored versions, headers and item states are joined where they
    lie, and never gathered in the driver to be broadcast.
    """
    if by_merging:
        records = records.hint("merge")
        stored = stored.hint("merge") if stored is not None else None
    # Equal fingerprints have equal record and patron ids, so sightings are reduced
    # to versions before their headers are joined.
    unused = {"landed_gmt"} - {*order, *extra_columns}
    ready = fingerprinted(snapshots.where(ready_filter())).drop(*unused)
    chosen = first_seen(ready.withColumn("modified_epoch", epoch_seconds("polled_gmt")), order)
    if stored is not None:
        chosen = chosen.join(stored.select("hash_row"), "hash_row", "left_anti")
    chosen = with_headers(chosen.drop("modified_epoch"), records, extra_columns)
    return with_item_state(chosen, item_states, groups, by_merging).select(*SNAPSHOT_COLUMNS, *extra_columns)


def first_seen(rows: DataFrame, order: tuple[str, ...] = ("modified_epoch", "poll_id")) -> DataFrame:
    """One row per ``hash_row``: the row that sorts first by ``order``.

    Implemented as ``min(struct(order..., rest...))`` grouped by fingerprint, a
    partial aggregate that combines copies of a version inside each map task.
    """
    rest = [c for c in rows.columns if c not in order and c != "hash_row"]
    return (
        rows.groupBy("hash_row")
        .agg(F.min(F.struct(*order, *rest)).alias("_v"))
        .select("hash_row", *[F.col(f"_v.{c}").alias(c) for c in (*order, *rest)])
    )


def versions_within_polls(
    holds: DataFrame, records: DataFrame, items: DataFrame, groups: DataFrame, stored: DataFrame
) -> DataFrame:
    """One enriched row per fingerprint that ``stored`` lacks, every table joined within each poll.

    All four tables hold rows of many polls.  A hold whose record or patron header is
    missing from a poll is left out of that poll only, so its version comes from the
    first poll that has both.  Stored fingerprints go first: after the first
    capture hardly any rows are left for the joins.
    """
    ready = fingerprinted(holds.where(ready_filter())).join(stored.select("hash_row"), "hash_row", "left_anti")
    chosen = first_seen(with_headers(ready, records, within_poll=True))
    states = items.select(
        F.col("poll_id").alias("_i_poll"), F.col("record_id").alias("_i_id"), F.struct(*ITEM_STATE_COLUMNS).alias("state")
    )
    at_item = (chosen["poll_id"] == states["_i_poll"]) & (chosen["record_id"] == states["_i_id"])
    with_items = chosen.join(states, at_item & (chosen["record_type_code"] == F.lit("i")), "left").drop("_i_poll", "_i_id")
    found = groups.select(
        F.col("poll_id").alias("_g_poll"), F.col("code").alias("_g_code"), F.col("location_code").alias("s_location_code")
    )
    at_group = (with_items["poll_id"] == found["_g_poll"]) & (
        F.col("state.checkin_statistics_group_code_num") == found["_g_code"]
    )
    named = [F.col(f"state.{c}").alias("item_location_code" if c == "location_code" else c) for c in ITEM_STATE_COLUMNS]
    return with_items.join(found, at_group, "left").select("*", *named).select(*SNAPSHOT_COLUMNS)


def conform_history(rows: DataFrame) -> DataFrame:
    """Project captured rows onto the 30 history columns; unfilled ones take defaults."""
    defaults = {
        "checkin_statistics_group_name": F.lit(None).cast("string"),
        "is_deleted": F.lit(0).cast("int"),
        "deleted_epoch": F.lit(None).cast("long"),
    }
    return rows.select(
        *[
            (defaults[f.name] if f.name in defaults else F.col(f.name).cast(f.dataType)).alias(f.name)
            for f in HISTORY.fields
        ]
    )


def capture_landed(
    history: DataFrame, snapshots: DataFrame, records: DataFrame, item_states: DataFrame, groups: DataFrame
) -> DataFrame:
    """The history after folding in landed polls, choosing versions before enriching them."""
    new = conform_history(first_seen_versions(snapshots, records, item_states, groups, stored=history))
    return history.select(*HISTORY_COLUMNS).unionByName(new)
