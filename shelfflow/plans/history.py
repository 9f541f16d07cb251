"""Audits and derived views over the history: integrity, changes, deletions, item paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfflow.functions.expressions import epoch_seconds
from shelfflow.operators.lookup import with_names
from shelfflow.operators.versions import differs, latest_version, with_previous
from shelfflow.plans.capture import history_after_capture, landed_ready_rows
from shelfflow.sources.tables import Landing

# Hold fields compared between consecutive versions, in the order they are reported.
COMPARED_FIELDS = [
    "placed_epoch",
    "patron_record_id",
    "record_id",
    "is_frozen",
    "delay_days",
    "expires_epoch",
    "status",
    "is_ir",
    "pickup_location_code",
    "is_ill",
    "note",
    "ir_pickup_location_code",
    "ir_print_name",
    "is_ir_converted_request",
    "patron_records_display_order",
    "records_display_order",
]


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holds whose stored versions break the store's expectations, one row per issue."""
    history = Landing(spark, data_dir).hold_history
    w = Window.partitionBy("hold_id")
    marked = history.withColumn("_top", F.max("modified_epoch").over(w)).withColumn(
        "_at_top", F.col("modified_epoch") == F.col("_top")
    )
    per_hold = marked.groupBy("hold_id").agg(
        F.count_if(F.col("_at_top")).alias("_n_top"),
        F.count_if(F.col("_at_top") & F.col("pickup_location_code").isNull()).alias("_n_null_top"),
        F.count_if(F.col("placed_epoch") > F.col("modified_epoch")).alias("_n_placed_after"),
    )
    issues = F.array(
        F.when(F.col("_n_top") > 1, F.struct(F.lit("tied_latest").alias("issue"), F.col("_n_top").alias("n"))),
        F.when(
            F.col("_n_placed_after") > 0,
            F.struct(F.lit("placed_after_seen").alias("issue"), F.col("_n_placed_after").alias("n")),
        ),
        F.when(
            F.col("_n_null_top") > 0,
            F.struct(F.lit("null_pickup_latest").alias("issue"), F.col("_n_top").alias("n")),
        ),
    )
    return (
        per_hold.select("hold_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("_i"))
        .select("hold_id", F.col("_i.issue").alias("issue"), F.col("_i.n").cast("long").alias("n_versions"))
    )


def _ordered_versions(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    history = history_after_capture(spark, data_dir)
    return with_previous(history, "hold_id", ["modified_epoch", "hash_row"], columns)


def hold_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each new version of a hold, the hold fields that changed from its previous version."""
    steps = _ordered_versions(spark, data_dir, COMPARED_FIELDS).where(F.col("_has_prev"))
    changed = F.filter(
        F.array(*[F.when(differs(c, f"_prev_{c}"), F.lit(c)) for c in COMPARED_FIELDS]),
        lambda x: x.isNotNull(),
    )
    return steps.select("hold_id", "hash_row", "modified_epoch", changed.alias("changed"))


def pickup_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves of waiting holds from one pickup location to another, counted per pair."""
    steps = _ordered_versions(spark, data_dir, ["pickup_location_code"]).where(
        F.col("_has_prev") & differs("pickup_location_code", "_prev_pickup_location_code")
    )
    return steps.groupBy(
        F.col("_prev_pickup_location_code").alias("from_pickup"), F.col("pickup_location_code").alias("to_pickup")
    ).agg(F.count(F.lit(1)).alias("moves"))


def reverted_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holds whose latest stored version differs from their last sighting.

    A reverted change (A, B, A) is not stored again, so the stored latest
    version stays B while the shelf shows A.
    """
    sightings = landed_ready_rows(spark, data_dir, extra_columns=("polled_gmt",))
    last_seen = sightings.groupBy("hold_id").agg(
        F.max_by(
            F.struct("poll_id", "hash_row", "pickup_location_code"), F.struct("polled_gmt", "poll_id")
        ).alias("_last")
    )
    latest = latest_version(history_after_capture(spark, data_dir)).groupBy("hold_id").agg(
        F.collect_set("hash_row").alias("_latest_hashes"),
        F.min_by(
            "pickup_location_code",
            F.struct(F.col("pickup_location_code").isNotNull(), F.col("pickup_location_code")),
        ).alias("latest_pickup"),
    )
    return (
        last_seen.join(latest, "hold_id")
        .where(~F.array_contains("_latest_hashes", F.col("_last.hash_row")))
        .select(
            "hold_id",
            F.col("_last.poll_id").alias("last_seen_poll_id"),
            F.col("_last.pickup_location_code").alias("last_seen_pickup"),
            "latest_pickup",
        )
    )


def next_complete_poll(probe_times: DataFrame, poll_runs: DataFrame) -> DataFrame:
    """For each distinct ``t`` of ``probe_times``, the earliest complete poll start after ``t``.

    Probe times are poll times, so both sides are bounded by the poll log, not
    by the number of holds: the ordered window runs over at most two rows per
    logged poll, and its result is broadcast back to the holds.
    """
    polls = poll_runs.where(F.col("status") == "complete").select(
        F.col("started_gmt").alias("_t"), F.lit(0).alias("_side"), F.col("started_gmt").alias("_start")
    )
    probes = probe_times.select(F.col("t").alias("_t")).distinct().select(
        "_t", F.lit(1).alias("_side"), F.lit(None).cast("timestamp").alias("_start")
    )
    # Newest first, probes before polls at the same instant: the rows above a
    # probe are exactly the polls that started strictly later, and the last
    # of them is the earliest.  A running frame keeps the window linear.
    w = Window.orderBy(F.desc("_t"), F.desc("_side")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        polls.unionByName(probes)
        .withColumn("_next", F.last("_start", ignorenulls=True).over(w))
        .where(F.col("_side") == 1)
        .select(F.col("_t").alias("t"), F.col("_next").alias("next_start"))
    )


def sighting_times(landing: Landing) -> DataFrame:
    """``hold_id, polled_gmt`` of every ready sighting that capture keeps.

    Capture keeps a ready row only when its record and patron have headers,
    so those are two semi-joins on the header ids; nothing else of the
    capture (fingerprints, item states) is needed to know when a hold was seen.
    """
    ids = landing.record_metadata.select(F.col("id"))
    ready = landing.hold_snapshots.where(F.col("status").isin("i", "j", "b"))
    return (
        ready.join(ids.withColumnRenamed("id", "record_id"), "record_id", "left_semi")
        .join(ids.withColumnRenamed("id", "patron_record_id"), "patron_record_id", "left_semi")
        .select(F.col("id").alias("hold_id"), "polled_gmt")
    )


def deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``hold_id, is_deleted, deleted_epoch`` for every hold of the captured history.

    The captured history's holds are the stored history's holds plus every
    hold with a kept sighting.
    """
    t = Landing(spark, data_dir)
    last_seen = sighting_times(t).groupBy("hold_id").agg(F.max("polled_gmt").alias("t"))
    stored = t.hold_history.select("hold_id").where(F.col("hold_id").isNotNull()).distinct()
    holds = stored.join(last_seen, "hold_id", "full")
    # One row per distinct last-sighting time, and those are poll times: bounded by the poll log.
    departures = next_complete_poll(last_seen, t.poll_runs)
    first_complete = (
        t.poll_runs.where(F.col("status") == "complete").select(F.min("started_gmt")).scalar()
    )
    assessed = holds.join(departures, "t", "left").withColumn(
        "deleted_epoch",
        F.when(F.col("t").isNull(), epoch_seconds(first_complete)).otherwise(epoch_seconds("next_start")),
    )
    return assessed.select(
        "hold_id",
        F.col("deleted_epoch").isNotNull().cast("int").alias("is_deleted"),
        F.col("deleted_epoch").cast("long").alias("deleted_epoch"),
    )


def mark_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each hold left the shelf: the first complete poll after its last sighting."""
    return deletions(spark, data_dir)


def current_shelf_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holds still waiting at the end of the period, per pickup location name."""
    t = Landing(spark, data_dir)
    live = deletions(spark, data_dir).where(F.col("deleted_epoch").isNull()).select("hold_id")
    latest = latest_version(history_after_capture(spark, data_dir)).join(live, "hold_id", "left_semi")
    named = with_names(latest, t.locations, columns=("pickup_location_code",))
    return named.groupBy("pickup_location_code").agg(F.countDistinct("hold_id").alias("holds"))


def item_location_as_of(spark: SparkSession, data_dir: str, epoch: int = 1546300800) -> DataFrame:
    """Each item's last recorded shelving, origin and pickup locations at a past instant."""
    history = history_after_capture(spark, data_dir).where(
        (F.col("record_type_code") == "i") & (F.col("modified_epoch") <= F.lit(epoch))
    )
    # max over a struct led by the ordering keys: a partial aggregate, safe for hot items.
    best = F.max(
        F.struct(
            "modified_epoch", "hold_id", "hash_row", "item_location_code", "s_location_code", "pickup_location_code"
        )
    )
    return history.groupBy("record_id").agg(best.alias("_b")).select(
        "record_id",
        F.col("_b.item_location_code").alias("item_location_code"),
        F.col("_b.s_location_code").alias("s_location_code"),
        F.col("_b.pickup_location_code").alias("pickup_location_code"),
        F.col("_b.modified_epoch").alias("modified_epoch"),
    )


def item_delivery_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's delivery legs (origin to pickup), one per latest hold version, in time order."""
    items = latest_version(history_after_capture(spark, data_dir)).where(F.col("record_type_code") == "i")
    leg = F.struct("modified_epoch", "hold_id", "s_location_code", "pickup_location_code")
    return items.groupBy("record_id").agg(F.array_sort(F.collect_list(leg)).alias("legs"))


def item_move_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of an item's shelving location, from the item state versions."""
    states = Landing(spark, data_dir).item_states.dropDuplicates()
    steps = with_previous(states, "record_id", ["updated_gmt"], ["location_code"]).where(
        F.col("_has_prev") & differs("location_code", "_prev_location_code")
    )
    return steps.select(
        "record_id",
        "updated_gmt",
        F.col("_prev_location_code").alias("from_location"),
        F.col("location_code").alias("to_location"),
    )
