"""Jobs on a written history: correct stamps, take over an older store, publish, forget patrons.

Each job holds the history's writer lock and publishes its result as a new version of
the table, so reports that run meanwhile see the history before or after it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfflow.functions.expressions import epoch_seconds, row_fingerprint
from shelfflow.operators.capture import (
    conform_history,
    fingerprinted,
    first_seen,
    first_seen_versions,
    ready_filter,
    with_headers,
    with_item_state,
)
from shelfflow.plans import jobs
from shelfflow.plans.capture import history_after_capture
from shelfflow.plans.history import COMPARED_FIELDS
from shelfflow.schemas import HISTORY, HISTORY_COLUMNS, SOURCE_RECORDS
from shelfflow.session import checkpoint_path, checkpoint_root
from shelfflow.sources.landing import LANDED_POLLS, land_exports
from shelfflow.sources.store import single_writer
from shelfflow.sources.tables import Landing
from shelfflow.sources.versioned import append_rows, read_version, remove_superseded, replace_rows
from shelfflow.streaming.landing import ensure_history, left_out_path, stored_fingerprints

# A rewritten history has about so many versions in each file.
VERSIONS_PER_FILE = 1_000_000
CORRECTIONS = ["hold_id", "hash_row", "stored_epoch", "true_epoch", "item_location_code", "s_location_code"]


def in_few_files(history: DataFrame, versions: int) -> DataFrame:
    """The history dealt into even files by ranges of its fingerprints, each in that order."""
    files = max(1, -(-versions // VERSIONS_PER_FILE))
    return history.repartitionByRange(files, "hash_row").sortWithinPartitions("hash_row")


def late_first_sightings(stored: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The first landed row of each stored version that was stamped with a later poll, and its ``stored_epoch``.

    Sightings are reduced to the first one of each fingerprint before they meet the history,
    so what moves between machines grows with the versions, not with the sightings.
    """
    ready = fingerprinted(snapshots.where(ready_filter())).drop("landed_gmt")
    first = first_seen(ready.withColumn("modified_epoch", epoch_seconds("polled_gmt")))
    stamps = stored.select("hash_row", F.col("modified_epoch").alias("stored_epoch"))
    return first.join(stamps, "hash_row").where(F.col("modified_epoch") < F.col("stored_epoch")).drop("modified_epoch")


def maintain_history(
    spark: SparkSession,
    history_path: str,
    snapshots: DataFrame,
    records: DataFrame,
    item_states: DataFrame,
    groups: DataFrame,
    adopted: DataFrame,
) -> DataFrame:
    """Give versions that late polls saw first their true stamp, and gather the table's files.

    A stream stamps a version with the first poll that arrived.  If an earlier poll landed
    later, the version is captured again from that poll, item state included.  Rows
    of ``adopted``, a history from before the polls, stay as they are.  Returns the corrections.
    """
    checkpoint_root(spark)
    with single_writer(spark, history_path):
        stored = read_version(spark, history_path, HISTORY)
        streamed = stored.join(adopted.select("hash_row"), "hash_row", "left_anti")
        rows = with_headers(late_first_sightings(streamed, snapshots), records, ("stored_epoch",))
        true = with_item_state(rows, item_states, groups).checkpoint()
        kept = stored.select(*HISTORY_COLUMNS).join(true.select("hash_row"), "hash_row", "left_anti")
        replace_rows(in_few_files(kept.unionByName(conform_history(true)), stored.count()), history_path)
    return true.withColumn("true_epoch", F.col("modified_epoch")).select(*CORRECTIONS)


def content_digest() -> F.Column:
    """Digest of everything that a stored version says about the hold itself; nulls are equal."""
    fields = [f for f in HISTORY.fields if f.name in ("hold_id", *COMPARED_FIELDS)]
    return row_fingerprint([(f.name, f.dataType) for f in fields])


def adopt_history(
    spark: SparkSession,
    legacy: DataFrame,
    snapshots: DataFrame,
    records: DataFrame,
    item_states: DataFrame,
    groups: DataFrame,
    history_path: str,
) -> int:
    """Continue an older store whose fingerprints were made in another way; returns the versions added.

    The history starts as the legacy rows.  A version of the polls that only repeats the
    content of a legacy row is not stored; its fingerprint is remembered beside the table
    instead, so that no later capture stores it either.
    """
    checkpoint_root(spark)
    with single_writer(spark, history_path):
        ensure_history(spark, history_path, legacy)
        stored = stored_fingerprints(spark, history_path)
        unseen = conform_history(first_seen_versions(snapshots, records, item_states, groups, stored=stored))
        known = legacy.select(content_digest().alias("content"), F.lit(True).alias("known")).distinct()
        unseen = unseen.withColumn("content", content_digest()).join(known, "content", "left").checkpoint()
        # The left-out fingerprints first: a job that stops in between is completed by the next run.
        unseen.where("known").select("hash_row").write.mode("append").parquet(left_out_path(history_path))
        new = unseen.where("known IS NULL").select(*HISTORY_COLUMNS)
        append_rows(new, history_path)
        return new.count()


def salted_hash(salt: F.Column, number: str) -> F.Column:
    """Hex SHA-256 of the salt, a colon and a number in decimal; null stays null."""
    return F.sha2(F.concat(salt, F.lit(":"), F.col(number).cast("string")), 256)


def published_rows(history: DataFrame, salt: str) -> DataFrame:
    """The history without notes or numbers that identify a hold, record or patron.

    The salt is read from a one-row table when the job runs.  As a literal it would stand
    in query plans and event logs, where anyone could try out all numbers with it.
    """
    secret = history.sparkSession.createDataFrame([(salt,)], "salt string").select("salt").scalar()
    return history.select(
        salted_hash(secret, "hold_id").alias("hold_hash"),
        salted_hash(secret, "record_id").alias("record_hash"),
        salted_hash(secret, "patron_record_id").alias("patron_hash"),
        "record_type_code",
        "item_location_code",
        "s_location_code",
        "pickup_location_code",
        "status",
        "modified_epoch",
    )


def publish_table(history: DataFrame, salt: str, target_path: str) -> None:
    """Publish the history for analysts as a table of its own; readers of an earlier one see it or this one."""
    with single_writer(history.sparkSession, target_path):
        replace_rows(published_rows(history, salt), target_path)


def deleted_patrons(spark: SparkSession, landing_dir: str) -> DataFrame:
    """``patron_record_id`` of record headers that some landed poll has but the latest lacks."""
    polls = spark.read.parquet(f"{landing_dir}/{LANDED_POLLS}")
    records = spark.read.parquet(f"{landing_dir}/record_metadata").to(SOURCE_RECORDS)
    latest = polls.agg(F.max_by("poll_id", F.struct("polled_gmt", "poll_id")))
    last_seen = records.groupBy("id").agg(F.max(F.col("poll_id") == latest.scalar()).alias("present"))
    return last_seen.where(~F.col("present")).select(F.col("id").alias("patron_record_id"))


def forget_patrons(spark: SparkSession, history_path: str, patrons: DataFrame) -> list[str]:
    """Remove the patrons' record numbers and all notes on their holds from the history.

    Fingerprints stay, so no later capture brings the values back, and no count by hold,
    week or location changes.  Earlier versions of the table still hold the values.
    Those that this process wrote are deleted; the folders returned are for the caller to delete.
    """
    checkpoint_root(spark)
    with single_writer(spark, history_path):
        stored = read_version(spark, history_path, HISTORY)
        gone = patrons.select("patron_record_id", F.lit(True).alias("gone")).distinct()
        marked = stored.join(gone, "patron_record_id", "left")
        personal = ("patron_record_id", "patron_record_num", "note")
        rows = marked.select(
            *[F.when(F.col("gone").isNull(), F.col(c)).alias(c) if c in personal else F.col(c) for c in HISTORY_COLUMNS]
        )
        replace_rows(in_few_files(rows, stored.count()), history_path)
        return remove_superseded(spark, history_path)


def _run_path(spark: SparkSession, name: str) -> str:
    return checkpoint_path(spark, "runs", f"{name}-{uuid.uuid4().hex}")


def captured_sources(spark: SparkSession, data_dir: str, run: str) -> str:
    """Land the exported polls below ``run`` and capture them; returns the history's path."""
    land_exports(spark, data_dir, f"{run}/landing")
    jobs.capture_polls(spark, f"{run}/landing", f"{run}/history", seed=Landing(spark, data_dir).hold_history)
    return f"{run}/history"


def capture_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole scheduled job: land the source tables of each poll, and add unseen hold versions to the history."""
    return read_version(spark, captured_sources(spark, data_dir, _run_path(spark, "sources")), HISTORY)


def forget_deleted_patrons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured history without personal data of patrons that the source has deleted."""
    run = _run_path(spark, "forget")
    history_path = captured_sources(spark, data_dir, run)
    forget_patrons(spark, history_path, deleted_patrons(spark, f"{run}/landing"))
    return read_version(spark, history_path, HISTORY).select(
        "hold_id", "hash_row", "patron_record_id", "patron_record_num", "note", "s_location_code",
        "pickup_location_code", "modified_epoch",
    )


def adopt_legacy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The old store continued with the landed polls, without versions that only repeat its content."""
    t, path = Landing(spark, data_dir), _run_path(spark, "adopted")
    adopt_history(spark, t.hold_history, t.hold_snapshots, t.record_metadata, t.item_states, t.statistic_groups, path)
    return read_version(spark, path, HISTORY).select(
        "hold_id", "hash_row", "s_location_code", "pickup_location_code", "status", "note", "expires_epoch", "modified_epoch"
    )


def publish_history(spark: SparkSession, data_dir: str, salt: str = "example salt") -> DataFrame:
    """The captured history with salted hashes for hold, record and patron numbers."""
    return published_rows(history_after_capture(spark, data_dir), salt)
