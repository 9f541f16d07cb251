"""Structured Streaming over landed polls.

Landed polls arrive as Parquet files in a landing folder; the file source
reads them in arrival order.  Each job folds a micro-batch into written
tables from ``foreachBatch``, and every fold is idempotent: replaying a batch
after a failure (the checkpoint re-runs the last uncommitted batch) adds
nothing that is already stored.  No watermark is used, because polls may land
days late and a fingerprint must never be emitted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfflow.functions.expressions import epoch_seconds, utc_date
from shelfflow.operators.capture import conform_history, first_seen_versions, ready_base, ready_filter
from shelfflow.operators.versions import latest_version
from shelfflow.plans.history import next_complete_poll
from shelfflow.schemas import HISTORY, HISTORY_COLUMNS, HOLD_SNAPSHOTS
from shelfflow.session import checkpoint_root
from shelfflow.sources.store import path_exists, replace_table, single_writer
from shelfflow.sources.versioned import append_rows, create_table, read_version

# Files older than this are still read: polls can land long after they ran.
MAX_FILE_AGE = "10000000d"
# Buckets of the per-hold deletion state; a batch rewrites only the buckets it touches.
STATE_BUCKETS = 64
# A micro-batch waits this long for another writer of the same history.
WRITER_WAIT_SECONDS = 1800


def landed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landed hold rows as a stream, with an explicit schema, in arrival order."""
    reader = spark.readStream.schema(HOLD_SNAPSHOTS).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _start(stream: DataFrame, fold, checkpoint: str, once: bool, interval: str):
    checkpoint_root(stream.sparkSession)
    writer = stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def ensure_history(spark: SparkSession, history_path: str, seed: DataFrame | None = None) -> None:
    """Create the 30-column history table if absent, from ``seed`` or empty."""
    if path_exists(spark, history_path):
        return
    initial = seed.select(*HISTORY_COLUMNS) if seed is not None else spark.createDataFrame([], HISTORY)
    create_table(initial, history_path)


def left_out_path(history_path: str) -> str:
    """Where the fingerprints stand that the history leaves out on purpose."""
    return f"{history_path.rstrip('/')}/_left_out"


def stored_fingerprints(spark: SparkSession, history_path: str) -> DataFrame:
    """``hash_row`` of all versions that the history holds or leaves out on purpose."""
    stored = read_version(spark, history_path, HISTORY).select("hash_row")
    left_out = left_out_path(history_path)
    if path_exists(spark, left_out):
        stored = stored.unionByName(spark.read.schema("hash_row string").parquet(left_out))
    return stored


def unseen_versions(
    batch: DataFrame, stored: DataFrame, records: DataFrame, item_states: DataFrame, groups: DataFrame
) -> DataFrame:
    """The batch's hold versions that ``stored`` lacks, each from the poll that landed first.

    Every batch reads the history, the headers and the item states again.  All grow, and what
    is broadcast adds up over the batches, so they are joined by merging.
    """
    order = ("landed_gmt", "poll_id")
    return conform_history(
        first_seen_versions(batch, records, item_states, groups, order, ("landed_gmt",), stored, by_merging=True)
    )


def unseen_in_batch(
    batch: DataFrame, history_path: str, records: DataFrame, item_states: DataFrame, groups: DataFrame
) -> DataFrame:
    """History rows for the batch's hold versions that the history lacks, materialised once."""
    stored = stored_fingerprints(batch.sparkSession, history_path)
    return unseen_versions(batch, stored, records, item_states, groups).checkpoint()


def fold_into_history(
    batch: DataFrame, history_path: str, records: DataFrame, item_states: DataFrame, groups: DataFrame
) -> None:
    """Append the batch's unseen hold versions to the history table.

    Within a batch the version from the earliest-landed poll wins (then the
    smallest poll id); across batches the stored version wins.  The stored
    fingerprints are read as one column; the unseen rows are materialised
    with a reliable checkpoint before the append, so the write never reads
    the table it appends to.
    """
    spark = batch.sparkSession
    with single_writer(spark, history_path, WRITER_WAIT_SECONDS):
        append_rows(unseen_in_batch(batch, history_path, records, item_states, groups), history_path)


def start_capture_stream(
    spark: SparkSession,
    landing_dir: str,
    history_path: str,
    records: DataFrame,
    item_states: DataFrame,
    groups: DataFrame,
    checkpoint: str,
    once: bool = True,
    interval: str = "5 minutes",
    files_per_batch: int | None = None,
    seed: DataFrame | None = None,
):
    """Keep the history current as polls land; returns the running query.

    A history that does not exist yet starts with the rows of ``seed``.
    """
    ensure_history(spark, history_path, seed)
    return _start(
        landed_stream(spark, landing_dir, files_per_batch),
        lambda batch, _id: fold_into_history(batch, history_path, records, item_states, groups),
        checkpoint,
        once,
        interval,
    )


LATEST_STATE_COLUMNS = ["hold_id", "hash_row", "modified_epoch", "s_location_code", "pickup_location_code"]
FLOW_COLUMNS = ["s_location_code", "pickup_location_code", "counted"]
# Written state is read with these schemas, so that it may be empty.
LATEST_STATE = "hold_id long, hash_row string, modified_epoch long, s_location_code string, pickup_location_code string, bucket int"
PARTIAL_FLOWS = "s_location_code string, pickup_location_code string, counted long, latest_rows long, bucket int"
DEPARTURES = "hold_id long, last_seen timestamp, deleted_epoch long, bucket int"


def _partial_flows(latest: DataFrame) -> DataFrame:
    """Flow counts per bucket, with ``latest_rows`` so that emptied groups can be dropped."""
    return latest.groupBy("bucket", "s_location_code", "pickup_location_code").agg(
        F.count(F.col("pickup_location_code")).alias("counted"), F.count(F.lit(1)).alias("latest_rows")
    )


def seed_flow_state(history: DataFrame, state_path: str, partials_path: str) -> None:
    """Start the per-hold latest state and the per-bucket flow counts from a stored history."""
    latest = latest_version(history).select(*LATEST_STATE_COLUMNS).withColumn("bucket", _bucket())
    _overwrite_partitions(latest, state_path, "bucket")
    _overwrite_partitions(_partial_flows(latest), partials_path, "bucket")


def flow_report(spark: SparkSession, partials_path: str) -> DataFrame:
    """The all-time flow report by code: the per-bucket counts summed per pair."""
    return (
        spark.read.schema(PARTIAL_FLOWS).parquet(partials_path)
        .groupBy("s_location_code", "pickup_location_code")
        .agg(F.sum("counted").cast("long").alias("counted"), F.sum("latest_rows").alias("_rows"))
        .where(F.col("_rows") > 0)
        .select(*FLOW_COLUMNS)
    )


def fold_flows(
    batch: DataFrame,
    history_path: str,
    state_path: str,
    partials_path: str,
    report_path: str,
    records: DataFrame,
    item_states: DataFrame,
    groups: DataFrame,
    keep_previous: bool = True,
) -> None:
    """Fold a batch into the history and update the flow report incrementally.

    Only holds that gained a version change their latest versions, so only
    their buckets of the per-hold latest state are rebuilt (state and batch
    rows, deduplicated by fingerprint), and only those buckets' partial counts
    are recounted.  The history append comes last: a batch replayed after a
    failure at any step recomputes the same unseen versions and the same state.
    """
    spark = batch.sparkSession
    unseen = unseen_in_batch(batch, history_path, records, item_states, groups)
    touched = unseen.select(*LATEST_STATE_COLUMNS).withColumn("bucket", _bucket())
    buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]
    if buckets:
        current = spark.read.schema(LATEST_STATE).parquet(state_path).where(F.col("bucket").isin(buckets))
        rebuilt = (
            latest_version(current.unionByName(touched).dropDuplicates(["hash_row"]))
            .select(*LATEST_STATE_COLUMNS, "bucket")
            .checkpoint()
        )
        _overwrite_partitions(rebuilt, state_path, "bucket")
        _overwrite_partitions(_partial_flows(rebuilt), partials_path, "bucket")
    replace_table(flow_report(spark, partials_path).coalesce(1), report_path, keep_previous)
    append_rows(unseen, history_path)


def start_flow_stream(
    spark: SparkSession,
    landing_dir: str,
    history_path: str,
    report_path: str,
    records: DataFrame,
    item_states: DataFrame,
    groups: DataFrame,
    checkpoint: str,
    once: bool = True,
    interval: str = "5 minutes",
    files_per_batch: int | None = None,
):
    """Capture each batch into the history and keep the flow report by code current.

    Beside ``report_path`` the job keeps ``<report>.latest`` (each hold's latest
    versions, bucketed by hold) and ``<report>.partials`` (flow counts per bucket).
    """
    ensure_history(spark, history_path)
    state_path = f"{report_path.rstrip('/')}.latest"
    partials_path = f"{report_path.rstrip('/')}.partials"
    if not path_exists(spark, state_path):
        seed_flow_state(read_version(spark, history_path, HISTORY), state_path, partials_path)

    written: list[int] = []

    def fold(batch: DataFrame, batch_id: int) -> None:
        # Only a report from before this run is kept when a new one replaces it.
        with single_writer(spark, history_path, WRITER_WAIT_SECONDS):
            fold_flows(
                batch, history_path, state_path, partials_path, report_path, records, item_states, groups,
                keep_previous=not written,
            )
        written[:] = [batch_id]

    return _start(landed_stream(spark, landing_dir, files_per_batch), fold, checkpoint, once, interval)


def _overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    The rows of a partition are brought together first.  Otherwise every task writes a file
    into every partition, and the driver has to list them all at the next read.
    """
    (
        df.hint("rebalance", partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def fold_occupancy(batch: DataFrame, sightings_path: str, occupancy_path: str) -> None:
    """Add the batch's ready sightings and recount the days they fall on.

    Sightings are stored once per (poll, hold), partitioned by UTC day; a
    poll landing late or twice adds no second copy.  Only the affected days
    are recounted and rewritten in the occupancy table.
    """
    spark = batch.sparkSession
    new = (
        batch.where(ready_filter())
        .select("poll_id", "id", "pickup_location_code", utc_date("polled_gmt").alias("day"))
        .dropDuplicates(["poll_id", "id"])
    )
    days = [r.day for r in new.select("day").distinct().collect()]
    if not days:
        return
    if path_exists(spark, sightings_path):
        stored = spark.read.parquet(sightings_path).where(F.col("day").isin(days)).select("poll_id", "id")
        new = new.join(stored, ["poll_id", "id"], "left_anti")
    new.write.mode("append").partitionBy("day").parquet(sightings_path)
    affected = spark.read.parquet(sightings_path).where(F.col("day").isin(days))
    counts = affected.groupBy("day", "poll_id", "pickup_location_code").agg(F.countDistinct("id").alias("holds"))
    _overwrite_partitions(counts, occupancy_path, "day")


def start_occupancy_stream(
    spark: SparkSession,
    landing_dir: str,
    sightings_path: str,
    occupancy_path: str,
    checkpoint: str,
    once: bool = True,
    interval: str = "5 minutes",
    files_per_batch: int | None = None,
):
    """Maintain per-poll shelf occupancy per pickup location as polls land."""
    return _start(
        landed_stream(spark, landing_dir, files_per_batch),
        lambda batch, _id: fold_occupancy(batch, sightings_path, occupancy_path),
        checkpoint,
        once,
        interval,
    )


def _bucket(col: str = "hold_id") -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(STATE_BUCKETS)).cast("int")


def seed_departures(state_path: str, history: DataFrame, poll_runs: DataFrame) -> None:
    """Start the per-hold state from holds known only to the stored history.

    With no sighting yet, such a hold departs at the first complete poll.
    """
    first_complete = poll_runs.where(F.col("status") == "complete").select(F.min("started_gmt")).scalar()
    state = history.select("hold_id").distinct().select(
        "hold_id",
        F.lit(None).cast("timestamp").alias("last_seen"),
        epoch_seconds(first_complete).alias("deleted_epoch"),
        _bucket().alias("bucket"),
    )
    _overwrite_partitions(state, state_path, "bucket")


def fold_departures(
    batch: DataFrame,
    state_path: str,
    records: DataFrame,
    item_states: DataFrame,
    groups: DataFrame,
    poll_runs: DataFrame,
) -> None:
    """Move each sighted hold's last sighting forward and re-derive its departure.

    The state is keyed by hold and bucketed; the batch rewrites only the
    buckets of the holds it sighted.  A late poll that shows a hold was still
    there replaces the earlier departure, since the departure is always
    derived from the greatest sighting so far.
    """
    spark = batch.sparkSession
    # A sighting counts when capture keeps it: record and patron headers present.
    sightings = ready_base(batch, records)
    seen = sightings.groupBy("hold_id").agg(F.max("_polled_gmt").alias("last_seen")).withColumn("bucket", _bucket())
    buckets = [r.bucket for r in seen.select("bucket").distinct().collect()]
    if not buckets:
        return
    stored = spark.read.schema(DEPARTURES).parquet(state_path).where(F.col("bucket").isin(buckets))
    merged = (
        stored.select("hold_id", "last_seen", "bucket").unionByName(seen)
        .groupBy("hold_id", "bucket")
        .agg(F.max("last_seen").alias("last_seen"))
        .checkpoint()
    )
    sighted = merged.select(F.col("last_seen").alias("t")).where(F.col("t").isNotNull())
    departures = next_complete_poll(sighted, poll_runs)
    first_complete = poll_runs.where(F.col("status") == "complete").select(F.min("started_gmt")).scalar()
    state = merged.join(departures, merged["last_seen"] == departures["t"], "left").select(
        "hold_id",
        "last_seen",
        F.when(F.col("last_seen").isNull(), epoch_seconds(first_complete))
        .otherwise(epoch_seconds("next_start"))
        .alias("deleted_epoch"),
        "bucket",
    )
    _overwrite_partitions(state, state_path, "bucket")


def start_departure_stream(
    spark: SparkSession,
    landing_dir: str,
    state_path: str,
    history: DataFrame,
    records: DataFrame,
    item_states: DataFrame,
    groups: DataFrame,
    poll_runs: DataFrame,
    checkpoint: str,
    once: bool = True,
    interval: str = "5 minutes",
    files_per_batch: int | None = None,
):
    """Emit and revise hold departures as polls land, upserted into a table keyed by hold."""
    if not path_exists(spark, state_path):
        seed_departures(state_path, history, poll_runs)
    return _start(
        landed_stream(spark, landing_dir, files_per_batch),
        lambda batch, _id: fold_departures(batch, state_path, records, item_states, groups, poll_runs),
        checkpoint,
        once,
        interval,
    )


def departures(spark: SparkSession, state_path: str) -> DataFrame:
    """The departures recorded so far: holds with a departure time."""
    return (
        spark.read.schema(DEPARTURES).parquet(state_path)
        .where(F.col("deleted_epoch").isNotNull())
        .select("hold_id", F.col("deleted_epoch").cast("long").alias("deleted_epoch"))
    )
