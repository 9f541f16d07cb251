"""Reference SQL for the capture job and its reports, for DuckDB over the landed tables.

The statements state what each job returns in a form independent of the Spark
code: an ``ASOF JOIN`` for item states, ``row_number`` for first-seen versions,
the maximum stamp joined back for latest versions, correlated subqueries for
location names and ``strftime('%W')`` for Monday-based weeks.  The tests run
them over the same Parquet tables, registered as views under their names, and
compare the results with the Spark jobs.
"""

from __future__ import annotations

from shelfflow.schemas import HISTORY_COLUMNS, HOLD_FIELDS


def _encoded(name: str, type_name: str) -> str:
    if type_name == "timestamp":
        text = f"CAST(epoch_us({name}) AS VARCHAR)"
    elif type_name == "boolean":
        text = f"CAST(CAST({name} AS INTEGER) AS VARCHAR)"
    else:
        text = f"CAST({name} AS VARCHAR)"
    return f"coalesce(CAST(length({text}) AS VARCHAR) || ':' || {text}, '~')"


# MD5 of the length-prefixed hold content, as DuckDB computes it.
FINGERPRINT_SQL = "md5(" + " || '|' || ".join(_encoded(n, t.typeName()) for n, t in HOLD_FIELDS) + ")"


def _round_epoch(ts: str) -> str:
    return f"((epoch_us({ts}) + 500000) // 1000000)"


# Ready rows of every poll, enriched into the captured columns (one row per poll and hold).
READY_SNAPSHOT_CTE = f"""
ready_landed AS (
    SELECT DISTINCT * FROM hold_snapshots WHERE status IN ('i', 'j', 'b')
),
fingerprinted AS (
    SELECT *, {FINGERPRINT_SQL} AS hash_row FROM ready_landed
),
ready_snapshot AS (
    SELECT
        f.poll_id,
        f.id AS hold_id,
        CAST(CAST({_round_epoch('f.placed_gmt')} AS VARCHAR) || CAST(f.id AS VARCHAR) AS BIGINT) AS local_hold_id,
        f.hash_row,
        {_round_epoch('f.placed_gmt')} AS placed_epoch,
        f.patron_record_id,
        p.record_num AS patron_record_num,
        f.record_id,
        r.record_type_code,
        r.record_num,
        CASE WHEN r.record_type_code = 'i' THEN s.location_code END AS item_location_code,
        CASE WHEN r.record_type_code = 'i' THEN s.agency_code_num END AS agency_code_num,
        CASE WHEN r.record_type_code = 'i' THEN s.checkin_statistics_group_code_num END
            AS checkin_statistics_group_code_num,
        (SELECT g.location_code FROM statistic_groups g
          WHERE r.record_type_code = 'i' AND g.code = s.checkin_statistics_group_code_num) AS s_location_code,
        CAST(f.is_frozen AS INTEGER) AS is_frozen,
        f.delay_days,
        {_round_epoch('f.expires_gmt')} AS expires_epoch,
        f.status,
        CAST(f.is_ir AS INTEGER) AS is_ir,
        f.pickup_location_code,
        CAST(f.is_ill AS INTEGER) AS is_ill,
        f.note,
        f.ir_pickup_location_code,
        f.ir_print_name,
        CAST(f.is_ir_converted_request AS INTEGER) AS is_ir_converted_request,
        f.patron_records_display_order,
        f.records_display_order,
        {_round_epoch('f.polled_gmt')} AS modified_epoch,
        f.polled_gmt
    FROM fingerprinted f
    JOIN record_metadata r ON r.id = f.record_id
    JOIN record_metadata p ON p.id = f.patron_record_id
    ASOF LEFT JOIN item_states s ON s.record_id = f.record_id AND f.polled_gmt >= s.updated_gmt
)"""

_NEW_VERSION_COLUMNS = ", ".join(
    {
        "checkin_statistics_group_name": "CAST(NULL AS VARCHAR) AS checkin_statistics_group_name",
        "is_deleted": "0 AS is_deleted",
        "deleted_epoch": "CAST(NULL AS BIGINT) AS deleted_epoch",
    }.get(c, c)
    for c in HISTORY_COLUMNS
)
_HISTORY_LIST = ", ".join(HISTORY_COLUMNS)

# The stored history plus each unseen fingerprint from its earliest poll.
CAPTURED_HISTORY_CTE = f"""{READY_SNAPSHOT_CTE},
first_seen AS (
    SELECT * FROM ready_snapshot
    QUALIFY row_number() OVER (PARTITION BY hash_row ORDER BY modified_epoch, poll_id) = 1
),
captured AS (
    SELECT {_HISTORY_LIST} FROM hold_history
    UNION ALL
    SELECT {_NEW_VERSION_COLUMNS} FROM first_seen
    WHERE hash_row NOT IN (SELECT hash_row FROM hold_history)
)"""

# Latest versions: the greatest stamp per hold joined back, ties kept.
LATEST_CTE = f"""{CAPTURED_HISTORY_CTE},
latest_stamp AS (
    SELECT hold_id, max(modified_epoch) AS modified_epoch FROM captured GROUP BY hold_id
),
latest AS (
    SELECT c.* FROM captured c
    JOIN latest_stamp m ON c.hold_id = m.hold_id AND c.modified_epoch = m.modified_epoch
)"""


def _named_flow(source: str) -> str:
    return f"""
SELECT s_location_code, pickup_location_code, count(pickup_location_code) AS counted
FROM (
    SELECT
        (SELECT name FROM locations WHERE code = t.s_location_code) AS s_location_code,
        (SELECT name FROM locations WHERE code = t.pickup_location_code) AS pickup_location_code
    FROM {source} t
)
GROUP BY s_location_code, pickup_location_code"""


def _local_text(epoch: str, tz: str) -> str:
    return f"strftime(timezone('{tz}', to_timestamp({epoch})), '%Y-%m-%d %H:%M:%S')"


def _days(later: str, earlier: str) -> str:
    d = f"({later} - {earlier})"
    return f"CASE WHEN {d} >= 0 THEN {d} // 86400 ELSE -((-{d}) // 86400) END"


def _detail(location_columns: str, source: str = "latest", tz: str = "UTC") -> str:
    return f"""
SELECT
    hold_id,
    record_type_code || CAST(record_num AS VARCHAR) || 'a' AS record_num,
    {location_columns},
    {_local_text('placed_epoch', tz)} AS placed_datetime,
    {_local_text('modified_epoch', tz)} AS modified_datetime,
    {_days('modified_epoch', 'placed_epoch')} AS days_from_placed
FROM {source}"""


def _weekly_named(week: int, tz: str) -> str:
    return f"""WITH {CAPTURED_HISTORY_CTE},
in_week AS (
    SELECT * FROM captured
    WHERE CAST(strftime(timezone('{tz}', to_timestamp(modified_epoch)), '%W') AS INTEGER) = {week}
),
week_latest AS (
    SELECT w.* FROM in_week w
    JOIN (SELECT hold_id, max(modified_epoch) AS m FROM in_week GROUP BY hold_id) x
      ON w.hold_id = x.hold_id AND w.modified_epoch = x.m
)
{_named_flow('week_latest')}"""


def _iso_week_named(iso_year: int, iso_week: int) -> str:
    return f"""WITH {CAPTURED_HISTORY_CTE},
in_week AS (
    SELECT * FROM captured
    WHERE isoyear(CAST(to_timestamp(modified_epoch) AT TIME ZONE 'UTC' AS DATE)) = {iso_year}
      AND week(CAST(to_timestamp(modified_epoch) AT TIME ZONE 'UTC' AS DATE)) = {iso_week}
),
week_latest AS (
    SELECT w.* FROM in_week w
    JOIN (SELECT hold_id, max(modified_epoch) AS m FROM in_week GROUP BY hold_id) x
      ON w.hold_id = x.hold_id AND w.modified_epoch = x.m
)
{_named_flow('week_latest')}"""


READY_SNAPSHOT_SQL = f"""WITH {READY_SNAPSHOT_CTE}
SELECT * EXCLUDE (polled_gmt) FROM ready_snapshot"""

CAPTURE_HISTORY_SQL = f"""WITH {CAPTURED_HISTORY_CTE}
SELECT * FROM captured"""

BACKFILL_HISTORY_SQL = f"""WITH {READY_SNAPSHOT_CTE}
SELECT hold_id, hash_row, s_location_code, pickup_location_code, item_location_code, status, note,
       expires_epoch, modified_epoch
FROM ready_snapshot
QUALIFY row_number() OVER (PARTITION BY hash_row ORDER BY modified_epoch, poll_id) = 1"""

LATEST_VERSION_SQL = f"""WITH {LATEST_CTE}
SELECT hash_row, hold_id, record_id, s_location_code, pickup_location_code, modified_epoch FROM latest"""

CURRENT_HOLDS_SQL = f"""WITH {LATEST_CTE}
{_detail('s_location_code, pickup_location_code')}"""

CURRENT_HOLDS_NAMED_SQL = f"""WITH {LATEST_CTE},
named AS (
    SELECT t.* REPLACE (
        (SELECT name FROM locations WHERE code = t.s_location_code) AS s_location_code,
        (SELECT name FROM locations WHERE code = t.pickup_location_code) AS pickup_location_code)
    FROM latest t
)
{_detail('s_location_code, pickup_location_code', source='named')}"""

ITEM_PICKUP_DETAIL_SQL = f"""WITH {LATEST_CTE}
{_detail('item_location_code, checkin_statistics_group_name, pickup_location_code')}"""

FLOW_BY_CODE_SQL = f"""WITH {LATEST_CTE}
SELECT s_location_code, pickup_location_code, count(pickup_location_code) AS counted
FROM latest GROUP BY s_location_code, pickup_location_code"""

FLOW_BY_NAME_SQL = f"""WITH {LATEST_CTE}
{_named_flow('latest')}"""

WEEKLY_FLOW_SQL = _weekly_named(42, "UTC")

# Run on 2019-10-22: last Monday is 2019-10-21, ISO week 43, compared as a %W number.
LAST_WEEK_EXPORT_SQL = _weekly_named(43, "UTC")

ISO_WEEKLY_FLOW_SQL = _iso_week_named(2019, 42)


_READY = "SELECT DISTINCT * FROM hold_snapshots WHERE status IN ('i', 'j', 'b')"


def _hours(later: str, earlier: str) -> str:
    return f"((epoch_us({later}) - epoch_us({earlier})) / 3600000000.0)"


SHELF_OCCUPANCY_PER_POLL_SQL = f"""
SELECT poll_id, pickup_location_code, count(DISTINCT id) AS holds
FROM ({_READY}) GROUP BY poll_id, pickup_location_code"""

DWELL_TIME_PER_HOLD_SQL = f"""
WITH r AS ({_READY}),
span AS (
    SELECT id, min(polled_gmt) AS first_ready_gmt, max(polled_gmt) AS last_ready_gmt,
           count(DISTINCT poll_id) AS ready_polls
    FROM r GROUP BY id
)
SELECT s.id AS hold_id,
       (SELECT any_value(pickup_location_code) FROM r WHERE r.id = s.id AND r.polled_gmt = s.last_ready_gmt)
           AS pickup_location_code,
       s.first_ready_gmt, s.last_ready_gmt, s.ready_polls,
       {_hours('s.last_ready_gmt', 's.first_ready_gmt')} AS dwell_hours
FROM span s"""

DWELL_STATS_BY_LOCATION_SQL = f"""
WITH d AS ({DWELL_TIME_PER_HOLD_SQL})
SELECT pickup_location_code, count(*) AS holds, avg(dwell_hours) AS mean_hours,
       quantile_cont(dwell_hours, 0.5) AS median_hours, max(dwell_hours) AS max_hours
FROM d GROUP BY pickup_location_code"""

_FIRST_READY = f"""
    SELECT * FROM ({_READY})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_gmt, poll_id) = 1"""

_LAST_READY = f"""
    SELECT * FROM ({_READY})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_gmt DESC, poll_id DESC) = 1"""

PLACED_TO_READY_HOURS_SQL = f"""
SELECT pickup_location_code, strftime(timezone('UTC', polled_gmt), '%Y-%m') AS month, count(*) AS holds,
       avg({_hours('polled_gmt', 'placed_gmt')}) AS mean_wait_hours,
       max({_hours('polled_gmt', 'placed_gmt')}) AS max_wait_hours
FROM ({_FIRST_READY}) GROUP BY 1, 2"""

DAILY_READY_ARRIVALS_SQL = f"""
SELECT CAST(timezone('UTC', polled_gmt) AS DATE) AS day, pickup_location_code, count(*) AS arrivals
FROM ({_FIRST_READY}) GROUP BY 1, 2"""

EXPIRED_ON_SHELF_SQL = f"""
SELECT id AS hold_id, pickup_location_code, expires_gmt, polled_gmt AS last_ready_gmt,
       {_hours('polled_gmt', 'expires_gmt')} AS overdue_hours
FROM ({_LAST_READY}) WHERE expires_gmt IS NOT NULL AND expires_gmt < polled_gmt"""

TRANSIT_TIME_PER_HOLD_SQL = f"""
WITH f AS ({_FIRST_READY})
SELECT f.id AS hold_id, f.pickup_location_code, min(t.polled_gmt) AS first_transit_gmt,
       f.polled_gmt AS first_ready_gmt, {_hours('f.polled_gmt', 'min(t.polled_gmt)')} AS transit_hours
FROM f JOIN hold_snapshots t ON t.id = f.id AND t.status = 't' AND t.polled_gmt < f.polled_gmt
GROUP BY f.id, f.pickup_location_code, f.polled_gmt"""

FROZEN_SHARE_BY_WEEK_SQL = f"""
WITH r AS (
    SELECT id, CAST(isoyear(CAST(timezone('UTC', polled_gmt) AS DATE)) AS INTEGER) AS iso_year,
           CAST(week(CAST(timezone('UTC', polled_gmt) AS DATE)) AS INTEGER) AS iso_week,
           coalesce(is_frozen, false) AS frozen
    FROM ({_READY})
)
SELECT iso_year, iso_week, count(DISTINCT id) AS ready_holds,
       count(DISTINCT CASE WHEN frozen THEN id END) AS frozen_holds,
       count(DISTINCT CASE WHEN frozen THEN id END) / count(DISTINCT id) AS share
FROM r GROUP BY 1, 2"""

PATRON_CONCURRENT_HOLDS_SQL = f"""
WITH per_poll AS (
    SELECT patron_record_id, poll_id, count(DISTINCT id) AS n FROM ({_READY}) GROUP BY 1, 2
)
SELECT patron_record_id, max(n) AS max_concurrent, arg_min(poll_id, (-n, poll_id)) AS at_poll_id
FROM per_poll GROUP BY 1"""

POLL_COMPLETENESS_AUDIT_SQL = """
SELECT p.poll_id, p.status,
       coalesce(s.landed_rows, 0) AS landed_rows,
       coalesce(s.distinct_holds, 0) AS distinct_holds,
       coalesce(s.landed_rows - d.distinct_rows, 0) AS repeated_rows,
       coalesce(s.ready_holds, 0) AS ready_holds
FROM poll_runs p
LEFT JOIN (
    SELECT poll_id, count(*) AS landed_rows, count(DISTINCT id) AS distinct_holds,
           count(DISTINCT CASE WHEN status IN ('i', 'j', 'b') THEN id END) AS ready_holds
    FROM hold_snapshots GROUP BY poll_id
) s ON s.poll_id = p.poll_id
LEFT JOIN (SELECT poll_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM hold_snapshots) GROUP BY poll_id) d
  ON d.poll_id = p.poll_id"""

LATE_LANDINGS_SQL = f"""
WITH p AS (SELECT poll_id, min(polled_gmt) AS started, min(landed_gmt) AS landed FROM hold_snapshots GROUP BY 1)
SELECT a.poll_id, a.started, a.landed, {_hours('a.landed', 'a.started')} AS lag_hours,
       count(*) AS overtaken_by
FROM p a JOIN p b ON b.started > a.started AND b.landed < a.landed AND b.poll_id <> a.poll_id
GROUP BY a.poll_id, a.started, a.landed"""

ITEM_MOVE_LOG_SQL = """
WITH s AS (SELECT DISTINCT * FROM item_states),
o AS (
    SELECT record_id, updated_gmt, location_code,
           lag(location_code) OVER (PARTITION BY record_id ORDER BY updated_gmt) AS prev,
           row_number() OVER (PARTITION BY record_id ORDER BY updated_gmt) AS rn
    FROM s
)
SELECT record_id, updated_gmt, prev AS from_location, location_code AS to_location
FROM o WHERE rn > 1 AND prev IS DISTINCT FROM location_code"""

ORPHAN_HOLDS_SQL = f"""
WITH r AS (
    SELECT h.*, NOT EXISTS (SELECT 1 FROM record_metadata m WHERE m.id = h.record_id) AS no_record,
           NOT EXISTS (SELECT 1 FROM record_metadata m WHERE m.id = h.patron_record_id) AS no_patron
    FROM ({_READY}) h
),
o AS (SELECT * FROM r WHERE no_record OR no_patron)
SELECT id AS hold_id,
       CASE WHEN arg_max(no_record, polled_gmt) AND arg_max(no_patron, polled_gmt) THEN 'both'
            WHEN arg_max(no_record, polled_gmt) THEN 'record' ELSE 'patron' END AS missing,
       count(DISTINCT poll_id) AS n_polls
FROM o GROUP BY id"""

HISTORY_INTEGRITY_CHECK_SQL = """
WITH m AS (SELECT hold_id, max(modified_epoch) AS top FROM hold_history GROUP BY hold_id),
per_hold AS (
    SELECT h.hold_id,
           count(*) FILTER (WHERE h.modified_epoch = m.top) AS n_top,
           count(*) FILTER (WHERE h.modified_epoch = m.top AND h.pickup_location_code IS NULL) AS n_null_top,
           count(*) FILTER (WHERE h.placed_epoch > h.modified_epoch) AS n_after
    FROM hold_history h JOIN m USING (hold_id) GROUP BY h.hold_id
)
SELECT hold_id, 'tied_latest' AS issue, n_top AS n_versions FROM per_hold WHERE n_top > 1
UNION ALL SELECT hold_id, 'placed_after_seen', n_after FROM per_hold WHERE n_after > 0
UNION ALL SELECT hold_id, 'null_pickup_latest', n_top FROM per_hold WHERE n_null_top > 0"""

REFRESH_LOCATIONS_SQL = """
WITH lines AS (
    SELECT line_no, regexp_replace(line, '\\r$', '') AS text FROM location_feed
),
parsed AS (
    SELECT line_no, string_split(text, chr(9)) AS f FROM lines WHERE text <> ''
)
SELECT f[1] AS code, CASE WHEN len(f) > 1 THEN f[2] END AS name
FROM parsed QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_no) = 1"""

MARK_DELETED_SQL = f"""WITH {CAPTURED_HISTORY_CTE},
holds AS (SELECT DISTINCT hold_id FROM captured),
seen AS (SELECT hold_id, max(polled_gmt) AS last_seen FROM ready_snapshot GROUP BY hold_id),
complete AS (SELECT started_gmt FROM poll_runs WHERE status = 'complete'),
assessed AS (
    SELECT h.hold_id,
           CASE WHEN s.last_seen IS NULL THEN (SELECT min(started_gmt) FROM complete)
                ELSE (SELECT min(started_gmt) FROM complete c WHERE c.started_gmt > s.last_seen) END AS gone
    FROM holds h LEFT JOIN seen s USING (hold_id)
)
SELECT hold_id, CASE WHEN gone IS NULL THEN 0 ELSE 1 END AS is_deleted,
       {_round_epoch('gone')} AS deleted_epoch
FROM assessed"""

ROW_FINGERPRINT_SQL = f"""
SELECT DISTINCT poll_id, id AS hold_id, {FINGERPRINT_SQL} AS hash_row FROM hold_snapshots"""

CAPTURE_POLL_SQL = f"""WITH {CAPTURED_HISTORY_CTE}
SELECT hold_id, hash_row, s_location_code, pickup_location_code, status, note, is_deleted, modified_epoch
FROM captured
WHERE hash_row IN (SELECT hash_row FROM first_seen WHERE poll_id = 5000)
  AND hash_row NOT IN (SELECT hash_row FROM hold_history)"""

FLOW_BY_AGENCY_SQL = f"""WITH {LATEST_CTE}
SELECT agency_code_num, pickup_location_code, count(pickup_location_code) AS counted
FROM latest WHERE record_type_code = 'i' GROUP BY 1, 2"""

CONSORTIUM_FLOW_SQL = f"""WITH {LATEST_CTE}
SELECT ir_print_name, ir_pickup_location_code, is_ill, count(DISTINCT hold_id) AS holds
FROM latest WHERE is_ir = 1 OR is_ill = 1 GROUP BY 1, 2, 3"""

ORIGIN_PICKUP_SAME_BRANCH_SQL = f"""WITH {LATEST_CTE}
SELECT pickup_location_code, count(*) AS holds,
       count(*) FILTER (WHERE s_location_code = pickup_location_code) AS local_holds,
       count(*) FILTER (WHERE s_location_code = pickup_location_code) / count(*) AS local_share
FROM latest WHERE s_location_code IS NOT NULL AND pickup_location_code IS NOT NULL GROUP BY 1"""

UNKNOWN_LOCATION_CODES_SQL = f"""WITH {CAPTURED_HISTORY_CTE},
used AS (
    SELECT s_location_code AS code, 'origin' AS role FROM captured WHERE s_location_code IS NOT NULL
    UNION ALL
    SELECT pickup_location_code, 'pickup' FROM captured WHERE pickup_location_code IS NOT NULL
)
SELECT code, role, count(*) AS n_versions FROM used
WHERE code NOT IN (SELECT code FROM locations) GROUP BY 1, 2"""

POPULAR_RECORDS_SQL = f"""WITH {CAPTURED_HISTORY_CTE},
per_record AS (SELECT record_id, count(DISTINCT hold_id) AS holds FROM captured GROUP BY 1),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY holds DESC, record_id) AS INTEGER) AS rank, record_id, holds
    FROM per_record
)
SELECT r.rank, r.record_id, m.record_type_code, r.holds
FROM ranked r LEFT JOIN record_metadata m ON m.id = r.record_id WHERE r.rank <= 20"""

VERSIONS_PER_DAY_SQL = f"""WITH {CAPTURED_HISTORY_CTE},
d AS (SELECT *, CAST(to_timestamp(modified_epoch) AT TIME ZONE 'UTC' AS DATE) AS day FROM captured),
firsts AS (
    SELECT day, count(*) AS first_versions FROM (
        SELECT hold_id, min(day) AS day FROM d GROUP BY hold_id) GROUP BY day
)
SELECT d.day, count(*) AS versions, count(DISTINCT hold_id) AS holds,
       coalesce(any_value(f.first_versions), 0) AS first_versions
FROM d LEFT JOIN firsts f USING (day) GROUP BY d.day"""

PATRON_PICKUP_DIVERSITY_SQL = f"""WITH {LATEST_CTE},
per_day AS (
    SELECT patron_record_id, CAST(to_timestamp(modified_epoch) AT TIME ZONE 'UTC' AS DATE) AS day,
           count(DISTINCT hold_id) AS n
    FROM latest GROUP BY 1, 2
)
SELECT l.patron_record_id, count(DISTINCT l.hold_id) AS holds,
       count(DISTINCT l.pickup_location_code) AS pickup_locations,
       (SELECT max(n) FROM per_day p WHERE p.patron_record_id = l.patron_record_id) AS max_same_day
FROM latest l GROUP BY l.patron_record_id"""

WEEKLY_FLOW_SERIES_SQL = f"""WITH {CAPTURED_HISTORY_CTE},
w AS (
    SELECT *, CAST(isoyear(CAST(to_timestamp(modified_epoch) AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS iso_year,
              CAST(week(CAST(to_timestamp(modified_epoch) AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS iso_week
    FROM captured
),
wl AS (
    SELECT w.* FROM w JOIN (SELECT iso_year, iso_week, hold_id, max(modified_epoch) AS m FROM w GROUP BY 1, 2, 3) x
      ON w.iso_year = x.iso_year AND w.iso_week = x.iso_week AND w.hold_id = x.hold_id AND w.modified_epoch = x.m
)
SELECT iso_year, iso_week, s_location_code, pickup_location_code, count(pickup_location_code) AS counted
FROM wl GROUP BY 1, 2, 3, 4"""

WEEKLY_EXPORTS_BACKFILL_SQL = f"""WITH {CAPTURED_HISTORY_CTE},
w AS (
    SELECT *, CAST(isoyear(CAST(to_timestamp(modified_epoch) AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS iso_year,
              CAST(week(CAST(to_timestamp(modified_epoch) AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS iso_week
    FROM captured
),
wl AS (
    SELECT w.* FROM w JOIN (SELECT iso_year, iso_week, hold_id, max(modified_epoch) AS m FROM w GROUP BY 1, 2, 3) x
      ON w.iso_year = x.iso_year AND w.iso_week = x.iso_week AND w.hold_id = x.hold_id AND w.modified_epoch = x.m
),
named AS (
    SELECT iso_year, iso_week,
        (SELECT name FROM locations WHERE code = t.s_location_code) AS s_location_code,
        (SELECT name FROM locations WHERE code = t.pickup_location_code) AS pickup_location_code
    FROM wl t
)
SELECT iso_year, iso_week, s_location_code, pickup_location_code, count(pickup_location_code) AS counted
FROM named GROUP BY 1, 2, 3, 4"""

MONTHLY_FLOW_BY_NAME_SQL = f"""WITH {CAPTURED_HISTORY_CTE},
w AS (SELECT *, strftime(to_timestamp(modified_epoch) AT TIME ZONE 'UTC', '%Y-%m') AS month FROM captured),
wl AS (
    SELECT w.* FROM w JOIN (SELECT month, hold_id, max(modified_epoch) AS m FROM w GROUP BY 1, 2) x
      ON w.month = x.month AND w.hold_id = x.hold_id AND w.modified_epoch = x.m
),
named AS (
    SELECT month,
        (SELECT name FROM locations WHERE code = t.s_location_code) AS s_location_code,
        (SELECT name FROM locations WHERE code = t.pickup_location_code) AS pickup_location_code
    FROM wl t
)
SELECT month, s_location_code, pickup_location_code, count(pickup_location_code) AS counted
FROM named GROUP BY 1, 2, 3"""

TOP_DESTINATIONS_PER_ORIGIN_SQL = f"""WITH {LATEST_CTE},
flows AS ({_named_flow('latest')}),
ranked AS (
    SELECT s_location_code,
           CAST(row_number() OVER (PARTITION BY s_location_code ORDER BY counted DESC, pickup_location_code) AS INTEGER)
               AS rank,
           pickup_location_code, counted
    FROM flows WHERE pickup_location_code IS NOT NULL AND counted > 0
)
SELECT * FROM ranked WHERE rank <= 3"""

PICKUP_REDIRECTS_SQL = f"""WITH {CAPTURED_HISTORY_CTE},
o AS (
    SELECT pickup_location_code,
           lag(pickup_location_code) OVER (PARTITION BY hold_id ORDER BY modified_epoch, hash_row) AS prev,
           row_number() OVER (PARTITION BY hold_id ORDER BY modified_epoch, hash_row) AS rn
    FROM captured
)
SELECT prev AS from_pickup, pickup_location_code AS to_pickup, count(*) AS moves
FROM o WHERE rn > 1 AND prev IS DISTINCT FROM pickup_location_code GROUP BY 1, 2"""

REVERTED_HOLDS_SQL = f"""WITH {LATEST_CTE},
last_seen AS (
    SELECT * FROM ready_snapshot
    QUALIFY row_number() OVER (PARTITION BY hold_id ORDER BY polled_gmt DESC, poll_id DESC) = 1
)
SELECT s.hold_id, s.poll_id AS last_seen_poll_id, s.pickup_location_code AS last_seen_pickup,
       (SELECT pickup_location_code FROM latest l WHERE l.hold_id = s.hold_id
         ORDER BY pickup_location_code NULLS FIRST LIMIT 1) AS latest_pickup
FROM last_seen s
WHERE s.hash_row NOT IN (SELECT hash_row FROM latest l WHERE l.hold_id = s.hold_id)"""

ITEM_LOCATION_AS_OF_SQL = f"""WITH {CAPTURED_HISTORY_CTE}
SELECT record_id, item_location_code, s_location_code, pickup_location_code, modified_epoch
FROM captured WHERE record_type_code = 'i' AND modified_epoch <= 1546300800
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY modified_epoch DESC, hold_id DESC, hash_row DESC) = 1"""

CURRENT_SHELF_BY_LOCATION_SQL = f"""WITH {MARK_DELETED_SQL[5:].split(chr(10) + 'SELECT hold_id, CASE')[0]},
latest_stamp AS (SELECT hold_id, max(modified_epoch) AS modified_epoch FROM captured GROUP BY hold_id),
latest AS (
    SELECT c.* FROM captured c
    JOIN latest_stamp m ON c.hold_id = m.hold_id AND c.modified_epoch = m.modified_epoch
)
SELECT (SELECT name FROM locations WHERE code = l.pickup_location_code) AS pickup_location_code,
       count(DISTINCT l.hold_id) AS holds
FROM latest l JOIN assessed j ON j.hold_id = l.hold_id AND j.gone IS NULL
GROUP BY 1"""

VALIDATE_SNAPSHOTS_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM hold_snapshots GROUP BY ALL),
f AS (
    SELECT d.*, p.poll_id IS NULL AS unknown_poll, p.status AS run_status,
           NOT EXISTS (SELECT 1 FROM record_metadata m WHERE m.id = d.record_id) AS unknown_record,
           NOT EXISTS (SELECT 1 FROM record_metadata m WHERE m.id = d.patron_record_id) AS unknown_patron
    FROM d LEFT JOIN poll_runs p ON p.poll_id = d.poll_id
),
reasons AS (
    SELECT poll_id, id, 'null_status' AS reason, copies AS n FROM f WHERE status IS NULL
    UNION ALL SELECT poll_id, id, 'unknown_poll', copies FROM f WHERE unknown_poll
    UNION ALL SELECT poll_id, id, 'failed_poll', copies FROM f
        WHERE NOT unknown_poll AND run_status IS DISTINCT FROM 'complete'
    UNION ALL SELECT poll_id, id, 'unknown_record', copies FROM f WHERE unknown_record
    UNION ALL SELECT poll_id, id, 'unknown_patron', copies FROM f WHERE unknown_patron
    UNION ALL SELECT poll_id, id, 'placed_after_poll', copies FROM f WHERE placed_gmt > polled_gmt
    UNION ALL SELECT poll_id, id, 'repeat', copies - 1 FROM f WHERE copies > 1
)
SELECT poll_id, id AS hold_id, reason, CAST(sum(n) AS BIGINT) AS n_rows FROM reasons GROUP BY 1, 2, 3"""

HOLD_STATUS_TRANSITIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (id, poll_id) id, poll_id, polled_gmt, status FROM hold_snapshots),
o AS (
    SELECT polled_gmt, status,
           lag(status) OVER (PARTITION BY id ORDER BY polled_gmt, poll_id) AS prev,
           row_number() OVER (PARTITION BY id ORDER BY polled_gmt, poll_id) AS rn
    FROM r
)
SELECT CAST(isoyear(CAST(timezone('UTC', polled_gmt) AS DATE)) AS INTEGER) AS iso_year,
       CAST(week(CAST(timezone('UTC', polled_gmt) AS DATE)) AS INTEGER) AS iso_week,
       prev AS from_status, status AS to_status, count(*) AS transitions
FROM o WHERE rn > 1 AND prev IS DISTINCT FROM status GROUP BY 1, 2, 3, 4"""

_CHANGE_FIELDS = [
    "placed_epoch", "patron_record_id", "record_id", "is_frozen", "delay_days", "expires_epoch", "status",
    "is_ir", "pickup_location_code", "is_ill", "note", "ir_pickup_location_code", "ir_print_name",
    "is_ir_converted_request", "patron_records_display_order", "records_display_order",
]

HOLD_CHANGE_LOG_SQL = f"""WITH {CAPTURED_HISTORY_CTE},
o AS (
    SELECT *,
        {", ".join(f"lag({c}) OVER w AS prev_{c}" for c in _CHANGE_FIELDS)},
        row_number() OVER w AS rn
    FROM captured
    WINDOW w AS (PARTITION BY hold_id ORDER BY modified_epoch, hash_row)
)
SELECT hold_id, hash_row, modified_epoch,
       list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM prev_{c} THEN '{c}' END" for c in _CHANGE_FIELDS)}],
                   lambda x: x IS NOT NULL) AS changed
FROM o WHERE rn > 1"""

ITEM_DELIVERY_PATHS_SQL = f"""WITH {LATEST_CTE}
SELECT record_id,
       list({{'modified_epoch': modified_epoch, 'hold_id': hold_id, 's_location_code': s_location_code,
              'pickup_location_code': pickup_location_code}}
            ORDER BY modified_epoch NULLS FIRST, hold_id NULLS FIRST, s_location_code NULLS FIRST,
                     pickup_location_code NULLS FIRST) AS legs
FROM latest WHERE record_type_code = 'i' GROUP BY record_id"""

FLOW_MATRIX_SQL = f"""WITH {LATEST_CTE},
flows AS (
    SELECT s_location_code, pickup_location_code, count(pickup_location_code) AS counted
    FROM latest GROUP BY 1, 2
)
SELECT s_location_code, map_from_entries(list((pickup_location_code, counted))) AS by_pickup,
       CAST(sum(counted) AS BIGINT) AS total
FROM flows WHERE pickup_location_code IS NOT NULL GROUP BY s_location_code"""

SHELF_EPISODES_SQL = """
WITH s AS (
    SELECT DISTINCT id AS hold_id, poll_id, polled_gmt AS t FROM hold_snapshots WHERE status IN ('i', 'j', 'b')
),
o AS (
    SELECT *, lag(t) OVER (PARTITION BY hold_id ORDER BY t, poll_id) AS prev_t FROM s
),
b AS (
    SELECT *, CASE WHEN prev_t IS NULL THEN 1
                   WHEN EXISTS (SELECT 1 FROM poll_runs p WHERE p.status = 'complete'
                                  AND p.started_gmt > o.prev_t AND p.started_gmt < o.t) THEN 1
                   ELSE 0 END AS brk
    FROM o
),
e AS (SELECT *, sum(brk) OVER (PARTITION BY hold_id ORDER BY t, poll_id) AS episode FROM b)
SELECT hold_id, CAST(episode AS BIGINT) AS episode, arg_min(poll_id, (t, poll_id)) AS first_poll_id,
       arg_max(poll_id, (t, poll_id)) AS last_poll_id, count(DISTINCT poll_id) AS polls
FROM e GROUP BY hold_id, episode"""

FLOW_GRAPH_COMPONENTS_SQL = f"""WITH RECURSIVE {LATEST_CTE},
flows AS (
    SELECT s_location_code AS a, pickup_location_code AS b, count(pickup_location_code) AS counted
    FROM latest GROUP BY 1, 2
),
links AS (
    SELECT a, b FROM flows WHERE counted > 0 AND a IS NOT NULL AND b IS NOT NULL
    UNION SELECT b, a FROM flows WHERE counted > 0 AND a IS NOT NULL AND b IS NOT NULL
),
reach(node, other) AS (
    SELECT DISTINCT a, a FROM links
    UNION
    SELECT r.node, l.b FROM reach r JOIN links l ON l.a = r.other
)
SELECT node AS code, min(other) AS component FROM reach GROUP BY node"""
