"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from shelfflow.plans import capture, exports, history, network, polls, reports, shelf
from shelfflow.plans import reference_sql as ref
from shelfflow.sources import locations
from tests.oracle import duck, diff, rows_of_spark, rows_of_sql

CASES = {
    "ready_snapshot": (capture.ready_snapshot, ref.READY_SNAPSHOT_SQL),
    "capture_history": (capture.capture_history, ref.CAPTURE_HISTORY_SQL),
    "backfill_history": (capture.backfill_history, ref.BACKFILL_HISTORY_SQL),
    "row_fingerprint": (capture.row_fingerprint_report, ref.ROW_FINGERPRINT_SQL),
    "capture_poll": (capture.capture_poll, ref.CAPTURE_POLL_SQL),
    "validate_snapshots": (capture.validate_snapshots, ref.VALIDATE_SNAPSHOTS_SQL),
    "orphan_holds": (capture.orphan_holds, ref.ORPHAN_HOLDS_SQL),
    "latest_version": (reports.latest_version, ref.LATEST_VERSION_SQL),
    "current_holds": (reports.current_holds, ref.CURRENT_HOLDS_SQL),
    "current_holds_named": (reports.current_holds_named, ref.CURRENT_HOLDS_NAMED_SQL),
    "item_pickup_detail": (reports.item_pickup_detail, ref.ITEM_PICKUP_DETAIL_SQL),
    "flow_by_code": (reports.flow_by_code, ref.FLOW_BY_CODE_SQL),
    "flow_by_name": (reports.flow_by_name, ref.FLOW_BY_NAME_SQL),
    "weekly_flow": (reports.weekly_flow, ref.WEEKLY_FLOW_SQL),
    "last_week_export": (reports.last_week_export, ref.LAST_WEEK_EXPORT_SQL),
    "iso_weekly_flow": (reports.iso_weekly_flow, ref.ISO_WEEKLY_FLOW_SQL),
    "flow_by_agency": (reports.flow_by_agency, ref.FLOW_BY_AGENCY_SQL),
    "consortium_flow": (reports.consortium_flow, ref.CONSORTIUM_FLOW_SQL),
    "origin_pickup_same_branch": (reports.origin_pickup_same_branch, ref.ORIGIN_PICKUP_SAME_BRANCH_SQL),
    "unknown_location_codes": (reports.unknown_location_codes, ref.UNKNOWN_LOCATION_CODES_SQL),
    "popular_records": (reports.popular_records, ref.POPULAR_RECORDS_SQL),
    "versions_per_day": (reports.versions_per_day, ref.VERSIONS_PER_DAY_SQL),
    "patron_pickup_diversity": (reports.patron_pickup_diversity, ref.PATRON_PICKUP_DIVERSITY_SQL),
    "weekly_flow_series": (reports.weekly_flow_series, ref.WEEKLY_FLOW_SERIES_SQL),
    "weekly_exports_backfill": (exports.weekly_exports_backfill, ref.WEEKLY_EXPORTS_BACKFILL_SQL),
    "monthly_flow_by_name": (reports.monthly_flow_by_name, ref.MONTHLY_FLOW_BY_NAME_SQL),
    "top_destinations_per_origin": (reports.top_destinations_per_origin, ref.TOP_DESTINATIONS_PER_ORIGIN_SQL),
    "pickup_redirects": (history.pickup_redirects, ref.PICKUP_REDIRECTS_SQL),
    "reverted_holds": (history.reverted_holds, ref.REVERTED_HOLDS_SQL),
    "item_location_as_of": (history.item_location_as_of, ref.ITEM_LOCATION_AS_OF_SQL),
    "current_shelf_by_location": (history.current_shelf_by_location, ref.CURRENT_SHELF_BY_LOCATION_SQL),
    "mark_deleted": (history.mark_deleted, ref.MARK_DELETED_SQL),
    "history_integrity_check": (history.history_integrity_check, ref.HISTORY_INTEGRITY_CHECK_SQL),
    "item_move_log": (history.item_move_log, ref.ITEM_MOVE_LOG_SQL),
    "shelf_occupancy_per_poll": (shelf.shelf_occupancy_per_poll, ref.SHELF_OCCUPANCY_PER_POLL_SQL),
    "dwell_time_per_hold": (shelf.dwell_time_per_hold, ref.DWELL_TIME_PER_HOLD_SQL),
    "dwell_stats_by_location": (shelf.dwell_stats_by_location, ref.DWELL_STATS_BY_LOCATION_SQL),
    "placed_to_ready_hours": (shelf.placed_to_ready_hours, ref.PLACED_TO_READY_HOURS_SQL),
    "daily_ready_arrivals": (shelf.daily_ready_arrivals, ref.DAILY_READY_ARRIVALS_SQL),
    "expired_on_shelf": (shelf.expired_on_shelf, ref.EXPIRED_ON_SHELF_SQL),
    "transit_time_per_hold": (shelf.transit_time_per_hold, ref.TRANSIT_TIME_PER_HOLD_SQL),
    "frozen_share_by_week": (shelf.frozen_share_by_week, ref.FROZEN_SHARE_BY_WEEK_SQL),
    "patron_concurrent_holds": (shelf.patron_concurrent_holds, ref.PATRON_CONCURRENT_HOLDS_SQL),
    "poll_completeness_audit": (polls.poll_completeness_audit, ref.POLL_COMPLETENESS_AUDIT_SQL),
    "late_landings": (polls.late_landings, ref.LATE_LANDINGS_SQL),
    "refresh_locations": (locations.refresh_locations, ref.REFRESH_LOCATIONS_SQL),
    "hold_status_transitions": (shelf.hold_status_transitions, ref.HOLD_STATUS_TRANSITIONS_SQL),
    "hold_change_log": (history.hold_change_log, ref.HOLD_CHANGE_LOG_SQL),
    "item_delivery_paths": (history.item_delivery_paths, ref.ITEM_DELIVERY_PATHS_SQL),
    "flow_matrix": (reports.flow_matrix, ref.FLOW_MATRIX_SQL),
    "shelf_episodes": (shelf.shelf_episodes, ref.SHELF_EPISODES_SQL),
    "flow_graph_components": (network.flow_graph_components, ref.FLOW_GRAPH_COMPONENTS_SQL),
}

# The odd tables (nulls, repeated rows and keys) run through every job as well.
ODD_CASES = sorted(CASES)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, name):
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, small_dir))
    want = rows_of_sql(duck(small_dir), sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables_match_reference_sql(spark, odd_dir, name):
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, odd_dir))
    want = rows_of_sql(duck(odd_dir), sql)
    assert got == want, diff(got, want)
