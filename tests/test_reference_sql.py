"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import pytest

from floorwatch.jobs import analytics, ingest, loads
from floorwatch.operators import cycles, intervals, periods, quality
from tests.helpers import assert_same_rows, duck

CASES = {
    "status_join": (analytics.status_join, intervals.STATUS_JOIN_SQL),
    "event_sequences": (analytics.event_sequences, intervals.EVENT_SEQUENCES_SQL),
    "event_state_time": (analytics.event_state_time, intervals.EVENT_STATE_TIME_SQL),
    "line_uptime_downtime": (analytics.line_uptime_downtime, intervals.LINE_UPTIME_DOWNTIME_SQL),
    "floor_totals": (analytics.floor_totals, intervals.FLOOR_TOTALS_SQL),
    "boundary_events": (analytics.boundary_events, cycles.BOUNDARY_EVENTS_SQL),
    "cycle_pairs": (analytics.cycle_pairs, cycles.CYCLE_PAIRS_SQL),
    "cycle_durations": (analytics.cycle_durations, cycles.CYCLE_DURATIONS_SQL),
    "strict_cycle_durations": (analytics.strict_cycle_durations, cycles.STRICT_CYCLE_DURATIONS_SQL),
    "cycle_total": (analytics.cycle_total, cycles.CYCLE_TOTAL_SQL),
    "line_cycle_stats": (analytics.line_cycle_stats, cycles.LINE_CYCLE_STATS_SQL),
    "monthly_cycle_summary": (analytics.monthly_cycle_summary, cycles.MONTHLY_CYCLE_SUMMARY_SQL),
    "q1_line_cycles": (analytics.q1_line_cycles, analytics.Q1_LINE_CYCLES_SQL),
    "q1_report_labels": (analytics.q1_report_labels, analytics.Q1_REPORT_LABELS_SQL),
    "q2_floor_summary": (analytics.q2_floor_summary, analytics.Q2_FLOOR_SUMMARY_SQL),
    "q3_top_downtime": (analytics.q3_top_downtime, analytics.Q3_TOP_DOWNTIME_SQL),
    "top_n_downtime_lines": (analytics.top_n_downtime_lines, analytics.TOP_N_DOWNTIME_LINES_SQL),
    "downtime_ranking": (analytics.downtime_ranking, analytics.DOWNTIME_RANKING_SQL),
    "line_availability": (analytics.line_availability, analytics.LINE_AVAILABILITY_SQL),
    "longest_downtime_intervals": (analytics.longest_downtime_intervals, analytics.LONGEST_DOWNTIME_INTERVALS_SQL),
    "daily_line_uptime": (analytics.daily_line_uptime, analytics.DAILY_LINE_UPTIME_SQL),
    "floor_daily_totals": (analytics.floor_daily_totals, analytics.FLOOR_DAILY_TOTALS_SQL),
    "warehouse_scan": (analytics.warehouse_scan, analytics.WAREHOUSE_SCAN_SQL),
    "line_stop_recovery": (analytics.line_stop_recovery, analytics.LINE_STOP_RECOVERY_SQL),
    "line_last_state": (analytics.line_last_state, quality.LINE_LAST_STATE_SQL),
    "sequence_violations": (analytics.sequence_violations, quality.SEQUENCE_VIOLATIONS_SQL),
    "line_sequence_health": (analytics.line_sequence_health, quality.LINE_SEQUENCE_HEALTH_SQL),
    "orphan_fact_audit": (analytics.orphan_fact_audit, quality.ORPHAN_FACT_AUDIT_SQL),
    "idle_lines": (analytics.idle_lines, quality.IDLE_LINES_SQL),
    "high_water_mark": (analytics.high_water_mark, quality.HIGH_WATER_MARK_SQL),
    "line_state_periods": (analytics.line_state_periods, periods.LINE_STATE_PERIODS_SQL),
    "shift_uptime_report": (analytics.shift_uptime_report, periods.SHIFT_UPTIME_REPORT_SQL),
    "simultaneous_stops": (analytics.simultaneous_stops, periods.SIMULTANEOUS_STOPS_SQL),
    "uptime_restatement": (loads.uptime_restatement, loads.UPTIME_RESTATEMENT_SQL),
    "warehouse_rebuild": (loads.warehouse_rebuild, loads.WAREHOUSE_REBUILD_SQL),
    "quarantine_repair_load": (loads.quarantine_repair_load, loads.QUARANTINE_REPAIR_LOAD_SQL),
    "fact_archive": (loads.fact_archive, loads.FACT_ARCHIVE_SQL),
    "raw_log_scan": (ingest.raw_log_scan, ingest.RAW_LOG_SCAN_SQL),
    "rename_project": (ingest.rename_project, ingest.RENAME_PROJECT_SQL),
    "status_encode": (ingest.status_encode, ingest.STATUS_ENCODE_SQL),
    "timestamp_parse_strict": (ingest.timestamp_parse_strict, ingest.TIMESTAMP_PARSE_STRICT_SQL),
    "timestamp_parse_lenient": (ingest.timestamp_parse_lenient, ingest.TIMESTAMP_PARSE_LENIENT_SQL),
    "validity_split": (ingest.validity_split, ingest.VALIDITY_SPLIT_SQL),
    "clean_events": (ingest.clean_events, ingest.CLEAN_EVENTS_SQL),
    "lenient_clean_events": (ingest.lenient_clean_events, ingest.LENIENT_CLEAN_EVENTS_SQL),
    "quarantined_events": (ingest.quarantined_events, ingest.QUARANTINED_EVENTS_SQL),
    "storage_conform": (ingest.storage_conform, ingest.STORAGE_CONFORM_SQL),
    "chronological_sort": (ingest.chronological_sort, ingest.CHRONOLOGICAL_SORT_SQL),
    "distinct_lines": (ingest.distinct_lines, ingest.DISTINCT_LINES_SQL),
    "new_lines": (ingest.new_lines, ingest.NEW_LINES_SQL),
    "newer_than_mark": (ingest.newer_than_mark, ingest.NEWER_THAN_MARK_SQL),
    "duplicate_key_audit": (ingest.duplicate_key_audit, ingest.DUPLICATE_KEY_AUDIT_SQL),
    "batch_load_audit": (ingest.batch_load_audit, ingest.BATCH_LOAD_AUDIT_SQL),
    "quarantine_reason_counts": (ingest.quarantine_reason_counts, ingest.QUARANTINE_REASON_COUNTS_SQL),
    "late_row_audit": (ingest.late_row_audit, ingest.LATE_ROW_AUDIT_SQL),
    "quarantine_sink": (loads.quarantine_sink, loads.QUARANTINE_SINK_SQL),
    "load_rejects": (loads.load_rejects, loads.LOAD_REJECTS_SQL),
    "load_audit": (loads.load_audit, loads.LOAD_AUDIT_SQL),
    "validate_only_run": (loads.validate_only_run, loads.VALIDATE_ONLY_RUN_SQL),
    "line_dimension_upsert": (loads.line_dimension_upsert, loads.LINE_DIMENSION_UPSERT_SQL),
    "surrogate_key_assign": (loads.surrogate_key_assign, loads.SURROGATE_KEY_ASSIGN_SQL),
    "incremental_event_load": (loads.incremental_event_load, loads.INCREMENTAL_EVENT_LOAD_SQL),
    "incremental_event_load_per_line": (loads.incremental_event_load_per_line, loads.INCREMENTAL_EVENT_LOAD_PER_LINE_SQL),
    "incremental_event_load_by_key": (loads.incremental_event_load_by_key, loads.INCREMENTAL_EVENT_LOAD_BY_KEY_SQL),
    "delivery_replay_global": (loads.delivery_replay_global, loads.DELIVERY_REPLAY_GLOBAL_SQL),
    "delivery_replay_restart": (loads.delivery_replay_restart, loads.DELIVERY_REPLAY_RESTART_SQL),
    "report_history": (loads.report_history, loads.REPORT_HISTORY_SQL),
    "kpi_report": (loads.kpi_report, loads.KPI_REPORT_SQL),
    "floor_report_run": (loads.floor_report_run, loads.FLOOR_REPORT_RUN_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, con, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), con, sql)
