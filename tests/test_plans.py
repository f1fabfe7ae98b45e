"""Plan shape: filters reach the scan, no Python in the plan, no window over a whole table."""

import re

import pytest

from floorwatch.jobs import analytics, ingest


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_line_filter_reaches_the_scan(spark, sf001):
    plan = _plan(analytics.q1_line_cycles(spark, sf001))
    assert "EqualTo(production_line_id,hq-main-01)" in plan
    plan = _plan(analytics.warehouse_scan(spark, sf001))
    assert "EqualTo(production_line_id,hq-main-01)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(analytics.q3_top_downtime(spark, sf001))
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert "event_key" not in schema


@pytest.mark.parametrize("job", [
    analytics.event_sequences, analytics.q3_top_downtime, analytics.q1_line_cycles,
    analytics.daily_line_uptime, analytics.cycle_durations, ingest.clean_events,
])
def test_no_python_and_partitioned_windows(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "Python" not in plan
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), plan


def test_floor_summary_shuffles_the_events_once(spark, sf001):
    """One reading feeds the events and one the first events per hour; uptime and cycles share both."""
    plan = _plan(analytics.q2_floor_summary(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "stored_events" in line]
    assert len(scans) == 2
    assert len(re.findall(r"Join", plan)) == len(re.findall(r"BroadcastHashJoin", plan)) == 2  # the status names only
