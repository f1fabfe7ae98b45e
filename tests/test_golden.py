"""The sample day: Q1, Q2 and Q3 answers of the saved report."""

from decimal import Decimal

import pytest

from floorwatch.operators import cycles, intervals, kpis, quality
from floorwatch.plans.report import kpi_rows
from tests.fixtures import fact_frame, golden_events, status_frame


@pytest.fixture(scope="module")
def golden(spark):
    return fact_frame(spark, golden_events()), status_frame(spark)


def test_sample_shape(spark, golden):
    fact, statuses = golden
    assert fact.count() == 70
    seq = intervals.event_sequences(fact, statuses)
    assert seq.count() == 70
    assert seq.where("gap_seconds IS NULL").count() == 4
    assert cycles.cycle_pairs(fact).count() == 8
    assert cycles.cycle_durations(fact).count() == 3


def test_q1(spark, golden):
    fact, _ = golden
    q1 = kpis.q1_line_cycles(cycles.cycle_durations(fact), "gr-np-47").collect()
    assert [r.duration_minutes for r in q1] == [Decimal("30.00"), Decimal("120.00"), Decimal("55.28")]
    labels = [r.duration for r in kpis.q1_report_labels(kpis.q1_line_cycles(cycles.cycle_durations(fact), "gr-np-47")).collect()]
    assert labels == ["30.0 minutes", "120.0 minutes", "55.28 minutes"]


def test_q2(spark, golden):
    fact, statuses = golden
    q2 = {
        r.label: (r.total_minutes, r.in_full_cycles_minutes)
        for r in kpis.q2_floor_summary(kpis.floor_figures(kpis.line_figures(fact, statuses))).collect()
    }
    assert q2["Total Uptime"] == (960.283, 205.283)
    assert q2["Total Downtime"] == (56.667, 56.667)


def test_q3_and_line_totals(spark, golden):
    fact, statuses = golden
    totals = intervals.line_uptime_downtime(intervals.event_state_time(intervals.event_sequences(fact, statuses)))
    by_line = {r[0]: (r[1], r[2]) for r in totals.collect()}
    assert by_line == {
        "gr-np-08": (17700, 0),
        "gr-np-22": (9600, 0),
        "gr-np-47": (12317, 3400),
        "gr-np-55": (18000, 0),
    }
    q3 = kpis.q3_top_downtime(totals, 1).collect()
    assert [(r[0], r[1]) for r in q3] == [("gr-np-47", Decimal("56.6667"))]


def test_sample_is_in_order(spark, golden):
    fact, statuses = golden
    seq = intervals.event_sequences(fact, statuses)
    assert quality.sequence_violations(seq, statuses).count() == 0


def test_kpi_report_rows(spark, golden):
    fact, statuses = golden
    rows = {(r.section, r.item, r.metric): r.minutes for r in kpi_rows(fact, statuses, line_id="gr-np-47").collect()}
    assert rows[("Q1", "2020-10-07 01:33:20", "duration")] == 30.0
    assert rows[("Q2", "Total Uptime", "in_full_cycles")] == 205.283
    assert rows[("Q3", "gr-np-47", "downtime")] == 56.6667
    assert len(rows) == 3 + 4 + 1


def test_sequence_is_bucket_independent(spark, golden):
    """Any bucket width gives the per-line successor."""
    fact, statuses = golden
    base = sorted(intervals.event_sequences(fact, statuses, bucket_seconds=86400).collect())
    for width in (1, 60, 900, 3600):
        assert sorted(intervals.event_sequences(fact, statuses, bucket_seconds=width).collect()) == base
