"""Analytics jobs over the stored fact: sequences, cycles, uptime and the KPIs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwatch.operators import activity, cycles, intervals, kpis, periods, quality, reliability
from floorwatch.operators.cycles import CYCLE_DURATIONS_SQL as _CYCLE_DURATIONS_SQL
from floorwatch.operators.cycles import CYCLE_TOTAL_SQL as _CYCLE_TOTAL_SQL
from floorwatch.operators.intervals import EVENT_SEQUENCES_SQL as _EVENT_SEQUENCES_SQL
from floorwatch.operators.intervals import FLOOR_TOTALS_SQL as _FLOOR_TOTALS_SQL
from floorwatch.operators.intervals import LINE_UPTIME_DOWNTIME_SQL as _LINE_UPTIME_DOWNTIME_SQL
from floorwatch.sources.tables import FloorTables

# The line Q1 reports on and the number of lines Q3 names.
Q1_LINE_ID = "hq-main-01"
Q3_TOP_N = 1
TOP_N_LINES = 10
LONGEST_STOPS_K = 100
SCAN_LINE_ID = "hq-main-01"
SCAN_FROM = dt.datetime(2023, 1, 1)
SCAN_TO = dt.datetime(2023, 2, 1)


def _sequences(t: FloorTables) -> DataFrame:
    return intervals.event_sequences(t.fact, t.statuses)


def _line_totals(t: FloorTables) -> DataFrame:
    return intervals.line_uptime_downtime(intervals.event_state_time(_sequences(t)))


def status_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FloorTables(spark, tables_dir)
    return intervals.status_join(t.fact, t.statuses)


def event_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sequences(FloorTables(spark, tables_dir))


def event_state_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.event_state_time(_sequences(FloorTables(spark, tables_dir)))


def line_uptime_downtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _line_totals(FloorTables(spark, tables_dir))


def floor_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.floor_totals(_line_totals(FloorTables(spark, tables_dir)))


def boundary_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cycles.boundary_events(FloorTables(spark, tables_dir).fact)


def cycle_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cycles.cycle_pairs(FloorTables(spark, tables_dir).fact)


def cycle_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cycles.cycle_durations(FloorTables(spark, tables_dir).fact)


def strict_cycle_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cycles.cycle_durations(FloorTables(spark, tables_dir).fact, require_start=True)


def cycle_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cycles.cycle_total(cycles.cycle_durations(FloorTables(spark, tables_dir).fact))


def q1_line_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = FloorTables(spark, tables_dir).fact
    return kpis.q1_line_cycles(cycles.cycle_durations(fact), Q1_LINE_ID)


def q1_report_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.q1_report_labels(q1_line_cycles(spark, tables_dir))


def q2_floor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FloorTables(spark, tables_dir)
    return kpis.q2_floor_summary(kpis.floor_figures(kpis.line_figures(t.fact, t.statuses)))


def q3_top_downtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.q3_top_downtime(_line_totals(FloorTables(spark, tables_dir)), Q3_TOP_N)


def top_n_downtime_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.top_n_downtime_lines(_line_totals(FloorTables(spark, tables_dir)), TOP_N_LINES)


def downtime_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    from floorwatch.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return kpis.downtime_ranking(_line_totals(FloorTables(spark, tables_dir)))


def line_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.line_availability(_line_totals(FloorTables(spark, tables_dir)))


def line_cycle_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cycles.line_cycle_stats(cycles.cycles(FloorTables(spark, tables_dir).fact))


def monthly_cycle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cycles.monthly_cycle_summary(cycles.cycles(FloorTables(spark, tables_dir).fact))


def approx_cycle_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = FloorTables(spark, tables_dir).fact
    return cycles.approx_cycle_duration_quantiles(cycles.cycle_durations(fact))


def line_last_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FloorTables(spark, tables_dir)
    return quality.line_last_state(t.fact, t.statuses)


def sequence_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FloorTables(spark, tables_dir)
    return quality.sequence_violations(_sequences(t), t.statuses)


def line_sequence_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FloorTables(spark, tables_dir)
    violations = quality.sequence_violations(_sequences(t), t.statuses)
    return quality.line_sequence_health(t.fact, t.statuses, violations)


def orphan_fact_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FloorTables(spark, tables_dir)
    return quality.orphan_fact_audit(t.fact, t.lines, t.statuses)


def idle_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FloorTables(spark, tables_dir)
    return quality.idle_lines(t.lines, t.fact)


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.high_water_mark(FloorTables(spark, tables_dir).fact)


def daily_line_uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.daily_line_uptime(_sequences(FloorTables(spark, tables_dir)))


def floor_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = intervals.daily_line_uptime(_sequences(FloorTables(spark, tables_dir)))
    return intervals.floor_daily_totals(daily)


def longest_downtime_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.longest_downtime_intervals(_sequences(FloorTables(spark, tables_dir)), LONGEST_STOPS_K)


def approx_daily_active_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.approx_daily_active_lines(FloorTables(spark, tables_dir).fact)


def line_stop_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: how often it stops, mean time between stops and to recover."""
    return reliability.line_stop_recovery(_sequences(FloorTables(spark, tables_dir)))


def line_state_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's history of uninterrupted running and stopped periods."""
    t = FloorTables(spark, tables_dir)
    return periods.line_state_periods(t.fact, t.statuses)


def shift_uptime_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line and working shift, seconds running and stopped."""
    t = FloorTables(spark, tables_dir)
    return periods.shift_uptime_report(_sequences(t), t.shifts)


def simultaneous_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the most lines stopped at the same moment, since when and for how long."""
    return periods.simultaneous_stops(_sequences(FloorTables(spark, tables_dir)))


def kpi_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI report rows over the stored fact, without writing them."""
    from floorwatch.plans.report import kpi_rows as report_rows

    t = FloorTables(spark, tables_dir)
    return report_rows(t.fact, t.statuses, line_id=Q1_LINE_ID, top_n=Q3_TOP_N)


def warehouse_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line's stored events in a time range, with status names.

    The line id and the range are bound as SQL parameters, never spliced into
    the query text.
    """
    t = FloorTables(spark, tables_dir)
    return spark.sql(
        """
        SELECT f.event_key, f.production_line_id, f.status_id, s.status_name, f.event_time
        FROM {fact} f JOIN {statuses} s ON f.status_id = s.status_id
        WHERE f.production_line_id = :line_id
          AND f.event_time >= CAST(:start_time AS TIMESTAMP_NTZ)
          AND f.event_time < CAST(:end_time AS TIMESTAMP_NTZ)
        """,
        args={
            "line_id": SCAN_LINE_ID,
            "start_time": SCAN_FROM.isoformat(sep=" "),
            "end_time": SCAN_TO.isoformat(sep=" "),
        },
        fact=t.fact,
        statuses=t.statuses,
    )


# ---- Reference SQL (DuckDB, over the four tables as views) for the jobs above ----

Q1_LINE_CYCLES_SQL = kpis.Q1_LINE_CYCLES_SQL.format(cycles=_CYCLE_DURATIONS_SQL, line_id=Q1_LINE_ID)

Q1_REPORT_LABELS_SQL = f"""
SELECT strftime(start_timestamp, '%Y-%m-%d %H:%M:%S') AS start_text,
       strftime(stop_timestamp, '%Y-%m-%d %H:%M:%S') AS stop_text,
       CASE WHEN regexp_replace(CAST(duration_minutes AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1') LIKE '%.'
            THEN regexp_replace(CAST(duration_minutes AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1') || '0'
            ELSE regexp_replace(CAST(duration_minutes AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1') END || ' minutes' AS duration
FROM ({Q1_LINE_CYCLES_SQL})
"""

Q2_FLOOR_SUMMARY_SQL = kpis.Q2_FLOOR_SUMMARY_SQL.format(floor=_FLOOR_TOTALS_SQL, cycle_total=_CYCLE_TOTAL_SQL)

Q3_TOP_DOWNTIME_SQL = kpis.Q3_TOP_DOWNTIME_SQL.format(line_totals=_LINE_UPTIME_DOWNTIME_SQL, n=Q3_TOP_N)

TOP_N_DOWNTIME_LINES_SQL = kpis.TOP_N_DOWNTIME_LINES_SQL.format(
    line_totals=_LINE_UPTIME_DOWNTIME_SQL, n=TOP_N_LINES
)

DOWNTIME_RANKING_SQL = kpis.DOWNTIME_RANKING_SQL.format(line_totals=_LINE_UPTIME_DOWNTIME_SQL)

LINE_AVAILABILITY_SQL = f"""
SELECT production_line_id, total_uptime_seconds AS uptime_seconds, floor_downtime_seconds AS downtime_seconds,
       CASE WHEN total_uptime_seconds + floor_downtime_seconds > 0
            THEN total_uptime_seconds / (total_uptime_seconds + floor_downtime_seconds) END AS availability
FROM ({_LINE_UPTIME_DOWNTIME_SQL})
"""

LONGEST_DOWNTIME_INTERVALS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY gap_seconds DESC, production_line_id, event_start_time) AS INTEGER) AS rank,
       production_line_id, event_start_time AS stop_time, event_next_time AS restart_time,
       event_next_status_id AS restart_status_id, gap_seconds
FROM ({_EVENT_SEQUENCES_SQL})
WHERE event_start_status = 'STOP' AND gap_seconds IS NOT NULL
ORDER BY rank LIMIT {LONGEST_STOPS_K}
"""

DAILY_LINE_UPTIME_SQL = f"""
WITH s AS (
  SELECT production_line_id, event_start_time AS st, event_next_time AS en, event_start_status AS status
  FROM ({_EVENT_SEQUENCES_SQL}) WHERE gap_seconds > 0
), d AS (
  SELECT production_line_id, st, en, status,
         CAST(UNNEST(generate_series(CAST(st AS DATE), CAST(en - INTERVAL 1 SECOND AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM s
)
SELECT production_line_id, day,
       CAST(SUM(CASE WHEN status IN ('START', 'ON')
                THEN date_diff('second', greatest(st, CAST(day AS TIMESTAMP)), least(en, CAST(day AS TIMESTAMP) + INTERVAL 1 DAY))
                ELSE 0 END) AS BIGINT) AS uptime_seconds,
       CAST(SUM(CASE WHEN status = 'STOP'
                THEN date_diff('second', greatest(st, CAST(day AS TIMESTAMP)), least(en, CAST(day AS TIMESTAMP) + INTERVAL 1 DAY))
                ELSE 0 END) AS BIGINT) AS downtime_seconds
FROM d GROUP BY production_line_id, day
"""

FLOOR_DAILY_TOTALS_SQL = f"""
SELECT day, CAST(SUM(uptime_seconds) AS BIGINT) AS uptime_seconds,
       CAST(SUM(downtime_seconds) AS BIGINT) AS downtime_seconds, COUNT(*) AS lines
FROM ({DAILY_LINE_UPTIME_SQL}) GROUP BY day
"""

WAREHOUSE_SCAN_SQL = f"""
SELECT f.event_key, f.production_line_id, f.status_id, s.status_name, f.event_time
FROM stored_events f JOIN status_codes s ON f.status_id = s.status_id
WHERE f.production_line_id = '{SCAN_LINE_ID}'
  AND f.event_time >= TIMESTAMP '{SCAN_FROM.isoformat(sep=" ")}'
  AND f.event_time < TIMESTAMP '{SCAN_TO.isoformat(sep=" ")}'
"""

KPI_ROWS_SQL = f"""
SELECT 'Q1' AS section, strftime(start_timestamp, '%Y-%m-%d %H:%M:%S') AS item, 'duration' AS metric,
       CAST(duration_minutes AS DOUBLE) AS minutes
FROM ({Q1_LINE_CYCLES_SQL})
UNION ALL
SELECT 'Q2', label, 'total', total_minutes FROM ({Q2_FLOOR_SUMMARY_SQL})
UNION ALL
SELECT 'Q2', label, 'in_full_cycles', in_full_cycles_minutes FROM ({Q2_FLOOR_SUMMARY_SQL})
UNION ALL
SELECT 'Q3', production_line_id, 'downtime', CAST(downtime_minutes AS DOUBLE) FROM ({Q3_TOP_DOWNTIME_SQL})
"""


def over_fact(sql: str, fact_sql: str) -> str:
    """``sql`` with the stored fact replaced by the rows of ``fact_sql``."""
    return f"WITH final_fact AS ({fact_sql}) " + sql.replace("stored_events", "final_fact")

LINE_STOP_RECOVERY_SQL = reliability.LINE_STOP_RECOVERY_SQL.format(
    counts=reliability.LINE_STOP_RECOVERY_SQL_TEMPLATE.format(sequences=_EVENT_SEQUENCES_SQL)
)
