"""The three floor questions and the league tables around them.

Q1: start, stop and length of each completed cycle of one line.
Q2: running and stopped time of the whole floor, in total and within full cycles.
Q3: the line with the most downtime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorwatch.functions.format import decimal_minutes, minutes_label, rounded_minutes, timestamp_text
from floorwatch.functions.time import seconds_between
from floorwatch.model import LINE, RUNNING_STATUS_NAMES, START, STOP, STOPPED_STATUS_NAMES, TIME
from floorwatch.operators.intervals import status_join
from floorwatch.operators.ordinals import with_positions
from floorwatch.operators.sequencing import DEFAULT_BUCKET_SECONDS, with_next_events

Q1_LINE_CYCLES_SQL = """
SELECT start_timestamp, stop_timestamp,
       CAST(ROUND(CAST(duration_seconds AS DECIMAL(20, 0)) / 60, 2) AS DECIMAL(18, 2)) AS duration_minutes
FROM ({cycles}) WHERE production_line_id = '{line_id}'
ORDER BY start_timestamp
"""

Q2_FLOOR_SUMMARY_SQL = """
SELECT 'Total Uptime' AS label,
       ROUND(CAST(t.operational_uptime_seconds AS DECIMAL(20, 0)) / 60, 3)::DOUBLE AS total_minutes,
       ROUND(CAST(c.cycle_uptime_seconds AS DECIMAL(20, 0)) / 60, 3)::DOUBLE AS in_full_cycles_minutes
FROM ({floor}) t, ({cycle_total}) c
UNION ALL
SELECT 'Total Downtime',
       ROUND(CAST(t.operational_downtime_seconds AS DECIMAL(20, 0)) / 60, 3)::DOUBLE,
       ROUND(CAST(t.operational_downtime_seconds AS DECIMAL(20, 0)) / 60, 3)::DOUBLE
FROM ({floor}) t
"""

Q3_TOP_DOWNTIME_SQL = """
SELECT production_line_id,
       CAST(ROUND(CAST(floor_downtime_seconds AS DECIMAL(20, 0)) / 60, 4) AS DECIMAL(18, 4)) AS downtime_minutes
FROM ({line_totals})
ORDER BY floor_downtime_seconds DESC NULLS LAST, production_line_id ASC
LIMIT {n}
"""

TOP_N_DOWNTIME_LINES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY floor_downtime_seconds DESC NULLS LAST, production_line_id) AS INTEGER) AS rank,
       production_line_id,
       floor_downtime_seconds AS downtime_seconds,
       CAST(ROUND(CAST(floor_downtime_seconds AS DECIMAL(20, 0)) / 60, 4) AS DECIMAL(18, 4)) AS downtime_minutes
FROM ({line_totals})
ORDER BY rank LIMIT {n}
"""

DOWNTIME_RANKING_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY floor_downtime_seconds DESC NULLS LAST, production_line_id) AS rank,
       production_line_id,
       floor_downtime_seconds AS downtime_seconds,
       total_uptime_seconds AS uptime_seconds
FROM ({line_totals})
"""


def _downtime_order():
    return [F.col("floor_downtime_seconds").desc_nulls_last(), F.col(LINE).asc()]


def q1_line_cycles(durations: DataFrame, line_id: str) -> DataFrame:
    """Q1: completed cycles of one line, in start order, with minutes to 2 places.

    ``line_id`` is compared as a value, exactly; an unknown line gives no rows.
    """
    return (
        durations.where(F.col(LINE) == F.lit(line_id))
        .select(
            "start_timestamp",
            "stop_timestamp",
            decimal_minutes("duration_seconds", 2).alias("duration_minutes"),
        )
        .orderBy("start_timestamp")
    )


def q1_report_labels(q1: DataFrame) -> DataFrame:
    """Q1 rows as report text."""
    return q1.select(
        timestamp_text("start_timestamp").alias("start_text"),
        timestamp_text("stop_timestamp").alias("stop_text"),
        minutes_label("duration_minutes").alias("duration"),
    )


def line_figures(fact: DataFrame, statuses: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per line, uptime, downtime and completed cycle seconds, from one pass over the fact.

    The pass finds each event's next event, which ends its interval, and its next START or
    STOP, which may complete its cycle.
    """
    bounds = F.col("status_id").isin(START, STOP)
    events = status_join(fact, statuses).select(LINE, TIME, "status_id", "status_name")
    followed = with_next_events(events, LINE, TIME, {"next_": F.lit(True), "bound_": bounds}, ["status_id"], bucket_seconds)
    gap, zero = seconds_between(TIME, "next_event_time"), F.lit(0).cast("long")
    side = lambda names: F.sum(F.when(F.col("status_name").isin(*names), gap).otherwise(zero)).cast("long")
    cycle = F.when(bounds & (F.col("bound_status_id") == STOP), seconds_between(TIME, "bound_event_time"))
    return followed.groupBy(LINE).agg(
        side(RUNNING_STATUS_NAMES).alias("total_uptime_seconds"),
        side(STOPPED_STATUS_NAMES).alias("floor_downtime_seconds"),
        F.sum(cycle).cast("long").alias("cycle_seconds"),
    )


def floor_figures(lines: DataFrame) -> DataFrame:
    """One row: uptime, downtime and completed cycle seconds of the whole floor."""
    return lines.agg(
        F.sum("total_uptime_seconds").cast("long").alias("operational_uptime_seconds"),
        F.sum("floor_downtime_seconds").cast("long").alias("operational_downtime_seconds"),
        F.sum("cycle_seconds").cast("long").alias("cycle_uptime_seconds"),
    )


def q2_floor_summary(floor: DataFrame) -> DataFrame:
    """Q2: uptime and downtime minutes, overall and within full cycles.

    Downtime has one figure, shown in both columns.  ``floor`` comes from :func:`floor_figures`.
    """
    return floor.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("Total Uptime").alias("label"),
                    rounded_minutes("operational_uptime_seconds").alias("total_minutes"),
                    rounded_minutes("cycle_uptime_seconds").alias("in_full_cycles_minutes"),
                ),
                F.struct(
                    F.lit("Total Downtime").alias("label"),
                    rounded_minutes("operational_downtime_seconds").alias("total_minutes"),
                    rounded_minutes("operational_downtime_seconds").alias("in_full_cycles_minutes"),
                ),
            )
        )
    )


def q3_top_downtime(line_totals: DataFrame, n: int = 1) -> DataFrame:
    """Q3: the ``n`` lines with most downtime (nulls last, ties by line id)."""
    return (
        line_totals.orderBy(*_downtime_order())
        .limit(n)
        .select(LINE, decimal_minutes("floor_downtime_seconds", 4).alias("downtime_minutes"))
    )


def top_n_downtime_lines(line_totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` lines with most downtime, ranked 1 to ``n``."""
    top = line_totals.orderBy(*_downtime_order()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*_downtime_order())).cast("int").alias("rank"),
        LINE,
        F.col("floor_downtime_seconds").alias("downtime_seconds"),
        decimal_minutes("floor_downtime_seconds", 4).alias("downtime_minutes"),
    )


def downtime_ranking(line_totals: DataFrame) -> DataFrame:
    """Every line ranked by downtime; ranks are distinct and dense."""
    ranked = with_positions(line_totals, _downtime_order(), name="rank")
    return ranked.select(
        "rank",
        LINE,
        F.col("floor_downtime_seconds").alias("downtime_seconds"),
        F.col("total_uptime_seconds").alias("uptime_seconds"),
    )


def kpi_report(q1: DataFrame, q2: DataFrame, q3: DataFrame) -> DataFrame:
    """Q1, Q2 and Q3 as one table of (section, item, metric, minutes)."""
    r1 = q1.select(
        F.lit("Q1").alias("section"),
        timestamp_text("start_timestamp").alias("item"),
        F.lit("duration").alias("metric"),
        F.col("duration_minutes").cast("double").alias("minutes"),
    )
    r2 = q2.select(
        F.lit("Q2").alias("section"),
        F.col("label").alias("item"),
        F.inline(
            F.array(
                F.struct(F.lit("total").alias("metric"), F.col("total_minutes").alias("minutes")),
                F.struct(
                    F.lit("in_full_cycles").alias("metric"),
                    F.col("in_full_cycles_minutes").alias("minutes"),
                ),
            )
        ),
    )
    r3 = q3.select(
        F.lit("Q3").alias("section"),
        F.col(LINE).alias("item"),
        F.lit("downtime").alias("metric"),
        F.col("downtime_minutes").cast("double").alias("minutes"),
    )
    return r1.unionByName(r2).unionByName(r3)
