"""The KPI report and the whole floor run: setup, load, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floorwatch.operators import cycles, kpis
from floorwatch.plans.load import run_load
from floorwatch.session import pin
from floorwatch.sources.raw_log import read_raw_log
from floorwatch.sources.warehouse import Warehouse

# The line whose cycles Q1 lists, and how many lines Q3 names.
REPORT_LINE_ID = "hq-main-01"
REPORT_TOP_N = 1


def kpi_rows(fact: DataFrame, statuses: DataFrame, line_id: str = REPORT_LINE_ID, top_n: int = REPORT_TOP_N) -> DataFrame:
    """Q1, Q2 and Q3 over ``fact`` as report rows.

    Q2 and Q3 share figures per line, which one pass over the fact writes down first; Q1 reads
    only its own line.
    """
    lines = pin(kpis.line_figures(fact, statuses), "line-figures")
    q1 = kpis.q1_line_cycles(cycles.cycle_durations(fact), line_id)
    q2 = kpis.q2_floor_summary(kpis.floor_figures(lines))
    q3 = kpis.q3_top_downtime(lines, top_n)
    return kpis.kpi_report(q1, q2, q3)


def write_kpi_report(wh: Warehouse, fact: DataFrame, statuses: DataFrame, **params) -> DataFrame:
    """Publish the report as the warehouse's current report and read it back."""
    wh.write_report(kpi_rows(fact, statuses, **params))
    return wh.report()


def floor_report_run(
    spark: SparkSession,
    root: str,
    raw_path: str,
    history_fact: str | None = None,
    history_lines: str | None = None,
    statuses: DataFrame | None = None,
    raw_format: str = "parquet",
    **params,
) -> DataFrame:
    """Set up the warehouse (keeping data), load the raw batch, write the report.

    Any failure stops the run before the report is written.
    """
    wh = Warehouse(spark, root, history_fact=history_fact, history_lines=history_lines).setup(statuses)
    raw = read_raw_log(spark, raw_path, fmt=raw_format)
    run_load(wh, raw, mode="global")
    return write_kpi_report(wh, wh.fact(), wh.statuses(), **params)
