"""Jobs that load the raw log into a warehouse whose fact starts as the stored one.

Each job builds a fresh warehouse under the session's checkpoint folder, with the
stored fact and line dimension as its read-only history, and returns what it
wrote, read back from the warehouse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwatch.jobs import analytics, ingest
from floorwatch.jobs._warehouse import fresh_warehouse
from floorwatch.functions.status import status_encode
from floorwatch.model import LINE, TIME
from floorwatch.operators import history, loading, restatement, validation
from floorwatch.plans import load as load_plan
from floorwatch.plans import replay, report
from floorwatch.plans.archive import archive_events
from floorwatch.plans.repair import run_repair_load
from floorwatch.session import ensure_checkpoint_dir, pin, scratch_path
from floorwatch.sources import raw_log
from floorwatch.sources.quarantine import read_quarantine, write_quarantine
from floorwatch.sources.tables import FloorTables
from floorwatch.sources.warehouse import Warehouse



def _setup(spark: SparkSession, tables_dir: str):
    ensure_checkpoint_dir(spark)
    t = FloorTables(spark, tables_dir)
    raw = raw_log.read_raw_log(spark, t.path("line_events_raw"))  # a missing column fails before any write
    return t, fresh_warehouse(spark, t), raw


def _load(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    _, wh, raw = _setup(spark, tables_dir)
    return load_plan.run_load(wh, raw, mode=mode).appended


def incremental_event_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, "global")


def incremental_event_load_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, "per_line")


def incremental_event_load_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, "key")


def surrogate_key_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys a global load would give its rows: dense, after the stored maximum."""
    _, wh, raw = _setup(spark, tables_dir)
    plan = load_plan.plan_load(wh, raw, "global")
    keyed = loading.assign_event_keys(pin(plan.accepted, "accepted"), plan.max_key + 1)
    return keyed.select("event_key", LINE, "status_id", TIME)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of one global load of the whole raw log, judged without writing."""
    _, wh, raw = _setup(spark, tables_dir)
    plan = load_plan.plan_load(wh, raw, "global")
    flags = validation.validity_split(raw).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if("is_clean").cast("long").alias("clean_rows"),
        F.count_if(~F.col("is_clean")).cast("long").alias("quarantined_rows"),
    )
    # Accepted repeats load once, rejected ones all count; grouping keeps the judging's partitioning.
    loads = F.col("error_reason").isNull()
    outcome = plan.judged.groupBy(LINE, TIME, "status_id", "error_reason").agg(F.count(F.lit(1)).alias("repeats")).agg(
        F.count_if(loads).cast("long").alias("loaded_rows"),
        F.coalesce(F.sum(F.when(~loads, F.col("repeats"))), F.lit(0)).cast("long").alias("rejected_rows"),
    )
    return flags.crossJoin(plan.new_lines.agg(F.count(F.lit(1)).alias("new_lines"))).crossJoin(outcome)


def load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates a global load refuses, with the reason; recorded in the reject table."""
    _, wh, raw = _setup(spark, tables_dir)
    plan = load_plan.plan_load(wh, raw, "global")
    run_time = dt.datetime.now().replace(microsecond=0)
    wh.append_rejects(load_plan.load_reject_rows(plan.rejected, run_time, wh.max_reject_key()))
    return wh.rejects().select(
        LINE,
        status_encode("status_name").alias("status_id"),
        TIME,
        "error_reason",
    )


def reject_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined raw rows appended to the reject table; read back from it."""
    _, wh, raw = _setup(spark, tables_dir)
    run_time = dt.datetime.now().replace(microsecond=0)
    wh.append_rejects(validation.reject_events(raw, run_time, key_offset=wh.max_reject_key()))
    return wh.rejects()


def validate_only_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check and split the batch and write its quarantine; no warehouse table changes."""
    ensure_checkpoint_dir(spark)
    t = FloorTables(spark, tables_dir)
    raw = raw_log.read_raw_log(spark, t.path("line_events_raw"))
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))  # no setup: no table is created
    load_plan.run_load(wh, raw, mode="global", load_data=False)
    return validation.quarantined_events(raw)


QUARANTINE_COLUMNS = ["production_line_id", "status_name", "event_time", "status_id", "raw_timestamp", "note"]


def quarantine_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the batch's quarantined rows as the quarantine folder's content; read them back."""
    _, wh, raw = _setup(spark, tables_dir)
    bad = validation.quarantined_events(raw).select(*QUARANTINE_COLUMNS)
    write_quarantine(bad, wh.quarantine_path)
    return read_quarantine(spark, wh.quarantine_path, QUARANTINE_COLUMNS)


def line_dimension_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the batch's new line ids; return the dimension with which ids are new."""
    _, wh, raw = _setup(spark, tables_dir)
    fresh = loading.new_lines(validation.clean_events(raw), wh.lines()).checkpoint(eager=True)
    wh.append_lines(fresh)
    flagged = fresh.select(LINE, F.lit(True).alias("is_new"))
    return wh.lines().join(flagged, LINE, "left").select(
        LINE, F.coalesce(F.col("is_new"), F.lit(False)).alias("is_new")
    )


def kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the KPI report over the stored fact as the current report; read it back."""
    t, wh, _ = _setup(spark, tables_dir)
    return report.write_kpi_report(wh, t.fact, t.statuses)


def floor_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set up, load the whole raw log (global rule), then report over the loaded fact."""
    t = FloorTables(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    return report.floor_report_run(
        spark,
        root=fresh_warehouse(spark, t).root,
        raw_path=t.path("line_events_raw"),
        history_fact=t.path("stored_events"),
        history_lines=t.path("known_lines"),
        statuses=t.statuses,
    )


def delivery_replay_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, wh, raw = _setup(spark, tables_dir)
    return replay.replay_deliveries(wh, raw, mode="global")


def delivery_replay_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, wh, raw = _setup(spark, tables_dir)
    return replay.replay_deliveries(wh, raw, mode="key")


def report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the deliveries one after another; return the floor's totals as they stood after each."""
    t, wh, raw = _setup(spark, tables_dir)
    appended = replay.replay_deliveries(wh, raw, mode="key")
    return history.report_history(t.fact, appended, t.statuses, raw)


def uptime_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported line days that change once the whole raw log is loaded by key."""
    t, wh, raw = _setup(spark, tables_dir)
    loaded = load_plan.run_load(wh, raw, mode="key")
    return restatement.uptime_restatement(t.fact, loaded.appended, t.statuses, loaded.mark)


def warehouse_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reset the warehouse and load the whole raw log into the empty tables; return the fact."""
    t, wh, raw = _setup(spark, tables_dir)
    wh.setup(t.statuses, reset=True)
    load_plan.run_load(wh, raw, mode="global")
    return wh.fact()


def quarantine_repair_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw log by key, then its badly written rows once repaired; return what these added."""
    _, wh, raw = _setup(spark, tables_dir)
    return run_repair_load(wh, raw)


#: Events that no total since then needs are archived.
ARCHIVE_BEFORE = dt.datetime(2024, 1, 1)


def fact_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the stored events that nothing since the cutoff needs; return the summary per line."""
    ensure_checkpoint_dir(spark)
    return archive_events(fresh_warehouse(spark, FloorTables(spark, tables_dir)), ARCHIVE_BEFORE)


# ---- Reference SQL (DuckDB, over the four tables as views) for the jobs above ----

_CLEAN = validation.CLEAN_EVENTS_SQL
_MAX_KEY = "(SELECT COALESCE(MAX(event_key), 0) FROM stored_events)"
_MARK = "(SELECT MAX(event_time) FROM stored_events)"

_GLOBAL_CANDIDATES = f"""
SELECT production_line_id, status_id, event_time FROM ({_CLEAN})
WHERE event_time > {_MARK} OR {_MARK} IS NULL
"""

_PER_LINE_CANDIDATES = f"""
SELECT c.production_line_id, c.status_id, c.event_time
FROM ({_CLEAN}) c
LEFT JOIN (SELECT production_line_id, MAX(event_time) AS m FROM stored_events GROUP BY 1) l
  ON c.production_line_id = l.production_line_id
WHERE l.m IS NULL OR c.event_time > l.m
"""

_KEY_CANDIDATES = f"""
SELECT c.production_line_id, c.status_id, c.event_time FROM ({_CLEAN}) c
WHERE NOT EXISTS (SELECT 1 FROM stored_events f
                  WHERE f.production_line_id = c.production_line_id AND f.event_time = c.event_time)
"""


def _judged_sql(candidates: str) -> str:
    return f"""
SELECT production_line_id, status_id, event_time,
       CASE WHEN length(production_line_id) > 10 THEN 'line_id_too_long'
            WHEN MIN(status_id) OVER k <> MAX(status_id) OVER k THEN 'conflicting_key' END AS error_reason
FROM ({candidates})
WINDOW k AS (PARTITION BY production_line_id, event_time)
"""


def _appended_sql(candidates: str) -> str:
    return f"""
SELECT {_MAX_KEY} + ROW_NUMBER() OVER (ORDER BY event_time, production_line_id) AS event_key,
       production_line_id, status_id, event_time
FROM (SELECT DISTINCT production_line_id, status_id, event_time
      FROM ({_judged_sql(candidates)}) WHERE error_reason IS NULL)
"""


INCREMENTAL_EVENT_LOAD_SQL = _appended_sql(_GLOBAL_CANDIDATES)
INCREMENTAL_EVENT_LOAD_PER_LINE_SQL = _appended_sql(_PER_LINE_CANDIDATES)
INCREMENTAL_EVENT_LOAD_BY_KEY_SQL = _appended_sql(_KEY_CANDIDATES)
SURROGATE_KEY_ASSIGN_SQL = INCREMENTAL_EVENT_LOAD_SQL

LOAD_REJECTS_SQL = f"""
SELECT production_line_id, status_id, event_time, error_reason
FROM ({_judged_sql(_GLOBAL_CANDIDATES)}) WHERE error_reason IS NOT NULL
"""

_NEW_LINES = f"""
SELECT DISTINCT production_line_id FROM ({_CLEAN})
WHERE length(production_line_id) <= 10
  AND production_line_id NOT IN (SELECT production_line_id FROM known_lines)
"""

LOAD_AUDIT_SQL = f"""
SELECT (SELECT COUNT(*) FROM line_events_raw) AS raw_rows,
       (SELECT COUNT(*) FROM ({_CLEAN})) AS clean_rows,
       (SELECT COUNT(*) FROM ({validation.QUARANTINED_EVENTS_SQL})) AS quarantined_rows,
       (SELECT COUNT(*) FROM ({_NEW_LINES})) AS new_lines,
       (SELECT COUNT(*) FROM ({INCREMENTAL_EVENT_LOAD_SQL})) AS loaded_rows,
       (SELECT COUNT(*) FROM ({LOAD_REJECTS_SQL})) AS rejected_rows
"""

LINE_DIMENSION_UPSERT_SQL = f"""
SELECT production_line_id, FALSE AS is_new FROM known_lines
UNION ALL
SELECT production_line_id, TRUE AS is_new FROM ({_NEW_LINES})
"""

VALIDATE_ONLY_RUN_SQL = validation.QUARANTINED_EVENTS_SQL

QUARANTINE_SINK_SQL = f"""
SELECT production_line_id, status_name, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS event_time,
       CAST(status_id AS VARCHAR) AS status_id, raw_timestamp, note
FROM ({validation.QUARANTINED_EVENTS_SQL})
"""

# Valid rows of every delivery: clean, storable, one status per (line, time) within
# the delivery, exact repeats once.
_DELIVERY_VALID = f"""
SELECT DISTINCT delivery_date, production_line_id, status_id, event_time FROM (
  SELECT delivery_date, production_line_id, status_id, event_time,
         MIN(status_id) OVER k AS lo, MAX(status_id) OVER k AS hi
  FROM (SELECT delivery_date, production_line_id, {validation.STATUS_ID_SQL} AS status_id,
               ({validation.STRICT_TIME_SQL}) AS event_time
        FROM line_events_raw
        WHERE {validation.LINE_PRESENT_SQL} AND {validation.STATUS_ID_SQL} IS NOT NULL
          AND ({validation.STRICT_TIME_SQL}) IS NOT NULL)
  WINDOW k AS (PARTITION BY delivery_date, production_line_id, event_time)
) WHERE lo = hi AND length(production_line_id) <= 10
"""

DELIVERY_REPLAY_RESTART_SQL = f"""
WITH v AS ({_DELIVERY_VALID}),
fresh AS (
  SELECT v.* FROM v WHERE NOT EXISTS (
    SELECT 1 FROM stored_events f WHERE f.production_line_id = v.production_line_id AND f.event_time = v.event_time)
),
firsts AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY production_line_id, event_time ORDER BY delivery_date) AS n FROM fresh
)
SELECT {_MAX_KEY} + ROW_NUMBER() OVER (ORDER BY delivery_date, event_time, production_line_id) AS event_key,
       production_line_id, status_id, event_time, delivery_date
FROM firsts WHERE n = 1
"""

DELIVERY_REPLAY_GLOBAL_SQL = f"""
WITH v AS ({_DELIVERY_VALID}),
per_day AS (SELECT delivery_date, MAX(event_time) AS latest FROM v GROUP BY delivery_date),
marks AS (
  SELECT delivery_date,
         CASE WHEN prev IS NULL THEN {_MARK}
              WHEN {_MARK} IS NULL THEN prev
              ELSE greatest(prev, {_MARK}) END AS mark
  FROM (SELECT delivery_date, MAX(latest) OVER (ORDER BY delivery_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
        FROM per_day)
)
SELECT {_MAX_KEY} + ROW_NUMBER() OVER (ORDER BY v.delivery_date, v.event_time, v.production_line_id) AS event_key,
       v.production_line_id, v.status_id, v.event_time, v.delivery_date
FROM v JOIN marks m USING (delivery_date)
WHERE m.mark IS NULL OR v.event_time > m.mark
"""

REPORT_HISTORY_SQL = f"""
WITH appended AS ({DELIVERY_REPLAY_RESTART_SQL}),
events AS (
  SELECT production_line_id, status_id, event_time, NULL::DATE AS arrived FROM stored_events
  UNION ALL SELECT production_line_id, status_id, event_time, delivery_date FROM appended),
facts AS (
  SELECT d.delivery_date, e.* FROM (SELECT DISTINCT delivery_date FROM line_events_raw) d
  JOIN events e ON e.arrived IS NULL OR e.arrived <= d.delivery_date),
gaps AS (
  SELECT delivery_date, production_line_id, status_name,
         date_diff('second', event_time, LEAD(event_time) OVER (PARTITION BY delivery_date, production_line_id ORDER BY event_time)) AS gap
  FROM facts JOIN status_codes USING (status_id)),
lines AS (
  SELECT delivery_date, production_line_id, SUM(CASE WHEN status_name IN ('START', 'ON') THEN gap ELSE 0 END) AS up,
         SUM(CASE WHEN status_name = 'STOP' THEN gap ELSE 0 END) AS down
  FROM gaps GROUP BY 1, 2),
floors AS (SELECT delivery_date, SUM(up) AS up, SUM(down) AS down FROM lines GROUP BY 1),
tops AS (
  SELECT * FROM lines QUALIFY ROW_NUMBER() OVER (PARTITION BY delivery_date ORDER BY down DESC NULLS LAST, production_line_id) = 1),
bounds AS (
  SELECT delivery_date, event_time, LEAD(event_time) OVER w AS next_time, LEAD(status_id) OVER w AS next_status
  FROM facts WHERE status_id IN (1, 3) WINDOW w AS (PARTITION BY delivery_date, production_line_id ORDER BY event_time)),
cycles AS (
  SELECT delivery_date, SUM(date_diff('second', event_time, next_time)) AS seconds FROM bounds WHERE next_status = 3 GROUP BY 1),
added AS (SELECT delivery_date, COUNT(*) AS n FROM appended GROUP BY 1)
SELECT d.delivery_date, COALESCE(added.n, 0) AS appended_rows, CAST(floors.up AS BIGINT) AS uptime_seconds,
       CAST(floors.down AS BIGINT) AS downtime_seconds, CAST(cycles.seconds AS BIGINT) AS cycle_seconds,
       tops.production_line_id AS top_line, CAST(tops.down AS BIGINT) AS top_downtime_seconds
FROM (SELECT DISTINCT delivery_date FROM line_events_raw) d
LEFT JOIN added USING (delivery_date) LEFT JOIN floors USING (delivery_date)
LEFT JOIN cycles USING (delivery_date) LEFT JOIN tops USING (delivery_date)
"""

_FACT_AFTER_GLOBAL_LOAD = f"""
SELECT event_key, production_line_id, status_id, event_time FROM stored_events
UNION ALL
SELECT event_key, production_line_id, status_id, event_time FROM ({INCREMENTAL_EVENT_LOAD_SQL})
"""

KPI_REPORT_SQL = analytics.KPI_ROWS_SQL

FLOOR_REPORT_RUN_SQL = analytics.over_fact(analytics.KPI_ROWS_SQL, _FACT_AFTER_GLOBAL_LOAD)

WAREHOUSE_REBUILD_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY event_time, production_line_id) AS event_key, production_line_id, status_id, event_time
FROM (SELECT DISTINCT production_line_id, status_id, event_time FROM ({_judged_sql(_CLEAN)}) WHERE error_reason IS NULL)
"""

_FACT_AFTER_KEY_LOAD = f"""
SELECT event_key, production_line_id, status_id, event_time FROM stored_events
UNION ALL
SELECT event_key, production_line_id, status_id, event_time FROM ({INCREMENTAL_EVENT_LOAD_BY_KEY_SQL})
"""

UPTIME_RESTATEMENT_SQL = f"""
SELECT * FROM (
  SELECT COALESCE(o.production_line_id, n.production_line_id) AS production_line_id, COALESCE(o.day, n.day) AS day,
         COALESCE(o.uptime_seconds, 0) AS old_uptime_seconds, COALESCE(n.uptime_seconds, 0) AS new_uptime_seconds,
         COALESCE(o.downtime_seconds, 0) AS old_downtime_seconds, COALESCE(n.downtime_seconds, 0) AS new_downtime_seconds
  FROM ({analytics.DAILY_LINE_UPTIME_SQL}) o
  FULL JOIN ({analytics.over_fact(f"SELECT * FROM ({analytics.DAILY_LINE_UPTIME_SQL})", _FACT_AFTER_KEY_LOAD)}) n
    ON o.production_line_id = n.production_line_id AND o.day = n.day)
WHERE (old_uptime_seconds <> new_uptime_seconds OR old_downtime_seconds <> new_downtime_seconds)
  AND day <= (SELECT CAST(MAX(event_time) AS DATE) FROM stored_events)
"""

_REPAIRED = f"""
SELECT production_line_id, status_id, event_time FROM (
  SELECT production_line_id, ({ingest.LENIENT_TIME_SQL}) AS event_time,
         CAST(CASE trim(translate(status, 'abcdefghijklmnopqrstuvwxyzＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ',
                                   'ABCDEFGHIJKLMNOPQRSTUVWXYZABCDEFGHIJKLMNOPQRSTUVWXYZABCDEFGHIJKLMNOPQRSTUVWXYZ'), ' ')
              WHEN 'START' THEN 1 WHEN 'ON' THEN 2 WHEN 'STOP' THEN 3 END AS TINYINT) AS status_id
  FROM line_events_raw
  WHERE {validation.LINE_PRESENT_SQL}
    AND ({validation.STATUS_ID_SQL} IS NULL OR ({validation.STRICT_TIME_SQL}) IS NULL)) r
WHERE status_id IS NOT NULL AND event_time IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_events f WHERE f.production_line_id = r.production_line_id AND f.event_time = r.event_time)
  AND NOT EXISTS (SELECT 1 FROM ({_CLEAN}) c WHERE c.production_line_id = r.production_line_id AND c.event_time = r.event_time)
"""

QUARANTINE_REPAIR_LOAD_SQL = f"""
SELECT (SELECT COALESCE(MAX(event_key), 0) FROM ({_FACT_AFTER_KEY_LOAD}))
         + ROW_NUMBER() OVER (ORDER BY event_time, production_line_id) AS event_key,
       production_line_id, status_id, event_time
FROM (SELECT DISTINCT production_line_id, status_id, event_time FROM ({_judged_sql(_REPAIRED)}) WHERE error_reason IS NULL)
"""

FACT_ARCHIVE_SQL = f"""
WITH kept AS (
  SELECT production_line_id, COALESCE(
           MAX(event_time) FILTER (WHERE event_time < TIMESTAMP '2024-01-01' AND status_id IN (1, 3)),
           MAX(event_time) FILTER (WHERE event_time < TIMESTAMP '2024-01-01'), MIN(event_time)) AS retained_from
  FROM stored_events GROUP BY 1),
events AS (
  SELECT production_line_id, COUNT(*) FILTER (WHERE event_time < retained_from) AS archived_events,
         COUNT(*) FILTER (WHERE event_time >= retained_from) AS retained_events
  FROM stored_events JOIN kept USING (production_line_id) GROUP BY 1),
states AS (
  SELECT production_line_id, SUM(uptime_seconds) AS up, SUM(downtime_seconds) AS down
  FROM ({analytics.intervals.EVENT_STATE_TIME_SQL}) JOIN kept USING (production_line_id)
  WHERE event_start_time < retained_from GROUP BY 1),
cycles AS (
  SELECT production_line_id, COUNT(*) AS n, SUM(duration_seconds) AS seconds
  FROM ({analytics.cycles.CYCLE_DURATIONS_SQL}) JOIN kept USING (production_line_id)
  WHERE start_timestamp < retained_from GROUP BY 1)
SELECT production_line_id, retained_from, archived_events, retained_events,
       CAST(COALESCE(up, 0) AS BIGINT) AS archived_uptime_seconds, CAST(COALESCE(down, 0) AS BIGINT) AS archived_downtime_seconds,
       COALESCE(n, 0) AS archived_cycles, CAST(COALESCE(seconds, 0) AS BIGINT) AS archived_cycle_seconds
FROM kept JOIN events USING (production_line_id) LEFT JOIN states USING (production_line_id) LEFT JOIN cycles USING (production_line_id)
"""
