"""Stop and recovery statistics of each line.

A stop is a change from running (START or ON) to STOP.  Mean time between stops
(MTBF) is running time per stop and mean time to recover (MTTR) is stopped time per
stop, the usual maintenance figures of a production line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwatch.model import LINE, RUNNING_STATUS_NAMES, STOP, STOPPED_STATUS_NAMES

LINE_STOP_RECOVERY_SQL_TEMPLATE = """
SELECT production_line_id,
       COUNT(*) FILTER (WHERE event_start_status IN ('START', 'ON') AND event_next_status_id = 3) AS stops,
       CAST(SUM(CASE WHEN event_start_status IN ('START', 'ON') THEN gap_seconds ELSE 0 END) AS BIGINT) AS uptime_seconds,
       CAST(SUM(CASE WHEN event_start_status = 'STOP' THEN gap_seconds ELSE 0 END) AS BIGINT) AS downtime_seconds,
       MAX(CASE WHEN event_start_status = 'STOP' THEN gap_seconds END) AS longest_stop_seconds
FROM ({sequences})
GROUP BY production_line_id
"""

LINE_STOP_RECOVERY_SQL = """
SELECT production_line_id, stops, uptime_seconds, downtime_seconds,
       CASE WHEN stops > 0 THEN uptime_seconds / stops END AS mtbf_seconds,
       CASE WHEN stops > 0 THEN downtime_seconds / stops END AS mttr_seconds,
       longest_stop_seconds
FROM ({counts})
"""


def line_stop_recovery(sequences: DataFrame) -> DataFrame:
    """Per line: stops, running and stopped seconds, MTBF, MTTR and the longest stop."""
    status = F.col("event_start_status")
    gap = F.col("gap_seconds")
    running = status.isin(*RUNNING_STATUS_NAMES)
    stopped = status.isin(*STOPPED_STATUS_NAMES)
    zero = F.lit(0).cast("long")
    per_line = sequences.groupBy(LINE).agg(
        F.count_if(running & (F.col("event_next_status_id") == F.lit(STOP))).cast("long").alias("stops"),
        F.sum(F.when(running, gap).otherwise(zero)).cast("long").alias("uptime_seconds"),
        F.sum(F.when(stopped, gap).otherwise(zero)).cast("long").alias("downtime_seconds"),
        F.max(F.when(stopped, gap)).alias("longest_stop_seconds"),
    )
    stops = F.col("stops")
    return per_line.select(
        LINE,
        "stops",
        "uptime_seconds",
        "downtime_seconds",
        F.when(stops > 0, F.col("uptime_seconds") / stops).alias("mtbf_seconds"),
        F.when(stops > 0, F.col("downtime_seconds") / stops).alias("mttr_seconds"),
        "longest_stop_seconds",
    )
