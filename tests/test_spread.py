"""Event operators deal their rows over all shuffle partitions, also where Spark would merge these."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from floorwatch.model import LINE, TIME
from floorwatch.operators import loading, restatement, validation
from floorwatch.operators.ordinals import with_time_positions
from floorwatch.operators.sequencing import with_next_event


@pytest.fixture(scope="module")
def events(spark):
    at = F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id * 977)").alias(TIME)
    line = F.concat(F.lit("line-"), F.col("id") % 7).alias(LINE)
    return spark.range(2_000).select(line, (F.col("id") % 3 + 1).cast("tinyint").alias("status_id"), at)


@pytest.mark.parametrize("operator", [
    lambda rows: validation.duplicate_key_audit(rows.unionByName(rows)),
    lambda rows: with_time_positions(rows, TIME, [LINE, "status_id"]),
    loading.judged,
    lambda rows: with_next_event(rows, LINE, TIME),
], ids=["duplicate keys", "positions", "judged", "next event"])
def test_rows_are_dealt_over_all_partitions(spark, events, operator):
    for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
        spark.conf.set(name, -1)  # rows this few would be broadcast themselves
    try:
        found = operator(events)
        partitions = found.rdd.getNumPartitions()
    finally:
        for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
            spark.conf.unset(name)
    assert partitions == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert found.count() == 2_000


def test_restated_events_are_not_sorted_by_line(spark, events):
    """A line may have a tenth of all events; joined by line, these would meet in one task."""
    statuses = spark.createDataFrame([(1, "START"), (2, "ON"), (3, "STOP")], "status_id tinyint, status_name string")
    late = F.col("status_id") == 2
    changed = restatement.uptime_restatement(events.where(~late), events.where(late), statuses, dt.datetime(2024, 1, 20))
    assert "Join" not in changed._jdf.queryExecution().optimizedPlan().toString()
    assert changed.count() > 0
