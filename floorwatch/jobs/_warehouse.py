from __future__ import annotations

from pyspark.sql import SparkSession

from floorwatch.session import scratch_path
from floorwatch.sources.tables import FloorTables
from floorwatch.sources.warehouse import Warehouse


def fresh_warehouse(spark: SparkSession, t: FloorTables) -> Warehouse:
    """A new warehouse whose fact and line dimension start as the stored tables."""
    wh = Warehouse(
        spark,
        scratch_path(spark, "warehouse"),
        history_fact=t.path("stored_events"),
        history_lines=t.path("known_lines"),
    )
    return wh.setup(statuses=t.statuses)
