"""Daily floor activity: events and an estimate of the lines reporting each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwatch.model import LINE, TIME

# Relative standard deviation of the HyperLogLog++ estimate (1%).
ACTIVE_LINES_RSD = 0.01


def approx_daily_active_lines(fact: DataFrame, rsd: float = ACTIVE_LINES_RSD) -> DataFrame:
    """Per calendar day: exact event count and an estimate of distinct active lines.

    The HyperLogLog++ sketch merges across partial aggregates, so no day's line set
    is ever gathered in one place.
    """
    return fact.groupBy(F.to_date(TIME).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.greatest(F.approx_count_distinct(LINE, rsd), F.lit(1)).cast("long").alias("active_lines_estimate"),
    )
