"""Which clean rows a load appends, and which it rejects.

Three candidate rules decide which clean rows a load considers:

``global``   rows strictly after the latest loaded time of any line (the mark);
``per_line`` rows strictly after their own line's latest loaded time;
``key``      rows whose (line, time) is not in the fact yet, whatever their time.

Among candidates, exact repeats count once, and every row of a (line, time) that
carries two or more statuses is rejected, as is every row whose line id does not
fit the line dimension.  Everything else is appended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorwatch.functions.lines import line_id_storable
from floorwatch.functions.time import ntz_literal
from floorwatch.model import LINE, REASON_CONFLICT, REASON_ID_TOO_LONG, TIME
from floorwatch.session import spread

MODES = ("global", "per_line", "key")


def newer_than_mark(clean: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Rows strictly later than ``mark``; all rows when there is no mark.

    The mark is a literal read once before the load, so the filter stays fixed
    while the load appends to the fact it came from.
    """
    if mark is None:
        return clean
    return clean.where(F.col(TIME) > ntz_literal(mark))


def line_marks(fact: DataFrame) -> DataFrame:
    """Each line's latest fact time, as (production_line_id, line_mark)."""
    return fact.groupBy(LINE).agg(F.max(TIME).alias("line_mark"))


def newer_than_line_marks(clean: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows strictly later than their own line's latest fact time, or of unknown lines.

    ``marks`` holds (production_line_id, line_mark), see :func:`line_marks`.
    """
    joined = clean.join(marks.withColumnRenamed("line_mark", "_line_mark"), LINE, "left")
    return joined.where(F.col("_line_mark").isNull() | (F.col(TIME) > F.col("_line_mark"))).drop(
        "_line_mark"
    )


def absent_from_fact(clean: DataFrame, fact: DataFrame, time_range=None) -> DataFrame:
    """Rows whose (line, time) the fact does not hold.

    ``time_range`` (earliest, latest) of the batch prunes the fact scan to the
    batch's span before the anti join.
    """
    keys = fact.select(LINE, TIME)
    if time_range is not None and time_range[0] is not None:
        lo, hi = time_range
        keys = keys.where(
            (F.col(TIME) >= ntz_literal(lo)) & (F.col(TIME) <= ntz_literal(hi))
        )
    return clean.join(keys, [LINE, TIME], "left_anti")


def judged(candidates: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Flag each candidate with the reason it is rejected (null when accepted).

    ``group`` adds columns (such as a delivery day) inside which conflicts are judged.
    """
    keys = [*(group or []), LINE, TIME]
    by_key = Window.partitionBy(*keys)
    conflicting = F.min("status_id").over(by_key) != F.max("status_id").over(by_key)
    reason = (
        F.when(~line_id_storable(LINE), F.lit(REASON_ID_TOO_LONG))
        .when(conflicting, F.lit(REASON_CONFLICT))
    )
    return spread(candidates, *keys).withColumn("error_reason", reason)


def accepted_rows(judged_rows: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Accepted candidates, exact repeats once."""
    cols = [*(group or []), LINE, "status_id", TIME]
    return judged_rows.where(F.col("error_reason").isNull()).select(*cols).dropDuplicates(cols)


def rejected_rows(judged_rows: DataFrame) -> DataFrame:
    """Rejected candidates with their reason, repeats kept."""
    return judged_rows.where(F.col("error_reason").isNotNull())


def new_lines(clean: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct storable clean-row line ids that the line dimension lacks."""
    ids = clean.select(LINE).where(line_id_storable(LINE)).distinct()
    return ids.join(lines.select(LINE), LINE, "left_anti")


def assign_event_keys(rows: DataFrame, first_key: int, order_first: list[str] | None = None) -> DataFrame:
    """Fact keys ``first_key``, ``first_key + 1``, ... in (event_time, line) order.

    ``order_first`` puts other columns (such as a delivery day) ahead in the order.
    Rows must be unique in (order_first, event_time, line).
    """
    from floorwatch.operators.ordinals import with_time_positions

    return with_time_positions(
        rows, TIME, [LINE], name="event_key", start=first_key, leading=order_first or ()
    )
