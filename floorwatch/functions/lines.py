"""Line-id checks: presence in a raw row and the storage length limit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorwatch.functions._col import as_col
from floorwatch.model import MAX_LINE_ID_LENGTH, MISSING_LINE_TOKENS


def line_id_present(line: Column | str) -> Column:
    """True unless the id is null, empty or exactly 'NA' (blanks are not trimmed)."""
    c = as_col(line)
    return c.isNotNull() & ~c.isin(*MISSING_LINE_TOKENS)


def id_length(line: Column | str) -> Column:
    """Number of Unicode characters of the id, blanks included."""
    return F.length(as_col(line))


def line_id_storable(line: Column | str, max_length: int = MAX_LINE_ID_LENGTH) -> Column:
    """True when the id fits the line dimension."""
    return id_length(line) <= F.lit(max_length)
