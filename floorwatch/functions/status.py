"""Exact mapping of raw status text to status codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorwatch.functions._col import as_col
from floorwatch.model import STATUS_CODES


def status_encode(text: Column | str, codes: dict[str, int] = STATUS_CODES) -> Column:
    """Status code of the exact text, case-sensitive and untrimmed; else null."""
    t = as_col(text)
    expr = None
    for name, code in codes.items():
        cond = t == F.lit(name)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("tinyint")
