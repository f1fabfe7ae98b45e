"""Minutes and text formats of the KPI answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorwatch.functions._col import as_col


def decimal_minutes(seconds: Column | str, scale: int) -> Column:
    """Seconds / 60 as ``decimal(18, scale)``, rounded half up."""
    exact = as_col(seconds).cast("decimal(20,0)") / F.lit(60)
    return F.round(exact, scale).cast(f"decimal(18,{scale})")


def rounded_minutes(seconds: Column | str, scale: int = 3) -> Column:
    """Seconds / 60 rounded to ``scale`` places, as a double."""
    exact = as_col(seconds).cast("decimal(20,0)") / F.lit(60)
    return F.round(exact, scale).cast("double")


def timestamp_text(ts: Column | str) -> Column:
    """A zone-less time as 'yyyy-MM-dd HH:mm:ss'."""
    return F.date_format(as_col(ts), "yyyy-MM-dd HH:mm:ss")


def minutes_label(minutes: Column | str) -> Column:
    """Decimal minutes in plain notation without trailing zeros, plus ' minutes'.

    At least one decimal digit is kept: 30.00 gives '30.0 minutes'.
    """
    text = as_col(minutes).cast("string")
    trimmed = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    plain = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    return F.concat(plain, F.lit(" minutes"))
