"""Zone-free time arithmetic and parsing of raw timestamp text.

Event times are wall-clock values without a zone (``timestamp_ntz``).  Nothing
here converts through the session time zone, so results never change with
``spark.sql.session.timeZone`` or across daylight-saving dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorwatch.functions._col import as_col

# The one accepted raw form: yyyy-MM-dd'T'HH:mm:ss, nothing before or after.
STRICT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Lenient form: 'T' or one space as separator, optional fraction of 1 to 9 digits.
LENIENT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"

SECONDS_PER_DAY = 86400


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-less time (fractions dropped)."""
    t = as_col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("long") * SECONDS_PER_DAY
        + F.hour(t) * 3600
        + F.minute(t) * 60
        + F.second(t)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``; null when either is null."""
    return epoch_seconds(end) - epoch_seconds(start)


def parse_strict(text: Column | str) -> Column:
    """Zone-less time of text that is exactly yyyy-MM-dd'T'HH:mm:ss and a real instant.

    Anything else is null: blanks around the text, a space separator, fractions,
    zone suffixes, date-only text, impossible dates such as February 30 or hour 24.
    """
    t = as_col(text)
    return F.when(t.rlike(STRICT_PATTERN), t.try_cast("timestamp_ntz"))


def parse_lenient(text: Column | str) -> Column:
    """Like :func:`parse_strict`, also accepting a space separator and a fraction.

    The fraction rounds to the nearest whole second, half up, which only depends on
    its first digit; a carry may move the time into the next minute, day or year.
    """
    t = as_col(text)
    whole = F.concat(F.substring(t, 1, 10), F.lit("T"), F.substring(t, 12, 8))
    base = whole.try_cast("timestamp_ntz")
    carry = F.substring(t, 21, 1) >= F.lit("5")
    rounded = F.when(carry, base + F.expr("INTERVAL 1 SECOND")).otherwise(base)
    return F.when(t.rlike(LENIENT_PATTERN), rounded)


def ntz_literal(value) -> Column:
    """A zone-less time literal from a Python ``datetime`` (or None).

    ``F.lit(datetime)`` makes a zoned literal whose cast depends on the session time
    zone; the text form casts to the same wall-clock time in every zone.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
