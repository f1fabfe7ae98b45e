"""Quarantined rows that are only badly written, read the way they were meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwatch.functions._col import as_col
from floorwatch.functions.lines import line_id_present
from floorwatch.functions.status import status_encode
from floorwatch.functions.time import parse_lenient
from floorwatch.model import LINE, TIME

_CAPITALS = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
# Full-width forms lie this far above the plain letters.
_FULL_WIDTH = 0xFEE0
_WRITTEN = _CAPITALS.lower() + "".join(chr(ord(c) + _FULL_WIDTH) for c in _CAPITALS + _CAPITALS.lower())


def repaired_status(text: Column | str) -> Column:
    """Status code of text that differs from a status only in case, letter width or outer blanks."""
    return status_encode(F.trim(F.translate(as_col(text), _WRITTEN, _CAPITALS * 3)))


def repaired_events(quarantined: DataFrame) -> DataFrame:
    """The quarantined rows with ``status_id`` and ``event_time`` as repaired, and ``is_repaired``.

    ``quarantined`` holds the status and time text as delivered, in ``status_name`` and
    ``raw_timestamp``.  The line id is never changed, so a row without one is beyond repair.
    """
    return quarantined.withColumns({
        "status_id": repaired_status("status_name"),
        TIME: parse_lenient("raw_timestamp"),
    }).withColumn("is_repaired", line_id_present(LINE) & F.col("status_id").isNotNull() & F.col(TIME).isNotNull())
