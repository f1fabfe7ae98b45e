"""Word rules shared by the text operators.

A word is a run of characters other than the space and the five ASCII controls from
tab to carriage return.  On UTF-8 bytes that is exactly what ``bytes.split()`` cuts at,
and ``bytes.lower()`` lower-cases A-Z only, so both work on bytes, never on ``str``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One word, as a regular expression for Spark SQL.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a text as UTF-8; none for a null."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


def word_count(text: Column) -> Column:
    """Number of words of a text column as a long; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def fold_of(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document: CRC-32 of its id as text, modulo ``folds``; -1 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1)).cast("int")
