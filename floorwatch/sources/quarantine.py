"""The quarantine folder: headed text files of the rows a batch rejected.

Every column is written as text.  Nulls are written as ``\\N`` and empty strings
as a quoted empty field, so both read back as they were; blanks are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwatch.sources.versions import current_version_path, publish

NULL_TOKEN = "\\N"
CSV_WRITE_OPTIONS = {
    "header": "true",
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "quoteAll": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": NULL_TOKEN,
    "multiLine": "true",
    "escape": '"',
    "inferSchema": "false",
}


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to text (times as 'yyyy-MM-dd HH:mm:ss')."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def write_quarantine(bad: DataFrame, folder: str, partition_by: list[str] | None = None) -> str:
    """Write the rows as the folder's new content, also when there are none.

    An empty batch still writes a header-only file, so no stale file stays current.
    """
    return publish(as_text(bad), folder, fmt="csv", options=CSV_WRITE_OPTIONS, partition_by=partition_by)


def read_quarantine(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The named columns of the folder's current content, as text; a column it lacks is null."""
    path = current_version_path(spark, folder)
    schema = ", ".join(f"`{c}` string" for c in columns)
    if path is None:
        return spark.createDataFrame([], schema)
    found = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    return found.select(*[(F.col(f"`{c}`") if c in found.columns else F.lit(None).cast("string")).alias(c) for c in columns])
