"""Raw status logs: read every column as text, bound by name, and check headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwatch.model import REQUIRED_RAW_COLUMNS

RENAMES = {"status": "status_name", "timestamp": "event_time"}


class MissingColumnError(ValueError):
    """A raw batch lacks a required column."""


def check_required_columns(columns, required=REQUIRED_RAW_COLUMNS) -> None:
    """Raise naming the first required column that is absent (exact, case-sensitive)."""
    present = set(columns)
    for name in required:
        if name not in present:
            raise MissingColumnError(f"raw batch is missing required column '{name}'")


def required_columns_report(raw: DataFrame, required=REQUIRED_RAW_COLUMNS) -> DataFrame:
    """One row per required column with whether it is present; raises when any is absent."""
    check_required_columns(raw.columns, required)
    spark = raw.sparkSession
    present = set(raw.columns)
    return spark.createDataFrame(
        [(name, name in present) for name in required], "column_name string, present boolean"
    )


def read_raw_log(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = False) -> DataFrame:
    """Read a raw status log with required columns first, then the rest as delivered.

    Columns bind by name.  Text columns stay exactly as stored: no trimming, no
    case change, and no token turns into null.  ``fmt="csv"`` reads a headed text
    file with every column as a string and no type inference; an unquoted empty
    field is the only null there.  ``multi_line`` accepts line breaks inside quoted fields, at
    the price of one task per file.  A missing path or required column raises.
    """
    if fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("multiLine", multi_line)
            .option("escape", '"')
            .csv(path)
        )
    else:
        df = spark.read.format(fmt).load(path)
    return bind_raw_columns(df)


def bind_raw_columns(df: DataFrame) -> DataFrame:
    """Put the required columns first, by name, keeping every other column after them."""
    check_required_columns(df.columns)
    text = [F.col(c).cast("string").alias(c) for c in REQUIRED_RAW_COLUMNS]
    rest = [F.col(c) for c in df.columns if c not in REQUIRED_RAW_COLUMNS]
    return df.select(*text, *rest)


def rename_project(raw: DataFrame) -> DataFrame:
    """Warehouse names for the three loaded raw columns; everything else dropped."""
    check_required_columns(raw.columns)
    return raw.select(
        F.col("production_line_id"),
        F.col("status").alias(RENAMES["status"]),
        F.col("timestamp").alias(RENAMES["timestamp"]),
    )
