"""The floor's input tables as stored Parquet files in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("status_codes", "shift_definitions", "known_lines", "stored_events", "line_events_raw")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class FloorTables:
    """Lazy readers of the floor tables in ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def statuses(self) -> DataFrame:
        return read_table(self.spark, self.folder, "status_codes")

    @property
    def lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, "known_lines")

    @property
    def fact(self) -> DataFrame:
        return read_table(self.spark, self.folder, "stored_events")

    @property
    def raw(self) -> DataFrame:
        return read_table(self.spark, self.folder, "line_events_raw")

    @property
    def shifts(self) -> DataFrame:
        return read_table(self.spark, self.folder, "shift_definitions")

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
