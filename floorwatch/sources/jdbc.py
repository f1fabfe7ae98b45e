"""Warehouse tables in an external relational database, over JDBC.

Reads are split into ranges of a numeric key so that each executor fetches its
own slice; writes go out in batches from every partition.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class JdbcDatabase:
    """A database reachable at ``url`` with connection ``properties`` (user, driver, ...)."""

    url: str
    properties: dict = field(default_factory=dict)

    def write(self, df: DataFrame, table: str, mode: str = "append", column_types: str | None = None,
              batch_size: int = 10000) -> None:
        """Write ``df`` to ``table``; ``column_types`` sets DDL types when the table is created."""
        writer = df.write.mode(mode).option("batchsize", batch_size)
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, table, properties=self.properties)

    def _reader(self, spark: SparkSession, table: str):
        return (
            spark.read.format("jdbc")
            .option("url", self.url)
            .option("dbtable", table)
            .option("preferTimestampNTZ", "true")
            .options(**self.properties)
        )

    def read(self, spark: SparkSession, table: str, split_column: str | None = None,
             partitions: int = 8) -> DataFrame:
        """Read ``table``; with ``split_column`` the read is cut into ``partitions`` key ranges.

        Time columns come back zone-less, as they were written.
        """
        if split_column is None:
            return self._reader(spark, table).load()
        bounds = self._reader(
            spark, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) bounds"
        ).load().first()
        if bounds is None or bounds[0] is None:
            return self._reader(spark, table).load()
        return (
            self._reader(spark, table)
            .option("partitionColumn", split_column)
            .option("lowerBound", str(int(bounds[0])))
            .option("upperBound", str(int(bounds[1]) + 1))
            .option("numPartitions", str(partitions))
            .load()
        )


# Column types of the warehouse tables in the database (statuses use SMALLINT,
# which every JDBC database accepts).
FACT_COLUMN_TYPES = "production_line_id VARCHAR(10), event_time TIMESTAMP"
LINE_COLUMN_TYPES = "production_line_id VARCHAR(10)"
STATUS_COLUMN_TYPES = "status_name VARCHAR(6)"


def export_tables(db: JdbcDatabase, fact: DataFrame, lines: DataFrame, statuses: DataFrame,
                  prefix: str = "") -> None:
    """Append the fact and both dimensions to database tables."""
    db.write(statuses.selectExpr("CAST(status_id AS SMALLINT) AS status_id", "status_name"),
             f"{prefix}dim_status", column_types=STATUS_COLUMN_TYPES)
    db.write(lines.select("production_line_id"), f"{prefix}dim_line", column_types=LINE_COLUMN_TYPES)
    db.write(
        fact.selectExpr("event_key", "production_line_id", "CAST(status_id AS SMALLINT) AS status_id",
                        "event_time"),
        f"{prefix}fact_events",
        column_types=FACT_COLUMN_TYPES,
    )


def import_fact(db: JdbcDatabase, spark: SparkSession, prefix: str = "", partitions: int = 8) -> DataFrame:
    """The fact table read back with warehouse types, split by ``event_key``."""
    df = db.read(spark, f"{prefix}fact_events", split_column="event_key", partitions=partitions)
    return df.selectExpr(
        "CAST(event_key AS BIGINT) AS event_key",
        "production_line_id",
        "CAST(status_id AS TINYINT) AS status_id",
        "CAST(event_time AS TIMESTAMP_NTZ) AS event_time",
    )
