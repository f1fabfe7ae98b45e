"""The star schema as Parquet folders: fact, line and status dimensions, rejects.

The fact starts from an optional read-only history (facts loaded before this
warehouse existed, such as an existing ``stored_events`` table) and grows by
appends into the warehouse's own folder; the line dimension works the same way.
Readers see the union.  Nothing is ever deleted: replaced tables (quarantine,
report) are versioned, see :mod:`floorwatch.sources.versions`, and a reset makes a
new generation of all tables in empty folders, without the earlier loads, while the
old generation stays on disk unread.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from floorwatch.model import (
    APPENDED_FACT_SCHEMA,
    FACT_COLUMNS,
    FACT_SCHEMA,
    LINE,
    LINE_SCHEMA,
    REJECT_SCHEMA,
    REPORT_SCHEMA,
    STATUS_CODES,
    STATUS_SCHEMA,
    TIME,
)
from floorwatch.operators.archiving import SUMMARY_SCHEMA
from floorwatch.sources import fs
from floorwatch.sources.versions import committed_version_paths, current_version_path, new_version_path, publish

PROGRESS_SCHEMA = "delivery_date date, load_id string, finished_at timestamp_ntz"
# Stored reject rows also record the delivery that brought them (null for plain loads).
STORED_REJECT_SCHEMA = StructType(REJECT_SCHEMA.fields + [StructField("delivery_date", DateType())])
# One row per load (and one for the read-only history): the latest event time and the
# largest fact key the fact holds once that load's rows are in.
LOAD_LOG_SCHEMA = "load_id string, mark timestamp_ntz, max_key bigint"
HISTORY_LOAD_ID = "history"
# One row per line and load: the line's latest event time among that load's rows.
LINE_MARKS_SCHEMA = "production_line_id string, mark timestamp_ntz, load_id string"


@dataclass
class Warehouse:
    """A warehouse rooted at ``root``; ``history_*`` are read-only earlier loads.

    A warehouse that was reset opens at its newest generation, which has no history.
    """

    spark: SparkSession
    root: str
    history_fact: str | None = None
    history_lines: str | None = None

    def __post_init__(self) -> None:
        self._home = self.root.rstrip("/")
        newest = current_version_path(self.spark, f"{self._home}/generations")
        if newest:
            self._open_generation(newest)

    def _open_generation(self, folder: str) -> None:
        self._home, self.history_fact, self.history_lines = folder, None, None

    # ---- locations -------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self._home}/{name}"

    @property
    def quarantine_path(self) -> str:
        return self.path("quarantine")

    @property
    def report_path(self) -> str:
        return self.path("report")

    @property
    def current_quarantine(self) -> str | None:
        """Folder of the latest quarantine alone, for any reader of headed text files."""
        return current_version_path(self.spark, self.quarantine_path)

    @property
    def current_report(self) -> str | None:
        """Folder of the latest report alone, for any reader of Parquet."""
        return current_version_path(self.spark, self.report_path)

    # ---- setup -----------------------------------------------------------
    def setup(self, statuses: DataFrame | None = None, reset: bool = False) -> "Warehouse":
        """Create missing tables and seed the status dimension once; keeps existing data.

        ``reset`` starts over with empty tables instead.  They count once all of them exist, so a
        reset that fails half-way leaves the warehouse as it was.
        """
        if reset:
            was = self._home, self.history_fact, self.history_lines
            self._open_generation(new_version_path(f"{self.root.rstrip('/')}/generations"))
            try:
                self._create(statuses)
                fs.write_text(self.spark, self.path("_SUCCESS"), "")
            except BaseException:
                self._home, self.history_fact, self.history_lines = was
                raise
        else:
            self._create(statuses)
        self.register_views()
        return self

    def _create(self, statuses: DataFrame | None) -> None:
        for name in ("fact", "lines", "statuses", "rejects", "quarantine", "report", "progress", "load_log",
                     "line_marks"):
            fs.mkdirs(self.spark, self.path(name))
        if not fs.has_data_files(self.spark, self.path("statuses")):
            seed = statuses
            if seed is None:
                seed = self.spark.createDataFrame(
                    [(code, name) for name, code in STATUS_CODES.items()], STATUS_SCHEMA
                )
            seed.select(
                F.col("status_id").cast("tinyint"), F.col("status_name").cast("string")
            ).coalesce(1).write.mode("append").parquet(self.path("statuses"))

    def register_views(self, prefix: str = "") -> None:
        """Session views of the tables and of the analytics built on them."""
        from floorwatch.operators import cycles, intervals

        fact, statuses = self.fact(), self.statuses()
        seq = intervals.event_sequences(fact, statuses)
        views = {
            "fact_events": fact,
            "dim_status": statuses,
            "dim_line": self.lines(),
            "reject_events": self.rejects(),
            "cycle_pairs": cycles.cycle_pairs(fact),
            "cycle_durations": cycles.cycle_durations(fact),
            "event_sequences": seq,
            "line_uptime_downtime": intervals.line_uptime_downtime(intervals.event_state_time(seq)),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(prefix + name)

    # ---- reads -----------------------------------------------------------
    def _read(self, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def appended_fact(self) -> DataFrame:
        """Rows this warehouse appended, with the load and delivery that brought them."""
        return self._read("fact", APPENDED_FACT_SCHEMA)

    def fact(self) -> DataFrame:
        appended, older = self.appended_fact(), self.history_fact
        archived = current_version_path(self.spark, self.path("archive"))
        if archived:
            # What an archiving run retained stands for the history and the loads it covered.
            covered = [r[0] for r in self.spark.read.schema("load_id string").parquet(f"{archived}/loads").collect()]
            appended, older = appended.where(~F.col("load_id").isin(*covered)), f"{archived}/retained"
        appended = appended.select(*FACT_COLUMNS)
        if older is None:
            return appended
        history = self.spark.read.parquet(older).select(
            *[F.col(f.name).cast(f.dataType) for f in FACT_SCHEMA.fields]
        )
        return history.unionByName(appended)

    def archived_events(self) -> DataFrame | None:
        """Events moved out of the fact, unchanged, by all archiving runs; None without any."""
        runs = [f"{v}/events" for v in committed_version_paths(self.spark, self.path("archive"))]
        return self.spark.read.schema(FACT_SCHEMA).parquet(*runs) if runs else None

    def archive_summary(self) -> DataFrame | None:
        """Per line, what the archived events add to its totals; None before the first archiving run."""
        newest = current_version_path(self.spark, self.path("archive"))
        return self.spark.read.schema(SUMMARY_SCHEMA).parquet(f"{newest}/summary") if newest else None

    def every_event(self) -> DataFrame:
        """The fact with the archived events: all that must not be loaded again."""
        archived = self.archived_events()
        return self.fact() if archived is None else self.fact().unionByName(archived)

    def lines(self) -> DataFrame:
        appended = self._read("lines", LINE_SCHEMA)
        if self.history_lines is None:
            return appended
        return self.spark.read.parquet(self.history_lines).select(LINE).unionByName(appended)

    def statuses(self) -> DataFrame:
        return self._read("statuses", STATUS_SCHEMA)

    def rejects(self) -> DataFrame:
        return self._read("rejects", STORED_REJECT_SCHEMA).select(*REJECT_SCHEMA.fieldNames())

    def reject_deliveries(self) -> DataFrame:
        """Delivery days whose reject rows are already in the reject table."""
        stored = self._read("rejects", STORED_REJECT_SCHEMA)
        return stored.where(F.col("delivery_date").isNotNull()).select("delivery_date").distinct()

    def report(self) -> DataFrame:
        path = current_version_path(self.spark, self.report_path)
        if path is None:
            return self.spark.createDataFrame([], REPORT_SCHEMA)
        return self.spark.read.schema(REPORT_SCHEMA).parquet(path)

    def progress(self) -> DataFrame:
        return self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.path("progress"))

    # ---- scalar reads, pinned before a load writes -----------------------------
    def high_water_mark(self) -> dt.datetime | None:
        return self.mark_and_max_key()[0]

    def max_event_key(self) -> int:
        return self.mark_and_max_key()[1]

    def mark_and_max_key(self) -> tuple[dt.datetime | None, int]:
        """The latest loaded time and the largest fact key.

        Read from the load log, which holds one small row per load (so it is read
        whole), instead of scanning the fact.  The history is scanned once and logged.  Loads whose fact rows were
        written but not yet logged (a stop between the two writes) are found by listing
        the fact's load folders, and only those folders are scanned.
        """
        entries = [(r[0], r[1], r[2]) for r in self._load_log().collect()]
        logged = {e[0] for e in entries}
        if self.history_fact is not None and HISTORY_LOAD_ID not in logged:
            row = self.spark.read.parquet(self.history_fact).agg(F.max(TIME), F.max("event_key")).first()
            self._log_load(HISTORY_LOAD_ID, row[0], row[1] or 0)
            entries.append((HISTORY_LOAD_ID, row[0], row[1] or 0))
        unlogged = [i for i in self.fact_load_ids() if i not in logged]
        if unlogged:
            row = (
                self.appended_fact()
                .where(F.col("load_id").isin(*unlogged))
                .agg(F.max(TIME), F.max("event_key"))
                .first()
            )
            entries.append(("unlogged", row[0], row[1] or 0))
        marks = [e[1] for e in entries if e[1] is not None]
        keys = [e[2] for e in entries if e[2] is not None]
        return (max(marks) if marks else None), (max(keys) if keys else 0)

    def _load_log(self) -> DataFrame:
        return self.spark.read.schema(LOAD_LOG_SCHEMA).parquet(self.path("load_log"))

    def line_marks(self) -> DataFrame:
        """Each line's latest loaded time, as (production_line_id, line_mark).

        Built from per-load rows (one folder per load, the history once) instead of an
        aggregate over the whole fact; loads without such rows are aggregated from
        their own fact folders only.
        """
        have = set(self._folder_load_ids("line_marks"))
        if self.history_fact is not None and HISTORY_LOAD_ID not in have:
            history = self.spark.read.parquet(self.history_fact)
            self._write_line_marks(history.select(LINE, TIME), HISTORY_LOAD_ID)
        marks = self.spark.read.schema(LINE_MARKS_SCHEMA).parquet(self.path("line_marks")).select(
            LINE, F.col("mark").alias(TIME)
        )
        missing = [i for i in self.fact_load_ids() if i not in have]
        if missing:
            extra = self.appended_fact().where(F.col("load_id").isin(*missing)).select(LINE, TIME)
            marks = marks.unionByName(extra)
        return marks.groupBy(LINE).agg(F.max(TIME).alias("line_mark"))

    def _write_line_marks(self, rows: DataFrame, load_id: str) -> None:
        per_line = rows.groupBy(LINE).agg(F.max(TIME).alias("mark")).withColumn("load_id", F.lit(load_id))
        per_line.write.mode("append").partitionBy("load_id").parquet(self.path("line_marks"))

    def fact_load_ids(self) -> list[str]:
        return self._folder_load_ids("fact")

    def _folder_load_ids(self, table: str) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path(table))
        hfs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not hfs.exists(root):
            return []
        return [
            st.getPath().getName()[len("load_id="):]
            for st in hfs.listStatus(root)
            if st.isDirectory() and st.getPath().getName().startswith("load_id=")
        ]

    def _log_load(self, load_id: str, mark: dt.datetime | None, max_key: int) -> None:
        self.spark.createDataFrame([(load_id, mark, int(max_key))], LOAD_LOG_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.path("load_log"))

    def log_load(self, load_id: str) -> None:
        """Record the mark and largest key after ``load_id``'s fact rows are in."""
        row = self.appended_fact().where(F.col("load_id") == F.lit(load_id)).agg(
            F.max(TIME), F.max("event_key")
        ).first()
        self._log_load(load_id, row[0], row[1] or 0)

    def max_reject_key(self) -> int:
        return self.rejects().agg(F.max("reject_key")).first()[0] or 0

    def finished_deliveries(self) -> set[dt.date]:
        return {r[0] for r in self.progress().select("delivery_date").distinct().collect()}

    # ---- writes ----------------------------------------------------------
    def append_fact(self, rows: DataFrame, load_id: str) -> None:
        """Append fact rows; a ``delivery_date`` column, if present, is kept as provenance."""
        delivery = F.col("delivery_date") if "delivery_date" in rows.columns else F.lit(None)
        out = rows.select(
            F.col("event_key").cast("long"),
            F.col(LINE),
            F.col("status_id").cast("tinyint"),
            F.col(TIME).cast("timestamp_ntz"),
            F.lit(load_id).alias("load_id"),
            delivery.cast("date").alias("delivery_date"),
        )
        # Each load writes its own load_id folder, so one load's rows are found by listing.
        out.sortWithinPartitions(LINE, TIME).write.mode("append").partitionBy("load_id").parquet(self.path("fact"))
        self.log_load(load_id)
        self._write_line_marks(
            self.appended_fact().where(F.col("load_id") == F.lit(load_id)).select(LINE, TIME), load_id
        )

    def append_lines(self, ids: DataFrame) -> None:
        ids.select(LINE).write.mode("append").parquet(self.path("lines"))

    def append_rejects(self, rows: DataFrame) -> None:
        """Append reject rows; a ``delivery_date`` column, if present, is kept as provenance."""
        delivery = F.col("delivery_date") if "delivery_date" in rows.columns else F.lit(None)
        rows.select(
            *[F.col(f.name).cast(f.dataType) for f in REJECT_SCHEMA.fields],
            delivery.cast("date").alias("delivery_date"),
        ).write.mode("append").parquet(self.path("rejects"))

    def record_progress(self, deliveries: list[dt.date], load_id: str, finished_at: dt.datetime) -> None:
        rows = [(d, load_id, finished_at) for d in deliveries]
        self.spark.createDataFrame(rows, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.path("progress")
        )

    def write_archive(self, archived: DataFrame, retained: DataFrame, summary: DataFrame, load_ids: list[str]) -> None:
        """Let ``retained`` stand for the history and the fact rows of the given loads from now on."""
        folder = new_version_path(self.path("archive"))
        for name, rows in {"events": archived, "retained": retained}.items():
            rows.sortWithinPartitions(LINE, TIME).write.parquet(f"{folder}/{name}")
        summary.write.parquet(f"{folder}/summary")
        self.spark.createDataFrame([(i,) for i in load_ids], "load_id string").coalesce(1).write.parquet(f"{folder}/loads")
        fs.write_text(self.spark, f"{folder}/_SUCCESS", "")

    def write_report(self, report: DataFrame) -> str:
        """Publish the report as the new current version (the previous one stays as history)."""
        cols = [F.col(f.name).cast(f.dataType) for f in REPORT_SCHEMA.fields]
        return publish(report.select(*cols), self.report_path)
