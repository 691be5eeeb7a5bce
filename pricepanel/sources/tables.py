"""The stored tables: history, latest quotes and the record of landed files
(processed layer), the rolling daily table, its hourly extremes, the summary and
the notices of price drops (presentation layer).

All tables change together. Every write goes to a new part of its table, where
no reader looks yet. A version then lists, for each table, which part holds which
snapshot; publishing it is one small write that switches all tables at once. So a
reader sees the old state or the new one, a stop half-way leaves the last version
in place, and earlier versions stay readable. Deleting, replacing and expiring
snapshots only changes the list, never a file. One job may write at a time.

History is bucketed by instrument, so that the quotes of two snapshots are joined
without a shuffle, and sorted by time within each file, so that a scan bounded by
time skips what lies outside.
"""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepanel.functions.expressions import from_epoch_micros, instant, to_epoch_micros
from pricepanel.schemas import DAILY, EXTREMES, KEY, LANDING_LOG, NOTICES, QUOTES, SUMMARY, ddl
from pricepanel.session import ensure_utc

QUARANTINE_DDL = "file_path string, landed_at timestamp, reason string"
VIOLATIONS_DDL = "file_path string, exchange_id string, base_asset string, ingested_at timestamp, violated string"
BUCKETS = 16
# Up to so many snapshots are picked by plain conditions, more of them by a join with their list.
MOST_LISTED = 16


@dataclass(frozen=True)
class Stored:
    """A table's schema and the time column that tells its snapshots apart (None: it is replaced whole)."""

    schema: T.StructType
    time: str | None
    processed: bool


TABLES = {
    "history": Stored(QUOTES, "ingested_at", True),
    "latest": Stored(QUOTES, None, True),
    "landing_log": Stored(LANDING_LOG, "snapshot_at", True),
    "daily": Stored(DAILY, "price_time", False),
    "hourly_extremes": Stored(EXTREMES, "hour", False),
    "daily_summary": Stored(SUMMARY, None, False),
    "drop_notices": Stored(NOTICES, "day", False),
}
# For each table, the part that holds each snapshot (microseconds since 1970; None: the whole table).
Parts = dict[str, dict[int | None, str]]


class TableStore:
    """Catalog tables of one deployment, in two databases at a root location."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        processed: str = "db_processed",
        presentation: str = "db_presentation",
        buckets: int = BUCKETS,
    ):
        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.processed = processed
        self.presentation = presentation
        self.buckets = buckets
        self.versions_table = f"{processed}.versions"
        self.quarantine = f"{processed}.quarantined_files"
        self.violations = f"{processed}.quarantined_rows"
        self._fixed: int | None = None
        self._loaded: tuple[int | None, Parts] = (None, {name: {} for name in TABLES})
        self._open: Parts | None = None

    def name(self, table: str) -> str:
        """The catalog name of a table."""
        return f"{self.processed if TABLES[table].processed else self.presentation}.{table}"

    # ---------------------------------------------------------------- setup

    def setup(self) -> "TableStore":
        """Create both databases at their locations and the empty tables, if
        missing; safe to call before every job."""
        sql = self.spark.sql
        for database, folder in ((self.processed, "processed"), (self.presentation, "presentation")):
            sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}/{folder}'")
        for table, stored in TABLES.items():
            clustered = f"CLUSTERED BY ({', '.join(KEY)}) SORTED BY (ingested_at) INTO {self.buckets} BUCKETS" if table == "history" else ""
            sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({ddl(stored.schema)}, part string) USING parquet PARTITIONED BY (part) {clustered}")
        sql(f"CREATE TABLE IF NOT EXISTS {self.versions_table} (stored string, at timestamp, part string, version bigint) USING parquet PARTITIONED BY (version)")
        sql(f"CREATE TABLE IF NOT EXISTS {self.quarantine} ({QUARANTINE_DDL}) USING parquet")
        sql(f"CREATE TABLE IF NOT EXISTS {self.violations} ({VIOLATIONS_DDL}) USING parquet")
        return self

    def tables(self) -> DataFrame:
        """Name, location and provider of every table in both layers, and whether it is kept by snapshot."""
        rows = []
        for table, stored in TABLES.items():
            info = {r.col_name: r.data_type for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").collect()}
            rows.append((self.name(table), info.get("Location"), info.get("Provider"), stored.time is not None))
        return self.spark.createDataFrame(rows, "table string, location string, provider string, partitioned boolean")

    def within(self, spark: SparkSession) -> "TableStore":
        """The same store for another session, such as that of a streaming micro-batch."""
        other = copy.copy(self)
        other.spark = spark
        ensure_utc(spark)
        return other

    # ---------------------------------------------------------------- versions

    def versions(self) -> list[int]:
        """The published versions, oldest first."""
        return sorted(int(r[0].partition("=")[2]) for r in self.spark.sql(f"SHOW PARTITIONS {self.versions_table}").collect())

    def at_version(self, version: int) -> "TableStore":
        """This store as it stood at an earlier version, for reading."""
        if version not in self.versions():
            raise ValueError(f"no version {version}")
        other = copy.copy(self)
        other._fixed = version
        return other

    def _parts(self) -> Parts:
        if self._open is not None:
            return self._open
        version = self._fixed if self._fixed is not None else max(self.versions(), default=None)
        if version != self._loaded[0]:
            parts: Parts = {name: {} for name in TABLES}
            for r in self.spark.table(self.versions_table).where(F.col("version") == version).select("stored", F.unix_micros("at"), "part").collect():
                parts[r[0]][r[1]] = r[2]
            self._loaded = (version, parts)
        return self._loaded[1]

    @contextmanager
    def new_version(self) -> Iterator[None]:
        """Publish everything written inside as one version, or nothing if it fails.

        Reads inside see what was written before. A write outside is a version of its own.
        """
        if self._fixed is not None:
            raise ValueError("earlier versions can't be changed")
        if self._open is not None:
            yield
            return
        self._open = {name: dict(held) for name, held in self._parts().items()}
        try:
            yield
            version = max(self.versions(), default=-1) + 1
            rows = [(name, at, part) for name, held in self._open.items() for at, part in held.items()]
            listed = self.spark.createDataFrame(rows, "stored string, at long, part string")
            listed = listed.select("stored", F.timestamp_micros("at").alias("at"), "part", F.lit(version).cast("long").alias("version"))
            if not rows:  # an empty version still needs its entry
                listed = self.spark.range(1).select(F.lit("history"), F.lit(None).cast("timestamp"), F.lit(""), F.lit(version).cast("long"))
            listed.coalesce(1).write.insertInto(self.versions_table)
        finally:
            self._open = None

    # ---------------------------------------------------------------- reads

    def read(
        self, table: str, since: datetime | None = None, until: datetime | None = None, times: list[datetime] | None = None
    ) -> DataFrame:
        """A table's rows; only the snapshots between two times, or at the given ones, if any are."""
        stored, held = TABLES[table], self._parts()[table]
        rows = self.spark.table(self.name(table))
        if stored.time is None:
            return rows.where(F.col("part") == held.get(None, "")).drop("part")
        first, last = (None if t is None else to_epoch_micros(t) for t in (since, until))
        wanted = None if times is None else {to_epoch_micros(t) for t in times}
        held = {
            at: part for at, part in held.items()
            if at is not None and (first is None or at >= first) and (last is None or at <= last) and (wanted is None or at in wanted)
        }
        parts = sorted(set(held.values()))
        if len(parts) <= 10 * MOST_LISTED:
            rows = rows.where(F.col("part").isin(parts))
        if not held:
            return rows.where(F.lit(False)).drop("part")
        rows = rows.where(F.col(stored.time).between(_literal(min(held)), _literal(max(held))))
        if len(held) <= MOST_LISTED:
            chosen = F.lit(False)
            for part in parts:
                chosen |= (F.col("part") == part) & F.col(stored.time).isin([_literal(at) for at, p in held.items() if p == part])
            return rows.where(chosen).drop("part")
        # One row per snapshot, so broadcast without a count.
        live = self.spark.createDataFrame(list(held.items()), "at long, part string")
        live = live.select(F.timestamp_micros("at").alias(stored.time), "part")
        return rows.join(F.broadcast(live), [stored.time, "part"], "left_semi").select(*stored.schema.names)

    def read_history(self) -> DataFrame:
        return self.read("history")

    def read_latest(self) -> DataFrame:
        return self.read("latest")

    def read_daily(self) -> DataFrame:
        return self.read("daily")

    def read_summary(self) -> DataFrame:
        return self.read("daily_summary")

    def read_landing_log(self) -> DataFrame:
        return self.read("landing_log")

    def times(self, table: str) -> list[datetime]:
        """The snapshots a table holds, oldest first, without reading it."""
        return [from_epoch_micros(at) for at in sorted(at for at in self._parts()[table] if at is not None)]

    def newest_snapshot(self) -> datetime | None:
        """The newest snapshot in history."""
        return max(self.times("history"), key=to_epoch_micros, default=None)

    # ---------------------------------------------------------------- writes

    def replace(self, table: str, rows: DataFrame, times: list[datetime] | None = None) -> None:
        """Replace the snapshots found in ``rows`` by them, or the whole table if it isn't kept by snapshot.

        Snapshots in ``times`` that ``rows`` doesn't have are removed.
        """
        stored, part = TABLES[table], uuid.uuid4().hex
        rows = rows.select(*stored.schema.names, F.lit(part).alias("part"))
        # Rows of one bucket come together, however many tasks a large write takes.
        rows = rows.repartition(*KEY) if table == "history" else rows.hint("rebalance")
        rows.write.insertInto(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))
        with self.new_version():
            held = self._open[table]
            if stored.time is None:
                held[None] = part
                return
            written = self.spark.table(self.name(table)).where(F.col("part") == part)
            self.remove(table, times or [])
            written = written.where(F.col(stored.time).isNotNull()).select(F.unix_micros(stored.time)).distinct()
            held.update((r[0], part) for r in written.collect())

    def replace_all(self, table: str, rows: DataFrame) -> None:
        """Replace every snapshot of a table."""
        with self.new_version():
            self._open[table].clear()
            self.replace(table, rows)

    def remove(self, table: str, times: list[datetime]) -> None:
        """Take snapshots out of a table."""
        with self.new_version():
            for t in times:
                self._open[table].pop(to_epoch_micros(t), None)

    def delete_where(self, table: str, condition: Column) -> list[datetime]:
        """Delete the rows for which ``condition`` is true; those where it is false or null stay.

        Only snapshots with such a row are written anew. Returns their times.
        """
        stored = TABLES[table]
        hit = self.read(table).where(condition).select(stored.time).distinct()
        times = [r[0] for r in hit.collect()]
        if times:
            self.replace(table, self.read(table, times=times).where(~F.coalesce(condition, F.lit(False))), times)
        return times

    def write_history(self, quotes: DataFrame) -> None:
        """Replace every snapshot present in ``quotes``; others stay as they are."""
        self.replace("history", quotes)

    def overwrite_latest(self) -> None:
        """Replace latest with the history rows of the newest snapshot."""
        newest = self.newest_snapshot()
        self.replace("latest", self.read("history", times=[] if newest is None else [newest]))

    def overwrite_summary(self, summary: DataFrame) -> None:
        self.replace("daily_summary", summary)

    def write_quarantine(self, files: DataFrame) -> None:
        """Replace the list of quarantined landing files."""
        files.select("file_path", "landed_at", "reason").write.insertInto(self.quarantine, overwrite=True)

    def write_violations(self, rows: DataFrame) -> None:
        """Replace the list of landed rows that break declared fields."""
        cols = ["file_path", "exchange_id", "base_asset", "ingested_at", "violated"]
        rows.select(*cols).write.insertInto(self.violations, overwrite=True)


def _literal(micros: int) -> Column:
    return instant(from_epoch_micros(micros))
