"""Structured Streaming over the landing folder.

Arriving page files are read as whole texts by the file source, and each
micro-batch runs the same ingestion or refresh as a batch job. Both keep one
record of the files they took, published together with their rows: a replayed
batch, a restart and a batch job over the same folder add nothing twice. Pages
are stamped from their path, never from the processing clock, so late ones keep
their own snapshot. State lives in tables; no state store is needed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricepanel.functions.expressions import DAILY_RETENTION, DEFAULT_DROP_THRESHOLD, HOURLY_LOOKBACK
from pricepanel.plans import notices, refresh
from pricepanel.sources import json_io
from pricepanel.sources.tables import TableStore

REFRESH_EVERY = "10 minutes"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def landing_stream(
    spark: SparkSession,
    root: str,
    max_files_per_trigger: int | None = None,
    pattern: str = "*.json",
    archive_dir: str | None = None,
) -> DataFrame:
    """Arriving landing files below ``root`` as a stream of landing rows, in
    arrival (modification time) order.

    With ``archive_dir``, Spark moves each consumed file there once its batch
    is committed (the file source's ``cleanSource``); by default files stay.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        # By default files a week older than the newest one would be skipped.
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return json_io.landing_rows(reader.load(root), root)


def _stream_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` for the stream alone, which looks up arriving files in few tasks.

    Spark looks up each file of a batch again, by default in a task of its own. The stream isn't listed in
    ``spark.streams``; the query returned at its start controls it.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    most = 4 * spark.sparkContext.defaultParallelism
    session.conf.set(LISTING_TASKS, str(min(int(spark.conf.get(LISTING_TASKS)), most)))
    return session


def _run(df: DataFrame, handler, checkpoint: str, trigger: dict) -> StreamingQuery:
    return df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def stream_ingest(
    store: TableStore,
    landing_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    archive_dir: str | None = None,
) -> StreamingQuery:
    """Continuously land arriving files into history (every 10 minutes by
    default; ``{"availableNow": True}`` processes what is there and stops).
    With ``archive_dir``, stored files are moved there."""
    store.setup()

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh.ingest(store.within(batch.sparkSession), batch)

    stream = landing_stream(_stream_session(store.spark), landing_root, max_files_per_trigger, archive_dir=archive_dir)
    return _run(stream, handle, checkpoint, trigger or {"processingTime": REFRESH_EVERY})


def stream_refresh(
    store: TableStore,
    landing_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    lookback: timedelta = HOURLY_LOOKBACK,
    keep: timedelta = DAILY_RETENTION,
    archive_dir: str | None = None,
) -> StreamingQuery:
    """Keep history, latest, daily and summary current from the file stream.
    Late or several snapshots in one batch recompute exactly the daily
    snapshots they affect."""
    store.setup()

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh.refresh_cycle(store.within(batch.sparkSession), batch, lookback, keep)

    stream = landing_stream(_stream_session(store.spark), landing_root, max_files_per_trigger, archive_dir=archive_dir)
    return _run(stream, handle, checkpoint, trigger or {"processingTime": REFRESH_EVERY})


def stream_notices(
    store: TableStore,
    landing_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    threshold: float = DEFAULT_DROP_THRESHOLD,
) -> StreamingQuery:
    """Land arriving files and keep one notice per price drop, across restarts."""
    store.setup()

    def handle(batch: DataFrame, batch_id: int) -> None:
        notices.notice_drops(store.within(batch.sparkSession), batch, threshold)

    stream = landing_stream(_stream_session(store.spark), landing_root, max_files_per_trigger)
    return _run(stream, handle, checkpoint, trigger or {"processingTime": REFRESH_EVERY})


def consumed_files(store: TableStore) -> DataFrame:
    """The rows that each file taken so far gave to history."""
    return store.read_landing_log().select("file_path", "n_rows")
