"""The ingestion job and the scheduled refresh, as Spark jobs over the stored
tables.

Every refresh publishes one version of all tables, with the record of the files
it took, so a run that stops half-way is simply run again. Batch jobs and streams
share that record, and each file counts once whichever of them takes it.

A new snapshot ``s`` can change the daily rows of the snapshots in
``[s, s + lookback]`` (it may become their baseline), so a refresh recomputes
exactly those, reading only the history snapshots they need. Late or several
snapshots in one run are therefore placed as if they had arrived in order. The
summary reads the lows and highs stored for each hour; only hours in which daily
rows changed or expired are read again.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.expressions import (
    DAILY_RETENTION,
    HOURLY_LOOKBACK,
    from_epoch_micros,
    instant,
    interval_micros,
    stamp_from_path,
    to_epoch_micros,
)
from pricepanel.operators import series, summary
from pricepanel.schemas import EXTREMES, KEY, LANDING_LOG, QUOTE_COLUMNS
from pricepanel.sources import landing as landing_src
from pricepanel.sources.tables import TableStore

# Up to so many new files are picked by their paths within the scan.
MOST_PATHS = 1_000
HOUR = interval_micros(timedelta(hours=1))


def with_stamps(landing: DataFrame) -> DataFrame:
    return landing.withColumn("snapshot_at", stamp_from_path(F.col("file_path")))


def unconsumed(store: TableStore, landing: DataFrame) -> DataFrame:
    """Path, stamp and arrival of the landing files that no job has taken yet.

    Files whose path names no snapshot are left alone.
    """
    files = with_stamps(landing.select("file_path", "landed_at")).where("snapshot_at is not null")
    return files.join(store.read_landing_log().select("snapshot_at", "file_path"), ["snapshot_at", "file_path"], "left_anti")


def bodies_of(landing: DataFrame, files: DataFrame) -> DataFrame:
    """The landing rows of ``files``. Their paths reach the scan as a filter, so the bodies of other files stay unread."""
    paths = [r[0] for r in files.select("file_path").limit(MOST_PATHS + 1).collect()]
    if len(paths) > MOST_PATHS:
        return landing.join(files.select("file_path"), "file_path", "left_semi")
    return landing.where(F.col("file_path").isin(paths))


def land(store: TableStore, landing: DataFrame) -> list[datetime]:
    """Add the rows of new files to history, record the files and refresh latest.

    The first files that bring rows for a snapshot replace what history held for
    it; later files add theirs. Returns the snapshots of the new files.
    """
    fresh = unconsumed(store, landing).checkpoint()
    stamps = [r[0] for r in fresh.select("snapshot_at").distinct().collect()]
    if not stamps:
        return []
    rows = landing_src.flatten_snapshot_quotes(bodies_of(landing, fresh), keep=["file_path"]).checkpoint()
    log = store.read("landing_log", times=stamps)
    begun = {r[0] for r in log.where("n_rows > 0").select("snapshot_at").distinct().collect()}
    brought = {r[0] for r in rows.select("ingested_at").distinct().collect()}
    counts = rows.groupBy("file_path").agg(F.count("*").alias("n_rows"))
    taken = fresh.join(counts, "file_path", "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
    with store.new_version():
        if brought:
            earlier = store.read("history", times=sorted(begun & brought))
            store.replace("history", rows.select(*QUOTE_COLUMNS).union(earlier.select(*QUOTE_COLUMNS)))
            store.overwrite_latest()
        store.replace("landing_log", taken.select(*LANDING_LOG.names).union(log.select(*LANDING_LOG.names)))
    return sorted(stamps, key=to_epoch_micros)


def ingest(store: TableStore, landing: DataFrame) -> list[datetime]:
    """The ingestion job: land new files; a run without new files changes nothing."""
    return land(store.setup(), landing)


def affected_times(held: list[int], stamps: list[int], lookback: int, cutoff: int) -> list[int]:
    """The snapshots whose daily rows a change of ``stamps`` can alter: those within
    ``[s, s + lookback]`` of some stamp ``s`` and not yet expired (all in microseconds,
    ``held`` and ``stamps`` ascending)."""
    found = []
    for t in held[bisect_left(held, cutoff):]:
        i = bisect_right(stamps, t)
        if i and stamps[i - 1] >= t - lookback:
            found.append(t)
    return found


def baselines_of(held: list[int], times: list[int], lookback: int) -> dict[int, int]:
    """The earliest snapshot within the look-back of each of ``times``, found without reading
    history (all in microseconds, ``held`` ascending)."""
    return {t: held[bisect_left(held, t - lookback)] for t in times}


def baseline_map(store: TableStore, baselines: dict[int, int]) -> DataFrame:
    """Baselines as ``snapshot_at`` and ``baseline_at``."""
    return store.spark.createDataFrame(list(baselines.items()), "t long, b long").select(
        F.timestamp_micros("t").alias("snapshot_at"), F.timestamp_micros("b").alias("baseline_at")
    )


def update_daily(
    store: TableStore,
    stamps: list[datetime],
    lookback: timedelta = HOURLY_LOOKBACK,
    keep: timedelta = DAILY_RETENTION,
) -> None:
    """Recompute the daily rows of the snapshots that changed ``stamps`` affect, expire old
    ones, and bring the hourly extremes up to date."""
    newest = store.newest_snapshot()
    if newest is None or not stamps:
        return
    reach = interval_micros(lookback)
    held = [to_epoch_micros(t) for t in store.times("history")]
    changed = sorted(to_epoch_micros(s) for s in stamps)
    cutoff = to_epoch_micros(series.retention_cutoff(newest, keep))
    times = affected_times(held, changed, reach, cutoff)
    bases = baselines_of(held, times, reach)
    with store.new_version():
        gone = set(changed) - set(held)
        if times:
            at = [from_epoch_micros(t) for t in times]
            if len(times) == 1:
                base = from_epoch_micros(bases[times[0]])
                pairs = series.snapshot_changes(store.read("history", times=at), store.read("history", times=[base]))
            else:
                known = baseline_map(store, bases)
                window = store.read("history", since=from_epoch_micros(min(bases.values())), until=at[-1])
                pairs = series.daily_pairs(window, lookback, since=at[0], until=at[-1], baselines=known)
            store.replace("daily", pairs, at)
        old = {to_epoch_micros(t) for t in store.times("daily")}
        expired = {t for t in old if t < cutoff} | (old & gone)
        store.remove("daily", [from_epoch_micros(t) for t in expired])
        update_extremes(store, sorted({t - t % HOUR for t in {*times, *expired, *gone}}))


def update_extremes(store: TableStore, hours: list[int]) -> None:
    """Find the lows and highs of some hours (in microseconds) anew from the daily rows they still have."""
    times = [t for t in store.times("daily") if (us := to_epoch_micros(t)) - us % HOUR in set(hours)]
    rows = store.read("daily", times=times).withColumn("hour", F.date_trunc("hour", "price_time"))
    found = summary.price_extremes(rows, [*KEY, "hour"]).select(*EXTREMES.names)
    store.replace("hourly_extremes", found, [from_epoch_micros(h) for h in hours])


def stored_summary(store: TableStore) -> DataFrame:
    """The summary from the newest daily snapshot and the extremes of every hour."""
    times = store.times("daily")
    current = store.read("daily", times=times[-1:])
    extremes = summary.price_extremes(store.read("hourly_extremes"), KEY, ("min_price", "min_time"), ("max_price", "max_time"))
    return summary.with_extremes(current, extremes)


def rebuild_summary(store: TableStore) -> None:
    store.overwrite_summary(stored_summary(store))


def refresh_cycle(
    store: TableStore,
    landing: DataFrame,
    lookback: timedelta = HOURLY_LOOKBACK,
    keep: timedelta = DAILY_RETENTION,
) -> list[datetime]:
    """One scheduled refresh: ingest new files, extend and expire the daily
    table, rebuild the summary, and publish all of it as one version. With no new
    files the version equals the one before."""
    store.setup()
    with store.new_version():
        stamps = land(store, landing)
        if stamps:
            update_daily(store, stamps, lookback, keep)
            rebuild_summary(store)
    return stamps


def initial_load(
    store: TableStore,
    history: DataFrame,
    lookback: timedelta = HOURLY_LOOKBACK,
    keep: timedelta = DAILY_RETENTION,
) -> None:
    """Load stored history and build the other tables from it."""
    store.setup()
    with store.new_version():
        store.write_history(history)
        store.overwrite_latest()
        rebuild_presentation(store, lookback, keep)


def rebuild_presentation(store: TableStore, lookback: timedelta = HOURLY_LOOKBACK, keep: timedelta = DAILY_RETENTION) -> None:
    """Build daily, its hourly extremes and the summary from all of history."""
    with store.new_version():
        store.replace_all("daily", series.backfill_daily(store.read_history(), lookback, keep))
        store.replace_all("hourly_extremes", store.read("hourly_extremes").limit(0))
        update_extremes(store, sorted({(us := to_epoch_micros(t)) - us % HOUR for t in store.times("daily")}))
        rebuild_summary(store)


def purge(
    store: TableStore,
    condition: Column,
    lookback: timedelta = HOURLY_LOOKBACK,
    keep: timedelta = DAILY_RETENTION,
) -> list[datetime]:
    """Delete the quotes for which ``condition`` is true and bring the other tables up to date.

    Snapshots without such a quote keep their files. All tables change in one
    version, so a stop half-way loses nothing. Returns the snapshots that lost quotes.
    """
    store.setup()
    before = store.newest_snapshot()
    with store.new_version():
        times = store.delete_where("history", condition)
        newest = store.newest_snapshot()
        if newest is None:
            for table in ("daily", "hourly_extremes"):
                store.remove(table, store.times(table))
        elif times:
            # If the newest snapshot is gone, older ones come back into the window.
            first, last = (series.retention_cutoff(t, keep) for t in (newest, before))
            back = [t for t in store.times("history") if to_epoch_micros(first) <= to_epoch_micros(t) < to_epoch_micros(last)]
            update_daily(store, times + back, lookback, keep)
        if times:
            store.overwrite_latest()
            rebuild_summary(store)
    return times


def arrival_order(landing: DataFrame) -> list[datetime]:
    """Snapshot stamps ordered by the earliest arrival of any of their files."""
    firsts = with_stamps(landing).groupBy("snapshot_at").agg(F.min("landed_at").alias("first")).where("snapshot_at is not null")
    return [r[0] for r in firsts.orderBy("first", "snapshot_at").collect()]


def refresh_replay(
    store: TableStore,
    landing: DataFrame,
    lookback: timedelta = HOURLY_LOOKBACK,
    keep: timedelta = DAILY_RETENTION,
) -> DataFrame:
    """Run one refresh per landed snapshot in arrival order, each ingesting only
    that snapshot's files; returns the final summary."""
    for s in arrival_order(landing):
        refresh_cycle(store, landing.where(stamp_from_path("file_path") == instant(s)), lookback, keep)
    return store.read_summary()


def version_sizes(store: TableStore) -> DataFrame:
    """What every published version holds: its newest snapshot and the rows of its tables."""
    found = None
    for version in store.versions():
        then = store.at_version(version)
        counts = [
            then.read(table).agg(F.count("*").alias(name))
            for table, name in (("latest", "n_latest"), ("daily", "n_daily"), ("daily_summary", "n_summary"))
        ]
        row = then.read_history().agg(F.max("ingested_at").alias("newest_at"), F.count("*").alias("n_history"))
        row = row.select(F.lit(version).cast("long").alias("version"), "*", *[c.scalar().alias(c.columns[0]) for c in counts])
        found = row if found is None else found.union(row)
    return found
