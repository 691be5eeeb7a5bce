"""The rolling daily table: hourly percent change against a table-wide
baseline snapshot, kept for 24 hours 2 minutes.

The baseline of snapshot time ``t`` is the earliest snapshot time ``b`` with
``t - lookback <= b <= t``. It is resolved on the distinct snapshot times only
(one row per refresh cycle, a few hundred a day), never on quote rows, with a
bucketed equi-join rather than a window over all times. Quote
rows at ``t`` are then paired with the rows of the same instrument at ``b`` in
one equi-join on (exchange_id, base_asset, baseline time), which spreads evenly
over the cluster because the key includes the instrument.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.expressions import (
    DAILY_RETENTION,
    HOURLY_LOOKBACK,
    elapsed,
    instant,
    interval_micros,
    keys_present,
    micros,
    minutes_between,
    percent_change,
)
from pricepanel.schemas import ALERT, DAILY_COLUMNS, KEY, SUMMARY_COLUMNS
from pricepanel.session import BROADCAST_ROW_LIMIT, broadcast_if_small, checkpoint_root


def newest_time(df: DataFrame, col: str = "ingested_at") -> datetime | None:
    """The table-wide maximum of a timestamp column (one value to the driver)."""
    return df.agg(F.max(col)).first()[0]


def snapshot_times(quotes: DataFrame) -> DataFrame:
    """Distinct snapshot stamps as ``snapshot_at``."""
    return (
        quotes.select(F.col("ingested_at").alias("snapshot_at"))
        .where(F.col("snapshot_at").isNotNull())
        .distinct()
    )


def earlier_times(quotes: DataFrame, least: timedelta, most: timedelta) -> DataFrame:
    """Every snapshot time with each one that lies ``least`` to ``most`` before it,
    both included, as ``snapshot_at`` and ``baseline_at``.

    Times are cut into buckets as wide as that span, so the earlier times lie in
    two neighbouring buckets. They are found by an equi-join on bucket, which
    spreads over the cluster however long the feed runs.
    """
    near, far = interval_micros(least), interval_micros(most)
    width = far - near
    times = snapshot_times(quotes).withColumn("_us", micros("snapshot_at"))
    first = F.floor((F.col("_us") - far) / width)
    probes = times.select("snapshot_at", "_us", F.explode(F.array(first, first + 1)).alias("_bucket"))
    candidates = times.select(
        F.col("snapshot_at").alias("baseline_at"),
        F.col("_us").alias("_b_us"),
        F.floor(F.col("_us") / width).alias("_bucket"),
    )
    in_reach = F.col("_b_us").between(F.col("_us") - far, F.col("_us") - near)
    return probes.join(candidates, "_bucket").where(in_reach).select("snapshot_at", "baseline_at")


def baseline_times(quotes: DataFrame, lookback: timedelta = HOURLY_LOOKBACK) -> DataFrame:
    """For every snapshot time, the earlier snapshot its hourly change is
    measured against: the earliest one within ``lookback``, inclusive."""
    return (
        earlier_times(quotes, timedelta(0), lookback)
        .groupBy("snapshot_at")
        .agg(F.min("baseline_at").alias("baseline_at"))
        .select(
            "snapshot_at",
            "baseline_at",
            minutes_between("snapshot_at", "baseline_at").alias("minutes_back"),
        )
    )


def _between(df: DataFrame, col: str, since: datetime | None, until: datetime | None) -> DataFrame:
    if since is not None:
        df = df.where(F.col(col) >= instant(since))
    if until is not None:
        df = df.where(F.col(col) <= instant(until))
    return df


def daily_pairs(
    quotes: DataFrame,
    lookback: timedelta = HOURLY_LOOKBACK,
    since: datetime | None = None,
    until: datetime | None = None,
    times: list[datetime] | None = None,
    baselines: DataFrame | None = None,
) -> DataFrame:
    """Daily rows for every snapshot time in ``[since, until]``.

    Each quote at ``t`` pairs with every quote of the same instrument at the
    baseline ``b`` of ``t`` (n x m pairs when rows repeat); an instrument absent
    at ``b`` gets no row. The bounds are literals, so they reach the Parquet
    scan as pushed filters. ``times`` optionally restricts the snapshot times
    to rebuild; its length then bounds the baseline map, which is broadcast
    without a separate size check. ``baselines`` may pass a baseline map
    already resolved (columns ``snapshot_at``, ``baseline_at``).
    """
    lo = elapsed(since, -lookback) if since is not None else None
    window = _between(quotes, "ingested_at", lo, until)
    bmap = baseline_times(window, lookback) if baselines is None else baselines
    bmap = _between(bmap, "snapshot_at", since, until)
    bmap = bmap.select("snapshot_at", "baseline_at")
    if times is not None and len(times) <= BROADCAST_ROW_LIMIT:
        bmap = F.broadcast(bmap.where(F.col("snapshot_at").isin([instant(t) for t in times])))
    elif times is not None:
        bmap = bmap.where(F.col("snapshot_at").isin([instant(t) for t in times]))
    elif baselines is not None:
        bmap = broadcast_if_small(bmap)
    else:
        # Materialise the small map once: the size check and the join then
        # read the same copy instead of resolving baselines twice.
        checkpoint_root(quotes.sparkSession)
        bmap = broadcast_if_small(bmap.checkpoint())

    current = (
        _between(window, "ingested_at", since, until)
        .where(keys_present())
        .select(*KEY, "price", "change_24h", "ingested_at")
        .join(bmap, F.col("ingested_at") == F.col("snapshot_at"))
        .drop("snapshot_at")
    )
    base = (
        window.where(keys_present())
        .select(*KEY, F.col("ingested_at").alias("baseline_at"), F.col("price").alias("base_price"))
    )
    return current.join(base, KEY + ["baseline_at"]).select(
        "exchange_id",
        "base_asset",
        "price",
        "change_24h",
        F.col("ingested_at").alias("price_time"),
        percent_change("price", "base_price").cast("float").alias("change_1h"),
    )


def snapshot_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Daily rows of one snapshot, measured against an earlier one (or itself).

    The two are joined on instrument alone: tables bucketed by it need no shuffle.
    """
    old = old.where(keys_present()).select(*KEY, F.col("price").alias("base_price"))
    return new.where(keys_present()).join(old, KEY).select(
        "exchange_id",
        "base_asset",
        "price",
        "change_24h",
        F.col("ingested_at").alias("price_time"),
        percent_change("price", "base_price").cast("float").alias("change_1h"),
    )


def retention_cutoff(newest: datetime | None, keep: timedelta = DAILY_RETENTION) -> datetime | None:
    return None if newest is None else elapsed(newest, -keep)


def backfill_daily(
    quotes: DataFrame,
    lookback: timedelta = HOURLY_LOOKBACK,
    keep: timedelta = DAILY_RETENTION,
    newest: datetime | None = None,
    part: DataFrame | None = None,
    baselines: DataFrame | None = None,
) -> DataFrame:
    """The rolling daily table from stored history in one pass.

    Equal to running the hourly refresh on every cycle: baselines are resolved
    before expiry, and only rows with ``price_time >= newest - keep`` remain.
    The baseline map of every snapshot time is resolved once and materialised
    (one row per snapshot); the newest stamp is read from that small copy, so
    the history's time column is scanned once. ``part`` may hold the quotes of
    some instruments: only their daily rows are built, against the baselines and
    the newest stamp of the whole table. ``baselines`` may pass the map that
    ``stored_baselines`` made.
    """
    part = quotes if part is None else part
    bmap = stored_baselines(quotes, lookback) if baselines is None else baselines
    if newest is None:
        newest = newest_time(bmap, "snapshot_at")
    if newest is None:
        return daily_pairs(quotes.limit(0), lookback)
    return daily_pairs(part, lookback, since=retention_cutoff(newest, keep), until=newest, baselines=bmap)


def stored_baselines(quotes: DataFrame, lookback: timedelta = HOURLY_LOOKBACK) -> DataFrame:
    """The baseline of every snapshot, resolved once and kept in the shared folder."""
    checkpoint_root(quotes.sparkSession)
    return baseline_times(quotes, lookback).select("snapshot_at", "baseline_at").checkpoint()


def newest_price_time(quotes: DataFrame, baselines: DataFrame, lookback: timedelta = HOURLY_LOOKBACK) -> datetime | None:
    """The newest price time of the daily table: the newest snapshot, unless none
    of its instruments has a baseline. Normally two snapshots are read."""
    newest = newest_time(baselines, "snapshot_at")
    if newest is None or not hourly_change(quotes, lookback, newest).isEmpty():
        return newest
    return newest_time(backfill_daily(quotes, lookback, newest=newest, baselines=baselines), "price_time")


def hourly_change(quotes: DataFrame, lookback: timedelta = HOURLY_LOOKBACK, at: datetime | None = None) -> DataFrame:
    """Daily rows of one snapshot (default the newest) with their hourly change."""
    if at is None:
        at = newest_time(quotes)
    if at is None:
        return daily_pairs(quotes.limit(0), lookback)
    base = _between(quotes, "ingested_at", elapsed(at, -lookback), at).agg(F.min("ingested_at")).first()[0]
    new = quotes.where(F.col("ingested_at") == instant(at))
    return snapshot_changes(new, quotes.where(F.col("ingested_at") == instant(base or at)))


def retain_window(daily: DataFrame, newest: datetime | None, keep: timedelta = DAILY_RETENTION) -> DataFrame:
    """Daily rows with ``price_time >= newest - keep``; nothing is removed when
    there is no newest snapshot."""
    if newest is None:
        return daily
    return daily.where(F.col("price_time") >= F.lit(elapsed(newest, -keep)))


def latest_snapshot(daily: DataFrame) -> DataFrame:
    """Daily rows at the table-wide newest price time."""
    newest = daily.agg(F.max("price_time")).scalar()
    return daily.where(F.col("price_time") == newest)


def bootstrap_daily(quotes: DataFrame) -> DataFrame:
    """Seed daily from every history row with a zero hourly change."""
    return quotes.select(
        "exchange_id",
        "base_asset",
        "price",
        "change_24h",
        F.col("ingested_at").alias("price_time"),
        F.lit(0.0).cast("float").alias("change_1h"),
    )


def bootstrap_summary(quotes: DataFrame) -> DataFrame:
    """Seed the summary with one row per history row: current, low and high all
    equal the price, all times equal the stamp, and the hour column copies the
    day's change, as the first run of the dashboards did."""
    return quotes.select(
        "exchange_id",
        "base_asset",
        F.col("price").alias("current_price"),
        F.col("ingested_at").alias("price_time"),
        F.col("change_24h").alias("change_1h"),
        "change_24h",
        F.col("price").alias("min_price"),
        F.col("ingested_at").alias("min_time"),
        F.col("price").alias("max_price"),
        F.col("ingested_at").alias("max_time"),
    ).select(*SUMMARY_COLUMNS)


def alert_pairs(daily: DataFrame, threshold: float) -> DataFrame:
    """Daily rows whose hourly or daily change is at or below the threshold."""
    t = F.lit(float(threshold))
    hit = F.coalesce(F.col("change_1h") <= t, F.lit(False)) | F.coalesce(F.col("change_24h") <= t, F.lit(False))
    return daily.where(hit)


def alert_episodes(pairs: DataFrame, threshold: float) -> DataFrame:
    """Unbroken runs of an instrument's drop alerts, one row per run."""
    return closing_episodes(pairs, threshold).drop("closed_at")


def closing_episodes(pairs: DataFrame, threshold: float) -> DataFrame:
    """Unbroken runs of an instrument's drop alerts, and when each was over."""
    return alert_runs(alert_times(pairs), threshold).drop("alerts")


def alert_times(pairs: DataFrame) -> DataFrame:
    """Daily rows reduced to one per instrument and time, so that repeated rows change nothing."""
    return pairs.groupBy(*KEY, "price_time").agg(
        F.min("change_1h").alias("change_1h"), F.min("change_24h").alias("change_24h"), F.min("price").alias("price")
    )


def alert_runs(times: DataFrame, threshold: float) -> DataFrame:
    """Unbroken runs of an instrument's drop alerts, when each was over, and its ``alerts``.

    ``times`` has one row per instrument and time. Times without a row of the
    instrument neither end nor extend a run. ``closed_at`` is the instrument's
    first calm time after the run, null while there is none.
    """
    t = F.lit(float(threshold))
    alerts = F.coalesce(F.least("change_1h", "change_24h") <= t, F.lit(False))
    in_order = Window.partitionBy(*KEY).orderBy("price_time")
    # Calm times so far number the runs: the count stands still within one.
    calm = F.sum(F.when(alerts, 0).otherwise(1)).over(in_order)
    later = F.lead("price_time").over(in_order)
    runs = times.select("*", calm.alias("_run"), later.alias("_later"), alerts.alias("_alerts")).where("_alerts").groupBy(*KEY, "_run")
    return runs.agg(
        F.min("price_time").alias("started_at"),
        F.max("price_time").alias("ended_at"),
        F.count(F.lit(1)).alias("n_snapshots"),
        F.min("change_1h").alias("worst_change_1h"),
        F.min("change_24h").alias("worst_change_24h"),
        F.min("price").alias("low_price"),
        F.max(F.struct("price_time", "_later"))["_later"].alias("closed_at"),
        F.collect_list(F.struct(*ALERT.names)).alias("alerts"),
    ).drop("_run")


__all__ = [
    "DAILY_COLUMNS",
    "alert_episodes",
    "alert_pairs",
    "alert_runs",
    "alert_times",
    "backfill_daily",
    "baseline_times",
    "bootstrap_daily",
    "bootstrap_summary",
    "closing_episodes",
    "daily_pairs",
    "earlier_times",
    "hourly_change",
    "latest_snapshot",
    "newest_price_time",
    "newest_time",
    "retain_window",
    "retention_cutoff",
    "snapshot_changes",
    "snapshot_times",
    "stored_baselines",
]
