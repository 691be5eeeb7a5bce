"""Runnable jobs over a folder of feed tables.

Each job takes a Spark session and the folder holding the Parquet tables
(``quote_history``, ``landing_files``, ``watchlist_entries``, ``dashboards``)
and returns a DataFrame. Report jobs first build the rolling daily table of the
instruments they cover from the stored history and write it to the shared
checkpoint folder, so the summary and the report read one materialised copy
instead of repeating the history join.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.functions.expressions import DEFAULT_DROP_THRESHOLD, DEFAULT_PRICE_TARGET, elapsed, instant
from pricepanel.operators import markets, monitoring, reports, scopes, series, summary
from pricepanel.schemas import KEY, SUMMARY_COLUMNS
from pricepanel.plans import dashboards as dashboards_plan
from pricepanel.plans import refresh
from pricepanel.session import broadcast_if_small, checkpoint_root, ensure_utc, fresh_work_dir
from pricepanel.sources import json_io, landing
from pricepanel.sources.tables import TABLES, TableStore


class FeedTables:
    """The feed's tables in one folder, plus the derived daily and summary.

    With a ``store``, daily and summary are those that its refreshes maintain;
    nothing is rebuilt from history.
    """

    def __init__(self, spark: SparkSession, data_dir: str, store: TableStore | None = None):
        ensure_utc(spark)
        self.spark = spark
        self.data_dir = data_dir
        self._stored = store is not None
        self._daily: DataFrame | None = store.read_daily() if store else None
        self._summary: DataFrame | None = store.read_summary() if store else None

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.data_dir, f"{name}.parquet"))

    def history(self) -> DataFrame:
        return self.table("quote_history")

    def landing(self) -> DataFrame:
        return self.table("landing_files")

    def entries(self) -> DataFrame:
        return self.table("watchlist_entries")

    def dashboards(self) -> DataFrame:
        return self.table("dashboards")

    def daily(self) -> DataFrame:
        """The backfilled daily table, materialised once in the shared folder."""
        if self._daily is None:
            checkpoint_root(self.spark)
            self._daily = series.backfill_daily(self.history()).checkpoint()
        return self._daily

    def summary(self) -> DataFrame:
        if self._summary is None:
            checkpoint_root(self.spark)
            self._summary = summary.daily_summary(self.daily()).checkpoint()
        return self._summary

    def _of(self, part: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Summary and daily rows of the instruments whose quotes are ``part``."""
        baselines = series.stored_baselines(self.history())
        daily = series.backfill_daily(self.history(), part=part, baselines=baselines).checkpoint()
        # Only if the newest snapshot has none of these instruments must others be asked for it.
        newest = series.newest_time(baselines, "snapshot_at")
        if newest is not None and daily.where(F.col("price_time") == instant(newest)).isEmpty():
            newest = series.newest_price_time(self.history(), baselines)
        return summary.daily_summary(daily, newest).checkpoint(), daily

    def portfolio(self, watchlist_id: int | None = None) -> scopes.Scope:
        """The instruments of a watchlist (default: that of the first portfolio dashboard)."""
        if watchlist_id is None:
            # One value, found once instead of in every query that the scope takes part in.
            watchlist_id = self.spark.range(1).select(scopes.default_watchlist(self.dashboards())).first()[0]
        w = F.lit(watchlist_id).cast("long")
        if self._stored:
            return scopes.portfolio_scope(self.summary(), self.daily(), self.entries(), w)
        checkpoint_root(self.spark)
        pairs = broadcast_if_small(scopes.watchlist_pairs(self.entries(), w).checkpoint())
        snap, daily = self._of(self.history().join(pairs, KEY, "left_semi"))
        return scopes.Scope(snap, daily.join(snap.select(*KEY), KEY, "left_semi"))  # both hold the watchlist only

    def exchange(self, exchange: str = scopes.DEFAULT_EXCHANGE) -> scopes.Scope:
        if self._stored:
            return scopes.exchange_scope(self.summary(), self.daily(), exchange)
        snap, daily = self._of(self.history().where(F.col("exchange_id") == exchange))
        return scopes.exchange_scope(snap, daily, exchange)


# ------------------------------------------------------------ daily and summary


def backfill_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling daily table built from all stored history in one pass, written
    to the daily table and read back."""
    store = new_store(spark, "backfill")
    store.replace_all("daily", series.backfill_daily(FeedTables(spark, data_dir).history()))
    return store.read_daily()


def baseline_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline snapshot of every stored snapshot."""
    return series.baseline_times(FeedTables(spark, data_dir).history())


def hourly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows of the newest snapshot with their hourly change, appended to
    a daily table (as its newest snapshot) and read back."""
    history = FeedTables(spark, data_dir).history()
    newest = series.newest_time(history)
    store = new_store(spark, "hourly")
    store.replace("daily", series.hourly_change(history, at=newest))
    return store.read("daily", times=[newest] if newest is not None else [])


def bootstrap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed (create or replace) the daily table from every history row."""
    store = new_store(spark, "seed-daily")
    store.replace_all("daily", series.bootstrap_daily(FeedTables(spark, data_dir).history()))
    return store.read_daily()


def bootstrap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed (create or replace) the summary table from every history row."""
    store = new_store(spark, "seed-summary")
    store.overwrite_summary(series.bootstrap_summary(FeedTables(spark, data_dir).history()))
    return store.read_summary()


def retain_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the daily table, then expire its snapshots older than 24 hours
    2 minutes before the newest one; returns what the table keeps."""
    history = FeedTables(spark, data_dir).history()
    store = new_store(spark, "retain")
    store.replace_all("daily", series.bootstrap_daily(history))
    cutoff = series.retention_cutoff(series.newest_time(history))
    store.remove("daily", [t for t in store.times("daily") if t < cutoff])
    return store.read_daily()


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows at the newest price time."""
    return series.latest_snapshot(FeedTables(spark, data_dir).daily())


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the backfilled daily table, written in one overwrite."""
    store = new_store(spark, "summary")
    store.overwrite_summary(summary.daily_summary(FeedTables(spark, data_dir).daily()))
    return store.read_summary()


def drop_alert_history(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_DROP_THRESHOLD) -> DataFrame:
    """Every alert the refresh would have raised over the stored span."""
    pairs = series.daily_pairs(FeedTables(spark, data_dir).history())
    return series.alert_pairs(pairs, threshold).select(
        "exchange_id", "base_asset", "price_time", "price", "change_1h", "change_24h"
    )


def drop_alert_episodes(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_DROP_THRESHOLD) -> DataFrame:
    """Drop alerts that repeat cycle after cycle, joined into one row per drop."""
    return series.alert_episodes(series.daily_pairs(FeedTables(spark, data_dir).history()), threshold)


# ------------------------------------------------------------ scopes


def portfolio_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of the first portfolio dashboard's watchlist held by the summary."""
    t = FeedTables(spark, data_dir)
    return scopes.portfolio_pairs(t.summary(), t.entries(), scopes.default_watchlist(t.dashboards()))


def exchange_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KESTREL exchange, once per summary row on it."""
    return scopes.exchange_scope_rows(FeedTables(spark, data_dir).summary())


# ------------------------------------------------------------ portfolio reports


def drop_alerts_portfolio(spark, data_dir, watchlist_id: int | None = None, threshold: float = DEFAULT_DROP_THRESHOLD):
    """Drop alerts (hourly or daily change at or below the threshold) of a watchlist."""
    return reports.drop_alerts(FeedTables(spark, data_dir).portfolio(watchlist_id), threshold)


def above_target_portfolio(spark, data_dir, watchlist_id: int | None = None, target: float = DEFAULT_PRICE_TARGET):
    """Instruments priced above the target, highest first of a watchlist."""
    return reports.above_target(FeedTables(spark, data_dir).portfolio(watchlist_id), target)


def worst_loss_moment_portfolio(spark, data_dir, watchlist_id: int | None = None):
    """The worst daily loser(s) with the time of their low of a watchlist."""
    return reports.worst_loss_moment(FeedTables(spark, data_dir).portfolio(watchlist_id))


def avg_change_at_worst_portfolio(spark, data_dir, watchlist_id: int | None = None):
    """Mean hourly change at the worst loser's low of a watchlist."""
    return reports.avg_change_at_worst(FeedTables(spark, data_dir).portfolio(watchlist_id))


def most_volatile_portfolio(spark, data_dir, watchlist_id: int | None = None):
    """The largest low-to-high swing(s) of a watchlist."""
    return reports.most_volatile(FeedTables(spark, data_dir).portfolio(watchlist_id))


def current_values_portfolio(spark, data_dir, watchlist_id: int | None = None):
    """Label and current price of every instrument, highest first of a watchlist."""
    return reports.current_values(FeedTables(spark, data_dir).portfolio(watchlist_id))


def top_gainer_portfolio(spark, data_dir, watchlist_id: int | None = None):
    """The highest daily change(s) of a watchlist."""
    return reports.top_gainer(FeedTables(spark, data_dir).portfolio(watchlist_id))


def top_gainer_series_portfolio(spark, data_dir, watchlist_id: int | None = None):
    """Retained price series of the top gainer(s) of a watchlist."""
    return reports.top_gainer_series(FeedTables(spark, data_dir).portfolio(watchlist_id))


def top_loser_portfolio(spark, data_dir, watchlist_id: int | None = None):
    """The lowest daily change(s) of a watchlist."""
    return reports.top_loser(FeedTables(spark, data_dir).portfolio(watchlist_id))


def top_loser_series_portfolio(spark, data_dir, watchlist_id: int | None = None):
    """Retained price series of the top loser(s) of a watchlist."""
    return reports.top_loser_series(FeedTables(spark, data_dir).portfolio(watchlist_id))


def total_value_series_portfolio(spark, data_dir, watchlist_id: int | None = None):
    """Unweighted sum of prices per snapshot of a watchlist."""
    return reports.total_value_series(FeedTables(spark, data_dir).portfolio(watchlist_id))


# ------------------------------------------------------------ exchange reports


def drop_alerts_exchange(spark, data_dir, exchange: str = scopes.DEFAULT_EXCHANGE, threshold: float = DEFAULT_DROP_THRESHOLD):
    """Drop alerts (hourly or daily change at or below the threshold) on an exchange."""
    return reports.drop_alerts(FeedTables(spark, data_dir).exchange(exchange), threshold)


def above_target_exchange(spark, data_dir, exchange: str = scopes.DEFAULT_EXCHANGE, target: float = DEFAULT_PRICE_TARGET):
    """Instruments priced above the target, highest first on an exchange."""
    return reports.above_target(FeedTables(spark, data_dir).exchange(exchange), target)


def worst_loss_moment_exchange(spark, data_dir, exchange: str = scopes.DEFAULT_EXCHANGE):
    """The worst daily loser(s) with the time of their low on an exchange."""
    return reports.worst_loss_moment(FeedTables(spark, data_dir).exchange(exchange))


def avg_change_at_worst_exchange(spark, data_dir, exchange: str = scopes.DEFAULT_EXCHANGE):
    """Mean hourly change at the worst loser's low on an exchange."""
    return reports.avg_change_at_worst(FeedTables(spark, data_dir).exchange(exchange))


def most_volatile_exchange(spark, data_dir, exchange: str = scopes.DEFAULT_EXCHANGE):
    """The largest low-to-high swing(s) on an exchange."""
    return reports.most_volatile(FeedTables(spark, data_dir).exchange(exchange))


def current_values_exchange(spark, data_dir, exchange: str = scopes.DEFAULT_EXCHANGE):
    """Label and current price of every instrument, highest first on an exchange."""
    return reports.current_values(FeedTables(spark, data_dir).exchange(exchange))


def top_gainer_exchange(spark, data_dir, exchange: str = scopes.DEFAULT_EXCHANGE):
    """The highest daily change(s) on an exchange."""
    return reports.top_gainer(FeedTables(spark, data_dir).exchange(exchange))


def top_gainer_series_exchange(spark, data_dir, exchange: str = scopes.DEFAULT_EXCHANGE):
    """Retained price series of the top gainer(s) on an exchange."""
    return reports.top_gainer_series(FeedTables(spark, data_dir).exchange(exchange))


def top_loser_exchange(spark, data_dir, exchange: str = scopes.DEFAULT_EXCHANGE):
    """The lowest daily change(s) on an exchange."""
    return reports.top_loser(FeedTables(spark, data_dir).exchange(exchange))


def top_loser_series_exchange(spark, data_dir, exchange: str = scopes.DEFAULT_EXCHANGE):
    """Retained price series of the top loser(s) on an exchange."""
    return reports.top_loser_series(FeedTables(spark, data_dir).exchange(exchange))


def total_value_series_exchange(spark, data_dir, exchange: str = scopes.DEFAULT_EXCHANGE):
    """Unweighted sum of prices per snapshot on an exchange."""
    return reports.total_value_series(FeedTables(spark, data_dir).exchange(exchange))


def asset_lookup_exchange(spark, data_dir, exchange: str = scopes.DEFAULT_EXCHANGE, asset: str | None = None):
    """Summary row(s) of one asset (default: the least code) on an exchange."""
    return reports.asset_lookup(FeedTables(spark, data_dir).exchange(exchange), asset)


# ------------------------------------------------------------ fan-out reports


def watchlist_drop_alerts(spark, data_dir):
    """Drop alerts of every watchlist at once."""
    t = FeedTables(spark, data_dir)
    return reports.drop_alerts_by(scopes.watchlist_scopes(t.summary(), t.entries()))


def watchlist_value_series(spark, data_dir):
    """Unweighted value series of every watchlist at once."""
    t = FeedTables(spark, data_dir)
    gs = scopes.watchlist_scopes(t.summary(), t.entries())
    return reports.value_series_by(gs, t.daily()).select("watchlist_id", "price_time", "total_price")


def watchlist_most_volatile(spark, data_dir):
    """The most volatile instrument(s) of every watchlist."""
    t = FeedTables(spark, data_dir)
    return reports.most_volatile_by(scopes.watchlist_scopes(t.summary(), t.entries()))


def watchlist_top_movers(spark, data_dir):
    """Top gainer(s) and loser(s) of every watchlist."""
    t = FeedTables(spark, data_dir)
    return reports.top_movers_by(scopes.watchlist_scopes(t.summary(), t.entries()))


def watchlist_avg_change_at_worst(spark, data_dir):
    """Per watchlist, the mean hourly change at its worst loser's low."""
    t = FeedTables(spark, data_dir)
    gs = scopes.watchlist_scopes(t.summary(), t.entries())
    return reports.avg_change_at_worst_by(gs, t.daily()).select("watchlist_id", "avg_change_1h")


def exchange_top_movers(spark, data_dir):
    """Top gainer(s) and loser(s) on every exchange."""
    return reports.top_movers_by(scopes.exchange_scopes(FeedTables(spark, data_dir).summary()))


def exchange_value_series(spark, data_dir):
    """Unweighted sum of prices per snapshot on every exchange."""
    t = FeedTables(spark, data_dir)
    gs = scopes.exchange_scopes(t.summary())
    return reports.value_series_by(gs, t.daily()).select("exchange_id", "price_time", "total_price")


def exchange_drop_alerts(spark, data_dir):
    """Drop alerts on every exchange at once."""
    gs = scopes.exchange_scopes(FeedTables(spark, data_dir).summary())
    return reports.drop_alerts_by(gs).select("exchange_id", "base_asset", "drop_1h", "drop_24h")


def exchange_most_volatile(spark, data_dir):
    """The most volatile instrument(s) on every exchange."""
    gs = scopes.exchange_scopes(FeedTables(spark, data_dir).summary())
    return reports.most_volatile_by(gs).select(
        "exchange_id", "base_asset", "min_price", "max_price", "swing_pct", "low_time"
    )


def dashboard_alerts(spark, data_dir):
    """Drop alerts of every dashboard with its own scope and threshold."""
    t = FeedTables(spark, data_dir)
    gs = scopes.dashboard_scopes(t.summary(), t.entries(), t.dashboards())
    return reports.drop_alerts_by(gs, F.col("drop_threshold"))


def dashboard_targets(spark, data_dir):
    """Price-target hits of every dashboard with its own scope and target."""
    t = FeedTables(spark, data_dir)
    gs = scopes.dashboard_scopes(t.summary(), t.entries(), t.dashboards())
    return reports.above_target_by(gs, F.col("price_target"))


def dashboard_lookups(spark, data_dir):
    """The asset lookup of every exchange dashboard that names an asset."""
    t = FeedTables(spark, data_dir)
    boards = t.dashboards().where((F.col("scope_kind") == "exchange") & F.col("lookup_asset").isNotNull())
    return (
        boards.select("dashboard_id", "exchange_id", F.col("lookup_asset").alias("base_asset"))
        .join(t.summary(), ["exchange_id", "base_asset"])
        .select("dashboard_id", *SUMMARY_COLUMNS)
    )


# ------------------------------------------------------------ landing files


def parse_envelopes(spark, data_dir):
    """What each landing file's first JSON document holds."""
    return landing.parse_envelopes(FeedTables(spark, data_dir).landing())


def quarantine_bad_documents(spark, data_dir):
    """Landing files to re-fetch, written to the quarantine table."""
    store = new_store(spark, "quarantine")
    store.write_quarantine(landing.quarantine_bad_documents(FeedTables(spark, data_dir).landing()))
    return spark.table(store.quarantine)


def flatten_snapshot_quotes(spark, data_dir):
    """Quote rows of every landing file, stamped from its path."""
    return landing.flatten_snapshot_quotes(FeedTables(spark, data_dir).landing())


def validate_declared_fields(spark, data_dir):
    """Landed rows breaking declared non-null fields, written to a quarantine
    table; ingestion still receives every row."""
    store = new_store(spark, "violations")
    store.write_violations(landing.validate_declared_fields(FeedTables(spark, data_dir).landing()))
    return spark.table(store.violations)


def missing_pages(spark, data_dir):
    """Snapshots with missing pages, and which pages to fetch again."""
    return landing.missing_pages(FeedTables(spark, data_dir).landing())


def late_files(spark, data_dir):
    """Landing files that arrived more than one cycle after their stamp."""
    return landing.late_files(FeedTables(spark, data_dir).landing())


# ------------------------------------------------------------ monitoring


def snapshot_inventory(spark, data_dir):
    """One line per stored snapshot: size, coverage, NULL prices, gap."""
    return monitoring.snapshot_inventory(FeedTables(spark, data_dir).history())


def duplicate_instrument_keys(spark, data_dir):
    """Instruments with several quote rows in one snapshot."""
    return monitoring.duplicate_instrument_keys(FeedTables(spark, data_dir).history())


def listing_changes(spark, data_dir):
    """Instruments listed or unlisted between consecutive snapshots."""
    return monitoring.listing_changes(FeedTables(spark, data_dir).history())


def exchange_coverage(spark, data_dir):
    """The share of its usual instruments each exchange has in every snapshot."""
    return monitoring.exchange_coverage(FeedTables(spark, data_dir).history())


def feed_change_check(spark, data_dir):
    """How far each exchange's supplied 24-hour changes are from stored prices."""
    return monitoring.feed_change_check(FeedTables(spark, data_dir).history())


def repair_reruns(spark, data_dir):
    """History without the copies that repeated runs appended, written as a table."""
    store = new_store(spark, "repaired")
    store.write_history(monitoring.repair_reruns(FeedTables(spark, data_dir).history()))
    return store.read_history()


def replay_consistency(spark, data_dir):
    """Whether redelivered snapshots match what history holds."""
    t = FeedTables(spark, data_dir)
    return monitoring.replay_consistency(
        t.history(), landing.flatten_snapshot_quotes(t.landing()), landing.landed_snapshots(t.landing())
    )


def summary_asof(spark, data_dir, at=None):
    """The summary as it stood right after snapshot ``at`` (default: the first
    snapshot at least 24 hours after the earliest one)."""
    history = FeedTables(spark, data_dir).history()
    if at is None:
        first = history.agg(F.min("ingested_at")).first()[0]
        at = (
            history.where(F.col("ingested_at") >= instant(elapsed(first, timedelta(hours=24))))
            .agg(F.min("ingested_at"))
            .first()[0]
        )
    if at is None:  # history spans less than 24 hours
        return summary.daily_summary(series.backfill_daily(history.limit(0)))
    checkpoint_root(spark)
    daily = series.backfill_daily(history.where(F.col("ingested_at") <= instant(at))).checkpoint()
    return summary.daily_summary(daily)


# ------------------------------------------------------------ markets and holdings


def price_candles(spark, data_dir, width="1 hour"):
    """Open, high, low and close per instrument and hour, stored as a table."""
    store = new_store(spark, "candles")
    return _as_table(store, markets.price_candles(FeedTables(spark, data_dir).history(), width), "price_candles")


def cross_exchange_gaps(spark, data_dir):
    """Where each asset is cheapest and dearest in every snapshot."""
    return markets.cross_exchange_gaps(FeedTables(spark, data_dir).history())


def portfolio_valuation(spark, data_dir):
    """The value of every portfolio's holdings in every snapshot."""
    t = FeedTables(spark, data_dir)
    return markets.portfolio_valuation(t.history(), t.table("holdings"))


def portfolio_allocation(spark, data_dir):
    """What each position is worth now and its share of the portfolio."""
    t = FeedTables(spark, data_dir)
    return markets.portfolio_allocation(t.history(), t.table("holdings"))


def portfolio_attribution(spark, data_dir):
    """What each position gained or lost over the last 24 hours."""
    t = FeedTables(spark, data_dir)
    return markets.portfolio_attribution(t.history(), t.table("holdings"))


def range_breakouts(spark, data_dir):
    """Every moment at which a price left its range of the past 24 hours."""
    return markets.range_breakouts(FeedTables(spark, data_dir).history())


def reference_prices(spark, data_dir):
    """One volume-weighted price per asset and snapshot across all exchanges."""
    return markets.reference_prices(FeedTables(spark, data_dir).history())


def _as_table(store: TableStore, rows: DataFrame, name: str) -> DataFrame:
    rows.write.saveAsTable(f"{store.presentation}.{name}")
    return store.spark.table(f"{store.presentation}.{name}")


def market_status_periods(spark, data_dir):
    """When each market was open, halted or in maintenance, stored as a table."""
    periods = markets.market_status_periods(FeedTables(spark, data_dir).history())
    return _as_table(new_store(spark, "status"), periods, "market_status_periods")


def resolve_watchlists(spark, data_dir):
    """The listed instrument that each watchlist entry means, stored as a table."""
    t = FeedTables(spark, data_dir)
    return _as_table(new_store(spark, "watchlists"), markets.resolve_watchlists(t.entries(), t.history()), "resolved_watchlists")


def watchlist_correlations(spark, data_dir):
    """How closely the instruments of each watchlist move together."""
    t = FeedTables(spark, data_dir)
    return markets.watchlist_correlations(t.daily(), scopes.watchlist_scopes(t.summary(), t.entries()).pairs)


# ------------------------------------------------------------ stored tables


def new_store(spark: SparkSession, label: str = "store") -> TableStore:
    """A fresh table store below the shared checkpoint folder, with database
    names unique to this run."""
    root = fresh_work_dir(spark, label)
    tag = os.path.basename(root).replace("-", "_")
    return TableStore(spark, root, processed=f"processed_{tag}", presentation=f"presentation_{tag}").setup()


def setup_layers(spark, data_dir):
    """Create both layers, load the stored history into them and report each
    table with its location and row count."""
    store = new_store(spark, "layers")
    refresh.initial_load(store, FeedTables(spark, data_dir).history())
    counts = {store.name(table): store.read(table).count() for table in TABLES}
    info = store.tables()
    n = spark.createDataFrame(list(counts.items()), "table string, n_rows bigint")
    return info.join(n, "table")


def ingest_landing_files(spark, data_dir):
    """History after landing every file into the stored history."""
    t = FeedTables(spark, data_dir)
    store = new_store(spark, "ingest")
    store.write_history(t.history())
    refresh.ingest(store, t.landing())
    return store.read_history()


def latest_quotes(spark, data_dir):
    """The latest table after ingestion."""
    t = FeedTables(spark, data_dir)
    store = new_store(spark, "latest")
    store.write_history(t.history())
    refresh.ingest(store, t.landing())
    return store.read_latest()


def refresh_cycle(spark, data_dir):
    """Daily table after one refresh over every new landing file."""
    t = FeedTables(spark, data_dir)
    store = new_store(spark, "refresh")
    refresh.initial_load(store, t.history())
    refresh.refresh_cycle(store, t.landing())
    return store.read_daily()


def refresh_replay(spark, data_dir):
    """Summary after one refresh per landed snapshot, in arrival order."""
    t = FeedTables(spark, data_dir)
    store = new_store(spark, "replay")
    refresh.initial_load(store, t.history())
    return refresh.refresh_replay(store, t.landing())


def versioned_refresh(spark, data_dir):
    """What every version holds that the refreshes published, one per landed
    snapshot in arrival order, beginning with the stored history."""
    t = FeedTables(spark, data_dir)
    store = new_store(spark, "versions")
    refresh.initial_load(store, t.history())
    refresh.refresh_replay(store, t.landing())
    return refresh.version_sizes(store)


def purge_quotes(spark, data_dir, condition="price <= 0"):
    """History without the quotes that meet a condition (default: prices that
    aren't above zero), after the other tables were brought up to date."""
    store = new_store(spark, "purge")
    refresh.initial_load(store, FeedTables(spark, data_dir).history())
    refresh.purge(store, F.expr(condition))
    return store.read_history()


def stored_dashboards(spark, data_dir):
    """Every dashboard's headline figures, read from the tables a refresh maintains."""
    t = FeedTables(spark, data_dir)
    store = new_store(spark, "dashboards")
    refresh.initial_load(store, t.history())
    refresh.refresh_cycle(store, t.landing())
    stored = FeedTables(spark, data_dir, store)
    return dashboards_plan.dashboard_figures(stored.summary(), stored.daily(), stored.entries(), stored.dashboards())


def write_snapshot_json(spark, data_dir):
    """Export stored history as one envelope document per snapshot."""
    out = fresh_work_dir(spark, "export")
    return json_io.write_snapshot_json(FeedTables(spark, data_dir).history(), out)


def dashboard_reports(spark, data_dir):
    """Every report of every configured dashboard, in one job."""
    t = FeedTables(spark, data_dir)
    return dashboards_plan.dashboard_reports(t.summary(), t.daily(), t.entries(), t.dashboards())


def stale_quotes(spark, data_dir):
    """Quotes more than an hour older than their snapshot."""
    return monitoring.stale_quotes(FeedTables(spark, data_dir).history())


def dual_quote_instruments(spark, data_dir):
    """Instruments quoted in several quote currencies within one snapshot."""
    return monitoring.dual_quote_instruments(FeedTables(spark, data_dir).history())
