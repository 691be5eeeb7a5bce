"""Report scopes: which summary and daily rows a dashboard covers.

A portfolio scope is the set of a watchlist's instruments that the current
summary holds; an exchange scope is one venue, present only when the summary
has a row on it. Membership is tested with semi joins, so repeated watchlist
entries never multiply rows. Grouped scopes carry a group column (watchlist,
exchange or dashboard) and serve every scope in one job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.expressions import keys_present
from pricepanel.schemas import KEY
from pricepanel.session import broadcast_if_small

DEFAULT_EXCHANGE = "KESTREL"


@dataclass
class Scope:
    """Scoped summary rows and scoped daily rows of one dashboard."""

    summary: DataFrame
    daily: DataFrame

    def register(self, prefix: str) -> None:
        """Name the scoped rows for SQL: ``<prefix>_summary`` and ``<prefix>_daily``."""
        self.summary.createOrReplaceTempView(f"{prefix}_summary")
        self.daily.createOrReplaceTempView(f"{prefix}_daily")


def default_watchlist(dashboards: DataFrame) -> Column:
    """The watchlist of the portfolio dashboard with the least id, as a scalar."""
    return (
        dashboards.where(F.col("scope_kind") == "portfolio")
        .agg(F.min_by("watchlist_id", "dashboard_id"))
        .scalar()
    )


def watchlist_pairs(entries: DataFrame, watchlist_id) -> DataFrame:
    """Distinct instrument pairs of one watchlist, exactly as typed."""
    w = watchlist_id if isinstance(watchlist_id, Column) else F.lit(watchlist_id)
    return entries.where((F.col("watchlist_id") == w) & keys_present()).select(*KEY).distinct()


def portfolio_pairs(summary: DataFrame, entries: DataFrame, watchlist_id) -> DataFrame:
    """The watchlist's pairs that exactly equal some summary row's pair."""
    return watchlist_pairs(entries, watchlist_id).join(summary.select(*KEY), KEY, "left_semi")


def portfolio_scope(summary: DataFrame, daily: DataFrame, entries: DataFrame, watchlist_id) -> Scope:
    pairs = portfolio_pairs(summary, entries, watchlist_id)
    return Scope(summary.join(pairs, KEY, "left_semi"), daily.join(pairs, KEY, "left_semi"))


def exchange_scope_rows(summary: DataFrame, exchange: str = DEFAULT_EXCHANGE) -> DataFrame:
    """The exchange id, once per summary row on that exchange."""
    return summary.where(F.col("exchange_id") == F.lit(exchange)).select("exchange_id")


def exchange_scope(summary: DataFrame, daily: DataFrame, exchange: str = DEFAULT_EXCHANGE) -> Scope:
    """Summary rows on the exchange, and all its daily rows, including
    instruments missing from the summary, provided the summary holds the
    exchange at all."""
    scoped = summary.where(F.col("exchange_id") == F.lit(exchange))
    held = scoped.select("exchange_id").distinct()
    return Scope(scoped, daily.where(F.col("exchange_id") == F.lit(exchange)).join(held, "exchange_id", "left_semi"))


@dataclass
class GroupedScope:
    """Many scopes at once, told apart by the ``group`` columns.

    ``summary`` holds the scoped summary rows with the group columns (and any
    per-group settings). Daily rows are scoped through ``pairs`` (group plus
    instrument) or ``exchanges`` (group plus exchange id), joined by the reports
    after they pre-aggregate the daily table.
    ``groups`` lists every group, including those with an empty scope.
    """

    group: list[str]
    summary: DataFrame
    groups: DataFrame
    pairs: DataFrame | None = None
    exchanges: DataFrame | None = None


def watchlist_scopes(summary: DataFrame, entries: DataFrame) -> GroupedScope:
    """One portfolio scope per distinct watchlist of the entries table."""
    wanted = entries.where(keys_present()).select("watchlist_id", *KEY).distinct()
    pairs = wanted.join(summary.select(*KEY).distinct(), KEY, "left_semi")
    return GroupedScope(
        group=["watchlist_id"],
        summary=pairs.join(summary, KEY),
        groups=entries.select("watchlist_id").distinct(),
        pairs=pairs,
    )


def exchange_scopes(summary: DataFrame) -> GroupedScope:
    """One exchange scope per distinct non-null exchange of the summary."""
    # One row per venue: checked, then broadcast so the hot exchange's daily
    # rows are never shuffled together by the scope join.
    held = broadcast_if_small(summary.where(F.col("exchange_id").isNotNull()).select("exchange_id").distinct())
    return GroupedScope(
        group=["exchange_id"],
        summary=summary.where(F.col("exchange_id").isNotNull()),
        groups=held,
        exchanges=held,
    )


def dashboard_scopes(summary: DataFrame, entries: DataFrame, dashboards: DataFrame) -> GroupedScope:
    """One scope per configured dashboard, with its threshold, target and
    lookup asset carried along. Portfolio dashboards scope through their
    watchlist, exchange dashboards through their exchange; an unknown or NULL
    watchlist or exchange gives an empty scope."""
    settings = dashboards.select(
        "dashboard_id", "scope_kind", "watchlist_id", "exchange_id", "drop_threshold", "price_target", "lookup_asset"
    )
    # Dashboards are configuration rows; broadcast them only after a size check.
    settings = broadcast_if_small(settings)
    portfolio = settings.where(F.col("scope_kind") == "portfolio").select("dashboard_id", "watchlist_id")
    exchange = settings.where(F.col("scope_kind") == "exchange").select(
        "dashboard_id", F.col("exchange_id").alias("scope_exchange")
    )
    wanted = entries.where(keys_present()).select("watchlist_id", *KEY).distinct()
    pairs = (
        portfolio.join(wanted, "watchlist_id")
        .join(summary.select(*KEY).distinct(), KEY, "left_semi")
        .select("dashboard_id", *KEY)
    )
    held = summary.where(F.col("exchange_id").isNotNull()).select("exchange_id").distinct()
    exchanges = broadcast_if_small(
        exchange.join(held, exchange["scope_exchange"] == held["exchange_id"]).select("dashboard_id", "exchange_id")
    )
    params = settings.select("dashboard_id", "drop_threshold", "price_target", "lookup_asset")
    scoped = pairs.join(summary, KEY).unionByName(exchanges.join(summary, "exchange_id")).join(params, "dashboard_id")
    return GroupedScope(
        group=["dashboard_id"],
        summary=scoped,
        groups=settings.select("dashboard_id"),
        pairs=pairs,
        exchanges=exchanges,
    )
