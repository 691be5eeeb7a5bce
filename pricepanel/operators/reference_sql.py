"""Reference SQL, in DuckDB's dialect, stating what the batch queries return.

Each statement in ``sql/`` computes one relation; a query's reference text is
the named relations it builds on, as a ``WITH`` list, followed by its own
statement. The statements are written independently of the Spark plans (scalar
and correlated subqueries where the operators use joins and windows) so that
comparing the two checks the operators, not a transcription of them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

_BASE = ["daily", "summary"]
_PORTFOLIO = _BASE + ["portfolio_pairs", ("scoped_summary", "portfolio_summary"), ("scoped_daily", "portfolio_daily")]
_EXCHANGE = _BASE + [("scoped_summary", "exchange_summary"), ("scoped_daily", "exchange_daily")]

_REPORTS = [
    "drop_alerts",
    "above_target",
    "worst_loss_moment",
    "avg_change_at_worst",
    "most_volatile",
    "current_values",
    "top_gainer",
    "top_gainer_series",
    "top_loser",
    "top_loser_series",
    "total_value_series",
]

# query name -> (relations it builds on, statement file)
QUERIES: dict[str, tuple[list, str]] = {
    "backfill_daily": ([], "daily"),
    "baseline_times": ([], "baseline_times"),
    "hourly_change": (["daily_all"], "hourly_change"),
    "retain_window": ([], "retain_window"),
    "bootstrap_daily": ([], "bootstrap_daily"),
    "bootstrap_summary": ([], "bootstrap_summary"),
    "latest_snapshot": (["daily"], "latest_snapshot"),
    "daily_summary": (["daily"], "summary"),
    "drop_alert_history": (["daily_all"], "drop_alert_history"),
    "portfolio_scope": (_BASE + ["portfolio_pairs"], "portfolio_scope"),
    "exchange_scope": (_BASE, "exchange_scope"),
    "asset_lookup_exchange": (_EXCHANGE, "asset_lookup"),
    "watchlist_drop_alerts": (_BASE + ["watchlist_summary"], "watchlist_drop_alerts"),
    "watchlist_value_series": (_BASE + ["watchlist_summary"], "watchlist_value_series"),
    "watchlist_most_volatile": (_BASE + ["watchlist_summary"], "watchlist_most_volatile"),
    "watchlist_top_movers": (_BASE + ["watchlist_summary"], "watchlist_top_movers"),
    "watchlist_avg_change_at_worst": (_BASE + ["watchlist_summary"], "watchlist_avg_change_at_worst"),
    "exchange_top_movers": (_BASE, "exchange_top_movers"),
    "exchange_value_series": (_BASE, "exchange_value_series"),
    "exchange_drop_alerts": (_BASE, "exchange_drop_alerts"),
    "exchange_most_volatile": (_BASE, "exchange_most_volatile"),
    "dashboard_alerts": (_BASE + ["dashboard_summary"], "dashboard_alerts"),
    "dashboard_targets": (_BASE + ["dashboard_summary"], "dashboard_targets"),
    "dashboard_lookups": (_BASE, "dashboard_lookups"),
    "snapshot_inventory": ([], "snapshot_inventory"),
    "duplicate_instrument_keys": ([], "duplicate_instrument_keys"),
    "listing_changes": ([], "listing_changes"),
    "late_files": ([], "late_files"),
    "stale_quotes": ([], "stale_quotes"),
    "dual_quote_instruments": ([], "dual_quote_instruments"),
    "price_candles": ([], "price_candles"),
    "cross_exchange_gaps": ([], "cross_exchange_gaps"),
    "portfolio_valuation": ([], "portfolio_valuation"),
    "portfolio_allocation": ([], "portfolio_allocation"),
    "portfolio_attribution": ([], "portfolio_attribution"),
    "range_breakouts": ([], "range_breakouts"),
    "reference_prices": ([], "reference_prices"),
    "market_status_periods": ([], "market_status_periods"),
    "resolve_watchlists": ([], "resolve_watchlists"),
    "drop_alert_episodes": (["daily_all", "alert_times"], "drop_alert_episodes"),
    "exchange_coverage": ([], "exchange_coverage"),
    "feed_change_check": ([], "feed_change_check"),
    "repair_reruns": ([], "repair_reruns"),
    "watchlist_correlations": (_BASE + ["watchlist_summary"], "watchlist_correlations"),
}
for _r in _REPORTS:
    QUERIES[f"{_r}_portfolio"] = (_PORTFOLIO, _r)
    QUERIES[f"{_r}_exchange"] = (_EXCHANGE, _r)


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def reference_sql(query: str) -> str:
    """The full DuckDB statement for one query, over tables named as views."""
    relations, body = QUERIES[query]
    ctes = []
    for rel in relations:
        alias, source = rel if isinstance(rel, tuple) else (rel, rel)
        ctes.append(f"{alias} AS (\n{statement(source)}\n)")
    head = ("WITH " + ",\n".join(ctes) + "\n") if ctes else ""
    return head + statement(body)


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in QUERIES}
