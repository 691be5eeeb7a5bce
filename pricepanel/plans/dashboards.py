"""All dashboard reports for every configured dashboard in one job.

The dashboards' scopes are resolved once (portfolio dashboards through their
watchlist, exchange dashboards through their exchange) and materialised; each
report then runs grouped by dashboard, never in a loop over dashboards. The
result is one long table: the dashboard, the report name and the report's row
as JSON text, so that reports with different columns share one output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.expressions import ALL_ASSETS, crossed, swing_ratio
from pricepanel.operators import reports, scopes

# Times inside report rows: ISO, microseconds, UTC.
ROW_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

REPORT_NAMES = [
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
    "asset_lookup",
]


def _long(df: DataFrame, name: str) -> DataFrame:
    payload = [c for c in df.columns if c != "dashboard_id"]
    return df.select(
        "dashboard_id",
        F.lit(name).alias("report"),
        F.to_json(F.struct(*payload), {"ignoreNullFields": "false", "timestampFormat": ROW_TIME_FORMAT}).alias("row"),
    )


def dashboard_reports(summary: DataFrame, daily: DataFrame, entries: DataFrame, dashboards: DataFrame) -> DataFrame:
    """Every report of every dashboard as (dashboard_id, report, row)."""
    gs = scopes.dashboard_scopes(summary, entries, dashboards)
    gs.summary = gs.summary.checkpoint()
    label = F.concat(F.col("exchange_id"), F.lit(" - "), F.col("base_asset")).alias("instrument")
    worst = reports.worst_loss_moment_by(gs)
    out = {
        "drop_alerts": reports.drop_alerts_by(gs, F.col("drop_threshold")),
        "above_target": reports.above_target_by(gs, F.col("price_target")),
        "worst_loss_moment": worst,
        "avg_change_at_worst": reports.avg_change_at_worst_by(gs, daily),
        "most_volatile": reports.most_volatile_by(gs),
        "current_values": reports.current_values_by(gs),
        "top_gainer": reports.movers_by(gs, True).select("dashboard_id", label, "change_24h"),
        "top_gainer_series": reports.mover_series_by(gs, daily, True),
        "top_loser": reports.movers_by(gs, False).select("dashboard_id", label, "change_24h"),
        "top_loser_series": reports.mover_series_by(gs, daily, False),
        "total_value_series": reports.value_series_by(gs, daily).select(
            "dashboard_id", F.lit(ALL_ASSETS).alias("series"), "total_price", "price_time"
        ),
        "asset_lookup": reports.asset_lookup_by(gs, F.col("lookup_asset")),
    }
    result = None
    for name in REPORT_NAMES:
        part = _long(out[name], name)
        result = part if result is None else result.unionByName(part)
    return result


def dashboard_figures(summary: DataFrame, daily: DataFrame, entries: DataFrame, dashboards: DataFrame) -> DataFrame:
    """The headline figures of every dashboard, one row each.

    A dashboard without any instrument in scope has counts of 0 and no figures.
    """
    gs = scopes.dashboard_scopes(summary, entries, dashboards)
    alerts = crossed("change_1h", F.col("drop_threshold")) | crossed("change_24h", F.col("drop_threshold"))
    figures = gs.summary.groupBy("dashboard_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(alerts).alias("n_alerts"),
        F.count_if(F.col("current_price") > F.col("price_target")).alias("n_targets"),
        F.min("change_24h").alias("worst_change_24h"),
        F.max("change_24h").alias("best_change_24h"),
        F.max(swing_ratio("min_price", "max_price") * 100).alias("max_swing_pct"),
    )
    at_worst = reports.avg_change_at_worst_by(gs, daily)  # has every dashboard
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_alerts", "n_targets")]
    return at_worst.join(figures, "dashboard_id", "left").select(
        "dashboard_id", *counts, "worst_change_24h", "best_change_24h",
        F.col("avg_change_1h").alias("avg_change_at_worst"), "max_swing_pct",
    )
