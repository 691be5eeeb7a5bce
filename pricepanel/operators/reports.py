"""The dashboard reports, written once for a single scope and once for many
scopes at a time (per watchlist, per exchange or per dashboard).

"Top" always means equality with an extreme, so every tie is returned and an
all-NULL column returns nothing. Single-scope extremes are scalar subqueries;
grouped extremes are a partial aggregation per group joined back on
(group, value), so a large group never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.expressions import (
    ALL_ASSETS,
    DEFAULT_DROP_THRESHOLD,
    DEFAULT_PRICE_TARGET,
    crossed,
    instrument_label,
    mask_unless_below,
    swing_ratio,
)
from pricepanel.operators.scopes import GroupedScope, Scope
from pricepanel.schemas import KEY, SUMMARY_COLUMNS

# ---------------------------------------------------------------- helpers


def top_with_ties(df: DataFrame, expr: Column, highest: bool) -> DataFrame:
    """All rows whose ``expr`` equals its maximum (or minimum)."""
    agg = F.max(expr) if highest else F.min(expr)
    return df.where(expr == df.agg(agg).scalar())


def top_with_ties_by(df: DataFrame, group: list[str], value: str, highest: bool) -> DataFrame:
    """Per group, all rows whose ``value`` column equals the group's extreme.

    The extremes (one row per group, partially aggregated map-side) join back
    on (group, value), so even a group holding most rows spreads over many
    tasks by value, and rows away from the extreme never match.
    """
    agg = F.max(value) if highest else F.min(value)
    extremes = df.groupBy(*group).agg(agg.alias("_extreme")).select(
        *[F.col(g).alias(f"_x_{g}") for g in group], "_extreme"
    )
    cond = [F.col(g).eqNullSafe(F.col(f"_x_{g}")) for g in group] + [F.col(value) == F.col("_extreme")]
    return df.join(extremes, cond).drop("_extreme", *[f"_x_{g}" for g in group])


def _threshold(t) -> Column:
    return t if isinstance(t, Column) else F.lit(float(t))


# ---------------------------------------------------------------- single scope


def drop_alerts(scope: Scope, threshold: float = DEFAULT_DROP_THRESHOLD) -> DataFrame:
    """Instruments whose hourly or daily change is at or below the threshold.

    Each change is shown as text only when strictly below the threshold, so a
    change exactly at it shows ``'-'``. Ordered by the raw hourly, then daily
    change, ascending with NULLs first.
    """
    t = _threshold(threshold)
    return (
        scope.summary.where(crossed("change_1h", t) | crossed("change_24h", t))
        .orderBy(F.col("change_1h").asc_nulls_first(), F.col("change_24h").asc_nulls_first())
        .select(
            "exchange_id",
            "base_asset",
            mask_unless_below("change_1h", t).alias("drop_1h"),
            mask_unless_below("change_24h", t).alias("drop_24h"),
        )
    )


def above_target(scope: Scope, target: float = DEFAULT_PRICE_TARGET) -> DataFrame:
    """Current price strictly above the target, highest first."""
    return (
        scope.summary.where(F.col("current_price") > F.lit(float(target)))
        .orderBy(F.col("current_price").desc())
        .select("exchange_id", "base_asset", F.col("current_price").alias("price"))
    )


def worst_loss_moment(scope: Scope) -> DataFrame:
    """The lowest daily change, with the time of that instrument's lowest price."""
    return top_with_ties(scope.summary, F.col("change_24h"), highest=False).select(
        "exchange_id", "base_asset", "change_24h", F.col("min_time").alias("low_time")
    )


def avg_change_at_worst(scope: Scope) -> DataFrame:
    """One row: the mean hourly change of scoped daily rows at the earliest
    low time among the worst losers; NULL when nothing matches."""
    moment = worst_loss_moment(scope).agg(F.min("low_time")).scalar()
    return scope.daily.where(F.col("price_time") == moment).agg(
        F.avg(F.col("change_1h").cast("double")).alias("avg_change_1h")
    )


def _with_swing(summary: DataFrame) -> DataFrame:
    return summary.withColumn("_ratio", swing_ratio("min_price", "max_price"))


def most_volatile(scope: Scope) -> DataFrame:
    """The largest relative low-to-high swing, with the time of the low."""
    return top_with_ties(_with_swing(scope.summary), F.col("_ratio"), highest=True).select(
        "exchange_id",
        "base_asset",
        "min_price",
        "max_price",
        (F.col("_ratio") * F.lit(100.0)).alias("swing_pct"),
        F.col("min_time").alias("low_time"),
    )


def current_values(scope: Scope) -> DataFrame:
    """Label and current price of every scoped instrument, highest first."""
    return scope.summary.orderBy(F.col("current_price").desc_nulls_last()).select(
        instrument_label().alias("instrument"), F.col("current_price").alias("price")
    )


def _movers(scope: Scope, highest: bool) -> DataFrame:
    return top_with_ties(scope.summary, F.col("change_24h"), highest=highest)


def top_gainer(scope: Scope) -> DataFrame:
    """The highest daily change, even if negative."""
    return _movers(scope, True).select(instrument_label().alias("instrument"), "change_24h")


def top_loser(scope: Scope) -> DataFrame:
    """The lowest daily change, even if positive."""
    return _movers(scope, False).select(instrument_label().alias("instrument"), "change_24h")


def _series(scope: Scope, highest: bool) -> DataFrame:
    winners = _movers(scope, highest).select(*KEY).distinct()
    return scope.daily.join(winners, KEY, "left_semi").select(
        instrument_label().alias("instrument"), "price", "price_time"
    )


def top_gainer_series(scope: Scope) -> DataFrame:
    """The retained price series of every top gainer, unordered."""
    return _series(scope, True)


def top_loser_series(scope: Scope) -> DataFrame:
    """The retained price series of every top loser, unordered."""
    return _series(scope, False)


def total_value_series(scope: Scope) -> DataFrame:
    """Unweighted sum of scoped prices per snapshot; no gaps are filled."""
    return scope.daily.groupBy("price_time").agg(F.sum(F.col("price").cast("double")).alias("total_price")).select(
        F.lit(ALL_ASSETS).alias("series"), "total_price", "price_time"
    )


def asset_lookup(scope: Scope, asset: str | None = None) -> DataFrame:
    """Every summary column for one asset; default the least asset code."""
    a = F.lit(asset) if asset is not None else scope.summary.agg(F.min("base_asset")).scalar()
    return scope.summary.where(F.col("base_asset") == a).select(*SUMMARY_COLUMNS)


# ---------------------------------------------------------------- many scopes


def drop_alerts_by(gs: GroupedScope, threshold=DEFAULT_DROP_THRESHOLD) -> DataFrame:
    """Drop alerts of every scope; ``threshold`` may be a per-group column."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return gs.summary.where(crossed("change_1h", t) | crossed("change_24h", t)).select(
        *gs.group,
        "exchange_id",
        "base_asset",
        mask_unless_below("change_1h", t).alias("drop_1h"),
        mask_unless_below("change_24h", t).alias("drop_24h"),
    )


def above_target_by(gs: GroupedScope, target=DEFAULT_PRICE_TARGET) -> DataFrame:
    t = target if isinstance(target, Column) else F.lit(float(target))
    return gs.summary.where(F.col("current_price") > t).select(
        *gs.group, "exchange_id", "base_asset", F.col("current_price").alias("price")
    )


def worst_loss_moment_by(gs: GroupedScope) -> DataFrame:
    return top_with_ties_by(gs.summary, gs.group, "change_24h", highest=False).select(
        *gs.group, "exchange_id", "base_asset", "change_24h", F.col("min_time").alias("low_time")
    )


def avg_change_at_worst_by(gs: GroupedScope, daily: DataFrame) -> DataFrame:
    """One row per group: mean hourly change of the group's daily rows at the
    earliest low time of its worst losers (NULL when there is none).

    An exchange's changes are summed once per snapshot, however many groups
    cover it; only the sums are handed to its groups.
    """
    moments = worst_loss_moment_by(gs).groupBy(*gs.group).agg(F.min("low_time").alias("at"))
    changes = daily.where("change_1h is not null").select(
        *KEY, F.col("price_time").alias("at"), F.col("change_1h").cast("double").alias("_sum"), F.lit(1).alias("_n")
    )
    parts = []
    if gs.exchanges is not None:
        totals = changes.groupBy("exchange_id", "at").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
        parts.append(gs.exchanges.join(moments, gs.group).join(totals, ["exchange_id", "at"]))
    if gs.pairs is not None:
        parts.append(gs.pairs.join(moments, gs.group).join(changes, [*KEY, "at"]))
    scoped = parts[0].select(*gs.group, "_sum", "_n")
    for part in parts[1:]:
        scoped = scoped.unionByName(part.select(*gs.group, "_sum", "_n"))
    means = scoped.groupBy(*gs.group).agg((F.sum("_sum") / F.sum("_n")).alias("avg_change_1h"))
    return gs.groups.join(means, gs.group, "left")


def most_volatile_by(gs: GroupedScope) -> DataFrame:
    return top_with_ties_by(_with_swing(gs.summary), gs.group, "_ratio", highest=True).select(
        *gs.group,
        "exchange_id",
        "base_asset",
        "min_price",
        "max_price",
        (F.col("_ratio") * F.lit(100.0)).alias("swing_pct"),
        F.col("min_time").alias("low_time"),
    )


def current_values_by(gs: GroupedScope) -> DataFrame:
    return gs.summary.select(*gs.group, instrument_label().alias("instrument"), F.col("current_price").alias("price"))


def movers_by(gs: GroupedScope, highest: bool) -> DataFrame:
    return top_with_ties_by(gs.summary, gs.group, "change_24h", highest=highest)


def top_movers_by(gs: GroupedScope) -> DataFrame:
    """Top gainers and top losers of every scope, tagged with ``side``."""
    out = []
    for side, highest in (("gainer", True), ("loser", False)):
        out.append(
            movers_by(gs, highest).select(
                *gs.group, F.lit(side).alias("side"), instrument_label().alias("instrument"), "change_24h"
            )
        )
    return out[0].unionByName(out[1])


def mover_series_by(gs: GroupedScope, daily: DataFrame, highest: bool) -> DataFrame:
    winners = movers_by(gs, highest).select(*gs.group, *KEY).distinct()
    return winners.join(daily.select(*KEY, "price", "price_time"), KEY).select(
        *gs.group, instrument_label().alias("instrument"), "price", "price_time"
    )


def value_series_by(gs: GroupedScope, daily: DataFrame) -> DataFrame:
    """Per group and snapshot, the unweighted sum of scoped prices.

    An exchange is summed once per snapshot, however many groups cover it; only
    the sums are handed to its groups.
    """
    priced = daily.select(*KEY, "price_time", F.col("price").cast("double").alias("_sum"))
    parts = []
    if gs.exchanges is not None:
        totals = priced.groupBy("exchange_id", "price_time").agg(F.sum("_sum").alias("_sum"))
        parts.append(gs.exchanges.join(totals, "exchange_id"))
    if gs.pairs is not None:
        parts.append(gs.pairs.join(priced, KEY))
    columns = [*gs.group, "price_time", "_sum"]
    scoped = parts[0].select(*columns)
    for part in parts[1:]:
        scoped = scoped.unionByName(part.select(*columns))
    return scoped.groupBy(*gs.group, "price_time").agg(F.sum("_sum").alias("total_price"))


def asset_lookup_by(gs: GroupedScope, asset: Column) -> DataFrame:
    return gs.summary.where(F.col("base_asset") == asset).select(*gs.group, *SUMMARY_COLUMNS)
