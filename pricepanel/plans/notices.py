"""One notice per price drop, kept up to date as snapshots arrive.

A notice opens when an instrument's hourly or daily change falls to the threshold
and closes at its first calm snapshot. Notices keep the alerts they are made of, so an
update reads history from the earliest new snapshot on only, however long a drop lasts. A
late snapshot counts at its own time and may lengthen, join, split or withdraw notices.
"""

from __future__ import annotations

from bisect import bisect_left
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.expressions import (
    DEFAULT_DROP_THRESHOLD,
    HOURLY_LOOKBACK,
    elapsed,
    from_epoch_micros,
    instant,
    interval_micros,
    to_epoch_micros,
)
from pricepanel.operators import series
from pricepanel.plans import refresh
from pricepanel.schemas import KEY, NOTICES
from pricepanel.sources.tables import TableStore

DAY = interval_micros(timedelta(days=1))


def _times_since(store: TableStore, first: datetime, lookback: timedelta) -> DataFrame:
    """Changes and price of every instrument in each snapshot from ``first`` on, expired ones included."""
    held = [to_epoch_micros(t) for t in store.times("history")]
    later = held[bisect_left(held, to_epoch_micros(first)):]
    if not later:
        return series.alert_times(series.daily_pairs(store.read("history", times=[]), lookback))
    known = refresh.baseline_map(store, refresh.baselines_of(held, later, interval_micros(lookback)))
    history = store.read("history", since=elapsed(first, -lookback))
    return series.alert_times(series.daily_pairs(history, lookback, since=first, baselines=known))


def update_notices(
    store: TableStore, stamps: list[datetime], threshold: float = DEFAULT_DROP_THRESHOLD, lookback: timedelta = HOURLY_LOOKBACK
) -> None:
    """Bring the notices up to date after history changed at ``stamps``."""
    if not stamps or not store.times("history"):
        return
    first = min(stamps, key=to_epoch_micros)
    times, days = _times_since(store, first, lookback), store.times("drop_notices")
    if not days:
        store.replace("drop_notices", _by_day(series.alert_runs(times, threshold)))
        return
    times = times.checkpoint()
    active = times.select(*KEY).distinct().withColumn("_active", F.lit(True))
    # Notices that were open at ``first`` or later can change; one that is open because its
    # instrument has left the feed can't.
    late = (F.coalesce("closed_at", "ended_at") >= instant(first)) | (F.col("closed_at").isNull() & F.col("_active").isNotNull())
    old = store.read("drop_notices").join(active, KEY, "left").withColumn("_changeable", F.coalesce(late, F.lit(False))).checkpoint()
    changeable = old.where("_changeable")
    # Their alerts before ``first`` still hold, so history isn't read again for them.
    before = changeable.select(*KEY, F.inline("alerts")).where(F.col("price_time") < instant(first))
    new = _by_day(series.alert_runs(times.unionByName(before), threshold))
    start = changeable.agg(F.min("started_at")).first()[0]
    since = to_epoch_micros(first if start is None else min(first, start, key=to_epoch_micros)) // DAY * DAY
    kept = old.where(~F.col("_changeable") & (F.col("day") >= instant(from_epoch_micros(since))))
    store.replace("drop_notices", kept.select(*NOTICES.names).union(new), [d for d in days if to_epoch_micros(d) >= since])


def _by_day(runs: DataFrame) -> DataFrame:
    return runs.withColumn("day", F.date_trunc("day", "started_at")).select(*NOTICES.names)


def notice_drops(
    store: TableStore, landing: DataFrame, threshold: float = DEFAULT_DROP_THRESHOLD, lookback: timedelta = HOURLY_LOOKBACK
) -> list[datetime]:
    """Land new files and update the notices, as one version."""
    store.setup()
    with store.new_version():
        stamps = refresh.land(store, landing)
        update_notices(store, stamps, threshold, lookback)
    return stamps


def notices(store: TableStore) -> DataFrame:
    """Every notice, and whether its drop is still on."""
    return store.read("drop_notices").withColumn("is_open", F.col("closed_at").isNull()).drop("closed_at", "alerts", "day")
