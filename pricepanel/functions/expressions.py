"""Column expressions shared by the operators. All stay inside Spark's code
generation: no Python runs per row."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Look-back of the hourly change and retention of the rolling daily table.
HOURLY_LOOKBACK = timedelta(minutes=62)
DAILY_RETENTION = timedelta(days=1, minutes=2)
# Drop-alert threshold in percent and price target in USD used by the dashboards.
DEFAULT_DROP_THRESHOLD = -5.0
DEFAULT_PRICE_TARGET = 30000.0
# Label of the unweighted value series.
ALL_ASSETS = "all_assets"


def elapsed(ts: datetime, delta: timedelta) -> datetime:
    """``ts`` moved by an exact elapsed duration.

    Timestamps collected from Spark are naive datetimes in the driver's local
    zone; adding a duration to them directly would count wall-clock time and
    go wrong across a daylight-saving change. The shift is done in UTC.
    """
    moved = ts.astimezone(timezone.utc) + delta
    return moved.astimezone().replace(tzinfo=None)


def instant(ts: datetime) -> Column:
    """The literal of a time collected from Spark.

    A naive local time is ambiguous in the hour that repeats when summer time
    ends; turned into UTC first, it stays the instant it was.
    """
    return F.lit(ts.astimezone(timezone.utc))


def to_epoch_micros(ts: datetime) -> int:
    """Microseconds since 1970 of a time collected from Spark."""
    return (ts.astimezone(timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def from_epoch_micros(micros: int) -> datetime:
    """The time as PySpark hands it out: naive, in the local zone of this process."""
    moment = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)
    return moment.astimezone().replace(tzinfo=None)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(_col(ts))


def interval_micros(d: timedelta) -> int:
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def minutes_between(later, earlier) -> Column:
    """Elapsed minutes from ``earlier`` to ``later`` as a double."""
    return (micros(later) - micros(earlier)).cast("double") / F.lit(60_000_000.0)


def percent_change(new, old) -> Column:
    """``(new - old) * 100 / old`` in double; NULL when either is NULL or old is 0."""
    n = _col(new).cast("double")
    o = _col(old).cast("double")
    return F.try_divide((n - o) * F.lit(100.0), o)


def swing_ratio(low, high) -> Column:
    """``(high - low) / low`` in double; NULL when low is 0 or NULL."""
    lo = _col(low).cast("double")
    return F.try_divide(_col(high).cast("double") - lo, lo)


def instrument_label(exchange="exchange_id", asset="base_asset") -> Column:
    """``exchange - asset``; NULL if either part is NULL."""
    return F.concat(_col(exchange), F.lit(" - "), _col(asset))


def mask_unless_below(x, threshold) -> Column:
    """The value as text when strictly below the threshold, else ``'-'``."""
    x = _col(x)
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(x < t, x.cast("string")).otherwise(F.lit("-"))


def crossed(x, threshold) -> Column:
    """``x <= threshold`` where NULL never qualifies."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.coalesce(_col(x) <= t, F.lit(False))


def stamp_from_path(path) -> Column:
    """Snapshot stamp from a landing path segment ``at=YYYYMMDDTHHMMSS.ffffffZ``;
    NULL (never an error) when the path carries no valid stamp."""
    text = F.regexp_extract(_col(path), r"at=(\d{8}T\d{6}(?:\.\d{1,6})?)Z", 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("yyyyMMdd'T'HHmmss[.SSSSSS]")))


def keys_present(*cols: str) -> Column:
    """Both parts of the instrument key are set."""
    cond = F.lit(True)
    for c in cols or ("exchange_id", "base_asset"):
        cond = cond & F.col(c).isNotNull()
    return cond
