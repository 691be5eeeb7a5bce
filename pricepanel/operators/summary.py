"""Per-instrument summary of the rolling daily table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.expressions import instant, keys_present
from pricepanel.schemas import KEY, SUMMARY_COLUMNS


def price_extremes(
    rows: DataFrame,
    by: list[str] = KEY,
    low: tuple[str, str] = ("price", "price_time"),
    high: tuple[str, str] = ("price", "price_time"),
) -> DataFrame:
    """Low and high price per instrument and the earliest time each occurred.

    One aggregation: the low is the minimum of (price, time), the high the
    minimum of (-price, time), both over non-null prices only, so ties resolve
    to the earliest time without a join back to the daily rows. ``low`` and ``high``
    name the price and time columns, so extremes of parts can be merged as well.
    """

    def least(price: Column, time: str) -> Column:
        return F.min(F.when(price.isNotNull(), F.struct(price.alias("p"), F.col(time).alias("t"))))

    return (
        rows.where(keys_present())
        .groupBy(*by)
        .agg(least(F.col(low[0]), low[1]).alias("_low"), least(-F.col(high[0]), high[1]).alias("_high"))
        .where(F.col("_low").isNotNull())
        .select(
            *by,
            F.col("_low.p").alias("min_price"),
            F.col("_low.t").alias("min_time"),
            (-F.col("_high.p")).alias("max_price"),
            F.col("_high.t").alias("max_time"),
        )
    )


def with_extremes(current: DataFrame, extremes: DataFrame) -> DataFrame:
    """The summary of the newest snapshot's daily rows and their instruments' extremes."""
    current = current.select(*KEY, F.col("price").alias("current_price"), "price_time", "change_1h", "change_24h")
    return current.join(extremes, KEY).select(*SUMMARY_COLUMNS)


def daily_summary(daily: DataFrame, newest=None) -> DataFrame:
    """One row per daily row at the table-wide newest price time whose
    instrument has a non-null price somewhere in the window: its current price
    and changes, plus the window's low and high and when they first occurred.
    Instruments absent from the newest snapshot drop out.

    ``newest`` may be given when it is known from table metadata; by default
    it is the maximum price time, as a scalar subquery.
    """
    if newest is None:
        newest = daily.agg(F.max("price_time")).scalar()
    elif not isinstance(newest, Column):
        newest = instant(newest)
    return with_extremes(daily.where(F.col("price_time") == newest), price_extremes(daily))
