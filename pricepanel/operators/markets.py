"""Market reports: candles, price gaps, breakouts, fair prices, trading status, and what
portfolios hold, are worth and gain."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.expressions import DAILY_RETENTION, elapsed, instant, interval_micros, keys_present, micros
from pricepanel.operators.series import newest_time
from pricepanel.schemas import KEY
from pricepanel.session import broadcast_if_small

SERIES_PER_PART = 200  # instruments of a watchlist that one part holds


def price_candles(quotes: DataFrame, width: str = "1 hour") -> DataFrame:
    """Open, high, low and close of every instrument per ``width`` of UTC time.

    Of several prices at the first or last moment the least counts. Spans
    without a price have no row. One aggregation with map-side combining.
    """
    priced = quotes.where(keys_present() & F.col("price").isNotNull())
    at = F.window("ingested_at", width)["start"].alias("candle_at")
    # The least struct has the earliest time and then the least price; negated time gives the latest.
    first = F.min(F.struct("ingested_at", "price"))["price"]
    last = F.min(F.struct(-F.unix_micros("ingested_at"), F.col("price")))["price"]
    return priced.groupBy(*KEY, at).agg(
        first.alias("open"), F.max("price").alias("high"), F.min("price").alias("low"), last.alias("close"),
        F.count_distinct("ingested_at").alias("n_snapshots"),
    )


def cross_exchange_gaps(quotes: DataFrame) -> DataFrame:
    """Per snapshot and asset with a price on two exchanges or more, where it is
    cheapest and dearest. An exchange's price is its least one above 0."""
    offers = quotes.where(keys_present() & (F.col("price") > 0)).groupBy("ingested_at", "base_asset", "exchange_id")
    offers = offers.agg(F.min("price").alias("price"))
    low = F.min(F.struct("price", "exchange_id"))
    high = F.min(F.struct((-F.col("price")).alias("price"), F.col("exchange_id")))  # ties: the first exchange
    gaps = offers.groupBy(F.col("ingested_at").alias("snapshot_at"), "base_asset").agg(
        F.count(F.lit(1)).alias("n_exchanges"), low.alias("low"), high.alias("high")
    )
    low_price, high_price = F.col("low.price"), -F.col("high.price")
    gap = (high_price.cast("double") - low_price.cast("double")) * 100 / low_price.cast("double")
    return gaps.where("n_exchanges > 1").select(
        "snapshot_at", "base_asset", "n_exchanges", F.col("low.exchange_id").alias("low_exchange"), low_price.alias("low_price"),
        F.col("high.exchange_id").alias("high_exchange"), high_price.alias("high_price"), gap.alias("gap_pct"),
    )


def held_prices(quotes: DataFrame, holdings: DataFrame) -> DataFrame:
    """The mean distinct price of every held instrument in every snapshot."""
    held = broadcast_if_small(holdings.where(keys_present()).select(*KEY).distinct())
    prices = quotes.where("price is not null").select(*KEY, "ingested_at", F.col("price").cast("double").alias("price"))
    # Repeated rows go first, so that a snapshot stored twice changes nothing.
    distinct = prices.join(held, KEY, "left_semi").distinct()
    return distinct.groupBy(*KEY, F.col("ingested_at").alias("snapshot_at")).agg(F.avg("price").alias("price"))


def portfolio_valuation(quotes: DataFrame, holdings: DataFrame) -> DataFrame:
    """The value of each portfolio's lots in every snapshot that prices one of them."""
    lots = holdings.where("quantity is not null").groupBy("watchlist_id", *KEY)
    lots = lots.agg(F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lots"))
    return held_prices(quotes, holdings).join(lots, KEY).groupBy("watchlist_id", "snapshot_at").agg(
        F.sum(F.col("quantity") * F.col("price")).alias("value"), F.sum("lots").alias("n_lots")
    )


def portfolio_allocation(quotes: DataFrame, holdings: DataFrame) -> DataFrame:
    """What each position is worth in the newest snapshot, and its share of the portfolio."""
    newest = quotes.where(F.col("ingested_at") == quotes.agg(F.max("ingested_at")).scalar())
    lots = holdings.where("quantity is not null").groupBy("watchlist_id", *KEY).agg(F.sum("quantity").alias("quantity"))
    positions = lots.join(held_prices(newest, holdings), KEY).withColumn("value", F.col("quantity") * F.col("price"))
    totals = positions.groupBy("watchlist_id").agg(F.sum("value").alias("total"))
    share = F.try_divide(F.col("value") * 100, F.col("total"))
    return positions.join(totals, "watchlist_id").select(
        "watchlist_id", *KEY, "quantity", "price", "value", share.alias("share_pct")
    )


def watchlist_correlations(daily: DataFrame, pairs: DataFrame) -> DataFrame:
    """Correlation of the hourly changes of every two instruments of a watchlist.

    ``pairs`` holds the distinct instruments of every watchlist. The coefficient is
    NULL where one of them never changes or they share one time only. An
    instrument's changes travel as one series, not once per pair and time. Large
    watchlists are cut into parts, and a task compares two of them.
    """

    def correlate(table: pa.Table) -> pa.Table:
        """Compare the series of one part with each other, or those of two parts across."""
        table = table.sort_by([(c, "ascending") for c in KEY])
        series = table["changes"].combine_chunks()
        change = series.flatten().field("change").to_numpy()
        row = np.repeat(np.arange(len(table)), pc.list_value_length(series).to_numpy())
        at = np.unique(series.flatten().field("price_time").cast(pa.int64()).to_numpy(), return_inverse=True)[1]
        shape = (len(table), at.max() + 1)
        values, held, rank = np.zeros(shape), np.zeros(shape, bool), np.zeros(shape, np.int64)
        values[row, at], held[row, at] = change, True
        rank[row, at] = np.unique(change, return_inverse=True)[1]  # equal changes have one rank, NaN too
        part, apart = table["part"].to_numpy(), table["one"][0] != table["two"][0]
        found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, int), np.zeros(0), np.zeros(0, bool))]
        for a in range(len(table)):
            b = np.arange(a + 1, len(table))
            b = b[part[b] != part[a]] if apart else b
            both = held[b] & held[a]
            n = both.sum(axis=1)
            b, both, n = b[n > 0], both[n > 0], n[n > 0]
            constant, centred = np.zeros(len(b), bool), []
            for x, order in ((values[a], rank[a]), (values[b], rank[b])):
                constant |= np.where(both, order, -1).max(axis=1) == np.where(both, order, len(change)).min(axis=1)
                mean = np.where(both, x, 0).sum(axis=1) / n
                centred.append(np.where(both, x - mean[:, None], 0))
            x, y = centred
            with np.errstate(all="ignore"):
                correlation = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1)) / np.sqrt((y * y).sum(axis=1))
            found.append((np.full(len(b), a), b, n, correlation, constant))
        a, b, n, correlation, constant = map(np.concatenate, zip(*found))
        return pa.table({
            "watchlist_id": table["watchlist_id"].take(a),
            "exchange_a": table["exchange_id"].take(a), "asset_a": table["base_asset"].take(a),
            "exchange_b": table["exchange_id"].take(b), "asset_b": table["base_asset"].take(b),
            "n_times": n, "correlation": pa.array(correlation, mask=constant),
        })

    held = daily.where("change_1h is not null").join(pairs.select(*KEY).distinct(), KEY, "left_semi")
    changes = held.groupBy(*KEY, "price_time").agg(F.min("change_1h").cast("double").alias("change"))
    series = changes.groupBy(*KEY).agg(F.collect_list(F.struct("price_time", "change")).alias("changes"))
    parts = pairs.groupBy("watchlist_id").agg(F.ceil(F.count("*") / SERIES_PER_PART).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64(*KEY), F.col("parts")).cast("int").alias("part")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    rows = pairs.join(parts, "watchlist_id").select("watchlist_id", *KEY, part, other).join(series, KEY)
    rows = rows.select("*", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
    return rows.groupBy("watchlist_id", "one", "two").applyInArrow(
        correlate,
        "watchlist_id long, exchange_a string, asset_a string, exchange_b string, asset_b string, n_times long, correlation double",
    )


def portfolio_attribution(quotes: DataFrame, holdings: DataFrame, span: timedelta = DAILY_RETENTION) -> DataFrame:
    """What each position gained or lost between the earliest snapshot within ``span``
    of the newest one and the newest, and what that adds to the portfolio's change in percent.

    Positions without a price at both ends have no row and don't count.
    """
    newest = newest_time(quotes)
    first = None if newest is None else quotes.where(F.col("ingested_at") >= instant(elapsed(newest, -span))).agg(F.min("ingested_at")).first()[0]

    def prices(at: datetime | None, name: str) -> DataFrame:
        quoted = quotes.limit(0) if at is None else quotes.where(F.col("ingested_at") == instant(at))
        return held_prices(quoted, holdings).select(*KEY, F.col("price").alias(name))

    lots = holdings.where("quantity is not null").groupBy("watchlist_id", *KEY).agg(F.sum("quantity").alias("quantity"))
    rows = lots.join(prices(first, "price_before"), KEY).join(prices(newest, "price_now"), KEY)
    rows = rows.withColumn("gain", F.col("quantity") * (F.col("price_now") - F.col("price_before")))
    totals = rows.groupBy("watchlist_id").agg(F.sum(F.col("quantity") * F.col("price_before")).alias("total"))
    return rows.join(totals, "watchlist_id").select(
        "watchlist_id", *KEY, "quantity", "price_before", "price_now", "gain",
        F.try_divide(F.col("gain") * 100, F.col("total")).alias("contribution_pct"),
    )


def range_breakouts(quotes: DataFrame, span: timedelta = DAILY_RETENTION, least_age: timedelta = timedelta(days=1)) -> DataFrame:
    """Every time at which an instrument's price left its range of the ``span`` before.

    Instruments whose first price is younger than ``least_age`` aren't judged. Of
    several prices at one time, the greatest can break out upwards and the least downwards.
    """
    times = quotes.where(keys_present() & F.col("price").isNotNull()).groupBy(*KEY, "ingested_at")
    times = times.agg(F.min("price").alias("low"), F.max("price").alias("high")).withColumn("_us", micros("ingested_at"))
    in_order = Window.partitionBy(*KEY).orderBy("_us")
    before = in_order.rangeBetween(-interval_micros(span), -1)
    judged = times.select(
        "*",
        F.min(F.struct("low", "ingested_at")).over(before).alias("lowest"),
        F.min(F.struct((-F.col("high")).alias("high"), F.col("ingested_at"))).over(before).alias("highest"),
        F.min("_us").over(in_order).alias("_first"),
    ).where(F.col("_first") <= F.col("_us") - interval_micros(least_age))

    def breakout(direction: str, broken: Column, price: str, previous: Column, at: Column) -> Column:
        row = F.struct(
            F.lit(direction).alias("direction"), F.col(price).alias("price"), previous.alias("previous_price"), at.alias("previous_at")
        )
        return F.when(broken, row)

    top = -F.col("highest.high")
    both = F.array(
        breakout("high", F.col("high") > top, "high", top, F.col("highest.ingested_at")),
        breakout("low", F.col("low") < F.col("lowest.low"), "low", F.col("lowest.low"), F.col("lowest.ingested_at")),
    )
    return judged.select(F.col("ingested_at").alias("snapshot_at"), *KEY, F.inline(F.filter(both, lambda b: b.isNotNull())))


def reference_prices(quotes: DataFrame) -> DataFrame:
    """One price per asset and snapshot over all exchanges, weighted by volume.

    ``top_share`` is the largest exchange's part of the volume. Repeated quotes count once.
    """
    fields = ["ingested_at", "exchange_id", "symbol", "base_asset", "quote_asset", "price", "volume_24h"]
    offers = quotes.where(keys_present() & (F.col("price") > 0) & (F.col("volume_24h") > 0)).select(*fields).distinct()
    volume = F.col("volume_24h").cast("double")
    venues = offers.groupBy("ingested_at", "base_asset", "exchange_id").agg(
        F.sum(volume).alias("volume"), F.sum(F.col("price").cast("double") * volume).alias("worth")
    )
    total = F.sum("volume")
    return venues.groupBy(F.col("ingested_at").alias("snapshot_at"), "base_asset").agg(
        F.count("*").alias("n_exchanges"), total.alias("total_volume"),
        (F.sum("worth") / total).alias("reference_price"), (F.max("volume") / total).alias("top_share"),
    )


def market_status_periods(quotes: DataFrame) -> DataFrame:
    """The unbroken runs of snapshots in which a market had the same status.

    ``valid_to`` is the start of the market's next period, null for its last. Of
    several statuses at one time the least counts; no status is one of its own.
    Snapshots without the market neither end nor extend a period.
    """
    market = ["exchange_id", "symbol"]
    times = quotes.where(keys_present(*market)).groupBy(*market, "ingested_at").agg(F.min("status").alias("status"))
    in_order = Window.partitionBy(*market).orderBy("ingested_at")
    same = F.lag("status").over(in_order).eqNullSafe(F.col("status")) & (F.row_number().over(in_order) > 1)
    starts = times.select("*", F.when(same, 0).otherwise(1).alias("_starts"))
    runs = starts.withColumn("_run", F.sum("_starts").over(in_order)).groupBy(*market, "_run").agg(
        F.min("status").alias("status"), F.min("ingested_at").alias("valid_from"), F.count("*").alias("n_snapshots")
    )
    following = F.lead("valid_from").over(Window.partitionBy(*market).orderBy("valid_from"))
    return runs.select(*market, "status", "valid_from", following.alias("valid_to"), "n_snapshots")


def resolve_watchlists(entries: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each instrument typed into a watchlist with the listed one that it means.

    An entry that isn't listed as typed is ``corrected`` if exactly one listed
    instrument differs from it in case and outer white space only; it is ``ambiguous``
    if several do, else ``unknown``.
    """

    def plain(c: str) -> Column:
        return F.lower(F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))

    listed = quotes.where(keys_present()).select(*KEY).distinct()
    typed = entries.select("watchlist_id", *KEY).distinct()
    alike = listed.groupBy(plain("exchange_id").alias("_exchange"), plain("base_asset").alias("_asset")).agg(
        F.count("*").alias("_alike"), F.min(F.struct(*KEY)).alias("_listed")
    )
    exact = listed.withColumn("_exact", F.lit(True))
    rows = typed.join(exact, KEY, "left").join(
        alike, (plain("exchange_id") == F.col("_exchange")) & (plain("base_asset") == F.col("_asset")), "left"
    )
    status = (
        F.when(F.col("_exact"), "exact").when(F.col("_alike") == 1, "corrected").when(F.col("_alike") > 1, "ambiguous").otherwise("unknown")
    )

    def found(c: str) -> Column:
        return F.when(F.col("_exact"), F.col(c)).when(F.col("_alike") == 1, F.col(f"_listed.{c}"))

    return rows.select(
        "watchlist_id", *KEY, status.alias("status"), found("exchange_id").alias("listed_exchange"), found("base_asset").alias("listed_asset")
    )
