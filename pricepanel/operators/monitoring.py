"""Operational checks over the stored history: snapshot inventory, duplicate
instrument keys, listing changes, coverage, supplied changes, repeated runs and
replay consistency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.expressions import (
    HOURLY_LOOKBACK,
    keys_present,
    micros,
    minutes_between,
    percent_change,
)
from pricepanel.operators.series import earlier_times
from pricepanel.schemas import KEY, QUOTE_COLUMNS
from pricepanel.session import broadcast_if_small, checkpoint_root


def _previous_times(quotes: DataFrame) -> DataFrame:
    """Distinct snapshot times with the one just before each, by time rather
    than file order.

    The lag runs within day partitions; the first snapshot of a day takes the
    last snapshot of the nearest earlier day from a per-day table, which has
    one row per day. No step sorts all snapshot times in one task.
    """
    times = quotes.select(F.col("ingested_at").alias("snapshot_at")).distinct().withColumn(
        "_day", F.to_date("snapshot_at")
    )
    within = times.withColumn(
        "_prev_in_day", F.lag("snapshot_at").over(Window.partitionBy("_day").orderBy(micros("snapshot_at")))
    )
    days = times.groupBy("_day").agg(F.max("snapshot_at").alias("_last"))
    days = days.withColumn("_prev_day_last", F.lag("_last").over(Window.orderBy("_day"))).select(
        "_day", "_prev_day_last"
    )
    return within.join(days, "_day").select(
        "snapshot_at", F.coalesce("_prev_in_day", "_prev_day_last").alias("previous_at")
    )


def snapshot_inventory(quotes: DataFrame) -> DataFrame:
    """One line per stored snapshot: rows, instruments, NULL prices and the gap
    in minutes to the snapshot before it."""
    per = quotes.groupBy(F.col("ingested_at").alias("snapshot_at")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(keys_present(), F.struct(*KEY))).alias("n_instruments"),
        F.count(F.when(F.col("price").isNull(), F.lit(1))).alias("n_null_price"),
    )
    gaps = _previous_times(quotes).select(
        "snapshot_at", minutes_between("snapshot_at", "previous_at").alias("gap_minutes")
    )
    return per.join(gaps, "snapshot_at").select(
        "snapshot_at", "n_rows", "n_instruments", "n_null_price", "gap_minutes"
    )


def duplicate_instrument_keys(quotes: DataFrame) -> DataFrame:
    """Instruments with more than one quote row in one snapshot.

    Rows are first counted per (snapshot, instrument) with a plain partial
    aggregation; the distinct counts, which need every row value, then run
    only over the groups that repeat.
    """
    group = ["snapshot_at", *KEY]
    rows = quotes.where(keys_present()).withColumn("snapshot_at", F.col("ingested_at"))
    repeated = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    full_row = F.struct(*[F.col(c) for c in QUOTE_COLUMNS])
    detail = (
        rows.join(repeated.select(*group), group, "left_semi")
        .groupBy(*group)
        .agg(
            F.count_distinct("quote_asset").alias("n_quote_assets"),
            F.count_distinct(full_row).alias("n_distinct_rows"),
        )
    )
    return repeated.join(detail, group).select(*group, "n_rows", "n_quote_assets", "n_distinct_rows")


def listing_changes(quotes: DataFrame) -> DataFrame:
    """Instruments that appear in ('listed') or disappear from ('unlisted') the
    feed between consecutive snapshots."""
    checkpoint_root(quotes.sparkSession)
    steps = _previous_times(quotes).checkpoint()  # one row per snapshot
    following = steps.where("previous_at is not null").select(F.col("previous_at").alias("at"), F.col("snapshot_at").alias("next_at"))
    times = steps.select(F.col("snapshot_at").alias("at"), "previous_at").join(following, "at", "left")
    # Every row speaks for its own snapshot and for the next one, so one grouping finds both kinds of change.
    roles = F.array(
        F.struct(F.when(F.col("previous_at").isNotNull(), F.col("at")).alias("snapshot_at"), F.lit(True).alias("now")),
        F.struct(F.col("next_at").alias("snapshot_at"), F.lit(False).alias("now")),
    )
    rows = quotes.where(keys_present()).select(F.col("ingested_at").alias("at"), *KEY).join(broadcast_if_small(times), "at")
    rows = rows.select(*KEY, F.inline(roles)).where("snapshot_at is not null")
    seen = rows.groupBy("snapshot_at", *KEY).agg(F.bool_or("now").alias("now"), F.bool_and("now").alias("only_now"))
    change = F.when(F.col("only_now"), "listed").otherwise("unlisted")
    return seen.where("only_now or not now").select("snapshot_at", *KEY, change.alias("change"))


def replay_consistency(history: DataFrame, landed: DataFrame, stamps: DataFrame | None = None) -> DataFrame:
    """For every snapshot both in history and in the landed rows: row counts on
    each side and whether the two multisets of rows are equal.

    Rows are counted per distinct row value on each side (NULLs equal) and the
    counts compared with a full outer join, so no snapshot is gathered into
    one task. ``stamps`` may name the landed snapshots (``ingested_at``) if they
    are known without parsing the landed rows.
    """
    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.select(*QUOTE_COLUMNS).groupBy(*QUOTE_COLUMNS).agg(F.count(F.lit(1)).alias(name))

    stamps = broadcast_if_small(landed.select("ingested_at").distinct() if stamps is None else stamps)
    h = counted(history.join(stamps, "ingested_at", "left_semi"), "h")
    l_ = counted(landed, "l").select(*[F.col(c).alias(f"l_{c}") for c in QUOTE_COLUMNS], "l")
    cond = F.lit(True)
    for c in QUOTE_COLUMNS:
        cond = cond & F.col(c).eqNullSafe(F.col(f"l_{c}"))
    both = h.join(l_, cond, "full_outer").select(
        F.coalesce(F.col("ingested_at"), F.col("l_ingested_at")).alias("snapshot_at"),
        F.coalesce(F.col("h"), F.lit(0)).alias("h"),
        F.coalesce(F.col("l"), F.lit(0)).alias("l"),
    )
    return (
        both.groupBy("snapshot_at")
        .agg(
            F.sum("h").alias("n_history"),
            F.sum("l").alias("n_landing"),
            F.bool_and(F.col("h") == F.col("l")).alias("identical"),
        )
        .where((F.col("n_history") > 0) & (F.col("n_landing") > 0))
        .select("snapshot_at", "n_history", "n_landing", "identical")
    )


def exchange_coverage(quotes: DataFrame, lookback: timedelta = HOURLY_LOOKBACK) -> DataFrame:
    """Per exchange and snapshot, how many of its usual instruments are present.

    Usual are those in at least half of the snapshots of the ``lookback`` before.
    Of the absent ones, ``n_returning`` appear again later: they point to missing
    pages, the others to delistings. Snapshots with none before them in reach
    have no rows.
    """
    checkpoint_root(quotes.sparkSession)
    day = F.to_date("snapshot_at").alias("day")
    steps = earlier_times(quotes, timedelta(microseconds=1), lookback).select(day, "*").checkpoint()  # a few rows per snapshot
    before = steps.select("day", "snapshot_at", F.col("baseline_at").alias("at"), F.lit(True).alias("earlier"))
    own = steps.select("day", "snapshot_at", F.col("snapshot_at").alias("at"), F.lit(False).alias("earlier")).distinct()
    needed = before.union(own)

    # The snapshots that a day needs are numbered. An instrument's presence in 64 of them is one
    # number, so that an aggregation holds a few groups per instrument instead of one per quote.
    place = F.row_number().over(Window.partitionBy("day").orderBy("at")) - 1
    places = needed.select("day", "at").distinct().select("day", "at", F.floor(place / 64).cast("int").alias("word"), (place % 64).alias("place"))
    places = places.select("day", "at", "word", F.expr("shiftleft(1L, place)").alias("bit")).checkpoint()

    marks = needed.join(places, ["day", "at"]).groupBy("day", "snapshot_at", "word").agg(
        F.bit_or(F.when(F.col("earlier"), F.col("bit")).otherwise(0)).alias("before"),
        F.bit_or(F.when(F.col("earlier"), 0).otherwise(F.col("bit"))).alias("now"),
    )
    judged = marks.groupBy("day", "snapshot_at").agg(
        F.sum(F.bit_count("before")).alias("n_before"), F.collect_list(F.struct("word", "before", "now")).alias("marks")
    )

    seen = quotes.where(keys_present()).select(*KEY, F.col("ingested_at").alias("at"))
    words = seen.join(broadcast_if_small(places), "at").groupBy(*KEY, "day", "word").agg(F.bit_or("bit").alias("bits"))
    days = words.groupBy(*KEY, "day").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"))
    last = seen.groupBy(*KEY).agg(F.max("at").alias("last_at"))

    def common(mark: Column, which: str) -> Column:
        """How many of the mark's snapshots have the instrument."""
        return F.bit_count(F.coalesce(F.try_element_at("words", mark["word"]), F.lit(0)).bitwiseAND(mark[which]))

    n = F.aggregate("marks", F.lit(0), lambda total, mark: total + common(mark, "before"))
    there = F.exists("marks", lambda mark: common(mark, "now") > 0)
    usual = days.join(last, KEY).join(broadcast_if_small(judged), "day").select(
        "exchange_id", "snapshot_at", "last_at", "n_before", n.alias("n"), there.alias("there")
    )
    present = F.count_if("there")
    return usual.where("n > 0 and 2 * n >= n_before").groupBy("exchange_id", "snapshot_at").agg(
        F.count(F.lit(1)).alias("n_usual"),
        present.alias("n_present"),
        (present / F.count(F.lit(1))).alias("share"),
        F.count_if(~F.col("there") & (F.col("last_at") > F.col("snapshot_at"))).alias("n_returning"),
    )


def feed_change_check(quotes: DataFrame, tolerance: timedelta = timedelta(minutes=2)) -> DataFrame:
    """Per exchange, how far the supplied 24-hour changes are from stored prices.

    The price a day earlier comes from the earliest snapshot within ``tolerance``
    of 24 hours before. Instruments with several prices or changes in a snapshot,
    or with a price of 0, aren't compared.
    """
    day = timedelta(hours=24)
    steps = earlier_times(quotes, day - tolerance, day + tolerance)
    steps = steps.groupBy("snapshot_at").agg(F.min("baseline_at").alias("baseline_at"))

    def single(name: str):
        return F.when(F.min(name) == F.max(name), F.min(name)).alias(name)

    rows = quotes.where(keys_present()).groupBy(*KEY, F.col("ingested_at").alias("snapshot_at"))
    rows = rows.agg(single("price"), single("change_24h")).where("price != 0")
    day_before = rows.select(*KEY, F.col("snapshot_at").alias("baseline_at"), F.col("price").alias("old_price"))
    pairs = rows.where("change_24h is not null").join(broadcast_if_small(steps), "snapshot_at").join(day_before, [*KEY, "baseline_at"])
    gap = F.abs(F.col("change_24h").cast("double") - percent_change("price", "old_price"))
    return pairs.select("exchange_id", gap.alias("gap")).groupBy("exchange_id").agg(
        F.count(F.lit(1)).alias("n_compared"), F.avg("gap").alias("mean_gap"), F.max("gap").alias("max_gap")
    )


def repair_reruns(quotes: DataFrame) -> DataFrame:
    """History with one copy of each snapshot that repeated runs appended again.

    A snapshot counts as appended k times if at least half of its distinct rows
    occur k times or more; each row then keeps a k-th of its copies, rounded up.
    No distinct row disappears, and repairing the result changes nothing.
    """
    checkpoint_root(quotes.sparkSession)
    counted = quotes.groupBy(*QUOTE_COLUMNS).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    # Per snapshot, how many distinct rows have each count: few rows, whatever its size.
    counts = counted.groupBy("ingested_at", "_n").agg(F.count(F.lit(1)).alias("_rows"))
    snapshot = Window.partitionBy("ingested_at")
    at_least = F.sum("_rows").over(snapshot.orderBy(F.desc("_n")))
    runs = counts.select("ingested_at", "_n", at_least.alias("_at_least"), F.sum("_rows").over(snapshot).alias("_all"))
    runs = runs.where("2 * _at_least >= _all").groupBy("ingested_at").agg(F.max("_n").alias("_runs"))
    copies = F.ceil(F.col("_n") / F.col("_runs")).cast("int")
    rows = counted.join(broadcast_if_small(runs), "ingested_at")
    return rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies))).select(*QUOTE_COLUMNS)


def stale_quotes(quotes: DataFrame, tolerance_minutes: float = 60.0) -> DataFrame:
    """Quotes whose venue update time lags their snapshot stamp by more than
    the tolerance: frozen markets whose price would pass for current. Quotes
    without an update time are not listed."""
    lag = minutes_between("ingested_at", "updated_at")
    return quotes.select(
        F.col("ingested_at").alias("snapshot_at"),
        "exchange_id",
        "base_asset",
        "price",
        "updated_at",
        lag.alias("lag_minutes"),
    ).where(F.col("lag_minutes") > F.lit(float(tolerance_minutes)))


def dual_quote_instruments(quotes: DataFrame) -> DataFrame:
    """Instruments quoted in more than one quote currency within a snapshot
    (such as USD and USDT): their rows pair crosswise in the hourly change.
    Per snapshot and instrument: the quote currencies, row count, lowest and
    highest price and the gap between them in percent of the lowest."""
    group = [F.col("ingested_at").alias("snapshot_at"), *KEY]
    return (
        quotes.where(keys_present())
        .groupBy(*group)
        .agg(
            F.count_distinct("quote_asset").alias("n_quote_assets"),
            F.array_join(F.array_sort(F.collect_set("quote_asset")), ",").alias("quote_assets"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where(F.col("n_quote_assets") > 1)
        .select(
            "snapshot_at",
            *KEY,
            "quote_assets",
            "n_rows",
            "min_price",
            "max_price",
            (F.try_divide(F.col("max_price").cast("double") - F.col("min_price").cast("double"),
                          F.col("min_price").cast("double")) * F.lit(100.0)).alias("gap_pct"),
        )
    )
