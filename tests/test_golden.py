"""A small hand-built feed with hand-computed answers.

Four snapshots; instruments chosen for tied extremes, an exact threshold, an
exact price target, a delisting, a tie for the worst loss, a zero divisor, a
new listing and an all-NULL price series. The prices are made up for the test.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from pricepanel.operators import reports, scopes, series, summary
from pricepanel.schemas import QUOTES

T = [datetime(2021, 10, 21, 5, 0), datetime(2021, 10, 21, 5, 10), datetime(2021, 10, 21, 6, 2), datetime(2021, 10, 21, 6, 12)]
FEED = {
    ("EX0", "UP"): ([100, 100, 120, 120], 8),
    ("EX0", "EDGE"): ([200, 200, 190, 190], -5),
    ("EX0", "DOWN"): ([50000, 40000, 25000, 30000], -10),
    ("EX0", "GONE"): ([10, 10, 10, "absent"], 0),
    ("EX1", "TIE"): ([40000, 32000, 36000, 36000], -10),
    ("EX1", "ZERO"): ([0, 0, 1, 2], 1),
    ("EX1", "NEW"): (["absent", "absent", 10, 11], 50),
    ("EX1", "BLANK"): ([None, None, None, None], 0),
}
PORTFOLIO = [("EX0", "UP"), ("EX0", "EDGE"), ("EX0", "DOWN"), ("EX0", "GONE"), ("EX1", "TIE"), ("EX1", "ZERO")]


def quote(ex, asset, price, c24, at):
    p = None if price is None else float(price)
    return (ex, f"{asset}-USD", asset, "USD", p, float(c24), 0.1, 1000.0, "open", at - timedelta(minutes=1), at)


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        quote(ex, asset, price, c24, at)
        for (ex, asset), (prices, c24) in FEED.items()
        for price, at in zip(prices, T)
        if price != "absent"
    ]
    # Odd rows: keys with NULL parts match nothing and must not disturb results.
    rows.append(quote(None, "UP", 1.0, 0, T[3]))
    rows.append(quote("EX0", None, 1.0, 0, T[3]))
    return spark.createDataFrame(rows, QUOTES)


@pytest.fixture(scope="module")
def tables(feed):
    daily = series.backfill_daily(feed).cache()
    return daily, summary.daily_summary(daily).cache()


@pytest.fixture(scope="module")
def portfolio(spark, tables):
    daily, snap = tables
    entries = spark.createDataFrame(
        [(7, ex, a, T[0]) for ex, a in PORTFOLIO + [("EX0", "UP")]],
        "watchlist_id bigint, exchange_id string, base_asset string, added_at timestamp",
    )
    return scopes.portfolio_scope(snap, daily, entries, 7)


@pytest.fixture(scope="module")
def exchange(tables):
    daily, snap = tables
    return scopes.exchange_scope(snap, daily, "EX0")


def test_daily_changes(tables):
    daily, _ = tables
    got = {(r.base_asset, r.price_time): r.change_1h for r in daily.collect()}
    assert daily.count() == 27
    expected = {
        "UP": [0, 0, 20, 20],
        "EDGE": [0, 0, -5, -5],
        "DOWN": [0, -20, -50, -25],
        "GONE": [0, 0, 0],
        "TIE": [0, -20, -10, 12.5],
        "ZERO": [None] * 4,
        "BLANK": [None] * 4,
    }
    for asset, changes in expected.items():
        for at, c in zip(T, changes):
            assert got[(asset, at)] == c, (asset, at)
    assert not any(a == "NEW" for a, _ in got)


def test_baselines(feed):
    got = {r.snapshot_at: r.baseline_at for r in series.baseline_times(feed).collect()}
    assert got == {T[0]: T[0], T[1]: T[0], T[2]: T[0], T[3]: T[1]}


def test_summary(tables):
    _, snap = tables
    got = {r.base_asset: r for r in snap.collect()}
    assert set(got) == {"UP", "EDGE", "DOWN", "TIE", "ZERO"}
    want = {
        "UP": (120, 100, T[0], 120, T[2]),
        "EDGE": (190, 190, T[2], 200, T[0]),
        "DOWN": (30000, 25000, T[2], 50000, T[0]),
        "TIE": (36000, 32000, T[1], 40000, T[0]),
        "ZERO": (2, 0, T[0], 2, T[3]),
    }
    for a, (cur, lo, lo_t, hi, hi_t) in want.items():
        r = got[a]
        assert (r.current_price, r.min_price, r.min_time, r.max_price, r.max_time) == (cur, lo, lo_t, hi, hi_t)
        assert r.price_time == T[3]


def test_drop_alerts(portfolio, exchange):
    rows = [tuple(r) for r in reports.drop_alerts(portfolio).collect()]
    assert rows == [("EX0", "DOWN", "-25.0", "-10.0"), ("EX0", "EDGE", "-", "-"), ("EX1", "TIE", "-", "-10.0")]
    assert [r.base_asset for r in reports.drop_alerts(exchange).collect()] == ["DOWN", "EDGE"]


def test_targets_and_losses(portfolio, exchange):
    assert [r.base_asset for r in reports.above_target(portfolio).collect()] == ["TIE"]
    assert reports.above_target(exchange).count() == 0
    assert {(r.base_asset, r.low_time) for r in reports.worst_loss_moment(portfolio).collect()} == {
        ("DOWN", T[2]),
        ("TIE", T[1]),
    }
    assert [(r.base_asset, r.low_time) for r in reports.worst_loss_moment(exchange).collect()] == [("DOWN", T[2])]
    assert reports.avg_change_at_worst(portfolio).first()[0] == pytest.approx(-10.0)
    assert reports.avg_change_at_worst(exchange).first()[0] == pytest.approx(-8.75)


def test_volatility_values_and_movers(portfolio, exchange):
    mv = reports.most_volatile(portfolio).collect()
    assert [(r.base_asset, r.swing_pct) for r in mv] == [("DOWN", 100.0)]
    assert [r.instrument for r in reports.current_values(portfolio).collect()] == [
        "EX1 - TIE", "EX0 - DOWN", "EX0 - EDGE", "EX0 - UP", "EX1 - ZERO"
    ]
    assert [r.instrument for r in reports.current_values(exchange).collect()] == ["EX0 - DOWN", "EX0 - EDGE", "EX0 - UP"]
    assert [r.instrument for r in reports.top_gainer(portfolio).collect()] == ["EX0 - UP"]
    assert reports.top_gainer_series(portfolio).count() == 4
    assert {r.instrument for r in reports.top_loser(portfolio).collect()} == {"EX0 - DOWN", "EX1 - TIE"}
    assert reports.top_loser_series(portfolio).count() == 8
    assert reports.top_loser_series(exchange).count() == 4


def test_value_series(portfolio, exchange):
    got = {r.price_time: r.total_price for r in reports.total_value_series(portfolio).collect()}
    assert got == dict(zip(T, [90300.0, 72300.0, 61311.0, 66312.0]))
    got = {r.price_time: r.total_price for r in reports.total_value_series(exchange).collect()}
    assert got == dict(zip(T, [50310.0, 40310.0, 25320.0, 30310.0]))


def test_lookup_and_empty_scope(spark, tables, exchange):
    daily, snap = tables
    assert [r.base_asset for r in reports.asset_lookup(exchange, "UP").collect()] == ["UP"]
    assert [r.base_asset for r in reports.asset_lookup(exchange).collect()] == ["DOWN"]
    empty = scopes.exchange_scope(snap, daily, "NOWHERE")
    assert reports.drop_alerts(empty).count() == 0
    assert [tuple(r) for r in reports.avg_change_at_worst(empty).collect()] == [(None,)]


def test_gap_longer_than_lookback_gives_zero(spark):
    rows = [quote("EX", "A", 10, 0, T[0]), quote("EX", "A", 12, 0, T[0] + timedelta(minutes=63))]
    daily = series.backfill_daily(spark.createDataFrame(rows, QUOTES))
    assert sorted(r.change_1h for r in daily.collect()) == [0.0, 0.0]


def test_repeated_keys_pair_n_by_m(spark):
    rows = [
        quote("EX", "A", 10, 0, T[0]),
        quote("EX", "A", 20, 0, T[0]),
        quote("EX", "A", 11, 0, T[1]),
        quote("EX", "A", 22, 0, T[1]),
    ]
    daily = series.backfill_daily(spark.createDataFrame(rows, QUOTES))
    assert daily.where(daily.price_time == T[1]).count() == 4


def test_retention_boundary(spark):
    newest = datetime(2021, 10, 22, 6, 12)
    keep = newest - timedelta(days=1, minutes=2)
    rows = [
        quote("EX", "A", 10, 0, keep),
        quote("EX", "A", 10, 0, keep - timedelta(microseconds=1)),
        quote("EX", "A", 10, 0, newest),
    ]
    daily = series.backfill_daily(spark.createDataFrame(rows, QUOTES))
    assert sorted(r.price_time for r in daily.collect()) == [keep, newest]
    assert series.retain_window(daily, None).count() == 2


def test_scope_views_and_fixed_stamp(spark, portfolio):
    portfolio.register("golden_portfolio")
    n = spark.sql("SELECT count(*) FROM golden_portfolio_summary WHERE change_24h <= -5").first()[0]
    assert n == 3
    from pricepanel.schemas import ENVELOPE
    from pricepanel.sources import landing

    # A made-up page with one market and one null element.
    env = spark.createDataFrame(
        [([("EX0", "UP-USD", "UP", "USD", 1.0, 1.0, 0.0, 0.1, 5.0, "open", None, None), None], None)], ENVELOPE
    )
    rows = landing.ingest_snapshot(env, at=T[0]).collect()
    assert len(rows) == 2 and all(r.ingested_at == T[0] for r in rows)
