"""Hand-computed answers for coverage, repeated runs, alert episodes and dashboard
figures. All quotes are made up for the test."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

import numpy as np

from pricepanel.operators import markets, monitoring, series
from pricepanel.plans.dashboards import dashboard_figures
from pricepanel.schemas import DAILY, QUOTES, SUMMARY

START = datetime(2024, 3, 1, 12, 0)
AT = [START + timedelta(minutes=10 * i) for i in range(6)]


def quote(asset, at, exchange="EX0", price=1.0):
    return (exchange, f"{asset}-USD", asset, "USD", price, 0.0, 0.1, 1.0, "open", at, at)


def test_coverage_tells_missing_pages_from_delistings(spark):
    rows = [quote("STAYS", t) for t in AT] + [quote("BACK", t) for t in AT if t != AT[2]] + [quote("GONE", t) for t in AT[:2]]
    rows += [quote(None, AT[0]), quote("STAYS", AT[3])]
    found = {r.snapshot_at: r for r in monitoring.exchange_coverage(spark.createDataFrame(rows, QUOTES)).collect()}
    assert AT[0] not in found
    third = found[AT[2]]
    assert (third.n_usual, third.n_present, third.n_returning) == (3, 1, 1)
    assert abs(third.share - 1 / 3) < 1e-12
    assert (found[AT[5]].n_usual, found[AT[5]].n_present) == (2, 2)


def test_coverage_of_a_dense_feed_across_midnight(spark):
    """More snapshots than one number holds, some on either side of a day's end."""
    at = [datetime(2024, 3, 1, 22, 50) + timedelta(seconds=45 * i) for i in range(180)]
    there = {"A": set(range(180)), "B": {i for i in range(180) if i % 5}, "C": set(range(40, 95)), "D": set(range(0, 180, 3))}
    rows = [quote(a, at[i]) for a, held in there.items() for i in sorted(held)]
    found = monitoring.exchange_coverage(spark.createDataFrame(rows, QUOTES))
    expected = {}
    for i, t in enumerate(at):
        before = [j for j in range(i) if t - at[j] <= timedelta(minutes=62)]
        usual = [a for a, held in there.items() if before and (n := len(held & set(before))) and 2 * n >= len(before)]
        if usual:
            absent = [a for a in usual if i not in there[a]]
            expected[t] = (len(usual), len(usual) - len(absent), sum(max(there[a]) > i for a in absent))
    assert {r.snapshot_at: (r.n_usual, r.n_present, r.n_returning) for r in found.collect()} == expected
    # A group per instrument and snapshot would fill a task's memory.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[exchange_id#\d+, base_asset#\d+, (snapshot_at|at)#", plan)


def test_correlations_of_a_large_watchlist(spark):
    rng, n = np.random.default_rng(1), 450
    changes = rng.normal(size=(n, 6)).astype(np.float32)
    changes[7] = 1.5
    there = rng.random((n, 6)) < 0.8
    daily = [("EX0", f"A{i:03}", 1.0, 0.0, AT[t], float(changes[i, t])) for i in range(n) for t in range(6) if there[i, t]]
    daily = spark.createDataFrame(daily, DAILY)
    pairs = spark.createDataFrame([(1, "EX0", f"A{i:03}") for i in range(n)] + [(2, "EX0", "A003"), (2, "EX0", "A001")], "watchlist_id long, exchange_id string, base_asset string")
    found = markets.watchlist_correlations(daily, pairs)
    rows = {(r.watchlist_id, int(r.asset_a[1:]), int(r.asset_b[1:])): r for r in found.collect()}
    both = {(1, a, b): there[a] & there[b] for a in range(n) for b in range(a + 1, n)}
    both[2, 1, 3] = both[1, 1, 3]
    assert set(rows) == {k for k, shared in both.items() if shared.any()}
    for (w, a, b), r in rows.items():
        shared = both[w, a, b]
        assert r.n_times == shared.sum()
        if r.n_times == 1 or 7 in (a, b):
            assert r.correlation is None
        else:
            assert abs(r.correlation - np.corrcoef(changes[a, shared].astype(float), changes[b, shared].astype(float))[0, 1]) < 1e-9
    # Joined by time as well, every pair would bring a row for each time.
    assert not re.search(r"Join Inner.*price_time", found._jdf.queryExecution().optimizedPlan().toString())


def test_repeated_runs_keep_one_copy(spark):
    twice = [quote(a, AT[0]) for a in "ABC"] * 2 + [quote("D", AT[0])]  # D came with one of the runs only
    once = [quote(a, AT[1]) for a in "ABC"] + [quote("A", AT[1])]  # a minority repeats
    history = spark.createDataFrame(twice + once, QUOTES)
    repaired = monitoring.repair_reruns(history)
    names = lambda df, at: sorted(r.base_asset for r in df.where(df.ingested_at == at).collect())
    assert names(repaired, AT[0]) == ["A", "B", "C", "D"]
    assert names(repaired, AT[1]) == ["A", "A", "B", "C"]
    again = monitoring.repair_reruns(repaired)
    assert sorted(map(str, again.collect())) == sorted(map(str, repaired.collect()))
    assert monitoring.repair_reruns(history.limit(0)).count() == 0


def test_alert_episodes(spark):
    changes = [(-6.0, 0.0), (0.0, -5.0), (0.0, 0.0), (None, -9.0), (None, None)]
    pairs = [("EX0", "A", 10.0 + i, c24, AT[i], c1) for i, (c1, c24) in enumerate(changes)]
    pairs.append(pairs[0])
    found = series.alert_episodes(spark.createDataFrame(pairs, "exchange_id string, base_asset string, price float, change_24h float, price_time timestamp, change_1h float"), -5.0)
    found = found.orderBy("started_at").collect()
    assert [tuple(r)[2:] for r in found] == [(AT[0], AT[1], 2, -6.0, -5.0, 10.0), (AT[3], AT[3], 1, None, -9.0, 13.0)]


def test_dashboard_figures(spark):
    base = {"price_time": AT[1], "min_time": AT[0], "max_time": AT[1]}
    rows = [
        {"exchange_id": "EX0", "base_asset": "A", "current_price": 50.0, "change_1h": -1.0, "change_24h": -8.0, "min_price": 40.0, "max_price": 60.0},
        {"exchange_id": "EX0", "base_asset": "B", "current_price": 5.0, "change_1h": 2.0, "change_24h": 3.0, "min_price": 0.0, "max_price": 9.0},
    ]
    summary = spark.createDataFrame([tuple({**base, **r}[f.name] for f in SUMMARY) for r in rows], SUMMARY)
    daily = [{"exchange_id": "EX0", "base_asset": a, "price": 1.0, "change_24h": 0.0, "price_time": AT[0], "change_1h": c} for a, c in [("A", -4.0), ("B", 1.0), ("C", None)]]
    daily = spark.createDataFrame([tuple(r[f.name] for f in DAILY) for r in daily], DAILY)
    boards = [(1, "exchange", None, "EX0", -5.0, 20.0, None), (2, "portfolio", 7, None, None, None, None), (3, "exchange", None, "EX9", -5.0, 20.0, None)]
    boards = spark.createDataFrame(boards, "dashboard_id long, scope_kind string, watchlist_id long, exchange_id string, drop_threshold float, price_target float, lookup_asset string")
    entries = spark.createDataFrame([(7, "EX0", "B")] * 2, "watchlist_id long, exchange_id string, base_asset string")
    found = {r[0]: tuple(r)[1:] for r in dashboard_figures(summary, daily, entries, boards).collect()}
    assert found == {
        1: (2, 1, 1, -8.0, 3.0, -1.5, 50.0),
        2: (1, 0, 0, 3.0, 3.0, 1.0, None),
        3: (0, 0, 0, None, None, None, None),
    }
