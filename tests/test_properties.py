"""Property tests on random small feeds: the daily table and summary equal a
brute-force reading of their rules, whatever the partitioning; the low never
exceeds the current price and the high is never below it. Feeds are made up
for the test and include repeated rows, NULL keys and NULL or zero prices."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricepanel.operators import series, summary
from pricepanel.schemas import QUOTES

START = datetime(2026, 3, 2)
LOOKBACK = timedelta(minutes=62)
KEEP = timedelta(days=1, minutes=2)

times_st = st.lists(st.integers(0, 40 * 60), min_size=1, max_size=8, unique=True)
row_st = st.tuples(
    st.sampled_from(["EX", "ex", None]),
    st.sampled_from(["A", "B", "A ", None]),
    st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, 10.0, 100.0])),
    st.sampled_from([-6.0, -5.0, 0.0, 3.0]),
)


def f32(x):
    return None if x is None else float(np.float32(x))


def brute_daily(rows):
    times = sorted({r[-1] for r in rows})
    newest = times[-1]
    out = []
    for t in times:
        b = min(x for x in times if t - LOOKBACK <= x <= t)
        for c in rows:
            if c[-1] != t or c[0] is None or c[1] is None:
                continue
            for o in rows:
                if o[-1] == b and o[0] == c[0] and o[1] == c[1]:
                    p, q = c[2], o[2]
                    ch = None if p is None or q is None or q == 0 else f32((p - q) * 100.0 / q)
                    if t >= newest - KEEP:
                        out.append((c[0], c[1], f32(p), f32(c[3]), t, ch))
    return out


def brute_summary(daily):
    if not daily:
        return []
    newest = max(r[4] for r in daily)
    out = []
    for r in daily:
        if r[4] != newest:
            continue
        prices = [(d[2], d[4]) for d in daily if d[0] == r[0] and d[1] == r[1] and d[2] is not None]
        if not prices:
            continue
        lo = min(p for p, _ in prices)
        hi = max(p for p, _ in prices)
        lo_t = min(t for p, t in prices if p == lo)
        hi_t = min(t for p, t in prices if p == hi)
        out.append((r[0], r[1], r[2], r[4], r[5], r[3], lo, lo_t, hi, hi_t))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times=times_st, picks=st.lists(st.tuples(st.integers(0, 7), row_st), min_size=1, max_size=30))
def test_daily_and_summary_match_brute_force(spark, times, picks):
    stamps = [START + timedelta(minutes=m) for m in sorted(times)]
    rows = [(ex, a, p, c, stamps[i % len(stamps)]) for i, (ex, a, p, c) in picks]
    data = [(ex, None, a, None, p, c, None, None, None, None, t) for ex, a, p, c, t in rows]
    df = spark.createDataFrame(data, QUOTES)
    want_daily = brute_daily(rows)
    for parts in (1, 5):
        daily = series.backfill_daily(df.repartition(parts))
        got = [tuple(r) for r in daily.collect()]
        assert Counter(got) == Counter(want_daily)
    snap = [tuple(r) for r in summary.daily_summary(series.backfill_daily(df)).collect()]
    assert Counter(snap) == Counter(brute_summary(want_daily))
    for r in snap:
        if r[2] is not None:
            assert r[6] <= r[2] <= r[8]
