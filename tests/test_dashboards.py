"""The all-dashboards job equals the single-scope reports run one dashboard at
a time with that dashboard's scope and settings."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import numpy as np

from pricepanel import jobs
from pricepanel.operators import reports, scopes
from pricepanel.plans.dashboards import REPORT_NAMES


def _rows(df):
    return Counter(json.dumps(r.asDict(), default=str, sort_keys=True) for r in df.collect())


def _norm(text):
    d = json.loads(text)
    for k, v in d.items():
        if isinstance(v, str) and "T" in v and v[:4].isdigit():
            d[k] = v.replace("T", " ").replace("Z", "")
        if isinstance(v, float):
            d[k] = float(np.float32(v))
    return json.dumps(d, default=str, sort_keys=True)


def test_dashboard_reports_match_single_scopes(spark, sf001):
    t = jobs.FeedTables(spark, sf001)
    got = defaultdict(Counter)
    for r in jobs.dashboard_reports(spark, sf001).collect():
        got[(r.dashboard_id, r.report)][_norm(r.row)] += 1
    boards = t.dashboards().collect()
    assert boards
    for b in boards:
        if b.scope_kind == "portfolio":
            scope = scopes.portfolio_scope(t.summary(), t.daily(), t.entries(), b.watchlist_id)
        else:
            scope = scopes.exchange_scope(t.summary(), t.daily(), b.exchange_id)
        want = {
            "worst_loss_moment": reports.worst_loss_moment(scope),
            "avg_change_at_worst": reports.avg_change_at_worst(scope),
            "most_volatile": reports.most_volatile(scope),
            "current_values": reports.current_values(scope),
            "top_gainer": reports.top_gainer(scope),
            "top_gainer_series": reports.top_gainer_series(scope),
            "top_loser": reports.top_loser(scope),
            "top_loser_series": reports.top_loser_series(scope),
            "total_value_series": reports.total_value_series(scope),
        }
        if b.drop_threshold is not None:
            want["drop_alerts"] = reports.drop_alerts(scope, b.drop_threshold)
        if b.price_target is not None:
            want["above_target"] = reports.above_target(scope, b.price_target)
        if b.lookup_asset is not None and b.scope_kind == "exchange":
            want["asset_lookup"] = reports.asset_lookup(scope, b.lookup_asset)
        for name in REPORT_NAMES:
            expected = Counter()
            if name in want:
                for k, v in _rows(want[name]).items():
                    expected[_norm(k)] += v
            assert got[(b.dashboard_id, name)] == expected, (b.dashboard_id, name)
