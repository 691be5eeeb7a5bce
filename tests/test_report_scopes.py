"""Reports on stored tables and with other parameters than the defaults."""

from __future__ import annotations

from pyspark.sql import functions as F

import pytest

from pricepanel import __main__ as cli
from pricepanel import jobs
from pricepanel.operators import reports
from pricepanel.plans import refresh


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def stored(spark, sf0001):
    store = jobs.new_store(spark, "scopes")
    refresh.initial_load(store, jobs.FeedTables(spark, sf0001).history())
    return jobs.FeedTables(spark, sf0001, store)


def test_every_exchange_report_agrees_on_stored_tables(spark, sf0001, stored):
    other = stored.summary().where("exchange_id != 'KESTREL'").agg(F.max("exchange_id")).first()[0]
    scope = stored.exchange(other)
    for name in ("worst_loss_moment", "avg_change_at_worst", "top_gainer_series", "total_value_series", "asset_lookup"):
        rebuilt = getattr(jobs, f"{name}_exchange")(spark, sf0001, exchange=other)
        assert rows(rebuilt) == rows(getattr(reports, name)(scope)), name


def test_parameters_change_the_result(spark, sf0001, stored):
    watchlist = stored.entries().join(stored.summary(), ["exchange_id", "base_asset"]).agg(F.max("watchlist_id")).first()[0]
    scope = stored.portfolio(watchlist)
    prices = [r.current_price for r in scope.summary.collect()]
    assert prices
    assert len(rows(jobs.above_target_portfolio(spark, sf0001, watchlist, target=-1.0))) == sum(p is not None for p in prices)
    assert rows(jobs.above_target_portfolio(spark, sf0001, watchlist, target=1e30)) == []
    assert len(rows(jobs.drop_alerts_portfolio(spark, sf0001, watchlist, threshold=1e6))) == len(prices)
    assert rows(jobs.current_values_exchange(spark, sf0001, exchange="no such exchange")) == []


def test_command_line_parameters(spark, sf0001, tmp_path):
    out = str(tmp_path / "none")
    assert cli.main(["above_target_exchange", sf0001, "--target", "1e30", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 0
    with pytest.raises(SystemExit):
        cli.main(["daily_summary", sf0001, "--target", "1"])
