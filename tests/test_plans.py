"""Physical-plan checks: built-in expressions only, no all-pairs joins, and
time bounds that reach the Parquet scan."""

from __future__ import annotations

import pytest

from pricepanel import jobs
from pricepanel.operators.reference_sql import QUERIES

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    """The formatted physical plan, with scan filters printed in full."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", sorted(QUERIES) + ["dashboard_reports", "parse_envelopes", "replay_consistency"])
def test_no_python_or_pairs(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    for bad in FORBIDDEN:
        assert bad not in plan, (name, bad)


def test_backfill_pushes_time_bounds(spark, sf0001):
    from pricepanel.operators import series

    plan = plan_text(series.backfill_daily(jobs.FeedTables(spark, sf0001).history()))
    assert "GreaterThanOrEqual(ingested_at" in plan
    assert "LessThanOrEqual(ingested_at" in plan
    # Only the columns the daily table needs are read.
    for line in plan.splitlines():
        if line.startswith("ReadSchema"):
            assert "symbol" not in line and "status" not in line


def test_stored_snapshots_join_without_shuffle(spark, sf0001):
    from pricepanel.operators import series

    store = jobs.new_store(spark, "plan")
    store.write_history(jobs.FeedTables(spark, sf0001).history())
    before, newest = store.times("history")[-6:][::5]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = series.snapshot_changes(store.read("history", times=[newest]), store.read("history", times=[before]))
        plan = plan_text(pairs)
        assert pairs.count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    scans = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert len(scans) == 2 and all("part" in line for line in scans)
    assert plan.count("EqualTo(ingested_at") + plan.count("In(ingested_at") + plan.count("GreaterThanOrEqual(ingested_at") >= 2


def test_summary_reads_one_snapshot_and_hourly_extremes(spark, sf001):
    from pricepanel.plans import refresh

    t = jobs.FeedTables(spark, sf001)
    store = jobs.new_store(spark, "reads")
    refresh.initial_load(store, t.history())
    last = refresh.arrival_order(t.landing())[1]
    refresh.refresh_cycle(store, t.landing().where(refresh.stamp_from_path("file_path") == refresh.instant(last)))
    # The daily rows read come from the part that the last refresh wrote, not from the 24 hours before.
    files = [f for f in refresh.stored_summary(store).inputFiles() if "/daily/" in f]
    rows = spark.read.parquet(*files)
    assert rows.select("price_time").distinct().count() == 1 < len(store.times("daily"))
