"""Landing pages run by run: batches delivered twice, snapshots split across runs
and jobs, and runs that stop half-way leave the tables as one complete run does."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pricepanel import jobs
from pricepanel.operators import series
from pricepanel.plans import notices, refresh
from pricepanel.schemas import QUOTES
from pricepanel.sources import landing
from pricepanel.sources.tables import TableStore
from pricepanel.streaming import landing_stream
from test_plans import plan_text


def test_replayed_batch_adds_nothing(spark, sf001):
    files = jobs.FeedTables(spark, sf001).landing().orderBy("landed_at").limit(6).cache()
    store = jobs.new_store(spark, "replayed")
    first = refresh.ingest(store, files)
    once = Counter(store.read_history().collect())
    taken = Counter(landing_stream.consumed_files(store).collect())
    assert first and refresh.ingest(store, files) == []
    assert Counter(store.read_history().collect()) == once
    assert Counter(landing_stream.consumed_files(store).collect()) == taken
    want = landing.flatten_snapshot_quotes(files)
    assert Counter(store.read_history().collect()) == Counter(want.collect())


def test_pages_of_one_snapshot_in_several_runs(spark, sf001):
    t = jobs.FeedTables(spark, sf001)
    stamped = refresh.with_stamps(t.landing())
    old = t.history().agg(F.max("ingested_at")).first()[0]  # the stored history holds it already
    pages = stamped.where(F.col("snapshot_at") == old).select("file_path", "landed_at", "body")
    paths = sorted(r.file_path for r in pages.collect())
    assert len(paths) > 1
    store = jobs.new_store(spark, "split")
    store.write_history(t.history())
    for p in paths:
        refresh.ingest(store, pages.where(F.col("file_path") == p))
    got = Counter(store.read("history", times=[old]).collect())
    assert got == Counter(landing.flatten_snapshot_quotes(pages).collect())
    assert store.read_history().where(F.col("ingested_at") < old).count() == t.history().where(F.col("ingested_at") < old).count()


def test_a_run_that_stops_leaves_the_last_version(spark, sf001, monkeypatch):
    t = jobs.FeedTables(spark, sf001)
    store = jobs.new_store(spark, "stopped")
    refresh.initial_load(store, t.history())
    tables = ("history", "latest", "landing_log", "daily", "hourly_extremes", "daily_summary")
    before = {name: Counter(store.read(name).collect()) for name in tables}

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(refresh, "rebuild_summary", stop)
        with pytest.raises(RuntimeError):
            refresh.refresh_cycle(store, t.landing())
    assert {name: Counter(store.read(name).collect()) for name in tables} == before
    reader = store.at_version(0)
    assert refresh.refresh_cycle(store, t.landing())
    assert store.versions() == [0, 1]
    assert all(Counter(store.read(name).collect()) != before[name] for name in tables)
    assert {name: Counter(reader.read(name).collect()) for name in tables} == before
    assert Counter(store.read_summary().collect()) == Counter(jobs.refresh_replay(spark, sf001).collect())


def test_only_new_bodies_are_read(spark, sf001):
    t = jobs.FeedTables(spark, sf001)
    store = jobs.new_store(spark, "bodies")
    late = t.landing().agg(F.max("landed_at")).first()[0]
    refresh.ingest(store, t.landing().where(F.col("landed_at") < late))
    fresh = refresh.unconsumed(store, t.landing())
    paths = [r.file_path for r in fresh.collect()]
    assert 0 < len(paths) < 5
    plan = plan_text(refresh.bodies_of(t.landing(), fresh))
    assert any("PushedFilters" in line and paths[0] in line for line in plan.splitlines())


@pytest.mark.parametrize("condition", ["price <= 0", "exchange_id = 'KESTREL' and price > 100", "ingested_at > '2026-03-03 09:00'", "price < -1"])
def test_purge(spark, sf001, condition):
    history = jobs.FeedTables(spark, sf001).history()
    store = jobs.new_store(spark, "purge")
    refresh.initial_load(store, history)
    files = {r[0]: r[1] for r in parts_by_time(store)}
    times = refresh.purge(store, F.expr(condition))
    left = history.where(~F.coalesce(F.expr(condition), F.lit(False)))
    assert Counter(store.read_history().collect()) == Counter(left.collect())
    touched = {r[0] for r in history.where(condition).select("ingested_at").distinct().collect()}
    assert set(times) == touched
    assert all(r[1] == files[r[0]] for r in parts_by_time(store) if r[0] not in touched)
    # The other tables are those of a store that never held the deleted quotes.
    clean = jobs.new_store(spark, "clean")
    refresh.initial_load(clean, left)
    for name in ("latest", "daily", "hourly_extremes", "daily_summary"):
        assert Counter(store.read(name).collect()) == Counter(clean.read(name).collect()), name
    assert refresh.purge(store, F.expr(condition)) == []


def parts_by_time(store):
    newest = max(store.versions())
    return store.spark.table(store.versions_table).where(f"version = {newest} and stored = 'history'").select("at", "part").collect()


@pytest.mark.parametrize("order", ["arrival", "newest first"])
def test_notices_equal_episodes(spark, sf001, order):
    """Snapshots that arrive late lengthen, join, split or withdraw earlier notices."""
    t = jobs.FeedTables(spark, sf001)
    store = jobs.new_store(spark, "notices")
    cut = t.history().agg(F.max("ingested_at")).first()[0] - timedelta(hours=3)
    store.write_history(t.history().where(F.col("ingested_at") < cut))
    notices.update_notices(store, store.times("history"))
    stamps = refresh.arrival_order(t.landing())
    for s in sorted(stamps, reverse=True)[::3] if order == "newest first" else stamps[:4]:
        notices.notice_drops(store, t.landing().where(refresh.stamp_from_path("file_path") == F.lit(s)))
    pairs = series.daily_pairs(store.read_history())
    expected = series.closing_episodes(pairs, -5.0).withColumn("is_open", F.col("closed_at").isNull()).drop("closed_at")
    found = notices.notices(store)
    assert Counter(found.collect()) == Counter(expected.collect())
    assert found.where("is_open").groupBy("exchange_id", "base_asset").count().where("count > 1").count() == 0
    assert found.where("is_open").count() > 0


def test_a_long_drop_does_not_make_updates_read_old_history(spark, monkeypatch):
    at = [datetime(2024, 3, 1) + timedelta(minutes=30 * i) for i in range(60)]
    # Made-up quotes: one instrument falls all the time, one recovers at the end.
    rows = [("EX0", "X", a, "USD", 1.0, -9.0 if a == "A" or i < 59 else 0.0, 0.1, 1.0, "open", t, t) for a in "AB" for i, t in enumerate(at)]
    history = spark.createDataFrame(rows, QUOTES)
    store = jobs.new_store(spark, "long-drop")
    store.write_history(history.where(F.col("ingested_at") < F.lit(at[59])))
    notices.update_notices(store, store.times("history"))
    store.write_history(history.where(F.col("ingested_at") == F.lit(at[59])))
    since, read = [], TableStore.read

    def noted(self, table, **bounds):
        if table == "history":
            since.append(bounds.get("since"))
        return read(self, table, **bounds)

    monkeypatch.setattr(TableStore, "read", noted)
    notices.update_notices(store, store.times("history")[-1:])
    found = {r.base_asset: (r.started_at, r.n_snapshots, r.is_open) for r in notices.notices(store).collect()}
    assert found == {"A": (at[0], 60, True), "B": (at[0], 59, False)}
    assert since and min(since) >= at[56]
