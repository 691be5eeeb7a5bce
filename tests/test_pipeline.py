"""Stored-table jobs: ingestion, latest, refresh, replay, as-of summary, JSON
export and replay consistency, checked against brute force or the DuckDB
reference statements run over the same inputs."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from compare import assert_same, duck
from pricepanel import jobs
from pricepanel.operators.reference_sql import statement
from pricepanel.operators import series
from pricepanel.plans import refresh
from pricepanel.sources import json_io, landing
from test_landing import expected_quotes

SUMMARY_SQL = "WITH daily AS (\n" + statement("daily") + "\n)\n" + statement("summary")


def history_rows(folder):
    return [tuple(r.values()) for r in pq.read_table(f"{folder}/quote_history.parquet").to_pylist()]


def expected_history(folder):
    landed = expected_quotes(folder)
    stamps = {r[-1] for r in landed}
    kept = []
    for r in history_rows(folder):
        ts = r[-1].replace(tzinfo=None)
        if ts not in stamps:
            kept.append(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v is not None else v for v in r))
    return kept + landed


def _c(rows):
    return Counter(tuple(float(np.float32(v)) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def ingested(spark, folder, tmp_path_factory):
    """History after ingestion, also written as Parquet for DuckDB."""
    df = jobs.ingest_landing_files(spark, folder)
    out = tmp_path_factory.mktemp("ingested")
    df.toPandas().to_parquet(out / "quote_history.parquet")
    for t in ("landing_files", "watchlist_entries", "dashboards"):
        (out / f"{t}.parquet").symlink_to(f"{folder}/{t}.parquet")
    return df, str(out)


def test_ingest_replaces_landed_snapshots(ingested, folder):
    df, _ = ingested
    assert _c(tuple(r) for r in df.collect()) == _c(expected_history(folder))


def test_latest_is_newest_stamp(spark, folder):
    want = expected_history(folder)
    newest = max(r[-1] for r in want)
    got = jobs.latest_quotes(spark, folder).collect()
    assert _c(tuple(r) for r in got) == _c(r for r in want if r[-1] == newest)


def test_refresh_cycle_equals_backfill_of_new_history(spark, folder, ingested):
    got = jobs.refresh_cycle(spark, folder)
    _, folder = ingested
    cols, expected = duck(folder, statement("daily"))
    assert_same(got.collect(), expected)


def test_refresh_again_changes_nothing(spark, sf001):
    t = jobs.FeedTables(spark, sf001)
    store = jobs.new_store(spark, "rerun")
    refresh.initial_load(store, t.history())
    refresh.refresh_cycle(store, t.landing())
    before = Counter(store.read_daily().collect())
    summary_before = Counter(store.read_summary().collect())
    assert refresh.refresh_cycle(store, t.landing()) == []
    assert Counter(store.read_daily().collect()) == before
    assert Counter(store.read_summary().collect()) == summary_before


def test_refresh_replay_equals_summary_of_new_history(spark, folder, ingested):
    got = jobs.refresh_replay(spark, folder)
    _, folder = ingested
    _, expected = duck(folder, SUMMARY_SQL)
    assert_same(got.collect(), expected)


def test_summary_asof(spark, folder, tmp_path):
    rows = pq.read_table(f"{folder}/quote_history.parquet")
    times = sorted({t for t in rows.column("ingested_at").to_pylist()})
    at = min(t for t in times if t >= times[0] + timedelta(hours=24))
    kept = rows.filter(np.array([t <= at for t in rows.column("ingested_at").to_pylist()]))
    pq.write_table(kept, tmp_path / "quote_history.parquet")
    _, expected = duck(str(tmp_path), SUMMARY_SQL)
    assert_same(jobs.summary_asof(spark, folder).collect(), expected)


def test_snapshot_json_round_trip(spark, sf001, tmp_path):
    history = jobs.FeedTables(spark, sf001).history()
    out = str(tmp_path / "export")
    counts = {r.snapshot_at: r.n_markets for r in json_io.write_snapshot_json(history, out).collect()}
    files = json_io.read_landing_folder(spark, out)
    names = [r.file_path.split("/") for r in files.collect()]
    assert len({name for _, name in names}) == len(names) == len(counts)
    assert all(folder.removeprefix("at=") in name for folder, name in names)
    assert landing.quarantine_bad_documents(files).count() == 0
    back = landing.flatten_snapshot_quotes(files)
    assert _c(tuple(r) for r in back.collect()) == _c(tuple(r) for r in history.collect())
    assert sum(counts.values()) == history.count()
    # The multi-line file reader sees one envelope per exported file.
    scanned = json_io.scan_snapshot_json(spark, out)
    assert scanned.count() == len(counts)
    assert scanned.selectExpr("sum(size(markets))").first()[0] == history.count()


def test_replay_consistency(spark, sf001):
    landed = Counter(expected_quotes(sf001))
    hist = Counter(
        tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v is not None else v for v in r)
        for r in history_rows(sf001)
    )
    got = {r.snapshot_at: r for r in jobs.replay_consistency(spark, sf001).collect()}
    stamps = {r[-1] for r in landed} & {r[-1] for r in hist}
    assert set(got) == stamps and stamps
    for s in stamps:
        a = Counter({k: v for k, v in _c(landed.elements()).items() if k[-1] == s})
        b = Counter({k: v for k, v in _c(hist.elements()).items() if k[-1] == s})
        assert got[s].n_landing == sum(a.values())
        assert got[s].n_history == sum(b.values())
        assert got[s].identical == (a == b)


def test_refresh_with_driver_outside_utc(spark, sf0001, monkeypatch):
    """Timestamps collected to a driver process in another zone still place
    snapshots in the right partitions."""
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        t = jobs.FeedTables(spark, sf0001)
        store = jobs.new_store(spark, "zone")
        refresh.initial_load(store, t.history())
        refresh.refresh_cycle(store, t.landing())
        want = series.backfill_daily(jobs.ingest_landing_files(spark, sf0001))
        assert Counter(store.read_daily().collect()) == Counter(want.collect())
        newest = store.read_latest().agg({"ingested_at": "max"}).first()[0]
        assert newest == store.newest_snapshot()
    finally:
        monkeypatch.delenv("TZ")
        time.tzset()


def test_summary_asof_explicit_moment(spark, sf001, tmp_path):
    rows = pq.read_table(f"{sf001}/quote_history.parquet")
    stamps = rows.column("ingested_at").to_pylist()
    times = sorted(set(stamps))
    at = times[len(times) // 2]
    pq.write_table(rows.filter(np.array([t <= at for t in stamps])), tmp_path / "quote_history.parquet")
    _, expected = duck(str(tmp_path), SUMMARY_SQL)
    got = jobs.summary_asof(spark, sf001, at=at.astimezone().replace(tzinfo=None))
    assert_same(got.collect(), expected)
