"""Landing-file parsing checked against a brute-force parse with Python's json
module, on the sf0.01 tables and on the copy with odd rows."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from pricepanel import jobs
from pricepanel.sources import json_io, landing
from pricepanel.schemas import DECLARED_NON_NULL

FLOATS = {"price_unconverted", "price", "change_24h", "spread", "volume_24h"}
TIMES = {"created_at", "updated_at"}
FIELDS = ["exchange_id", "symbol", "base_asset", "quote_asset", "price", "change_24h",
          "spread", "volume_24h", "status", "updated_at"]


def _reject(_):
    raise ValueError("non-numeric constant")


def first_document(body: str):
    """(document or None, trailing text present)."""
    dec = json.JSONDecoder(parse_constant=_reject)
    text = body.lstrip()
    try:
        doc, end = dec.raw_decode(text)
    except ValueError:
        return None, False
    if not isinstance(doc, dict):
        return None, False
    return doc, bool(text[end:].strip())


def value(name, v):
    if v is None:
        return None
    if name in FLOATS:
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return None
        return float(np.float32(v))
    if name in TIMES:
        return datetime.fromisoformat(v) if isinstance(v, str) else None
    return v if isinstance(v, str) else None


def stamp(path):
    m = re.search(r"at=(\d{8}T\d{6}\.\d{6})Z", path)
    return datetime.strptime(m.group(1), "%Y%m%dT%H%M%S.%f")


def landing_rows(folder):
    return pq.read_table(f"{folder}/landing_files.parquet").to_pylist()


def expected_quotes(folder):
    out = []
    for r in landing_rows(folder):
        doc, _ = first_document(r["body"])
        if doc is None:
            continue
        for m in doc.get("markets") or []:
            m = m if isinstance(m, dict) else {}
            out.append(tuple(value(f, m.get(f)) for f in FIELDS) + (stamp(r["file_path"]),))
    return out


def _floats(rows):
    return Counter(tuple(float(np.float32(v)) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_flatten_matches_brute_force(spark, folder):
    got = jobs.flatten_snapshot_quotes(spark, folder).collect()
    assert _floats([tuple(r) for r in got]) == _floats(expected_quotes(folder))


def test_parse_envelopes(spark, folder):
    got = {r.file_path: r for r in jobs.parse_envelopes(spark, folder).collect()}
    rows = landing_rows(folder)
    assert len(got) == len(rows)
    for r in rows:
        doc, trailing = first_document(r["body"])
        g = got[r["file_path"]]
        assert g.parsed == (doc is not None)
        assert g.snapshot_at == stamp(r["file_path"])
        assert g.trailing_content == trailing
        if doc is None:
            assert g.n_markets is None and g.n_null_markets is None and g.next_cursor is None
        else:
            markets = doc.get("markets") if isinstance(doc.get("markets"), list) else []
            assert g.n_markets == len(markets)
            assert g.n_null_markets == sum(1 for m in markets if m is None)
            nxt = doc.get("next")
            assert g.next_cursor == (nxt if isinstance(nxt, str) else None)


def test_quarantine(spark, folder):
    got = {(r.file_path, r.reason) for r in jobs.quarantine_bad_documents(spark, folder).collect()}
    want = set()
    for r in landing_rows(folder):
        doc, trailing = first_document(r["body"])
        if doc is None:
            want.add((r["file_path"], "unparsable"))
        elif trailing:
            want.add((r["file_path"], "trailing_content"))
    assert got == want
    assert any(reason == "unparsable" for _, reason in got)
    assert any(reason == "trailing_content" for _, reason in got)


def test_validate_declared_fields(spark, folder):
    got = Counter(tuple(r) for r in jobs.validate_declared_fields(spark, folder).collect())
    want = Counter()
    for r in landing_rows(folder):
        doc, _ = first_document(r["body"])
        if doc is None:
            continue
        for m in doc.get("markets") or []:
            m = m if isinstance(m, dict) else {}
            vals = {f: value(f, m.get(f)) for f in DECLARED_NON_NULL}
            bad = ",".join(f for f in DECLARED_NON_NULL if vals[f] is None)
            if bad:
                want[(r["file_path"], vals["exchange_id"], vals["base_asset"], stamp(r["file_path"]), bad)] += 1
    assert got == want
    assert sum(want.values()) > 0


@pytest.mark.parametrize("minutes", [10, 60])
def test_late_files_brute_force(spark, folder, minutes):
    from datetime import timedelta

    got = {r.file_path: r.minutes_late for r in landing.late_files(
        jobs.FeedTables(spark, folder).landing(), timedelta(minutes=minutes)).collect()}
    want = {}
    for r in landing_rows(folder):
        arrived = r["landed_at"].replace(tzinfo=None)
        late = (arrived - stamp(r["file_path"])).total_seconds() / 60.0
        if late > minutes:
            want[r["file_path"]] = late
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_wrong_types_keep_their_rows(spark):
    # Made-up pages: every odd value below is deliberate.
    market = {"exchange_id": 5, "symbol": True, "base_asset": "B", "price": 1.5, "change_24h": "2", "updated_at": 1700000000,
              "status": {"symbol": "x"}, "quote_asset": "USD"}
    page = json.dumps({"markets": [market, 5, None, [1], {"price": 0.1, "updated_at": "2026-03-02T00:00:00"}], "next": 7})
    files = [
        ("raw/at=20260302T000000.000000Z/a.json", page + " {}"),
        ("raw/at=20260302T000000.000000Z/b.json", '{"markets": 3, "next": "c"}'),
        ("raw/elsewhere/c.json", '{"markets": []}'),
    ]
    landed = spark.createDataFrame(files, "file_path string, body string").selectExpr("*", "timestamp '2026-03-02' as landed_at")
    pages = {r.file_path[-6]: r for r in landing.parse_envelopes(landed).collect()}
    assert (pages["a"].n_markets, pages["a"].n_null_markets, pages["a"].next_cursor, pages["a"].trailing_content) == (5, 1, None, True)
    assert (pages["b"].n_markets, pages["b"].next_cursor) == (0, "c")
    rows = landing.flatten_snapshot_quotes(landed).collect()
    assert len(rows) == 5
    assert [(r.exchange_id, r.symbol, r.base_asset, r.quote_asset, r.price, r.change_24h, r.status, r.updated_at) for r in rows][:4] == [
        (None, None, "B", "USD", 1.5, None, None, None), *[(None,) * 8] * 3
    ]
    assert rows[4].price == float(np.float32(0.1)) and rows[4].updated_at is not None
    assert [r.file_path for r in landing.unstamped_files(landed).collect()] == ["raw/elsewhere/c.json"]


def expected_gaps(rows):
    pages = {}
    for path, body in rows:
        doc, _ = first_document(body)
        held = pages.setdefault(stamp(path), {})
        if doc is not None:
            page = int(re.search(r"page-(\d+)", path).group(1))
            held[page] = held.get(page, False) or isinstance(doc.get("next"), str)
    gaps = set()
    for at, held in pages.items():
        missing = [0] if 0 not in held else []
        missing += [p + 1 for p, goes_on in held.items() if goes_on and p + 1 not in held]
        gaps |= {(at, m, min((p for p in held if p > m), default=None)) for m in missing}
    return gaps


def test_missing_pages(spark, folder):
    got = {tuple(r) for r in jobs.missing_pages(spark, folder).collect()}
    assert got == expected_gaps([(r["file_path"], r["body"]) for r in landing_rows(folder)])


def test_missing_pages_of_made_up_snapshots(spark):
    # Made-up pages: (minute of the snapshot, page, retry, goes on), None for a broken body.
    pages = [(0, 0, "", True), (0, 1, "", None), (0, 1, "-retry1", True), (0, 2, "", False), (0, 5, "", True), (0, 7, "", False),
             (1, 1, "", True), (2, 0, "", None), (3, 0, "", False), (4, 0, "", True), (4, 0, "-retry1", False), (5, 3, "", False)]
    body = {True: '{"markets": [], "next": "c"}', False: '{"markets": [], "next": null}', None: '{"markets": ['}
    rows = [(f"raw/at=20260302T00{m:02d}00.000000Z/page-{p:05d}{r}.json", body[n]) for m, p, r, n in pages]
    rows += [("raw/elsewhere/page-00001.json", body[True])]
    files = spark.createDataFrame(rows, "file_path string, body string").selectExpr("*", "timestamp '2026-03-02' as landed_at")
    got = {tuple(r) for r in landing.missing_pages(files).collect()}
    assert got == expected_gaps(rows[:-1])
    assert {(at.minute, first, then) for at, first, then in got} == {(0, 6, 7), (1, 0, 1), (1, 2, None), (2, 0, None), (4, 1, None), (5, 0, 3)}


def test_scan_modes(spark, tmp_path):
    from pyspark.errors import PySparkException

    # Made-up files, one of them deliberately cut short.
    for name, text in {"a": '{"markets": [{"price": 1.5}, null]} {}', "b": '{"markets": [{"pri', "c": '{"markets": 7}'}.items():
        (tmp_path / f"{name}.json").write_text(text)
    kept = {r.file_path: r for r in json_io.scan_snapshot_json(spark, str(tmp_path)).collect()}
    assert {k: r.broken_text for k, r in kept.items()} == {"a.json": None, "b.json": '{"markets": [{"pri', "c.json": None}
    assert [m and m.price for m in kept["a.json"].markets] == [1.5, None] and kept["c.json"].markets is None
    dropped = json_io.scan_snapshot_json(spark, str(tmp_path), "drop").collect()
    assert sorted(r.file_path for r in dropped) == ["a.json", "c.json"]
    with pytest.raises(PySparkException, match="b.json"):
        json_io.scan_snapshot_json(spark, str(tmp_path), "stop").collect()
    with pytest.raises(ValueError):
        json_io.scan_snapshot_json(spark, str(tmp_path), "skip")
    (tmp_path / "b.json").write_text("{}")
    assert json_io.scan_snapshot_json(spark, str(tmp_path), "stop").count() == 3
