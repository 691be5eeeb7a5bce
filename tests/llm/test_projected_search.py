"""Nearest neighbours against a comparison with every vector. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from pricepanel.llm import projected_search, queries


def brute_force(ids, data, k=10):
    found = {}
    for i in np.flatnonzero(ids % 100 == 0):
        apart = np.sqrt(((data - data[i]) ** 2).sum(1))
        order = [j for j in np.lexsort((ids, apart)) if ids[j] != ids[i]][:k]
        found[int(ids[i])] = [(int(ids[j]), float(apart[j])) for j in order]
    return found


def results(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


@pytest.mark.parametrize("kind", ["even", "groups"])
def test_recall(spark, monkeypatch, tmp_path, kind):
    monkeypatch.setattr(projected_search, "CELL_ROWS", 300)  # many cells
    monkeypatch.setattr(projected_search, "MOST_CELLS", 8)  # that are cut into parts
    monkeypatch.setattr(projected_search, "QUERY_ROWS", 20)  # and searched by several blocks of queries
    rng = np.random.default_rng(6)
    data = rng.normal(size=(6_000, 48))
    if kind == "groups":
        data = data[rng.integers(0, 40, 6_000)] + 0.1 * data
        data[1_000:3_000] = data[0]  # a third of all vectors are the same
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)]
    odd = [None, [], [0.0] * 48, [float("nan")] * 48, [None] + [1.0] * 47, [1.0, 2.0], [1e200] * 48, [float("inf")] * 48]
    rows += [(100_000 + 100 * i, v, None) for i, v in enumerate(odd)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = results(queries.nearest_vectors(spark, str(tmp_path)).collect())
    expected = brute_force(np.arange(6_000), data)
    assert set(found) == set(expected)
    assert all(len(rows) == 10 and rows == sorted(rows, key=lambda r: (r[1], r[0])) for rows in found.values())
    exact = {(q, v): d for q, near in found.items() for v, d in near}
    assert all(abs(d - np.linalg.norm(data[q] - data[v])) < 1e-12 for (q, v), d in exact.items())
    hits = sum(len({v for v, _ in near} & {v for v, _ in found[q]}) for q, near in expected.items())
    assert hits >= 0.95 * 10 * len(expected)


def test_few_and_repeated_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, [3.0, 0.0]), (3, [1.0, 0.0]), (2, [2.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = results(projected_search.nearest(vectors, vectors.where("vec_id = 0")).collect())
    assert found == {0: [(3, 0.0), (1, 1.0), (2, 1.0)]}
    assert projected_search.nearest(vectors.where("vec_id = 0"), vectors.where("vec_id = 0")).count() == 0
    assert projected_search.nearest(vectors.limit(0), vectors).count() == 0
    assert projected_search.nearest(vectors, vectors.limit(0)).count() == 0


def test_chi_square_limit():
    # Published quantiles of the chi-square distribution.
    assert projected_search.chi_square_limit(0.95, 2) == pytest.approx(5.991, abs=1e-3)
    assert projected_search.chi_square_limit(0.99, 16) == pytest.approx(32.000, abs=1e-3)
