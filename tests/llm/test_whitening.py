"""Whitened vectors against numpy on the whole table. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from pricepanel.llm import queries, whitening


def test_whitening(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 100)  # many blocks
    rng = np.random.default_rng(7)
    data = (rng.normal(size=(900, 40)) * np.linspace(3, 0.3, 40)) @ np.linalg.qr(rng.normal(size=(40, 40)))[0]
    rows = [(i // 2, v.tolist(), 0) for i, v in enumerate(data)]  # ids may repeat
    odd = [None, [], [float("nan")] * 40, [None] + [1.0] * 39, [1.0, 2.0], [1e30] * 40]
    rows += [(5_000 + i, v, None) for i, v in enumerate(odd)] + [(6_000, [0.0] * 40, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, position int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_vectors(spark, str(tmp_path)).toPandas()

    steps = np.floor(64 * np.vstack([data, np.zeros(40)])).astype(np.int64) + 1_000_000
    n, sums = len(steps), steps.sum(0)
    centred = steps - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    white = centred @ directions[:, :32] / np.sqrt(values[:32])
    assert len(found) == 32 * n and set(found["n"]) == {n}
    ids = np.append(np.arange(900) // 2, 6_000)
    assert sorted(found.loc[found["component"] == 1, "deviation"]) == sorted(((n * steps - sums) ** 2).sum(1))
    assert found["identity_error"].max() < 1e-9 and found["identity_error"].nunique() == 1
    for c, part in found.groupby("component"):
        assert np.allclose(part["explained"], values[c - 1] / values.sum(), rtol=1e-9)
        # Either direction is right, if it is the same for all rows.
        part = part.sort_values(["vec_id", "deviation"])
        order = np.lexsort((((n * steps - sums) ** 2).sum(1), ids))
        expected = white[order, c - 1]
        assert np.allclose(part["whitened"], expected * np.sign(expected @ part["whitened"]), atol=1e-8)


@pytest.mark.parametrize("vectors", [[[1.0, 2.0, 3.0]], [[1.0, 5.0], [2.0, 5.0], [3.0, 5.0]]])
def test_components_without_variance(spark, vectors):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id int, embedding array<float>")
    rows = whitening.whiten(table).orderBy("vec_id").collect()
    assert [r["whitened"][-1] for r in rows] == [0.0] * len(vectors)
    assert all(r["identity_error"] < 1e-9 for r in rows)
    if len(vectors) > 1:
        assert rows[0]["explained"] == [1.0, 0.0]
        assert abs(rows[0]["whitened"][0]) == pytest.approx(1.5**0.5)
        assert [r["deviation"] for r in rows] == [(3 * 64) ** 2, 0, (3 * 64) ** 2]


def test_no_rows(spark):
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
