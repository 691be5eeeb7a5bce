"""Links and components of vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from pricepanel.llm import pivot_index
from pricepanel.llm.components import connected_components


def reachable(pairs, nodes):
    least = {n: n for n in nodes}
    while True:
        before = dict(least)
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def test_components(spark):
    rng = np.random.default_rng(4)
    pairs = [(i, i + 1) for i in range(40)] + [(100, int(x)) for x in rng.integers(100, 400, 300)]
    pairs += [tuple(map(int, p)) for p in rng.integers(1000, 1400, (250, 2))] + [(7, 7), (1, 0), (2000, 2001), (2001, 2000)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    assert found == {n: c for n, c in reachable(pairs, {n for p in pairs for n in p}).items() if n in linked}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("cosine, others", [(0.95, 4000), (0.87, 4000), (0.95, 0)])
def test_large_group(spark, cosine, others):
    """Pairs within a large group of similar, not equal, vectors are found as well."""
    rng = np.random.default_rng(5)
    centre = rng.normal(size=64)
    noise = np.linalg.norm(centre) * ((1 / cosine - 1) / 64) ** 0.5
    data = np.vstack([centre + rng.normal(scale=noise, size=(2000, 64)), rng.normal(size=(others, 64))])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    units = data / np.linalg.norm(data, axis=1, keepdims=True)
    expected = (units @ units.T >= 0.9).sum() - len(data)
    links = pivot_index.near_vectors(vectors).agg({"n_links": "sum"}).first()[0]
    assert 0.95 * expected <= links <= expected


def test_links(spark, monkeypatch):
    monkeypatch.setattr(pivot_index, "BLOCK_ROWS", 60)  # long lists in many blocks
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(60, 32))
    sizes = [150, 40, 9, 3, *[2] * 20, *[1] * 36]
    data = np.vstack([c + rng.normal(scale=0.12, size=(n, 32)) for c, n in zip(centres, sizes)])
    rows = [(i * 3, [float(x) for x in v], 0) for i, v in enumerate(rng.permutation(data))]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [1.0, 2.0], [1e200] * 32, [1e-200] * 32]
    rows += [(5000 + i, v, None) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, near int")
    found = {r["vec_id"]: r for r in pivot_index.near_vectors(vectors).collect()}
    assert len(found) == len(rows)

    ids = [r[0] for r in rows[: len(data)]] + [5006, 5007]
    units = np.array([r[1] for r in rows[: len(data)]] + [[1.0] * 32] * 2)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    i, j = np.nonzero(np.triu(units @ units.T >= 0.9, 1))
    pairs = [(ids[a], ids[b]) for a, b in zip(i, j)]
    links = sum(r["n_links"] for r in found.values()) / 2
    assert 0.95 * len(pairs) <= links <= len(pairs)
    component = reachable(pairs, [r[0] for r in rows])
    assert np.mean([found[n]["component_id"] == c for n, c in component.items()]) > 0.98
    assert all(found[5000 + k]["n_links"] == 0 for k in range(6))
    assert pivot_index.near_vectors(vectors.limit(0)).count() == 0


def test_equal_vectors(spark, monkeypatch):
    """A vector that a third of all rows hold is compared once; repeated rows and rows without an id have a result."""
    monkeypatch.setattr(pivot_index, "BLOCK_ROWS", 100)
    compared = []
    stored = pivot_index.stored
    monkeypatch.setattr(pivot_index, "stored", lambda df, label: compared.append((label, stored(df, label))) or compared[-1][1])
    rng = np.random.default_rng(3)
    hot, near = rng.normal(size=16), rng.normal(size=(600, 16))
    rows = [(i + 10, hot.tolist()) for i in range(300)] + [(i + 1000, v.tolist()) for i, v in enumerate(near)]
    rows += [(5, (hot * 1.001 + 0.01).tolist()), (6, near[0].tolist()), (6, near[0].tolist()), (None, hot.tolist())]
    rows += [(i + 3000, v) for i, v in enumerate([[0.0] * 16, [0.0] * 16, [None, *hot[1:].tolist()], [None, *hot[1:].tolist()], hot[1:].tolist(), None, None])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = pivot_index.near_vectors(vectors).collect()
    assert len(found) == len(rows)
    of = {r["vec_id"]: r for r in found}
    assert all((of[i + 10]["n_links"], of[i + 10]["component_id"], of[i + 10]["kept"]) == (300, 5, False) for i in range(300))
    assert (of[5]["n_links"], of[5]["kept"]) == (300, True)
    assert of[1000]["n_links"] >= 2 and of[1000]["component_id"] == 6 and sum(r["vec_id"] == 6 for r in found) == 2
    assert of[None]["n_links"] == 0 and of[None]["kept"]
    assert all(of[i + 3000]["n_links"] == 0 for i in range(7))
    assert dict(compared)["vectors"].count() == 602
