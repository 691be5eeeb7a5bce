"""The mix against its definition: targets by repeated sharing, words near them."""

from __future__ import annotations

import random
import re

import pytest

from pricepanel.llm import mixing
from tests.llm.rows import documents, odd_texts, prose


def shared_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(order)}
    target, budget, free = {}, float(sum(sizes.values())), set(order)
    while free:
        level = budget / sum(weight[s] for s in free)
        held = {s for s in free if weight[s] * level > 3 * sizes[s]}
        for s in held or free:
            target[s] = 3.0 * sizes[s] if held else weight[s] * level
        budget -= sum(target[s] for s in held)
        free = free - held if held else set()
    return target


def test_plan(spark):
    rng = random.Random(2)
    sources = [None, "big", "é", "a", "zero", "Z"]
    texts, of = odd_texts(), [rng.choice(sources) for _ in odd_texts()]
    for source, n in ((None, 60), ("big", 900), ("é", 30), ("a", 5), ("Z", 300)):
        texts += [prose(rng, rng.randrange(1, 60)) for _ in range(n)]
        of += [source] * n
    texts += [None, " "]
    of += ["zero", "zero"]
    docs = documents(spark, texts, of)
    rows = mixing.mix_plan(docs).collect()
    assert len(rows) == len(texts)
    sizes: dict[str | None, int] = {}
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    for source, n in zip(of, words):
        sizes[source] = sizes.get(source, 0) + n
    targets = shared_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in rows:
        assert (r["size"], r["source_size"]) == (words[r["doc_id"]], sizes[of[r["doc_id"]]])
        assert r["target"] == pytest.approx(targets[of[r["doc_id"]]])
        assert r["taken"] == r["copies"] * r["size"] and r["copies"] <= 3
        taken[of[r["doc_id"]]] += r["taken"]
    largest = {s: max(w for w, o in zip(words, of) if o == s) for s in sizes}
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in sizes)
    assert sum(taken.values()) <= sum(words)
    assert sorted(mixing.mix_plan(docs.repartition(7)).collect()) == sorted(rows)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    order = sorted((tuple(place), r["doc_id"]) for r in rows for place in r["places"])
    assert len(order) == sum(r["copies"] for r in rows)
    mix = [r["doc_id"] for r in mixed.collect()]
    assert mix == [doc_id for _, doc_id in order]
    for source in ("big", None):  # half of the mix has half of each source's words
        half = sum(words[i] for i in mix[: len(mix) // 2] if of[i] == source)
        assert half == pytest.approx(targets[source] / 2, rel=0.25) or largest[source] > targets[source] / 4


@pytest.mark.parametrize("sizes", [(900, 100, 900, 900), (500, 200), (300, 300, 300, 300, 300, 300), (50, 20, 10, 4000)])
def test_equal_sources(spark, sizes):
    """Sources with equal size for their weight get equal shares, and the mix is filled."""
    named = {f"s{i}": n for i, n in enumerate(sizes)}
    table = spark.createDataFrame(list(named.items()), "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(table, mixing.WEIGHTS, 1.0, 3).collect()}
    assert found == pytest.approx(shared_targets(named))
    docs = documents(spark, ["a b c d e f g h i j"] * (sum(sizes) // 10), [s for s, n in named.items() for _ in range(n // 10)])
    taken = mixing.mix_plan(docs).agg({"taken": "sum"}).first()[0]
    assert sum(sizes) - 10 <= taken <= sum(sizes)


def test_nothing_to_mix(spark):
    docs = documents(spark, ["a b"])
    assert mixing.mix_plan(docs.limit(0)).count() == 0
    assert [r["taken"] for r in mixing.mix_plan(documents(spark, [None, ""])).collect()] == [0, 0]
