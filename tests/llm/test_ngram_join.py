"""Components of near copies against a comparison of all pairs of word sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from pricepanel.llm import ngram_join
from tests.llm.rows import documents, odd_texts, prose
from tests.llm.test_pivot_index import reachable


def word_set(text: str | None, size: int) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def edited(rng: random.Random, text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words[: len(words) - rng.randrange(3)])


@pytest.mark.parametrize("size, percent, rows", [(4, 85, 500), (5, 80, 7)])
def test_components(spark, monkeypatch, size, percent, rows):
    monkeypatch.setattr(ngram_join, "GROUP_ROWS", rows)  # few rows divide the groups
    monkeypatch.setattr(ngram_join, "BUCKET_SIGNATURES", 2_000)
    rng = random.Random(size)
    shared = prose(rng, 60)
    texts = odd_texts() + ["Same Words Here", "same words here", "same words  here now", "same words"]
    for length, copies, most in ((30, 40, 2), (150, 60, 6), (400, 30, 20), (8, 20, 1), (1000, 8, 50)):
        base = prose(rng, length)
        texts += [edited(rng, base, rng.randrange(most + 1)) for _ in range(copies)]
    texts += [prose(rng, rng.randrange(5, 90)) + " " + shared + " " + prose(rng, rng.randrange(1, 40)) for _ in range(60)]
    rng.shuffle(texts)
    found = {r["doc_id"]: r for r in ngram_join.near_copies(documents(spark, texts).repartition(6), size, percent).collect()}
    sets = [word_set(t, size) for t in texts]
    pairs = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
        if a and b and 100 * len(a & b) >= percent * len(a | b)
    ]
    expected = reachable(pairs, range(len(texts)))
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert all(found[i]["n_shingles"] == len(s) for i, s in enumerate(sets))
    assert len(set(expected.values())) > 50


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(6)
    for n in [1, 2, 5, 6, 7, 8, 9, 12, 20, 33, 60, 150, 700] * 12:
        a = np.unique(rng.integers(0, 2**64, n, np.uint64))
        for percent in (80, 85):
            drop = int(rng.integers(0, n + 1))
            b = np.unique(np.concatenate([a[drop:], rng.integers(0, 2**64, int(rng.integers(0, n // 5 + 1)), np.uint64)]))
            shared = len(np.intersect1d(a, b))
            if len(b) and 100 * shared >= percent * (len(a) + len(b) - shared):
                assert np.intersect1d(ngram_join.signatures(a, percent), ngram_join.signatures(b, percent)).size


def test_empty_table(spark):
    assert ngram_join.near_copies(documents(spark, ["a"]).limit(0)).count() == 0


def test_family_below_the_threshold(spark, monkeypatch):
    """Texts that resemble each other too little to link, but share many signatures, and a few that do link."""
    monkeypatch.setattr(ngram_join, "GROUP_ROWS", 40)
    monkeypatch.setattr(ngram_join, "CENTRE_COLUMNS", 7)
    rng = random.Random(2)
    base = prose(rng, 200)
    texts = [edited(rng, base, 6) for _ in range(150)]
    texts += [edited(rng, t, 1) for t in texts[:150:5]]
    found = {r["doc_id"]: r["component_id"] for r in ngram_join.near_copies(documents(spark, texts), 5, 80).collect()}
    sets = [word_set(t, 5) for t in texts]
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 80 * len(a | b)]
    assert found == reachable(pairs, range(len(texts)))
    assert len(set(found.values())) > 100


def test_members_of_a_divided_group_meet_by_rare_shingles(spark, monkeypatch):
    """Edited copies of one text: few rows are left to compare after the first pass, and no link is lost."""
    monkeypatch.setattr(ngram_join, "GROUP_ROWS", 50)
    keep, compared = ngram_join.stored, []

    def counted(df, label):
        out = keep(df, label)
        if label == "group-members":
            compared.append(out.count())
        return out

    monkeypatch.setattr(ngram_join, "stored", counted)
    rng = random.Random(5)
    base = prose(rng, 150)
    texts = [edited(rng, base, rng.randrange(1, 9)) for _ in range(400)]
    found = {r["doc_id"]: r["component_id"] for r in ngram_join.near_copies(documents(spark, texts), 4, 85).collect()}
    sets = [word_set(t, 4) for t in texts]
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 85 * len(a | b)]
    assert found == reachable(pairs, range(len(texts)))
    assert len(compared) == 2 and compared[1] < compared[0] / 2
