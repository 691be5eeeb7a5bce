"""Quality rules against a plain count, and the classifier on held-out rows."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from pricepanel.llm import quality_classifier, quality_rules
from tests.llm.rows import documents, odd_texts, prose


def brute(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts: dict[tuple, int] = {}
    for w in windows:
        counts[w] = counts.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
        len(words) < 10 or 100 * len(covered) > 20 * len(words),
    )


def test_counts_and_verdicts(spark):
    rng = random.Random(5)
    texts = odd_texts() + [prose(rng, 300), "### " * 3 + " ".join(w + "$$$" for w in prose(rng, 80).split()), prose(rng, 90).upper() + "!"]
    rows = {r["doc_id"]: r for r in quality_rules.apply_rules(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert tuple(rows[i])[1:7] == brute(text), i
        assert not (rows[i]["base_failed"] and rows[i]["kept"])
    n = len(texts)
    assert [rows[i]["kept"] for i in (n - 3, n - 2, n - 1)] == [True, False, False]
    assert quality_rules.apply_rules(documents(spark, texts).limit(0)).count() == 0


def test_cascade_equals_all_rules_in_plain_order(spark):
    rng = random.Random(11)
    texts = [prose(rng, 60) for _ in range(40)] + ["few words"] * 30
    texts += ["\n".join([prose(rng, 4)] * 2 + [prose(rng, 3)] * 3) for _ in range(10)]
    texts += [t.replace(" ", sep) for t in texts[:20] for sep in ("! ", " # ", " 4,5.6 ", " " + "long" * 30 + " ")] + [t.upper() for t in texts[:9]]
    docs = documents(spark, texts)
    profiles = [quality_rules.Profile(t) for t in texts]
    expected = [not p.base_failed and all([rule.passes(p) for rule in quality_rules.RULES]) for p in profiles]
    assert [r["kept"] for r in quality_rules.apply_rules(docs).orderBy("doc_id").collect()] == expected
    assert 0 < sum(expected) < len(texts)
    # Only documents that pass the base are counted, and every rule can reject some.
    counted = {name: n for name, n, _ in quality_rules.measure_rules(docs, rows=10**6)}
    assert counted == {r.name: sum(not p.base_failed and not r.passes(p) for p in profiles) for r in quality_rules.RULES}


def test_order_is_by_rejections_per_second():
    assert quality_rules.order_rules([("slow", 9, 9.0), ("fast", 5, 1.0), ("idle", 0, 0.1)]) == ["fast", "slow", "idle"]


def test_isotonic():
    assert quality_classifier.isotonic(np.array([0, 2, 1, 3.0]), np.ones(4)).tolist() == [0, 1.5, 1.5, 3]


def test_held_out_accuracy(spark):
    rng = random.Random(7)
    texts = [prose(rng, rng.randrange(20, 90)) for _ in range(800)]
    good = [rng.random() < 0.7 for _ in texts]
    texts = [t if g else t.replace(" ", "%%% ") for t, g in zip(texts, good)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)] + [(800, None)], "doc_id long, quality int")
    model = quality_classifier.fit(docs, labels)
    scored = quality_classifier.score_documents(docs, model).where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0).collect()
    held = [r for r in scored if r["doc_id"] < 800]
    assert len(held) > 100 and all(0 <= r["score"] <= 1 for r in scored)
    assert sum(r["predicted"] == good[r["doc_id"]] for r in held) >= 0.98 * len(held)
    assert quality_classifier.keep_good(docs, model).columns == docs.columns


def test_no_labels(spark):
    docs = documents(spark, ["some text", None])
    model = quality_classifier.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r["score"] for r in quality_classifier.score_documents(docs, model).collect()} == {0.5}
