"""Repeated passages and lines against plain searches."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricepanel.llm import line_dedup, repeat_index
from tests.llm.rows import documents, odd_texts, prose


def removed(texts: list[bytes]) -> list[np.ndarray]:
    """For every byte whether a window that covers it starts in an earlier text."""
    seen: set[bytes] = set()
    out = []
    for raw in texts:
        gone, own = np.zeros(len(raw), bool), set()
        for i in range(len(raw) - 49):
            window = raw[i : i + 50]
            if window in seen:
                gone[i : i + 50] = True
            own.add(window)
        seen |= own
        out.append(gone)
    return out


def made_up_texts() -> list[str | None]:
    rng = random.Random(9)
    base, passage = prose(rng, 150), prose(rng, 25)
    texts = [t if t is None or len(t) < 60_000 else t[:20_000] for t in odd_texts()]
    texts += [base, base, base[:400] + "ß" + base[401:], base[3:], passage[:49], passage[:50], passage[:51], "z\x00" * 80, "z\x00" * 70 + "z"]
    for _ in range(40):
        texts.append(prose(rng, rng.randrange(1, 60)) + rng.choice(["", passage, passage[7:], base[90:300]]) + prose(rng, 9))
    return texts


@pytest.mark.parametrize("batch, bucket", [(1 << 18, 8 << 20), (300, 20_000)])
def test_passages(spark, monkeypatch, batch, bucket):
    monkeypatch.setattr(repeat_index, "BATCH_WINDOWS", batch)  # small batches fill several levels
    monkeypatch.setattr(repeat_index, "BUCKET_BYTES", bucket)
    texts = made_up_texts()
    found = {r["doc_id"]: r for r in repeat_index.remove_repeats(documents(spark, texts).repartition(5)).collect()}
    raws = [(t or "").encode() for t in texts]
    for i, (raw, gone) in enumerate(zip(raws, removed(raws))):
        kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        row = found[i]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(raw), int(gone.sum()), runs), i
        assert bytes(row["kept"]) == kept and row["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert repeat_index.remove_repeats(documents(spark, texts).limit(0)).count() == 0


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(st.sampled_from([b"a" * 30, b"b" * 41, b"cd" * 13, b"\x00" * 9]), max_size=12), min_size=1, max_size=8), st.integers(1, 200))
def test_levels(parts, batch):
    texts = [b"".join(p) for p in parts]
    texts = [t for t in texts if len(t) >= 50]
    if not texts:
        return
    counts = np.array([len(t) - 49 for t in texts])
    first = np.cumsum([0, *map(len, texts[:-1])])
    repeat_index.BATCH_WINDOWS, before = batch, repeat_index.BATCH_WINDOWS
    try:
        found = repeat_index.repeated_windows(b"".join(texts), first, counts, np.arange(len(texts)))
    finally:
        repeat_index.BATCH_WINDOWS = before
    seen: set[bytes] = set()
    expected = []
    for t in texts:
        own = [t[i : i + 50] for i in range(len(t) - 49)]
        expected += [w in seen for w in own]
        seen |= set(own)
    assert found.tolist() == expected


def repeated_lines(texts: list[str]) -> list[list[int]]:
    """The lines of every text, but blank ones, in a run of 50 words or more that begins further up or in an earlier text."""
    seen: set[tuple[str, ...]] = set()
    out = []
    for text in texts:
        lines, gone = text.split("\n"), set()
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                run = tuple(lines[i:j])
                if len(" ".join(run).split()) >= 50:
                    if run in seen:
                        gone |= set(range(i, j))
                    seen.add(run)
        out.append([i for i in sorted(gone) if lines[i].strip()])
    return out


def test_lines_of_unequal_length(spark):
    rng = random.Random(6)
    pool = [prose(rng, n) for n in (60, 10, 1, 3, 25, 49, 50, 7, 2, 18, 33)] + ["", " "]
    runs = [[rng.choice(pool) for _ in range(rng.randrange(2, 9))] for _ in range(12)]
    texts = ["\n".join(pool[:2]), "\n".join([prose(rng, 5), *pool[:2], prose(rng, 5)]), "\n".join(pool[:2])]
    texts += ["\n".join([prose(rng, 4), *rng.choice(runs), prose(rng, 30), *rng.choice(runs)]) for _ in range(60)]
    left = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    for i, (text, gone) in enumerate(zip(texts, repeated_lines(texts))):
        kept = [line for n, line in enumerate(text.split("\n")) if n not in gone and line.strip()]
        assert [line for line in left.get(i, "").split("\n") if line.strip()] == kept, i
    assert 2 not in left


def test_lines(spark):
    rng = random.Random(1)
    run = "\n".join(prose(rng, 20) for _ in range(4))
    long_line, short = prose(rng, 55), prose(rng, 9)
    unique = [prose(rng, 30) for _ in range(12)]
    texts = odd_texts() + [
        f"{unique[0]}\n{run}\n{unique[1]}\n{short}", f"{unique[2]}\n{run}\n\n{unique[3]}\n{short}", run, f"{long_line}\n{unique[4]}",
        f"{unique[5]}\n{long_line}", f"{unique[6]}\n{run}\n{unique[7]}\n{run}", "\n".join(run.split("\n")[:2]) + f"\n{unique[8]}",
    ]
    docs = documents(spark, texts)
    found = line_dedup.remove_repeated_lines(docs)
    assert found.columns == docs.columns
    left = {r["doc_id"]: r for r in found.collect()}
    n = len(odd_texts())
    expected = [
        texts[n], f"{unique[2]}\n\n{unique[3]}\n{short}", None, texts[n + 3], unique[5], f"{unique[6]}\n{unique[7]}", texts[n + 6],
    ]
    for i, text in enumerate(expected, n):
        assert (left[i]["text"] if i in left else None) == text, i
    assert all(r["n_chars"] == len(r["text"] or "") for r in left.values())
    longest = [i for i, t in enumerate(texts) if t and len(t.split()) == 30_000]
    assert longest[0] in left and longest[1] not in left
    assert all(left[i]["text"] == texts[i] for i in range(n) if i != longest[1])
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0
