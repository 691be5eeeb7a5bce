"""Small document tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

WORDS = "river stone light paper wind house green early walk table open seven carry mild ünder größe".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one-word, repetitive, mixed-space and very long texts."""
    rng = random.Random(3)
    long = prose(rng, 30_000)
    return [
        None, "", "   ", "\n\n", "one", "one two three", "a " * 60, "x" * 50_000, "  lead", "trail  \n", "tab\tbed\x0bnew\x0cpage\r\n",
        "no break  wide", "x\x1c y \x1d", "don't we'll '''s", "12 34five 6,7 !!", "😀😀 emoji ünïcode 漢字 かな", "line one here\nline one here\nother",
        "<|endoftext|> is text", long, long, prose(rng, 200), prose(rng, 201) + "\n\n  \n" + prose(rng, 50),
    ]


def documents(spark, texts: list[str | None], sources: list[str | None] | None = None):
    """A documents table with an extra column whose name the operators use themselves."""
    sources = sources or ["s"] * len(texts)
    rows = [(i, t, "en", s, len(t or ""), f"size-{i}") for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string")
