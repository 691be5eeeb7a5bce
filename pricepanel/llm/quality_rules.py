"""Quality rules as a short-circuit cascade.

A document is kept if it passes every rule. Since the verdict is a conjunction,
the order of the rules can't change it, only its cost: the rules are timed and
counted on a sample of the documents, and those that reject the most documents
per second of work run first. A document that one rule rejects never reaches
the next.
"""

from __future__ import annotations

import string
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.texts import ASCII_SPACE, text_slices

SYMBOLS = b"#*$%&|<>"
UPPER, LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
WINDOW = 5
SAMPLE_ROWS = 2_000  # rows on which the rules are timed; the verdict doesn't depend on them


class Profile:
    """What the rules ask about a text; each part is computed when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.raw = self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def byte_counts(self) -> np.ndarray:
        return np.bincount(np.frombuffer(self.raw, np.uint8), minlength=256)

    def count(self, characters: bytes) -> int:
        """How many of these ASCII characters the text holds."""
        return int(self.byte_counts[list(characters)].sum())

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text) - self.count(ASCII_SPACE)

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @cached_property
    def n_marks(self) -> int:
        """ASCII characters that are neither letters nor white space."""
        return int(self.byte_counts[33:127].sum()) - self.count(UPPER + LOWER)

    @cached_property
    def lines(self) -> list[bytes]:
        """The lines that hold a word."""
        return [line for line in self.raw.split(b"\n") if line and not line.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside five-word windows that the text holds twice or more."""
        n = self.n_words - WINDOW + 1
        if n < 2:
            return 0
        hashes = np.fromiter(map(hash, self.words), np.int64, self.n_words)
        windows = hashes[:n].copy()
        for k in range(1, WINDOW):
            windows *= 6364136223846793005  # odd: the order of the words counts
            windows += hashes[k : k + n]
        _, at, counts = np.unique(windows, return_inverse=True, return_counts=True)
        if len(counts) == n:
            return 0
        edges = np.zeros(self.n_words + 1, np.int64)
        repeated = counts[at] > 1
        edges[:n] += repeated
        edges[WINDOW:] -= repeated
        return int((np.cumsum(edges[:-1]) > 0).sum())


    @cached_property
    def base_failed(self) -> bool:
        """Too short, or over a fifth of the words in repeated phrases."""
        return self.n_words < 10 or 100 * self.n_repeat_words > 20 * self.n_words


@dataclass(frozen=True)
class Rule:
    """A named condition that good documents meet."""

    name: str
    passes: Callable[[Profile], bool]


# Limits are loose enough for prose of any topic in languages written with spaces.
RULES = (
    Rule("few symbols", lambda p: 10 * p.n_symbols <= p.n_words),
    Rule("usual word length", lambda p: 2 * p.n_words <= p.word_chars <= 20 * p.n_words),
    Rule("not shouting", lambda p: p.count(UPPER) <= max(20, p.count(LOWER))),
    Rule("few exclamations", lambda p: 10 * p.count(b"!") <= 3 * p.n_words),
    Rule("mostly letters", lambda p: 2 * p.n_marks <= p.word_chars),
    Rule("few repeated lines", lambda p: 2 * p.n_dup_lines <= len(p.lines)),
)


def measure_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, rows: int = SAMPLE_ROWS) -> list[tuple[str, int, float]]:
    """Each rule's rejected documents and seconds on a sample of about ``rows`` rows.

    Documents that fail the base never reach a rule, so they don't count.
    """
    fraction = min(1.0, rows / max(1, docs.count()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rejected, seconds = [0] * len(rules), [0.0] * len(rules)
        for batch in text_slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                if Profile(text).base_failed:
                    continue
                for i, rule in enumerate(rules):
                    profile = Profile(text)  # a new one: each rule pays for what it needs
                    began = time.perf_counter()
                    rejected[i] += not rule.passes(profile)
                    seconds[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays(
            [pa.array([r.name for r in rules]), pa.array(rejected, pa.int64()), pa.array(seconds)],
            names=["rule", "rejected", "seconds"],
        )

    sample = docs.select("text").sample(fraction, seed=5)
    measured = sample.mapInArrow(measure, "rule string, rejected long, seconds double")
    totals = measured.groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds"))
    found = {row["rule"]: row for row in totals.collect()}  # one row per rule
    return [(r.name, found[r.name]["rejected"], found[r.name]["seconds"]) if r.name in found else (r.name, 0, 0.0) for r in rules]


def order_rules(measured: list[tuple[str, int, float]]) -> list[str]:
    """Rule names by rejected documents per second, the highest rate first."""
    return [name for name, _, _ in sorted(measured, key=lambda m: -m[1] / max(m[2], 1e-9))]


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The verdict on every document, with the counts that a reader can check it by.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under ten
    words, or over a fifth of them in repeated phrases) and ``kept``. The rules
    see only documents that pass this base. A null text has no words and isn't
    kept. Texts are judged whole; repeated rows are judged alike.
    """
    rank = {name: i for i, name in enumerate(order_rules(measure_rules(docs, rules)))}
    cascade = sorted(rules, key=lambda r: rank[r.name])
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                p = Profile(text)
                kept = not p.base_failed and all(rule.passes(p) for rule in cascade)
                rows.append((*(getattr(p, c) for c in counts), p.base_failed, kept))
            columns = [pa.array(c) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns], names=["doc_id", *counts, "base_failed", "kept"]
            )

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in counts), "base_failed boolean", "kept boolean"])
    return docs.select("doc_id", "text").mapInArrow(judge, schema)
