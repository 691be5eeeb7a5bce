"""A quality score learned from labelled documents.

Random Fourier features of a few document statistics approximate a Gaussian
kernel, so ridge regression on them is a kernel method whose cost doesn't grow
with the square of the rows. Every partition adds up its part of the normal
equations; only their sums reach the driver. Isotonic regression on rows kept
out of the fit turns raw predictions into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.quality_rules import LOWER, UPPER, Profile
from pricepanel.llm.texts import stored, text_slices

FEATURES = 192  # random Fourier features
RIDGE = 1.0
THRESHOLD = 0.3
TRAINING_ROWS = 200_000  # at most about this many labelled rows are fitted
BINS = 1_000  # of raw predictions, for the calibration
SEED = 11


def statistics(text: str | None) -> list[float]:
    """What the score is based on: length, and shares of kinds of characters, words and lines.

    A null or empty text has zeros throughout.
    """
    p = Profile(text)
    words, chars, lines = max(1, p.n_words), max(1, p.word_chars), max(1, len(p.lines))
    return [
        float(np.log1p(p.n_words)),
        p.word_chars / words,
        min(3.0, p.n_symbols / words),
        min(3.0, p.count(b"!?") / words),
        min(3.0, p.count(b".,;:") / words),
        p.count(UPPER) / max(1, p.count(UPPER + LOWER)),
        p.count(b"0123456789") / chars,
        p.n_marks / chars,
        int(p.byte_counts[192:].sum()) / chars,
        len(set(p.words)) / words,
        p.n_dup_lines / lines,
        float(np.log1p(p.n_words / lines)),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Scores statistics; ``raw`` and ``calibrated`` are the steps of the calibration."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(fourier(rows, self.mean, self.scale) @ self.weights, self.raw, self.calibrated)


def fourier(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised rows, with a constant as the last one."""
    rng = np.random.default_rng(SEED)
    directions = rng.normal(size=(len(mean), FEATURES)) / np.sqrt(len(mean))
    phases = rng.uniform(0, 2 * np.pi, FEATURES)
    standard = np.clip((rows - mean) / scale, -6, 6)
    waves = np.cos(standard @ directions + phases) * np.sqrt(2 / FEATURES)
    return np.hstack([waves, np.ones((len(rows), 1))])


def training_rows(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> DataFrame:
    """``x`` (statistics), ``y`` (quality) and ``part`` (0 to 3) of labelled documents.

    Rows whose id has a CRC-32 divisible by five are held out. Beyond ``limit``
    labelled rows, an even sample by id is taken. Null labels don't count.
    """
    known = labels.where(F.col("quality").isNotNull() & (F.crc32(F.col("doc_id").cast("string")) % 5 != 0))
    known = known.select("doc_id", F.col("quality").cast("double").alias("y"))
    turn = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1_000_000))
    share = min(1.0, limit / max(1, known.count()))
    known = known.where(turn < int(share * 1_000_000)) if share < 1 else known

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows = [statistics(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "x"])

    described = docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, x array<double>")
    part = F.pmod(F.xxhash64("doc_id", F.lit(SEED + 1)), F.lit(4))
    return described.join(known, "doc_id").select("x", "y", part.alias("part"))


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` (pool adjacent violators)."""
    pools: list[list[float]] = []  # mean, weight, length
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, length = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += length
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    return x, batch.column("y").to_numpy(zero_copy_only=False)


def fit(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> QualityModel:
    """Learn the score. Without labelled rows every document scores 0.5."""
    rows = stored(training_rows(docs, labels, limit), "quality-training")
    width = len(statistics(""))
    each = [F.col("x")[i] for i in range(width)]
    found = rows.agg(F.count("*"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if not found[0]:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    mean, scale = np.array(found[1 : width + 1], float), np.maximum(np.array(found[width + 1 :], float), 1e-6)
    size = FEATURES + 1
    upper = np.triu_indices(size + 1)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            x, y = _arrays(batch)
            both = np.hstack([fourier(x, mean, scale), y[:, None]])
            total += both.T @ both
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], names=["cell", "value"])

    fitted = rows.where("part > 0").select("x", "y").coalesce(32)
    sums = fitted.mapInArrow(equations, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    cells = sums.orderBy("cell").toPandas()["value"].to_numpy()  # one value per pair of features
    total = np.zeros((size + 1, size + 1))
    total[upper] = cells if len(cells) else 0.0
    total = np.triu(total) + np.triu(total, 1).T
    weights = np.linalg.solve(total[:size, :size] + RIDGE * np.eye(size), total[:size, size])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = _arrays(batch)
            raw = fourier(x, mean, scale) @ weights
            bins = np.floor(np.clip(raw, -1, 2) * BINS / 3).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bins), pa.array(raw), pa.array(y)], names=["bin", "raw", "y"])

    predicted = rows.where("part = 0").select("x", "y").mapInArrow(predict, "bin long, raw double, y double")
    steps = predicted.groupBy("bin").agg(F.avg("raw"), F.avg("y"), F.count("*")).orderBy("bin").collect()
    if not steps:
        return QualityModel(mean, scale, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    _, raw, share, count = (np.array(c, float) for c in zip(*steps))
    # Half a row of each label keeps the score inside 0 to 1; the ends keep it rising.
    level = isotonic((share * count + 0.5 / len(count)) / (count + 1 / len(count)), count)
    return QualityModel(
        mean, scale, weights, np.concatenate([[raw[0] - 1], raw, [raw[-1] + 1]]), np.concatenate([[0.0], level, [1.0]])
    )


def score_documents(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` for every document.

    Reads whole texts and nothing else; null and empty texts get the score of a
    document without words.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            scores = model.score(np.array([statistics(t) for t in batch.column("text").to_pylist()]))
            predicted = pa.array((scores >= threshold).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), predicted], names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            scores = model.score(np.array([statistics(t) for t in batch.column("text").to_pylist()]))
            yield batch.filter(pa.array(scores >= threshold))

    return docs.mapInArrow(keep, docs.schema)
