"""Delete runs of lines that appeared before, found by winnowing over line hashes.

A window is the shortest run of whole lines with ``RUN_WORDS`` words from some
line on, or up to some line. Its fingerprint is the smallest hash among its lines; neighbouring
windows mostly agree on it, so a document has few. Any repeated run of that many
words holds a whole window, and with it the window's fingerprint: no such run
can be missed. Fingerprints found in one place only are dropped at once. Around
the others, windows are matched with their first occurrence; matched windows
extend each other to the full repeated run: those that begin at its lines reach
forward, and the one that ends with its last line covers what they leave.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.texts import stored, text_slices
from pricepanel.session import broadcast_if_small

RUN_WORDS = 50


def line_windows(text: str | None, run_words: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Fingerprint, its line, the window's hash, first and last line, for every window."""
    lines = (text or "").encode().split(b"\n")
    words = [len(line.split()) for line in lines]
    hashes = [xxhash.xxh64_intdigest(line) >> 1 for line in lines]
    start, after = -1, 0  # the last line from which there are enough words, and the words after it
    for last in range(len(lines)):
        if not words[last]:  # a window that begins or ends with a blank line adds nothing to the others
            continue
        before = start
        after += words[last]
        while after >= run_words:
            start += 1
            after -= words[start]
        # Lines passed just now have their shortest window end here; the last of them is also the shortest up to here.
        for first in range(min(before + 1, start), start + 1) if start >= 0 else ():
            if words[first]:
                least, line = min((h, -i) for i, h in enumerate(hashes[first : last + 1], first) if words[i])
                yield least, -line, xxhash.xxh64_intdigest(b"\n".join(lines[first : last + 1])) >> 1, first, last


def repeated_runs(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``doc_id`` and ``runs`` (first and last line) of what earlier text already holds.

    Earlier is a smaller doc_id, or the same document further up.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["fingerprint", "line", "window", "first", "last", "doc_id"]
        for batch in text_slices(batches, "text"):
            rows = [
                (*window, doc_id)
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                for window in line_windows(text, run_words)
            ]
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    windows = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        cut, "fingerprint long, line long, window long, first long, last long, doc_id long"
    )
    windows = stored(windows, "line-windows")
    place = F.struct("doc_id", "line")
    shared = windows.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b")
    candidates = windows.join(shared.select("fingerprint"), "fingerprint", "left_semi")
    start = F.struct("doc_id", "first")
    origins = candidates.groupBy("window").agg(F.min(start).alias("origin"), F.count("*").alias("n")).where("n > 1")
    later = candidates.join(origins, "window").where(start > F.col("origin"))
    return later.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def remove_repeated_lines(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` with later repeated runs of lines deleted from ``text``.

    A run counts from ``run_words`` words on; shorter repeats stay. Lines must be
    equal byte by byte. All columns are kept, ``n_chars`` is brought up to date,
    and documents that lose all their words are dropped. Null, empty and short
    texts stay as they are. Where a text repeats one short run over and over, its
    first lines remain. Rows that share an id count as one place.
    """
    runs = stored(repeated_runs(docs, run_words), "repeated-runs").select(F.col("doc_id").alias("_doc"), F.col("runs").alias("_runs"))
    joined = docs.join(broadcast_if_small(runs), F.col("doc_id") == F.col("_doc"), "left")
    inside = lambda line: F.exists("_runs", lambda run: (run["first"] <= line) & (line <= run["last"]))
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda _, line: ~inside(line)), "\n")
    text = F.when(F.col("_runs").isNull(), F.col("text")).otherwise(kept)
    left = joined.withColumn("text", text).where(F.col("_runs").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("_runs").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return left.select(docs.columns)
