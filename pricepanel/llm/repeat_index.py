"""Remove passages that an earlier document already has, byte by byte.

A repeated passage is a run of ``LENGTH`` bytes or more. Every window of that
length goes to the bucket of its minimizer, the smallest hash among its short
substrings, so equal windows meet wherever they come from. Neighbouring windows
nearly always share a minimizer and travel as one piece of text.

Within a bucket an index family takes the pieces in order of their documents: a
batch gets a suffix array, which is scanned against the arrays of the earlier
batches; then it joins them, and levels of equal size are merged. So each
window is sorted into a larger level only a logarithmic number of times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.texts import stored, text_slices
from pricepanel.session import broadcast_if_small

LENGTH = 50  # bytes of the shortest passage that counts
GRAM = 16  # bytes of a minimizer
BUCKET_BYTES = 8 << 20  # of text, about, for each bucket
BATCH_WINDOWS = 1 << 18
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_29, _32 = np.uint64(29), np.uint64(32)


def pieces(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimizer: its hash, the first window and the number of windows."""
    n = len(raw) - LENGTH + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    eight = np.ndarray((len(raw) - 7,), "<u8", raw, strides=(1,))
    grams = (eight[: len(raw) - GRAM + 1] * _A) ^ (eight[GRAM - 8 :] + _B)
    grams *= _B
    grams ^= grams >> _29
    grams *= _A
    width, left = 1, LENGTH - GRAM + 1
    while width < left:  # the smallest of ever longer stretches
        step = min(width, left - width)
        grams = np.minimum(grams[:-step], grams[step:])
        width += step
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first], first, np.diff(np.append(first, n))


class SuffixLevels:
    """Suffix arrays of all batches so far, cut off at ``LENGTH`` bytes, in levels."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def holds(self, windows: np.ndarray) -> np.ndarray:
        """Which of the sorted ``windows`` some level holds."""
        found = np.zeros(len(windows), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, windows), len(level) - 1)
            found |= level[at] == windows
        return found

    def add(self, windows: np.ndarray) -> None:
        """Take in sorted windows; merge levels until each is over twice the next."""
        if not len(windows):
            return
        self.levels.append(windows)
        while len(self.levels) > 1 and len(self.levels[-2]) <= 2 * len(self.levels[-1]):
            merged = np.concatenate([self.levels.pop(), self.levels.pop()])
            merged.sort(kind="stable")  # finds the two sorted runs and merges them
            self.levels.append(merged)


def repeated_windows(text: bytes, first: np.ndarray, counts: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows of some pieces also occur in a piece of an earlier document.

    Piece i has ``counts[i]`` windows from byte ``first[i]`` of ``text`` on. The
    pieces are in ascending order of ``docs``.
    """
    starts = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    of = np.repeat(docs, counts)
    windows = np.ndarray((len(text) - LENGTH + 1,), f"S{LENGTH}", text, strides=(1,))
    found, index, begin = np.zeros(len(starts), bool), SuffixLevels(), 0
    while begin < len(starts):
        # A batch ends with a document, so that later batches hold later documents only.
        end = int(np.searchsorted(of, of[min(begin + BATCH_WINDOWS, len(of)) - 1], side="right"))
        batch = windows[starts[begin:end]]
        order = np.argsort(batch, kind="stable")  # equal windows stay in the order of their documents
        ranked, by = batch[order], of[begin:end][order]
        fresh = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        earliest = np.flatnonzero(fresh)
        group = np.cumsum(fresh) - 1
        known = index.holds(ranked[earliest])
        found[begin + order] = known[group] | (by > by[earliest][group])
        if end < len(starts):
            index.add(ranked[earliest][~known])
        begin = end
    return found


def _bucket_spans(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray, counts: np.ndarray, text: bytes) -> tuple[np.ndarray, ...]:
    """Documents and byte spans that earlier documents hold, from one bucket's pieces."""
    first = np.cumsum(counts + LENGTH - 1) - (counts + LENGTH - 1)
    order = np.lexsort((docs, keys))
    fresh = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
    sizes = np.diff(np.append(fresh, len(order)))
    ends = fresh + sizes - 1
    shared = np.repeat(docs[order][fresh] != docs[order][ends], sizes)
    kept = order[shared]  # pieces whose minimizer several documents have
    kept = kept[np.argsort(docs[kept], kind="stable")]
    # Whole pieces that repeat need no search: a later document's copy is covered throughout.
    known: dict[bytes, int] = {}
    whole, unique = [], []
    for i in kept.tolist():
        piece = text[first[i] : first[i] + counts[i] + LENGTH - 1]
        if known.setdefault(piece, docs[i]) < docs[i]:
            whole.append(i)
        else:
            unique.append(i)
    whole, unique = np.array(whole, np.int64), np.array(unique, np.int64)
    spans = [(docs[whole], starts[whole], starts[whole] + counts[whole] + LENGTH - 1)]
    if len(unique):
        size = counts[unique]
        found = repeated_windows(text, first[unique], size, docs[unique])
        at = np.repeat(starts[unique] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        piece = np.repeat(np.arange(len(unique)), size)
        before = np.concatenate([[False], found[:-1] & (piece[1:] == piece[:-1])])
        after = np.concatenate([found[1:] & (piece[1:] == piece[:-1]), [False]])
        begin, end = found & ~before, found & ~after
        spans.append((docs[unique][piece[begin]], at[begin], at[end] + LENGTH))
    return tuple(np.concatenate(c) for c in zip(*spans))


def _packed(key: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """The rows of some columns, packed into bytes for each value of ``key``."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    cuts = np.flatnonzero(np.diff(key)) + 1
    yield from zip(key[np.concatenate([[0], cuts])].tolist(), *([p.tobytes() for p in np.split(c[order], cuts)] for c in columns))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: sorted, disjoint byte ranges (pairs of 64-bit integers) that
    an earlier document holds. Documents without such a range are left out."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1)
        for batch in text_slices(batches, "text", BUCKET_BYTES):  # larger packs compress better
            keys, ids, starts, counts, texts = [], [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                raw = (text or "").encode()
                key, first, count = pieces(raw)
                if len(key) and doc_id is not None:
                    keys.append(key)
                    ids.append(np.full(len(key), doc_id))
                    starts.append(first)
                    counts.append(count)
                    texts += [raw[a:b] for a, b in zip(first.tolist(), (first + count + LENGTH - 1).tolist())]
            if not keys:
                continue
            key = np.concatenate(keys)
            bucket = ((key * _A >> _32) * np.uint64(buckets) >> _32).astype(np.int64)
            order = np.arange(len(key))
            rows = []
            short = (key * _B >> _32).astype(np.uint32)  # a shared key only makes pieces meet
            columns = (short, np.concatenate(ids), np.concatenate(starts).astype(np.uint32), np.concatenate(counts).astype(np.uint32), order)
            for b, k, i, s, c, o in _packed(bucket, *columns):
                text = b"".join([texts[x] for x in np.frombuffer(o, np.int64).tolist()])
                rows.append((b, k, pack.compress(i), pack.compress(s), pack.compress(c), pack.compress(text)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64() if n == 0 else pa.binary()) for n, c in enumerate(zip(*rows))],
                names=["bucket", "keys", "ids", "starts", "counts", "texts"],
            )

    shards = 1 + total // (4 * BUCKET_BYTES)

    def search(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        join = lambda name, kind, f=bytes: np.frombuffer(b"".join(f(x) for x in table[name].to_pylist()), kind)
        text = b"".join(unpack(x) for x in table["texts"].to_pylist())
        ids, begin, end = _bucket_spans(
            join("keys", np.uint32), join("ids", np.int64, unpack), join("starts", np.uint32, unpack).astype(np.int64),
            join("counts", np.uint32, unpack).astype(np.int64), text,
        )
        shard = (ids.astype(np.uint64) * _A >> _32) * np.uint64(shards) >> _32
        rows = list(_packed(shard.astype(np.int64), ids, begin, end)) if len(ids) else []
        columns = list(zip(*rows)) or [[]] * 4
        kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["shard", "ids", "begins", "ends"])

    def merge(table: pa.Table) -> pa.Table:
        ids, begin, end = (np.frombuffer(b"".join(table[c].to_pylist()), np.int64) for c in ("ids", "begins", "ends"))
        order = np.lexsort((begin, ids))
        ids, begin, end = ids[order], begin[order], end[order]
        out_ids, out = [], []
        for part in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(ids)) + 1):
            reach = np.maximum.accumulate(end[part])
            new = np.concatenate([[True], begin[part][1:] > reach[:-1]])
            last = np.append(np.flatnonzero(new)[1:] - 1, len(part) - 1)
            out_ids.append(int(ids[part[0]]))
            out.append(np.stack([begin[part][new], reach[last]], axis=1).tobytes())
        return pa.table({"doc_id": pa.array(out_ids, pa.int64()), "spans": pa.array(out, pa.binary())})

    packed = docs.select("doc_id", "text").mapInArrow(
        cut, "bucket long, keys binary, ids binary, starts binary, counts binary, texts binary"
    )
    found = packed.groupBy("bucket").applyInArrow(search, "shard long, ids binary, begins binary, ends binary")
    return found.groupBy("shard").applyInArrow(merge, "doc_id long, spans binary")


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Cut out of every text the bytes that an earlier document holds.

    A byte goes if it is in a run of ``LENGTH`` bytes that also occurs in a
    document with a smaller doc_id; the input texts decide, not what is left of
    them. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs), ``kept_sha256`` and, with ``with_text``, ``kept`` (the bytes left). A
    null text counts as empty; rows that share an id don't remove from each other.
    """
    spans = stored(repeated_spans(docs), "repeated-spans")
    joined = docs.select("doc_id", "text").join(broadcast_if_small(spans), "doc_id", "left")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows = []
            for text, packed in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                raw = (text or "").encode()
                cuts = np.frombuffer(packed or b"", np.int64)
                cuts = np.minimum(cuts, len(raw)).tolist()  # texts that share an id may differ in length
                kept = b"".join(raw[a:b] for a, b in zip([0, *cuts[1::2]], [*cuts[::2], len(raw)]))
                rows.append((len(raw), len(raw) - len(kept), len(cuts) // 2, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows))[: 4 + with_text]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names=[p.split()[0] for p in schema.split(", ")])

    return joined.mapInArrow(apply, schema)
