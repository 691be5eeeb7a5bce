"""Token-id files: documents as range-coded id blocks, in ascending doc_id order.

A file set is a folder of Parquet files. Each row is a segment: whole documents
whose ids were joined and cut into blocks by ``id_coder``. Every block is coded
from a fresh model and carries a checksum of its ids, so damage is found and
stays within one block.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricepanel.llm.id_coder import decode_blocks, encode_blocks
from pricepanel.llm.texts import text_slices
from pricepanel.session import broadcast_if_small

VOCABULARY_FILE = "byte_bpe_50k.json"
END_ID = 0
BLOCK_IDS = 2048
SEGMENT_IDS = 4 << 20  # a segment ends with the document that reaches this many ids
SLICE_BYTES = 8 << 20  # of text encoded at a time
KNOWN_BYTES = 16 << 20  # of pieces whose ids are remembered from one slice to the next
GROUP_PIECES = 50  # encoded as one string

# A space before white space or the end; a space to cut at; a letter followed by a punctuation mark.
_UNEVEN = r" ([\s\x0b\x1c-\x1f\x{85}\x{180e}\p{Z}]|$)"
_CUT = re.compile(r" (?=[^\s\u180e])")
_MARK = r"^(?P<word>(?s:.*?)[A-Za-zÀ-ÖØ-öø-ÿ])(?P<mark>[!-/:-@\[-`{-~](?s:.*))$"

SEGMENTS = (
    "file int, segment int, file_start long, n_ids long, first_doc long, doc_ids array<long>, "
    "lengths array<long>, checksums array<long>, blocks array<binary>"
)


def default_vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths)
    return values.take(np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0))


class PieceEncoder:
    """Encodes each distinct piece of many texts once and remembers its ids.

    A byte-level vocabulary splits texts before it joins bytes: always before a
    space that no white space follows, and between a letter and a punctuation
    mark. Pieces are cut at such places only, so their ids are those of the text.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        tokens = self._tokenizer.get_vocab()
        self._spaced = np.zeros(max(tokens.values()) + 1, bool)  # whether a token starts with a space
        self._spaced[[i for token, i in tokens.items() if token.startswith("\u0120")]] = True
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids, self._ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.int32) for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Encode new pieces and return their numbers. Those whose only space is the first character are
        joined and encoded together: the next token that starts with a space begins the next piece."""
        spaced = pc.and_(pc.starts_with(pieces, " "), pc.equal(pc.count_substring(pieces, " "), 1))
        words, others = pieces.filter(spaced), pieces.filter(pc.invert(spaced))
        cuts = pa.array([*range(0, len(words), GROUP_PIECES), len(words)], pa.int32())
        found = self._encode(pc.binary_join(pa.ListArray.from_arrays(cuts, words), "").to_pylist())
        found = np.concatenate([np.zeros(0, np.int32), *found])
        single = self._encode(others.to_pylist())
        starts = np.flatnonzero(self._spaced.take(found))
        lengths = np.append(np.diff(starts, append=len(found)), np.array([len(x) for x in single], np.int64))
        numbers = np.empty(len(pieces), np.int64)
        numbers[np.argsort(~spaced.to_numpy(zero_copy_only=False), kind="stable")] = len(self._known) + np.arange(len(pieces))
        self._known = pa.concat_arrays([self._known, words, others])
        self._ids = np.concatenate([self._ids, found, *single])
        self._ends = np.append(self._ends, self._ends[-1] + np.cumsum(lengths))
        return numbers

    def _numbers(self, pieces: pa.Array) -> np.ndarray:
        """The numbers of pieces among the known ones, after encoding new ones."""
        distinct = pieces.dictionary_encode()
        found = pc.index_in(distinct.dictionary, self._known)
        new = found.is_null().to_numpy(zero_copy_only=False)
        numbers = found.fill_null(0).to_numpy().astype(np.int64)
        numbers[new] = self._learn(distinct.dictionary.filter(pa.array(new)))
        return numbers.take(distinct.indices.to_numpy())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's ids."""
        if not len(texts):
            return []
        texts = pc.fill_null(texts, "").cast(pa.string())
        parts = pc.split_pattern(texts, " ")
        uneven = pc.match_substring_regex(texts, _UNEVEN).to_numpy(zero_copy_only=False)
        if uneven.any():  # white space follows a space: not every space is a place to cut
            again = [_CUT.split(t) for t in texts.filter(pa.array(uneven)).to_pylist()]
            parts = pa.concat_arrays([parts.filter(pa.array(~uneven)), pa.array(again, pa.list_(pa.string()))])
            parts = parts.take(pa.array(np.argsort(np.argsort(uneven, kind="stable"))))
        offsets = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        pieces = parts.flatten()
        first = np.zeros(len(pieces), bool)
        first[offsets[:-1]] = True
        words = pieces.filter(pa.array(~first)).dictionary_encode()
        cut = pc.extract_regex(words.dictionary, _MARK)
        heads = pc.coalesce(pc.struct_field(cut, "word"), words.dictionary)
        heads = pc.binary_join_element_wise("", heads, " ")
        tails = pc.fill_null(pc.struct_field(cut, "mark"), "")
        if self._known.nbytes > KNOWN_BYTES:
            self._forget()
        numbers = self._numbers(pa.concat_arrays([heads, tails, pieces.filter(pa.array(first))]))

        # The ids of each distinct word, then those of each piece of the texts.
        n = len(heads)
        numbers = np.append(numbers[: 2 * n].reshape(2, n).T, numbers[2 * n :])
        sizes = np.diff(self._ends)[numbers]
        ids = _runs(self._ids, self._ends[numbers], sizes)
        sizes = np.append(sizes[: 2 * n : 2] + sizes[1 : 2 * n : 2], sizes[2 * n :])
        order = np.empty(len(pieces), np.int64)
        order[~first] = words.indices.to_numpy()
        order[first] = n + np.arange(len(texts))
        lengths = sizes[order]
        ids = _runs(ids, (np.cumsum(sizes) - sizes)[order], lengths)
        ends = np.append(0, np.cumsum(lengths))[offsets]
        return [ids[a:b] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    return PieceEncoder(vocabulary)


def write_token_files(
    docs: DataFrame, path: str, vocabulary_path: str | None = None, end_id: int = END_ID
) -> None:
    """Encode every text of ``docs`` and write the ids, each document ended by ``end_id``.

    Files follow one another in ascending doc_id order, null ids first; rows
    that share an id are ordered by text. A null text counts as empty and
    leaves only the end id. An empty table gives a folder without segments.
    """
    vocabulary = Path(vocabulary_path or default_vocabulary()).read_text()
    end = np.array([end_id], np.int32)

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        file, number, start = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        codes: list[np.ndarray] = []
        held = 0

        def segment() -> pa.RecordBatch:
            ids = np.concatenate([part for code in codes for part in (code, end)])
            checks = [
                zlib.crc32(ids[i : i + BLOCK_IDS].astype("<u4")) for i in range(0, len(ids), BLOCK_IDS)
            ]
            row = [
                file, number, start, len(ids), doc_ids[0], doc_ids, [len(c) + 1 for c in codes],
                checks, encode_blocks(ids, BLOCK_IDS),
            ]
            kinds = [
                pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()),
                pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()),
            ]
            names = [part.split()[0] for part in SEGMENTS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=names)

        for batch in text_slices(batches, "text", SLICE_BYTES):
            for doc_id, code in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                doc_ids.append(doc_id)
                codes.append(code)
                held += len(code) + 1
                if held >= SEGMENT_IDS:
                    yield segment()
                    number, start, held, doc_ids, codes = number + 1, start + held, 0, [], []
        if codes:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(segments, SEGMENTS).write.option(
        "compression", "none"
    ).parquet(path)


def _segments_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a file set, each with the number of ids before it."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    # One row per file: the files' totals, not the segments, are summed in order.
    files = segments.groupBy("file").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    # One small row per file; without a broadcast the segments themselves would be shuffled.
    return segments.join(broadcast_if_small(offsets), "file").withColumn("start", F.col("start") + F.col("file_start"))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a file set, decoded and checked block by block.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id), ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers) and, unless ``with_ids`` is false, ``token_ids``. Raises
    ValueError on a block whose ids don't match their checksum.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", token_ids array<int>" * with_ids

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = decode_blocks(row["blocks"], row["n_ids"], BLOCK_IDS)
                for k, check in enumerate(row["checksums"]):
                    if zlib.crc32(ids[k * BLOCK_IDS : (k + 1) * BLOCK_IDS].astype("<u4")) != check:
                        raise ValueError(f"file {row['file']}, segment {row['segment']}: block {k} is damaged")
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                parts = [ids[b - n : b] for b, n in zip(ends, lengths)]
                columns = [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["start"] + ends - lengths),
                    pa.array(lengths),
                    pa.array([zlib.crc32(p.astype("<u4")) for p in parts], pa.int64()),
                ]
                if with_ids:
                    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
                    columns.append(pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=[p.split()[0] for p in schema.split(", ")])

    needed = ("file", "segment", "n_ids", "doc_ids", "lengths", "checksums", "blocks", "start")
    return _segments_with_offsets(spark, path).select(*needed).mapInArrow(documents, schema)
