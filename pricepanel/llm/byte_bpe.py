"""Byte-level BPE encoding and decoding with the tiktoken library.

The vocabulary is a local rank file; nothing is downloaded. A match of the
split pattern never runs from a character that isn't white space into white
space, so a long text can be cut there and encoded in pieces without changing
an id. Texts without such places are split match by match.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from pricepanel.llm.texts import text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

# Texts up to this many characters are encoded in one call; the library's
# regex engine can run out of stack on far longer runs of white space.
PIECE_CHARS = 20_000
ENCODED_BYTES = 1 << 20  # of text at a time whose ids are returned; a list of ids is far larger
_SAFE_CUT = re.compile(r"\S(?=[ \n])")


def default_rank_file() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def safe_pieces(text: str, chars: int = PIECE_CHARS) -> Iterator[str]:
    """Cut ``text`` at the first safe place after every ``chars`` characters."""
    start = 0
    while len(text) - start > chars:
        cut = _SAFE_CUT.search(text, start + chars - 1)
        if cut is None:
            break
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


class ByteBpe:
    """Text to token ids and back, for one rank file and split pattern."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        make = lambda name, split: tiktoken.Encoding(
            name, pat_str=split, mergeable_ranks=ranks, special_tokens={}
        )
        self._split = make("split", pattern)
        self._whole = make("whole", r"(?s:.+)")
        self._pattern = regex.compile(pattern)

    def encode(self, text: str) -> list[int]:
        if len(text) <= PIECE_CHARS:
            return self._split.encode_ordinary(text)
        ids: list[int] = []
        for piece in safe_pieces(text):
            if len(piece) <= 2 * PIECE_CHARS:
                ids += self._split.encode_ordinary(piece)
            else:
                for match in self._pattern.finditer(piece):
                    ids += self._whole.encode_ordinary(match[0])
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The raw bytes; ids that end inside a character are no error."""
        return self._split.decode_bytes(ids)


@lru_cache(maxsize=2)
def _codec(rank_file: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(rank_file, pattern)


def encode_documents(
    docs: DataFrame, rank_path: str | None = None, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``docs`` with ``token_ids`` and ``n_tokens`` in place of ``text``.

    A null text counts as empty and gets no ids. ``decodes`` tells whether the
    ids decode to the text's exact bytes. Other columns are kept; input columns
    named like the new ones are replaced.
    """
    ranks = Path(rank_path or default_rank_file()).read_bytes()
    kept = [c for c in docs.columns if c not in ("text", "token_ids", "n_tokens", "decodes")]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks, pattern)
        for batch in text_slices(batches, "text", ENCODED_BYTES):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = [codec.encode(t) for t in texts]
            good = [codec.decode(i) == t.encode() for i, t in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept]
                + [pa.array(ids, pa.list_(pa.int32())), pa.array(map(len, ids), pa.int64()), pa.array(good)],
                names=[*kept, "token_ids", "n_tokens", "decodes"],
            )

    return docs.select(*kept, "text").mapInArrow(
        encode, f"{fields}{', ' * bool(kept)}token_ids array<int>, n_tokens long, decodes boolean"
    )


def round_trip_digests(
    docs: DataFrame, rank_path: str | None = None, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode every text and digest both results.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by one space) and ``decoded_sha256`` (of the decoded bytes), both lower-case
    hex. A null text counts as empty. Ids stay inside the task.
    """
    ranks = Path(rank_path or default_rank_file()).read_bytes()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks, pattern)
        for batch in text_slices(batches, "text"):
            counts, ids_hex, bytes_hex = [], [], []
            for text in batch.column("text").to_pylist():
                ids = codec.encode(text or "")
                counts.append(len(ids))
                ids_hex.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
                bytes_hex.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_hex), pa.array(bytes_hex)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
