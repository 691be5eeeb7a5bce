"""Ids equal those of an unsplit encoding, and decode to the same bytes."""

from __future__ import annotations

import hashlib
from pathlib import Path

from pricepanel.llm import byte_bpe
from tests.llm.rows import documents, odd_texts


def codec() -> byte_bpe.ByteBpe:
    return byte_bpe.ByteBpe(Path(byte_bpe.default_rank_file()).read_bytes())


def plain_ids(text: str) -> list[int]:
    return codec()._split.encode_ordinary(text)


def test_pieces_of_a_long_text_give_the_same_ids():
    text = ("ab1 's  \n don't, x\x1c y\x1d " + "\t\t a" * 9 + "word" * 30 + "!") * 300
    assert codec().encode(text) == plain_ids(text)
    assert "".join(byte_bpe.safe_pieces(text, 50)) == text


def test_runs_without_a_safe_cut():
    for text in (" " * 300_000 + "a", "^" * 300_000, "7" * 99_999 + "a" * 99_999):
        assert codec().decode(codec().encode(text)) == text.encode()
    text = "abc123" * 15_000 + "\x1c\x1d" * 9_000
    assert codec().encode(text) == plain_ids(text)


def test_digests(spark):
    texts = odd_texts()
    found = {r["doc_id"]: r for r in byte_bpe.round_trip_digests(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = plain_ids(text or "")
        assert found[i]["n_tokens"] == len(ids)
        assert found[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_encoded_documents_keep_other_columns(spark):
    docs = documents(spark, odd_texts()).withColumnRenamed("size", "n_tokens")
    encoded = byte_bpe.encode_documents(docs)
    assert encoded.columns == ["doc_id", "lang", "source", "n_chars", "token_ids", "n_tokens", "decodes"]
    assert all(r["decodes"] and r["n_tokens"] == len(r["token_ids"]) for r in encoded.collect())
    assert byte_bpe.encode_documents(docs.limit(0)).count() == 0
