"""Token files return the ids that the tokenizer gives, in order."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricepanel.llm import id_coder, token_files
from tests.llm.rows import documents, odd_texts


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 9), st.integers(0, id_coder.MAX_ID)), max_size=300), st.integers(1, 40))
def test_coder_round_trip(ids, block):
    codes = id_coder.encode_blocks(np.array(ids, np.int64), block)
    assert id_coder.decode_blocks(codes, len(ids), block).tolist() == ids


def test_blocks_are_independent_and_repetition_is_cheap():
    ids = np.tile(np.arange(50), 200)
    codes = id_coder.encode_blocks(ids, 1000)
    assert id_coder.decode_blocks(codes[3:4], 1000, 1000).tolist() == ids[3000:4000].tolist()
    assert sum(map(len, codes)) < len(ids) / 2
    with pytest.raises(ValueError):
        id_coder.encode_blocks(np.array([id_coder.MAX_ID + 1]))


@pytest.fixture(scope="module")
def encoder():
    return token_files.PieceEncoder(Path(token_files.default_vocabulary()).read_text())


PARTS = [*" \n\t\r\x1f\x85\xa0\u3000\u180e\u200b", "  ", "a", "the", "é", "ª", "²", "12", "世", "я", "\u0301", "'s", *"',._!", "<|endoftext|>"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | st.lists(st.sampled_from([" ", *PARTS]), max_size=12).map("".join) | st.text(max_size=8), max_size=6))
def test_pieces_have_the_ids_of_the_text(encoder, texts):
    tokenizer = encoder._tokenizer
    wanted = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))] == wanted


def test_repeated_words_are_encoded_once(encoder, monkeypatch):
    class Counting:
        characters = 0

        def encode_batch_fast(self, texts, **options):
            self.characters += sum(map(len, texts))
            return tokenizer.encode_batch_fast(texts, **options)

    tokenizer, counting = encoder._tokenizer, Counting()
    monkeypatch.setattr(encoder, "_tokenizer", counting)
    # Made-up program text: indented lines have white space before a space.
    text = "for row in rows:\n    total += row, row.\n" * 500
    for _ in range(2):
        encoder.encode(pa.array([text, "x " + text]))
    assert counting.characters < 200


def test_round_trip(spark, tmp_path):
    texts = odd_texts()
    token_files.write_token_files(documents(spark, texts).repartition(5), str(tmp_path / "ids"))
    rows = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_file(token_files.default_vocabulary())
    tokenizer.encode_special_tokens = True
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert row["token_ids"] == ids
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_table_and_damage(spark, tmp_path):
    docs = documents(spark, ["some words here", "more words"])
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
    token_files.write_token_files(docs, str(tmp_path / "good"))
    segments = spark.read.parquet(str(tmp_path / "good"))
    segments.selectExpr("* except (checksums)", "transform(checksums, c -> c + 1) as checksums").write.parquet(str(tmp_path / "bad"))
    with pytest.raises(Exception, match="is damaged"):
        token_files.read_token_files(spark, str(tmp_path / "bad")).collect()
