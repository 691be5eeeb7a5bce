"""The pipeline's stages on the smallest tables, each on what its predecessor kept."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.rows import prose


def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), "test-stage")
        assert docs.columns == columns, name
        if name != "source mix":
            assert rows / 2 < docs.count() <= rows
            rows = docs.count()
    assert docs.select("doc_id").distinct().count() <= rows


def test_repeated_ids(spark):
    """Repeated rows are copies; texts that share an id are judged one by one."""
    rng = random.Random(4)
    a, b, c, d, e = (prose(rng, 60) for _ in range(5))
    short = prose(rng, 20)
    rows = [(1, a), (1, a), (2, b), (3, f"{d}\n{a}"), (3, f"{c}\n{e}"), (4, short), (4, short), (5, short), (5, prose(rng, 20)), (None, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    lines = corpus_pipeline.remove_repeated_lines(spark, docs, "")
    assert lines.columns == docs.columns
    left = [(1, a), (2, b), (3, d), rows[4], (4, short), (4, short), (5, short), rows[8]]
    assert sorted(map(tuple, lines.collect())) == sorted(left)
    found = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(map(tuple, found.collect())) == sorted([(1, a), (2, b), *rows[3:6], rows[8]])


def test_run(spark, sf0001):
    tokens = corpus_pipeline.run(spark, sf0001)
    assert tokens.where("not decodes or n_tokens != size(token_ids)").count() == 0
    assert tokens.count() > 50
