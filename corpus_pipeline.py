"""From raw documents to token ids of a deduplicated, weighted training mix.

Each stage is a name and a function of (spark, docs, folder); its result is
written to the shared folder before the next stage reads it, so a lost executor
costs no more than the stage that was running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm import byte_bpe, line_dedup, mixing, ngram_join, quality_classifier
from pricepanel.llm.texts import stored
from pricepanel.session import broadcast_if_small


def with_unique_ids(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change`` applied to ``docs`` while each row has an id of its own, in the order of the ids.

    So repeated rows are copies of each other, and different texts that share an id stay apart.
    """
    rows = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")).withColumn("_given_id", F.col("doc_id"))
    rows = stored(rows.withColumn("doc_id", F.monotonically_increasing_id()), "numbered-documents")
    return change(rows).withColumn("doc_id", F.col("_given_id")).select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, learned from the labels, doesn't reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_classifier.keep_good(docs, quality_classifier.fit(docs, labels))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long runs of lines that an earlier one already has."""
    return with_unique_ids(docs, line_dedup.remove_repeated_lines)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share most of their five-word shingles, the one with the smallest id."""

    def without_copies(rows: DataFrame) -> DataFrame:
        groups = stored(ngram_join.near_copies(rows, size=5, percent=80), "near-copies")
        copies = groups.where("component_id != doc_id").select(F.col("doc_id").alias("_copy"))
        return rows.join(broadcast_if_small(copies), F.col("doc_id") == F.col("_copy"), "left_anti")

    return with_unique_ids(docs, without_copies)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each source's documents as often as its target weight asks for."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    return byte_bpe.encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
