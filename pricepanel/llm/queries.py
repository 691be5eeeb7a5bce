"""Runnable jobs over a folder of tables: each applies one operator to a whole table.

Every job takes a session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``labels.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm import (
    byte_bpe,
    line_dedup,
    merkle_manifest,
    mixing,
    ngram_join,
    pivot_index,
    projected_search,
    quality_classifier,
    quality_rules,
    repeat_index,
    token_files,
    warc,
    whitening,
)
from pricepanel.session import fresh_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model learned from the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = quality_classifier.fit(docs, _table(spark, folder, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return quality_classifier.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as range-coded token files and read them back."""
    path = fresh_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path)
    return token_files.read_token_files(spark, path, with_ids=False)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the quality rules."""
    return quality_rules.apply_rules(_table(spark, folder, "documents"))


def capture_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and assemble the captures."""
    path = fresh_work_dir(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path, with_payload=False))
    fields = F.col("metadata.fields")
    return captures.select(
        fields["page-id"].cast("long").alias("page_id"), "main.payload_bytes", "main.payload_digest",
        F.col("main.type").alias("record_type"), fields["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary and decode it again."""
    return byte_bpe.round_trip_digests(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    plan = mixing.mix_plan(_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link the near-duplicates among all embeddings, whatever their labels."""
    return pivot_index.near_vectors(_table(spark, folder, "embeddings"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share at least 85% of their four-word shingles."""
    return ngram_join.near_copies(_table(spark, folder, "documents"), size=4, percent=85)


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the runs of lines that an earlier one already has."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return repeat_index.remove_repeats(_table(spark, folder, "documents"), with_text=False)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return projected_search.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in terms of their main components, one row per component."""
    rows = whitening.whiten(_table(spark, folder, "embeddings"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return rows.select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Prove that every document belongs to the dataset, after some texts were changed.

    To show that changes come to light, the holders of a third of the documents
    get their texts in lower case; where that makes a difference, the proof fails.
    """
    docs = _table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    docs = docs.select(*fields, "text", merkle_manifest.field_digest(*fields, "text").alias("leaf"))
    changed = merkle_manifest.field_digest(*fields, F.translate("text", ascii_uppercase, ascii_lowercase))
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    held = docs.withColumn("held", F.when(altered, changed).otherwise(F.col("leaf")))
    return merkle_manifest.prove(held, tree="lang", key="doc_id", leaf="leaf", held="held", with_proof=False)
