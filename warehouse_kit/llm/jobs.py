"""The operators applied to the corpus tables of a folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.llm import exactdedup, langid, lines, maxent, middles, mixing, neardup, packing, sharding, storage, topk, warc

SHARDS = 24
TOKENIZER = "word_bpe_49k.json"
#: What a document is about, by what it holds; the first match counts.
TOPICS = {
    "licence": "(?i)\\blicen[cs]ed?\\b",
    "contact": "[\\w.+-]@[\\w-]+\\.\\w|\\d[\\d ()-]{7,}\\d",
    "numbers": "\\d{3,}",
}


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard of 24 equal ones by its id, its place there, and its shard once a 25th joins."""
    placed = sharding.assign_shards(table(spark, sf_dir, "documents"), "doc_id", "text", [1.0] * SHARDS)
    return placed.withColumn("law", F.lit("key"))


def exact_document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents equal but for white space, and the one of each group that stays."""
    return exactdedup.exact_duplicates(table(spark, sf_dir, "documents"), "doc_id", "text")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's calibrated chance under smoothed source, language and topic shares, and the draw."""
    drawn = mix_documents(table(spark, sf_dir, "documents"))
    return drawn.select("row.doc_id", "source", "lang", "topic", "tokens", "probability", "kept")


def mix_documents(docs: DataFrame) -> DataFrame:
    marginals = {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.topic_of(F.col("text"), TOPICS, "prose")}
    return mixing.mix_to_targets(docs, "doc_id", "text", marginals)


def repeated_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line of every document with the first line that it repeats, up to two changed characters."""
    return lines.repeated_lines(table(spark, sf_dir, "documents"), "doc_id", "text")


def near_document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return neardup.near_duplicates(table(spark, sf_dir, "documents"), "doc_id", "text")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 largest inner products of every 20th vector with all others."""
    return topk.top_inner_products(table(spark, sf_dir, "embeddings"), "vec_id", "embedding", "id % 20 = 0", 20)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = langid.learn_languages(docs.where(~held_out), "text", "lang")
    return langid.identify_languages(docs, "text", model, {"doc_id": F.col("doc_id"), "held_out": held_out})


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of 2048."""
    return pack(table(spark, sf_dir, "documents"))


def pack(docs: DataFrame) -> DataFrame:
    return packing.pack_documents(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def middles_moved_last(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document cut for filling in its middle, with digests of the result and of the text rebuilt from it."""
    moved = middles.move_middles(table(spark, sf_dir, "documents"), "doc_id", "text", {"doc_id": F.col("doc_id")})
    rebuilt = middles.original_text(F.col("output"), F.col("form"))
    digests = {"output_sha256": F.sha2("output", 256), "restored_sha256": F.sha2(rebuilt, 256)}
    return moved.withColumns(digests).drop("output")


def document_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document under a language model learned from four fifths of them."""
    docs = table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    model = maxent.learn_language_model(docs.where(~held_out), "text")
    return maxent.score_texts(docs, "text", model, {"doc_id": F.col("doc_id"), "held_out": held_out})


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to web archives, read back and assembled: what was stored for it, and where."""
    folder = storage.shared_folder(spark, "archives")
    warc.write_captures(table(spark, sf_dir, "pages"), "page_id", "url", "html", folder, date="2025-01-01T00:00:00Z")
    captures = storage.stored(
        warc.assemble_captures(warc.read_records(spark, folder).drop("payload")).select(
            "capture_id",
            F.col("metadata.fields")["capture"].try_cast("bigint").alias("page_id"),
            "response.payload_bytes",
            "response.payload_digest",
            "response.record_type",
            F.col("response.refers_to").alias("_revisited"),
        )
    )
    originals = captures.select(F.col("capture_id").alias("_original"), F.col("page_id").alias("refers_to"))
    return captures.join(originals, F.col("_revisited") == F.col("_original"), "left").drop("capture_id", "_revisited", "_original")
