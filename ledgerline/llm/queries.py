"""Whole-table jobs: each reads its table from a folder, applies one operation and digests it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.materialize import materialize
from ledgerline.llm import (byte_bpe, embedding_dedup, language_id, license_scan, minhash_dedup,
                            quality_rules, secret_scan, segment_tree_bpe, source_mixing,
                            substring_dedup, warc)
from ledgerline.session import fresh_scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per base kind and where all findings lie."""
    docs = _table(spark, folder, "documents")
    found = secret_scan.findings_by_version(docs, secret_scan.scan_unseen(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one has."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and texts in every document, with coverage and span."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85% alike."""
    return minhash_dedup.near_duplicate_groups(
        _table(spark, folder, "documents"), shingle_words=3, min_percent=85).select(
            "doc_id", "n_shingles", "component_id", "kept")


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return source_mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge_quality(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as counts and digests."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_texts(docs).drop("text")
    return byte_bpe.decode_tokens(encoded).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def merged_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by segment trees over merge ranks and decoded again, as digests."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = segment_tree_bpe.encode_texts(docs).drop("text")
    return segment_tree_bpe.decode_tokens(encoded).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is never learned from."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", "text", "lang",
        F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
        .alias("held_out"))
    trees = language_id.learn_languages(docs.where("NOT held_out"))
    return language_id.identify_languages(docs.drop("lang"), trees).select(
        "doc_id", "held_out", "lang_pred", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives and read back, one row per capture."""
    archives = fresh_scratch_path(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    # Stored once without payloads, so that revisits can look up responses without a second parse.
    captures = materialize(warc.assemble_captures(warc.read_records(spark, archives)).select(
        "capture_id", F.col("metadata.fields")["page-id"].cast("long").alias("page_id"),
        "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"),
        # A response looks up itself, so that they don't all meet under a null key.
        F.coalesce("response.refers_to", "capture_id").alias("target")))
    stored = captures.where("record_type = 'response'").select(
        F.col("capture_id").alias("target"), F.col("page_id").alias("stored_id"))
    return captures.join(stored, "target", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("record_type") == "revisit", F.col("stored_id")).alias("refers_to"))
