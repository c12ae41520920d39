"""From raw documents to training tokens, as stages over a table of documents.

Each stage takes (spark, docs, folder of the tables) and returns the documents for the next
one, with the same columns: doc_id, text, lang, source, n_chars.  The last returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, language_id, minhash_dedup, secret_scan, source_mixing
from ledgerline.session import fresh_scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the predicted language; texts without any language go."""
    predicted = language_id.identify_languages(docs, language_id.learn_languages(docs))
    return (predicted.where(F.col("lang_pred") != language_id.UNDETERMINED)
            .withColumn("lang", F.col("lang_pred")).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return minhash_dedup.drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks."""
    return source_mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed four little-endian bytes each."""
    return byte_bpe.encode_texts(docs).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("language ID", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, each over the stored result of the last."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stored = fresh_scratch_path(spark, "corpus", str(place))
        stage(spark, docs, folder).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
