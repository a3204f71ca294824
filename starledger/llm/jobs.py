"""Each operator over the whole ``documents`` table of a data folder.

Every job takes ``(spark, data_dir)`` and returns a DataFrame with one row per
document, or as its docstring says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm import (
    exact_dedup,
    fingerprints,
    language_id,
    ngram_join,
    packing,
    personal_data,
    sharding,
    source_divergence,
    substring_dedup,
    token_counts,
    toxicity,
    word_lexicon,
)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.copy_groups(documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, and where it stands."""
    found = personal_data.find_personal_data(documents(spark, data_dir))
    counts = [personal_data.count_of(kind, F.col("base")).alias(f"n_{kind}") for kind in personal_data.KINDS]
    base = personal_data.listed(F.col("base"))
    spans = personal_data.listed(F.concat("base", "terms"))
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"))


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's ids in the lower-case word vocabulary, and of their decoded text."""
    encoded = word_lexicon.encode_documents(documents(spark, data_dir))
    digests = [F.sha2(F.col(c).cast("binary"), 256).alias(f"{c}_sha256") for c in ("ids", "decoded")]
    return encoded.select("doc_id", "n_tokens", *digests)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate texts that each document belongs to."""
    return ngram_join.near_duplicates(documents(spark, data_dir))


def version_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and an edited version, and how alike they are."""
    return fingerprints.compare_versions(documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is passages that occur elsewhere too, and a digest of the rest."""
    kept = substring_dedup.remove_repeats(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document."""
    return language_id.identify(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, data_dir))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 16 shards of nearly equal size."""
    return sharding.shard_rows(documents(spark, data_dir), shards=16)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed 512."""
    return token_counts.token_counts(documents(spark, data_dir))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model fitted on the ``labels`` table."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return toxicity.score_documents(documents(spark, data_dir), labels)


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's word use departs from others of its language: rows per pair and per telling term."""
    return source_divergence.source_divergence(documents(spark, data_dir))
