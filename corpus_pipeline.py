"""From raw documents to packed training sequences.

Texts in no known language go, then exact copies and near duplicates; personal
data is replaced, and what remains is packed. Each stage takes ``(spark, docs,
data_dir)`` and works on everything that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm import exact_dedup, language_id, ngram_join, packing, personal_data
from starledger.llm.jobs import documents
from starledger.session import write_and_read


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return language_id.in_known_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return ngram_join.without_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and state the new lengths where the table has them."""
    hidden = personal_data.redact(docs)
    if "n_chars" not in docs.columns:
        return hidden
    return hidden.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored and read again."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs, _ = write_and_read(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
