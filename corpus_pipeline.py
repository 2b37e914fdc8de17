"""Prepare a training corpus: filter, remove near-duplicates, redact, mix, encode.

Each stage takes the session, the documents that the stage before it left, and
the folder of the stored tables. All but the last return documents in the
columns they came in. ``run`` writes every stage's result to the shared folder,
so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlake.llm import bpe, mixing, near_dedup, privacy, quality_rules, queries
from chatlake.llm.storage import stored


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data, and words that disclose it, by their kind."""
    return privacy.redact(docs)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take documents until every source has its share; some are taken twice."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of every document taken, their number and the decoded text."""
    return bpe.encode_documents(docs, queries.vocabulary_file())


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"corpus-{name}")
    return docs
