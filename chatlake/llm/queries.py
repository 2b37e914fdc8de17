"""Jobs over stored tables: each applies one operator to its whole table.

Every function takes the session and the folder that holds the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm import (
    bpe,
    byte_dedup,
    classifier,
    line_dedup,
    mixing,
    near_dedup,
    passage_dedup,
    privacy,
    quality_rules,
    ranked_search,
    simhash,
    url_filter,
)
from chatlake.llm.storage import stored
from chatlake.llm.text import hex16

URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]
GOOD_SCORE = 0.7
# Ids divisible by this are looked up among all fingerprints.
SEARCHED_IDS = 100


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def vocabulary_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the words left after removing passages that occurred before."""
    found = passage_dedup.drop_repeated_passages(_table(spark, tables, "documents"))
    return found.select(
        "doc_id",
        F.col("n_units").alias("n_words"),
        "n_removed",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, text statistics and whether it passes the quality rules."""
    return quality_rules.quality_report(_table(spark, tables, "documents"))


def fingerprint_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, its fingerprint and how it reacts to a half-replaced text.

    Every hundredth id is also searched for: ``n_near`` counts the documents,
    itself included, whose fingerprints differ in at most three bits.
    """
    report = stored(simhash.edit_report(_table(spark, tables, "documents")), "fingerprint-report")
    prints = report.select("doc_id", F.conv("fingerprint", 16, -10).cast("long").alias("fingerprint"))
    searched = F.col("doc_id") % SEARCHED_IDS == 0
    near = simhash.count_near(prints, prints.where(searched)).select(
        hex16(F.col("fingerprint")).alias("near_fingerprint"), "n_near"
    )
    return report.join(
        near, searched & (F.col("fingerprint") == F.col("near_fingerprint")), "left"
    ).drop("near_fingerprint")


def filter_page_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Per page, whether its address is allowed or blocked, and by which rule."""
    return url_filter.filter_urls(_table(spark, tables, "pages"), URL_RULES)


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, its fingerprint and its group of near-duplicates."""
    found = near_dedup.near_duplicates(_table(spark, tables, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def remove_repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the bytes left after removing strings that occur elsewhere."""
    found = byte_dedup.drop_repeated_bytes(_table(spark, tables, "documents"))
    return found.select(
        "doc_id",
        F.col("n_units").alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def encode_and_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, its number of tokens and digests of ids and decoded text."""
    return token_digests(_table(spark, tables, "documents"))


def token_digests(docs: DataFrame) -> DataFrame:
    return bpe.encode_documents(docs, vocabulary_file()).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda span: span["kind"] == kind))


def find_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, counts and places of personal data and of words that disclose it."""
    found = privacy.find_private(_table(spark, tables, "documents"))
    counts = [
        _count(kind.name).cast("long").alias(f"n_{kind.name}") for kind in privacy.KINDS
    ]
    return found.select(
        "document.doc_id",
        *counts,
        F.sha2(privacy.listed(F.col("base")), 256).alias("base_sha256"),
        privacy.listed(F.col("spans")).alias("spans"),
    )


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the probability that a reader would call it good.

    A quarter of the ids is held out: their labels are never learnt from.
    """
    docs = _table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = _table(spark, tables, "labels").where(~held_out)
    model = classifier.fit(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return classifier.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many of its words the mix of sources takes."""
    return mixing.mix(_table(spark, tables, "documents"))


def drop_shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the text left after dropping lines that many documents share."""
    found = line_dedup.drop_common_lines(_table(spark, tables, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def rank_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per benchmark item, the twenty documents whose words match it best."""
    index = ranked_search.build_index(_table(spark, tables, "documents"))
    return ranked_search.search(index, _table(spark, tables, "benchmark"))
