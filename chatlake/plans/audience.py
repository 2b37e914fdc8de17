"""Audience jobs: groups of chatters, and channels to suggest to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlake.operators import audience
from chatlake.sources.tables import read_table

DEFAULT_BEFORE = "2026-03-08 00:00:00"


def classify_chatters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chatter's habits and the one of four groups they belong to."""
    return audience.group_chatters(read_table(spark, tables_dir, "chat_messages"))


def recommend_channels(spark: SparkSession, tables_dir: str, before=DEFAULT_BEFORE) -> DataFrame:
    """Ten channels for every chatter that they haven't written in before ``before``."""
    return audience.recommend_channels(read_table(spark, tables_dir, "chat_messages"), before)
