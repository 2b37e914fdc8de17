"""Approximate aggregates: distinct chatters, length quantiles, frequent chatters.

All use Spark's own sketches (HyperLogLog++, the Greenwald-Khanna quantile
summary and the frequent-items sketch), which merge partial results across
tasks in bounded memory.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.operators.activity import keyed, named_chatter


def distinct_chatters_approx(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null nicknames per channel key; 0 if all are null."""
    return (
        keyed(messages)
        .groupBy("channel_key")
        .agg(F.approx_count_distinct("nickname", rsd).cast("double").alias("est_chatters"))
    )


def message_length_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 message length (code points) per chat type, exact max."""
    lengths = messages.filter(F.col("msg").isNotNull() & F.col("chat_type").isNotNull()).select(
        "chat_type", F.length("msg").alias("len")
    )
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return (
        lengths.groupBy("chat_type")
        .agg(q.alias("q"), F.max("len").alias("max_len"))
        .select(
            "chat_type",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
            F.col("max_len").cast("int").alias("max_len"),
        )
    )


def frequent_chatters_approx(
    messages: DataFrame, share: float = 0.01, tracked: int = 10_000
) -> DataFrame:
    """Named chatters holding at least ``share`` of named rows, in one bounded-memory pass.

    ``tracked`` nicknames are followed at a time. The sketch's counts exceed the
    true ones by at most about ``3.5 / tracked`` of all rows, so every nickname
    that holds the share is reported.
    """
    top = F.expr(f"approx_top_k(nickname, {min(ceil(1 / share) * 2, tracked)}, {tracked})")
    found = messages.filter(named_chatter()).agg(top.alias("top"), F.count(F.lit(1)).alias("n"))
    return (
        found.select("n", F.inline("top").alias("nickname", "est_count"))
        .filter(F.col("est_count") >= F.col("n") * F.lit(share))
        .select("nickname", "est_count")
    )
