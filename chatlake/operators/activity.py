"""Activity reports over the chat table.

All reports aggregate before they rank or join. Per-channel top-k uses
``row_number`` filtered to ``<= k``, which Spark plans as a
``WindowGroupLimit`` that already trims each task's rows to the top k per
channel before the shuffle, so a channel holding a large share of the
table never sends more than k candidates per task to one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.constants import ANONYMOUS_DONOR, CHAT, DONATION, LOCAL_TZ
from chatlake.functions.text import channel_key, equals_ignore_case, split_words
from chatlake.functions.time import hour_floor, local_date
from chatlake.sources.tables import restrict_time


def keyed(messages: DataFrame) -> DataFrame:
    """Rows with a channel name, plus ``channel_key`` (the lower-cased name)."""
    return messages.filter(F.col("channel_name").isNotNull()).withColumn(
        "channel_key", channel_key()
    )


def named_chatter(col: str = "nickname") -> Column:
    """A row written by a named chatter: non-null nickname, not the anonymous donor."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(ANONYMOUS_DONOR))


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int) -> DataFrame:
    """Keep the first ``k`` rows per ``group`` in ``order`` with a 1-based ``rank``."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def busiest_channels(messages: DataFrame, start=None, end=None, n: int = 10) -> DataFrame:
    """The ``n`` channel keys with most rows in ``[start, end)``."""
    counts = (
        keyed(restrict_time(messages, start, end))
        .groupBy("channel_key")
        .agg(F.count(F.lit(1)).alias("message_count"))
    )
    top = counts.orderBy(F.desc("message_count"), F.asc("channel_key")).limit(n)
    order = Window.orderBy(F.desc("message_count"), F.asc("channel_key"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "channel_key", "message_count"
    )


def top_chatters(messages: DataFrame, k: int = 10) -> DataFrame:
    """Per channel key, the ``k`` named nicknames with the most rows."""
    counts = (
        keyed(messages)
        .filter(named_chatter())
        .groupBy("channel_key", "nickname")
        .agg(F.count(F.lit(1)).alias("message_count"))
    )
    ranked = top_k_per_group(
        counts, "channel_key", [F.desc("message_count"), F.asc("nickname")], k
    )
    return ranked.select("channel_key", "rank", "nickname", "message_count")


def top_donors(messages: DataFrame, k: int = 5) -> DataFrame:
    """Per channel key, the ``k`` named users with the most donation rows."""
    counts = (
        keyed(messages)
        .filter((F.col("chat_type") == F.lit(DONATION)) & named_chatter())
        .groupBy("channel_key", "nickname")
        .agg(F.count(F.lit(1)).alias("donations"))
    )
    ranked = top_k_per_group(counts, "channel_key", [F.desc("donations"), F.asc("nickname")], k)
    return ranked.select("channel_key", "rank", "nickname", "donations")


def donation_share(messages: DataFrame) -> DataFrame:
    """Per channel key: messages, donations, anonymous donations and the share."""
    is_donation = F.col("chat_type") == F.lit(DONATION)
    out = keyed(messages).groupBy("channel_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(is_donation).alias("donations"),
        F.count_if(is_donation & (F.col("nickname") == F.lit(ANONYMOUS_DONOR))).alias(
            "anonymous_donations"
        ),
    )
    return out.withColumn(
        "donation_share", F.col("donations").cast("double") / F.col("messages").cast("double")
    )


def hourly_channel_activity(messages: DataFrame) -> DataFrame:
    """Per channel key and UTC hour: chats, donations, other rows, distinct chatters."""
    return (
        keyed(messages)
        .groupBy("channel_key", hour_floor("ts").alias("hour"))
        .agg(
            F.count_if(F.col("chat_type") == F.lit(CHAT)).alias("chat_count"),
            F.count_if(F.col("chat_type") == F.lit(DONATION)).alias("donation_count"),
            F.count_if(
                F.col("chat_type").isNull() | ~F.col("chat_type").isin(CHAT, DONATION)
            ).alias("other_count"),
            F.countDistinct("nickname").alias("distinct_chatters"),
        )
    )


def user_daily_chats(messages: DataFrame, nickname: str, tz: str = LOCAL_TZ) -> DataFrame:
    """One nickname's rows per channel key and local day."""
    return (
        keyed(messages.filter(equals_ignore_case("nickname", nickname)))
        .groupBy("channel_key", local_date("ts", tz).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("message_count"),
            F.count_if(F.col("chat_type") == F.lit(DONATION)).alias("donation_count"),
        )
    )


def daily_active_chatters(messages: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per local day: rows, distinct named chatters and distinct channel keys."""
    # One row per day, channel and nickname first: the distinct counts multiply
    # only those, not every message.
    seen = messages.groupBy(
        local_date("ts", tz).alias("day"),
        channel_key().alias("channel_key"),
        F.when(named_chatter(), F.col("nickname")).alias("chatter"),
    ).agg(F.count(F.lit(1)).alias("messages"))
    return seen.groupBy("day").agg(
        F.sum("messages").alias("messages"),
        F.countDistinct("chatter").alias("active_chatters"),
        F.countDistinct("channel_key").alias("active_channels"),
    )


def new_chatters_per_day(messages: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per channel key and local day, the named chatters seen there for the first time."""
    firsts = (
        keyed(messages)
        .filter(named_chatter())
        .groupBy("channel_key", "nickname")
        .agg(F.min("ts").alias("first_ts"))
    )
    return firsts.groupBy("channel_key", local_date("first_ts", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("new_chatters")
    )


def chatter_overlap(messages: DataFrame, channel: str, n: int = 10) -> DataFrame:
    """The ``n`` other channel keys sharing the most named chatters with ``channel``.

    Each side is first reduced to distinct (channel key, nickname) pairs;
    the channel's chatters are then semi-joined on nickname, so no pairs of
    chatters or channels are ever enumerated.
    """
    pairs = keyed(messages).filter(named_chatter()).select("channel_key", "nickname").distinct()
    target = channel.lower()
    mine = pairs.filter(F.col("channel_key") == F.lit(target)).select("nickname")
    others = pairs.filter(F.col("channel_key") != F.lit(target))
    shared = (
        others.join(mine, "nickname", "left_semi")
        .groupBy("channel_key")
        .agg(F.count(F.lit(1)).alias("shared_chatters"))
    )
    top = shared.orderBy(F.desc("shared_chatters"), F.asc("channel_key")).limit(n)
    order = Window.orderBy(F.desc("shared_chatters"), F.asc("channel_key"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "channel_key", "shared_chatters"
    )


def keyword_counts(messages: DataFrame, k: int = 20) -> DataFrame:
    """Per channel key, the ``k`` most frequent lower-cased words of whole texts."""
    words = keyed(messages.filter(F.col("msg").isNotNull())).select(
        "channel_key", F.explode(split_words("msg")).alias("word")
    )
    counts = words.groupBy("channel_key", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = top_k_per_group(counts, "channel_key", [F.desc("occurrences"), F.asc("word")], k)
    return ranked.select("channel_key", "rank", "word", "occurrences")


def chatter_retention(messages: DataFrame, days: int = 7, tz: str = LOCAL_TZ) -> DataFrame:
    """Per channel key and local day: chatters, those back within ``days`` days, and the share.

    Each named chatter's active days in a channel are reduced to distinct
    days first; ``lead`` then finds the next active day, so no pairs of days
    are ever formed. A chatter is retained when the next day is at most
    ``days`` days later.
    """
    active = (
        keyed(messages)
        .filter(named_chatter())
        .select("channel_key", "nickname", local_date("ts", tz).alias("day"))
        .distinct()
    )
    following = Window.partitionBy("channel_key", "nickname").orderBy("day")
    with_next = active.withColumn("next_day", F.lead("day").over(following))
    back = F.col("next_day").isNotNull() & (F.datediff("next_day", "day") <= F.lit(days))
    return (
        with_next.groupBy("channel_key", "day")
        .agg(F.count(F.lit(1)).alias("chatters"), F.count_if(back).alias("returned"))
        .withColumn("retention", F.col("returned").cast("double") / F.col("chatters").cast("double"))
    )
