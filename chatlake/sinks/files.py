"""File writers: JSON snapshots and channel lists, shard files, transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.constants import LOCAL_TZ, TRANSCRIPT_TIME_FORMAT
from chatlake.functions.time import format_local, utc_date
from chatlake.sinks.versions import new_version_path


def to_channel_list(df: DataFrame) -> DataFrame:
    """Catalog columns renamed to the camelCase channel-list fields."""
    return df.select(
        F.col("channel_name").alias("channelName"),
        F.col("channel_id").alias("channelId"),
        F.col("concurrent_user_count").alias("concurrentUserCount"),
        F.col("follower_count").alias("followerCount"),
    )


def write_json_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as JSON Lines to a new version folder under ``root``.

    Nulls are written as JSON null so that the fields survive a round trip.
    Returns the version folder.
    """
    path = new_version_path(root)
    df.write.option("ignoreNullFields", "false").json(path)
    return path


def write_shards(plan: DataFrame, root: str) -> str:
    """Write one channel list per shard, ``shard=NN`` with a two-digit index.

    Each shard's rows are written in ``shard_pos`` order. Shards are
    independent, so they are spread over tasks by shard id; a shard's size is
    bounded by the collector's capacity, not by chat volume.
    Returns the version folder.
    """
    path = new_version_path(root)
    (
        plan.withColumn("shard", F.lpad(F.col("shard_id").cast("string"), 2, "0"))
        .repartition("shard")
        .sortWithinPartitions("shard", "shard_pos")
        .write.option("ignoreNullFields", "false")
        .partitionBy("shard")
        .json(path)
    )
    return path


def transcript_lines(messages: DataFrame, with_channel: bool = True, tz: str = LOCAL_TZ) -> DataFrame:
    """One readable line per message: ``[channel][time][type] nickname : msg``.

    Time is local wall-clock time; a null value is written as ``None``.
    """

    def shown(c):
        return F.coalesce(c, F.lit("None"))

    parts = []
    if with_channel:
        parts += [F.lit("["), shown(F.col("channel_name")), F.lit("]")]
    parts += [
        F.lit("["),
        shown(format_local("ts", TRANSCRIPT_TIME_FORMAT, tz)),
        F.lit("]["),
        shown(F.col("chat_type")),
        F.lit("] "),
        shown(F.col("nickname")),
        F.lit(" : "),
        shown(F.col("msg")),
    ]
    return messages.select(F.concat(*parts).alias("line"), utc_date("ts").alias("dt"))


def write_transcript(lines: DataFrame, path: str) -> None:
    """Write transcript lines as UTF-8 text, one folder per UTC date."""
    lines.hint("rebalance", "dt").write.partitionBy("dt").text(path)
