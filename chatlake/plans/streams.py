"""Streaming aggregate jobs over the chat table read as a stream.

Each job runs its stream until every available file is consumed, with a
checkpoint in a fresh run folder, and returns the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlake.session import new_run_dir
from chatlake.sources.tables import read_stream_table
from chatlake.streaming import aggregates


def stream_window_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Five-minute counts per channel, each window emitted once after it closes."""
    run_dir = run_dir or new_run_dir(spark, "stream_window_counts")
    out = f"{run_dir}/window_counts"
    messages = read_stream_table(spark, tables_dir, "chat_messages")
    query = (
        aggregates.window_counts(messages)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{run_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out).select("channel_key", "window_start", "window_end", "message_count")


STREAM_WINDOW_COUNTS_SQL = """
WITH t AS (SELECT max(ts) AS t FROM chat_messages),
w AS (
  SELECT lower(channel_name) AS channel_key,
         to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start,
         count(*) AS message_count
  FROM chat_messages WHERE channel_name IS NOT NULL
  GROUP BY 1, 2
)
SELECT channel_key, window_start, window_start + INTERVAL 5 MINUTE AS window_end, message_count
FROM w
WHERE window_start + INTERVAL 5 MINUTE <= (SELECT t FROM t) - INTERVAL 10 MINUTE
"""


def stream_running_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running message and donation totals per channel for a live leaderboard."""
    run_dir = run_dir or new_run_dir(spark, "stream_running_counts")
    log = f"{run_dir}/changelog"
    messages = read_stream_table(spark, tables_dir, "chat_messages")
    counts = aggregates.running_counts(messages)
    query = aggregates.start_changelog(counts, log, f"{run_dir}/checkpoint")
    query.awaitTermination()
    return aggregates.latest_per_key(spark, log, ["channel_key"], schema=counts.schema)


STREAM_RUNNING_COUNTS_SQL = """
SELECT lower(channel_name) AS channel_key,
       count(*) AS message_count,
       count(*) FILTER (WHERE chat_type = '후원') AS donation_count
FROM chat_messages
WHERE channel_name IS NOT NULL
GROUP BY 1
"""


def stream_hot_channels(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Live top-three channels per five-minute window."""
    run_dir = run_dir or new_run_dir(spark, "stream_hot_channels")
    log = f"{run_dir}/changelog"
    messages = read_stream_table(spark, tables_dir, "chat_messages")
    counts = aggregates.channel_window_counts(messages)
    query = aggregates.start_changelog(counts, log, f"{run_dir}/checkpoint")
    query.awaitTermination()
    current = aggregates.latest_per_key(spark, log, ["window_start", "channel_key"], schema=counts.schema)
    return aggregates.top_per_window(current)


STREAM_HOT_CHANNELS_SQL = """
WITH c AS (
  SELECT to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start,
         lower(channel_name) AS channel_key, count(*) AS message_count
  FROM chat_messages WHERE channel_name IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT window_start,
         CAST(row_number() OVER (PARTITION BY window_start
                                 ORDER BY message_count DESC, channel_key COLLATE "C" ASC) AS INTEGER) AS rank,
         channel_key, message_count
  FROM c
)
SELECT window_start, rank, channel_key, message_count FROM r WHERE rank <= 3
"""
