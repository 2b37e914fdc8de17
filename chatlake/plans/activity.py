"""Activity report jobs over the chat table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlake.operators import activity, forecast, mood, sketches
from chatlake.sources.tables import read_table

DEFAULT_CHANNEL = "달빛라디오"
WEEK_START = "2026-03-02 00:00:00"
WEEK_END = "2026-03-09 00:00:00"
FORECAST_FROM = "2026-03-07 00:00:00"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chat_messages")


def busiest_channels(
    spark: SparkSession, tables_dir: str, start=WEEK_START, end=WEEK_END, n: int = 10
) -> DataFrame:
    """The ten channels with the most messages in a time range."""
    return activity.busiest_channels(_messages(spark, tables_dir), start, end, n)


BUSIEST_CHANNELS_SQL = """
WITH counts AS (
  SELECT lower(channel_name) AS channel_key, count(*) AS message_count
  FROM chat_messages
  WHERE channel_name IS NOT NULL
    AND ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-09 00:00:00+00'
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY message_count DESC, channel_key COLLATE "C" ASC) AS INTEGER) AS rank,
       channel_key, message_count
FROM counts
ORDER BY message_count DESC, channel_key COLLATE "C" ASC
LIMIT 10
"""


def top_chatters(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every channel, its ten most active chatters."""
    return activity.top_chatters(_messages(spark, tables_dir), k)


TOP_CHATTERS_SQL = """
WITH counts AS (
  SELECT lower(channel_name) AS channel_key, nickname, count(*) AS message_count
  FROM chat_messages
  WHERE channel_name IS NOT NULL AND nickname IS NOT NULL AND nickname <> '익명의 후원자'
  GROUP BY 1, 2
), ranked AS (
  SELECT channel_key,
         CAST(row_number() OVER (PARTITION BY channel_key
                                 ORDER BY message_count DESC, nickname COLLATE "C" ASC) AS INTEGER) AS rank,
         nickname, message_count
  FROM counts
)
SELECT channel_key, rank, nickname, message_count FROM ranked WHERE rank <= 10
"""


def top_donors(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every channel, the five named users with the most donations."""
    return activity.top_donors(_messages(spark, tables_dir), k)


TOP_DONORS_SQL = """
WITH counts AS (
  SELECT lower(channel_name) AS channel_key, nickname, count(*) AS donations
  FROM chat_messages
  WHERE chat_type = '후원' AND channel_name IS NOT NULL
    AND nickname IS NOT NULL AND nickname <> '익명의 후원자'
  GROUP BY 1, 2
), ranked AS (
  SELECT channel_key,
         CAST(row_number() OVER (PARTITION BY channel_key
                                 ORDER BY donations DESC, nickname COLLATE "C" ASC) AS INTEGER) AS rank,
         nickname, donations
  FROM counts
)
SELECT channel_key, rank, nickname, donations FROM ranked WHERE rank <= 5
"""


def donation_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, donations and anonymous donations among its messages."""
    return activity.donation_share(_messages(spark, tables_dir))


DONATION_SHARE_SQL = """
SELECT lower(channel_name) AS channel_key,
       count(*) AS messages,
       count(*) FILTER (WHERE chat_type = '후원') AS donations,
       count(*) FILTER (WHERE chat_type = '후원' AND nickname = '익명의 후원자') AS anonymous_donations,
       CAST(count(*) FILTER (WHERE chat_type = '후원') AS DOUBLE) / count(*) AS donation_share
FROM chat_messages
WHERE channel_name IS NOT NULL
GROUP BY 1
"""


def hourly_channel_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rollup per channel: chats, donations, other rows, distinct chatters."""
    return activity.hourly_channel_activity(_messages(spark, tables_dir))


HOURLY_CHANNEL_ACTIVITY_SQL = """
SELECT lower(channel_name) AS channel_key,
       to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour,
       count(*) FILTER (WHERE chat_type = '채팅') AS chat_count,
       count(*) FILTER (WHERE chat_type = '후원') AS donation_count,
       count(*) FILTER (WHERE chat_type IS NULL OR chat_type NOT IN ('채팅', '후원')) AS other_count,
       count(DISTINCT nickname) AS distinct_chatters
FROM chat_messages
WHERE channel_name IS NOT NULL
GROUP BY 1, 2
"""


def user_daily_chats(spark: SparkSession, tables_dir: str, nickname: str = "JunoFox") -> DataFrame:
    """One nickname's messages per channel and local day."""
    return activity.user_daily_chats(_messages(spark, tables_dir), nickname)


USER_DAILY_CHATS_SQL = """
SELECT lower(channel_name) AS channel_key,
       CAST(timezone('Asia/Seoul', ts) AS DATE) AS day,
       count(*) AS message_count,
       count(*) FILTER (WHERE chat_type = '후원') AS donation_count
FROM chat_messages
WHERE channel_name IS NOT NULL AND lower(nickname) = lower('JunoFox')
GROUP BY 1, 2
"""


def daily_active_chatters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local day: messages, distinct chatters and active channels."""
    return activity.daily_active_chatters(_messages(spark, tables_dir))


DAILY_ACTIVE_CHATTERS_SQL = """
SELECT CAST(timezone('Asia/Seoul', ts) AS DATE) AS day,
       count(*) AS messages,
       count(DISTINCT nickname) FILTER (WHERE nickname <> '익명의 후원자') AS active_chatters,
       count(DISTINCT lower(channel_name)) AS active_channels
FROM chat_messages
GROUP BY 1
"""


def new_chatters_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and local day, chatters writing there for the first time."""
    return activity.new_chatters_per_day(_messages(spark, tables_dir))


NEW_CHATTERS_PER_DAY_SQL = """
WITH firsts AS (
  SELECT lower(channel_name) AS channel_key, nickname, min(ts) AS first_ts
  FROM chat_messages
  WHERE channel_name IS NOT NULL AND nickname IS NOT NULL AND nickname <> '익명의 후원자'
  GROUP BY 1, 2
)
SELECT channel_key, CAST(timezone('Asia/Seoul', first_ts) AS DATE) AS day, count(*) AS new_chatters
FROM firsts
GROUP BY 1, 2
"""


def chatter_overlap(spark: SparkSession, tables_dir: str, channel: str = DEFAULT_CHANNEL) -> DataFrame:
    """The ten other channels sharing the most chatters with one channel."""
    return activity.chatter_overlap(_messages(spark, tables_dir), channel)


CHATTER_OVERLAP_SQL = """
WITH pairs AS (
  SELECT DISTINCT lower(channel_name) AS channel_key, nickname
  FROM chat_messages
  WHERE channel_name IS NOT NULL AND nickname IS NOT NULL AND nickname <> '익명의 후원자'
), mine AS (
  SELECT nickname FROM pairs WHERE channel_key = lower('달빛라디오')
), shared AS (
  SELECT p.channel_key, count(*) AS shared_chatters
  FROM pairs p
  WHERE p.channel_key <> lower('달빛라디오') AND p.nickname IN (SELECT nickname FROM mine)
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY shared_chatters DESC, channel_key COLLATE "C" ASC) AS INTEGER) AS rank,
       channel_key, shared_chatters
FROM shared
ORDER BY shared_chatters DESC, channel_key COLLATE "C" ASC
LIMIT 10
"""


def keyword_counts(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The twenty most frequent words per channel."""
    return activity.keyword_counts(_messages(spark, tables_dir), k)


KEYWORD_COUNTS_SQL = """
WITH words AS (
  SELECT lower(channel_name) AS channel_key,
         lower(unnest(regexp_split_to_array(
           msg, '[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+'))) AS word
  FROM chat_messages
  WHERE channel_name IS NOT NULL AND msg IS NOT NULL
), counts AS (
  SELECT channel_key, word, count(*) AS occurrences FROM words WHERE word <> '' GROUP BY 1, 2
), ranked AS (
  SELECT channel_key,
         CAST(row_number() OVER (PARTITION BY channel_key
                                 ORDER BY occurrences DESC, word COLLATE "C" ASC) AS INTEGER) AS rank,
         word, occurrences
  FROM counts
)
SELECT channel_key, rank, word, occurrences FROM ranked WHERE rank <= 20
"""


def distinct_chatters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct chatters per channel (HyperLogLog++, 1% relative error)."""
    return sketches.distinct_chatters_approx(_messages(spark, tables_dir))


def message_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 message length per chat type."""
    return sketches.message_length_quantiles(_messages(spark, tables_dir))


def frequent_chatters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chatters writing at least one percent of all named messages, in one pass."""
    return sketches.frequent_chatters_approx(_messages(spark, tables_dir))


def chatter_retention(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Per channel and Seoul day, the share of chatters who come back within a week."""
    return activity.chatter_retention(_messages(spark, tables_dir), days)


CHATTER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT lower(channel_name) AS channel_key, nickname,
         CAST(timezone('Asia/Seoul', ts) AS DATE) AS day
  FROM chat_messages
  WHERE channel_name IS NOT NULL AND nickname IS NOT NULL AND nickname <> '익명의 후원자'
), nxt AS (
  SELECT *, lead(day) OVER (PARTITION BY channel_key, nickname ORDER BY day) AS next_day FROM active
)
SELECT channel_key, day, count(*) AS chatters,
       count(*) FILTER (WHERE next_day IS NOT NULL AND next_day - day <= 7) AS returned,
       CAST(count(*) FILTER (WHERE next_day IS NOT NULL AND next_day - day <= 7) AS DOUBLE) / count(*)
         AS retention
FROM nxt
GROUP BY channel_key, day
"""


def forecast_chat_load(spark: SparkSession, tables_dir: str, t=FORECAST_FROM) -> DataFrame:
    """Expected messages per channel for each hour of the day that starts at ``t``."""
    return forecast.forecast_load(_messages(spark, tables_dir), t)


def chat_mood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How viewers feel in each channel, hour by hour."""
    return mood.mood_by_hour(_messages(spark, tables_dir))


_FEELINGS_SQL = ",\n         ".join(
    f"count(*) FILTER (WHERE regexp_matches(lower(msg), '{cues}')) AS {name}"
    for name, cues in (mood.GOOD_CUES | mood.BAD_CUES).items()
)

CHAT_MOOD_SQL = f"""
WITH hours AS (
  SELECT lower(channel_name) AS channel_key, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start,
         count(*) AS messages,
         {_FEELINGS_SQL}
  FROM chat_messages WHERE channel_name IS NOT NULL AND msg IS NOT NULL
  GROUP BY ALL
), balanced AS (
  SELECT *, amused + excited + pleased AS good, sad + annoyed AS bad FROM hours
), compared AS (
  SELECT *, coalesce(sum(good - bad) OVER c / nullif(sum(good + bad) OVER c, 0), 0)::DOUBLE AS usual
  FROM balanced WINDOW c AS (PARTITION BY channel_key)
)
SELECT channel_key, hour_start, messages, amused, excited, pleased, sad, annoyed,
       (good - bad + 20 * usual) / (good + bad + 20) AS mood,
       (good - bad + 20 * usual) / (good + bad + 20) - usual AS change
FROM compared
"""
