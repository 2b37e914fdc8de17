"""Jobs that look at chat and donations per broadcast and per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlake.operators import broadcasts, donations
from chatlake.schemas import CHAT_COLUMNS
from chatlake.sources.tables import read_table

_LABELLED_SQL = """
items AS (
  SELECT fetched_at AS listed_at,
         lower(json_extract_string(item, '$.channelName')) AS channel_key,
         CAST(json_extract(item, '$.concurrentUserCount') AS BIGINT) AS viewer_count,
         json_extract_string(item, '$.liveId') AS live_id,
         json_extract_string(item, '$.liveTitle') AS live_title,
         json_extract_string(item, '$.liveCategoryValue') AS category,
         json_extract_string(item, '$.openDate') AS open_date
  FROM (
    SELECT fetched_at, unnest(CAST(json_extract(body, '$.content.data') AS JSON[])) AS item
    FROM live_pages
    WHERE json_type(CASE WHEN json_valid(body) THEN body END, '$.content.data') = 'ARRAY'
  )
),
listed AS (
  SELECT * FROM items WHERE channel_key IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY channel_key, listed_at
    ORDER BY viewer_count DESC NULLS LAST, CAST(live_id AS BIGINT) DESC NULLS LAST) = 1
),
labelled AS (
  SELECT m.*, l.channel_key, listed_at, live_id, live_title, category, open_date
  FROM messages m
  ASOF LEFT JOIN listed l ON lower(m.channel_name) = l.channel_key AND m.ts >= l.listed_at
)"""


def label_chat_with_broadcasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored message with the title, category and opening date of its broadcast."""
    messages = read_table(spark, tables_dir, "chat_messages")
    labelled = broadcasts.label_messages(messages, read_table(spark, tables_dir, "live_pages"))
    return labelled.select(*CHAT_COLUMNS, "listed_at", "live_title", "category", "open_date")


LABEL_CHAT_WITH_BROADCASTS_SQL = (
    "WITH messages AS (SELECT * FROM chat_messages),"
    + _LABELLED_SQL
    + """
SELECT id, channel_name, ts, chat_type, nickname, msg, listed_at, live_title, category, open_date
FROM labelled
"""
)


def broadcast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What streamers want to know about each of their broadcasts."""
    messages = read_table(spark, tables_dir, "chat_messages")
    return broadcasts.broadcast_report(messages, read_table(spark, tables_dir, "live_pages"))


BROADCAST_REPORT_SQL = (
    "WITH messages AS (SELECT DISTINCT ON (id) * FROM chat_messages),"
    + _LABELLED_SQL
    + """,
own AS (SELECT * REPLACE (lower(channel_name) AS channel_key) FROM labelled WHERE channel_name IS NOT NULL),
named AS (SELECT * FROM own WHERE nickname <> '익명의 후원자'),
peaks AS (
  SELECT channel_key, live_id, to_timestamp(floor(epoch(ts) / 300) * 300) AS peak_start,
         count(*) AS peak_messages
  FROM own WHERE live_id IS NOT NULL GROUP BY channel_key, live_id, peak_start
  QUALIFY row_number() OVER (PARTITION BY channel_key, live_id ORDER BY peak_messages DESC, peak_start) = 1
),
firsts AS (SELECT channel_key, nickname, min(ts) AS ts FROM named GROUP BY ALL),
newcomers AS (
  SELECT channel_key, live_id, count(DISTINCT nickname) AS new_chatters
  FROM named JOIN firsts USING (channel_key, nickname, ts) GROUP BY ALL
)
SELECT channel_key, live_id, nullif(arg_max(coalesce(live_title, chr(0)), ts), chr(0)) AS live_title,
       min(ts) AS first_message, max(ts) AS last_message, count(*) AS messages,
       count(*) FILTER (WHERE chat_type = '후원') AS donations,
       count(DISTINCT nickname) FILTER (WHERE nickname <> '익명의 후원자') AS chatters,
       coalesce(any_value(new_chatters), 0) AS new_chatters,
       any_value(peak_start) AS peak_start, any_value(peak_messages) AS peak_messages
FROM own
JOIN peaks USING (channel_key, live_id)
LEFT JOIN newcomers USING (channel_key, live_id)
GROUP BY channel_key, live_id
"""
)


def donation_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money donated per channel and local day, from the captured frames."""
    return donations.donation_amounts(read_table(spark, tables_dir, "chat_frames"))


DONATION_AMOUNTS_SQL = """
WITH once AS (
  SELECT channel_id, min(received_at) AS received_at, CASE WHEN json_valid(frame) THEN frame END AS f
  FROM chat_frames GROUP BY channel_id, frame
),
entries AS (
  SELECT channel_id, CAST(timezone('Asia/Seoul', received_at) AS DATE) AS day,
         unnest(CAST(json_extract(f, '$.bdy') AS JSON[])) AS entry
  FROM once
  WHERE json_type(f) = 'OBJECT' AND json_type(f, '$.bdy') = 'ARRAY'
    AND json_extract_string(f, '$.cmd') = '93102'
),
amounts AS (
  SELECT channel_id, day, json_extract_string(entry, '$.uid') = 'anonymous' AS anonymous,
         CASE WHEN json_type(entry, '$.extras') = 'VARCHAR' AND json_valid(json_extract_string(entry, '$.extras'))
              THEN json_extract_string(entry, '$.extras') END AS extras
  FROM entries WHERE json_type(entry) = 'OBJECT'
),
known AS (
  SELECT *, CASE WHEN json_type(extras, '$.payAmount') IN ('UBIGINT', 'BIGINT')
                 THEN CAST(json_extract(extras, '$.payAmount') AS BIGINT) END AS amount
  FROM amounts
)
SELECT channel_id, day, count(*) AS donations, count(*) - count(amount) AS unknown_amounts,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE anonymous), 0) AS BIGINT) AS anonymous_amount,
       max(amount) AS largest_amount
FROM known GROUP BY channel_id, day
"""
