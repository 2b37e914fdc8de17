"""Live-listing analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlake.operators import live
from chatlake.plans import sharding
from chatlake.sources.tables import read_table

_ITEMS_SQL = """
items AS (
  SELECT fetched_at,
         to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS run_at,
         json_extract_string(item, '$.channelId') AS channel_id,
         json_extract_string(item, '$.channelName') AS channel_name,
         CAST(json_extract(item, '$.concurrentUserCount') AS BIGINT) AS viewer_count
  FROM (
    SELECT fetched_at, unnest(CAST(json_extract(body, '$.content.data') AS JSON[])) AS item
    FROM live_pages
    WHERE json_type(CASE WHEN json_valid(body) THEN body END, '$.content.data') = 'ARRAY'
  )
)"""


def channel_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels whose display name changed across listing runs."""
    return live.channel_renames(read_table(spark, tables_dir, "live_pages"))


CHANNEL_RENAMES_SQL = (
    "WITH"
    + _ITEMS_SQL
    + """
SELECT channel_id,
       list_sort(list(DISTINCT channel_name)) AS names,
       arg_min(channel_name, (epoch_us(fetched_at), channel_name)) AS first_name,
       arg_min(channel_name, (-epoch_us(fetched_at), channel_name)) AS last_name
FROM items
WHERE channel_id IS NOT NULL AND channel_name IS NOT NULL
GROUP BY channel_id
HAVING count(DISTINCT channel_name) >= 2
"""
)


def viewer_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewer count of each live channel at each listing run."""
    return live.viewer_trend(read_table(spark, tables_dir, "live_pages"))


VIEWER_TREND_SQL = (
    "WITH"
    + _ITEMS_SQL
    + """
SELECT channel_id, run_at, max(viewer_count) AS viewer_count, count(*) AS listings
FROM items
WHERE channel_id IS NOT NULL
GROUP BY channel_id, run_at
"""
)


def channel_live_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: runs live, first and last seen, peak audience and its run."""
    return live.channel_live_summary(read_table(spark, tables_dir, "live_pages"))


CHANNEL_LIVE_SUMMARY_SQL = (
    "WITH"
    + _ITEMS_SQL
    + """, agg AS (
  SELECT channel_id, count(DISTINCT run_at) AS runs_live, min(fetched_at) AS first_seen,
         max(fetched_at) AS last_seen, max(viewer_count) AS peak_viewers
  FROM items WHERE channel_id IS NOT NULL GROUP BY channel_id
)
SELECT a.channel_id, a.runs_live, a.first_seen, a.last_seen, a.peak_viewers,
       (SELECT min(i.run_at) FROM items i
        WHERE i.channel_id = a.channel_id AND i.viewer_count = a.peak_viewers) AS peak_run
FROM agg a
"""
)


def live_page_chain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing run: pages, error pages, first pages, items and orphan pages."""
    return live.page_chain_check(read_table(spark, tables_dir, "live_pages"))


LIVE_PAGE_CHAIN_CHECK_SQL = """
WITH p AS (
  SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS run_at,
         cursor,
         json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.content.page.next') AS nxt,
         CASE WHEN json_type(CASE WHEN json_valid(body) THEN body END, '$.content.data') = 'ARRAY'
              THEN json_array_length(body, '$.content.data') END AS n_items
  FROM live_pages
)
SELECT run_at,
       count(*) AS pages,
       count(*) FILTER (WHERE n_items IS NULL) AS error_pages,
       count(*) FILTER (WHERE cursor IS NULL) AS first_pages,
       CAST(coalesce(sum(n_items), 0) AS BIGINT) AS items,
       count(*) FILTER (
         WHERE cursor IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM p q WHERE q.run_at = p.run_at AND q.nxt = p.cursor)
       ) AS orphan_pages
FROM p
GROUP BY run_at
"""


def silent_live_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live channels from which the collectors captured nothing after a listing run."""
    return live.silent_channels(
        read_table(spark, tables_dir, "live_pages"),
        read_table(spark, tables_dir, "chat_frames"),
        sharding.collector_worklists(spark, tables_dir).select("channel_id", "shard_id"),
    )


SILENT_LIVE_CHANNELS_SQL = (
    sharding.COLLECTOR_WORKLISTS_SQL.replace("SELECT local_shard", ", collected AS (SELECT local_shard")
    + "),"
    + _ITEMS_SQL
    + """, runs AS (
  SELECT DISTINCT i.run_at, i.channel_id, c.shard_id FROM items i JOIN collected c USING (channel_id)
), counted AS (
  SELECT r.*,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM chat_frames) f
          WHERE f.channel_id = r.channel_id AND f.received_at >= r.run_at
            AND f.received_at < r.run_at + INTERVAL 1 HOUR) AS frames,
         (SELECT max(f.received_at) FROM chat_frames f
          WHERE f.channel_id = r.channel_id AND f.received_at < r.run_at + INTERVAL 1 HOUR) AS last_frame_at
  FROM runs r
)
SELECT run_at, channel_id, shard_id, frames, last_frame_at, frames = 0 AS silent,
       bool_and(frames = 0) OVER (PARTITION BY run_at, shard_id) AS shard_silent
FROM counted
"""
)
