"""Catalog jobs: refresh from a listing run, follower refresh, viewer totals, engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.text import channel_key
from chatlake.functions.time import epoch_micros
from chatlake.operators import catalog as ops
from chatlake.operators import quality
from chatlake.schemas import CATALOG_COLUMNS, CHANNEL_CATALOG
from chatlake.session import new_run_dir
from chatlake.sinks.files import to_channel_list, write_json_version
from chatlake.sources.channel_files import read_channel_list
from chatlake.sources.tables import read_table, restrict_time

DEFAULT_RUN = "2026-03-08 23:00:00"


def read_catalog(spark: SparkSession, tables_dir: str, catalog_path: str | None = None) -> DataFrame:
    """The catalog table, or catalog JSON files (arrays or lines) when a path is given.

    A missing catalog path reads as an empty catalog.
    """
    if catalog_path is None:
        return read_table(spark, tables_dir, "channel_catalog")
    listed = read_channel_list(spark, catalog_path)
    if listed.isEmpty():
        return spark.createDataFrame([], CHANNEL_CATALOG)
    return from_channel_list(listed)


def from_channel_list(listed: DataFrame) -> DataFrame:
    """Channel-list JSON fields renamed to catalog columns."""
    return listed.select(
        F.col("channelName").alias("channel_name"),
        F.col("channelId").alias("channel_id"),
        F.col("concurrentUserCount").alias("concurrent_user_count"),
        F.col("followerCount").alias("follower_count"),
    )


def refresh_catalog(
    spark: SparkSession,
    tables_dir: str,
    run_at=DEFAULT_RUN,
    dedupe: bool = True,
    catalog_path: str | None = None,
    out_root: str | None = None,
) -> DataFrame:
    """Flatten one listing run, append its new channels with followers, write versions.

    The snapshot and the merged catalog are each written as JSON Lines to a
    new version folder under ``out_root``; the input catalog is never
    overwritten. Returns the merged catalog as read back from its version.
    """
    out_root = out_root or new_run_dir(spark, "refresh_channel_catalog")
    catalog = read_catalog(spark, tables_dir, catalog_path)
    snap = ops.snapshot(read_table(spark, tables_dir, "live_pages"), run_at)
    write_json_version(
        snap.select(
            F.col("channel_name").alias("channelName"),
            F.col("channel_id").alias("channelId"),
            F.col("viewer_count").alias("concurrentUserCount"),
        ),
        f"{out_root}/snapshots",
    )
    lookup = ops.follower_lookup(read_table(spark, tables_dir, "follower_pages"))
    new = ops.enrich_followers(ops.new_channels(snap, catalog, dedupe=dedupe), lookup)
    merged = ops.merge_catalog(catalog, new)
    version = write_json_version(to_channel_list(merged), f"{out_root}/catalog")
    return from_channel_list(read_channel_list(spark, version)).select(*CATALOG_COLUMNS)


def refresh_channel_catalog(spark: SparkSession, tables_dir: str, run_at=DEFAULT_RUN) -> DataFrame:
    """Catalog job: append the new channels of one listing run, one row per new id."""
    return refresh_catalog(spark, tables_dir, run_at, dedupe=True)


def merge_catalog_keep_repeats(spark: SparkSession, tables_dir: str, run_at=DEFAULT_RUN) -> DataFrame:
    """Catalog merge that appends every new snapshot item, repeats included."""
    return refresh_catalog(spark, tables_dir, run_at, dedupe=False)


_SNAPSHOT_SQL = """
items AS (
  SELECT json_extract_string(item, '$.channelId') AS channel_id,
         json_extract_string(item, '$.channelName') AS channel_name,
         CAST(json_extract(item, '$.concurrentUserCount') AS BIGINT) AS viewer_count
  FROM (
    SELECT unnest(CAST(json_extract(body, '$.content.data') AS JSON[])) AS item
    FROM live_pages
    WHERE fetched_at >= TIMESTAMPTZ '{run}+00' AND fetched_at < TIMESTAMPTZ '{run}+00' + INTERVAL 1 HOUR
      AND json_type(CASE WHEN json_valid(body) THEN body END, '$.content.data') = 'ARRAY'
  )
)"""

_LOOKUP_SQL = """
fitems AS (
  SELECT fetched_at, pos,
         json_extract_string(item, '$.channelId') AS channel_id,
         CAST(json_extract(item, '$.followerCount') AS BIGINT) AS follower_count
  FROM (
    SELECT fetched_at, unnest(arr) AS item, generate_subscripts(arr, 1) AS pos
    FROM (
      SELECT fetched_at, CAST(json_extract(body, '$.content.data') AS JSON[]) AS arr
      FROM follower_pages
      WHERE status = 200
        AND json_type(CASE WHEN json_valid(body) THEN body END, '$.content.data') = 'ARRAY'
    )
  )
  WHERE channel_id IS NOT NULL
), lookup AS (
  SELECT channel_id, follower_count FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC, pos DESC) AS rn
    FROM fitems
  ) WHERE rn = 1
)"""

REFRESH_CHANNEL_CATALOG_SQL = (
    "WITH"
    + _SNAPSHOT_SQL.format(run="2026-03-08 23:00:00")
    + ","
    + _LOOKUP_SQL
    + """, fresh AS (
  SELECT * FROM items
  WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM channel_catalog)
), best AS (
  SELECT channel_name, channel_id, viewer_count FROM (
    SELECT *, row_number() OVER (
      PARTITION BY channel_id
      ORDER BY viewer_count DESC NULLS LAST, channel_name COLLATE "C" ASC NULLS LAST) AS rn
    FROM fresh
  ) WHERE rn = 1
)
SELECT channel_name, channel_id, concurrent_user_count, follower_count FROM channel_catalog
UNION ALL
SELECT b.channel_name, b.channel_id, b.viewer_count, coalesce(l.follower_count, 0)
FROM best b LEFT JOIN lookup l ON l.channel_id = b.channel_id
"""
)

MERGE_CATALOG_KEEP_REPEATS_SQL = (
    "WITH"
    + _SNAPSHOT_SQL.format(run="2026-03-08 23:00:00")
    + ","
    + _LOOKUP_SQL
    + """, fresh AS (
  SELECT * FROM items
  WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM channel_catalog)
)
SELECT channel_name, channel_id, concurrent_user_count, follower_count FROM channel_catalog
UNION ALL
SELECT f.channel_name, f.channel_id, f.viewer_count, coalesce(l.follower_count, 0)
FROM fresh f LEFT JOIN lookup l ON l.channel_id = f.channel_id
"""
)


def refresh_catalog_followers(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Re-run the follower lookup over the whole catalog; writes a new catalog version."""
    out_root = out_root or new_run_dir(spark, "refresh_catalog_followers")
    catalog = read_table(spark, tables_dir, "channel_catalog")
    lookup = ops.follower_lookup(read_table(spark, tables_dir, "follower_pages"))
    refreshed = ops.refresh_followers(catalog, lookup)
    version = write_json_version(to_channel_list(refreshed), f"{out_root}/catalog")
    return from_channel_list(read_channel_list(spark, version)).select(*CATALOG_COLUMNS)


REFRESH_CATALOG_FOLLOWERS_SQL = (
    "WITH"
    + _LOOKUP_SQL
    + """
SELECT c.channel_name, c.channel_id, c.concurrent_user_count, coalesce(l.follower_count, 0) AS follower_count
FROM channel_catalog c LEFT JOIN lookup l ON l.channel_id = c.channel_id
"""
)


def total_live_viewers(spark: SparkSession, tables_dir: str, run_at=DEFAULT_RUN) -> DataFrame:
    """Total viewers across all items of one listing run."""
    return ops.total_viewers(ops.snapshot(read_table(spark, tables_dir, "live_pages"), run_at))


TOTAL_LIVE_VIEWERS_SQL = (
    "WITH"
    + _SNAPSHOT_SQL.format(run="2026-03-08 23:00:00")
    + """
SELECT CAST(coalesce(sum(coalesce(viewer_count, 0)), 0) AS BIGINT) AS total_viewers,
       count(*) AS listed_items
FROM items
"""
)


def chats_per_viewer(spark: SparkSession, tables_dir: str, run_at="2026-03-05 11:00:00") -> DataFrame:
    """Messages in the hour before a listing run per viewer of that run.

    The snapshot is reduced to one item per channel; message counts for the
    hour are aggregated per channel key before they are joined to it.
    """
    snap = ops.best_item_per_channel(ops.snapshot(read_table(spark, tables_dir, "live_pages"), run_at))
    messages = read_table(spark, tables_dir, "chat_messages")
    t = epoch_micros(run_at)
    counts = (
        restrict_time(messages, t - 3_600_000_000, t)
        .filter(F.col("channel_name").isNotNull())
        .groupBy(channel_key().alias("channel_key"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    joined = snap.withColumn("channel_key", channel_key()).join(counts, "channel_key", "left")
    return joined.select(
        "channel_id",
        "channel_name",
        "viewer_count",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.when(
            F.col("viewer_count").isNotNull() & (F.col("viewer_count") != 0),
            F.coalesce("messages", F.lit(0)).cast("double") / F.col("viewer_count").cast("double"),
        ).alias("chats_per_viewer"),
    )


CHATS_PER_VIEWER_SQL = (
    "WITH"
    + _SNAPSHOT_SQL.format(run="2026-03-05 11:00:00")
    + """, best AS (
  SELECT channel_name, channel_id, viewer_count FROM (
    SELECT *, row_number() OVER (
      PARTITION BY channel_id
      ORDER BY viewer_count DESC NULLS LAST, channel_name COLLATE "C" ASC NULLS LAST) AS rn
    FROM items WHERE channel_id IS NOT NULL
  ) WHERE rn = 1
), counts AS (
  SELECT lower(channel_name) AS channel_key, count(*) AS messages
  FROM chat_messages
  WHERE channel_name IS NOT NULL
    AND ts >= TIMESTAMPTZ '2026-03-05 10:00:00+00' AND ts < TIMESTAMPTZ '2026-03-05 11:00:00+00'
  GROUP BY 1
)
SELECT b.channel_id, b.channel_name, b.viewer_count,
       coalesce(c.messages, 0) AS messages,
       CASE WHEN b.viewer_count IS NOT NULL AND b.viewer_count <> 0
            THEN CAST(coalesce(c.messages, 0) AS DOUBLE) / b.viewer_count END AS chats_per_viewer
FROM best b LEFT JOIN counts c ON c.channel_key = lower(b.channel_name)
"""
)


def follower_lookup_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog channels that never received a usable follower count."""
    catalog = read_table(spark, tables_dir, "channel_catalog")
    answered = ops.answered_ids(read_table(spark, tables_dir, "follower_pages"))
    return quality.lookup_failures(catalog, answered)


FOLLOWER_LOOKUP_FAILURES_SQL = (
    "WITH"
    + _LOOKUP_SQL
    + """
SELECT channel_id, count(*) AS catalog_rows, max(follower_count) AS catalog_followers
FROM channel_catalog
WHERE channel_id NOT IN (SELECT channel_id FROM fitems WHERE follower_count IS NOT NULL)
GROUP BY channel_id
"""
)


def catalog_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels listed more than once in the catalog."""
    return quality.catalog_duplicates(read_table(spark, tables_dir, "channel_catalog"))


CATALOG_DUPLICATES_REPORT_SQL = """
WITH d AS (
  SELECT channel_name, channel_id, concurrent_user_count, follower_count, count(*) AS n
  FROM channel_catalog
  GROUP BY ALL
)
SELECT channel_id, CAST(sum(n) AS BIGINT) AS catalog_rows, count(*) AS distinct_rows,
       count(*) = 1 AS identical
FROM d
GROUP BY channel_id
HAVING sum(n) >= 2
"""


def similar_channel_names(spark: SparkSession, tables_dir: str, query: str = "pixel fox", n: int = 5) -> DataFrame:
    """The catalog channel names closest to a typed name by edit distance."""
    names = read_table(spark, tables_dir, "channel_catalog").select("channel_name")
    return ops.closest_names(names, query, n)


def engagement_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chats per viewer for every channel at every listing run, for trend charts.

    Each run contributes one item per channel (most viewers, then lowest
    name); its messages are the chat rows of the hour before the run under
    the item's lower-cased name. Message counts are aggregated per channel
    key and hour once, then joined to the items on (key, hour), so the chat
    table is scanned once however many runs there are.
    """
    return ops.engagement_by_run(
        read_table(spark, tables_dir, "live_pages"), read_table(spark, tables_dir, "chat_messages")
    )


ENGAGEMENT_TREND_SQL = """
WITH items AS (
  SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS run_at,
         json_extract_string(item, '$.channelId') AS channel_id,
         json_extract_string(item, '$.channelName') AS channel_name,
         CAST(json_extract(item, '$.concurrentUserCount') AS BIGINT) AS viewer_count
  FROM (
    SELECT fetched_at, unnest(CAST(json_extract(body, '$.content.data') AS JSON[])) AS item
    FROM live_pages
    WHERE json_type(CASE WHEN json_valid(body) THEN body END, '$.content.data') = 'ARRAY'
  )
), best AS (
  SELECT channel_id, run_at, channel_name, viewer_count FROM (
    SELECT *, row_number() OVER (
      PARTITION BY channel_id, run_at
      ORDER BY viewer_count DESC NULLS LAST, channel_name COLLATE "C" ASC NULLS LAST) AS rn
    FROM items WHERE channel_id IS NOT NULL
  ) WHERE rn = 1
), hourly AS (
  SELECT lower(channel_name) AS channel_key,
         to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, count(*) AS messages
  FROM chat_messages WHERE channel_name IS NOT NULL
  GROUP BY 1, 2
)
SELECT b.channel_id, b.run_at, b.channel_name, b.viewer_count,
       coalesce(h.messages, 0) AS messages,
       CASE WHEN b.viewer_count IS NOT NULL AND b.viewer_count <> 0
            THEN CAST(coalesce(h.messages, 0) AS DOUBLE) / b.viewer_count END AS chats_per_viewer
FROM best b
LEFT JOIN hourly h ON h.channel_key = lower(b.channel_name) AND h.hour = b.run_at - INTERVAL 1 HOUR
"""
