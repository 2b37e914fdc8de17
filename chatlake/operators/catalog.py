"""Channel catalog: live-listing snapshots, follower lookups and the insert-only merge.

The catalog holds one row per channel when first seen. A listing run is
flattened into a snapshot, channels absent from the catalog are found with an
anti-join, their followers come from the lookup responses, and the new rows
are appended; existing rows are never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.text import channel_key
from chatlake.functions.time import hour_floor, ts_lit
from chatlake.schemas import CATALOG_COLUMNS, FOLLOWER_BODY, LIVE_BODY


def live_items(pages: DataFrame) -> DataFrame:
    """Every item of every listing page, with the page's time and position.

    Error bodies (no content) give no items. Returns ``fetched_at, run_at,
    cursor, item_pos, channel_id, channel_name, viewer_count`` and the broadcast's
    ``live_id, live_title, category, open_date`` as text.
    """
    body = F.from_json("body", LIVE_BODY)
    return (
        pages.select("fetched_at", "cursor", body["content"]["data"].alias("data"))
        .select("fetched_at", "cursor", F.posexplode("data").alias("item_pos", "item"))
        .select(
            "fetched_at",
            hour_floor("fetched_at").alias("run_at"),
            "cursor",
            F.col("item_pos").cast("int").alias("item_pos"),
            F.col("item.channelId").alias("channel_id"),
            F.col("item.channelName").alias("channel_name"),
            F.col("item.concurrentUserCount").alias("viewer_count"),
            F.col("item.liveId").alias("live_id"),
            F.col("item.liveTitle").alias("live_title"),
            F.col("item.liveCategoryValue").alias("category"),
            F.col("item.openDate").alias("open_date"),
        )
    )


def snapshot(pages: DataFrame, run_at, run_length_seconds: int = 3600) -> DataFrame:
    """The items of one listing run: pages fetched in ``[run_at, run_at + length)``."""
    start = ts_lit(run_at)
    end = F.timestamp_micros(F.unix_micros(start) + F.lit(run_length_seconds * 1_000_000))
    scoped = pages.filter((F.col("fetched_at") >= start) & (F.col("fetched_at") < end))
    return live_items(scoped).select("channel_name", "channel_id", "viewer_count")


def best_item_per_channel(items: DataFrame) -> DataFrame:
    """One item per channel id: most viewers (null lowest), then lowest name (null last)."""
    ordering = F.struct(
        F.col("viewer_count").isNull(),
        -F.col("viewer_count"),
        F.col("channel_name").isNull(),
        F.col("channel_name"),
    )
    return (
        items.filter(F.col("channel_id").isNotNull())
        .groupBy("channel_id")
        .agg(F.min_by(F.struct("channel_name", "viewer_count"), ordering).alias("best"))
        .select("best.channel_name", "channel_id", "best.viewer_count")
    )


def new_channels(snap: DataFrame, catalog: DataFrame, dedupe: bool = True) -> DataFrame:
    """Snapshot items whose id the catalog does not hold (exact comparison).

    With ``dedupe`` each new id appears once (most viewers, then lowest
    name); without it every listed item is kept.
    """
    fresh = snap.filter(F.col("channel_id").isNotNull()).join(
        catalog.select("channel_id"), "channel_id", "left_anti"
    )
    if dedupe:
        fresh = best_item_per_channel(fresh)
    return fresh.select("channel_name", "channel_id", "viewer_count")


def follower_items(follower_pages: DataFrame) -> DataFrame:
    """Items of successful (status 200) follower-lookup responses, in response order."""
    body = F.from_json("body", FOLLOWER_BODY)
    return (
        follower_pages.filter(F.col("status") == F.lit(200))
        .select("fetched_at", body["content"]["data"].alias("data"))
        .select("fetched_at", F.posexplode("data").alias("item_pos", "item"))
        .select(
            "fetched_at",
            "item_pos",
            F.col("item.channelId").alias("channel_id"),
            F.col("item.followerCount").alias("follower_count"),
        )
        .filter(F.col("channel_id").isNotNull())
    )


def follower_lookup(follower_pages: DataFrame) -> DataFrame:
    """One follower count per channel id: its last item by fetch time, then position.

    A null count in that last item stays null (callers read it as 0).
    """
    return follower_items(follower_pages).groupBy("channel_id").agg(
        F.max_by("follower_count", F.struct("fetched_at", "item_pos")).alias("follower_count")
    )


def enrich_followers(channels: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach follower counts; a missing id or null count gives 0."""
    return channels.join(lookup, "channel_id", "left").withColumn(
        "follower_count", F.coalesce(F.col("follower_count"), F.lit(0)).cast("bigint")
    )


def merge_catalog(catalog: DataFrame, new: DataFrame) -> DataFrame:
    """The catalog with enriched new channels appended; existing rows unchanged."""
    appended = new.select(
        "channel_name",
        "channel_id",
        F.col("viewer_count").alias("concurrent_user_count"),
        "follower_count",
    )
    return catalog.select(*CATALOG_COLUMNS).unionByName(appended)


def refresh_followers(catalog: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every catalog row with its follower count replaced by the lookup value (0 if none)."""
    return (
        catalog.drop("follower_count")
        .join(lookup, "channel_id", "left")
        .select(
            "channel_name",
            "channel_id",
            "concurrent_user_count",
            F.coalesce(F.col("follower_count"), F.lit(0)).cast("bigint").alias("follower_count"),
        )
    )


def total_viewers(snap: DataFrame) -> DataFrame:
    """Sum of viewers over a snapshot (nulls as 0) and the number of items; one row."""
    return snap.agg(
        F.coalesce(F.sum(F.coalesce("viewer_count", F.lit(0))), F.lit(0)).cast("bigint").alias(
            "total_viewers"
        ),
        F.count(F.lit(1)).alias("listed_items"),
    )


def answered_ids(follower_pages: DataFrame) -> DataFrame:
    """Ids that got a non-null follower count in some successful response."""
    return (
        follower_items(follower_pages)
        .filter(F.col("follower_count").isNotNull())
        .select("channel_id")
        .distinct()
    )


def closest_names(names: DataFrame, query: str, n: int = 5) -> DataFrame:
    """The ``n`` distinct non-null names closest to ``query``.

    Distance is the edit distance between the lower-cased texts in code
    points; ties go to the lower name in code-point order.
    """
    candidates = names.filter(F.col("channel_name").isNotNull()).select("channel_name").distinct()
    scored = candidates.withColumn(
        "distance", F.levenshtein(F.lower("channel_name"), F.lower(F.lit(query))).cast("int")
    )
    top = scored.orderBy("distance", "channel_name").limit(n)
    order = Window.orderBy("distance", "channel_name")
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "channel_name", "distance")


def engagement_by_run(pages: DataFrame, messages: DataFrame) -> DataFrame:
    """Per channel and listing run: viewers, messages in the hour before, and their ratio."""
    items = live_items(pages).filter(F.col("channel_id").isNotNull())
    ordering = F.struct(
        F.col("viewer_count").isNull(),
        -F.col("viewer_count"),
        F.col("channel_name").isNull(),
        F.col("channel_name"),
    )
    best = (
        items.groupBy("channel_id", "run_at")
        .agg(F.min_by(F.struct("channel_name", "viewer_count"), ordering).alias("b"))
        .select("channel_id", "run_at", "b.channel_name", "b.viewer_count")
    )
    hourly = (
        messages.filter(F.col("channel_name").isNotNull())
        .groupBy(channel_key().alias("channel_key"), hour_floor("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    keyed = best.select(
        "*",
        channel_key().alias("channel_key"),
        F.timestamp_micros(F.unix_micros("run_at") - F.lit(3_600_000_000)).alias("hour"),
    )
    messages_before = F.coalesce(F.col("messages"), F.lit(0)).cast("bigint")
    return keyed.join(hourly, ["channel_key", "hour"], "left").select(
        "channel_id",
        "run_at",
        "channel_name",
        "viewer_count",
        messages_before.alias("messages"),
        F.when(
            F.col("viewer_count").isNotNull() & (F.col("viewer_count") != 0),
            messages_before.cast("double") / F.col("viewer_count").cast("double"),
        ).alias("chats_per_viewer"),
    )
