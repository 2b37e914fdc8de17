"""Analytics over live-listing runs: renames, viewer trends, channel summaries, crawl checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.time import hour_floor
from chatlake.operators.catalog import live_items


def channel_renames(pages: DataFrame) -> DataFrame:
    """Channels listed under two or more distinct names across all runs.

    ``names`` is sorted in code-point order; ``first_name`` and ``last_name``
    are the names of the earliest and latest items (ties by lowest name).
    """
    named = live_items(pages).filter(
        F.col("channel_id").isNotNull() & F.col("channel_name").isNotNull()
    )
    us = F.unix_micros("fetched_at")
    return (
        named.groupBy("channel_id")
        .agg(
            F.array_sort(F.collect_set("channel_name")).alias("names"),
            F.min_by("channel_name", F.struct(us, F.col("channel_name"))).alias("first_name"),
            F.min_by("channel_name", F.struct(-us, F.col("channel_name"))).alias("last_name"),
        )
        .filter(F.size("names") >= 2)
    )


def newest_names(pages: DataFrame) -> DataFrame:
    """For each older name of a renamed channel, the newest one: ``channel_name, last_name``.

    Names that were ever listed for two channels are left out, since their
    owner is unclear. Applying the result twice is the same as applying it once:
    a newest name either belongs to its channel, and stays, or is left out.
    """
    owned = (
        live_items(pages)
        .filter(F.col("channel_name").isNotNull() & F.col("channel_id").isNotNull())
        .groupBy("channel_name")
        .agg(F.min("channel_id").alias("channel_id"), F.max("channel_id").alias("_other"))
        .filter(F.col("channel_id") == F.col("_other"))
    )
    newest = channel_renames(pages).select("channel_id", "last_name")
    return (
        owned.join(newest, "channel_id")
        .filter(F.col("channel_name") != F.col("last_name"))
        .select("channel_name", "last_name")
    )


def viewer_trend(pages: DataFrame) -> DataFrame:
    """Viewers of each channel at each run: the largest non-null count and the listings."""
    return (
        live_items(pages)
        .filter(F.col("channel_id").isNotNull())
        .groupBy("channel_id", "run_at")
        .agg(F.max("viewer_count").alias("viewer_count"), F.count(F.lit(1)).alias("listings"))
    )


def channel_live_summary(pages: DataFrame) -> DataFrame:
    """Per channel over all runs: runs live, first and last seen, peak viewers and its run."""
    items = live_items(pages).filter(F.col("channel_id").isNotNull())
    peak_run = F.min_by(
        F.when(F.col("viewer_count").isNotNull(), F.col("run_at")),
        F.struct(F.col("viewer_count").isNull(), -F.col("viewer_count"), F.col("run_at")),
    )
    return items.groupBy("channel_id").agg(
        F.countDistinct("run_at").alias("runs_live"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.max("viewer_count").alias("peak_viewers"),
        peak_run.alias("peak_run"),
    )


def page_chain_check(pages: DataFrame) -> DataFrame:
    """Per listing run: pages, error pages, first pages, items and orphan pages.

    An orphan page carries a cursor that no page of the same run returned as
    its next-page token.
    """
    data_text = F.get_json_object("body", "$.content.data")
    n_items = F.json_array_length(data_text)
    annotated = pages.select(
        hour_floor("fetched_at").alias("run_at"),
        "cursor",
        F.get_json_object("body", "$.content.page.next").alias("next"),
        n_items.alias("n_items"),
    )
    nexts = annotated.filter(F.col("next").isNotNull()).select(
        "run_at", F.col("next").alias("cursor")
    ).distinct().withColumn("_linked", F.lit(True))
    linked = annotated.join(nexts, ["run_at", "cursor"], "left")
    return linked.groupBy("run_at").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("n_items").isNull()).alias("error_pages"),
        F.count_if(F.col("cursor").isNull()).alias("first_pages"),
        F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("items"),
        F.count_if(F.col("cursor").isNotNull() & F.col("_linked").isNull()).alias("orphan_pages"),
    )


def silent_channels(pages: DataFrame, frames: DataFrame, collected: DataFrame) -> DataFrame:
    """Collected channels (``channel_id, shard_id``) live in a run, and whether frames came in its hour.

    Any distinct frame shows a working socket. Frames are compared by digest, so
    their text isn't shuffled. ``shard_silent`` marks runs in which a whole shard got nothing.
    """
    live = live_items(pages).select("channel_id", "run_at").distinct().join(collected, "channel_id")
    received = (
        frames.filter(F.col("received_at").isNotNull())
        .join(collected.select("channel_id"), "channel_id", "left_semi")
        .select("channel_id", "received_at", F.sha2("frame", 256).alias("digest"))
        .distinct()
        .groupBy("channel_id", hour_floor("received_at").alias("run_at"))
        .agg(F.count(F.lit(1)).alias("frames"), F.max("received_at").alias("last"))
    )
    so_far = Window.partitionBy("channel_id").orderBy("run_at")
    in_shard = Window.partitionBy("run_at", "shard_id")
    return (
        live.join(received, ["channel_id", "run_at"], "full")
        .withColumn("last_frame_at", F.max("last").over(so_far))
        .filter(F.col("shard_id").isNotNull())
        .withColumn("frames", F.coalesce("frames", F.lit(0)))
        .withColumn("silent", F.col("frames") == 0)
        .select(
            "run_at",
            "channel_id",
            "shard_id",
            "frames",
            "last_frame_at",
            "silent",
            F.bool_and("silent").over(in_shard).alias("shard_silent"),
        )
    )
