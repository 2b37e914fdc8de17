"""Broadcasts of a channel: which one a message belongs to, and how each one went.

A message belongs to the latest listing of its channel at or before it. Instead
of a range join, time is cut into slots. A timeline per channel and slot holds
the listings in that slot and the last one before it, so messages find theirs
through an equality join. A busy channel is spread over its slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.constants import ANONYMOUS_DONOR, DONATION, WINDOW_MINUTES
from chatlake.functions.text import channel_key
from chatlake.functions.time import floor_time
from chatlake.operators.catalog import live_items

SLOT_SECONDS = 6 * 3600
LABELS = ["listed_at", "live_id", "live_title", "category", "open_date"]


def listings(pages: DataFrame) -> DataFrame:
    """One broadcast per channel key and listing time: ``channel_key`` and the labels.

    Of several, the one with most viewers counts, then the highest live id.
    """
    items = live_items(pages).withColumn("listed_at", F.col("fetched_at"))
    rank = F.struct("viewer_count", F.col("live_id").try_cast("decimal(38,0)"), "live_id")
    return (
        items.filter(F.col("channel_name").isNotNull())
        .groupBy(channel_key().alias("channel_key"), "listed_at")
        .agg(F.max_by(F.struct(*LABELS), rank).alias("broadcast"))
    )


def timelines(listed: DataFrame, slots: DataFrame, slot_seconds: int) -> DataFrame:
    """Per channel and slot, the broadcasts listed in it and the last one before."""
    marks = slots.withColumn("listed_at", F.col("slot")).withColumn("mark", F.lit(True))
    events = listed.withColumn("slot", floor_time("listed_at", slot_seconds)).unionByName(
        marks, allowMissingColumns=True
    )
    so_far = Window.partitionBy("channel_key").orderBy("listed_at").rowsBetween(Window.unboundedPreceding, 0)
    return (
        events.withColumn("broadcast", F.last("broadcast", ignorenulls=True).over(so_far))
        .groupBy("channel_key", "slot")
        .agg(F.collect_set("broadcast").alias("timeline"), F.max("mark").alias("mark"))
        .filter("mark")
        .drop("mark")
    )


def label_messages(messages: DataFrame, pages: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Every message with the labels of its broadcast; all are null without one.

    Channel names are compared in lower case, without trimming. ``listed_at`` is
    the time of the listing, however long before the message.
    """
    keyed = messages.withColumn("channel_key", channel_key()).withColumn("slot", floor_time("ts", slot_seconds))
    slots = keyed.filter(F.col("channel_key").isNotNull()).select("channel_key", "slot").distinct()
    lines = timelines(listings(pages), slots, slot_seconds)
    # Structs compare by their first field, so the largest is the latest.
    latest = F.array_max(F.filter("timeline", lambda b: b["listed_at"] <= F.col("ts")))
    return (
        keyed.join(lines, ["channel_key", "slot"], "left")
        .withColumn("broadcast", latest)
        .select(*messages.columns, *[F.col("broadcast")[name].alias(name) for name in LABELS])
    )


def broadcast_report(messages: DataFrame, pages: DataFrame) -> DataFrame:
    """Per broadcast: its messages, donations, chatters, newcomers and busiest five minutes.

    Copies of a message count once. A newcomer's first message in the channel
    falls into this broadcast. Counts per five minutes are made first, so a long
    broadcast is a few hundred rows when they're put together.
    """
    labelled = label_messages(messages.dropDuplicates(["id"]), pages).withColumn("channel_key", channel_key())
    labelled = labelled.filter(F.col("channel_key").isNotNull())
    broadcast = ["channel_key", "live_id"]
    minutes = (
        labelled.filter(F.col("live_id").isNotNull())
        .groupBy(*broadcast, floor_time("ts", WINDOW_MINUTES * 60).alias("window_start"))
        .agg(
            F.max_by("live_title", "ts").alias("live_title"),
            F.min("ts").alias("first_message"),
            F.max("ts").alias("last_message"),
            F.count("*").alias("messages"),
            F.count_if(F.col("chat_type") == DONATION).alias("donations"),
        )
    )
    busiest = F.struct("messages", -F.unix_micros("window_start"))
    totals = minutes.groupBy(*broadcast).agg(
        F.max_by("live_title", "last_message").alias("live_title"),
        F.min("first_message").alias("first_message"),
        F.max("last_message").alias("last_message"),
        F.sum("messages").alias("messages"),
        F.sum("donations").alias("donations"),
        F.max_by("window_start", busiest).alias("peak_start"),
        F.max("messages").alias("peak_messages"),
    )
    first_ever = F.min("first").over(Window.partitionBy("channel_key", "nickname"))
    chatters = (
        labelled.filter(F.col("nickname") != ANONYMOUS_DONOR)
        .groupBy(*broadcast, "nickname")
        .agg(F.min("ts").alias("first"))
        .withColumn("new", F.col("first") == first_ever)
        .groupBy(*broadcast)
        .agg(F.count("*").alias("chatters"), F.count_if("new").alias("new_chatters"))
    )
    return (
        totals.join(chatters, broadcast, "left")
        .fillna(0, ["chatters", "new_chatters"])
        .select(
            *broadcast, "live_title", "first_message", "last_message", "messages", "donations",
            "chatters", "new_chatters", "peak_start", "peak_messages",
        )
    )
