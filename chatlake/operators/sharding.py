"""Follower-balanced collector shards.

Channels are given to shards by the longest-processing-time rule: take them
by follower count, largest first, and give each to the shard with the
smallest total so far (ties to the lowest shard index). Which shard comes next
depends on follower counts alone, so the rule runs over the distinct counts and
how many channels have each. Among equal counts the choice soon repeats in
turns of one channel per shard, so a count's result is a short list however
many channels share it. Each channel then finds its shard by its rank within
its count. No task ever holds a pool's channels.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.constants import MIN_FOLLOWERS, SHARD_COUNT, WORKLIST_CAP
from chatlake.session import shared_dir

TURNS_SCHEMA = "pool int, follower_count long, period int, shards array<int>, places array<int>"


def one_per_channel(catalog: DataFrame) -> DataFrame:
    """One catalog row per channel id, with ``follower_count`` nulls read as 0.

    Keeps the row with the most followers, then most viewers (null lowest),
    then the lowest name (null last).
    """
    followers = F.coalesce(F.col("follower_count"), F.lit(0))
    ordering = F.struct(
        -followers,
        F.col("concurrent_user_count").isNull(),
        -F.col("concurrent_user_count"),
        F.col("channel_name").isNull(),
        F.col("channel_name"),
    )
    row = F.struct(
        F.col("channel_name"),
        F.col("concurrent_user_count"),
        followers.cast("bigint").alias("follower_count"),
    )
    return (
        catalog.filter(F.col("channel_id").isNotNull())
        .groupBy("channel_id")
        .agg(F.min_by(row, ordering).alias("r"))
        .select("channel_id", "r.channel_name", "r.concurrent_user_count", "r.follower_count")
    )


def eligible_channels(catalog: DataFrame, min_followers: int = MIN_FOLLOWERS) -> DataFrame:
    """Channels (one row per id) with at least ``min_followers`` followers."""
    return one_per_channel(catalog).filter(F.col("follower_count") >= F.lit(min_followers))


def _turns(k: int):
    """For each follower count of a pool, the shards its channels go to, in order.

    ``shards`` and ``places`` (the position in the shard's list) cover the first
    channels; the last ``period`` entries then repeat, one place later each time.
    """

    def deal(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("follower_count", ascending=False)
        loads, sizes = [0] * k, [0] * k
        periods, all_shards, all_places = [], [], []
        for weight, n in zip(counts["follower_count"].tolist(), counts["n"].tolist()):
            queue = [(load, shard) for shard, load in enumerate(loads)]
            heapq.heapify(queue)
            period = k if weight else 1
            shards, places = [], []
            # Once every shard had one of the last turns, all loads have grown alike.
            while len(shards) < n and len(set(shards[-period:])) < period:
                load, shard = queue[0]
                heapq.heapreplace(queue, (load + weight, shard))
                shards.append(shard)
                places.append(sizes[shard])
                sizes[shard] += 1
            loads = [load for shard, load in sorted((shard, load) for load, shard in queue)]
            rounds, odd = divmod(n - len(shards), period)
            for turn, shard in enumerate(shards[-period:]):
                more = rounds + (turn < odd)
                loads[shard] += more * weight
                sizes[shard] += more
            periods.append(period)
            all_shards.append(shards)
            all_places.append(places)
        return counts[["pool", "follower_count"]].assign(
            period=periods, shards=all_shards, places=all_places
        )

    return deal


def assign_shards(channels: DataFrame, pool: F.Column | None = None, k: int = SHARD_COUNT) -> DataFrame:
    """Greedy balanced assignment of ``channels`` (``channel_id, follower_count``) per pool.

    Adds ``pool``, ``local_shard`` (the shard within the pool) and ``pool_pos``
    (the order in which that shard received the channel). Channels are ranked
    within ranges of the sorted catalog, so a count that very many channels
    share is ranked by many tasks.
    """
    shared_dir(channels.sparkSession)
    pool = pool if pool is not None else F.lit(0)
    # The checkpoint fixes which range each channel is in.
    ranged = (
        channels.withColumn("pool", pool.cast("int"))
        .repartitionByRange("pool", "follower_count", "channel_id")
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    count = ["pool", "follower_count"]
    sizes = ranged.groupBy(*count, "_range").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(*count).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*count, "_range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_offset"))
    turns = (
        sizes.groupBy(*count)
        .agg(F.sum("n").alias("n"))
        .groupBy("pool")
        .applyInPandas(_turns(k), TURNS_SCHEMA)
    )
    in_range = Window.partitionBy(*count, "_range").orderBy("channel_id")
    rank = F.col("_offset") + F.row_number().over(in_range) - 1
    beyond = F.greatest(F.col("_rank") - F.size("shards") + F.col("period"), F.lit(0))
    rounds = F.floor(beyond / F.col("period"))
    turn = (F.col("_rank") - rounds * F.col("period")).cast("int")
    return (
        ranged.join(offsets, [*count, "_range"])
        .withColumn("_rank", rank)
        .join(turns, count)
        .select(
            *channels.columns,
            "pool",
            F.get("shards", turn).alias("local_shard"),
            (F.get("places", turn) + rounds).cast("int").alias("pool_pos"),
        )
    )


def shard_plan(catalog: DataFrame, k: int = SHARD_COUNT, min_followers: int = MIN_FOLLOWERS) -> DataFrame:
    """The single-pool plan: every eligible channel with ``shard_id`` and ``shard_pos``."""
    return assign_shards(eligible_channels(catalog, min_followers), k=k).select(
        "channel_id",
        "channel_name",
        "concurrent_user_count",
        "follower_count",
        F.col("local_shard").alias("shard_id"),
        F.col("pool_pos").alias("shard_pos"),
    )


def first_hex_pool(channel_id: str = "channel_id") -> F.Column:
    """Pool 0-15 from the first hexadecimal character of the channel id."""
    return F.conv(F.substring(F.lower(F.col(channel_id)), 1, 1), 16, 10).cast("int")


def pooled_plan(catalog: DataFrame, k: int = SHARD_COUNT, min_followers: int = MIN_FOLLOWERS) -> DataFrame:
    """Balanced sharding per pool, with shard ids rotated by pool."""
    channels = eligible_channels(catalog, min_followers)
    return assign_shards(channels, pool=first_hex_pool(), k=k).select(
        "channel_id",
        "follower_count",
        "pool",
        F.pmod(F.col("local_shard") + F.col("pool"), F.lit(k)).cast("int").alias("shard_id"),
        "pool_pos",
    )


def shard_summary(plan: DataFrame, k: int = SHARD_COUNT) -> DataFrame:
    """One row per shard 0..k-1: follower sum, channel count and the lead channel."""
    spark = plan.sparkSession
    per_shard = plan.groupBy("shard_id").agg(
        F.sum("follower_count").alias("follower_sum"),
        F.count(F.lit(1)).alias("channel_count"),
        F.min_by("channel_name", "shard_pos").alias("lead_channel_name"),
        F.min_by("follower_count", "shard_pos").alias("lead_followers"),
    )
    shards = spark.range(k).select(F.col("id").cast("int").alias("shard_id"))
    return (
        shards.join(per_shard, "shard_id", "left")
        .select(
            "shard_id",
            F.coalesce("follower_sum", F.lit(0)).cast("bigint").alias("follower_sum"),
            F.coalesce("channel_count", F.lit(0)).cast("bigint").alias("channel_count"),
            "lead_channel_name",
            F.col("lead_followers").cast("bigint"),
        )
        .orderBy("shard_id")
    )


def worklists(plan: DataFrame, shard: int | None = None, cap: int = WORKLIST_CAP) -> DataFrame:
    """Each selected shard's first ``cap`` channels by ``shard_pos``."""
    scoped = plan if shard is None else plan.filter(F.col("shard_id") == F.lit(shard))
    ranked = scoped.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("shard_id").orderBy("shard_pos"))
    )
    return ranked.filter(F.col("_rank") <= cap).select(
        F.col("shard_id").cast("int"), F.col("shard_pos").cast("int"), "channel_id"
    )


def balance_check(plan: DataFrame, eligible: DataFrame, k: int = SHARD_COUNT) -> DataFrame:
    """One row: shard loads, the gap, the largest weight and whether the plan is sound.

    The shard totals, the plan rows and the eligible ids are stacked into one
    DataFrame and reduced by a single aggregation.
    """
    loads = shard_summary(plan, k).select(
        F.lit("load").alias("src"),
        F.col("follower_sum").alias("load"),
        F.lit(None).cast("bigint").alias("weight"),
        F.lit(None).cast("string").alias("channel_id"),
    )
    assigned = plan.select(
        F.lit("plan").alias("src"),
        F.lit(None).cast("bigint").alias("load"),
        F.col("follower_count").cast("bigint").alias("weight"),
        "channel_id",
    )
    wanted = eligible.select(
        F.lit("eligible").alias("src"),
        F.lit(None).cast("bigint").alias("load"),
        F.lit(None).cast("bigint").alias("weight"),
        "channel_id",
    )
    is_plan = F.col("src") == F.lit("plan")
    stats = loads.unionByName(assigned).unionByName(wanted).agg(
        F.max("load").alias("max_load"),
        F.min("load").alias("min_load"),
        F.coalesce(F.max("weight"), F.lit(0)).cast("bigint").alias("largest_weight"),
        F.count_if(is_plan).alias("assigned"),
        F.countDistinct(F.when(is_plan, F.col("channel_id"))).alias("distinct_assigned"),
        F.countDistinct(F.when(F.col("src") == F.lit("eligible"), F.col("channel_id"))).alias(
            "eligible"
        ),
    )
    gap = F.col("max_load") - F.col("min_load")
    return stats.select(
        F.lit(k).cast("int").alias("shards"),
        "max_load",
        "min_load",
        gap.alias("gap"),
        "largest_weight",
        "assigned",
        "eligible",
        (
            (F.col("assigned") == F.col("eligible"))
            & (F.col("distinct_assigned") == F.col("assigned"))
            & (gap <= F.col("largest_weight"))
        ).alias("ok"),
    )
