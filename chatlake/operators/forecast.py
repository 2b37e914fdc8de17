"""Forecast the chat load of the next day from each channel's daily rhythm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.functions.text import channel_key
from chatlake.functions.time import MICROS_PER_DAY, epoch_micros, ts_lit

HISTORY_DAYS = 28
# How many days of its own a channel needs to weigh as much as the rhythm of all channels.
RHYTHM_DAYS = 3.0
HOURS = 24
MICROS_PER_HOUR = MICROS_PER_DAY // HOURS


def forecast_load(messages: DataFrame, t, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Expected messages of every channel for each of the 24 hours from ``t``, a full hour.

    A channel's average for an hour of the day is blended with what its level would
    give under the rhythm that all channels share, since a small channel's own
    hours are mostly chance. Only rows before ``t`` count, from the last
    ``history_days`` days; a channel that was silent in them is expected to stay silent.
    """
    start = epoch_micros(t)
    if start % MICROS_PER_HOUR:
        raise ValueError("t must be a full hour")
    past = messages.filter((F.col("ts") < ts_lit(t)) & F.col("channel_name").isNotNull())
    hours_before = F.floor((F.unix_micros("ts") - F.lit(start)) / F.lit(MICROS_PER_HOUR))
    recent = hours_before >= -history_days * HOURS
    counts = (
        past.groupBy(channel_key().alias("channel_key"), F.pmod(hours_before, F.lit(HOURS)).alias("hour"))
        .agg(F.count_if(recent).alias("n"), F.min(F.when(recent, hours_before)).alias("first"))
        .groupBy("channel_key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("by_hour"),
            F.sum("n").alias("total"),
            F.min("first").alias("first"),
        )
    )
    each_hour = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOURS - 1).cast("long"))).alias("hour")
    # A row per hour of the day: the messages of all channels, and how long there has been chat.
    hour_sums = [F.sum(F.coalesce(F.try_element_at("by_hour", F.lit(h).cast("long")), F.lit(0))) for h in range(HOURS)]
    everyone = counts.agg(
        F.array(*hour_sums).alias("all_hours"), F.sum("total").alias("all_total"), (-F.min("first")).alias("observed")
    ).select(each_hour, "*")
    # How often the hour occurred between the first message and t.
    seen = F.floor((F.col("observed") + F.col("hour")) / HOURS)
    own = F.coalesce(F.try_element_at("by_hour", F.col("hour")), F.lit(0))
    share = F.get("all_hours", F.col("hour").cast("int")) / F.greatest(seen, F.lit(1))
    rhythm = F.coalesce(F.try_divide(share * F.col("total"), F.col("all_total")), F.lit(0.0))
    return (
        counts.select(each_hour, "channel_key", "by_hour", "total")
        .join(F.broadcast(everyone), "hour")
        .select(
            "channel_key",
            F.timestamp_micros(F.lit(start) + F.col("hour") * MICROS_PER_HOUR).alias("hour_start"),
            F.coalesce((own + RHYTHM_DAYS * rhythm) / (seen + RHYTHM_DAYS), F.lit(0.0)).alias("expected_messages"),
        )
    )
