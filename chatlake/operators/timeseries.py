"""Windowed message counts.

Counts are computed by bucketing ``ts`` to an epoch-aligned window start and
aggregating, which Spark does with a map-side partial aggregation, so a hot
channel never sends more than one partial row per window per task across the
shuffle. Empty windows come from a spine of window starts rather than from a
range join against the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.constants import LOCAL_LABEL_FORMAT, LOCAL_TZ, WINDOW_COUNT, WINDOW_MINUTES
from chatlake.functions.text import channel_key, equals_ignore_case
from chatlake.functions.time import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_micros,
    floor_time,
    format_local,
)
from chatlake.sources.tables import restrict_time


def closed_window_starts(as_of, minutes: int = WINDOW_MINUTES, n: int = WINDOW_COUNT) -> list[int]:
    """Starts (epoch micros) of the ``n`` latest windows that closed by ``as_of``.

    The window holding ``as_of`` is still open and is left out; when
    ``as_of`` lies exactly on a boundary, the first window starts one window
    earlier. Newest first.
    """
    end = floor_micros(epoch_micros(as_of), minutes * 60)
    step = minutes * 60 * MICROS_PER_SECOND
    return [end - (i + 1) * step for i in range(n)]


def window_spine(
    spark: SparkSession, as_of, minutes: int = WINDOW_MINUTES, n: int = WINDOW_COUNT
) -> DataFrame:
    """One row per closed window start, ``window_start`` newest first."""
    end = floor_micros(epoch_micros(as_of), minutes * 60)
    step = minutes * 60 * MICROS_PER_SECOND
    return spark.range(n).select(
        F.timestamp_micros(F.lit(end) - (F.col("id") + 1) * F.lit(step)).alias("window_start")
    )


def recent_message_counts(
    messages: DataFrame,
    channel: str,
    as_of,
    minutes: int = WINDOW_MINUTES,
    n: int = WINDOW_COUNT,
    tz: str = LOCAL_TZ,
) -> DataFrame:
    """A channel's counts in the ``n`` latest closed windows, zero-filled.

    ``channel`` matches ``channel_name`` ignoring case. Returns
    ``window_start, message_count, label`` newest first, always ``n`` rows.
    The time predicate reaches the scan (and prunes date partitions), and the
    counts are one partial aggregate per task; the five-row spine is joined to
    at most five count rows.
    """
    if not channel:
        raise ValueError("channel must be a non-empty name")
    starts = closed_window_starts(as_of, minutes, n)
    step = minutes * 60 * MICROS_PER_SECOND
    lo, hi = starts[-1], starts[0] + step
    scoped = restrict_time(messages, lo, hi).filter(equals_ignore_case("channel_name", channel))
    counts = scoped.groupBy(floor_time("ts", minutes * 60).alias("window_start")).agg(
        F.count(F.lit(1)).alias("message_count")
    )
    spine = window_spine(messages.sparkSession, as_of, minutes, n)
    # The result has exactly n rows, so it is ordered inside one partition
    # rather than through a range-partitioned global sort.
    return (
        spine.join(counts, "window_start", "left")
        .select(
            "window_start",
            F.coalesce("message_count", F.lit(0)).cast("bigint").alias("message_count"),
            format_local("window_start", LOCAL_LABEL_FORMAT, tz).alias("label"),
        )
        .coalesce(1)
        .sortWithinPartitions(F.desc("window_start"))
    )


def recent_counts_all_channels(
    messages: DataFrame,
    as_of,
    minutes: int = WINDOW_MINUTES,
    n: int = WINDOW_COUNT,
) -> DataFrame:
    """The ``n``-window zero-filled series for every channel at once.

    Channels are all lower-cased non-null names in the table. A single
    aggregation per channel produces the ``n`` window counts as conditional
    sums, so the table is scanned once, shuffled once (partial aggregates
    only) and never joined; the counts are then unfolded into rows.
    """
    starts = closed_window_starts(as_of, minutes, n)
    step = minutes * 60 * MICROS_PER_SECOND
    lo, hi = starts[-1], starts[0] + step
    us = F.unix_micros("ts")
    in_range = (us >= F.lit(lo)) & (us < F.lit(hi))
    bucket = F.when(in_range, F.floor((us - F.lit(lo)) / F.lit(step)).cast("int"))
    keyed = messages.filter(F.col("channel_name").isNotNull()).select(
        channel_key().alias("channel_key"), bucket.alias("bucket")
    )
    # Bucket b covers [lo + b*step, lo + (b+1)*step); starts[i] is bucket n-1-i.
    aggs = [
        F.count_if(F.col("bucket") == F.lit(b)).alias(f"c{b}") for b in range(n)
    ]
    per_channel = keyed.groupBy("channel_key").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.timestamp_micros(F.lit(lo + b * step)).alias("window_start"),
                F.col(f"c{b}").cast("bigint").alias("message_count"),
            )
            for b in range(n)
        ]
    )
    return per_channel.select("channel_key", F.inline(rows))


def ten_second_counts(
    messages: DataFrame, channel: str, start, end, seconds: int = 10
) -> DataFrame:
    """Zero-filled counts of one channel per ``seconds`` window over ``[start, end)``.

    The spine has one row per window of the requested range (its size is set
    by the parameters, not by the data) and is generated by ``range`` across
    the cluster; the counts side is at most as large.
    """
    if not channel:
        raise ValueError("channel must be a non-empty name")
    lo, hi = epoch_micros(start), epoch_micros(end)
    step = seconds * MICROS_PER_SECOND
    windows = max(0, (hi - lo + step - 1) // step)
    spark = messages.sparkSession
    spine = spark.range(windows).select(
        F.timestamp_micros(F.lit(lo) + F.col("id") * F.lit(step)).alias("window_start")
    )
    scoped = restrict_time(messages, lo, hi).filter(equals_ignore_case("channel_name", channel))
    counts = scoped.groupBy(floor_time("ts", seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("message_count")
    )
    return spine.join(counts, "window_start", "left").select(
        "window_start",
        F.coalesce("message_count", F.lit(0)).cast("bigint").alias("message_count"),
    )


def volume_change(messages: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Per channel, every window from its first to its last message, with change.

    Counts are aggregated first. Each counted window then brings the empty
    windows up to the channel's next one, so a long silence is spread over its
    own row only and nothing is joined. The change is against the window
    before, which counts as 0 before the first.
    """
    step_s = minutes * 60
    counts = (
        messages.filter(F.col("channel_name").isNotNull())
        .groupBy(channel_key().alias("channel_key"), floor_time("ts", step_s).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("message_count"))
    )
    w = Window.partitionBy("channel_key").orderBy("window_start")
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    adjacent = F.lag("window_start").over(w) == F.col("window_start") - step
    before = F.when(adjacent, F.lag("message_count").over(w)).otherwise(F.lit(0))
    last_empty = F.coalesce(F.lead("window_start").over(w) - step, F.col("window_start"))
    count = F.col("message_count")
    return (
        counts.select("channel_key", "window_start", count, before.alias("before"), last_empty.alias("until"))
        .select(
            "channel_key",
            count,
            "before",
            F.posexplode(F.sequence("window_start", "until", step)).alias("gap", "window_start"),
        )
        .select(
            "channel_key",
            "window_start",
            F.when(F.col("gap") == 0, count).otherwise(F.lit(0)).cast("bigint").alias("message_count"),
            F.when(F.col("gap") == 0, count - F.col("before"))
            .when(F.col("gap") == 1, -count)
            .otherwise(F.lit(0))
            .cast("bigint")
            .alias("change"),
        )
    )


def spike_windows(
    filled: DataFrame, lookback: int = 12, factor: float = 3.0, min_count: int = 10
) -> DataFrame:
    """Windows whose count jumps far above the channel's recent level.

    ``filled`` is a zero-filled per-channel series (``volume_change``). A
    window is a spike when it has at least ``min_count`` rows and at least
    ``factor`` times the median of the channel's previous ``lookback``
    windows; the first window of a channel has no history and is never one.
    The median runs over a bounded frame per channel, whose length is set by
    time, not by message volume.
    """
    trailing = Window.partitionBy("channel_key").orderBy("window_start").rowsBetween(-lookback, -1)
    # The frame holds at most ``lookback`` counts; its median is the middle of the sorted list.
    recent = F.array_sort(F.collect_list("message_count").over(trailing))
    n = F.size(recent)
    upper = F.element_at(recent, (F.floor(n / 2) + 1).cast("int")).cast("double")
    lower = F.element_at(recent, (F.floor((n + 1) / 2)).cast("int")).cast("double")
    with_median = filled.withColumn(
        "trailing_median", F.when(n > 0, (upper + lower) / F.lit(2.0))
    )
    return with_median.filter(
        F.col("trailing_median").isNotNull()
        & (F.col("message_count") >= F.lit(min_count))
        & (F.col("message_count") >= F.lit(factor) * F.col("trailing_median"))
    ).select("channel_key", "window_start", "message_count", "trailing_median")
