"""Data-quality and monitoring reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.constants import ID_PARTITION_SHIFT
from chatlake.functions.time import MICROS_PER_SECOND, utc_date
from chatlake.operators.payloads import record_id

CHAT_FIELDS = ("channel_name", "chat_type", "nickname", "msg")


def delivery_lag(normalized: DataFrame, late_seconds: int = 60) -> DataFrame:
    """Per channel id: entries with a message time, late ones, and the largest lag.

    ``normalized`` is the output of frame normalization; entries without a
    ``msgTime`` are left out. Lag is capture time minus message time.
    """
    lag_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    return (
        normalized.filter(F.col("has_msg_time"))
        .withColumn("_lag_us", lag_us)
        .groupBy("channel_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_if(F.col("_lag_us") > F.lit(late_seconds * MICROS_PER_SECOND)).alias(
                "late_entries"
            ),
            F.max(F.floor(F.col("_lag_us") / F.lit(1000))).cast("bigint").alias("max_lag_ms"),
        )
    )


def late_messages(
    messages: DataFrame, allowance_seconds: int = 300, chunk_offsets: int = 1 << 20
) -> DataFrame:
    """Rows whose time lags the latest earlier-stored row of their topic partition.

    Storage order within a topic partition is id order. A row is late when
    its ``ts`` is more than ``allowance_seconds`` before the largest ``ts``
    among rows of its partition with smaller ids.

    A topic has few partitions, each holding a large share of the rows, so
    the running maximum is not computed over a whole partition in one task.
    Ids are split into chunks of ``chunk_offsets`` consecutive offsets: each
    chunk's maximum is aggregated, a small window over the chunk maxima gives
    every chunk the maximum of all earlier chunks, and the running maximum
    inside a chunk (at most ``chunk_offsets`` rows) starts from that carry.
    Equal ids share a chunk, so one shuffle by chunk serves both the removal of
    repeats and the running maximum.
    """
    shift = max(0, (chunk_offsets - 1).bit_length())
    stored = (
        messages.select("id", "ts")
        .withColumn("partition", F.shiftright("id", ID_PARTITION_SHIFT).cast("int"))
        .withColumn("chunk", F.shiftright("id", shift))
    )
    rows = stored.repartition("partition", "chunk").dropDuplicates(["partition", "chunk", "id"])
    chunk_max = stored.groupBy("partition", "chunk").agg(F.max("ts").alias("chunk_max"))
    earlier_chunks = (
        Window.partitionBy("partition").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = chunk_max.select(
        "partition", "chunk", F.max("chunk_max").over(earlier_chunks).alias("carry")
    )
    earlier_rows = (
        Window.partitionBy("partition", "chunk").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_max = F.greatest(F.col("in_chunk"), F.col("carry"))
    lag_us = F.unix_micros(prev_max) - F.unix_micros("ts")
    return (
        rows.withColumn("in_chunk", F.max("ts").over(earlier_rows))
        .join(carry, ["partition", "chunk"], "left")
        .withColumn("_lag_us", lag_us)
        .filter(F.col("_lag_us") > F.lit(allowance_seconds * MICROS_PER_SECOND))
        .select(
            "id",
            "partition",
            "ts",
            F.floor(F.col("_lag_us") / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("lag_seconds"),
        )
    )


def partition_stats(messages: DataFrame) -> DataFrame:
    """Per UTC date: rows, distinct ids, time range and undecodable rows."""
    return messages.groupBy(utc_date("ts").alias("dt")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(F.col("channel_name").isNull()).alias("null_channel_rows"),
    )


def missing_field_rates(messages: DataFrame) -> DataFrame:
    """One row per chat field: rows, null rows, empty-string rows and the null rate."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for f in CHAT_FIELDS:
        aggs.append(F.count_if(F.col(f).isNull()).alias(f"{f}__null"))
        aggs.append(F.count_if(F.col(f) == F.lit("")).alias(f"{f}__empty"))
    totals = messages.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.col("total_rows"),
                    F.col(f"{f}__null").alias("null_rows"),
                    F.col(f"{f}__empty").alias("empty_rows"),
                )
                for f in CHAT_FIELDS
            ]
        )
    )
    return totals.select(stacked).withColumn(
        "null_rate", F.try_divide(F.col("null_rows").cast("double"), F.col("total_rows").cast("double"))
    )


def ingest_loss(records: DataFrame, messages: DataFrame) -> DataFrame:
    """Per topic partition: records, those stored in the chat table, and the loss rate."""
    stored_ids = messages.select("id").distinct().withColumn("_stored", F.lit(True))
    keyed = records.select("partition", record_id().alias("id"))
    return (
        keyed.join(stored_ids, "id", "left")
        .groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("_stored").isNotNull()).alias("stored"),
        )
        .withColumn("missing", F.col("records") - F.col("stored"))
        .withColumn("loss_rate", F.col("missing").cast("double") / F.col("records").cast("double"))
    )


def catalog_duplicates(catalog: DataFrame) -> DataFrame:
    """Channel ids listed more than once, with how many distinct rows they have.

    Rows are first grouped on all columns (nulls compare equal in grouping),
    then per id.
    """
    cols = catalog.columns
    distinct_rows = catalog.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.groupBy("channel_id")
        .agg(F.sum("_n").alias("catalog_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("catalog_rows") >= 2)
        .withColumn("identical", F.col("distinct_rows") == F.lit(1))
        .select("channel_id", "catalog_rows", "distinct_rows", "identical")
    )


def lookup_failures(catalog: DataFrame, answered_ids: DataFrame) -> DataFrame:
    """Catalog ids with no usable follower count among ``answered_ids``."""
    return (
        catalog.join(answered_ids, "channel_id", "left_anti")
        .groupBy("channel_id")
        .agg(
            F.count(F.lit(1)).alias("catalog_rows"),
            F.max("follower_count").alias("catalog_followers"),
        )
    )


__all__ = [
    "delivery_lag",
    "late_messages",
    "partition_stats",
    "missing_field_rates",
    "ingest_loss",
    "catalog_duplicates",
    "lookup_failures",
]
