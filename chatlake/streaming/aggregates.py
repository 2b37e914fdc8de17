"""Streaming aggregates kept current from the chat stream.

``window_counts`` is an append-mode windowed count with a watermark: each
window is emitted once, after it can no longer change, and its state is
dropped then. ``running_counts`` and ``window_leaders`` never drop late rows,
so they run in update mode and write each batch's changed rows to a
changelog keyed by batch id; readers take the latest row per key. A replayed
batch rewrites identical rows under the same batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chatlake.constants import DONATION
from chatlake.functions.text import channel_key
from chatlake.sinks.versions import latest_version, new_version_path
from chatlake.sources.tables import path_exists


def window_counts(messages: DataFrame, minutes: int = 5, lateness: str = "10 minutes") -> DataFrame:
    """Per channel key and epoch-aligned window, the count of rows (append mode).

    Rows without a channel are not counted, but they do advance the watermark,
    so they are dropped after the aggregation: a filter before it would be
    moved below the watermark.
    """
    return (
        messages.withWatermark("ts", lateness)
        .groupBy(channel_key().alias("channel_key"), F.window("ts", f"{minutes} minutes"))
        .agg(F.count("channel_name").alias("message_count"))
        .filter(F.col("message_count") > 0)
        .select(
            "channel_key",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "message_count",
        )
    )


def running_counts(messages: DataFrame) -> DataFrame:
    """Per channel key, total rows and donation rows so far (update mode)."""
    return (
        messages.filter(F.col("channel_name").isNotNull())
        .groupBy(channel_key().alias("channel_key"))
        .agg(
            F.count(F.lit(1)).alias("message_count"),
            F.count_if(F.col("chat_type") == F.lit(DONATION)).alias("donation_count"),
        )
    )


def channel_window_counts(messages: DataFrame, minutes: int = 5) -> DataFrame:
    """Per window and channel key, the count of rows so far (update mode, no watermark)."""
    return (
        messages.filter(F.col("channel_name").isNotNull())
        .groupBy(F.window("ts", f"{minutes} minutes").alias("w"), channel_key().alias("channel_key"))
        .agg(F.count(F.lit(1)).alias("message_count"))
        .select(F.col("w.start").alias("window_start"), "channel_key", "message_count")
    )


class ChangelogWriter:
    """``foreachBatch`` function appending each batch's updated rows with its batch id.

    The changelog is partitioned by ``batch_id``, so readers that start from a
    compacted snapshot skip every batch the snapshot already covers.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("append")
            .partitionBy("batch_id")
            .parquet(self.path)
        )


def start_changelog(updates: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run an update-mode aggregate into a changelog folder."""
    stream = (
        updates.writeStream.outputMode("update")
        .foreachBatch(ChangelogWriter(path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        stream = stream.trigger(availableNow=True)
    return stream.start()


def _latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    return (
        log.groupBy(*keys)
        .agg(F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("v"))
        .select(*keys, *[F.col(f"v.{c}").alias(c) for c in values + ["batch_id"]])
    )


def _current_rows(
    spark: SparkSession, path: str, keys: list[str], snapshot_root: str | None
) -> DataFrame:
    log = spark.read.parquet(path)
    base_path = latest_version(spark, snapshot_root) if snapshot_root else None
    if base_path is not None:
        base = spark.read.parquet(base_path)
        covered = base.agg(F.max("batch_id")).first()[0]
        if covered is not None:
            # Only batches after the snapshot are read; older ones are pruned.
            log = base.unionByName(log.filter(F.col("batch_id") > F.lit(covered)))
    return _latest_rows(log, keys)


def latest_per_key(
    spark: SparkSession,
    path: str,
    keys: list[str],
    snapshot_root: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """The current value per key: its row of the highest batch id.

    With ``snapshot_root``, the newest compacted snapshot is read together
    with only the changelog batches written after it. With ``schema``, a stream
    that has written no batch yet gives an empty result.
    """
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return _current_rows(spark, path, keys, snapshot_root).drop("batch_id")


def compact_changelog(
    spark: SparkSession, path: str, keys: list[str], snapshot_root: str
) -> str:
    """Write the current value per key (with its batch id) as a new snapshot version.

    Readers passing ``snapshot_root`` to ``latest_per_key`` then skip every
    batch the snapshot covers. Returns the snapshot folder.
    """
    target = new_version_path(snapshot_root)
    _current_rows(spark, path, keys, snapshot_root).write.parquet(target)
    return target


def top_per_window(counts: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` channel keys with most rows per window, ties by key."""
    w = Window.partitionBy("window_start").orderBy(F.desc("message_count"), F.asc("channel_key"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("window_start", "rank", "channel_key", "message_count")
    )
