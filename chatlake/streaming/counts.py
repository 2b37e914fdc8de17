"""The main consumer: one stream that stores chat, sets bad payloads aside and counts.

Counts are kept as one small result per micro-batch and added up when they are
read. So a late record corrects its window, however old, and no state grows in
the stream. Every ``FOLD_EVERY`` batches the sums so far are written as a
snapshot, and readers add only the batches after it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.constants import DONATION, WINDOW_MINUTES
from chatlake.functions.text import channel_key
from chatlake.functions.time import floor_time
from chatlake.operators.payloads import decode_records, payload_problems
from chatlake.sinks.batches import read_batches, write_batch
from chatlake.sinks.chat_table import append_new
from chatlake.sinks.versions import latest_version, new_version_path

FOLD_EVERY = 100
COUNTS = "channel_key string, window_start timestamp, message_count long, donation_count long"
BAD_PAYLOADS = "partition int, offset long, timestamp timestamp, value binary, reason string"
_KEY = ["channel_key", "window_start"]


def window_counts(messages: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Messages and donations per channel key and window that holds any."""
    return (
        messages.filter(F.col("channel_name").isNotNull())
        .groupBy(channel_key().alias("channel_key"), floor_time("ts", minutes * 60).alias("window_start"))
        .agg(F.count("*").alias("message_count"), F.count_if(F.col("chat_type") == DONATION).alias("donation_count"))
    )


def _with_snapshot(spark: SparkSession, run_dir: str) -> DataFrame:
    snapshot = latest_version(spark, f"{run_dir}/count_snapshots")
    if snapshot is None:
        return read_batches(spark, f"{run_dir}/window_counts", COUNTS)
    folded = spark.read.schema(f"{COUNTS}, batch_id long").parquet(snapshot)
    last = folded.agg(F.max("batch_id")).first()[0]
    later = read_batches(spark, f"{run_dir}/window_counts", COUNTS, after=-1 if last is None else last)
    return folded.drop("batch_id").unionByName(later)


def read_counts(spark: SparkSession, run_dir: str) -> DataFrame:
    """The current counts: ``channel_key, window_start, message_count, donation_count``."""
    return _with_snapshot(spark, run_dir).groupBy(*_KEY).agg(
        F.sum("message_count").alias("message_count"), F.sum("donation_count").alias("donation_count")
    )


def read_bad_payloads(spark: SparkSession, run_dir: str) -> DataFrame:
    """Records whose payload can't serve as a message, with the reason."""
    return read_batches(spark, f"{run_dir}/bad_payloads", BAD_PAYLOADS)


class IngestAndCountWriter:
    """``foreachBatch`` function that feeds the three tables under ``run_dir``.

    The tables belong to the stream's checkpoint: a new checkpoint needs a new folder.
    """

    def __init__(self, run_dir: str):
        self.run_dir = run_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id and batch_id % FOLD_EVERY == 0:
            # All earlier batches are complete by now.
            counts = read_counts(spark, self.run_dir).withColumn("batch_id", F.lit(batch_id - 1).cast("long"))
            counts.write.parquet(new_version_path(f"{self.run_dir}/count_snapshots"))
        records = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if records.isEmpty():
                return
            messages = decode_records(records)
            append_new(messages, f"{self.run_dir}/chat_messages")
            write_batch(payload_problems(records), f"{self.run_dir}/bad_payloads", batch_id)
            write_batch(window_counts(messages), f"{self.run_dir}/window_counts", batch_id)
        finally:
            records.unpersist()
