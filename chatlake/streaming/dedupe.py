"""Streaming deduplication of captured frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_KEY = ["channel_id", "received_at", "frame"]


def dedupe_frames(frames: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Drop frames captured twice: each ``(channel_id, received_at, frame)`` once.

    The capture time is part of the key and carries the watermark, so the
    state for a key is dropped once the watermark passes it and the state
    store stays bounded by the lateness allowance. A repeat arrives with the
    same capture time as its original, so within the allowance every repeat
    is caught.
    """
    return frames.withWatermark("received_at", lateness).dropDuplicates(FRAME_KEY)


def distinct_frames(frames: DataFrame) -> DataFrame:
    """Keep one row per channel and frame text, however late a repeat arrives.

    There is no watermark, so no late frame is lost. The state holds a channel
    id and a 256-bit hash per distinct frame, and grows with their number.
    """
    hashed = frames.withColumn("frame_hash", F.unhex(F.sha2("frame", 256)))
    return hashed.dropDuplicates(["channel_id", "frame_hash"]).drop("frame_hash")
