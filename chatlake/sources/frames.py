"""Captured chat-socket frames as a batch or streaming source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlake.schemas import CHAT_FRAMES


def read_frames(
    spark: SparkSession, path: str, streaming: bool = False, fmt: str = "parquet", **options
) -> DataFrame:
    """Read captured frames ``(channel_id, received_at, frame)`` with their declared schema.

    ``fmt`` is ``parquet`` or ``json`` (JSON Lines, one capture per line).
    With ``streaming`` the folder is watched as an unbounded file stream;
    ``options`` go to the reader (for example ``maxFilesPerTrigger``).
    """
    reader = (spark.readStream if streaming else spark.read).schema(CHAT_FRAMES)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.format(fmt).load(path)
