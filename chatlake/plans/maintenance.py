"""Chat-table maintenance jobs: dedupe, compaction, retention and transcripts.

Each job writes a new version of the table in a fresh folder and leaves its
input untouched; readers switch to the new version only once it is complete
(it then carries Spark's ``_SUCCESS`` marker). Removing superseded versions is
left to the storage's lifecycle rules.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.time import epoch_micros
from chatlake.operators.live import newest_names
from chatlake.plans.live import CHANNEL_RENAMES_SQL
from chatlake.schemas import CHAT_COLUMNS
from chatlake.session import new_run_dir
from chatlake.sinks.chat_table import by_date, read_current, with_dt, write_clustered
from chatlake.sinks.files import transcript_lines, write_transcript
from chatlake.sinks.versions import new_version_path
from chatlake.sources.tables import read_chat_table, read_table


def dedupe_chat_messages(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Keep one row per id and write the cleaned table as a new date-partitioned version.

    Rows equal in id are copies, and a copy has the same ``ts`` and hence the
    same date, so the dedupe groups on ``(dt, id)``: the aggregation combines
    copies map-side before the shuffle.
    """
    out_root = out_root or new_run_dir(spark, "dedupe_chat_messages")
    path = new_version_path(out_root)
    messages = read_table(spark, tables_dir, "chat_messages")
    by_date(with_dt(messages).dropDuplicates(["dt", "id"])).write.partitionBy("dt").parquet(path)
    return read_chat_table(spark, path, partitioned=True).select(*CHAT_COLUMNS)


DEDUPE_CHAT_MESSAGES_SQL = """
SELECT DISTINCT id, channel_name, ts, chat_type, nickname, msg FROM chat_messages
"""


def relabel_renamed_channels(
    spark: SparkSession, tables_dir: str, out_root: str | None = None
) -> DataFrame:
    """Write a version of the chat table in which renamed channels have their newest name.

    Chat is stored by display name, so a rename splits a channel's history. Only
    names that belonged to a single channel are replaced.
    """
    out_root = out_root or new_run_dir(spark, "relabel_renamed_channels")
    path = new_version_path(out_root)
    messages = read_table(spark, tables_dir, "chat_messages")
    names = newest_names(read_table(spark, tables_dir, "live_pages"))
    relabelled = messages.join(names, "channel_name", "left").withColumn(
        "channel_name", F.coalesce("last_name", "channel_name")
    )
    by_date(with_dt(relabelled)).write.partitionBy("dt").parquet(path)
    return read_chat_table(spark, path, partitioned=True).select(*CHAT_COLUMNS)


RELABEL_RENAMED_CHANNELS_SQL = f"""
WITH renamed AS ({CHANNEL_RENAMES_SQL}),
items AS (
  SELECT json_extract_string(item, '$.channelId') AS channel_id,
         json_extract_string(item, '$.channelName') AS channel_name
  FROM (SELECT unnest(CAST(json_extract(body, '$.content.data') AS JSON[])) AS item FROM live_pages
        WHERE json_type(CASE WHEN json_valid(body) THEN body END, '$.content.data') = 'ARRAY')
),
owned AS (
  SELECT channel_name, min(channel_id) AS channel_id FROM items
  WHERE channel_name IS NOT NULL GROUP BY channel_name HAVING count(DISTINCT channel_id) = 1
)
SELECT id, coalesce(last_name, m.channel_name) AS channel_name, ts, chat_type, nickname, msg
FROM chat_messages m
LEFT JOIN (SELECT channel_name, last_name FROM owned JOIN renamed USING (channel_id)) n
  ON n.channel_name = m.channel_name
"""


def compact_chat_table(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Rewrite the chat table clustered by channel key and time within each UTC date."""
    out_root = out_root or new_run_dir(spark, "compact_chat_table")
    write_clustered(read_table(spark, tables_dir, "chat_messages"), new_version_path(out_root))
    return read_current(spark, out_root).select(*CHAT_COLUMNS, "dt")


COMPACT_CHAT_TABLE_SQL = """
SELECT id, channel_name, ts, chat_type, nickname, msg, CAST(timezone('UTC', ts) AS DATE) AS dt
FROM chat_messages
"""


def retention_purge(
    spark: SparkSession,
    tables_dir: str,
    as_of="2026-03-09 00:00:00",
    keep_days: int = 3,
    out_root: str | None = None,
) -> DataFrame:
    """Keep only chat whose UTC date is on or after ``date(as_of) - keep_days``.

    The kept date partitions are written as a new version of the table; the
    cutoff is a ``dt`` predicate, so dropped dates are never read.
    """
    out_root = out_root or new_run_dir(spark, "retention_purge")
    cutoff = _dt.date(1970, 1, 1) + _dt.timedelta(
        days=epoch_micros(as_of) // 86_400_000_000 - keep_days
    )
    path = new_version_path(out_root)
    kept = with_dt(read_table(spark, tables_dir, "chat_messages")).filter(F.col("dt") >= F.lit(cutoff))
    by_date(kept).write.partitionBy("dt").parquet(path)
    return read_chat_table(spark, path, partitioned=True).select(*CHAT_COLUMNS)


RETENTION_PURGE_SQL = """
SELECT id, channel_name, ts, chat_type, nickname, msg FROM chat_messages
WHERE CAST(timezone('UTC', ts) AS DATE) >= DATE '2026-03-06'
"""


def export_transcript(
    spark: SparkSession, tables_dir: str, with_channel: bool = True, out_root: str | None = None
) -> DataFrame:
    """Write a readable transcript, one text line per stored message, one folder per UTC date."""
    out_root = out_root or new_run_dir(spark, "export_transcript")
    lines = transcript_lines(read_table(spark, tables_dir, "chat_messages"), with_channel)
    write_transcript(lines, f"{out_root}/transcript")
    return lines.select("line")


EXPORT_TRANSCRIPT_SQL = """
SELECT '[' || coalesce(channel_name, 'None') || ']'
       || '[' || coalesce(strftime(timezone('Asia/Seoul', ts), '%Y-%m-%d %H:%M:%S'), 'None') || ']'
       || '[' || coalesce(chat_type, 'None') || '] '
       || coalesce(nickname, 'None') || ' : ' || coalesce(msg, 'None') AS line
FROM chat_messages
"""

