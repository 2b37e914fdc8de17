"""Monitoring reports over the chat database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.constants import CHAT_TABLES
from chatlake.operators import quality
from chatlake.sources.tables import read_table, table_path


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored messages whose time lags the latest earlier-stored row of their partition."""
    return quality.late_messages(read_table(spark, tables_dir, "chat_messages"))


LATE_MESSAGE_REPORT_SQL = """
WITH d AS (
  SELECT DISTINCT id, ts FROM chat_messages
), w AS (
  SELECT id, CAST(id >> 48 AS INTEGER) AS partition, ts,
         max(ts) OVER (PARTITION BY id >> 48 ORDER BY id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM d
)
SELECT id, partition, ts, CAST(floor((epoch_us(prev_max) - epoch_us(ts)) / 1000000) AS BIGINT) AS lag_seconds
FROM w
WHERE epoch_us(prev_max) - epoch_us(ts) > 300000000
"""


def chat_table_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC date: rows, distinct ids, time range and undecodable rows."""
    return quality.partition_stats(read_table(spark, tables_dir, "chat_messages"))


CHAT_TABLE_PARTITION_STATS_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS dt,
       count(*) AS "rows",
       count(DISTINCT id) AS distinct_ids,
       min(ts) AS first_ts,
       max(ts) AS last_ts,
       count(*) FILTER (WHERE channel_name IS NULL) AS null_channel_rows
FROM chat_messages
GROUP BY 1
"""


def table_row_counts(spark: SparkSession, tables_dir: str, tables=CHAT_TABLES) -> DataFrame:
    """Exact row count of every table of the chat database."""
    counts = [
        read_table(spark, tables_dir, name).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("table_rows")
        )
        for name in tables
    ]
    return reduce(DataFrame.unionByName, counts)


TABLE_ROW_COUNTS_SQL = """
SELECT 'chat_messages' AS table_name, count(*) AS table_rows FROM chat_messages
UNION ALL SELECT 'chat_records', count(*) FROM chat_records
UNION ALL SELECT 'chat_frames', count(*) FROM chat_frames
UNION ALL SELECT 'live_pages', count(*) FROM live_pages
UNION ALL SELECT 'follower_pages', count(*) FROM follower_pages
UNION ALL SELECT 'channel_catalog', count(*) FROM channel_catalog
"""


def storage_size(spark: SparkSession, tables_dir: str, tables=CHAT_TABLES, database: str = "chat") -> DataFrame:
    """Stored bytes of the chat database and of each of its tables, in MiB (two places).

    File sizes come from a listing of the tables' files; no file content is
    read. One row per table plus one row for the whole database
    (``table_name`` null).
    """
    files = reduce(
        DataFrame.unionByName,
        [
            spark.read.format("binaryFile")
            .load(table_path(tables_dir, name))
            .select(F.lit(name).alias("table_name"), "length")
            for name in tables
        ],
    )
    mib = F.lit(1024 * 1024)
    return (
        files.rollup("table_name")
        .agg(F.sum("length").alias("bytes"), F.count(F.lit(1)).alias("files"))
        .select(
            F.lit(database).alias("database"),
            "table_name",
            "files",
            F.col("bytes").cast("bigint").alias("bytes"),
            F.round(F.col("bytes") / mib, 2).alias("size_mb"),
        )
    )


def ingest_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition, relay records that never reached the chat table."""
    return quality.ingest_loss(
        read_table(spark, tables_dir, "chat_records"), read_table(spark, tables_dir, "chat_messages")
    )


INGEST_LOSS_REPORT_SQL = """
WITH r AS (
  SELECT "partition", (CAST("partition" AS BIGINT) << 48) + "offset" AS id FROM chat_records
), s AS (
  SELECT DISTINCT id FROM chat_messages
)
SELECT r."partition",
       count(*) AS records,
       count(s.id) AS stored,
       count(*) - count(s.id) AS missing,
       CAST(count(*) - count(s.id) AS DOUBLE) / count(*) AS loss_rate
FROM r LEFT JOIN s ON s.id = r.id
GROUP BY r."partition"
"""


def missing_field_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each stored chat field is null or empty."""
    return quality.missing_field_rates(read_table(spark, tables_dir, "chat_messages"))


MISSING_FIELD_RATES_SQL = """
WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE channel_name IS NULL) AS cn, count(*) FILTER (WHERE channel_name = '') AS ce,
  count(*) FILTER (WHERE chat_type IS NULL) AS tn, count(*) FILTER (WHERE chat_type = '') AS te,
  count(*) FILTER (WHERE nickname IS NULL) AS nn, count(*) FILTER (WHERE nickname = '') AS ne,
  count(*) FILTER (WHERE msg IS NULL) AS mn, count(*) FILTER (WHERE msg = '') AS me
  FROM chat_messages)
SELECT 'channel_name' AS field, n AS total_rows, cn AS null_rows, ce AS empty_rows, CAST(cn AS DOUBLE) / n AS null_rate FROM t
UNION ALL SELECT 'chat_type', n, tn, te, CAST(tn AS DOUBLE) / n FROM t
UNION ALL SELECT 'nickname', n, nn, ne, CAST(nn AS DOUBLE) / n FROM t
UNION ALL SELECT 'msg', n, mn, me, CAST(mn AS DOUBLE) / n FROM t
"""
