"""Ingest jobs: frames and relay records into the date-partitioned chat table.

Writing jobs put their table, checkpoints and logs in a fresh run folder
under the shared ``spark.checkpoint.dir`` and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.time import utc_date
from chatlake.operators import frames as frame_ops
from chatlake.operators import payloads
from chatlake.operators.quality import delivery_lag
from chatlake.schemas import CHAT_COLUMNS, CHAT_MESSAGES, PAYLOAD_JSON
from chatlake.session import new_run_dir
from chatlake.sinks.chat_table import append_new, overwrite_dates
from chatlake.sources.jdbc import read_chat_jdbc, time_bounds
from chatlake.sources.tables import path_exists, read_chat_table, read_stored_chat, read_stream_table, read_table
from chatlake.streaming import dedupe, topic
from chatlake.streaming.counts import IngestAndCountWriter, read_counts
from chatlake.streaming.ingest import (
    ChatTableBatchWriter,
    JdbcBatchWriter,
    frames_to_chat_rows,
    read_batch_log,
    records_to_chat_rows,
    start_chat_ingest,
)

RELAY_TOPIC = "live-chat"


def _records(
    spark: SparkSession, tables_dir: str, brokers: str | None = None, topic_name: str = RELAY_TOPIC
) -> DataFrame:
    """The relay topic as a stream: from Kafka if ``brokers`` are given, else the stored records.

    A new query reads Kafka from the earliest record that the topic still holds.
    """
    if brokers:
        return topic.read_topic_stream(spark, topic_name, brokers, starting_offsets="earliest")
    return read_stream_table(spark, tables_dir, "chat_records")


def _names(spark: SparkSession, tables_dir: str, freeze: bool = False) -> DataFrame:
    """Catalog display names; with ``freeze``, read once and cut from their lineage.

    A stream joins every micro-batch with the names, so it freezes them
    (a reliable checkpoint in the shared folder) instead of re-reading the
    catalog per batch; a batch job reads them once anyway.
    """
    names = frame_ops.channel_names(read_table(spark, tables_dir, "channel_catalog"))
    return names.checkpoint() if freeze else names


def normalize_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured frames as normalized messages under the default rules."""
    frames = read_table(spark, tables_dir, "chat_frames")
    return frame_ops.normalize_frames(frames).select(*frame_ops.NORMALIZED_COLUMNS)


def normalize_frames_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured frames as normalized messages under the older strict rules."""
    frames = read_table(spark, tables_dir, "chat_frames")
    return frame_ops.normalize_frames(frames, strict=True).select(*frame_ops.NORMALIZED_COLUMNS)


def ingest_frames(spark: SparkSession, frames: DataFrame, names: DataFrame, table_path: str) -> int:
    """Append the messages of captured frames to the chat table, idempotently.

    Returns the number of rows stored; empty input writes nothing.
    """
    if frames.isEmpty():
        return 0
    return append_new(frames_to_chat_rows(frames, names), table_path)


def ingest_frames_batch(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Batch ingest of captured frames; returns the chat table after the run."""
    table_path = table_path or new_run_dir(spark, "ingest_frames_batch") + "/chat_messages"
    frames = read_table(spark, tables_dir, "chat_frames")
    ingest_frames(spark, frames, _names(spark, tables_dir), table_path)
    return read_stored_chat(spark, table_path)


def ingest_frames_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streaming ingest of captured frames with a restartable checkpoint.

    The frames are read as a file stream; the catalog names are a static
    lookup read once. Returns the chat table once the stream has consumed
    every available file.
    """
    run_dir = run_dir or new_run_dir(spark, "ingest_frames_stream")
    table_path = f"{run_dir}/chat_messages"
    frames = read_stream_table(spark, tables_dir, "chat_frames")
    rows = frames_to_chat_rows(frames, _names(spark, tables_dir, freeze=True))
    query = start_chat_ingest(rows, ChatTableBatchWriter(table_path), f"{run_dir}/checkpoint")
    query.awaitTermination()
    return read_stored_chat(spark, table_path)


def _publish_frames(
    spark: SparkSession, tables_dir: str, run_dir: str, brokers: str | None, topic_name: str
) -> None:
    """Publish a record per message of the captured frames that weren't published before."""
    frames = dedupe.distinct_frames(read_stream_table(spark, tables_dir, "chat_frames"))
    normalized = frame_ops.normalize_frames(frames, keep=["frame"])
    named = frame_ops.name_messages(normalized, _names(spark, tables_dir, freeze=True))
    message_id = frame_ops.message_id(F.col("channel_id"), F.col("frame"), F.col("pos"))
    query = topic.publish_stream(
        payloads.encode_messages(named).withColumn("id", message_id),
        topic_name,
        f"{run_dir}/checkpoint",
        brokers=brokers,
        path=f"{run_dir}/topic",
    )
    query.awaitTermination()


def publish_frames_to_topic(
    spark: SparkSession,
    tables_dir: str,
    run_dir: str | None = None,
    brokers: str | None = None,
    topic_name: str = RELAY_TOPIC,
) -> DataFrame:
    """Collector job: publish one keyless JSON payload per message to the topic.

    Frames are read as a stream, repeats of a capture are dropped, the rest
    are normalized, named and encoded, and the records are published with a
    checkpoint. Returns the published records with their decoded fields; with
    ``brokers``, the records that the Kafka topic holds.
    """
    run_dir = run_dir or new_run_dir(spark, "publish_frames_to_topic")
    _publish_frames(spark, tables_dir, run_dir, brokers, topic_name)
    if brokers:
        return published_messages(topic.read_topic(spark, topic_name, brokers))
    return published_messages(topic.read_published(spark, f"{run_dir}/topic"))


def relay_frames_to_chat_table(
    spark: SparkSession,
    tables_dir: str,
    run_dir: str | None = None,
    brokers: str | None = None,
    topic_name: str = RELAY_TOPIC,
) -> DataFrame:
    """The whole chat path: publish captured frames, consume the topic, store the messages.

    Both halves have a checkpoint under ``run_dir``; a run with the same folder
    goes on where the last one stopped. Returns the chat table once the
    topic is consumed.
    """
    run_dir = run_dir or new_run_dir(spark, "relay_frames_to_chat_table")
    table_path = f"{run_dir}/chat_messages"
    _publish_frames(spark, tables_dir, f"{run_dir}/collector", brokers, topic_name)
    topic_path = f"{run_dir}/collector/topic"
    if brokers or path_exists(spark, topic_path):
        records = topic.read_topic_stream(
            spark, topic_name, brokers, path=topic_path, starting_offsets="earliest"
        )
        query = start_chat_ingest(
            records_to_chat_rows(records), ChatTableBatchWriter(table_path), f"{run_dir}/consumer"
        )
        query.awaitTermination()
    return read_stored_chat(spark, table_path)


def ingest_and_count_stream(
    spark: SparkSession,
    tables_dir: str,
    run_dir: str | None = None,
    brokers: str | None = None,
    topic_name: str = RELAY_TOPIC,
    processing_time: str | None = None,
) -> DataFrame:
    """Main consumer: store every record, set bad payloads aside and keep counts current.

    One stream feeds ``chat_messages``, ``bad_payloads`` and ``window_counts`` under
    ``run_dir``. A run with the same folder goes on where the last one stopped,
    without counting anything twice. With ``processing_time`` (such as "10
    seconds") the stream runs until it is stopped; else it ends with the topic.
    Returns the messages and donations per channel and five minutes.
    """
    run_dir = run_dir or new_run_dir(spark, "ingest_and_count_stream")
    records = _records(spark, tables_dir, brokers, topic_name)
    query = start_chat_ingest(
        records, IngestAndCountWriter(run_dir), f"{run_dir}/checkpoint", processing_time=processing_time
    )
    query.awaitTermination()
    return read_counts(spark, run_dir)


INGEST_AND_COUNT_STREAM_SQL = """
SELECT lower(json_extract_string(j, '$.channelName')) AS channel_key,
       to_timestamp(floor(epoch("timestamp") / 300) * 300) AS window_start,
       count(*) AS message_count,
       count(*) FILTER (WHERE json_extract_string(j, '$.chat_type') = '후원') AS donation_count
FROM (SELECT "timestamp", CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                               THEN decode(value) END AS j
      FROM chat_records)
WHERE json_extract_string(j, '$.channelName') IS NOT NULL
GROUP BY ALL
"""


def published_messages(published: DataFrame) -> DataFrame:
    """Published records with their payload fields decoded."""
    data = F.from_json(F.col("value").cast("string"), PAYLOAD_JSON)
    return published.select(
        data["channelName"].alias("channel_name"),
        data["chat_type"].alias("chat_type"),
        data["nickname"].alias("nickname"),
        data["msg"].alias("msg"),
        "value",
    )


def ingest_records_stream(
    spark: SparkSession,
    tables_dir: str,
    run_dir: str | None = None,
    brokers: str | None = None,
    topic_name: str = RELAY_TOPIC,
) -> DataFrame:
    """Consume the relay records as a stream into the chat table, exactly once."""
    run_dir = run_dir or new_run_dir(spark, "ingest_records_stream")
    table_path = f"{run_dir}/chat_messages"
    records = _records(spark, tables_dir, brokers, topic_name)
    query = start_chat_ingest(
        records_to_chat_rows(records), ChatTableBatchWriter(table_path), f"{run_dir}/checkpoint"
    )
    query.awaitTermination()
    return read_stored_chat(spark, table_path)


def batch_ingest_counts(
    spark: SparkSession,
    tables_dir: str,
    run_dir: str | None = None,
    brokers: str | None = None,
    topic_name: str = RELAY_TOPIC,
) -> DataFrame:
    """The records ingest with its per-batch log of stored rows."""
    run_dir = run_dir or new_run_dir(spark, "batch_ingest_counts")
    table_path = f"{run_dir}/chat_messages"
    log_path = f"{run_dir}/batch_log"
    records = _records(spark, tables_dir, brokers, topic_name)
    writer = ChatTableBatchWriter(table_path, log_path=log_path, preview_rows=5)
    query = start_chat_ingest(records_to_chat_rows(records), writer, f"{run_dir}/checkpoint")
    query.awaitTermination()
    return read_batch_log(spark, log_path)


# Connections that read the relational table side by side, each a range of times.
JDBC_READS = 8
DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def embedded_database(spark: SparkSession, run_dir: str) -> tuple[str, dict[str, str]]:
    """URL and driver of a Derby database in ``run_dir``, which only this process can open."""
    folder = run_dir.replace("file:", "")
    # Keep the database's log beside its files, not in the working directory.
    spark.sparkContext._jvm.java.lang.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
    return f"jdbc:derby:{folder}/derby;create=true", {"driver": DERBY_DRIVER}


def ingest_records_jdbc(
    spark: SparkSession,
    tables_dir: str,
    url: str | None = None,
    table: str = "chat_messages",
    run_dir: str | None = None,
    properties: dict[str, str] | None = None,
    brokers: str | None = None,
    topic_name: str = RELAY_TOPIC,
) -> DataFrame:
    """Stream the relay records into a JDBC table through per-batch appends.

    Without a ``url``, an embedded Derby database inside the run folder is
    used; it lives in this process only and opens no port. Returns the
    table's rows with repeats removed by id.
    """
    run_dir = run_dir or new_run_dir(spark, "ingest_records_jdbc")
    if url is None:
        url, driver = embedded_database(spark, run_dir)
        properties = {**driver, **(properties or {})}
    properties = properties or {}
    # Creates the table, also when no record arrives.
    spark.createDataFrame([], CHAT_MESSAGES).write.jdbc(url, table, mode="append", properties=properties)
    records = _records(spark, tables_dir, brokers, topic_name)
    writer = JdbcBatchWriter(url, table, properties)
    query = start_chat_ingest(records_to_chat_rows(records), writer, f"{run_dir}/checkpoint")
    query.awaitTermination()
    first, last = time_bounds(spark, url, table, properties)
    return read_chat_jdbc(spark, url, table, properties, first, last, partitions=JDBC_READS)


def backfill_chat_from_records(
    spark: SparkSession, tables_dir: str, table_path: str | None = None
) -> DataFrame:
    """Write a dump of relay records to the chat table, replacing touched dates.

    Only the UTC-date partitions the records touch are overwritten, so a
    rerun yields the same table and other dates stay as they were. Returns
    the rows written.
    """
    table_path = table_path or new_run_dir(spark, "backfill_chat_from_records") + "/chat_messages"
    rows = payloads.decode_records(read_table(spark, tables_dir, "chat_records"))
    overwrite_dates(rows, table_path)
    written = read_chat_table(spark, table_path, partitioned=True)
    touched = rows.select(utc_date("ts").alias("dt")).distinct()
    # The dates are few; a shuffle on them would send a whole day to one task.
    return written.join(F.broadcast(touched), "dt", "left_semi").select(*CHAT_COLUMNS)


BACKFILL_CHAT_FROM_RECORDS_SQL = """
WITH r AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS j
  FROM chat_records
)
SELECT (CAST("partition" AS BIGINT) << 48) + "offset" AS id,
       json_extract_string(j, '$.channelName') AS channel_name,
       "timestamp" AS ts,
       json_extract_string(j, '$.chat_type') AS chat_type,
       json_extract_string(j, '$.nickname') AS nickname,
       json_extract_string(j, '$.msg') AS msg
FROM r
"""

INGEST_RECORDS_STREAM_SQL = BACKFILL_CHAT_FROM_RECORDS_SQL


def dedupe_replayed_frames(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Drop repeated captures from the frame stream; returns the distinct frames."""
    run_dir = run_dir or new_run_dir(spark, "dedupe_replayed_frames")
    out_path = f"{run_dir}/frames"
    frames = read_stream_table(spark, tables_dir, "chat_frames")
    query = (
        dedupe.dedupe_frames(frames)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", f"{run_dir}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out_path).select(*dedupe.FRAME_KEY)


DEDUPE_REPLAYED_FRAMES_SQL = """
SELECT DISTINCT channel_id, received_at, frame FROM chat_frames
"""


def invalid_frame_report(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Frames that yield no chat message, with the reason, kept in a quarantine table."""
    quarantine_path = quarantine_path or new_run_dir(spark, "invalid_frame_report") + "/quarantine"
    frames = read_table(spark, tables_dir, "chat_frames")
    names = frame_ops.channel_names(read_table(spark, tables_dir, "channel_catalog"))
    frame_ops.frame_problems(frames, names).write.parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def bad_payload_report(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Relay records whose payload is unusable, with the reason, kept in a quarantine table."""
    quarantine_path = quarantine_path or new_run_dir(spark, "bad_payload_report") + "/quarantine"
    records = read_table(spark, tables_dir, "chat_records")
    payloads.payload_problems(records).write.parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


BAD_PAYLOAD_REPORT_SQL = """
WITH r AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS j
  FROM chat_records
), typed AS (
  SELECT *,
         json_type(j, '$.channelName') AS t_channel,
         json_type(j, '$.chat_type') AS t_type,
         json_type(j, '$.nickname') AS t_nick,
         json_type(j, '$.msg') AS t_msg
  FROM r
), reasons AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE
           WHEN j IS NULL THEN 'not_object'
           WHEN t_channel IS NULL OR t_channel = 'NULL' THEN 'no_channel'
           WHEN coalesce(t_channel, 'NULL') NOT IN ('VARCHAR', 'NULL')
             OR coalesce(t_type, 'NULL') NOT IN ('VARCHAR', 'NULL')
             OR coalesce(t_nick, 'NULL') NOT IN ('VARCHAR', 'NULL')
             OR coalesce(t_msg, 'NULL') NOT IN ('VARCHAR', 'NULL') THEN 'bad_type'
         END AS reason
  FROM typed
)
SELECT * FROM reasons WHERE reason IS NOT NULL
"""


def frame_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, how late chat entries reach the collector."""
    frames = read_table(spark, tables_dir, "chat_frames")
    return delivery_lag(frame_ops.normalize_frames(frames))


# Frame entries with the facts both rule sets test, one row per body element.
_FRAME_ENTRIES_SQL = """
f AS (
  SELECT row_number() OVER () AS fid, channel_id, received_at, frame,
         CASE WHEN json_valid(frame) THEN frame END AS j
  FROM chat_frames
), c AS (
  SELECT fid, channel_id, received_at, frame, j,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.cmd') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(j, '$.cmd') AS BIGINT) END AS cmd
  FROM f
), b AS (
  SELECT fid, channel_id, received_at,
         CASE cmd WHEN 93101 THEN '채팅' ELSE '후원' END AS chat_type,
         CAST(json_extract(j, '$.bdy') AS JSON[]) AS bdy
  FROM c
  WHERE cmd IN (93101, 93102) AND json_type(j, '$.bdy') = 'ARRAY'
), e AS (
  SELECT fid, channel_id, received_at, chat_type,
         unnest(bdy) AS e, generate_subscripts(bdy, 1) - 1 AS pos
  FROM b
), p AS (
  SELECT *,
         coalesce(json_type(e) = 'OBJECT', false) AS is_obj,
         coalesce(json_exists(e, '$.uid'), false) AS has_uid,
         coalesce(json_extract_string(e, '$.uid') = 'anonymous', false) AS anon,
         coalesce(json_exists(e, '$.msg'), false) AS has_msg,
         coalesce(json_exists(e, '$.profile'), false) AS has_profile,
         coalesce(json_exists(e, '$.msgTime'), false) AS has_time,
         TRY_CAST(json_extract_string(e, '$.msgTime') AS BIGINT) AS ms,
         CASE WHEN json_type(e, '$.profile') = 'OBJECT' THEN json_extract(e, '$.profile')
              WHEN json_type(e, '$.profile') = 'VARCHAR'
                   AND json_valid(json_extract_string(e, '$.profile'))
                   AND json_type(json_extract_string(e, '$.profile')) = 'OBJECT'
              THEN CAST(json_extract_string(e, '$.profile') AS JSON) END AS prof
  FROM e
), lenient AS (
  SELECT *,
         is_obj AND (anon OR (has_msg AND (NOT has_profile OR prof IS NOT NULL)))
                AND (NOT has_time OR ms IS NOT NULL) AS valid
  FROM p
)"""

_MESSAGE_COLUMNS_SQL = """
SELECT channel_id, received_at, CAST(pos AS INTEGER) AS pos, chat_type,
       CASE WHEN anon THEN '익명의 후원자' ELSE json_extract_string(prof, '$.nickname') END AS nickname,
       CASE WHEN has_msg THEN json_extract_string(e, '$.msg') ELSE '' END AS msg,
       timezone('UTC', make_timestamp(CASE WHEN has_time THEN ms ELSE 0 END * 1000)) AS event_time"""

NORMALIZE_FRAMES_SQL = "WITH" + _FRAME_ENTRIES_SQL + _MESSAGE_COLUMNS_SQL + """
FROM lenient
WHERE valid
"""

NORMALIZE_FRAMES_STRICT_SQL = "WITH" + _FRAME_ENTRIES_SQL + """, cuts AS (
  SELECT *,
         min(CASE WHEN NOT is_obj OR NOT has_uid OR NOT has_time OR ms IS NULL
                       OR (anon AND NOT has_msg) THEN pos END) OVER (PARTITION BY fid) AS first_cut
  FROM p
)""" + _MESSAGE_COLUMNS_SQL + """
FROM cuts
WHERE (first_cut IS NULL OR pos < first_cut)
  AND (anon OR (has_msg AND has_profile AND prof IS NOT NULL
                AND coalesce(json_exists(prof, '$.nickname'), false)))
"""

FRAME_DELIVERY_LAG_SQL = "WITH" + _FRAME_ENTRIES_SQL + """
SELECT channel_id,
       count(*) AS entries,
       count(*) FILTER (WHERE epoch_us(received_at) - ms * 1000 > 60000000) AS late_entries,
       CAST(max(floor((epoch_us(received_at) - ms * 1000) / 1000)) AS BIGINT) AS max_lag_ms
FROM lenient
WHERE valid AND has_time
GROUP BY channel_id
"""

INVALID_FRAME_REPORT_SQL = "WITH" + _FRAME_ENTRIES_SQL + """, valid_per_frame AS (
  SELECT fid, bool_or(valid) AS any_valid FROM lenient GROUP BY fid
), named AS (
  SELECT DISTINCT channel_id FROM channel_catalog WHERE channel_name IS NOT NULL
), reasons AS (
  SELECT c.channel_id, c.received_at, c.frame,
         CASE
           WHEN c.cmd IS NULL THEN 'not_object'
           WHEN c.cmd NOT IN (93101, 93102) THEN 'control'
           WHEN json_type(c.j, '$.bdy') IS DISTINCT FROM 'ARRAY'
                OR json_array_length(c.j, '$.bdy') = 0 THEN 'no_body'
           WHEN NOT coalesce(v.any_valid, false) THEN 'no_valid_entry'
           WHEN n.channel_id IS NULL THEN 'unknown_channel'
         END AS reason
  FROM c
  LEFT JOIN valid_per_frame v ON v.fid = c.fid
  LEFT JOIN named n ON n.channel_id = c.channel_id
)
SELECT channel_id, received_at, frame, reason FROM reasons WHERE reason IS NOT NULL
"""
