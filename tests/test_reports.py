"""Maintenance jobs and monitoring reports against their SQL statements.

Chat rows, channels, nicknames and API responses built inside these tests are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from chatlake.operators import quality
from chatlake.plans import maintenance, reports
from chatlake.schemas import CHAT_MESSAGES
from tests.oracle import assert_same, duck

UTC = dt.timezone.utc


@pytest.mark.parametrize(
    "job, sql",
    [
        (maintenance.dedupe_chat_messages, maintenance.DEDUPE_CHAT_MESSAGES_SQL),
        (maintenance.compact_chat_table, maintenance.COMPACT_CHAT_TABLE_SQL),
        (maintenance.retention_purge, maintenance.RETENTION_PURGE_SQL),
        (maintenance.export_transcript, maintenance.EXPORT_TRANSCRIPT_SQL),
        (reports.late_message_report, reports.LATE_MESSAGE_REPORT_SQL),
        (reports.chat_table_partition_stats, reports.CHAT_TABLE_PARTITION_STATS_SQL),
        (reports.table_row_counts, reports.TABLE_ROW_COUNTS_SQL),
        (reports.ingest_loss_report, reports.INGEST_LOSS_REPORT_SQL),
        (reports.missing_field_rates, reports.MISSING_FIELD_RATES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", None),
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert assert_same(job(spark, tables), duck(tables), sql) > 0


def test_dedupe_is_idempotent(spark, sf001, scratch_dir):
    once = maintenance.dedupe_chat_messages(spark, sf001, out_root=os.path.join(scratch_dir, "a"))
    folder = os.path.join(scratch_dir, "t")
    once.write.parquet(os.path.join(folder, "chat_messages.parquet"))
    twice = maintenance.dedupe_chat_messages(spark, folder, out_root=os.path.join(scratch_dir, "b"))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_compact_clusters_by_channel_and_time(spark, sf001):
    out = maintenance.compact_chat_table(spark, sf001)
    assert out.select("dt").distinct().count() > 1


def test_late_messages_chunks_carry_across(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    # Ids 0..5 in partition 1; chunk size 2 so the running maximum crosses chunks.
    pid = 1 << 48
    rows = [
        (pid + 0, "c", base + dt.timedelta(minutes=30), "채팅", "n", "m"),
        (pid + 1, "c", base + dt.timedelta(minutes=1), "채팅", "n", "m"),
        (pid + 2, "c", base + dt.timedelta(minutes=26), "채팅", "n", "m"),
        (pid + 3, "c", base + dt.timedelta(minutes=25), "채팅", "n", "m"),
        (pid + 3, "c", base + dt.timedelta(minutes=25), "채팅", "n", "m"),
        (pid + 4, "c", base + dt.timedelta(minutes=40), "채팅", "n", "m"),
        (pid + 5, "c", base + dt.timedelta(minutes=34, seconds=59), "채팅", "n", "m"),
    ]
    df = spark.createDataFrame(rows, CHAT_MESSAGES)
    got = sorted((r.id - pid, r.lag_seconds) for r in quality.late_messages(df, chunk_offsets=2).collect())
    assert got == [(1, 1740), (5, 301)]


def test_transcript_without_channel(spark):
    rows = [(1, "c", dt.datetime(2024, 1, 1, 15, 0, 1, tzinfo=UTC), "채팅", None, "a\nb")]
    lines = maintenance.transcript_lines(spark.createDataFrame(rows, CHAT_MESSAGES), with_channel=False)
    assert [r.line for r in lines.collect()] == ["[2024-01-02 00:00:01][채팅] None : a\nb"]


def test_storage_size_lists_every_table(spark, sf001):
    out = reports.storage_size(spark, sf001).collect()
    tables = {r.table_name for r in out}
    assert None in tables and "chat_messages" in tables
    total = [r for r in out if r.table_name is None][0]
    assert total.bytes == sum(r.bytes for r in out if r.table_name is not None)
    assert total.size_mb == round(total.bytes / 1048576, 2)


def test_versions_only_complete_ones_are_read(spark, sf001, scratch_dir):
    from chatlake.sinks.versions import complete_versions

    root = os.path.join(scratch_dir, "table")
    maintenance.compact_chat_table(spark, sf001, out_root=root)
    # A folder without Spark's commit marker stands for a write still running.
    os.makedirs(os.path.join(root, "v=99999999T999999999999-zzzzzz"))
    versions = complete_versions(spark, root)
    assert len(versions) == 1 and "zzzzzz" not in versions[0]
