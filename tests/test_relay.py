"""The relay path and the counting consumer lose and repeat nothing, wherever they stop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chatlake.plans import ingest
from chatlake.schemas import CHAT_COLUMNS
from chatlake.sinks.chat_table import append_new
from chatlake.sinks.versions import latest_version
from chatlake.sources.tables import read_stored_chat
from chatlake.streaming import counts
from tests.oracle import assert_same, duck

FIELDS = ["channel_name", "chat_type", "nickname", "msg"]


def split(spark, source: str, name: str, folder: str, files: int) -> str:
    """The table in several files, which a stream reads one per batch."""
    spark.read.parquet(f"{source}/{name}.parquet").repartition(files).write.parquet(f"{folder}/{name}.parquet")
    return folder


def fields(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*FIELDS).collect()), key=repr)


def test_counting_consumer_matches_sql(spark, sf001, scratch_dir):
    found = ingest.ingest_and_count_stream(spark, sf001, scratch_dir)
    assert_same(found, duck(sf001), ingest.INGEST_AND_COUNT_STREAM_SQL)
    assert_same(counts.read_bad_payloads(spark, scratch_dir), duck(sf001), ingest.BAD_PAYLOAD_REPORT_SQL)
    stored = read_stored_chat(spark, f"{scratch_dir}/chat_messages")
    assert_same(stored, duck(sf001), ingest.INGEST_RECORDS_STREAM_SQL)


@pytest.mark.parametrize("stop", ["append_new", "write_batch", "write_batch later"])
def test_a_stop_after_any_write_changes_no_count(spark, sf0001, scratch_dir, monkeypatch, stop):
    tables = split(spark, sf0001, "chat_records", f"{scratch_dir}/in", 4)

    def one_file_per_batch(session, folder, *_):
        return ingest.read_stream_table(session, folder, "chat_records", maxFilesPerTrigger=1)

    monkeypatch.setattr(ingest, "_records", one_file_per_batch)
    monkeypatch.setattr(counts, "FOLD_EVERY", 2)
    name = stop.split()[0]
    write, calls = getattr(counts, name), []

    def write_then_stop(*args, **kwargs):
        write(*args, **kwargs)
        calls.append(1)
        if len(calls) == (4 if "later" in stop else 3):
            raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch:
        patch.setattr(counts, name, write_then_stop)
        with pytest.raises(PySparkException, match="stopped by the test"):
            ingest.ingest_and_count_stream(spark, tables, f"{scratch_dir}/run")
    found = ingest.ingest_and_count_stream(spark, tables, f"{scratch_dir}/run")
    assert latest_version(spark, f"{scratch_dir}/run/count_snapshots")
    assert_same(found, duck(sf0001), ingest.INGEST_AND_COUNT_STREAM_SQL)
    assert_same(counts.read_bad_payloads(spark, f"{scratch_dir}/run"), duck(sf0001), ingest.BAD_PAYLOAD_REPORT_SQL)


def test_entries_that_share_an_id_both_stay(spark, scratch_dir):
    day = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(7, "c", day, "채팅", "n", text, key) for text, key in (("first", b"a"), ("second", b"b"), ("second", b"b"))]
    df = spark.createDataFrame(
        rows, "id long, channel_name string, ts timestamp, chat_type string, nickname string, msg string, entry_key binary"
    )
    table = f"{scratch_dir}/chat"
    assert append_new(df.limit(1), table) == 1
    assert append_new(df, table) == 1
    assert append_new(df, table) == 0
    record = df.limit(1).withColumn("msg", F.lit("a record")).select(*CHAT_COLUMNS)
    assert append_new(record, table) == 1
    assert append_new(record, table) == 0
    assert sorted(r.msg for r in read_stored_chat(spark, table).collect()) == ["a record", "first", "second"]


class Recorded:
    """Stands in for a stream reader or writer and notes its options."""

    def __init__(self):
        self.seen = {}

    def __getattr__(self, name):
        def call(*args, **kwargs):
            self.seen.update({args[0]: args[1]} if name == "option" else {name: args or kwargs})
            return self

        return call
