"""Ingest jobs: batch and stream equality, idempotent reruns, round trips and SQL.

Chat rows, channels, nicknames and API responses built inside these tests are
made up for the tests.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatlake.operators import frames as frame_ops
from chatlake.plans import ingest
from chatlake.schemas import CHAT_COLUMNS
from chatlake.sources.tables import read_table
from tests import frame_rules
from tests.oracle import _norm_value, _sort_key, assert_same, duck, spark_rows


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def _sorted_rows(df, cols):
    return sorted([tuple(_norm_value(v) for v in r) for r in df.select(*cols).collect()], key=_sort_key)


def _expected_frame_messages(data_dir, spark):
    """Distinct (channel, frame, position) messages of named channels, by the Python rules."""
    frames = pq.read_table(os.path.join(data_dir, "chat_frames.parquet")).to_pylist()
    names = {
        r.channel_id: r.channel_name
        for r in frame_ops.channel_names(read_table(spark, data_dir, "channel_catalog")).collect()
    }
    seen = {}
    for f in frames:
        for m in frame_rules.normalize([(f["channel_id"], f["received_at"], f["frame"])]):
            key = (f["channel_id"], f["frame"], m[2])
            if f["channel_id"] in names and key not in seen:
                seen[key] = (names[f["channel_id"]], m[6], m[3], m[4], m[5])
    return sorted([tuple(_norm_value(v) for v in r) for r in seen.values()], key=_sort_key)


def test_frames_batch_ingest_and_rerun(spark, sf001, scratch_dir):
    table = os.path.join(scratch_dir, "chat")
    out = ingest.ingest_frames_batch(spark, sf001, table_path=table)
    got = _sorted_rows(out, ["channel_name", "ts", "chat_type", "nickname", "msg"])
    assert got == _expected_frame_messages(sf001, spark)
    assert out.select("id").distinct().count() == out.count()
    before = _sorted_rows(out, CHAT_COLUMNS)
    again = ingest.ingest_frames_batch(spark, sf001, table_path=table)
    assert _sorted_rows(again, CHAT_COLUMNS) == before
    # The table is partitioned by the UTC date of ts.
    assert any(name.startswith("dt=") for name in os.listdir(table))


def test_frames_stream_job(spark, sf001):
    streamed = ingest.ingest_frames_stream(spark, sf001)
    assert streamed.count() == streamed.select("id").distinct().count() > 0


def test_records_stream_matches_sql(spark, sf001, con):
    n = assert_same(ingest.ingest_records_stream(spark, sf001), con, ingest.INGEST_RECORDS_STREAM_SQL)
    assert n == read_table(spark, sf001, "chat_records").count()


def test_backfill_matches_sql_and_is_idempotent(spark, sf001, con, scratch_dir):
    table = os.path.join(scratch_dir, "chat")
    first = ingest.backfill_chat_from_records(spark, sf001, table_path=table)
    assert_same(first, con, ingest.BACKFILL_CHAT_FROM_RECORDS_SQL)
    first_rows = _sorted_rows(first, CHAT_COLUMNS)
    again = ingest.backfill_chat_from_records(spark, sf001, table_path=table)
    assert _sorted_rows(again, CHAT_COLUMNS) == first_rows


def test_backfill_reads_its_rows_back_without_a_shuffle(spark, scratch_dir):
    records = [(f'{{"msg": "{i}"}}'.encode(), 0, i) for i in range(20)]
    rows = spark.createDataFrame(records, "value binary, partition int, offset long")
    rows = rows.withColumn("timestamp", F.timestamp_seconds(F.lit(1_772_961_000) + F.col("offset") * 86_400))
    rows.write.parquet(f"{scratch_dir}/chat_records.parquet")
    limits = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for limit in limits:
        spark.conf.set(limit, "-1")  # as with a table too large to broadcast
    try:
        written = ingest.backfill_chat_from_records(spark, scratch_dir)
        assert sorted(r.msg for r in written.collect()) == sorted(str(i) for i in range(20))
        plan = written._jdf.queryExecution().executedPlan().toString()
    finally:
        for limit in limits:
            spark.conf.unset(limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_batch_counts_laws(spark, sf001):
    log = ingest.batch_ingest_counts(spark, sf001).collect()
    assert len({r.batch_id for r in log}) == len(log) > 0
    assert all(r.stored_rows > 0 for r in log)
    assert sum(r.stored_rows for r in log) == read_table(spark, sf001, "chat_records").count()


def test_bad_payloads_match_sql(spark, sf001, con):
    assert assert_same(ingest.bad_payload_report(spark, sf001), con, ingest.BAD_PAYLOAD_REPORT_SQL) > 0


def test_dedupe_replayed_frames_matches_sql(spark, sf001, con):
    assert_same(ingest.dedupe_replayed_frames(spark, sf001), con, ingest.DEDUPE_REPLAYED_FRAMES_SQL)


def test_publish_round_trip(spark, sf001):
    published = ingest.publish_frames_to_topic(spark, sf001)
    expected = _expected_frame_messages(sf001, spark)
    got = _sorted_rows(published, ["channel_name", "chat_type", "nickname", "msg"])
    want = sorted([(r[0], r[2], r[3], r[4]) for r in expected], key=_sort_key)
    assert got == want
    # The payload holds exactly the four fields, nulls included.
    keys = published.select(F.json_object_keys(F.col("value").cast("string")).alias("k")).distinct().collect()
    assert {tuple(sorted(r.k)) for r in keys} == {("channelName", "chat_type", "msg", "nickname")}


def test_frame_lag_counts(spark, sf001):
    out = ingest.frame_delivery_lag(spark, sf001)
    cols, rows = spark_rows(out)
    assert cols == ["channel_id", "entries", "late_entries", "max_lag_ms"]
    assert rows


def test_empty_input_writes_nothing(spark, sf001, scratch_dir):
    from chatlake.schemas import CHAT_FRAMES

    table = os.path.join(scratch_dir, "chat")
    empty = spark.createDataFrame([], CHAT_FRAMES)
    assert ingest.ingest_frames(spark, empty, ingest._names(spark, sf001), table) == 0
    assert not os.path.exists(table)
    # A first load stores every message; running it again stores none.
    frames = read_table(spark, sf001, "chat_frames")
    stored = ingest.ingest_frames(spark, frames, ingest._names(spark, sf001), table)
    assert stored > 0
    assert ingest.ingest_frames(spark, frames, ingest._names(spark, sf001), table) == 0


# Arbitrary text, including emoji, control characters and quotes; surrogates
# cannot be stored in Spark strings, so they are left out.
_TEXT = st.one_of(st.none(), st.text(st.characters(blacklist_categories=("Cs",)), max_size=30))
