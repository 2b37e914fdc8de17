"""Streaming aggregates against SQL, approximate aggregates against exact counts.

Chat rows, channels, nicknames and API responses built inside these tests are
made up for the tests.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from chatlake.plans import activity, streams
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "job, sql",
    [
        (streams.stream_window_counts, streams.STREAM_WINDOW_COUNTS_SQL),
        (streams.stream_running_counts, streams.STREAM_RUNNING_COUNTS_SQL),
        (streams.stream_hot_channels, streams.STREAM_HOT_CHANNELS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", None),
)
def test_streams_match_sql(spark, sf001, con, job, sql):
    assert assert_same(job(spark, sf001), con, sql) > 0


def _messages(folder):
    return pq.read_table(os.path.join(folder, "chat_messages.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_chatters_within_bounds(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    exact = {}
    for r in _messages(tables):
        if r["channel_name"] is not None:
            names = exact.setdefault(r["channel_name"].lower(), set())
            names |= {r["nickname"]} - {None}
    got = {r.channel_key: r.est_chatters for r in activity.distinct_chatters_approx(spark, tables).collect()}
    assert set(got) == set(exact)
    for key, names in exact.items():
        assert abs(got[key] - len(names)) <= max(0.05 * len(names), 2)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_length_quantiles_rank_bounds(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    lengths = {}
    for r in _messages(tables):
        if r["msg"] is not None and r["chat_type"] is not None:
            lengths.setdefault(r["chat_type"], []).append(len(r["msg"]))
    out = {r.chat_type: r for r in activity.message_length_quantiles(spark, tables).collect()}
    assert set(out) == set(lengths)
    for t, ls in lengths.items():
        n = len(ls)
        assert out[t].max_len == max(ls)
        for q, v in ((0.5, out[t].p50), (0.9, out[t].p90), (0.99, out[t].p99)):
            assert v in ls
            assert sum(x <= v for x in ls) >= (q - 0.01) * n
            assert sum(x < v for x in ls) <= (q + 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_frequent_chatters_bounds(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    counts = Counter(r["nickname"] for r in _messages(tables)
                     if r["nickname"] is not None and r["nickname"] != "익명의 후원자")
    n = sum(counts.values())
    got = {r.nickname: r.est_count for r in activity.frequent_chatters_approx(spark, tables).collect()}
    for name, c in counts.items():
        if c >= 0.01 * n:
            assert name in got
        if c < 0.005 * n:
            assert name not in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.001 * n


def test_frequent_chatters_with_small_summary(spark):
    from chatlake.operators import sketches
    from chatlake.schemas import CHAT_MESSAGES
    import datetime as dt

    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # A heavy hitter among many one-off nicknames, with far fewer of them tracked.
    rows = [(i, "c", t, "채팅", "hot", "m") for i in range(3000)]
    rows += [(10_000 + i, "c", t, "채팅", f"u{i}", "m") for i in range(7000)]
    df = spark.createDataFrame(rows, CHAT_MESSAGES).repartition(4)
    got = {r.nickname: r.est_count for r in sketches.frequent_chatters_approx(df, tracked=200).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 10_000 * 3.5 / 200


def test_window_counts_drop_only_rows_behind_the_watermark(spark, scratch_dir):
    """A stream may undercount a closed window by rows arriving behind the watermark."""
    import datetime as dt

    from chatlake.schemas import CHAT_MESSAGES
    from chatlake.streaming import aggregates

    t = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)

    def rows(start_id, minutes):
        return [(start_id + i, "c", t + dt.timedelta(minutes=m), "채팅", "n", "x") for i, m in enumerate(minutes)]

    src = os.path.join(scratch_dir, "src")
    # Three arrivals: the 12:00 window closes during the second, its late row comes in the third.
    for name, part in (("a", rows(0, [0, 31])), ("b", rows(10, [40])), ("c", rows(20, [2, 41]))):
        spark.createDataFrame(part, CHAT_MESSAGES).coalesce(1).write.parquet(os.path.join(src, name))
    stream = (spark.readStream.schema(CHAT_MESSAGES).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(src))
    out = os.path.join(scratch_dir, "out")
    q = (aggregates.window_counts(stream).writeStream.outputMode("append").format("parquet")
         .option("path", out).option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = {r.window_start.replace(tzinfo=dt.timezone.utc): r.message_count
           for r in spark.read.parquet(out).collect()}
    # Exactly two rows fall in 12:00-12:05; the one at 12:02 arrived after that
    # window had closed and been emitted, so the stream reports one.
    assert got == {t: 1}
    # Windows ending after the final watermark (12:41 minus ten minutes) stay open.
    assert t + dt.timedelta(minutes=30) not in got


def test_running_counts_survive_a_restart(spark, sf001, scratch_dir):
    from pyspark.sql import functions as F

    from chatlake.schemas import CHAT_MESSAGES
    from chatlake.sources.tables import read_table
    from chatlake.streaming import aggregates

    src = os.path.join(scratch_dir, "src")
    read_table(spark, sf001, "chat_messages").repartition(3).write.parquet(src)
    stream = spark.readStream.schema(CHAT_MESSAGES).option("maxFilesPerTrigger", 1).parquet(src)
    log, ckpt = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "ckpt")
    q = (aggregates.running_counts(stream).writeStream.outputMode("update")
         .foreachBatch(aggregates.ChangelogWriter(log)).option("checkpointLocation", ckpt)
         .trigger(processingTime="0 seconds").start())
    # Stop once the first batch has committed, then resume from the checkpoint.
    while q.lastProgress is None or q.lastProgress.get("batchId", -1) < 0:
        q.awaitTermination(0.5)
    q.stop()
    aggregates.start_changelog(aggregates.running_counts(stream), log, ckpt).awaitTermination()
    got = {r.channel_key: (r.message_count, r.donation_count)
           for r in aggregates.latest_per_key(spark, log, ["channel_key"]).collect()}
    exact = (read_table(spark, sf001, "chat_messages").filter(F.col("channel_name").isNotNull())
             .groupBy(F.lower("channel_name").alias("k"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("chat_type") == "후원").alias("d")))
    assert got == {r.k: (r.n, r.d) for r in exact.collect()}


def test_compacted_changelog_gives_the_same_state(spark, scratch_dir):
    from chatlake.streaming import aggregates

    log = os.path.join(scratch_dir, "log")
    writer = aggregates.ChangelogWriter(log)
    schema = "channel_key string, message_count long"
    writer(spark.createDataFrame([("a", 1), ("b", 5)], schema), 0)
    writer(spark.createDataFrame([("a", 3)], schema), 1)
    snaps = os.path.join(scratch_dir, "snapshots")
    aggregates.compact_changelog(spark, log, ["channel_key"], snaps)
    writer(spark.createDataFrame([("b", 7), ("c", 1)], schema), 2)
    plain = {r.channel_key: r.message_count for r in aggregates.latest_per_key(spark, log, ["channel_key"]).collect()}
    from_snapshot = {
        r.channel_key: r.message_count
        for r in aggregates.latest_per_key(spark, log, ["channel_key"], snapshot_root=snaps).collect()
    }
    assert plain == from_snapshot == {"a": 3, "b": 7, "c": 1}
