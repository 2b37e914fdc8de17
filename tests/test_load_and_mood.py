"""Load forecasts, chat mood and silent channels. Rows built here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chatlake.functions.time import ts_lit
from chatlake.operators import forecast, live, mood
from chatlake.plans import activity as jobs
from chatlake.plans import live as live_jobs
from chatlake.schemas import CHAT_FRAMES, CHAT_MESSAGES, LIVE_PAGES
from tests.oracle import assert_same, duck

COUNTS_SQL = """
SELECT lower(channel_name), CAST(floor(epoch(ts) / 3600) AS BIGINT), count(*)
FROM chat_messages WHERE channel_name IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_repeating_yesterday(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    counts = {(c, h): n for c, h, n in duck(tables).execute(COUNTS_SQL).fetchall()}
    start = int(dt.datetime.fromisoformat(jobs.FORECAST_FROM + "+00:00").timestamp()) // 3600
    rows = jobs.forecast_chat_load(spark, tables).select("channel_key", F.unix_seconds("hour_start") / 3600, "expected_messages").collect()
    channels = {c for c, h in counts if h < start}
    assert sorted(tuple(r)[:2] for r in rows) == sorted((c, start + h) for c in channels for h in range(24))
    assert all(0 <= n < float("inf") for _, _, n in rows)
    ours = sum((n - counts.get((c, h), 0)) ** 2 for c, h, n in rows)
    repeated = sum((counts.get((c, h - 24), 0) - counts.get((c, h), 0)) ** 2 for c, h, _ in rows)
    assert ours <= 0.7 * repeated, ours / repeated


def chat(spark, rows: list[tuple]):
    df = spark.createDataFrame(rows, "channel_name string, at string, msg string")
    extra = {"id": F.lit(1).cast("long"), "ts": F.to_timestamp("at"), "chat_type": F.lit("채팅"), "nickname": F.lit("n")}
    return df.withColumns(extra).select(*CHAT_MESSAGES.names)


def test_forecast_of_quiet_channels(spark):
    rows = [("Old", "2025-01-01 03:10:00", "x"), ("now", "2026-03-06 03:10:00", "x"), ("NOW", "2026-03-05 03:59:59", "x")]
    later = [("late", "2026-03-07 00:00:00", "x"), (None, "2026-03-06 00:00:00", "x")]
    found = forecast.forecast_load(chat(spark, rows + later), "2026-03-07").collect()
    assert {r.channel_key for r in found} == {"old", "now"} and len(found) == 48
    expected = {r.hour_start.hour: r.expected_messages for r in found if r.channel_key == "now"}
    assert expected[3] == pytest.approx(1) and sum(expected.values()) == pytest.approx(1)
    assert sum(r.expected_messages for r in found if r.channel_key == "old") == 0
    assert sum(r.expected_messages for r in forecast.forecast_load(chat(spark, rows[:1]), "2026-03-07").collect()) == 0
    assert forecast.forecast_load(chat(spark, later), "2026-03-05").isEmpty()
    with pytest.raises(ValueError):
        forecast.forecast_load(chat(spark, rows), "2026-03-07 00:30:00")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql", [(jobs.chat_mood, jobs.CHAT_MOOD_SQL), (live_jobs.silent_live_channels, live_jobs.SILENT_LIVE_CHANNELS_SQL)]
)
def test_matches_sql(spark, data_root, folder, job, sql):
    assert assert_same(job(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), sql) > 0


def test_mood_counts_a_message_once_per_feeling(spark):
    rows = [("C", "2026-03-05 10:00:00", "ㅋㅋ ㅋㅋ LOL"), ("c", "2026-03-05 10:59:59", "ㅠㅠ ㅋㅋ"), ("c", "2026-03-05 11:00:00", "hm")]
    first, second = mood.mood_by_hour(chat(spark, rows)).orderBy("hour_start").collect()
    assert (first.messages, first.amused, first.sad) == (2, 2, 1)
    assert first.mood == second.mood == pytest.approx(1 / 3)


def test_a_shard_without_frames_stands_out(spark):
    item = '{{"channelId": "{}", "channelName": "n", "concurrentUserCount": 1}}'
    body = '{"code": 200, "content": {"data": [' + ", ".join(map(item.format, "abcx")) + "]}}"
    pages = spark.createDataFrame([(body,)], "body string").withColumn("fetched_at", ts_lit("2026-03-05 10:20:00"))
    pages = pages.select(*[F.col(f.name) if f.name in pages.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in LIVE_PAGES])
    times = [("a", "10:30:00"), ("a", "10:30:00"), ("b", "09:59:59"), ("c", "11:00:00"), ("x", "10:30:00")]
    frames = spark.createDataFrame([(c, dt.datetime.fromisoformat(f"2026-03-05T{t}+00:00"), "{bad") for c, t in times], CHAT_FRAMES)
    collected = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1), ("offline", 1)], "channel_id string, shard_id int")
    found = live.silent_channels(pages, frames, collected).orderBy("channel_id").collect()
    assert [(r.channel_id, r.frames, r.silent, r.shard_silent) for r in found] == [
        ("a", 1, False, False), ("b", 0, True, False), ("c", 0, True, True)
    ]
    assert found[1].last_frame_at.minute == 59 and found[2].last_frame_at is None
