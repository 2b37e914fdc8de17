"""Messages find their broadcast, renamed channels their newest name, donations their amount."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from chatlake.operators import broadcasts as ops
from chatlake.operators.donations import donation_amounts
from chatlake.plans import broadcasts, maintenance, sharding
from chatlake.schemas import CHAT_FRAMES, CHAT_MESSAGES, LIVE_PAGES
from tests.oracle import assert_same, duck

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

JOBS = [
    (broadcasts.label_chat_with_broadcasts, broadcasts.LABEL_CHAT_WITH_BROADCASTS_SQL),
    (broadcasts.broadcast_report, broadcasts.BROADCAST_REPORT_SQL),
    (broadcasts.donation_amounts, broadcasts.DONATION_AMOUNTS_SQL),
    (maintenance.relabel_renamed_channels, maintenance.RELABEL_RENAMED_CHANNELS_SQL),
    (sharding.rebuild_collector_shards, sharding.REBUILD_COLLECTOR_SHARDS_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_jobs_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def at(minutes: float) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minutes)


def page(minutes: float, items: list[dict]) -> tuple:
    """A listing response made up for the test."""
    return (at(minutes), None, json.dumps({"content": {"data": items, "page": {"next": None}}}))


def item(name, live_id, viewers, channel="c1") -> dict:
    return {"channelId": channel, "channelName": name, "concurrentUserCount": viewers, "liveId": live_id, "liveTitle": f"t{live_id}"}


def test_messages_get_the_latest_listing_before_them(spark):
    rng = random.Random(5)
    listed = [(rng.randrange(0, 5000, 25), rng.choice("aAbé"), rng.randrange(90, 110), rng.choice([None, 5, 5, 7])) for _ in range(120)]
    pages = spark.createDataFrame([page(m, [item(n, i, v)]) for m, n, i, v in listed] + [(DAY, None, "{bad")], LIVE_PAGES)
    sent = [(i, rng.choice(["a", "A", "B", "É", "a ", None]), rng.randrange(0, 9000, 5)) for i in range(900)]
    messages = spark.createDataFrame([(i, n, at(m), "채팅", "x", "y") for i, n, m in sent], CHAT_MESSAGES)
    expected = {}
    for i, name, minute in sent:
        known = [
            (m, -1 if v is None else v, live) for m, n, live, v in listed if name and n.lower() == name.lower() and m <= minute
        ]
        expected[i] = (at(max(known)[0]), str(max(known)[2])) if known else (None, None)
    for slot in (3600, 86_400 * 30):
        found = ops.label_messages(messages, pages, slot)
        got = {r.id: (r.at and dt.datetime.fromtimestamp(r.at / 1e6, dt.timezone.utc), r.live_id) for r in found.select("id", F.unix_micros("listed_at").alias("at"), "live_id").collect()}
        assert got == expected


def test_relabelling_twice_changes_nothing_and_spares_shared_names(spark, scratch_dir):
    runs = [
        [item("old", 1, 1), item("shared", 2, 1, "c2"), item("same", 3, 1, "c3")],
        [item("mid", 1, 1), item("two", 2, 1, "c2"), item("shared", 3, 1, "c4")],
        [item("new", 1, 1), item("old2", 2, 1, "c2"), item("new4", 3, 1, "c4")],
    ]
    spark.createDataFrame([page(60 * i, run) for i, run in enumerate(runs)], LIVE_PAGES).write.parquet(f"{scratch_dir}/live_pages.parquet")
    names = ["old", "mid", "new", "OLD", "shared", "two", "same", None, "old "]
    rows = [(i, n, at(i), "채팅", None, None) for i, n in enumerate(names)]
    spark.createDataFrame(rows + rows[:2], CHAT_MESSAGES).write.parquet(f"{scratch_dir}/chat_messages.parquet")
    once = maintenance.relabel_renamed_channels(spark, scratch_dir)
    assert [r.channel_name for r in once.distinct().orderBy("id").collect()] == [
        "new", "new", "new", "OLD", "shared", "old2", "same", None, "old ",
    ]
    assert once.count() == 11
    from chatlake.operators.live import newest_names

    renames = newest_names(spark.read.parquet(f"{scratch_dir}/live_pages.parquet"))
    assert once.join(renames, "channel_name").count() == 0


def test_only_whole_numbers_in_extras_text_are_amounts(spark):
    def frame(entries, cmd=93102):
        return json.dumps({"cmd": cmd, "bdy": entries})

    extras = ['{"payAmount": 1000}', '{"payAmount": "1000"}', '{"payAmount": 1.5}', "{}", "[1]", "{bad", None, {"payAmount": 7}]
    entries = [{"uid": "anonymous" if i == 0 else "u", "extras": e} for i, e in enumerate(extras)]
    rows = [
        ("c", at(0), frame(entries + [{}, "{}", 5, None])),
        ("c", at(-2000), frame([{"extras": '{"payAmount": 20}'}])),
        ("c", at(5), frame([{"extras": '{"payAmount": 9}'}], 93101)),
        ("c", at(5), "[]"),
    ]
    frames = spark.createDataFrame(rows + [("c", at(3000), rows[0][2])], CHAT_FRAMES)
    found = {str(r.day): tuple(r)[2:] for r in donation_amounts(frames).collect()}
    assert found == {"2026-03-02": (9, 8, 1000, 1000, 1000), "2026-02-28": (1, 0, 20, 0, 20)}
