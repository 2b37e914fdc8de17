"""Activity reports against their SQL statements, plus edge cases on built rows.

Chat rows, channels, nicknames and API responses built inside these tests are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from chatlake.operators import activity
from chatlake.plans import activity as jobs
from chatlake.schemas import CHAT_MESSAGES
from tests.oracle import assert_same, duck

UTC = dt.timezone.utc


@pytest.mark.parametrize(
    "job, sql, ordered",
    [
        (jobs.busiest_channels, jobs.BUSIEST_CHANNELS_SQL, True),
        (jobs.top_chatters, jobs.TOP_CHATTERS_SQL, False),
        (jobs.top_donors, jobs.TOP_DONORS_SQL, False),
        (jobs.donation_share, jobs.DONATION_SHARE_SQL, False),
        (jobs.hourly_channel_activity, jobs.HOURLY_CHANNEL_ACTIVITY_SQL, False),
        (jobs.user_daily_chats, jobs.USER_DAILY_CHATS_SQL, False),
        (jobs.daily_active_chatters, jobs.DAILY_ACTIVE_CHATTERS_SQL, False),
        (jobs.new_chatters_per_day, jobs.NEW_CHATTERS_PER_DAY_SQL, False),
        (jobs.chatter_overlap, jobs.CHATTER_OVERLAP_SQL, True),
        (jobs.keyword_counts, jobs.KEYWORD_COUNTS_SQL, False),
        (jobs.chatter_retention, jobs.CHATTER_RETENTION_SQL, False),
    ],
    ids=lambda x: getattr(x, "__name__", None),
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_activity_matches_sql(spark, data_root, folder, job, sql, ordered):
    tables = os.path.join(data_root, folder)
    n = assert_same(job(spark, tables), duck(tables), sql, ordered=ordered)
    assert n > 0 or folder == "odd"


def _msgs(spark, rows):
    return spark.createDataFrame(rows, CHAT_MESSAGES)


T0 = dt.datetime(2026, 3, 2, 14, 30, tzinfo=UTC)


def test_top_chatters_ties_and_exclusions(spark):
    rows = [
        (1, "Ch", T0, "채팅", "b", "x"),
        (2, "ch", T0, "채팅", "a", "x"),
        (3, "ch", T0, "후원", "익명의 후원자", ""),
        (4, "ch", T0, "채팅", None, "x"),
        (5, "ch", T0, "채팅", "B", "x"),
        (6, "ch", T0, "채팅", "b", "x"),
        (7, None, T0, None, None, None),
    ]
    out = activity.top_chatters(_msgs(spark, rows), k=2).orderBy("rank").collect()
    assert [(r.rank, r.nickname, r.message_count) for r in out] == [(1, "b", 2), (2, "B", 1)]


def test_keyword_split_on_unicode_space(spark):
    # Ideographic space, tab and no-break space all separate words.
    rows = [(1, "c", T0, "채팅", "n", "Hello　hello\tHELLO world  ")]
    out = activity.keyword_counts(_msgs(spark, rows)).orderBy("rank").collect()
    assert [(r.word, r.occurrences) for r in out] == [("hello", 3), ("world", 1)]


def test_local_day_is_seoul(spark):
    # 14:30 UTC on 2 March is 23:30 in Seoul; 15:30 UTC is already 3 March there.
    rows = [
        (1, "c", T0, "채팅", "n", "x"),
        (2, "c", T0 + dt.timedelta(hours=1), "후원", "N", "x"),
    ]
    out = sorted(activity.user_daily_chats(_msgs(spark, rows), "n").collect(), key=lambda r: r.day)
    assert [(str(r.day), r.message_count, r.donation_count) for r in out] == [
        ("2026-03-02", 1, 0),
        ("2026-03-03", 1, 1),
    ]


def test_overlap_counts_shared_chatters(spark):
    rows = [
        (1, "A", T0, "채팅", "u1", "x"),
        (2, "a", T0, "채팅", "u2", "x"),
        (3, "b", T0, "채팅", "u1", "x"),
        (4, "b", T0, "채팅", "u1", "x"),
        (5, "c", T0, "채팅", "u1", "x"),
        (6, "c", T0, "채팅", "u2", "x"),
        (7, "d", T0, "채팅", "u3", "x"),
    ]
    out = activity.chatter_overlap(_msgs(spark, rows), "A").collect()
    assert [(r.rank, r.channel_key, r.shared_chatters) for r in out] == [(1, "c", 2), (2, "b", 1)]


def test_retention_counts_returns_within_the_window(spark):
    day = dt.timedelta(days=1)
    rows = [
        (1, "c", T0, "채팅", "a", "x"),
        (2, "c", T0 + 3 * day, "채팅", "a", "x"),
        (3, "c", T0, "채팅", "b", "x"),
        (4, "c", T0 + 9 * day, "채팅", "b", "x"),
        (5, "c", T0, "채팅", "b", "x"),
    ]
    out = {str(r.day): (r.chatters, r.returned) for r in activity.chatter_retention(_msgs(spark, rows)).collect()}
    # T0 is 23:30 on 2 March in Seoul; "a" returns after three days, "b" only after nine.
    assert out == {"2026-03-02": (2, 1), "2026-03-05": (1, 0), "2026-03-11": (1, 0)}
