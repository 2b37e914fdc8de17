"""Dashboard jobs against their SQL statements, plus edge cases on built rows.

Chat rows, channels, nicknames and API responses built inside these tests are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chatlake.operators import search, timeseries
from chatlake.schemas import CHAT_MESSAGES
from tests.oracle import assert_same

UTC = dt.timezone.utc


def _msgs(spark, rows):
    return spark.createDataFrame(rows, CHAT_MESSAGES)


def t(h, m, s=0):
    return dt.datetime(2024, 1, 1, h, m, s, tzinfo=UTC)


def test_window_edges_and_zero_fill(spark):
    rows = [
        (1, "Ch", t(11, 39, 59), "채팅", "a", "x"),
        (2, "ch", t(11, 40, 0), "채팅", "a", "x"),
        (3, "CH", t(12, 4, 59), "후원", "b", "y"),
        (4, "ch", t(12, 5, 0), "채팅", "a", "x"),
        (5, "ch ", t(12, 1, 0), "채팅", "a", "x"),
        (6, None, t(12, 1, 0), None, None, None),
    ]
    df = _msgs(spark, rows)
    for as_of in ("2024-01-01 12:07:30", "2024-01-01 12:05:00"):
        out = timeseries.recent_message_counts(df, "cH", as_of).collect()
        starts = [r.window_start.replace(tzinfo=UTC) for r in out]
        assert starts == [t(12, 0), t(11, 55), t(11, 50), t(11, 45), t(11, 40)]
        assert [r.message_count for r in out] == [1, 0, 0, 0, 1]
    unknown = timeseries.recent_message_counts(df, "nope", "2024-01-01 12:07:30").collect()
    assert [r.message_count for r in unknown] == [0] * 5


def test_label_is_seoul_local(spark):
    df = _msgs(spark, [(1, "c", dt.datetime(2024, 1, 1, 15, 1, tzinfo=UTC), "채팅", "a", "x")])
    out = timeseries.recent_message_counts(df, "c", "2024-01-01 15:10:00").collect()
    assert out[1].label == "01-02 00:00"


def test_empty_channel_is_an_error(spark):
    df = _msgs(spark, [])
    with pytest.raises(ValueError):
        timeseries.recent_message_counts(df, "", "2024-01-01 12:00:00")
    with pytest.raises(ValueError):
        search.channel_history(df, "")


def test_nickname_is_equality_ignoring_case(spark):
    rows = [
        (1, "c", t(1, 0), "채팅", "user_1", "a"),
        (2, "c", t(1, 0), "채팅", "user_10", "b"),
        (3, "c", t(1, 0), "채팅", "USER_1", "c"),
        (4, "c", t(1, 0), "채팅", None, "d"),
    ]
    out = search.nickname_search(_msgs(spark, rows), "C", "user_1")
    assert sorted(r.id for r in out.collect()) == [1, 3]
    everything = search.nickname_search(_msgs(spark, rows), "c", "")
    assert everything.count() == 4


def test_keyword_wildcards_and_limit(spark):
    rows = [
        (1, "c", t(1, 0), "채팅", "n", "abc"),
        (2, "c", t(1, 0), "채팅", "n", "ABC"),
        (3, "c", t(1, 0), "채팅", "n", "ac"),
        (4, "c", t(1, 0), "채팅", "n", None),
    ]
    out = search.message_search(_msgs(spark, rows), "c", "a_c").collect()
    assert sorted(r.id for r in out) == [1, 2]
    assert [r.rank for r in out] == [1, 2]
    assert [r.id for r in out] == [2, 1]
    # A backslash before an ordinary character is dropped from the keyword.
    out = search.message_search(_msgs(spark, rows), "c", "\\a\\bc").collect()
    assert sorted(r.id for r in out) == [1, 2]

    many = [(i, "c", dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=i), "채팅", "n", "hit")
            for i in range(150)]
    top = search.message_search(_msgs(spark, many), "c", "hit").collect()
    assert len(top) == 100
    assert [r.id for r in top] == list(range(149, 49, -1))
    allrows = search.message_search(_msgs(spark, many), "c", "")
    assert allrows.count() == 150
    assert allrows.filter(F.col("rank").isNotNull()).count() == 0


def test_volume_change_fills_gaps(spark):
    rows = [
        (1, "A", t(1, 0), "채팅", "n", "x"),
        (2, "a", t(1, 1), "채팅", "n", "x"),
        (3, "a", t(1, 16), "채팅", "n", "x"),
    ]
    out = sorted(timeseries.volume_change(_msgs(spark, rows)).collect(), key=lambda r: r.window_start)
    assert [r.message_count for r in out] == [2, 0, 0, 1]
    assert [r.change for r in out] == [2, -2, 0, 1]


def test_literal_and_accent_insensitive_search(spark):
    rows = [
        (1, "Café", t(1, 0), "채팅", "n", "100% 확률"),
        (2, "cafe", t(1, 1), "채팅", "n", "1000 확률"),
        (3, "cafe", t(1, 2), "채팅", "n", "crème brûlée"),
    ]
    df = _msgs(spark, rows)
    # As a pattern, % matches anything; as literal text it matches only itself.
    assert sorted(r.id for r in search.message_search(df, "cafe", "100%").collect()) == [2]
    assert search.message_search(df, "cafe", "100%", literal=True).collect() == []
    literal = search.message_search(df, "café", "100%", literal=True, ignore_accents=True).collect()
    assert [r.id for r in literal] == [1]
    folded = search.message_search(df, "CAFE", "creme", ignore_accents=True).collect()
    assert [r.id for r in folded] == [3]


def test_spikes_need_history_volume_and_a_jump(spark):
    rows = []
    rid = 0
    # Made-up series: two quiet windows of 2 rows, then 12 rows, then 6 rows.
    for minute, count in ((0, 2), (5, 2), (10, 12), (15, 6)):
        for _ in range(count):
            rows.append((rid, "c", t(1, minute), "채팅", "n", "x"))
            rid += 1
    spikes = timeseries.spike_windows(timeseries.volume_change(_msgs(spark, rows))).collect()
    assert [(r.window_start.replace(tzinfo=UTC), r.message_count, r.trailing_median) for r in spikes] == [
        (t(1, 10), 12, 2.0)
    ]
