"""Sources and sinks: round trips through files, JDBC and the file-backed topic.

Chat rows, channels, nicknames and API responses built inside these tests are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chatlake.functions.time import parse_stored_time, to_local_time
from chatlake.operators import search
from chatlake.schemas import CHAT_MESSAGES
from chatlake.sinks.chat_table import append_new, overwrite_dates
from chatlake.sources.frames import read_frames
from chatlake.sources.tables import read_chat_table, read_table
from tests.oracle import _norm_value, _sort_key

UTC = dt.timezone.utc


def _rows(df, cols):
    return sorted([tuple(_norm_value(v) for v in r) for r in df.select(*cols).collect()], key=_sort_key)


def test_frames_json_round_trip(spark, sf001, scratch_dir):
    frames = read_table(spark, sf001, "chat_frames")
    path = os.path.join(scratch_dir, "frames_json")
    frames.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    back = read_frames(spark, path, fmt="json")
    assert _rows(back, frames.columns) == _rows(frames, frames.columns)
    stream = read_frames(spark, path, streaming=True, fmt="json")
    assert stream.isStreaming


def test_stored_time_parsing_and_local_time(spark):
    df = spark.createDataFrame([("2024-01-01 15:00:00",), ("not a time",)], "s string")
    out = df.select(to_local_time(parse_stored_time("s")).alias("t")).collect()
    assert out[0].t == dt.datetime(2024, 1, 2, 0, 0)
    assert out[1].t is None


def test_case_sensitive_search(spark):
    t = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = [(1, "Ch", t, "채팅", "Nick", "m"), (2, "ch", t, "채팅", "nick", "m")]
    df = spark.createDataFrame(rows, CHAT_MESSAGES)
    assert [r.id for r in search.nickname_search(df, "Ch", "Nick", case_sensitive=True).collect()] == [1]
    assert sorted(r.id for r in search.nickname_search(df, "ch", "NICK").collect()) == [1, 2]


def test_append_and_overwrite_keep_other_dates(spark, scratch_dir):
    table = os.path.join(scratch_dir, "chat")
    d1 = dt.datetime(2026, 3, 2, 1, tzinfo=UTC)
    d2 = dt.datetime(2026, 3, 3, 1, tzinfo=UTC)
    first = spark.createDataFrame([(1, "c", d1, "채팅", "n", "a"), (2, "c", d2, "채팅", "n", "b")], CHAT_MESSAGES)
    append_new(first, table)
    append_new(first, table)
    assert read_chat_table(spark, table, partitioned=True).count() == 2
    replacement = spark.createDataFrame([(3, "c", d2, "채팅", "n", "c")], CHAT_MESSAGES)
    overwrite_dates(replacement, table)
    assert sorted(r.id for r in read_chat_table(spark, table, partitioned=True).collect()) == [1, 3]
    pruned = read_chat_table(spark, table, start="2026-03-03 00:00:00", partitioned=True)
    assert [r.id for r in pruned.collect()] == [3]
