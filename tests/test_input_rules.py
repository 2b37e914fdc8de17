"""Inputs that look valid but are not, and repeats that come late."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chatlake.functions.text import is_json_object
from chatlake.operators import frames, quality, sketches
from chatlake.plans import ingest, streams
from chatlake.schemas import TABLE_SCHEMAS
from chatlake.sources.channel_files import read_channel_list
from chatlake.streaming.dedupe import distinct_frames

NOON = dt.datetime(2026, 3, 2, 12)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('{"a": 1}', True),
        (' \n{"a": {"b": [1, "}"]}} ', True),
        ('{"a": 1, "a": 2}', True),
        ('{"a": 1} tail', False),
        ('{"a": 1}, {"b": 2}', False),
        ("{'a': 1}", False),
        ('"{}"', False),
        ("[1]", False),
        ("null", False),
        ('{"a": ', False),
        ("", False),
        (None, False),
    ],
)
def test_only_whole_objects_count(spark, text, expected):
    row = spark.createDataFrame([(text,)], "text string").select(is_json_object(F.col("text")))
    assert row.first()[0] is expected


# Chat frames made up for this test.
def _frame(**entry):
    entry = {"uid": "u", "profile": '{"nickname": "n"}', "msg": "hi", "msgTime": 1} | entry
    return json.dumps({"cmd": 93101, "bdy": [entry]})


def test_broken_frames_give_no_message(spark):
    texts = [_frame(), _frame() + " tail", _frame(profile="{'nickname': 'n'}"), _frame(msgTime=10**18)]
    rows = [("c", NOON, text) for text in texts]
    df = spark.createDataFrame(rows, "channel_id string, received_at timestamp, frame string")
    for strict in (False, True):
        assert frames.normalize_frames(df, strict=strict).count() == 1


def test_object_text_in_a_string_is_no_entry(spark):
    entry = json.loads(_frame())["bdy"][0]
    for text in (json.dumps(entry), " " + json.dumps(entry)):
        frame = json.dumps({"cmd": 93101, "bdy": [entry, text, entry]})
        df = spark.createDataFrame(
            [("c", NOON, frame)], "channel_id string, received_at timestamp, frame string"
        )
        assert [r.pos for r in frames.normalize_frames(df).collect()] == [0, 2]
        assert [r.pos for r in frames.normalize_frames(df, strict=True).collect()] == [0]


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_frames_batch,
        ingest.ingest_frames_stream,
        ingest.ingest_records_stream,
        ingest.batch_ingest_counts,
        streams.stream_running_counts,
        streams.stream_hot_channels,
    ],
)
def test_jobs_on_empty_tables(spark, scratch_dir, job):
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert job(spark, scratch_dir).count() == 0


def test_late_repeats_are_published_once(spark):
    hours = [0, 5, 1]
    rows = [("c", NOON + dt.timedelta(hours=h), text) for h, text in zip(hours, ["x", "x", "late"])]
    df = spark.createDataFrame(rows, "channel_id string, received_at timestamp, frame string")
    assert sorted(r.frame for r in distinct_frames(df).collect()) == ["late", "x"]


def test_channel_list_behind_blanks(spark, scratch_dir):
    with open(f"{scratch_dir}/list.json", "w") as file:
        file.write(" " * 5000 + json.dumps([{"channelId": "a"}, {"channelId": "b"}]))
    assert read_channel_list(spark, scratch_dir).count() == 2


def test_reports_on_missing_values(spark):
    schema = "id long, channel_name string, ts timestamp, chat_type string, nickname string, msg string"
    empty = spark.createDataFrame([], schema)
    assert {r.null_rate for r in quality.missing_field_rates(empty).collect()} == {None}
    silent = spark.createDataFrame([(1, "C", NOON, None, None, None)], schema)
    assert [tuple(r) for r in sketches.distinct_chatters_approx(silent).collect()] == [("c", 0.0)]
