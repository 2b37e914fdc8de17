"""Frame normalization against a row-at-a-time statement of the rules."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatlake.operators import frames as ops
from chatlake.schemas import CHAT_FRAMES
from tests import frame_rules
from tests.oracle import _norm_value, _sort_key

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 0, 0, tzinfo=UTC)


def _rows_of(path):
    table = pq.read_table(path, columns=["channel_id", "received_at", "frame"])
    return [(r["channel_id"], r["received_at"], r["frame"]) for r in table.to_pylist()]


def _spark_result(df):
    cols = ops.NORMALIZED_COLUMNS
    return sorted(
        [tuple(_norm_value(v) for v in r) for r in df.select(*cols).collect()], key=_sort_key
    )


def _python_result(rows, strict):
    return sorted(
        [tuple(_norm_value(v) for v in r) for r in frame_rules.normalize(rows, strict)],
        key=_sort_key,
    )


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_frames_match_rules(spark, data_root, folder, strict):
    path = os.path.join(data_root, folder, "chat_frames.parquet")
    rows = _rows_of(path)
    df = spark.read.schema(CHAT_FRAMES).parquet(path)
    got = _spark_result(ops.normalize_frames(df, strict=strict))
    want = _python_result(rows, strict)
    assert len(got) == len(want)
    assert got == want
    assert len(got) > 0


def _frame(cmd, bdy):
    return json.dumps({"cmd": cmd, "bdy": bdy}, ensure_ascii=False)


# Entries below are made up for the test.
NAMED = {"uid": "u1", "profile": json.dumps({"nickname": "user_1"}), "msg": "안녕", "msgTime": 1704067200123}
CASES = [
    # (entry, default result (nickname, msg) or None, strict result or "cut" or None)
    (NAMED, ("user_1", "안녕"), ("user_1", "안녕")),
    ({"uid": "anonymous", "msg": "고마워요", "msgTime": 1}, ("익명의 후원자", "고마워요"), ("익명의 후원자", "고마워요")),
    ({"uid": "anonymous", "msgTime": 1}, ("익명의 후원자", ""), "cut"),
    ({"uid": "u", "profile": json.dumps({"nickname": "n"}), "msgTime": 1}, None, None),
    ({"uid": "u", "profile": json.dumps({"nickname": "n"}), "msg": None, "msgTime": 1}, ("n", None), ("n", None)),
    ({"uid": "u", "msg": "m", "msgTime": 1}, (None, "m"), None),
    ({"uid": "u", "profile": "{}", "msg": "m", "msgTime": 1}, (None, "m"), None),
    ({"uid": "u", "profile": json.dumps({"nickname": None}), "msg": "m", "msgTime": 1}, (None, "m"), (None, "m")),
    ({"uid": "u", "profile": None, "msg": "m", "msgTime": 1}, None, None),
    ({"uid": "u", "profile": "{bad", "msg": "m", "msgTime": 1}, None, None),
    ({"uid": "u", "profile": "null", "msg": "m", "msgTime": 1}, None, None),
    ({"uid": "u", "profile": "[1]", "msg": "m", "msgTime": 1}, None, None),
    ({"uid": "u", "profile": {"nickname": "inline"}, "msg": "m", "msgTime": 1}, ("inline", "m"), ("inline", "m")),
    ({"profile": json.dumps({"nickname": "n"}), "msg": "m", "msgTime": 1}, ("n", "m"), "cut"),
    ({"uid": "u", "profile": json.dumps({"nickname": "n"}), "msg": "m"}, ("n", "m"), "cut"),
    ({"uid": "u", "profile": json.dumps({"nickname": "n"}), "msg": "m", "msgTime": None}, None, "cut"),
]


@pytest.mark.parametrize("entry, default, strict", CASES)
def test_entry_rules(spark, entry, default, strict):
    frame = _frame(93101, [entry, NAMED])
    df = spark.createDataFrame([("c", T0, frame)], CHAT_FRAMES)
    got = ops.normalize_frames(df).orderBy("pos").collect()
    first = [(r.nickname, r.msg) for r in got if r.pos == 0]
    assert first == ([default] if default else [])
    assert [r.pos for r in got if r.pos == 1] == [1]

    got_strict = ops.normalize_frames(df, strict=True).orderBy("pos").collect()
    if strict == "cut":
        assert got_strict == []
    else:
        assert [(r.nickname, r.msg) for r in got_strict if r.pos == 0] == ([strict] if strict else [])
        assert [r.pos for r in got_strict if r.pos == 1] == [1]


def test_absent_msg_time_is_epoch(spark):
    entry = {"uid": "u", "profile": json.dumps({"nickname": "n"}), "msg": "m"}
    df = spark.createDataFrame([("c", T0, _frame(93102, [entry]))], CHAT_FRAMES)
    row = ops.normalize_frames(df).collect()[0]
    assert row.event_time.replace(tzinfo=UTC) == dt.datetime(1970, 1, 1, tzinfo=UTC)
    assert row.chat_type == "후원"
    assert row.has_msg_time is False


@pytest.mark.parametrize(
    "frame",
    ["{bad", "[1]", '"text"', _frame(0, [NAMED]), _frame(93101, []), _frame(93101, None),
     json.dumps({"cmd": 93101}), json.dumps({"cmd": 93101, "bdy": "x"}), _frame(5101, [NAMED])],
)
def test_frames_without_messages(spark, frame):
    df = spark.createDataFrame([("c", T0, frame)], CHAT_FRAMES)
    assert ops.normalize_frames(df).count() == 0
    assert ops.normalize_frames(df, strict=True).count() == 0


def test_frame_problem_reasons(spark):
    rows = [
        ("c", T0, "{bad"),
        ("c", T0, _frame(0, [])),
        ("c", T0, _frame(93101, [])),
        ("c", T0, _frame(93101, [{"uid": "u"}])),
        ("x", T0, _frame(93101, [NAMED])),
        ("c", T0, _frame(93101, [NAMED])),
    ]
    frames = spark.createDataFrame(rows, CHAT_FRAMES)
    names = spark.createDataFrame([("c", "채널")], "channel_id string, channel_name string")
    got = sorted(r.reason for r in ops.frame_problems(frames, names).collect())
    assert got == sorted(["not_object", "control", "no_body", "no_valid_entry", "unknown_channel"])


def test_channel_names_pick_most_viewers(spark):
    rows = [
        ("b", "id1", 10, 1),
        ("a", "id1", 10, 1),
        ("z", "id1", None, 1),
        (None, "id1", 99, 1),
        ("q", "id2", None, 1),
        ("p", "id2", None, 1),
    ]
    cat = spark.createDataFrame(
        rows, "channel_name string, channel_id string, concurrent_user_count long, follower_count long"
    )
    got = {r.channel_id: r.channel_name for r in ops.channel_names(cat).collect()}
    assert got == {"id1": "a", "id2": "p"}
    assert ops.channel_names(cat).filter(F.col("channel_name").isNull()).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frame_queries_match_sql(spark, data_root, folder):
    from chatlake.plans import ingest
    from tests.oracle import assert_same, duck

    tables = os.path.join(data_root, folder)
    con = duck(tables)
    assert assert_same(ingest.normalize_frames(spark, tables), con, ingest.NORMALIZE_FRAMES_SQL) > 0
    assert assert_same(ingest.normalize_frames_strict(spark, tables), con, ingest.NORMALIZE_FRAMES_STRICT_SQL) > 0
    assert assert_same(ingest.frame_delivery_lag(spark, tables), con, ingest.FRAME_DELIVERY_LAG_SQL) > 0
    assert assert_same(ingest.invalid_frame_report(spark, tables), con, ingest.INVALID_FRAME_REPORT_SQL) > 0
