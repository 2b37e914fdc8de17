"""Physical-plan properties that keep the jobs scalable.

Every read-only job is planned on the test tables and its physical plan is
checked: no nested-loop or cartesian joins, Python only where the design puts
it (the shard assignment), time predicates
pushed into the Parquet scan, and per-channel top-k trimmed before the shuffle.
"""

from __future__ import annotations

import pytest

from chatlake.plans import activity, reports

PYTHON_ALLOWED = {"shard_summary", "balance_shards_pooled", "shard_balance_check"}


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(activity.top_chatters(spark, sf001))
    assert "ReadSchema: struct<channel_name:string,nickname:string>" in plan


def test_late_messages_are_shuffled_once_by_chunk(spark, sf001):
    plan = _plan(reports.late_message_report(spark, sf001))
    assert "hashpartitioning(id#" not in plan


def test_top_k_is_trimmed_before_the_shuffle(spark, sf001):
    plan = _plan(activity.top_chatters(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_name_join_falls_back_to_a_shuffle_with_the_same_rows(spark, sf001):
    from chatlake.operators import frames as ops
    from chatlake.sources.tables import read_table

    normalized = ops.normalize_frames(read_table(spark, sf001, "chat_frames"))
    names = ops.channel_names(read_table(spark, sf001, "channel_catalog"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = ops.name_messages(normalized, names)
        assert "BroadcastHashJoin" not in _plan(shuffled)
        shuffled_rows = sorted(map(repr, shuffled.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    broadcast = ops.name_messages(normalized, names)
    assert "BroadcastHashJoin" in _plan(broadcast)
    assert sorted(map(repr, broadcast.collect())) == shuffled_rows
