"""Sharding jobs against recursive SQL, plus the worked cases and laws.

Chat rows, channels, nicknames and API responses built inside these tests are
made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatlake.operators import sharding
from chatlake.plans import catalog as catalog_jobs
from chatlake.plans import sharding as jobs
from chatlake.schemas import CHANNEL_CATALOG
from tests.oracle import assert_same, duck


@pytest.mark.parametrize(
    "job, sql, ordered",
    [
        (jobs.publish_shard_plan, jobs.PUBLISH_SHARD_PLAN_SQL, False),
        (jobs.shard_summary, jobs.SHARD_SUMMARY_SQL, True),
        (jobs.collector_worklists, jobs.COLLECTOR_WORKLISTS_SQL, False),
        (jobs.balance_shards_pooled, jobs.BALANCE_SHARDS_POOLED_SQL, False),
        (jobs.shard_balance_check, jobs.SHARD_BALANCE_CHECK_SQL, False),
    ],
    ids=lambda x: getattr(x, "__name__", None),
)
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_sharding_matches_sql(spark, data_root, folder, job, sql, ordered):
    tables = os.path.join(data_root, folder)
    assert assert_same(job(spark, tables), duck(tables), sql, ordered=ordered) > 0


def _catalog(spark, rows):
    return spark.createDataFrame(rows, CHANNEL_CATALOG)


def test_worked_example(spark):
    rows = [(f"c{i}", f"id{i}", 1, w) for i, w in enumerate([9000, 8000, 7000, 6000, 5000, 4999])]
    plan = sharding.shard_plan(_catalog(spark, rows), k=2).collect()
    got = {r.channel_id: r.shard_id for r in plan}
    assert got == {"id0": 0, "id1": 1, "id2": 1, "id3": 0, "id4": 0}
    summary = sharding.shard_summary(sharding.shard_plan(_catalog(spark, rows), k=2), k=2).collect()
    assert [r.follower_sum for r in summary] == [20000, 15000]


def test_empty_shards_report_zeros(spark):
    rows = [("a", "1", 1, 6000)]
    summary = sharding.shard_summary(sharding.shard_plan(_catalog(spark, rows))).collect()
    assert len(summary) == 10
    assert (summary[0].follower_sum, summary[0].lead_channel_name) == (6000, "a")
    assert [(r.follower_sum, r.channel_count, r.lead_channel_name) for r in summary[1:]] == [(0, 0, None)] * 9


def test_worklist_cap(spark):
    rows = [(f"c{i}", f"id{i:03d}", 1, 10000) for i in range(120)]
    plan = sharding.shard_plan(_catalog(spark, rows), k=1)
    work = sharding.worklists(plan).collect()
    assert len(work) == 100
    assert sorted(r.shard_pos for r in work) == list(range(100))


def test_reads_lists_of_one_array_per_file(spark, scratch_dir):
    # Made-up shard lists in the one-array-per-file shape.
    for shard in range(2):
        items = [{"channelName": f"n{shard}{i}", "channelId": f"{shard}{i}", "concurrentUserCount": 1,
                  "followerCount": 6000} for i in range(3)]
        with open(os.path.join(scratch_dir, f"channel_list_{shard:02d}.json"), "w") as f:
            json.dump(items, f, indent=4)
    plan = jobs.read_plan(spark, scratch_dir)
    got = sorted((r.shard_id, r.shard_pos, r.channel_id) for r in plan.collect())
    assert got == [(s, i, f"{s}{i}") for s in range(2) for i in range(3)]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=400_000), min_size=0, max_size=60))
def test_balance_laws(spark, weights):
    rows = [(f"c{i}", f"{i:08x}", 1, w) for i, w in enumerate(weights)]
    cat = _catalog(spark, rows)
    check = sharding.balance_check(sharding.shard_plan(cat), sharding.eligible_channels(cat)).collect()[0]
    assert check.ok
    assert check.assigned == sum(1 for w in weights if w >= 5000)


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.sampled_from([0, 5000, 5001, 9999, 70_000, 1_000_000]), max_size=120),
    st.integers(min_value=1, max_value=5),
)
def test_equal_counts_are_dealt_as_one_by_one(spark, weights, k):
    cat = _catalog(spark, [(f"c{i}", f"{i:08x}", 1, w) for i, w in enumerate(weights)])
    loads, sizes, want = [0] * k, [0] * k, {}
    for weight, i in sorted((-w, i) for i, w in enumerate(weights)):
        shard = loads.index(min(loads))
        want[f"{i:08x}"] = (shard, sizes[shard])
        loads[shard] -= weight
        sizes[shard] += 1
    plan = sharding.shard_plan(cat, k=k, min_followers=0).collect()
    assert {r.channel_id: (r.shard_id, r.shard_pos) for r in plan} == want


def test_similar_names_against_brute_force(spark, sf001):
    import pyarrow.parquet as pq

    names = {n for n in pq.read_table(os.path.join(sf001, "channel_catalog.parquet"))
             .column("channel_name").to_pylist() if n is not None}

    def dist(a, b):
        a, b = a.lower(), b.lower()
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    want = sorted(((dist(n, "pixel fox"), n) for n in names), key=lambda x: (x[0], x[1]))[:5]
    got = catalog_jobs.similar_channel_names(spark, sf001).orderBy("rank").collect()
    assert [(r.distance, r.channel_name) for r in got] == want
    assert [r.rank for r in got] == list(range(1, len(want) + 1))


def test_published_summary_matches_the_plan(spark, sf001, scratch_dir):
    from chatlake.sinks.versions import latest_version

    plan = jobs.publish_shard_plan(spark, sf001, out_root=scratch_dir)
    written = spark.read.json(latest_version(spark, os.path.join(scratch_dir, "summary")))
    expected = sharding.shard_summary(plan).collect()
    got = sorted(written.collect(), key=lambda r: r.shard_id)
    assert [(r.shard_id, r.follower_sum, r.channel_count, r.lead_channel_name) for r in got] == [
        (r.shard_id, r.follower_sum, r.channel_count, r.lead_channel_name) for r in expected
    ]
