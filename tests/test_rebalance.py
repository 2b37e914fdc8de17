"""Rebalanced shards keep the load limit and move few channels. Channels here are made up."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatlake.operators import rebalance, sharding
from chatlake.plans import sharding as jobs
from chatlake.schemas import CHANNEL_CATALOG
from chatlake.sinks.versions import latest_version

CHANNELS = st.lists(st.tuples(st.sampled_from([5, 6, 7, 9, 12, 20, 50]), st.integers(-1, 2)), max_size=7)


def deal(weights: list[int], k: int) -> list[int]:
    loads, shards = [0] * k, [0] * len(weights)
    for i in sorted(range(len(weights)), key=lambda i: -weights[i]):
        shards[i] = loads.index(min(loads))
        loads[shards[i]] += weights[i]
    return shards


def check_laws(rows: list[tuple], limit: int, k: int) -> int:
    """Rows are (followers, old shard, shard); returns how many moved."""
    loads = [sum(w for w, _, shard in rows if shard == s) for s in range(k)]
    assert max(loads) <= limit
    moved = [(w, old) for w, old, shard in rows if old is not None and old != shard]
    assert all(loads[old] + w > limit for w, old in moved)
    return len(moved)


@settings(max_examples=300, deadline=None)
@given(CHANNELS)
def test_few_channels_move(channels):
    k, weights = 3, [w for w, _ in channels]
    fresh = deal(weights, k)
    limit = max(sum(w for w, f in zip(weights, fresh) if f == s) for s in range(k)) * 110 // 100
    kinds = [(*kind, n) for kind, n in Counter((h, f, w) for (w, h), f in zip(channels, fresh)).items()]
    held = rebalance.split_kinds(kinds, k)
    assert [sum(h[i] for h in held) for i in range(len(kinds))] == [kind[3] for kind in kinds]
    rows = [
        (kinds[i][2], None if kinds[i][0] < 0 else kinds[i][0], shard)
        for shard, h in enumerate(held) for i in h for _ in range(h[i])
    ]
    moved = check_laws(rows, limit, k)
    quarter = sum(old is not None for _, old, _ in rows) / 4
    # With so few channels the fewest moves are known; one more is accepted.
    fewest = min(
        sum(h not in (-1, s) for (_, h), s in zip(channels, plan))
        for plan in itertools.product(range(k), repeat=len(channels))
        if all(sum(w for w, p in zip(weights, plan) if p == s) <= limit for s in range(k))
    )
    assert moved <= max(quarter, fewest + 1)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_running_shards_after_a_listing_run(spark, data_root, folder, tmp_path):
    tables = f"{data_root}/{folder}"
    plan = jobs.rebalance_running_shards(spark, tables, out_root=str(tmp_path))
    rows = plan.collect()
    before = {r.channel_id: r.shard_id for r in jobs.publish_shard_plan(spark, tables).collect()}
    assert all(r.old_shard == before.get(r.channel_id) for r in rows)
    updated = plan.select("channel_name", "channel_id", "concurrent_user_count", "follower_count")
    fresh = sharding.shard_summary(sharding.shard_plan(updated)).collect()
    limit = max(r.follower_sum for r in fresh) * 1.1
    moved = check_laws([(r.follower_count, r.old_shard, r.shard_id) for r in rows], limit, 10)
    assert moved == sum(r.moved for r in rows) <= sum(r.old_shard is not None for r in rows) / 4
    assert len({r.channel_id for r in rows}) == len(rows) > 0
    summary = spark.read.json(latest_version(spark, f"{tmp_path}/summary")).collect()
    assert sum(r.moved_in for r in summary) == moved
    assert sum(r.follower_sum for r in summary) == sum(r.follower_count for r in rows)


def test_an_unchanged_catalog_moves_nothing(spark):
    catalog = spark.createDataFrame([(f"c{i}", f"{i:03}", 1, 5000 + i % 7) for i in range(90)], CHANNEL_CATALOG)
    plan = sharding.shard_plan(catalog)
    assert rebalance.rebalance(plan, plan).filter("moved or old_shard is null").count() == 0


def test_collectors_that_are_gone_give_up_their_channels(spark):
    catalog = spark.createDataFrame([(f"c{i}", f"{i:03}", 1, 6000) for i in range(40)], CHANNEL_CATALOG)
    rows = rebalance.rebalance(sharding.shard_plan(catalog, 4), sharding.shard_plan(catalog, 5), 4).collect()
    assert {r.shard_id for r in rows} == {0, 1, 2, 3}
    assert sum(r.moved for r in rows) == 8
    assert rebalance.rebalance(sharding.shard_plan(catalog.limit(0)), sharding.shard_plan(catalog)).isEmpty()
