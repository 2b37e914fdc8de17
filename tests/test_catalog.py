"""Catalog and live-listing jobs against their SQL statements, plus built cases.

Chat rows, channels, nicknames and API responses built inside these tests are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from chatlake.operators import catalog as ops
from chatlake.plans import catalog as jobs
from chatlake.plans import live as live_jobs
from chatlake.schemas import CHANNEL_CATALOG, FOLLOWER_PAGES
from tests.oracle import assert_same, duck

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.refresh_channel_catalog, jobs.REFRESH_CHANNEL_CATALOG_SQL),
        (jobs.merge_catalog_keep_repeats, jobs.MERGE_CATALOG_KEEP_REPEATS_SQL),
        (jobs.refresh_catalog_followers, jobs.REFRESH_CATALOG_FOLLOWERS_SQL),
        (jobs.total_live_viewers, jobs.TOTAL_LIVE_VIEWERS_SQL),
        (jobs.chats_per_viewer, jobs.CHATS_PER_VIEWER_SQL),
        (jobs.engagement_trend, jobs.ENGAGEMENT_TREND_SQL),
        (jobs.follower_lookup_failures, jobs.FOLLOWER_LOOKUP_FAILURES_SQL),
        (jobs.catalog_duplicates_report, jobs.CATALOG_DUPLICATES_REPORT_SQL),
        (live_jobs.channel_renames, live_jobs.CHANNEL_RENAMES_SQL),
        (live_jobs.viewer_trend, live_jobs.VIEWER_TREND_SQL),
        (live_jobs.channel_live_summary, live_jobs.CHANNEL_LIVE_SUMMARY_SQL),
        (live_jobs.live_page_chain_check, live_jobs.LIVE_PAGE_CHAIN_CHECK_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", None),
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_jobs_match_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), duck(tables), sql)


def test_catalog_duplicates(spark):
    rows = [("a", "1", 5, 0), ("a", "1", 5, 0), ("b", "2", None, 0), ("b", "2", 3, 0), ("c", "3", 1, 1)]
    got = {r.channel_id: (r.catalog_rows, r.distinct_rows, r.identical)
           for r in jobs.quality.catalog_duplicates(_catalog(spark, rows)).collect()}
    assert got == {"1": (2, 1, True), "2": (2, 2, False)}


def _catalog(spark, rows):
    return spark.createDataFrame(rows, CHANNEL_CATALOG)


def test_merge_is_idempotent(spark, sf001, scratch_dir):
    first = jobs.refresh_catalog(spark, sf001, out_root=os.path.join(scratch_dir, "a"))
    first_path = os.path.join(scratch_dir, "first")
    jobs.to_channel_list(first).write.json(first_path)
    second = jobs.refresh_catalog(
        spark, sf001, catalog_path=first_path, out_root=os.path.join(scratch_dir, "b")
    )
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(map(tuple, second.collect()), key=repr)


def test_missing_catalog_is_empty(spark, sf001, scratch_dir):
    out = jobs.refresh_catalog(
        spark, sf001, catalog_path=os.path.join(scratch_dir, "absent"), out_root=os.path.join(scratch_dir, "o")
    )
    snap = ops.snapshot(jobs.read_table(spark, sf001, "live_pages"), jobs.DEFAULT_RUN)
    assert out.count() == snap.filter("channel_id is not null").select("channel_id").distinct().count()


def test_catalog_json_array_and_lines(spark, scratch_dir):
    # A made-up channel list in both file shapes.
    items = [{"channelName": "a", "channelId": "1", "concurrentUserCount": 5, "followerCount": 7000},
             {"channelName": None, "channelId": "2", "concurrentUserCount": None, "followerCount": 0}]
    folder = os.path.join(scratch_dir, "lists")
    os.makedirs(folder)
    with open(os.path.join(folder, "channel_list_00.json"), "w", encoding="utf-8") as f:
        json.dump(items, f, indent=4)
    with open(os.path.join(folder, "channel_list_01.jsonl"), "w", encoding="utf-8") as f:
        for it in items:
            f.write(json.dumps(it) + "\n")
    cat = jobs.read_catalog(spark, None, catalog_path=folder)
    rows = sorted((r.channel_id, r.channel_name, r.follower_count) for r in cat.collect())
    assert rows == [("1", "a", 7000), ("1", "a", 7000), ("2", None, 0), ("2", None, 0)]


def test_follower_lookup_last_item_wins(spark):
    t0 = dt.datetime(2026, 3, 2, tzinfo=UTC)
    bodies = [
        (t0, 200, json.dumps({"content": {"data": [{"channelId": "a", "followerCount": 1},
                                                   {"channelId": "a", "followerCount": 2}]}})),
        (t0 + dt.timedelta(seconds=1), 500, None),
        (t0 + dt.timedelta(seconds=2), 200, json.dumps({"content": {"data": [{"channelId": "b", "followerCount": None}]}})),
    ]
    pages = spark.createDataFrame(bodies, FOLLOWER_PAGES)
    got = {r.channel_id: r.follower_count for r in ops.follower_lookup(pages).collect()}
    assert got == {"a": 2, "b": None}
    cat = _catalog(spark, [("x", "a", 1, 0), ("y", "b", 1, 0), ("z", "c", 1, 0)])
    refreshed = {r.channel_id: r.follower_count for r in ops.refresh_followers(cat, ops.follower_lookup(pages)).collect()}
    assert refreshed == {"a": 2, "b": 0, "c": 0}
