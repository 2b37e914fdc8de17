"""Sharding jobs: publish the collector shard plan, summarize, check and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlake.constants import SHARD_COUNT, WORKLIST_CAP
from chatlake.operators import catalog as catalog_ops
from chatlake.operators import rebalance, sharding
from chatlake.plans import catalog as catalog_jobs
from chatlake.session import new_run_dir
from chatlake.sinks.files import write_json_version, write_shards
from chatlake.sources.channel_files import read_channel_list
from chatlake.sources.tables import read_table

PLAN_COLUMNS = [
    "channel_id",
    "channel_name",
    "concurrent_user_count",
    "follower_count",
    "shard_id",
    "shard_pos",
]

# Shard files as written: the channel-list fields plus the assignment.
SHARD_FILE_SCHEMA = T.StructType(
    [
        T.StructField("channelName", T.StringType()),
        T.StructField("channelId", T.StringType()),
        T.StructField("concurrentUserCount", T.LongType()),
        T.StructField("followerCount", T.LongType()),
        T.StructField("shard_id", T.IntegerType()),
        T.StructField("shard_pos", T.IntegerType()),
    ]
)

# Lists of rebalanced shards also tell where each channel was before.
MOVES_FILE_SCHEMA = T.StructType(
    SHARD_FILE_SCHEMA.fields
    + [T.StructField("old_shard", T.IntegerType()), T.StructField("moved", T.BooleanType())]
)


def publish_plan(spark: SparkSession, catalog: DataFrame, out_root: str, k: int = SHARD_COUNT) -> str:
    """Compute the single-pool plan, write one channel list per shard and a summary.

    The assignment is deterministic (ties are broken by channel id), so the
    shard files and the summary (one JSON line per shard under ``summary``)
    describe the same plan. Returns the version folder holding ``shard=NN``
    lists.
    """
    plan = sharding.shard_plan(catalog, k)
    write_json_version(sharding.shard_summary(plan, k), f"{out_root}/summary")
    files = plan.select(
        F.col("channel_name").alias("channelName"),
        F.col("channel_id").alias("channelId"),
        F.col("concurrent_user_count").alias("concurrentUserCount"),
        F.col("follower_count").alias("followerCount"),
        "shard_id",
        "shard_pos",
    )
    return write_shards(files, f"{out_root}/shards")


def read_plan(spark: SparkSession, path: str) -> DataFrame:
    """Read a published plan back from its shard files (arrays or JSON Lines).

    Lists in one JSON array per file carry no assignment fields; their shard
    is the two-digit index in the file name and their position the element's
    place in the file.
    """
    listed = read_channel_list(spark, path, SHARD_FILE_SCHEMA)
    from_name = F.regexp_extract("source_file", r"(\d+)\.json$", 1).try_cast("int")
    return listed.select(
        F.col("channelId").alias("channel_id"),
        F.col("channelName").alias("channel_name"),
        F.col("concurrentUserCount").alias("concurrent_user_count"),
        F.col("followerCount").alias("follower_count"),
        F.coalesce(F.col("shard_id"), from_name).alias("shard_id"),
        F.coalesce(F.col("shard_pos"), F.col("list_pos")).alias("shard_pos"),
    )


def publish_shard_plan(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Split eligible channels into ten balanced shards and publish their lists.

    Writes the shard files to a new version and returns the plan as read
    back from them; ``shard_summary`` reports on the same plan.
    """
    out_root = out_root or new_run_dir(spark, "publish_shard_plan")
    path = publish_plan(spark, read_table(spark, tables_dir, "channel_catalog"), out_root)
    return read_plan(spark, path).select(*PLAN_COLUMNS)


def rebuild_collector_shards(
    spark: SparkSession, tables_dir: str, run_at=catalog_jobs.DEFAULT_RUN, out_root: str | None = None
) -> DataFrame:
    """Take one listing run from the catalog update to the collectors' new shards.

    Everything lands under ``out_root``: ``snapshots`` (the run), ``catalog`` (the
    updated catalog), ``viewers`` (the run's total), ``shards`` (one channel list
    per shard) and ``summary`` (a line per shard). Returns the plan as read back
    from the shard lists.
    """
    out_root = out_root or new_run_dir(spark, "rebuild_collector_shards")
    snap = catalog_ops.snapshot(read_table(spark, tables_dir, "live_pages"), run_at)
    write_json_version(catalog_ops.total_viewers(snap), f"{out_root}/viewers")
    updated = catalog_jobs.refresh_catalog(spark, tables_dir, run_at, out_root=out_root)
    return read_plan(spark, publish_plan(spark, updated, out_root)).select(*PLAN_COLUMNS)


def rebalance_running_shards(
    spark: SparkSession,
    tables_dir: str,
    run_at=catalog_jobs.DEFAULT_RUN,
    running_plan: str | None = None,
    out_root: str | None = None,
    k: int = SHARD_COUNT,
) -> DataFrame:
    """Even out the running shards after a listing run while moving few channels.

    The running plan is read from the shard lists at ``running_plan``; without
    them it is the plan of the stored catalog. Follower counts that the lookup
    knows replace those of the catalog. Under ``out_root`` it writes ``catalog``,
    ``shards`` (one channel list per shard) and ``summary`` (per shard the follower
    total and how many channels moved in). Returns the plan as read back.
    """
    out_root = out_root or new_run_dir(spark, "rebalance_running_shards")
    if running_plan is None:
        running = sharding.shard_plan(read_table(spark, tables_dir, "channel_catalog"), k)
    else:
        running = read_plan(spark, running_plan)
    lookup = catalog_ops.follower_lookup(read_table(spark, tables_dir, "follower_pages"))
    known = lookup.filter(F.col("follower_count") > 0).withColumnRenamed("follower_count", "_known")
    updated = (
        catalog_jobs.refresh_catalog(spark, tables_dir, run_at, out_root=out_root)
        .join(known, "channel_id", "left")
        .withColumn("follower_count", F.coalesce("_known", "follower_count"))
    )
    plan = rebalance.rebalance(sharding.shard_plan(updated, k), running, k)
    in_shard = Window.partitionBy("shard_id").orderBy(F.desc("follower_count"), "channel_id")
    files = plan.select(
        F.col("channel_name").alias("channelName"),
        F.col("channel_id").alias("channelId"),
        F.col("concurrent_user_count").alias("concurrentUserCount"),
        F.col("follower_count").alias("followerCount"),
        "shard_id",
        (F.row_number().over(in_shard) - 1).alias("shard_pos"),
        "old_shard",
        "moved",
    )
    path = write_shards(files, f"{out_root}/shards")
    written = read_channel_list(spark, path, MOVES_FILE_SCHEMA).select(
        F.col("channelId").alias("channel_id"),
        F.col("channelName").alias("channel_name"),
        F.col("concurrentUserCount").alias("concurrent_user_count"),
        F.col("followerCount").alias("follower_count"),
        "old_shard",
        "shard_id",
        "moved",
    )
    write_json_version(rebalance.move_summary(written, k), f"{out_root}/summary")
    return written


def shard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per shard: follower total, channel count and largest channel."""
    plan = sharding.shard_plan(read_table(spark, tables_dir, "channel_catalog"))
    return sharding.shard_summary(plan)


def collector_worklists(
    spark: SparkSession, tables_dir: str, shard: int | None = None, cap: int = WORKLIST_CAP
) -> DataFrame:
    """Each collector's channel ids, capped, read back from the published shard files."""
    out_root = new_run_dir(spark, "collector_worklists")
    path = publish_plan(spark, read_table(spark, tables_dir, "channel_catalog"), out_root)
    return sharding.worklists(read_plan(spark, path), shard, cap)


def balance_shards_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced sharding for very large catalogs: per-pool balance, rotated shard ids."""
    return sharding.pooled_plan(read_table(spark, tables_dir, "channel_catalog"))


def shard_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the published plan: every eligible channel once, gap within the largest weight."""
    catalog = read_table(spark, tables_dir, "channel_catalog")
    out_root = new_run_dir(spark, "shard_balance_check")
    plan = read_plan(spark, publish_plan(spark, catalog, out_root))
    return sharding.balance_check(plan, sharding.eligible_channels(catalog))


_PLAN_SQL = """
RECURSIVE one AS (
  SELECT channel_id, channel_name, concurrent_user_count, follower_count FROM (
    SELECT channel_id, channel_name, concurrent_user_count,
           coalesce(follower_count, 0) AS follower_count,
           row_number() OVER (
             PARTITION BY channel_id
             ORDER BY coalesce(follower_count, 0) DESC, concurrent_user_count DESC NULLS LAST,
                      channel_name COLLATE "C" ASC NULLS LAST) AS rn
    FROM channel_catalog WHERE channel_id IS NOT NULL
  ) WHERE rn = 1
), elig AS (
  SELECT *, {pool} AS pool,
         row_number() OVER (PARTITION BY {pool} ORDER BY follower_count DESC, channel_id COLLATE "C" ASC) AS rn
  FROM one WHERE follower_count >= 5000
), steps(pool, rn, loads, shard) AS (
  SELECT DISTINCT pool, 0::BIGINT, [0, 0, 0, 0, 0, 0, 0, 0, 0, 0]::BIGINT[], NULL::INTEGER FROM elig
  UNION ALL
  SELECT e.pool, e.rn,
         list_transform(range(10), lambda i: CASE WHEN i = s.pick THEN s.loads[i + 1] + e.follower_count
                                                 ELSE s.loads[i + 1] END),
         s.pick
  FROM (SELECT pool, rn, loads, list_position(loads, list_min(loads)) - 1 AS pick FROM steps) s
  JOIN elig e ON e.pool = s.pool AND e.rn = s.rn + 1
), plan AS (
  SELECT e.channel_id, e.channel_name, e.concurrent_user_count, e.follower_count, e.pool,
         CAST(st.shard AS INTEGER) AS local_shard,
         CAST(row_number() OVER (PARTITION BY e.pool, st.shard ORDER BY e.rn) - 1 AS INTEGER) AS pos
  FROM elig e JOIN steps st ON st.pool = e.pool AND st.rn = e.rn
)"""

_SINGLE_POOL = _PLAN_SQL.format(pool="0")
_HEX_POOL = _PLAN_SQL.format(pool="strpos('0123456789abcdef', lower(substr(channel_id, 1, 1))) - 1")

PUBLISH_SHARD_PLAN_SQL = (
    "WITH"
    + _SINGLE_POOL
    + """
SELECT channel_id, channel_name, concurrent_user_count, follower_count,
       local_shard AS shard_id, pos AS shard_pos
FROM plan
"""
)

# The same plan, made from the catalog after the default listing run.
REBUILD_COLLECTOR_SHARDS_SQL = PUBLISH_SHARD_PLAN_SQL.replace("channel_catalog", "updated_catalog").replace(
    "RECURSIVE", f"RECURSIVE updated_catalog AS ({catalog_jobs.REFRESH_CHANNEL_CATALOG_SQL}),", 1
)

SHARD_SUMMARY_SQL = (
    "WITH"
    + _SINGLE_POOL
    + """, per AS (
  SELECT local_shard AS shard_id, sum(follower_count) AS follower_sum, count(*) AS channel_count,
         arg_min(channel_name, pos) AS lead_channel_name, arg_min(follower_count, pos) AS lead_followers
  FROM plan GROUP BY 1
)
SELECT CAST(r.i AS INTEGER) AS shard_id,
       CAST(coalesce(p.follower_sum, 0) AS BIGINT) AS follower_sum,
       coalesce(p.channel_count, 0) AS channel_count,
       p.lead_channel_name,
       CAST(p.lead_followers AS BIGINT) AS lead_followers
FROM range(10) r(i) LEFT JOIN per p ON p.shard_id = r.i
ORDER BY shard_id
"""
)

COLLECTOR_WORKLISTS_SQL = (
    "WITH"
    + _SINGLE_POOL
    + """
SELECT local_shard AS shard_id, pos AS shard_pos, channel_id FROM plan WHERE pos < 100
"""
)

BALANCE_SHARDS_POOLED_SQL = (
    "WITH"
    + _HEX_POOL
    + """
SELECT channel_id, follower_count, CAST(pool AS INTEGER) AS pool,
       CAST((local_shard + pool) % 10 AS INTEGER) AS shard_id, pos AS pool_pos
FROM plan
"""
)

SHARD_BALANCE_CHECK_SQL = (
    "WITH"
    + _SINGLE_POOL
    + """, loads AS (
  SELECT r.i, coalesce(sum(p.follower_count), 0) AS load
  FROM range(10) r(i) LEFT JOIN plan p ON p.local_shard = r.i GROUP BY r.i
)
SELECT 10 AS shards,
       CAST((SELECT max(load) FROM loads) AS BIGINT) AS max_load,
       CAST((SELECT min(load) FROM loads) AS BIGINT) AS min_load,
       CAST((SELECT max(load) - min(load) FROM loads) AS BIGINT) AS gap,
       CAST((SELECT coalesce(max(follower_count), 0) FROM plan) AS BIGINT) AS largest_weight,
       (SELECT count(*) FROM plan) AS assigned,
       (SELECT count(*) FROM one WHERE follower_count >= 5000) AS eligible,
       (SELECT count(*) FROM plan) = (SELECT count(*) FROM one WHERE follower_count >= 5000)
         AND (SELECT max(load) - min(load) FROM loads) <= (SELECT coalesce(max(follower_count), 0) FROM plan)
         AS ok
"""
)
