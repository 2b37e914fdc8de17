"""Writers for the date-partitioned chat table.

The chat table is a Parquet folder partitioned by ``dt``, the UTC date of
``ts``. Appends are idempotent: rows that are already stored are left out by an
anti-join on ``(dt, id)``, so replaying a batch after a failure adds nothing.
Ids made from frames are 64-bit hashes, which two entries may share. Their rows
also carry a 128-bit ``entry_key``; only rows that agree in both are the same.
The new rows are staged once and their distinct dates restrict the stored side
to exactly those partitions, so the check reads the touched days only. A first
load has nothing to check against and is written in one pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.time import utc_date
from chatlake.schemas import CHAT_COLUMNS
from chatlake.sinks.versions import latest_version
from chatlake.sources.tables import path_exists, read_chat_table


ENTRY_KEY = "entry_key"
# Message times come from senders; a batch that touches more dates is checked against all.
MAX_DATES = 1000


def with_dt(rows: DataFrame) -> DataFrame:
    """Chat rows plus their partition column ``dt``."""
    return rows.select(*CHAT_COLUMNS, utc_date("ts").alias("dt"))


def _keyed(rows: DataFrame) -> DataFrame:
    """Chat rows with ``dt`` and their entry key; it is null where the id is unique by itself."""
    key = F.col(ENTRY_KEY) if ENTRY_KEY in rows.columns else F.lit(None).cast("binary").alias(ENTRY_KEY)
    return rows.select(*CHAT_COLUMNS, key, utc_date("ts").alias("dt"))


def by_date(rows: DataFrame) -> DataFrame:
    """Rows laid out for a date-partitioned write.

    The ``rebalance`` hint clusters rows by ``dt`` and lets adaptive
    execution split a busy day over several tasks and merge quiet ones, so
    each date gets a few files near the advisory partition size instead of
    one small file per task and date.
    """
    return rows.hint("rebalance", "dt")


def unstored(rows: DataFrame, table_path: str, dates: list | None = None) -> DataFrame:
    """Rows (with ``dt`` and entry key) that the table doesn't hold yet, each once.

    ``dates`` lists the dates the rows touch; when given, only those
    partitions of the table are read for the check. A stored row without a key
    stands for every entry of its id.
    """
    spark = rows.sparkSession
    fresh = rows.dropDuplicates(["id", ENTRY_KEY])
    if not path_exists(spark, table_path):
        return fresh
    stored = spark.read.schema(f"id long, {ENTRY_KEY} binary, dt date").parquet(table_path)
    if dates is not None:
        stored = stored.filter(F.col("dt").isin(dates))
    stored = stored.select(F.col("dt").alias("_dt"), F.col("id").alias("_id"), F.col(ENTRY_KEY).alias("_key"))
    same = (F.col("dt") == F.col("_dt")) & (F.col("id") == F.col("_id"))
    return fresh.join(stored, same & (F.col("_key").isNull() | (F.col("_key") == F.col(ENTRY_KEY))), "left_anti")


def _write_counted(rows: DataFrame, table_path: str) -> int:
    observed = Observation("appended")
    rows = by_date(rows).observe(observed, F.count(F.lit(1)).alias("rows"))
    rows.write.mode("append").partitionBy("dt").parquet(table_path)
    return int(observed.get.get("rows", 0))


def append_new(
    rows: DataFrame, table_path: str, announce: Callable[[int], None] | None = None
) -> int:
    """Append chat rows that the table does not hold yet; returns rows written.

    A first load (no table yet) needs no check and is written in one pass;
    later appends stage the rows once to learn their dates and write nothing
    when no row is new. Callers check their raw input for emptiness, which
    is a cheap scan, before calling. ``announce`` is told the number of new rows
    before the first of them is written.
    """
    spark = rows.sparkSession
    first_load = not path_exists(spark, table_path)
    if first_load and announce is None:
        return _write_counted(_keyed(rows).dropDuplicates(["id", ENTRY_KEY]), table_path)
    staged = _keyed(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dates = None
        if not first_load:
            dates = [r.dt for r in staged.select("dt").distinct().limit(MAX_DATES + 1).collect()]
            if not dates:
                return 0
        fresh = unstored(staged, table_path, dates if dates and len(dates) <= MAX_DATES else None)
        if announce is not None:
            announce(fresh.count())
        return _write_counted(fresh, table_path)
    finally:
        staged.unpersist()


def overwrite_dates(rows: DataFrame, table_path: str) -> None:
    """Replace exactly the date partitions that ``rows`` touch; others stay."""
    (
        by_date(with_dt(rows))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(table_path)
    )


def write_clustered(rows: DataFrame, table_path: str, partitions: int | None = None) -> None:
    """Write a new table whose rows are clustered by channel key and time per date.

    Rows are range-partitioned on ``(dt, lower(channel_name), ts)``; because
    ``ts`` is part of the range key, a channel holding a large share of a day
    is split over several files instead of landing in one task. Each file is
    sorted, so its Parquet row groups have narrow channel and time ranges.
    Without ``partitions`` the range count follows
    ``spark.sql.shuffle.partitions`` and adaptive execution merges small
    ranges toward its advisory partition size, which sets the file size.
    """
    keyed = with_dt(rows).withColumn("_key", F.lower("channel_name"))
    ranged = (
        keyed.repartitionByRange(partitions, "dt", "_key", "ts")
        if partitions
        else keyed.repartitionByRange("dt", "_key", "ts")
    )
    (
        ranged
        .sortWithinPartitions("dt", "_key", "ts")
        .drop("_key")
        .write.mode("errorifexists")
        .partitionBy("dt")
        .parquet(table_path)
    )


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of a versioned chat table under ``root``."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return read_chat_table(spark, path, partitioned=True)
