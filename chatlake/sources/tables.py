"""Table readers.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``. The chat table may also be a date-partitioned folder
(``dt=YYYY-MM-DD``) written by the ingest jobs; time-range readers then add a
``dt`` predicate so Spark prunes whole partitions before reading.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlake.functions.time import epoch_micros, ts_lit
from chatlake.schemas import CHAT_MESSAGES, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the chat database with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_chat_table(
    spark: SparkSession,
    path: str,
    start=None,
    end=None,
    partitioned: bool = False,
) -> DataFrame:
    """Read a chat table, optionally limited to ``start <= ts < end``.

    With ``partitioned=True`` the table is a ``dt``-partitioned folder and the
    time range also selects the date partitions, so only touched days are
    listed and read. The ``ts`` predicate reaches the Parquet scan either way.
    """
    reader = spark.read
    if partitioned:
        schema = T.StructType(CHAT_MESSAGES.fields + [T.StructField("dt", T.DateType())])
        df = reader.schema(schema).parquet(path)
    else:
        df = reader.schema(CHAT_MESSAGES).parquet(path)
    return restrict_time(df, start, end)


def read_stored_chat(spark: SparkSession, path: str) -> DataFrame:
    """The chat table that an ingest wrote; empty if it had nothing to write."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], CHAT_MESSAGES)
    return read_chat_table(spark, path, partitioned=True).select(*CHAT_MESSAGES.names)


def restrict_time(df: DataFrame, start=None, end=None, col: str = "ts") -> DataFrame:
    """Keep rows with ``start <= col < end``; prune ``dt`` partitions if present."""
    has_dt = "dt" in df.columns
    if start is not None:
        df = df.filter(F.col(col) >= ts_lit(start))
        if has_dt:
            day = _dt.date(1970, 1, 1) + _dt.timedelta(
                days=epoch_micros(start) // 86_400_000_000
            )
            df = df.filter(F.col("dt") >= F.lit(day))
    if end is not None:
        df = df.filter(F.col(col) < ts_lit(end))
        if has_dt:
            day = _dt.date(1970, 1, 1) + _dt.timedelta(
                days=(epoch_micros(end) - 1) // 86_400_000_000
            )
            df = df.filter(F.col("dt") <= F.lit(day))
    return df


def read_stream_table(spark: SparkSession, tables_dir: str, name: str, **options) -> DataFrame:
    """Read a table as an unbounded file stream with its declared schema.

    The stream watches ``tables_dir`` and picks up the files of table ``name``
    as they appear; ``options`` go to the file source (for example
    ``maxFilesPerTrigger``).
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    for key, value in options.items():
        reader = reader.option(key, value)
    if is_dir(spark, path):
        return reader.parquet(path)
    # A single-file table: watch its folder for files of that name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
