"""Readers for JSON channel lists and catalogs.

Channel lists come in two shapes: one indented JSON array per file (as the
collectors' hand-made lists are stored) or JSON Lines (as this package
writes them). Each file is classified by its first non-blank byte, read from
the file system on the driver (names and one byte per file, never the data),
and each group is read with the matching JSON reader. A missing path reads
as an empty list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.schemas import CHANNEL_LIST_JSON


def _list_files(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """``(file, first non-blank char)`` for each data file under ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if name.startswith("_") or name.startswith(".") or status.getLen() == 0:
            continue
        stream = fs.open(status.getPath())
        try:
            first = ""
            while not first and (b := stream.read()) >= 0:
                first = chr(b).strip()
        finally:
            stream.close()
        out.append((status.getPath().toString(), first))
    return out


def read_channel_list(spark: SparkSession, path: str, schema=CHANNEL_LIST_JSON) -> DataFrame:
    """Read channel-list JSON under ``path`` (arrays or JSON Lines) with ``schema``.

    Adds ``source_file``, and for array files ``list_pos`` (the element's
    position in its file); JSON Lines rows carry their positions as fields.
    """
    files = _list_files(spark, path)
    arrays = [f for f, c in files if c == "["]
    lines = [f for f, c in files if c and c != "["]
    parts = []
    if arrays:
        # Each array file is one document; posexplode keeps element order.
        docs = spark.read.text(arrays, wholetext=True).select(
            F.input_file_name().alias("source_file"),
            F.from_json("value", f"array<struct<{_ddl_fields(schema)}>>").alias("items"),
        )
        parts.append(
            docs.select("source_file", F.posexplode("items").alias("list_pos", "item")).select(
                "item.*", "source_file", F.col("list_pos").cast("int")
            )
        )
    if lines:
        parts.append(
            spark.read.schema(schema).json(lines).select(
                "*", F.input_file_name().alias("source_file"), F.lit(None).cast("int").alias("list_pos")
            )
        )
    if not parts:
        empty = spark.createDataFrame([], schema)
        return empty.select("*", F.lit(None).cast("string").alias("source_file"),
                            F.lit(None).cast("int").alias("list_pos"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _ddl_fields(schema) -> str:
    return ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in schema.fields)
