"""A text index of the chat table: which file holds which short character sequences.

For each file the index lists the sequences of one to three characters in its
lower-cased messages. A search opens only files that hold every sequence of its
keyword, and then tests the messages themselves, so the index never decides what
matches. The index is clustered by sequence: looking one up reads a small part of it.

Each extension adds one version folder with the files stored since the last one. A file
is known by its path, size and modification time, so one that was rewritten counts
as new. Files that the index doesn't know are always opened.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.text import clean_like_keyword, like_contains
from chatlake.schemas import CHAT_COLUMNS, CHAT_MESSAGES
from chatlake.sinks.versions import complete_versions, file_system, new_version_path

LONGEST = 3
INDEX_SCHEMA = "gram string, file string"


def table_files(spark: SparkSession, table_path: str) -> dict[str, str]:
    """The data files of a table: their key in the index and their path."""
    fs, root = file_system(spark, table_path)
    if not fs.exists(root):
        return {}
    top = fs.getFileStatus(root).getPath().toString()
    files, listed = {}, fs.listFiles(root, True)
    while listed.hasNext():
        status = listed.next()
        path = status.getPath().toString()
        if status.getLen() and not re.search(r"/[._]", path[len(top) :]):
            files[f"{path}|{status.getLen()}|{status.getModificationTime()}"] = path
    return files


def _sequences(text: F.Column) -> F.Column:
    """The sequence of up to three characters that begins at each character of a text."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{1,{LONGEST}}}))."), F.lit(1))


def _grams(messages: DataFrame) -> DataFrame:
    """The distinct sequences of one to three characters in each file's messages.

    Only the longest sequence at each character is cut from the messages. The shorter
    ones begin the longer ones, of which a file has far fewer than characters.
    """
    source = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
    longest = messages.select(F.explode(_sequences(F.lower("msg"))).alias("gram"), *source).distinct()
    # File paths arrive percent-encoded, where a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("file_path"), F.lit("+"), F.lit("%2B")))
    key = F.concat_ws("|", path, F.col("file_size"), F.unix_millis(F.col("file_modification_time")))
    starts = F.array(*[F.left("gram", F.lit(length)) for length in range(1, LONGEST + 1)])
    return longest.select(F.explode(starts).alias("gram"), key.alias("file")).distinct()


def read_index(spark: SparkSession, index_root: str) -> DataFrame:
    """All complete versions of the index; a row without a sequence marks an indexed file."""
    versions = complete_versions(spark, index_root)
    if not versions:
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.schema(INDEX_SCHEMA).parquet(*versions)


def _indexed(index: DataFrame) -> set[str]:
    return {r.file for r in index.filter(F.col("gram") == "").select("file").distinct().collect()}


def extend_index(spark: SparkSession, table_path: str, index_root: str) -> int:
    """Index the files stored since the last extension; returns how many there were."""
    known = _indexed(read_index(spark, index_root))
    fresh = {key: path for key, path in table_files(spark, table_path).items() if key not in known}
    if not fresh:
        return 0
    texts = spark.read.schema("msg string").parquet(*fresh.values()).filter(F.col("msg") != "")
    marks = spark.createDataFrame([("", file) for file in fresh], INDEX_SCHEMA)
    (
        _grams(texts).unionByName(marks)
        .repartitionByRange("gram", "file")
        .sortWithinPartitions("gram", "file")
        .write.parquet(new_version_path(index_root))
    )
    return len(fresh)


def needed_grams(pattern: str) -> list[str]:
    """Sequences that every text matching a LIKE pattern holds; none for wildcards alone."""
    runs = [""]
    for token in re.findall(r"\\.|.", pattern, re.DOTALL):
        if token in ("%", "_"):
            runs.append("")
        else:
            runs[-1] += token[-1]
    pieces = ((run, min(len(run), LONGEST)) for run in runs if run)
    return sorted({run[i : i + size] for run, size in pieces for i in range(len(run) - size + 1)})


def files_to_open(spark: SparkSession, table_path: str, index_root: str, keywords: list[str]) -> tuple[list[str], int]:
    """Paths of the files that can hold a match of any keyword, and the table's number of files."""
    files = table_files(spark, table_path)
    # Spark's own lower-casing, as in the comparison of the messages.
    patterns = [F.lower(F.lit(f"%{clean_like_keyword(keyword)}%")) for keyword in keywords]
    needed = [needed_grams(pattern) for pattern in spark.range(1).select(F.array(*patterns)).first()[0]]
    if not all(needed):
        return list(files.values()), len(files)
    index = read_index(spark, index_root)
    held = (
        index.filter(F.col("gram").isin(sorted({gram for grams in needed for gram in grams})))
        .groupBy("file")
        .agg(F.collect_set("gram").alias("held"))
    )
    has_all = [F.size(F.array_except(F.array(*map(F.lit, grams)), F.col("held"))) == 0 for grams in needed]
    possible = {r.file for r in held.filter(F.array_contains(F.array(*has_all), True)).select("file").collect()}
    known = _indexed(index)
    return [path for key, path in files.items() if key in possible or key not in known], len(files)


def search_files(spark: SparkSession, paths: list[str], keywords: list[str]) -> DataFrame:
    """One row per keyword and message that matches it, from the given files."""
    stored = spark.read.schema(CHAT_MESSAGES).parquet(*paths) if paths else spark.createDataFrame([], CHAT_MESSAGES)
    matched = F.array_compact(F.array(*[F.when(like_contains("msg", k), F.lit(k)) for k in keywords]))
    return stored.select(F.explode(matched).alias("keyword"), *CHAT_COLUMNS)
