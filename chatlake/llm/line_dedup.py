"""Remove lines that many documents share, one batch of documents at a time.

Each batch adds a run: the hashes of its lines in sorted order, with the number
of its documents that hold each line. Runs are bucketed tables, so a merge join
with them moves none of their rows. Before its run joins the others, a batch is
anti-joined with them. A line that no run holds is new, and the batch's newest
document keeps it. Whenever a level holds ``FANOUT`` runs, they are merged into
one run of the next level, so a batch meets few runs however many came before.

Lines are compared by two 64-bit hashes.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.storage import stored
from chatlake.session import new_run_dir

MIN_CHARS = 40
MIN_DOCUMENTS = 5
BATCHES = 4
FANOUT = 3
LINE = ["line_1", "line_2"]
_SPACE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class LineRuns:
    """The lines of all batches so far, as sorted runs in levels.

    Runs lie in a folder of their own. Their table names are known to this
    session only; ``close`` forgets the names and leaves the files.
    """

    def __init__(self, spark: SparkSession, fanout: int = FANOUT) -> None:
        self.spark = spark
        self.fanout = fanout
        self.folder = new_run_dir(spark, "line-runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self.names: list[str] = []

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a batch of (line hashes, doc_id); returns its new lines and their keepers."""
        own = self._write(
            lines.select(*LINE, "doc_id")
            .distinct()
            .groupBy(*LINE)
            .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("newest"))
        )
        new = self.spark.table(own)
        for name in self._runs():
            new = new.join(self.spark.table(name), LINE, "left_anti")
        kept = stored(new.select(*LINE, F.col("newest").alias("keeper")), "new-lines")
        self._push(own, 0)
        return kept

    def common(self, least: int) -> DataFrame:
        """Lines found in at least ``least`` documents of all batches."""
        return self._merged(self._runs()).where(F.col("n_docs") >= least).select(*LINE)

    def close(self) -> None:
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _runs(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def _merged(self, names: list[str]) -> DataFrame:
        # As plain files: Spark 4.1 doesn't regroup a union of bucketed tables by their buckets.
        schema = self.spark.table(names[0]).schema
        files = [self.spark.read.schema(schema).parquet(f"{self.folder}/{name}") for name in names]
        runs = reduce(DataFrame.unionByName, files)
        return runs.groupBy(*LINE).agg(
            F.sum("n_docs").alias("n_docs"), F.max("newest").alias("newest")
        )

    def _push(self, name: str, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == self.fanout:
            merged = self._write(self._merged(self.levels[level]))
            self.levels[level] = []
            self._push(merged, level + 1)

    def _write(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (
            run.write.bucketBy(self.buckets, *LINE)
            .sortBy(*LINE)
            .option("path", f"{self.folder}/{name}")
            .saveAsTable(name)
        )
        self.names.append(name)
        return name


def _split(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _batch(docs: DataFrame, batches: int) -> Column:
    """The batch of a doc_id: ranges of about equal size, the largest ids first."""
    shares = [i / batches for i in range(1, batches)]
    edges = docs.agg(F.percentile_approx("doc_id", shares)).first()[0] or []
    return reduce(Column.__add__, [(F.col("doc_id") <= e).cast("int") for e in edges], F.lit(0))


def _long_lines(docs: DataFrame, min_chars: int, batches: int) -> DataFrame:
    """Place and hashes of every line whose stripped text is long enough."""
    named = docs.where(F.col("doc_id").isNotNull())
    lines = named.select(
        "doc_id", F.xxhash64("text").alias("content"), F.posexplode(_split(F.col("text"))).alias("at", "line")
    )
    key = F.trim(F.col("line"), F.lit(_SPACE))
    keys = lines.withColumn("key", key).where(F.char_length("key") >= min_chars)
    folded = F.translate(F.col("key"), _UPPER, _UPPER.lower())
    hashed = keys.withColumn("folded", folded).select(
        "doc_id",
        "content",
        "at",
        F.xxhash64("folded").alias(LINE[0]),
        F.xxhash64(F.lit(1), F.col("folded")).alias(LINE[1]),
        _batch(named, batches).alias("batch"),
    )
    return stored(hashed, "long-lines")


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the sorted places ``dropped``: the stretches between them."""
    start = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda at: at + 1))
    stop = F.concat(dropped, F.array(F.size(lines)))
    return F.flatten(F.zip_with(start, stop, lambda a, b: F.slice(lines, a + 1, b - a)))


def drop_common_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = BATCHES,
    fanout: int = FANOUT,
) -> DataFrame:
    """Keep each common line in the newest document that holds it, and drop it elsewhere.

    Lines end at line feeds. They are compared without spaces and control
    characters (tab to carriage return) at both ends, and with A to Z in lower
    case. A line is common if it has at least ``min_chars`` characters then and
    at least ``min_documents`` documents hold it. The newest document has the
    largest doc_id; it keeps all its copies of the line.

    Returns one row per document: doc_id, n_lines, n_dropped and kept (text). A
    null or empty text is one empty line. Rows without a doc_id stay whole and
    don't count. Rows that share a doc_id count as one document. Other columns
    are ignored, and an empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    lines = _long_lines(texts, min_chars, batches)
    runs = LineRuns(docs.sparkSession, fanout)
    keepers = reduce(
        DataFrame.unionByName,
        [runs.add(lines.where(F.col("batch") == batch)) for batch in range(batches)],
    )
    common = stored(runs.common(min_documents).join(keepers, LINE), "common-lines")
    runs.close()
    dropped = (
        lines.join(common, LINE)
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id", "content")
        .agg(F.sort_array(F.collect_set("at")).alias("dropped"))
    )
    split = (
        texts.withColumn("content", F.xxhash64("text"))
        .join(dropped, ["doc_id", "content"], "left")
        .withColumn("lines", _split(F.col("text")))
    )
    kept = F.array_join(_without(F.col("lines"), F.col("dropped")), "\n")
    return split.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept).alias("kept"),
    )


COMMON_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
),
common AS (
  SELECT key, max(doc_id) AS keeper FROM keyed
  WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines,
       count(*) FILTER (WHERE keeper IS NOT NULL AND keeper <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
                       FILTER (WHERE keeper IS NULL OR keeper = doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY doc_id
"""
