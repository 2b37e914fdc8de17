"""Common lines stay only in the newest document, however the documents are batched."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from chatlake.llm import line_dedup
from tests.llm.rows import SCHEMA

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LONG = "All rights to this invented page are reserved by nobody"


def expected(rows: list[tuple[int, str | None]]) -> list[tuple]:
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(SPACE).translate(LOWER)].add(doc_id)
    keeper = {k: max(ids) for k, ids in holders.items() if len(k) >= 40 and len(ids) >= 5}
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if keeper.get(x.strip(SPACE).translate(LOWER), doc_id) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


@pytest.fixture(scope="module")
def pages() -> list[tuple[int, str | None]]:
    rows = [(i, f"Page {i}\n  {LONG.upper() if i % 2 else LONG}\t\n\nText {i}\n{LONG}") for i in range(40)]
    rows += [(100 + i, f"{'é' * 40}\n{'É' * 40}\r") for i in range(5)]  # told apart: not A to Z
    rows += [(200 + i, "four documents share this line, which is one too few") for i in range(4)]
    rows += [(300 + i, "a short line in many documents") for i in range(9)]
    rows += [(400 + i, f"{LONG} of a kind") for i in range(5)]  # nothing is left of most
    rows += [(500, None), (501, ""), (502, "\n\n"), (503, f"{LONG}\n" * 3000)]
    return rows


@pytest.mark.parametrize("batches, fanout", [(1, 3), (4, 3), (7, 2)])
def test_matches_a_plain_count(spark, pages, batches, fanout):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in pages], "doc_id long, text string, kept string, at int")
    found = line_dedup.drop_common_lines(docs.repartition(5), batches=batches, fanout=fanout)
    assert sorted(map(tuple, found.collect())) == expected(pages)


def test_odd_rows(spark):
    boiler = [(i, LONG) for i in range(6)]
    rows = boiler + [boiler[0], (None, LONG), (None, None), (3, f"another text\n{LONG}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = line_dedup.drop_common_lines(docs).collect()
    got = sorted(((r.doc_id, r.kept) for r in found), key=str)
    assert got == sorted(
        [(i, "") for i in range(5)] + [(5, LONG), (0, ""), (None, LONG), (None, ""), (3, "another text")], key=str
    )


def test_empty_table(spark):
    found = line_dedup.drop_common_lines(spark.createDataFrame([], SCHEMA))
    assert found.columns == ["doc_id", "n_lines", "n_dropped", "kept"]
    assert found.count() == 0


def test_stored_runs_are_not_shuffled_again(spark):
    runs = line_dedup.LineRuns(spark)
    lines = spark.range(1000).select(F.col("id").alias("line_1"), F.col("id").alias("line_2"), F.col("id").alias("doc_id"))
    assert runs.add(lines).count() == 1000
    assert runs.add(lines.where("line_1 < 400")).count() == 0
    own, other = (spark.table(name) for name in runs.names)
    joined = own.hint("merge").join(other, line_dedup.LINE, "left_anti")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert runs.common(2).count() == 400
    runs.close()


def test_matches_sql(spark, sf001):
    path = f"{sf001}/documents.parquet"
    found = line_dedup.drop_common_lines(spark.read.parquet(path))
    got = found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256)).collect()
    with duckdb.connect() as con:
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
        assert sorted(map(tuple, got)) == sorted(con.execute(line_dedup.COMMON_LINES_SQL).fetchall())
