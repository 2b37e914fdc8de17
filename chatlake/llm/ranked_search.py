"""Ranked search over an index whose documents are grouped by length.

A document's score for a term depends on its normaliser, a whole number that
grows with its length, and on how often it holds the term. Documents with equal
normalisers form a stratum. Inside a stratum a term's postings are grouped by
that frequency, so the score of a group is computed once, not once a document.

1. ``build_index`` counts terms, deals documents to strata and writes each
   stratum as rows of bounded size.
2. ``search`` bounds what each row can add to each query: every term at its
   highest frequency there. Each query visits the rows with its highest bounds
   first, then only those that can still reach its last place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.arrays import slices
from chatlake.llm.storage import stored

TOP = 20
# An index row holds about this many (document, term) pairs of one stratum.
ROW_POSTINGS = 1 << 19
# Queries that one task scores together.
BLOCK_QUERIES = 500
# Rows that each query visits to learn a score its last place must reach.
FIRST_VISITS = 2

_COUNTED = "id long, n_terms long, terms string, counts array<int>"
_INDEX = (
    "norm long, part long, doc_ids array<long>, terms array<string>, term_docs array<int>,"
    " group_term array<int>, group_count array<int>, group_docs array<int>, hits array<int>"
)


def _term_bytes() -> bytes:
    """Keeps digits, lower-case letters and all bytes above 127; the rest separates terms."""
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for letter in b"0123456789abcdefghijklmnopqrstuvwxyz":
        table[letter] = letter
    for letter in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ":
        table[letter] = letter + 32
    return bytes(table)


_TERM_BYTES = _term_bytes()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in slices(batches):
        total, terms, counts = [], [], []
        for text in texts:
            found = Counter(text.translate(_TERM_BYTES).split())
            total.append(found.total())
            terms.append(b" ".join(found))
            counts.append(np.fromiter(found.values(), np.int32, len(found)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(total), pa.array(terms, pa.string()), pa.array(counts, pa.list_(pa.int32()))],
            ["id", "n_terms", "terms", "counts"],
        )


def _counted(rows: DataFrame, id_column: str) -> DataFrame:
    """Per row with an id, its distinct terms joined by spaces, and how often each occurs."""
    named = rows.where(F.col(id_column).isNotNull())
    texts = named.select(F.col(id_column).cast("long").alias("id"), "text")
    return texts.mapInArrow(_count_terms, _COUNTED).where("n_terms > 0")


@dataclass(frozen=True)
class Index:
    """The strata, with the number of documents that have terms."""

    rows: DataFrame
    n_docs: int


def _invert(key: tuple, table: pa.Table) -> pa.Table:
    """Turn the documents of an index row into postings, by term and frequency."""
    table = table.combine_chunks().sort_by("id")
    terms = pa.array(b" ".join(t.encode() for t in table.column("terms").to_pylist()).split(), pa.string())
    coded = terms.dictionary_encode()
    term = coded.indices.to_numpy()
    lengths = pc.list_value_length(table.column("counts")).to_numpy()
    count = pc.list_flatten(table.column("counts")).to_numpy()
    doc = np.repeat(np.arange(table.num_rows, dtype=np.int32), lengths)
    order = np.lexsort((count, term))
    term, count = term[order], count[order]
    new = np.concatenate(([True], (term[1:] != term[:-1]) | (count[1:] != count[:-1])))
    first = np.flatnonzero(new)
    lists = {
        "doc_ids": table.column("id").to_numpy(),
        "terms": coded.dictionary,
        "term_docs": np.bincount(term).astype(np.int32),
        "group_term": term[first],
        "group_count": count[first],
        "group_docs": np.diff(np.append(first, len(term))).astype(np.int32),
        "hits": doc[order],
    }
    row = {"norm": pa.array([key[0].as_py()]), "part": pa.array([key[1].as_py()])}
    for name, values in lists.items():
        row[name] = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))
    return pa.table(row)


def build_index(docs: DataFrame, row_postings: int = ROW_POSTINGS) -> Index:
    """Index the whole texts of ``docs`` (doc_id, text).

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII; A to Z become lower case. Documents without an id or a term are left
    out; rows that share an id are documents of their own.
    """
    counted = stored(_counted(docs, "doc_id"), "term-counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.sum("n_terms")).first()
    norm = F.expr(f"75 + (25 * n_terms * {n_docs}L) div {n_terms or 1}L")
    strata = counted.withColumn("norm", norm)
    parts = stored(
        strata.groupBy("norm").agg(F.ceil(F.sum(F.size("counts")) / row_postings).alias("parts")), "strata"
    )
    dealt = strata.join(parts, "norm").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    rows = dealt.groupBy("norm", "part").applyInArrow(_invert, _INDEX)
    return Index(stored(rows, "length-strata"), n_docs)


def _weighted_queries(index: Index, queries: DataFrame) -> DataFrame:
    """Per query, its indexed terms, each weighted by its rarity and its repeats."""
    counted = _counted(queries.select("item_id", "text").distinct(), "item_id")
    asked = stored(
        counted.select("id", F.explode(F.arrays_zip(F.split("terms", " ").alias("term"), "counts")).alias("t"))
        .groupBy("id", F.col("t.term").alias("term"))
        .agg(F.sum("t.counts").alias("repeats")),
        "query-terms",
    )
    held = index.rows.select(F.explode(F.arrays_zip("terms", "term_docs")).alias("t"))
    frequency = (
        held.select(F.col("t.terms").alias("term"), F.col("t.term_docs").alias("n"))
        .join(asked.select("term").distinct(), "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
    )
    rarity = F.floor(1000 * F.log(F.lit(2.0 * index.n_docs + 2) / (2 * F.col("n") + 1)))
    weighted = asked.join(frequency, "term").withColumn("weight", rarity * F.col("repeats"))
    return stored(
        weighted.groupBy("id").agg(F.collect_list(F.struct("term", "weight")).alias("terms")), "queries"
    )


def _blocks(weighted: DataFrame, floors: DataFrame | None = None) -> DataFrame:
    """Queries packed into rows, with the score that a result must reach."""
    n_blocks = -(-weighted.count() // BLOCK_QUERIES) or 1
    if floors is None:
        asked = weighted.withColumn("floor", F.lit(1).cast("long"))
    else:
        asked = weighted.join(floors, "id", "left").fillna({"floor": 1})
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block")
    return stored(
        asked.groupBy(block).agg(F.collect_list(F.struct("id", "floor", "terms")).alias("queries")), "query-blocks"
    )


class _Block:
    """Queries as arrays: query i has the terms from ``start[i]`` to ``start[i + 1]``."""

    def __init__(self, queries: pa.StructArray) -> None:
        terms = queries.field("terms")
        self.ids = queries.field("id").to_numpy()
        self.floor = queries.field("floor").to_numpy()
        self.start = np.concatenate(([0], np.cumsum(pc.list_value_length(terms).to_numpy())))
        self.terms = pc.list_flatten(terms).field("term")
        self.weight = pc.list_flatten(terms).field("weight").to_numpy()


class _Row:
    """An index row, seen by the queries of a block."""

    def __init__(self, batch: pa.RecordBatch, i: int, block: _Block) -> None:
        self.block = block
        norm = batch.column("norm")[i].as_py()
        terms = batch.column("terms")[i].values
        count = batch.column("group_count")[i].values.to_numpy().astype(np.int64)
        group_term = batch.column("group_term")[i].values.to_numpy()
        # One impact for all documents of the stratum that hold a term equally often.
        self.impact = (1_000_000_000 * count) // (1000 * count + 12 * norm)
        known = pc.index_in(block.terms, value_set=terms)
        self.asked = np.flatnonzero(known.is_valid().to_numpy(zero_copy_only=False))
        self.term = known.drop_null().to_numpy()
        self.first_group = np.searchsorted(group_term, np.arange(len(terms) + 1))
        self.start = np.searchsorted(self.asked, block.start)

    def bounds(self) -> np.ndarray:
        """The highest score that a document here could have, for each query."""
        most = self.impact[self.first_group[self.term + 1] - 1] * self.block.weight[self.asked]
        return np.diff(np.concatenate(([0], np.cumsum(most)))[self.start])

    def scores(self, batch: pa.RecordBatch, i: int, chosen: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each chosen query with the scores of all documents here."""
        sizes = batch.column("group_docs")[i].values.to_numpy()
        hits = batch.column("hits")[i].values.to_numpy()
        impact = np.repeat(self.impact, sizes)
        first_hit = np.concatenate(([0], np.cumsum(sizes)))[self.first_group]
        low, high = first_hit[self.term], first_hit[self.term + 1]
        weight = self.block.weight[self.asked]
        for query in chosen.tolist():
            total = np.zeros(len(batch.column("doc_ids")[i].values), np.int64)
            for t in range(self.start[query], self.start[query + 1]):
                total[hits[low[t] : high[t]]] += weight[t] * impact[low[t] : high[t]]
            yield query, total


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, _Row]]:
    for batch in batches:
        blocks: dict[int, _Block] = {}
        for i, number in enumerate(batch.column("block").to_pylist()):
            if number not in blocks:
                blocks[number] = _Block(batch.column("queries")[i].values)
            yield batch, i, _Row(batch, i, blocks[number])


def _row_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, i, row in _rows(batches):
        bounds = row.bounds()
        at = np.flatnonzero(bounds > 0)
        norm, part = batch.column("norm")[i].as_py(), batch.column("part")[i].as_py()
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(row.block.ids[at]),
                pa.array(np.full(len(at), norm)),
                pa.array(np.full(len(at), part)),
                pa.array(bounds[at]),
            ],
            ["id", "norm", "part", "bound"],
        )


def _best(top: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i, row in _rows(batches):
            doc_ids = batch.column("doc_ids")[i].values.to_numpy()
            chosen = np.flatnonzero(row.bounds() >= row.block.floor)
            for query, score in row.scores(batch, i, chosen):
                at = np.flatnonzero(score >= row.block.floor[query])
                if len(at) > top:
                    least = np.partition(score[at], len(at) - top)[len(at) - top]
                    at = at[score[at] >= least]
                at = at[np.lexsort((doc_ids[at], -score[at]))][:top]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), row.block.ids[query])), pa.array(doc_ids[at]), pa.array(score[at])],
                    ["id", "doc_id", "score"],
                )

    return rank


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(index: Index, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each query (item_id, text).

    Returns item_id, rank (from 1), doc_id and score. Documents with equal scores
    are ranked by doc_id. Queries without an id, without text or without a term
    that the index knows give no rows; repeated queries count once, and
    different texts under one id are one query. Other columns are ignored.
    """
    weighted = _weighted_queries(index, queries)
    blocks = _blocks(weighted)
    # A few packed queries meet every index row; single documents are never paired.
    bounds = index.rows.drop("doc_ids", "hits", "group_docs").crossJoin(blocks).mapInArrow(
        _row_bounds, "id long, norm long, part long, bound long"
    )
    order = Window.partitionBy("id").orderBy(F.desc("bound"), "norm", "part")
    promising = stored(
        bounds.withColumn("visit", F.row_number().over(order))
        .where(F.col("visit") <= FIRST_VISITS)
        .select("norm", "part")
        .distinct(),
        "first-visits",
    )
    result = "id long, doc_id long, score long"
    early = index.rows.join(promising, ["norm", "part"], "left_semi").crossJoin(blocks)
    first = stored(_ranked(early.mapInArrow(_best(top), result), top).drop("rank"), "first-results")
    floors = first.groupBy("id").agg(F.count("*").alias("n"), F.min("score").alias("floor")).where(F.col("n") == top)
    late = index.rows.join(promising, ["norm", "part"], "left_anti").crossJoin(_blocks(weighted, floors.drop("n")))
    found = first.unionByName(late.mapInArrow(_best(top), result))
    return _ranked(found, top).select(F.col("id").alias("item_id"), "rank", "doc_id", "score")
