"""Mine hard negatives: vectors of another label that score nearly as high as a positive.

Components become whole numbers, and scores are their exact inner products. A
float32 product of matrices is fast but exact only below 2**24, so the matrices
are multiplied modulo several small primes. Those remainders determine the
score (Chinese remainder theorem), however large it is.

Blocks of vectors meet blocks of anchors twice. The first time each anchor finds
its best positives. Their scores set the windows from which the second time
picks the negatives. Each pair of blocks returns a few rows per anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt, prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.storage import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this share (in percent) of its positive, at most all of it.
LEAST_SHARE = 80
BLOCK_ANCHORS = 1024
BLOCK_VECTORS = 4096
# Scores stay below this, so that they and their remainders fit 64 bits.
_MOST = 1 << 55


def _primes(below: int) -> Iterator[int]:
    """Odd primes under ``below``, the largest first."""
    for n in range(below - 1, 2, -1):
        if n % 2 and all(n % d for d in range(3, isqrt(n) + 1, 2)):
            yield n


def moduli(dims: int, largest: int) -> list[int]:
    """Primes that determine every inner product of ``dims`` numbers up to ``largest``.

    Remainders are centred on zero. Each prime is so small that the sum of
    ``dims`` products of them stays below 2**24.
    """
    chosen: list[int] = []
    primes = _primes(2 * isqrt((1 << 24) // max(dims, 1)) + 1)
    while prod(chosen) <= 2 * dims * largest**2:
        chosen.append(next(primes))
    return chosen


def exact_products(a: np.ndarray, b: np.ndarray, primes: list[int]) -> np.ndarray:
    """``a @ b.T`` for whole numbers, put together from its remainders."""
    total = np.zeros((len(a), len(b)), np.int64)
    modulus = 1
    for p in primes:
        half = p // 2
        left = ((a + half) % p - half).astype(np.float32)
        right = ((b + half) % p - half).astype(np.float32)
        remainder = (left @ right.T).astype(np.int64)
        # The next digit in the mixed base of the primes.
        total += modulus * ((remainder - total) % p * pow(modulus, -1, p) % p)
        modulus *= p
    total[total > modulus // 2] -= modulus
    return total


class _Vectors:
    """A block of vectors in order of their ids; shorter ones end in zeros."""

    def __init__(self, rows: pa.StructArray, dims: int) -> None:
        ids, first = np.unique(rows.field("vec_id").to_numpy(), return_index=True)
        rows = rows.take(pa.array(first))
        self.rows = rows
        self.ids = ids
        self.labels = rows.field("label").to_numpy()
        length = pc.list_value_length(rows.field("vector")).to_numpy()
        values = pc.list_flatten(rows.field("vector")).to_numpy()
        self.values = np.zeros((len(ids), dims), np.int64)
        self.values[np.arange(dims) < length[:, None]] = np.floor(values * SCALE)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put up to BLOCK_VECTORS neighbouring rows into one."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_VECTORS):
            part = batch.slice(start, BLOCK_VECTORS).to_struct_array()
            whole = pa.array([0, len(part)], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(whole, part)], ["vectors"])


def _first(at: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` of the rows ``at`` with the highest scores; earlier rows win ties."""
    own = score[at]
    if len(at) > most:
        at = at[own >= np.partition(own, len(at) - most)[len(at) - most]]
    return at[np.argsort(-score[at], kind="stable")][:most]


def _table(columns: dict[str, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(v, pa.int64()) for name, v in columns.items()})


def _scored(
    batches: Iterator[pa.RecordBatch], dims: int, primes: list[int]
) -> Iterator[tuple[_Vectors, _Vectors, np.ndarray]]:
    for batch in batches:
        for vectors, anchors in zip(batch.column("vectors"), batch.column("anchors")):
            block, asked = _Vectors(vectors.values, dims), _Vectors(anchors.values, dims)
            yield block, asked, exact_products(asked.values, block.values, primes)


def _positives(dims: int, primes: list[int], most: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, asked, scores in _scored(batches, dims, primes):
            out: dict[str, list] = {"anchor_id": [], "positive_id": [], "positive_score": []}
            for anchor, label, score in zip(asked.ids.tolist(), asked.labels, scores):
                at = _first(np.flatnonzero((block.labels == label) & (block.ids != anchor)), score, most)
                out["anchor_id"] += [anchor] * len(at)
                out["positive_id"] += block.ids[at].tolist()
                out["positive_score"] += score[at].tolist()
            yield _table(out)

    return find


def _negatives(dims: int, primes: list[int], most: int, share: int) -> Callable:
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, asked, scores in _scored(batches, dims, primes):
            out: dict[str, list] = {name: [] for name in names}
            found = asked.rows.field("positives").to_pylist()
            for anchor, label, score, positives in zip(asked.ids.tolist(), asked.labels, scores, found):
                other = np.flatnonzero(block.labels != label)
                for positive in positives:
                    top = positive["positive_score"]
                    own = score[other]
                    at = _first(other[(own <= top) & (100 * own >= share * top)], score, most)
                    values = [anchor, positive["positive_id"], top]
                    for name, value in zip(names, values):
                        out[name] += [value] * len(at)
                    out["negative_id"] += block.ids[at].tolist()
                    out["negative_score"] += score[at].tolist()
            yield _table(out)

    return find


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id, a label and only finite components."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~bad).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )


def _blocks(anchors: DataFrame) -> DataFrame:
    """Anchors packed into rows of about BLOCK_ANCHORS each."""
    n_blocks = -(-anchors.count() // BLOCK_ANCHORS) or 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("block")
    packed = anchors.groupBy(block).agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
    return stored(packed.drop("block"), "anchor-blocks")


def _ranked(found: DataFrame, group: list[str], score: str, vec_id: str, most: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), vec_id)
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(
    vectors: DataFrame,
    anchors: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_share: int = LEAST_SHARE,
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives below that positive.

    ``vectors`` has vec_id, label and embedding; ``anchors`` is a condition on its
    columns. Each component x counts as floor(256 * x). An anchor's positives are
    the other vectors of its label with the highest scores. A negative has another
    label and between ``least_share`` percent and all of the positive's score.
    Smaller ids win ties.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Rows with a null id or label, or with a null, missing or
    non-finite component, take no part. Shorter vectors end in zeros. Rows that
    repeat an id must repeat its vector and label, and count once. Other columns
    are ignored, and an empty table gives an empty result. A corpus whose scores
    could exceed 2**55 raises a ValueError.
    """
    usable = _usable(vectors)
    size = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    dims, largest = usable.agg(F.max(F.size("vector")), F.max(size)).first()
    dims, largest = dims or 0, int((largest or 0) * SCALE) + 1
    if dims * largest**2 > _MOST:
        raise ValueError(f"components up to {largest / SCALE:g} are too large for exact scores")
    primes = moduli(dims, largest)
    packed = usable.mapInArrow(
        _pack, "vectors array<struct<vec_id: long, label: long, vector: array<double>>>"
    )
    asked = _usable(vectors.where(anchors))
    # Whole blocks meet; what they return is a few rows per anchor.
    near = packed.crossJoin(_blocks(asked)).mapInArrow(
        _positives(dims, primes, positives), "anchor_id long, positive_id long, positive_score long"
    )
    best = stored(
        _ranked(near, ["anchor_id"], "positive_score", "positive_id", positives)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")),
        "positives",
    )
    hard = packed.crossJoin(_blocks(asked.join(best, "vec_id"))).mapInArrow(
        _negatives(dims, primes, negatives, least_share),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    return _ranked(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
