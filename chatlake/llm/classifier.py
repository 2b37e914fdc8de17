"""Score document quality with a factorisation machine.

Features are hashed words, statistics of the text's structure and its size.
Each feature has a weight and a short vector; two features interact by the
product of their vectors. The sum over all pairs equals half the square of the
sum minus the sum of the squares, so a text is scored in linear time.

The model is fitted on a bounded sample of labelled documents and broadcast
(2**16 features of 9 numbers, about 2 MB). Scoring covers every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.arrays import PrefixHash, mix, slices, word_bounds

HASH_BITS = 16
FACTORS = 8
# Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 8000
EPOCHS = 12
BATCH_ROWS = 64
_BINS = 24
_ALPHABET = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "mark": b"!?",
    "stop": b".,;:",
    "symbol": b"#*$%&|<>{}[]=_~^@\\/",
    "line": b"\n",
}


@dataclass
class Model:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def _statistics(texts: list[bytes], joined, starts, ends, bounds, hashes) -> np.ndarray:
    """Rates between 0 and 1 and log sizes that describe each text's structure."""
    begins = np.cumsum([0, *[len(t) + 1 for t in texts]])
    sizes = np.maximum([len(t) for t in texts], 1)
    columns = []
    for letters in _ALPHABET.values():
        wanted = np.zeros(256, bool)
        wanted[list(letters)] = True
        columns.append(np.add.reduceat(wanted[joined].astype(np.int64), begins[:-1]) / sizes)
    n_words = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), n_words)
    order = np.lexsort((hashes, owner))
    again = (hashes[order[1:]] == hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    repeats = np.bincount(owner[order[1:]][again], minlength=len(texts))
    doubled = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    echoes = np.bincount(owner[1:][doubled], minlength=len(texts))
    letters = np.bincount(owner, weights=ends - starts, minlength=len(texts))
    words = np.maximum(n_words, 1)
    columns += [repeats / words, echoes / words]
    columns += [np.minimum(letters / words / 40, 1), np.minimum(np.log1p(n_words) / 16, 1)]
    return np.sqrt(np.clip(np.stack(columns, 1), 0, 1))


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, their values, and where each text's features begin."""
    joined, starts, ends, bounds = word_bounds(texts)
    hashes = mix(PrefixHash(joined).spans(starts, ends))
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    rates = _statistics(texts, joined, starts, ends, bounds, hashes)
    n = rates.shape[1] * _BINS
    room = np.uint64((1 << HASH_BITS) - n)
    words = np.unique((owner.astype(np.int64) << HASH_BITS) | (hashes % room).astype(np.int64))
    distinct = np.bincount(words >> HASH_BITS, minlength=len(texts))
    binned = np.minimum((rates * _BINS).astype(np.int64), _BINS - 1) + np.arange(rates.shape[1]) * _BINS
    binned += int(room)
    texts_of = np.repeat(np.arange(len(texts)), rates.shape[1])
    number = np.concatenate((words & ((1 << HASH_BITS) - 1), binned.ravel()))
    value = np.concatenate(
        (1 / np.sqrt(distinct[words >> HASH_BITS]), np.full(binned.size, rates.shape[1] ** -0.5))
    )
    text = np.concatenate((words >> HASH_BITS, texts_of))
    order = np.argsort(text, kind="stable")
    begins = np.searchsorted(text[order], np.arange(len(texts) + 1))
    return number[order], value[order].astype(np.float32), begins


def scores(model: Model, number: np.ndarray, value: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Log odds. Every text has features, since its structure always counts."""
    parts = model.vectors[number] * value[:, None]
    total = np.add.reduceat(parts, begins[:-1], axis=0)
    squares = np.add.reduceat((parts * parts).sum(axis=1), begins[:-1])
    linear = np.add.reduceat(model.weights[number] * value, begins[:-1])
    return model.bias + linear + 0.5 * ((total * total).sum(axis=1) - squares)


def train(
    number: np.ndarray, value: np.ndarray, begins: np.ndarray, labels: np.ndarray, seed: int = 42
) -> Model:
    """Fit by mini-batches with per-feature step sizes and a logistic loss."""
    rng = np.random.default_rng(seed)
    size = 1 << HASH_BITS
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    model = Model(
        float(np.log(share / (1 - share))),
        np.zeros(size, np.float32),
        rng.normal(0, 0.05, (size, FACTORS)).astype(np.float32),
    )
    seen = np.full((size, FACTORS + 1), 1e-6, np.float32)
    for _ in range(EPOCHS if len(labels) else 0):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), BATCH_ROWS):
            rows = order[at : at + BATCH_ROWS]
            sizes = begins[rows + 1] - begins[rows]
            own = np.concatenate(([0], np.cumsum(sizes)))
            pick = np.repeat(begins[rows] - own[:-1], sizes) + np.arange(own[-1])
            n, x = number[pick], value[pick]
            odds = scores(model, n, x, own)
            error = (1 / (1 + np.exp(-odds)) - labels[rows]) / len(rows)
            pull = (np.repeat(error, sizes) * x).astype(np.float32)
            parts = model.vectors[n] * x[:, None]
            total = np.repeat(np.add.reduceat(parts, own[:-1], axis=0), sizes, axis=0)
            steps = np.column_stack((pull, pull[:, None] * (total - parts)))
            used, place = np.unique(n, return_inverse=True)
            gradient = np.stack(
                [np.bincount(place, weights=steps[:, k], minlength=len(used)) for k in range(FACTORS + 1)], 1
            ).astype(np.float32)
            seen[used] += gradient**2
            gradient *= 0.1 / np.sqrt(seen[used])
            model.weights[used] -= gradient[:, 0]
            model.vectors[used] -= gradient[:, 1:]
            model.bias -= 0.1 * float(error.sum())
    return model


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and label (0 or 1); other labels and null ids are left
    out. Without any usable row the model scores every text alike.
    """
    chosen = (
        labels.where("label IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            number, value, begins = features(texts)
            offsets = pa.array(begins.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("label").cast(pa.int32()),
                    pa.ListArray.from_arrays(offsets, pa.array(number.astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(value)),
                ],
                ["doc_id", "label", "number", "value"],
            )

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    table = (
        sample.mapInArrow(measure, "doc_id long, label int, number array<int>, value array<float>")
        .toArrow()
        .sort_by("doc_id")
        .combine_chunks()
    )
    if not table.num_rows:
        nothing = np.zeros(0, np.int64)
        return train(nothing, nothing, np.zeros(1, np.int64), nothing)
    number = table.column("number").combine_chunks()
    begins = np.concatenate(([0], np.cumsum(number.value_lengths().to_numpy())))
    return train(
        number.flatten().to_numpy().astype(np.int64),
        table.column("value").combine_chunks().flatten().to_numpy(),
        begins,
        table.column("label").to_numpy().astype(np.float64),
    )


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score, the probability of label 1, for every row.

    Null texts count as empty; repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            odds = scores(shared.value, *features(texts)).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-odds)))], ["doc_id", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id long, score double")
