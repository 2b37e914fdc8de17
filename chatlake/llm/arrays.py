"""Vectorised text helpers that run inside tasks, on one slice of documents at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd base has an inverse modulo 2**64, so a span's hash can be shifted back
# to the origin and compared with the hash of any other span.
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
SLICE_BYTES = 1 << 19


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(max(n, 1), base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_usual_powers = lru_cache(maxsize=4)(partial(_powers, n=2 * SLICE_BYTES))


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of ``base`` modulo 2**64; those for usual slices are kept."""
    return _usual_powers(base)[: max(n, 1)] if n <= 2 * SLICE_BYTES else _powers(base, n)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that their order is random."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0x7FB5D329728EA185)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


class PrefixHash:
    """Polynomial hashes of any span of a sequence, from its prefix sums."""

    def __init__(self, values: np.ndarray, base: int = _BASE) -> None:
        n = len(values) + 1
        self.back = powers(pow(base, -1, 1 << 64), n)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(base, n)[:-1], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.back[starts]

    def grams(self, width: int) -> np.ndarray:
        """The hash of every span of ``width`` values."""
        n = len(self.sums) - width
        return (self.sums[width:] - self.sums[:n]) * self.back[:n] if n > 0 else self.sums[:0]


def sliding(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    if len(values) < width:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def slices(
    batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into runs of documents of about ``most`` bytes, with encoded texts.

    A longer text is a slice of its own. Null texts become empty.
    """
    for batch in batches:
        at = batch.schema.get_field_index(text)
        column = batch.column(at).cast(pa.binary())
        start, size, texts = 0, 0, []
        for i in range(batch.num_rows):
            value = column[i].as_py() or b""
            if texts and size + len(value) > most:
                yield batch.slice(start, i - start), texts
                start, size, texts = i, 0, []
            texts.append(value)
            size += len(value)
        if texts:
            yield batch.slice(start), texts


def word_bounds(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Join texts by a space and find the words.

    Returns the joined bytes, the words' starts and ends in them, and the
    position in the word list at which each text begins (one more than texts).
    """
    joined = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    inside = np.concatenate(([False], ~_SPACE[joined]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    text_starts = np.cumsum([0, *[len(t) + 1 for t in texts]])
    return joined, starts, ends, np.searchsorted(starts, text_starts)


def whole_groups(
    batches: Iterator[pa.RecordBatch], key: str, least: int = 5000
) -> Iterator[pa.Table]:
    """Regroup rows sorted by ``key`` so that no group is split between tables."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < least:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        first = int(np.argmax(keys == keys[-1]))  # where the last group begins in this batch
        if first == 0 and len(held) > 1 and held[-2].column(key)[-1].as_py() == keys[0]:
            continue  # the group began earlier and goes on
        if first == 0 and len(held) == 1:
            continue
        yield pa.Table.from_batches([*held[:-1], batch.slice(0, first)])
        held, rows = [batch.slice(first)], batch.num_rows - first
    if held:
        yield pa.Table.from_batches(held)


def split_groups(
    tables: Iterator[pa.Table], key: str, text: str, most: int = SLICE_BYTES
) -> Iterator[pa.Table]:
    """Cut tables sorted by ``key`` between groups, so that each has at most ``most`` bytes of ``text``.

    A group with more text is a table of its own.
    """
    for table in tables:
        keys = table.column(key).to_numpy()
        bounds = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
        lengths = pc.binary_length(table.column(text)).to_numpy()
        before = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))[bounds]
        at = 0
        while at < len(bounds) - 1:
            to = max(at + 1, int(np.searchsorted(before, before[at] + most, side="right")) - 1)
            yield table.slice(bounds[at], bounds[to] - bounds[at])
            at = to
