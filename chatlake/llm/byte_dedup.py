"""Remove long byte strings that occur more than once in the corpus.

Within a bucket, windows are suffixes that are sorted by a merge sort. Prefix
hashes and binary search find how far two suffixes agree, so a comparison costs
a logarithmic number of steps. Neighbours that agree over a whole window are
then compared byte by byte.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from chatlake.llm.repeats import CROWDED, LARGE_BUCKET, Slice, Windows, remove_repeats

BYTES = 400
MINIMISER_BYTES = 32


class _Suffixes:
    def __init__(self, part: Slice) -> None:
        self.text, self.hashes, self.length = part.bytes, part.hashes, part.windows.length
        self.whole = self.hashes.grams(self.length)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bytes on which suffixes at ``a`` and ``b`` agree, up to a window's length."""
        common = np.full(len(a), self.length)
        differ = np.flatnonzero(self.whole[a] != self.whole[b])
        a, b = a[differ], b[differ]
        agreed = np.zeros(len(a), np.int64)
        step = 1 << (self.length.bit_length() - 1)
        while step and len(a):
            x, y = a + agreed, b + agreed
            fits = agreed + step < self.length
            to = np.where(fits, step, 0)
            same = self.hashes.spans(x, x + to) == self.hashes.spans(y, y + to)
            agreed += np.where(same, to, 0)
            step >>= 1
        common[differ] = agreed
        return common

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        agreed = self.common(a, b)
        whole = agreed >= self.length
        last = np.minimum(agreed, self.length - 1)
        return np.where(whole, or_equal, self.text[a + last] < self.text[b + last])


def _sort_groups(at: np.ndarray, first: np.ndarray, size: np.ndarray, text: _Suffixes) -> np.ndarray:
    """Merge-sort the suffixes ``at`` within their groups, all groups at once.

    ``first`` and ``size`` give each element's group. An element's place in a
    merged run is its own rank plus the number of the other run's elements
    before it, found by binary search.
    """
    width = 1
    rank = np.arange(len(at)) - first
    while width < size.max(initial=0):
        run = rank // width
        other = run ^ 1
        low = np.minimum(other * width, size)
        high = np.minimum(low + width, size)
        left, right = low.copy(), high.copy()
        open_ = np.flatnonzero(left < right)
        while len(open_):
            middle = (left[open_] + right[open_]) // 2
            goes_first = text.before(
                at[first[open_] + middle], at[open_], (run[open_] & 1).astype(bool)
            )
            left[open_] = np.where(goes_first, middle + 1, left[open_])
            right[open_] = np.where(goes_first, right[open_], middle)
            open_ = open_[left[open_] < right[open_]]
        place = first + np.minimum(run, other) * width + (rank - run * width) + (left - low)
        merged = np.empty_like(at)
        merged[place] = at
        at, width = merged, width * 2
    return at


def _equal(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the windows at ``a`` and ``b`` hold the same bytes.

    Pairs that continue each other overlap in all but one byte, so each such run
    is compared as one long string; only a run that differs is taken apart.
    """
    order = np.lexsort((a, b - a))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (np.diff(a) != 1) | (np.diff(b) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(a)) - 1
    equal = np.ones(len(a), bool)
    data = text.tobytes()
    for i, j in zip(first.tolist(), last.tolist()):
        if data[a[i] : a[j] + length] != data[b[i] : b[j] + length]:
            equal[i : j + 1] = [
                data[x : x + length] == data[y : y + length]
                for x, y in zip(a[i : j + 1].tolist(), b[i : j + 1].tolist())
            ]
    found = np.empty(len(a), bool)
    found[order] = equal
    return found


def _only_windows(
    part: Slice, buckets: np.ndarray, copies: np.ndarray, doc: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Spare the windows that occur once."""
    every = np.flatnonzero(part.whole)
    if not len(every):
        return every, every
    text = _Suffixes(part)
    # Suffixes are sorted within groups that begin alike; one alone in its group has no equal.
    begin = part.hashes.spans(every, every + text.length // 2)
    order = np.argsort(begin, kind="stable")
    at, begin = every[order], begin[order]
    alike = np.zeros(len(at), bool)
    alike[1:] = begin[1:] == begin[:-1]
    alike[:-1] |= alike[1:]
    at, begin = at[alike], begin[alike]
    repeated = np.zeros(len(part.whole), bool)
    if len(at):
        heads = np.flatnonzero(np.concatenate(([True], begin[1:] != begin[:-1])))
        sizes = np.diff(np.append(heads, len(at)))
        first = np.repeat(heads, sizes)
        ordered = _sort_groups(at, first, np.repeat(sizes, sizes), text)
        pair = np.flatnonzero(first[1:] == first[:-1])
        pair = pair[text.common(ordered[pair], ordered[pair + 1]) >= text.length]
        equal = _equal(part.bytes, ordered[pair], ordered[pair + 1], text.length)
        repeated[ordered[pair[equal]]] = True
        repeated[ordered[pair[equal] + 1]] = True
        for head in set(first[pair[~equal]].tolist()):  # a hash collision: count by content
            seen: dict[bytes, int] = {}
            for spot in ordered[first == head].tolist():
                other = seen.setdefault(part.bytes[spot : spot + text.length].tobytes(), spot)
                if other != spot:
                    repeated[[other, spot]] = True
    at = np.flatnonzero(part.whole & ~repeated)
    piece = part.documents(at)
    once = copies[piece] == 1
    return piece[once], (at - part.bounds[piece])[once]


def drop_repeated_bytes(
    docs: DataFrame,
    length: int = BYTES,
    span: int = MINIMISER_BYTES,
    crowded: int = CROWDED,
    large: int = LARGE_BUCKET,
) -> DataFrame:
    """Remove each byte inside a string of ``length`` bytes that occurs elsewhere too.

    All occurrences go, also those in one document and those that overlap. See
    ``repeats.remove_repeats`` for the columns and the odd cases; ``kept`` may
    end or begin inside a character, since texts are cut between bytes.
    """
    windows = Windows(length, span, words=False)
    return remove_repeats(docs, windows, _only_windows, False, crowded, large)
