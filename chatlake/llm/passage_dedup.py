"""Remove word passages that already occurred earlier in the corpus."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from chatlake.llm.repeats import CROWDED, LARGE_BUCKET, Slice, Windows, remove_repeats

WORDS = 20
MINIMISER_WORDS = 5


def _first_windows(
    part: Slice, buckets: np.ndarray, copies: np.ndarray, doc: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort windows by two 64-bit hashes, then by place; spare the first of equal words."""
    at = np.flatnonzero(part.whole)
    piece = part.documents(at)
    offset = at - part.bounds[piece]
    one, two = part.contents(at)
    order = np.lexsort((start[piece] + offset, doc[piece], two, one))
    first = np.ones(len(order), bool)
    first[1:] = (one[order[1:]] != one[order[:-1]]) | (two[order[1:]] != two[order[:-1]])
    heads = np.flatnonzero(first)
    later = np.flatnonzero(~first)
    head = heads[np.searchsorted(heads, later) - 1]
    # Equal hashes are not proof: other words under the same hash are a first of their own.
    seen: set[tuple[int, bytes]] = set()
    for i, own, group, text in zip(
        later.tolist(), part.texts(at[order[later]]), head.tolist(), part.texts(at[order[head]])
    ):
        if own != text and (group, own) not in seen:
            seen.add((group, own))
            first[i] = True
    chosen = order[first]
    return piece[chosen], offset[chosen]


def drop_repeated_passages(
    docs: DataFrame,
    length: int = WORDS,
    span: int = MINIMISER_WORDS,
    crowded: int = CROWDED,
    large: int = LARGE_BUCKET,
) -> DataFrame:
    """Remove each word inside a window of ``length`` words that starts earlier too.

    Earlier means a smaller doc_id, or an earlier start in the same document.
    See ``repeats.remove_repeats`` for the columns and the odd cases; ``kept``
    holds the remaining words joined by one space.
    """
    windows = Windows(length, span, words=True)
    return remove_repeats(docs, windows, _first_windows, True, crowded, large)
