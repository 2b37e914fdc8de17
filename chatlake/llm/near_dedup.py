"""Group near-duplicate documents by the Hamming distance of their SimHashes.

Two 64-bit fingerprints that differ in at most three bits agree in at least five
of their eight bytes. An inverted index over byte positions finds them: with
five agreeing positions, one half of the fingerprint has at least three, so the
postings are keyed by three positions of one half. Within a posting, the
agreeing bytes of each pair are counted, pairs that reach the guaranteed number
are kept, and their bits are compared.

Postings return only as many links as it takes to connect their members, so the
result grows with the number of documents, not of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chatlake.llm.arrays import slices, whole_groups
from chatlake.llm.components import components
from chatlake.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
_BYTES = 8
_hash = partial(xxh64_intdigest, seed=42)
_PLACES = np.arange(_BYTES) * 256
_BITS_OF = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(int)
# Postings above this size are split by two more byte positions.
LARGE_POSTING = 1024


def _fingerprint(words: list[bytes], length: int) -> int:
    """The bits that more than half of the shingles' hashes have set."""
    if len(words) > length:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(length)]))
    else:
        shingles = [b" ".join(words)] if words else []
    octets = np.fromiter(map(_hash, shingles), "<u8").view(np.uint8).reshape(-1, _BYTES)
    # How often each position holds each byte value gives the votes for its bits.
    counts = np.bincount((octets + _PLACES).ravel(), minlength=256 * _BYTES).reshape(_BYTES, 256)
    votes = counts @ _BITS_OF
    return int.from_bytes(np.packbits(votes * 2 > len(octets), bitorder="little").tobytes(), "little")


def shingle_fingerprints(docs: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the SimHash of the text's word shingles, repeats included."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            # Splitting and lower-casing bytes touches ASCII alone.
            prints = [_fingerprint(text.lower().split(), length) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"],
            )

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, fingerprint long")


def _find(parent: np.ndarray, node: int) -> int:
    while parent[node] != node:
        parent[node] = parent[parent[node]]
        node = parent[node]
    return node


def _link(keys: np.ndarray, prints: np.ndarray, rows: np.ndarray, parent: np.ndarray, bits: int) -> None:
    """Join the sets of ``rows`` with equal neighbouring ``keys`` and close prints."""
    for lag in range(1, len(rows)):
        near = np.flatnonzero(keys[lag:] == keys[:-lag])
        if not len(near):
            return
        differ = prints[rows[near]] ^ prints[rows[near + lag]]
        agreeing = (differ.view(np.uint8).reshape(-1, _BYTES) == 0).sum(axis=1)
        near, differ = near[agreeing >= _BYTES - bits], differ[agreeing >= _BYTES - bits]
        near = near[np.bitwise_count(differ) <= bits]
        for a, b in zip(rows[near].tolist(), rows[near + lag].tolist()):
            a, b = _find(parent, a), _find(parent, b)
            if a != b:
                parent[max(a, b)] = min(a, b)


def _posting_links(bits: int, large: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "posting"):
            keys = table.column("posting").to_numpy()
            prints = np.ascontiguousarray(table.column("fingerprint").to_numpy()).view(np.uint64)
            ids = table.column("node").to_numpy()
            parent = np.arange(len(keys))
            heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            sizes = np.diff(np.append(heads, len(keys)))
            rows = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= large), sizes))
            _link(keys[rows], prints, rows, parent, bits)
            for head, size in zip(heads[sizes > large], sizes[sizes > large]):
                rows = np.arange(head, head + size)
                octets = prints[rows].view(np.uint8).reshape(-1, _BYTES).astype(np.int64)
                open_ = np.flatnonzero((octets != octets[0]).any(axis=0))
                closed = _BYTES - len(open_)
                more = min(max(_BYTES - bits - closed, 0), 2)
                for chosen in combinations(open_, more):
                    sub = sum((octets[:, c] << (8 * k) for k, c in enumerate(chosen)), octets[:, 0] * 0)
                    order = np.argsort(sub, kind="stable")
                    _link(sub[order], prints, rows[order], parent, bits)
            roots = np.array([_find(parent, i) for i in range(len(parent))], np.int64)
            linked = np.flatnonzero(roots != np.arange(len(parent)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[roots[linked]]), pa.array(ids[linked])], ["a", "b"]
            )

    return link


def _postings(value: Column) -> Column:
    """Keys of three byte positions each, all from one half of the fingerprint."""
    half = _BYTES // 2
    triples = [t for low in (0, half) for t in combinations(range(low, low + half), 3)]
    keys = []
    for n, triple in enumerate(triples):
        key = F.lit(n).cast("long")
        for position in triple:
            octet = F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))
            key = F.shiftleft(key, 8).bitwiseOR(octet)
        keys.append(key)
    return F.array(*keys)


def near_duplicates(
    docs: DataFrame,
    length: int = SHINGLE_WORDS,
    bits: int = MAX_BITS,
    large: int = LARGE_POSTING,
) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id that links reach.

    Texts are compared by SimHashes of shingles of ``length`` words; up to
    ``bits`` (at most 3) differing bits make a link. Texts without words have
    fingerprint 0 and link to each other. Rows that repeat a doc_id are treated
    alike if their texts agree; a null id is a document of its own that joins
    no component (its component_id is null). Other columns are ignored.
    """
    if not 0 <= bits <= 3:
        raise ValueError("the byte-position index finds up to 3 differing bits")
    prints = stored(shingle_fingerprints(docs, length), "fingerprints")
    groups = stored(
        prints.where(F.col("doc_id").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node")),
        "fingerprint-groups",
    )
    links = (
        groups.select("fingerprint", "node", F.explode(_postings(F.col("fingerprint"))).alias("posting"))
        .repartition("posting")
        .sortWithinPartitions("posting", "fingerprint")
        .mapInArrow(_posting_links(bits, large), "a long, b long")
    )
    found = groups.join(components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(found, "fingerprint", "left").select(
        "doc_id",
        "fingerprint",
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, length: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """Keep the document with the smallest id of each group, with its columns.

    Of rows that repeat a doc_id, all stay if that document stays; rows without
    an id stay.
    """
    found = near_duplicates(docs, length, bits)
    dropped = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
