"""Repeated passages and byte strings against a search of every window."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from chatlake.llm import repeats
from chatlake.llm.arrays import SLICE_BYTES
from chatlake.llm.byte_dedup import drop_repeated_bytes
from chatlake.llm.passage_dedup import drop_repeated_passages
from tests.llm.rows import SCHEMA, documents


def _found(frame):
    return {r.doc_id: (r.n_units, r.n_removed, bytes(r.kept)) for r in frame.collect()}


@pytest.mark.parametrize("crowded", [20_000, 2])
def test_later_passages_go(spark, crowded):
    rows = documents()
    seen, expected = set(), {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        left = " ".join(w for w, g in zip(words, gone) if not g)
        expected[doc_id] = (len(words), sum(gone), left.encode())
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert _found(drop_repeated_passages(docs, crowded=crowded)) == expected
    assert sum(removed for _, removed, _ in expected.values()) > 500


@pytest.mark.parametrize("sizes", [{}, {"crowded": 1, "large": 0}])
def test_words_with_equal_hashes_are_told_apart(spark, sizes):
    """Regular strings like these have equal polynomial hashes modulo 2**64."""
    regular = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    swapped = regular.translate(str.maketrans("ab", "ba"))
    words = [f"w{i}" for i in range(19)]
    texts = [" ".join([*words[:9], odd, *words[9:]]) for odd in (regular, swapped, swapped, regular)]
    found = _found(drop_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), **sizes))
    assert [found[i][1] for i in range(4)] == [0, 0, 20, 20]


@pytest.mark.parametrize(("length", "crowded"), [(400, 20_000), (60, 2)])
def test_all_repeated_bytes_go(spark, length, crowded):
    rows = documents()
    places = defaultdict(int)
    encoded = {doc_id: (text or "").encode() for doc_id, text, *_ in rows}
    for data in encoded.values():
        for i in range(len(data) - length + 1):
            places[data[i : i + length]] += 1
    expected = {}
    for doc_id, data in encoded.items():
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if places[data[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        expected[doc_id] = (len(data), sum(gone), bytes(b for b, g in zip(data, gone) if not g))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = drop_repeated_bytes(docs, length, span=min(32, length // 4), crowded=crowded)
    assert _found(found) == expected


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_passages(empty).count() == 0
    assert drop_repeated_bytes(empty).count() == 0
    long = "word " * 30
    rows = [(None, long, *[None] * 5), (1, long, *[None] * 5)]
    found = drop_repeated_bytes(spark.createDataFrame(rows, SCHEMA), 400).collect()
    assert [r.n_removed for r in found] == [0, 0]


@pytest.mark.parametrize("remove", [drop_repeated_passages, drop_repeated_bytes])
def test_no_task_holds_a_large_bucket(spark, remove, monkeypatch):
    docs = spark.createDataFrame(documents(), SCHEMA).repartition(5)
    sizes = {"length": 20, "span": 5} if remove is drop_repeated_passages else {"length": 60, "span": 15}
    expected = _found(remove(docs, **sizes))
    held = spark.sparkContext.accumulator(0)

    def counted(spare):
        def count(part, buckets, *rest):
            held.add(len(part.bytes))
            return spare(part, buckets, *rest)

        return count

    settle = repeats._spared
    monkeypatch.setattr(repeats, "_spared", lambda spare, windows: settle(counted(spare), windows))
    assert _found(remove(docs, **sizes, crowded=1)) == expected
    usual = held.value
    assert _found(remove(docs, **sizes, crowded=1, large=0)) == expected
    assert held.value == usual > 0


def test_small_buckets_are_settled_a_slice_at_a_time():
    sizes = [3] * 1500 + [3000] + [3] * 500  # pieces of each bucket; one has more text than a slice
    buckets = np.repeat(np.arange(len(sizes)), sizes)
    n = len(buckets)
    batch = pa.RecordBatch.from_arrays(
        [pa.array(buckets), pa.array([b"%0400d" % i for i in range(n)]), pa.array([1] * n), pa.array(range(n)), pa.array([0] * n)],
        ["bucket", "piece", "copies", "doc_id", "start"],
    )
    held = []

    def spare_all(part, buckets, copies, doc, start):
        held.append((len(part.bytes), set(buckets.tolist())))
        return np.arange(len(doc)), np.zeros(len(doc), np.int64)

    settle = repeats._spared(spare_all, repeats.Windows(400, 32, words=False))
    found = [doc_id for out in settle(iter([batch.slice(0, 4000), batch.slice(4000)])) for doc_id in out.column("doc_id").to_pylist()]
    assert found == list(range(n))
    assert all(size <= SLICE_BYTES or own == {1500} for size, own in held)
    assert sum(len(own) for _, own in held) == len(sizes)  # no bucket is split
