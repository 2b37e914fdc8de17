"""Ranked search returns exactly what scoring every document would."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from chatlake.llm import ranked_search
from tests.llm.rows import SCHEMA, documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def expected(docs: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    held = {doc_id: Counter(terms(text)) for doc_id, text in docs if terms(text)}
    n_docs, n_terms = len(held), sum(c.total() for c in held.values())
    frequency = Counter(t for c in held.values() for t in c)
    out = []
    for item, text in queries:
        scores = []
        for doc_id, count in held.items():
            norm = 75 + 25 * count.total() * n_docs // n_terms
            score = 0
            for t in terms(text):
                if t in count:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
                    score += weight * (1000000000 * count[t] // (1000 * count[t] + 12 * norm))
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    return [(row[0], row[1]) for row in documents(90)] + [(5000, "one word " * 20000), (5001, "Ünïcode 漢字 x_y")]


@pytest.fixture(scope="module")
def asked(texts) -> list[tuple]:
    long = [t for _, t in texts if t and len(t) > 50]
    return [(i, text[20:300]) for i, text in enumerate(long[:40])] + [
        (100, "one one ONE word"), (101, "漢字, x Y"), (102, None), (103, ""), (104, "absentword"), (105, "tick"),
    ]


@pytest.mark.parametrize("row_postings, visits", [(1 << 19, 2), (200, 1), (50, 3)])
def test_matches_scoring_every_document(spark, texts, asked, monkeypatch, row_postings, visits):
    monkeypatch.setattr(ranked_search, "FIRST_VISITS", visits)
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 7)
    docs = spark.createDataFrame([(*r, "z", 1) for r in texts], "doc_id long, text string, terms string, norm int")
    queries = spark.createDataFrame([(*r, 1) for r in asked + asked[:3]], "item_id long, text string, score int")
    index = ranked_search.build_index(docs.repartition(4), row_postings)
    found = ranked_search.search(index, queries, top=5)
    assert sorted(map(tuple, found.collect())) == expected(texts, asked, 5)


def test_ties_go_to_the_smaller_id(spark):
    docs = spark.createDataFrame([(i, "same text") for i in range(200)] + [(900, "other")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "text")], "item_id long, text string")
    found = ranked_search.search(ranked_search.build_index(docs, 40), queries).orderBy("rank").collect()
    assert [r.doc_id for r in found] == list(range(20))


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    queries = spark.createDataFrame([(1, "text"), (None, "text")], "item_id long, text string")
    assert ranked_search.search(ranked_search.build_index(none), queries).count() == 0
    docs = spark.createDataFrame([(None, "text"), (3, "text a"), (4, None)], "doc_id long, text string")
    index = ranked_search.build_index(docs)
    assert ranked_search.search(index, queries.where("item_id > 5")).count() == 0
    assert [(r.item_id, r.doc_id) for r in ranked_search.search(index, queries).collect()] == [(1, 3)]
