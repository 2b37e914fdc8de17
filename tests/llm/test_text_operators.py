"""Quality statistics, fingerprints, near-duplicates, addresses and tokens."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from chatlake.llm import bpe, near_dedup, quality_rules, queries, simhash, url_filter
from chatlake.llm.components import components
from tests.llm.rows import SCHEMA, documents


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_rare_languages_are_judged(spark):
    # Invented prose; one of three German texts is full of symbols.
    rng = random.Random(3)
    prose = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(203)]
    rows = [(i, text, "de" if i < 3 else "en", "web", *[None] * 3) for i, text in enumerate(prose)]
    rows[0] = (0, prose[0].replace(" ", " #$%&*<>| "), *rows[0][2:])
    report = quality_rules.quality_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.doc_id for r in report if not r.kept] == [0]
    assert all(r.distance is not None for r in report)


def test_quality_statistics(spark):
    rows = documents() + [(9000, "a b c a b c # $\na b\na b\n \n", *[None] * 5)]
    found = {r.doc_id: r for r in quality_rules.quality_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        words, got = _words(text), found[doc_id]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if _words(line)]
        assert got.n_words == len(words)
        assert got.word_chars == sum(map(len, words))
        assert got.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert got.n_dup_lines == len(lines) - len(set(lines))
        assert got.n_repeat_words == len(covered)
        assert got.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (got.kept and got.base_failed)


def test_outliers_are_rejected(spark):
    good = [r for r in documents(300, seed=2) if len(_words(r[1])) >= 60 and "tock" not in r[1]]
    good = [(i, r[1], "en", "s", *r[4:]) for i, r in enumerate(good)]
    bad = [(5000 + i, re.sub(" ", "### ", r[1]), *r[2:]) for i, r in enumerate(good[:10])]
    docs = spark.createDataFrame(good + bad, SCHEMA)
    report = {r.doc_id: r for r in quality_rules.quality_report(docs).collect()}
    assert not any(report[r[0]].kept for r in bad)
    clean = [r[0] for r in good if not report[r[0]].base_failed]
    assert all(report[i].kept for i in clean)
    left = quality_rules.keep_good(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, r in report.items() if r.kept}


def _simhash(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = _words(words)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("large", [1024, 2])
def test_near_duplicate_groups(spark, large):
    rows = documents()
    prints = {doc_id: _simhash(text) for doc_id, text, *_ in rows}
    group = {i: i for i in prints}
    for _ in range(8):
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), large=large).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == group
    assert len(set(group.values())) < len(group)


def test_posting_links_join_all_close_prints(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40)
    prints = np.unique([int(c) ^ int(sum(1 << int(b) for b in set(rng.integers(0, 63, 3)))) for c in centres for _ in range(12)])
    rows = [(int(p), i) for i, p in enumerate(prints)]
    links = {}
    for large in (1024, 3):
        keyed = spark.createDataFrame(rows, "fingerprint long, node long").selectExpr("*")
        keyed = keyed.select("fingerprint", "node", near_dedup.F.explode(near_dedup._postings(near_dedup.F.col("fingerprint"))).alias("posting"))
        found = keyed.repartition(3, "posting").sortWithinPartitions("posting").mapInArrow(
            near_dedup._posting_links(3, large), "a long, b long"
        )
        links[large] = {r.node: r.component for r in components(found).collect()}
    group = list(range(len(prints)))
    for _ in range(20):
        for a in range(len(prints)):
            for b in range(a):
                if (int(prints[a]) ^ int(prints[b])).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    expected = {i: g for i, g in enumerate(group) if i != g}
    assert links[1024] == expected
    assert links[3] == expected


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100: 90}


def test_edited_fingerprints(spark):
    rows = documents()
    order = sorted(rows, key=lambda r: -r[0])
    found = {r.doc_id: r for r in simhash.edit_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for i, (doc_id, text, *_) in enumerate(order):
        text, following = text or "", order[(i + 1) % len(order)]
        half = len(text) // 2
        edited = text[: len(text) - half] + (following[1] or "")[:half]
        got = found[doc_id]
        assert got.n_chars == len(text)
        assert got.edited_sha256 == __import__("hashlib").sha256(edited.encode()).hexdigest()
        other = int(found[following[0]].fingerprint, 16)
        assert got.near_next == 1 - (int(got.fingerprint, 16) ^ other).bit_count() / 64


def test_pairs_within_a_radius(spark):
    rng = np.random.default_rng(5)
    base = [int(x) for x in rng.integers(0, 2**63, 30)]
    prints = sorted({b ^ (1 << int(rng.integers(63))) ^ (1 << int(rng.integers(63))) for b in base for _ in range(5)})
    found = simhash.pairs_within(spark.createDataFrame([(p,) for p in prints + prints[:3]], "fingerprint long"))
    expected = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3}
    pairs = [(r.fingerprint, r.other) for r in found.collect()]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == expected


def test_searched_documents_count_their_neighbours(spark, scratch_dir):
    rng = np.random.default_rng(6)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choice(words, 200)) for _ in range(4)]
    rows = [(i * 50, texts[i % 4] + (" end" if i % 3 else ""), "en", "s") for i in range(24)]
    rows += [(1, None, "en", "s"), (100_000, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    found = queries.fingerprint_documents(spark, scratch_dir).collect()
    assert len(found) == len(rows)
    prints = {r.doc_id: int(r.fingerprint, 16) for r in found}
    for r in found:
        near = sum((prints[r.doc_id] ^ p).bit_count() <= 3 for p in prints.values())
        assert r.n_near == (near if r.doc_id % 100 == 0 else None)


def test_url_rules(spark):
    rules = [url_filter.Rule(*r) for r in (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("block", "com", "/de/"))]
    urls = {
        "https://WWW.Example.org/en/17?x": ("www.example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://a.com/de/x#y": ("a.com", "/de/x", "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.filter_urls(pages, rules).collect()}
    assert found == dict(enumerate(urls.values()))


def test_tokens_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    extra = ["a<|endoftext|>b <|startoftext|>", "İSTANBUL ΣΑΣ it's I'LL é ̈x a\x85b 12345 ½ !!?? 😀"]
    rows = documents() + [(8000 + i, text, *[None] * 5) for i, text in enumerate(extra)]
    found = {r.doc_id: r for r in bpe.encode_documents(spark.createDataFrame(rows, SCHEMA), path).collect()}
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[doc_id].ids, "<u4").tolist() == ids
        assert found[doc_id].n_tokens == len(ids)
        assert found[doc_id].decoded == library.decode(ids, skip_special_tokens=False)


def test_long_words_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder, library = bpe.WordBpe(file.read()), Tokenizer.from_file(path)
    letters = np.random.default_rng(5).choice(list("etaoinshrdlu"), 30_000)
    limit = bpe.LONG_WORD
    texts = ["".join(letters[:n]) for n in (limit - 1, limit, limit + 1, 30_000)]
    texts += ["a" * 5001, "ab" * 3000, "é" * 800 + "x", "가나다라마" * 700, "x " + "Z" * 900 + "!" * 1200 + " y"]
    for text, ids in zip(texts, encoder.encode([text.encode() for text in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
