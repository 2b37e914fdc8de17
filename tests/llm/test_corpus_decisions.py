"""Personal data, the learnt quality score, and the mix of sources."""

from __future__ import annotations

import os
import random
import re

import pytest

from chatlake.llm import mixing, privacy, queries
from tests.llm.rows import SCHEMA, documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


# Invented addresses and numbers.
PRIVATE = [
    "é write to a.b@mail.example.com%c@d.e or x@y. now",
    "at 10.0.0.255, 1.2.3.256 and 1.2.3.4.5.6.7.8 0010.1.1.1",
    "pay 4111 1111 1111 1111 or 4111-1111-1111-1112, 5500000000000004",
    "call +1 (456) 555-2186 or +12-3 or +49 30 1234567 890 ) ",
    "+4111111111111111 @ @a.b a@b.c",
    "1." * 3000 + "a@" * 3000 + "9" * 5000 + "b" * 20000,
    None,
    "",
]


def test_private_spans(spark):
    rows = [(i, text, *[None] * 5) for i, text in enumerate(PRIVATE)] + [(None, PRIVATE[0], *[None] * 5)]
    found = privacy.find_private(spark.createDataFrame(rows, SCHEMA))
    for row in found.select("document.text", privacy.listed(found.base).alias("spans")).collect():
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, pattern) in enumerate(PATTERNS.items())
            for m in re.finditer(pattern, row.text or "")
            if _valid(kind, m[0])
        ]
        assert row.spans == ",".join(s for _, _, s in sorted(spans))


def test_disclosing_words_are_redacted(spark):
    # An invented person whose name always stands near one address.
    fill = "alpha beta gamma delta omega sigma kappa lambda theta zeta".split()
    rows = [
        (i, f"{fill[i]} {fill[-i]} met Zebulon at z@mail.example.com {fill[i - 3]} {fill[i - 5]} end", *[None] * 5)
        for i in range(1, 8)
    ] + [(100 + i, f"{fill[i % 10]} met at {fill[i % 7]} end", *[None] * 5) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    clean = {r.doc_id: r for r in privacy.redact(docs).collect()}
    assert all("[TERM] at [EMAIL]" in clean[i].text and "met" in clean[i].text for i in range(1, 8))
    assert all(clean[r[0]].text == r[1] for r in rows if r[0] >= 100)
    assert clean[1].n_chars == len(clean[1].text)


def _letters(n, letter):
    """Invented letters: ``letter(i, prose)`` for the first ``n``, then plain prose."""
    rng = random.Random(5)
    stock = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(40)]
    prose = [" ".join(rng.choices(stock, k=60)) for _ in range(200)]
    return [(i, letter(i, text) if i < n else text, *[None] * 5) for i, text in enumerate(prose)]


def test_a_name_far_from_the_address_is_redacted(spark):
    # An invented person, named in the heading; the address closes the letter.
    rows = _letters(5, lambda i, prose: f"Zebulon {prose} z@mail.example.com")
    clean = {r.doc_id: r.text for r in privacy.redact(spark.createDataFrame(rows, SCHEMA)).collect()}
    for doc_id, text, *_ in rows:
        assert clean[doc_id] == text.replace("Zebulon", "[TERM]").replace("z@mail.example.com", "[EMAIL]")


def test_copies_do_not_hide_a_name(spark):
    # An invented person in five letters, one of which has twenty copies.
    rows = _letters(5, lambda i, prose: f"{prose} so Zebulon at z@mail.example.com wrote {prose}")
    rows += [(1000 + i, *rows[0][1:]) for i in range(20)]
    clean = {r.doc_id: r.text for r in privacy.redact(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not [doc_id for doc_id, text in clean.items() if "Zebulon" in text]
    assert sum("[TERM] at [EMAIL]" in text for text in clean.values()) == 25


def test_mix_meets_its_targets(spark):
    texts = [(i, "w " * (1 + i * 7 % 40), "en", [None, "a", "b", "c", "d"][min(i % 9, 4)], None, "x", "y") for i in range(4000)]
    texts += [(5000, None, None, "a", None, "", ""), (5001, "", None, "empty", None, "", "")]
    docs = spark.createDataFrame(texts, SCHEMA)
    plan = mixing.mix(docs).collect()
    source = {row[0]: row[3] for row in texts}
    sizes, taken, targets = {}, {}, {}
    for row in plan:
        name = source[row.doc_id]
        sizes[name] = sizes.get(name, 0) + row["size"]
        taken[name] = taken.get(name, 0) + row.taken
        targets[name] = row.target
        assert row.taken in (0, row["size"], 2 * row["size"])
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(order)}
    expected, open_ = {}, set(order)
    budget = 1.5 * sum(sizes.values())
    while open_:
        level = (budget - sum(expected.values())) / sum(weight[n] for n in open_)
        full = {n for n in open_ if level * weight[n] > 2 * sizes[n]}
        expected |= {n: 2 * sizes[n] if full else level * weight[n] for n in full or open_}
        open_ -= full or open_
    for name in order:
        assert targets[name] == pytest.approx(expected[name])
        assert abs(taken[name] - expected[name]) <= 80
    again = mixing.mix(docs.repartition(3)).collect()
    assert sorted(map(str, plan)) == sorted(map(str, again))
    mixed = mixing.take_mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(row.copies for row in plan)


def test_mix_takes_rows_without_an_id(spark):
    rows = [(None if i % 2 else i, f"n{i} " * (1 + i % 9), "en", "ab"[i % 3 == 0], *[None] * 3) for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    planned, words = {}, {}
    for row in mixing.mix(docs).collect():
        planned[row.doc_id is None] = planned.get(row.doc_id is None, 0) + row.taken
    for row in mixing.take_mix(docs).collect():
        words[row.doc_id is None] = words.get(row.doc_id is None, 0) + len(row.text.split())
    assert words == planned
    assert words[True] > 0


def test_score_on_held_out_labels(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = queries.score_quality(spark, tables)
    rows = scored.join(labels, "doc_id").where("held_out").select("quality", "predicted", "score").collect()
    right = sum(r.quality == r.predicted for r in rows)
    assert right >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize("job", [mixing.mix, mixing.take_mix, privacy.redact])
def test_empty_and_repeated_rows(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = documents(5)
    assert job(spark.createDataFrame(rows + rows[:3], SCHEMA)).count() >= 1
