"""Find and redact personal data, and the words that give it away.

Patterns find addresses, numbers and phone numbers. Then the corpus itself tells
which other words disclose them: a word's pointwise mutual information with a
protected value, relative to that value's own information content, is the share
of the secret that the word reveals. Where a document holds the value, words
above the threshold are generalised too.

All patterns use possessive repetition, so a long run of letters or digits
costs time in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.llm.storage import stored

_LOCAL = r"[A-Za-z0-9._%+-]"


class Kind(NamedTuple):
    name: str
    hint: str  # what every match contains
    pattern: str


KINDS = (
    Kind("email", "@", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", ".", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    Kind("card", "", r"[0-9](?:[\x20-]?+[0-9])++"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]"),
)
TERM = "term"

# A word discloses a value if it reveals this share of the value's information,
# seen in at least MIN_CONTEXTS different texts that hold both.
DISCLOSURE = 0.8
MIN_CONTEXTS = 3
MIN_TERM_LETTERS = 3

_SPANS = "array<struct<start:int,stop:int>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _luhn(digits: Column) -> Column:
    """True if the check digit fits: every second digit from the right is doubled."""
    values = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, i: F.when(i % 2 == 0, digit.cast("int")).otherwise(
            digit.cast("int") * 2 - F.when(digit.cast("int") > 4, 9).otherwise(0)
        ),
    )
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        count = F.length(_digits(match))
        return F.when(count.between(12, 19), _luhn(_digits(match))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _spans(text: Column, pattern: Column, valid=lambda match: F.lit(True)) -> Column:
    """Start and stop, in characters, of the valid matches of ``pattern``."""
    parts = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, match: F.struct(
            F.length(gap).alias("gap"),
            F.coalesce(F.length(match), F.lit(0)).alias("size"),
            F.coalesce(valid(match), F.lit(False)).alias("valid"),
        ),
    )

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        stop = start + part["size"]
        span = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct(
            stop.alias("at"),
            F.when(part["valid"] & (part["size"] > 0), F.concat(done["spans"], span))
            .otherwise(done["spans"])
            .alias("spans"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(parts, begin, step, lambda done: done["spans"])


def _tagged(spans: Column, order: int, kind: str) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"),
            F.lit(order).alias("order"),
            s["stop"].alias("stop"),
            F.lit(kind).alias("kind"),
        ),
    )


def with_base_spans(docs: DataFrame) -> DataFrame:
    """Pack each row as ``document`` and add ``base``, its spans in order of start."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    text = F.coalesce(F.col("document.text"), F.lit(""))
    found = []
    for order, kind in enumerate(KINDS):
        hint = text.contains(kind.hint) if kind.hint else text.rlike("[0-9]")
        spans = _spans(text, F.lit(kind.pattern), partial(_valid, kind.name))
        found.append(
            _tagged(F.when(hint, spans).otherwise(F.array().cast(_SPANS)), order, kind.name)
        )
    return rows.withColumn("base", F.array_sort(F.concat(*found)))


def _replaced(text: Column, spans: Column, name: Callable[[Column], Column]) -> Column:
    """``text`` with ``name`` of the span for every span; overlapping spans count as the first."""

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.greatest(done["at"], span["stop"]).alias("at"),
            F.when(span["start"] >= done["at"], F.concat(done["text"], gap, name(span)))
            .otherwise(done["text"])
            .alias("text"),
        )

    return F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        step,
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))),
    )


def _values_and_words(texts: DataFrame) -> DataFrame:
    """Per text, its hash, protected values (hashed) and the distinct words outside them."""
    text = F.col("document.text")
    value = F.transform(
        "base", lambda s: F.xxhash64(F.lower(F.substring(text, s["start"] + 1, s["stop"] - s["start"])))
    )
    rest = F.when(F.size("base") > 0, _replaced(text, F.col("base"), lambda _: F.lit(" "))).otherwise(text)
    words = F.filter(F.split(F.lower(rest), r"[^\p{L}]+"), lambda word: F.length(word) >= MIN_TERM_LETTERS)
    return with_base_spans(texts).select(
        F.xxhash64(text).alias("text_hash"),
        F.array_distinct(value).alias("values"),
        F.array_distinct(words).alias("words"),
    )


def disclosing_terms(
    docs: DataFrame, threshold: float = DISCLOSURE, min_contexts: int = MIN_CONTEXTS
) -> DataFrame:
    """For each document, the words that disclose a protected value in it.

    Returns doc_id and terms. All words of a document are candidates, wherever
    they stand. Texts, values, words and pairs are all counted in distinct texts,
    so exact copies change no score. Edited copies count as texts of their own;
    remove near-duplicates first where they are many.
    """
    text = F.coalesce("text", F.lit(""))
    texts = _values_and_words(docs.select(text.alias("text")).distinct())
    # Only texts with values are stored; the words of all others are just counted.
    held = stored(texts.where(F.size("values") > 0), "protected-values")
    values = held.select("text_hash", F.explode("values").alias("value"))
    often = stored(
        values.groupBy("value").agg(F.count("*").alias("n_value")).where(F.col("n_value") >= min_contexts),
        "recurring-values",
    )
    recurring = values.join(often, "value").groupBy("text_hash").agg(F.collect_list("value").alias("values"))
    joint = (
        held.select("text_hash", "words")
        .join(recurring, "text_hash")
        .select("values", F.explode("words").alias("term"))
        .select("term", F.explode("values").alias("value"))
        .groupBy("value", "term")
        .agg(F.count("*").alias("n_both"))
        .where(F.col("n_both") >= min_contexts)
    )
    spread = texts.select(F.explode("words").alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    hashes = docs.select("doc_id", F.xxhash64(text).alias("text_hash"))
    n_texts = F.lit(float(hashes.select("text_hash").distinct().count()))
    information = F.log(n_texts / F.col("n_value"))
    mutual = F.log(n_texts * F.col("n_both") / (F.col("n_value") * F.col("n_term")))
    revealing = stored(
        joint.join(often, "value")
        .join(spread, "term")
        .where((information > 0) & (mutual >= information * threshold))
        .groupBy("value")
        .agg(F.collect_list("term").alias("revealing")),
        "disclosing-words",
    )
    found = stored(
        held.select("text_hash", "words", F.explode("values").alias("value"))
        .join(revealing, "value")
        .select("text_hash", F.explode(F.array_intersect("words", "revealing")).alias("term"))
        .distinct(),
        "disclosed-texts",
    )
    return stored(
        hashes.where("doc_id IS NOT NULL")
        .join(found, "text_hash")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("term")).alias("terms")),
        "disclosing-terms",
    )


def find_private(docs: DataFrame, **settings: float) -> DataFrame:
    """Pack each row as ``document`` and add ``base`` and ``spans`` (all spans).

    A span has start, order, stop and kind; positions count characters. Disclosing
    words (kind ``term``) are left out where they touch a pattern's span. Null
    texts count as empty. Rows that repeat a doc_id share its disclosing words;
    rows without an id get the pattern spans only.
    """
    terms = disclosing_terms(docs, **settings).withColumnRenamed("doc_id", "terms_id")
    rows = with_base_spans(docs).join(terms, F.col("document.doc_id") == F.col("terms_id"), "left")
    text = F.coalesce(F.col("document.text"), F.lit(""))
    pattern = F.concat(
        F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})")
    )
    free = F.filter(
        _tagged(_spans(text, pattern), len(KINDS), TERM),
        lambda term: ~F.exists(
            "base", lambda span: (span["start"] < term["stop"]) & (term["start"] < span["stop"])
        ),
    )
    return rows.select(
        "document",
        "base",
        F.when(F.col("terms").isNull(), F.col("base"))
        .otherwise(F.array_sort(F.concat("base", free)))
        .alias("spans"),
    )


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string")),
        ),
        ",",
    )


def redact(docs: DataFrame, **settings: float) -> DataFrame:
    """Replace every span by its kind in brackets; columns as in ``docs``.

    Overlapping spans become one replacement, named for the first. ``n_chars``,
    if there is such a column, is brought up to date.
    """
    text = F.coalesce(F.col("document.text"), F.lit(""))
    clean = _replaced(
        text, F.col("spans"), lambda span: F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
    )
    rows = find_private(docs, **settings).withColumn(
        "clean", F.when(F.size("spans") > 0, clean).otherwise(F.col("document.text"))
    )
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return rows.select(
        *[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns]
    )
