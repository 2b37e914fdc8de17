"""SimHash fingerprints, and all pairs of them within a Hamming radius.

Every word of a text votes with the bits of its hash, weighted by its length,
so that content words count more than short function words. Bits with more than
half of the weight are set. The votes are ordinary sums: each task adds up its
own documents, and only one row per document is shuffled.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.text import bit_votes, hex16, majority_bits, split_words

BITS = 64
# Ranges of ids within which neighbours are found; two neighbouring ranges
# share one row.
ID_RANGES = 400


def fingerprints(rows: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One ``fingerprint`` per distinct ``keys``; a text without words gets 0.

    ``keys`` must identify the text; rows that repeat them are counted together,
    which leaves the fingerprint of an exact repeat unchanged.
    """
    words = rows.select(*keys, F.explode_outer(split_words(F.col(text))).alias("word"))
    weight = F.coalesce(F.length("word"), F.lit(0)).cast("long")
    votes = words.groupBy(*keys).agg(
        F.sum(weight).alias("total"), *bit_votes(F.coalesce(F.xxhash64("word"), F.lit(0)), weight)
    )
    return votes.select(*keys, majority_bits(F.col("total")).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def _matches(left: DataFrame, right: DataFrame, radius: int, spare: int) -> DataFrame:
    """Join rows ``a`` and ``b`` whose fingerprints differ in at most ``radius`` bits.

    The bits are cut into ``radius + spare`` blocks. Two fingerprints within the
    radius agree in at least ``spare`` whole blocks, so a table for each choice
    of ``spare`` blocks, keyed by those blocks, finds every match. A match is
    reported only by the first table that holds it.
    """
    count = radius + spare
    edges = [BITS * i // count for i in range(count + 1)]
    tables = list(combinations(range(count), spare))

    def block(value: Column, i: int) -> Column:
        mask = (1 << (edges[i + 1] - edges[i])) - 1
        return F.shiftrightunsigned(value, edges[i]).bitwiseAND(F.lit(mask))

    def keyed(prints: DataFrame) -> DataFrame:
        value = F.col("fingerprint")
        keys = [F.xxhash64(*[block(value, i) for i in table]) for table in tables]
        return prints.where(value.isNotNull()).select("*", F.posexplode(F.array(*keys)).alias("table", "key"))

    one, other = F.col("a.fingerprint"), F.col("b.fingerprint")
    equal = [block(one, i) == block(other, i) for i in range(count)]
    first = F.coalesce(
        *[
            F.when(F.forall(F.array(*[equal[i] for i in table]), lambda x: x), F.lit(n))
            for n, table in enumerate(tables)
        ]
    )
    return keyed(left).alias("a").join(
        keyed(right).alias("b"),
        (F.col("a.table") == F.col("b.table"))
        & (F.col("a.key") == F.col("b.key"))
        & (F.bit_count(one.bitwiseXOR(other)) <= radius)
        & (first == F.col("a.table")),
    )


def pairs_within(prints: DataFrame, radius: int = 3, spare: int = 3) -> DataFrame:
    """All pairs of distinct fingerprints that differ in at most ``radius`` bits.

    Returns fingerprint, other (the larger one) and distance. Nulls are left out.
    """
    distinct = prints.select("fingerprint").distinct()
    one, other = F.col("a.fingerprint"), F.col("b.fingerprint")
    return (
        _matches(distinct, distinct, radius, spare)
        .where(one < other)
        .select(
            one.alias("fingerprint"),
            other.alias("other"),
            F.bit_count(one.bitwiseXOR(other)).alias("distance"),
        )
    )


def count_near(prints: DataFrame, wanted: DataFrame, radius: int = 3, spare: int = 2) -> DataFrame:
    """For each fingerprint in ``wanted``, how many rows of ``prints`` lie within ``radius``.

    Returns fingerprint and n_near; a fingerprint without a match has no row.
    Rows with equal fingerprints are searched for, and found, as one.
    """
    sizes = prints.groupBy("fingerprint").agg(F.count("*").alias("n"))
    return (
        _matches(wanted.select("fingerprint").distinct(), sizes, radius, spare)
        .groupBy(F.col("a.fingerprint").alias("fingerprint"))
        .agg(F.sum("b.n").alias("n_near"))
    )


def with_next(docs: DataFrame, ranges: int = ID_RANGES) -> DataFrame:
    """Give each document the text that follows it in descending id order.

    The document after the last is the first. Ids are cut into ranges that end
    at actual ids; the row at each end also goes to the next range, where it
    follows the last row. So no task sees more than a range. Returns place (a
    range and a rank in it), doc_id, text, next_text and ``guest`` for the
    copied end rows, whose own next text is not set.
    """
    steps = [(i + 1) / ranges for i in range(ranges)]
    found = docs.agg(F.percentile_approx("doc_id", steps, 10000), F.max("doc_id")).first()
    ends = sorted({*(found[0] or []), *([found[1]] if found[1] is not None else [])})
    if not ends:
        ends = [0]
    bounds = F.array(*[F.lit(end).cast("long") for end in ends])
    own = F.size(F.filter(bounds, lambda end: end < F.col("doc_id")))
    own = F.when(F.col("doc_id").isNull(), F.lit(0)).otherwise(own)
    homes = F.when(
        F.array_contains(bounds, F.col("doc_id")),
        F.array(
            F.struct(own.alias("range"), F.lit(False).alias("guest")),
            F.struct(((own + 1) % len(ends)).alias("range"), F.lit(True).alias("guest")),
        ),
    ).otherwise(F.array(F.struct(own.alias("range"), F.lit(False).alias("guest"))))
    text = F.coalesce("text", F.lit(""))
    placed = docs.select("doc_id", text.alias("text"), F.explode(homes).alias("home"))
    order = Window.partitionBy("home.range").orderBy(
        F.col("home.guest"), F.col("doc_id").desc_nulls_last(), F.xxhash64("text")
    )
    return placed.select(
        F.struct(F.col("home.range").alias("range"), F.row_number().over(order).alias("rank")).alias(
            "place"
        ),
        "doc_id",
        "text",
        F.lead("text").over(order).alias("next_text"),
        F.col("home.guest").alias("guest"),
    )


def edit_report(docs: DataFrame) -> DataFrame:
    """How fingerprints react to a half-replaced text and to another document.

    The edited text replaces the last half of a text by the first characters of
    the next document in descending id order. Returns doc_id, n_chars,
    edited_sha256, both fingerprints, and the likeness of a document's
    fingerprint to that of its edited text (``near_edited``) and of the next
    document (``near_next``). Null texts count as empty; a table of one row is
    followed by itself; repeated rows each get a row.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - half),
        F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half),
    )
    rows = with_next(docs).withColumn("edited", edited)
    texts = rows.select(
        F.col("place.range").alias("range"),
        F.col("place.rank").alias("rank"),
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.col("doc_id").isNull().alias("no_id"),
        "guest",
        F.length("text").alias("n_chars"),
        F.unhex(F.sha2("edited", 256)).alias("sha"),
        F.posexplode(F.array("text", "edited")).alias("version", "version_text"),
    )
    prints = fingerprints(
        texts, ["range", "rank", "id", "no_id", "guest", "n_chars", "sha", "version"], "version_text"
    )
    sides = prints.groupBy("range", "rank").agg(
        F.max(F.when(F.col("version") == 0, F.col("fingerprint"))).alias("own"),
        F.max(F.when(F.col("version") == 1, F.col("fingerprint"))).alias("changed"),
        *[F.max(c).alias(c) for c in ("id", "no_id", "guest", "n_chars", "sha")],
    )
    following = F.lead("own").over(Window.partitionBy("range").orderBy("rank"))
    return (
        sides.withColumn("following", following)
        .where(~F.col("guest"))
        .select(
            F.when(~F.col("no_id"), F.col("id")).alias("doc_id"),
            F.col("n_chars").cast("long").alias("n_chars"),
            F.lower(F.hex("sha")).alias("edited_sha256"),
            hex16(F.col("own")).alias("fingerprint"),
            hex16(F.col("changed")).alias("edited_fingerprint"),
            likeness(F.col("own"), F.col("changed")).alias("near_edited"),
            likeness(F.col("own"), F.col("following")).alias("near_next"),
        )
    )
