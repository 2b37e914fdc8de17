"""Mix sources to target weights by weighted fair queueing.

Each source's documents are put in a fixed random order and served in it, up to
twice. A document's virtual finish time is the number of its source's words
served by its end, divided by the source's target. Taking documents in order of
that time up to the total budget gives each source its share at every moment,
so the result is also a training order.

No source is sorted in one task: its order is cut into blocks by leading bits
of the random key, block totals give each block's offset, and the same is done
along the virtual time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.storage import stored
from chatlake.llm.text import split_words

WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
# Blocks per source, and slots per unit of virtual time. These tables of
# totals are all that one task ever orders.
BLOCKS = 4096
SLOTS = 4096


def source_targets(
    sizes: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """One row per source: its size and its target in words.

    Sources in code-point order, null last, take ``weights`` in turn. They
    share ``budget_share`` of all words by weight; a target stops at
    ``max_repeats`` times its source's size and the others share the excess.
    So every target is min(cap, level * weight) for one level, found by adding
    sources in the order in which a rising level reaches their caps.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    rank = F.row_number().over(in_order) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights)) + 1)
    everything = Window.partitionBy()
    reached = F.col("cap") / F.col("weight")
    by_level = Window.orderBy(reached, F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    # The level if all sources before this one stop at their caps. It holds from
    # the first source whose cap it does not reach; later values are lower.
    level = (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onward)
    return (
        totals.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size").cast("double") * max_repeats)
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(budget_share))
        .withColumn("level", F.when(level <= reached, level))
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source",
            "source_size",
            F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias(
                "target"
            ),
            "budget",
        )
    )


def _running_total(rows: DataFrame, group: list[str], block: str, order: list, size: str) -> DataFrame:
    """Add ``served``: the sum of ``size`` up to and including each row."""
    totals = rows.groupBy(*group, block).agg(F.sum(size).alias("block_size"))
    earlier = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(g).alias(f"offset_{g}") for g in group],
        F.col(block).alias("offset_block"),
        F.coalesce(F.sum("block_size").over(earlier), F.lit(0)).alias("offset"),
    )
    same = F.col(block) == F.col("offset_block")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"offset_{g}"))
    within = (
        Window.partitionBy(*group, block)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.join(offsets, same)
        .withColumn("served", F.col("offset") + F.sum(size).over(within))
        .drop("offset", "offset_block", *[f"offset_{g}" for g in group])
    )


def mix(
    docs: DataFrame,
    seed: int = 42,
    weights: tuple[int, ...] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Decide how often each document is taken.

    Returns one row per row of ``docs``: doc_id, size, source_size, target,
    taken (words taken, repeats counted), copies, and finish_time, the virtual
    time of the last copy taken (null if none). Documents are taken whole. A
    null text has size 0 and is never taken; null sources form one source;
    columns other than doc_id, text and source are ignored. The order depends
    only on ``seed``, ids (texts where there is none) and sizes, so reruns agree,
    also for repeated rows.
    """
    return _plan(docs, seed, weights, budget_share, max_repeats).drop("source", "text_hash")


def _plan(
    docs: DataFrame,
    seed: int = 42,
    weights: tuple[int, ...] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """The rows of ``mix`` with source and text_hash, which tell rows without an id apart."""
    sizes = stored(
        docs.select(
            "doc_id",
            "source",
            F.xxhash64("text").alias("text_hash"),
            F.size(split_words(F.col("text"))).cast("long").alias("size"),
        ),
        "mix-sizes",
    )
    targets = stored(source_targets(sizes, weights, budget_share, max_repeats), "mix-targets")
    key = F.xxhash64(F.lit(seed), F.coalesce("doc_id", "text_hash"))
    shuffled = sizes.withColumn("key", key).withColumn(
        "block", F.shiftrightunsigned("key", 64 - (BLOCKS - 1).bit_length())
    )
    queued = _running_total(shuffled, ["source"], "block", ["key", "doc_id", "size", "text_hash"], "size")
    joined = (
        queued.withColumnRenamed("source", "own_source")
        .join(targets, F.col("own_source").eqNullSafe(F.col("source")))
        .withColumn("row", F.struct("key", "doc_id", "served"))
    )
    # A document's turns, one per pass over its source.
    turns = joined.where("size > 0 AND target > 0").select(
        "source",
        "row",
        "size",
        "budget",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                lambda turn: (turn * F.col("source_size") + F.col("served")) / F.col("target"),
            )
        ).alias("time"),
    )
    # Every source meets its target at time 1, so the budget ends near there.
    timed = turns.withColumn("slot", F.least(F.floor(F.col("time") * SLOTS), F.lit(2 * SLOTS)))
    slots = timed.groupBy("slot").agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
    upto = F.sum("words").over(Window.orderBy("slot"))
    cut = stored(
        slots.withColumn("upto", upto)
        .where(F.col("upto") > F.col("budget"))
        .groupBy()
        .agg(F.min(F.struct("slot", (F.col("upto") - F.col("words")).alias("before"))).alias("cut")),
        "mix-cut",
    ).first()["cut"]
    if cut is None:
        last = timed.groupBy().agg(F.max("time")).first()[0] or 0.0
    else:
        # Only the slot in which the budget runs out is ordered row by row.
        running = F.sum("size").over(Window.orderBy("time", "row")) + F.lit(cut["before"])
        last = (
            timed.where(F.col("slot") == cut["slot"])
            .withColumn("running", running)
            .where(F.col("running") <= F.col("budget"))
            .groupBy()
            .agg(F.max("time"))
            .first()[0]
        )
        last = cut["slot"] / SLOTS if last is None else last
    end = F.lit(float(last))
    first_time = F.col("served") / F.col("target")
    per_pass = F.col("source_size") / F.col("target")
    served = F.when(
        (F.col("size") > 0) & (F.col("target") > 0) & (first_time <= end),
        F.least(F.floor((end - first_time) / per_pass) + 1, F.lit(max_repeats)),
    ).otherwise(F.lit(0))
    return joined.withColumn("copies", served.cast("int")).select(
        "doc_id",
        "source",
        "text_hash",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"),
        "copies",
        F.when(F.col("copies") > 0, first_time + (F.col("copies") - 1) * per_pass).alias("finish_time"),
    )


def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: each document as often as ``mix`` takes it, in mix order.

    Keeps the columns of ``docs``. Rows that agree in doc_id, source and text are
    taken equally often; a missing id or source is a value like any other.
    """
    keys = ["doc_id", "source", "text_hash"]
    chosen = (
        _plan(docs, **settings)
        .where("copies > 0")
        .groupBy(*[F.col(key).alias(f"mix_{key}") for key in keys])
        .agg(F.max("copies").alias("mix_copies"), F.max("finish_time").alias("mix_time"))
    )
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    same = (
        F.col("document.doc_id").eqNullSafe(F.col("mix_doc_id"))
        & F.col("document.source").eqNullSafe(F.col("mix_source"))
        & (F.xxhash64("document.text") == F.col("mix_text_hash"))
    )
    return (
        whole.join(chosen, same)
        .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies"))))
        .repartitionByRange("mix_time")
        .sortWithinPartitions("mix_time")
        .select("document.*")
    )
