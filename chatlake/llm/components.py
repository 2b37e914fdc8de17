"""Connected components of a large set of links, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach: node, component.

    ``links`` has columns a and b. Each round first hangs every node's larger
    neighbours, then its smaller ones, below its smallest neighbour, until
    nothing changes. The number of links never grows, a node with many links is
    met only in grouped minima and splittable joins, and every round is stored.
    """
    below = stored(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .where("node > component")
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = below.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if state == before:
            return below
        before = state
        both = below.union(below.select("component", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = (
            both.join(least, "node")
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("component"))
            .distinct()
        )
        small_least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(small_least, "node").select(
            F.explode(
                F.array(
                    F.struct(F.col("component").alias("node"), F.col("least").alias("component")),
                    F.struct("node", F.col("least").alias("component")),
                )
            ).alias("link")
        )
        below = stored(small.select("link.*").where("node > component").distinct(), "links")
