"""Donated money, which only the captured frames carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.constants import ANONYMOUS_UID, CMD_DONATION
from chatlake.functions.text import is_json_object
from chatlake.functions.time import local_date
from chatlake.operators.frames import parse_frames


def _amount(extras: Column) -> Column:
    """The whole number under ``payAmount`` in JSON text; null for anything else."""
    text = F.when(F.schema_of_variant(extras) == "STRING", F.try_variant_get(extras, "$", "string"))
    amount = F.from_json(F.when(is_json_object(text), text), "payAmount variant")["payAmount"]
    return F.when(F.schema_of_variant(amount) == "BIGINT", F.try_variant_get(amount, "$", "bigint"))


def donations(frames: DataFrame) -> DataFrame:
    """One row per donation: ``channel_id, received_at, anonymous, amount`` (null if unknown).

    A frame captured more than once counts once, when it was captured first.
    """
    once = frames.groupBy("channel_id", "frame").agg(F.min("received_at").alias("received_at"))
    entries = (
        parse_frames(once)
        .filter(F.col("cmd") == CMD_DONATION)
        .select("channel_id", "received_at", F.explode("bdy").alias("entry"))
        .filter(is_json_object(F.col("entry")))
        .withColumn("entry", F.from_json("entry", "uid variant, extras variant"))
    )
    uid = F.try_variant_get(F.col("entry.uid"), "$", "string")
    return entries.select(
        "channel_id",
        "received_at",
        F.coalesce(uid == ANONYMOUS_UID, F.lit(False)).alias("anonymous"),
        _amount(F.col("entry.extras")).alias("amount"),
    )


def donation_amounts(frames: DataFrame) -> DataFrame:
    """Per channel and local day: donations, unknown amounts, totals and the largest."""
    none = F.lit(0).cast("long")
    return donations(frames).groupBy("channel_id", local_date("received_at").alias("day")).agg(
        F.count("*").alias("donations"),
        F.count_if(F.col("amount").isNull()).alias("unknown_amounts"),
        F.coalesce(F.sum("amount"), none).alias("total_amount"),
        F.coalesce(F.sum(F.when(F.col("anonymous"), F.col("amount"))), none).alias("anonymous_amount"),
        F.max("amount").alias("largest_amount"),
    )
