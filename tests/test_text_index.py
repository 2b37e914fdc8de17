"""Searches through the text index equal plain searches and open fewer files. Texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from chatlake.functions.time import ts_lit
from chatlake.schemas import CHAT_COLUMNS
from chatlake.sources import text_index
from tests.oracle import assert_same

TEXTS = [
    ["good morning", "첫 채팅 입니다", None],
    ["Clip.Stream/abc", "50% off", ""],
    ["ΟΔΟΣ", "back\\slash", "😀😁 emoji", "İstanbul"],
    ["a_b", "ab" * 2000 + "z"],
]
KEYWORDS = ["G", "첫 채팅", "clip.stream", "50\\%", "50_o", "οδος", "😁", "_", "%", "a\\_b", "bz", "i̇st", "absent", "\\g", "h\\"]


def store(spark, texts: list, path: str) -> None:
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, msg string")
    extra = {"channel_name": F.lit(None).cast("string"), "ts": ts_lit("2026-03-02"), "chat_type": F.lit("채팅"), "nickname": F.lit("n")}
    day = F.lit("2026-03-02 +%")
    rows.withColumns(extra).select(*CHAT_COLUMNS, day.alias("dt")).coalesce(1).write.mode("append").partitionBy("dt").parquet(path)


def test_index_cuts_one_sequence_per_character(spark, tmp_path):
    texts = ["aB😀\nd", "x", "첫첫첫첫", "", None]
    store(spark, texts, f"{tmp_path}/table")
    messages = spark.read.schema("msg string").parquet(f"{tmp_path}/table")
    assert text_index.extend_index(spark, f"{tmp_path}/table", f"{tmp_path}/index") == 1
    indexed = [r.gram for r in text_index.read_index(spark, f"{tmp_path}/index").collect()]
    lowered = [text.lower() for text in texts if text]
    want = {text[i : i + n] for text in lowered for n in (1, 2, 3) for i in range(len(text) - n + 1)}
    assert sorted(indexed) == sorted(want | {""})
    cut = messages.select(F.sum(F.size(text_index._sequences(F.lower("msg"))))).first()[0]
    assert cut == sum(map(len, lowered))
