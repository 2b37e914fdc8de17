"""Mood of a channel's chat, from the cues that viewers write."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.text import channel_key
from chatlake.functions.time import hour_floor

# Cues in lower-cased text: laughter, excitement, praise; tears, complaints.
GOOD_CUES = {
    "amused": "ㅋㅋ|ㅎㅎ|lol|😂|🤣",
    "excited": "대박|미쳤|실화냐|ㄷㄷ|!!|🔥",
    "pleased": "좋다|좋아|재밌|굿|천재|nice|👍|ㅇㅈ",
}
BAD_CUES = {
    "sad": "ㅠㅠ|ㅜㅜ|슬프|😢|😭",
    "annoyed": "깨져|끊겨|작아요|노잼|별로|짜증|👎",
}
# An hour needs this many messages with a cue to weigh as much as the channel's usual mood.
USUAL_WEIGHT = 20


def mood_by_hour(messages: DataFrame) -> DataFrame:
    """Per channel key and hour: messages, how many show each feeling, and the mood from -1 to 1.

    A message counts once per feeling, however often it repeats a cue. Mood is the
    balance of good and bad feelings, drawn towards the channel's usual mood in hours
    with few of them; ``change`` compares it with the usual mood.
    """
    text = F.lower("msg")
    feelings = [F.count_if(text.rlike(cues)).alias(name) for name, cues in (GOOD_CUES | BAD_CUES).items()]
    hours = (
        messages.filter(F.col("channel_name").isNotNull() & F.col("msg").isNotNull())
        .groupBy(channel_key().alias("channel_key"), hour_floor("ts").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("messages"), *feelings)
    )
    good, bad = (sum(map(F.col, cues), F.lit(0)) for cues in (GOOD_CUES, BAD_CUES))
    channel = Window.partitionBy("channel_key")
    usual = F.coalesce(F.try_divide(F.sum(good - bad).over(channel), F.sum(good + bad).over(channel)), F.lit(0.0))
    mood = (good - bad + USUAL_WEIGHT * usual) / (good + bad + USUAL_WEIGHT)
    return hours.select("*", mood.alias("mood"), (mood - usual).alias("change"))
