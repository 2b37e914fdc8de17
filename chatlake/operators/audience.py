"""What chatters have in common: groups of similar chatters, and channels to suggest."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.constants import ANONYMOUS_DONOR, DONATION
from chatlake.functions.text import channel_key
from chatlake.functions.time import local_date, ts_lit

GROUPS = 4
STARTS = 6
HABITS = ["messages", "donations", "channels", "active_days"]

SUGGESTIONS = 10
# Each channel ranks this many others for its regulars.
RANKED = 100
# A channel's own audience outweighs the overall popularity once it has this many regulars.
PRIOR = 20


def _named(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("nickname") != ANONYMOUS_DONOR)


def chatter_habits(messages: DataFrame) -> DataFrame:
    """Per named chatter: messages, donations, channels and active local days.

    Rows are first added up per chatter, channel and day, so a chatter with very
    many messages is a few rows when the distinct values are counted.
    """
    daily = (
        _named(messages)
        .groupBy("nickname", channel_key().alias("channel_key"), local_date("ts").alias("day"))
        .agg(F.count("*").alias("messages"), F.count_if(F.col("chat_type") == DONATION).alias("donations"))
    )
    return daily.groupBy("nickname").agg(
        F.sum("messages").alias("messages"),
        F.sum("donations").alias("donations"),
        F.count_distinct("channel_key").alias("channels"),
        F.count_distinct("day").alias("active_days"),
    )


def _scaled(profiles: DataFrame) -> DataFrame:
    """Distinct habits as vectors: ln(1 + x), with mean 0 and deviation 1 over all chatters."""
    logs = profiles.select("*", *[F.log1p(h).alias(f"log_{h}") for h in HABITS])
    total = F.sum("n")
    sums = logs.agg(
        total.alias("n"),
        *[(F.sum(F.col("n") * F.col(f"log_{h}")) / total).alias(f"mean_{h}") for h in HABITS],
        *[(F.sum(F.col("n") * F.col(f"log_{h}") ** 2) / total).alias(f"square_{h}") for h in HABITS],
    ).first()
    columns = []
    for h in HABITS:
        deviation = max(sums[f"square_{h}"] - sums[f"mean_{h}"] ** 2, 0.0) ** 0.5
        scaled = (F.col(f"log_{h}") - sums[f"mean_{h}"]) / deviation if deviation > 1e-6 else F.lit(0.0)
        columns.append(scaled.alias(f"log_{h}"))
    assembler = VectorAssembler(inputCols=[f"log_{h}" for h in HABITS], outputCol="features")
    return assembler.transform(logs.select(*HABITS, "n", *columns)).select(*HABITS, "n", "features")


def group_chatters(messages: DataFrame, groups: int = GROUPS, starts: int = STARTS) -> DataFrame:
    """Put every chatter into one of ``groups`` by habits; group 0 writes most.

    K-means runs over distinct habits, weighted by how many chatters share them,
    from several starts; the result with the smallest squared distances counts.
    Chatters with equal habits are in one group.
    """
    habits = chatter_habits(messages).checkpoint()
    profiles = habits.groupBy(*HABITS).agg(F.count("*").alias("n"))
    different = profiles.count()
    if different < 2:
        return habits.withColumn("chatter_group", F.lit(0))
    vectors = _scaled(profiles).cache()
    try:
        means = KMeans(k=min(groups, different), weightCol="n", maxIter=50)
        models = [means.copy({means.seed: seed}).fit(vectors) for seed in range(starts)]
        best = min(models, key=lambda model: model.summary.trainingCost)
        grouped = best.transform(vectors).select(*HABITS, "n", "prediction").checkpoint()
    finally:
        vectors.unpersist()
    average = F.sum(F.col("messages") * F.col("n")) / F.sum("n")
    sizes = grouped.groupBy("prediction").agg(average.alias("average")).orderBy(F.desc("average"), "prediction")
    order = [row.prediction for row in sizes.collect()]  # one row per group
    place = F.array_position(F.array(*map(F.lit, order)), F.col("prediction")) - 1
    return habits.join(grouped.withColumn("chatter_group", place.cast("int")), HABITS).select(
        "nickname", *HABITS, "chatter_group"
    )


def _likelihood(visits: Column, regulars: Column, share: Column) -> Column:
    """The share of a channel's regulars who visit another, drawn to the overall share."""
    return (visits + PRIOR * share) / (regulars + PRIOR)


def recommend_channels(messages: DataFrame, before, most: int = SUGGESTIONS) -> DataFrame:
    """The ``most`` channels that each chatter is likeliest to like among those never written in.

    Each chatter is a regular of the channel they write in most. A channel ranks
    the others by how many of its regulars write there, so every chatter adds a
    row per visited channel, never one per pair of them. Chatters who know nearly
    all of that ranking get the most popular channels that are left.

    Only rows with ``ts < before`` are used. Returns ``nickname, rank,
    channel_key, score``.
    """
    known = _named(messages).filter((F.col("ts") < ts_lit(before)) & F.col("channel_name").isNotNull())
    everyone = messages.filter((F.col("ts") < ts_lit(before)) & F.col("channel_name").isNotNull())
    visits = known.groupBy("nickname", channel_key().alias("channel_key")).agg(F.count("*").alias("n"))
    popularity = everyone.select(channel_key().alias("channel_key")).distinct().join(
        visits.groupBy("channel_key").agg(F.count("*").alias("chatters")), "channel_key", "left"
    ).fillna(0, ["chatters"])
    # Numbers channels by popularity: one row per channel, far fewer than chatters.
    by_chatters = Window.orderBy(F.desc("chatters"), "channel_key")
    channels = popularity.withColumn("channel", F.row_number().over(by_chatters)).checkpoint()
    n_channels = channels.count()
    profiles = (
        visits.join(channels.select("channel_key", "channel"), "channel_key")
        .groupBy("nickname")
        .agg(F.collect_list("channel").alias("seen"), F.max_by("channel", F.struct("n", -F.col("channel"))).alias("home"))
        .checkpoint()
    )
    n_chatters = max(profiles.count(), 1)
    homes = profiles.groupBy("home").agg(F.count("*").alias("regulars"))
    share = F.col("chatters") / n_chatters
    popular = F.sequence(F.lit(1), F.lit(max(min(RANKED, n_channels), 1)))
    paired = profiles.select("home", F.explode("seen").alias("channel"), F.lit(1).alias("n")).unionByName(
        homes.select("home", F.explode(popular).alias("channel"), F.lit(0).alias("n"))
    )
    scored = (
        paired.groupBy("home", "channel")
        .agg(F.sum("n").alias("visits"))
        .join(homes, "home")
        .join(channels, "channel")
        .withColumn("score", _likelihood(F.col("visits"), F.col("regulars"), share))
    )
    best = Window.partitionBy("home").orderBy(F.desc("score"), "channel_key")
    ranking = (
        scored.withColumn("place", F.row_number().over(best))
        .filter(F.col("place") <= RANKED)
        .groupBy("home", "regulars")
        .agg(F.sort_array(F.collect_list(F.struct("place", "channel", "score"))).alias("ranking"))
    )
    unseen = F.filter("ranking", lambda r: ~F.array_contains("seen", r["channel"]))
    picked = profiles.join(ranking, "home").withColumn("picked", F.slice(unseen, 1, most))
    # The most popular channels beyond the ranking, as many as are missing.
    reach = F.least(F.lit(n_channels), F.size("seen") + RANKED + most)
    used = F.concat("seen", F.transform("ranking", lambda r: r["channel"]))
    left = F.slice(F.array_except(F.sequence(F.lit(1), reach), used), 1, F.lit(most) - F.size("picked"))
    filled = F.when(F.size("picked") < most, F.transform(left, lambda c: F.struct(c.alias("channel"), F.lit(None).cast("double").alias("score"))))
    ours = F.transform("picked", lambda r: F.struct(r["channel"].alias("channel"), r["score"].alias("score")))
    suggested = (
        picked.select("nickname", "regulars", F.explode(F.concat(ours, F.coalesce(filled, F.array()))).alias("s"))
        .select("nickname", "regulars", "s.*")
        .join(channels, "channel")
        .withColumn("score", F.coalesce("score", _likelihood(F.lit(0), F.col("regulars"), share)))
    )
    order = Window.partitionBy("nickname").orderBy(F.desc("score"), "channel_key")
    return suggested.select("nickname", F.row_number().over(order).alias("rank"), "channel_key", "score")
