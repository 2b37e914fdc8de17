"""Even out running collector shards while moving few channels.

A moved channel must reconnect and loses chat meanwhile, so channels stay where
they are as long as no shard exceeds the limit. Which channels look alike depends
on their follower count and shards alone. One task therefore decides over the
distinct combinations and how many channels have each, and every channel then
finds its shard by its rank within its combination.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.constants import SHARD_COUNT

SLACK_PERCENT = 10
ALIKE = ["home", "fresh", "follower_count"]
SPLIT_SCHEMA = "home int, fresh int, follower_count long, shards array<int>, ends array<long>"


class _Shards:
    """Shards under a load limit; ``kinds`` are ``(home, fresh, weight, channels)``, home -1 for none."""

    def __init__(self, kinds: list[tuple[int, int, int, int]], k: int, limit: int):
        self.kinds, self.limit = kinds, limit
        self.held = [Counter() for _ in range(k)]
        self.loads = [0] * k

    def put(self, kind: int, shard: int, n: int) -> None:
        self.held[shard][kind] += n
        self.loads[shard] += n * self.kinds[kind][2]

    def fewest(self, shard: int, excess: int, below: float = float("inf")) -> Counter | None:
        """The fewest channels lighter than ``below`` that weigh ``excess`` together, if there are any."""
        held = self.held[shard]
        own = sorted((self.kinds[i][2], i) for i, n in held.items() if n and self.kinds[i][2] < below)
        out = Counter()
        while excess > 0:
            if not own:
                return None
            at = bisect_left(own, (excess, -1))
            if at < len(own):
                out[own[at][1]] += 1
                break
            weight, kind = own.pop()
            n = min(held[kind], (excess - 1) // weight) if weight else 0
            if n == 0:
                return None
            out[kind] += n
            excess -= n * weight
            if n < held[kind]:
                own.append((weight, kind))  # one more of this kind is enough
        return out

    def settle(self) -> bool:
        """Keep channels at home, move the fewest out of full shards; False if some find no room."""
        waiting = []
        for kind, (home, _, weight, n) in enumerate(self.kinds):
            if home < 0:
                waiting.append((-weight, kind, n))
            else:
                self.put(kind, home, n)
        for shard, load in enumerate(self.loads):
            for kind, n in self.fewest(shard, load - self.limit).items():
                self.put(kind, shard, -n)
                waiting.append((-self.kinds[kind][2], kind, n))
        heapq.heapify(waiting)
        while waiting:
            weight, kind, n = heapq.heappop(waiting)
            for _ in range(n):
                shard = self.loads.index(min(self.loads))
                if self.loads[shard] - weight > self.limit:
                    # Lighter channels make room, in the shard where that takes the fewest.
                    full = [load - weight - self.limit for load in self.loads]
                    rooms = [(self.fewest(s, excess, -weight), s) for s, excess in enumerate(full)]
                    rooms = [(out.total(), s, out) for out, s in rooms if out is not None]
                    if not rooms:
                        return False
                    _, shard, out = min(rooms, key=lambda room: room[:2])
                    for lighter, m in out.items():
                        self.put(lighter, shard, -m)
                        heapq.heappush(waiting, (-self.kinds[lighter][2], lighter, m))
                self.put(kind, shard, 1)
        return True

    def adopt_fresh(self) -> None:
        """Take the fresh plan, its shards numbered so that many channels stay at home."""
        k = len(self.loads)
        shared = Counter({(fresh, home): 0 for fresh in range(k) for home in range(k)})
        for home, fresh, _, n in self.kinds:
            if home >= 0:
                shared[fresh, home] += n
        number = {}
        for fresh, home in sorted(shared, key=lambda pair: (-shared[pair], pair)):
            if fresh not in number and home not in number.values():
                number[fresh] = home
        for kind, (_, fresh, _, n) in enumerate(self.kinds):
            self.put(kind, number[fresh], n)

    def moved(self) -> int:
        """How many channels are in another shard than before."""
        return sum(
            n for shard, held in enumerate(self.held) for i, n in held.items() if self.kinds[i][0] not in (-1, shard)
        )

    def send_home(self) -> None:
        """Return every moved channel whose old shard has room for it."""
        returned = True
        while returned:
            returned = False
            for shard, held in enumerate(self.held):
                for kind, n in list(held.items()):
                    home, _, weight, _ = self.kinds[kind]
                    if n == 0 or home in (-1, shard):
                        continue
                    room = self.limit - self.loads[home]
                    n = min(n, room // weight) if weight else n
                    if n > 0:
                        self.put(kind, shard, -n)
                        self.put(kind, home, n)
                        returned = True


def split_kinds(kinds: list[tuple[int, int, int, int]], k: int, slack_percent: int = SLACK_PERCENT) -> list[Counter]:
    """Per shard, how many channels of each kind it gets.

    The limit is the heaviest shard of the fresh plan plus the slack, so the fresh
    plan itself always fits. It is taken where it moves fewer channels, or where
    kept channels leave no room for a heavy one.
    """
    fresh_loads = [0] * k
    for _, fresh, weight, n in kinds:
        fresh_loads[fresh] += weight * n
    limit = max(fresh_loads) * (100 + slack_percent) // 100
    kept, dealt = _Shards(kinds, k, limit), _Shards(kinds, k, limit)
    dealt.adopt_fresh()
    options = [kept, dealt] if kept.settle() else [dealt]
    for shards in options:
        shards.send_home()
    return min(options, key=_Shards.moved).held


def rebalance(
    fresh: DataFrame, running: DataFrame, k: int = SHARD_COUNT, slack_percent: int = SLACK_PERCENT
) -> DataFrame:
    """The channels of the ``fresh`` plan with ``old_shard``, ``shard_id`` and ``moved``.

    ``running`` holds ``channel_id, shard_id`` of the plan the collectors run now.
    Channels whose shard is not among the ``k`` any more are placed anew.
    """

    def split(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values(ALIKE, ignore_index=True)
        held = split_kinds(list(counts[[*ALIKE, "n"]].itertuples(index=False, name=None)), k, slack_percent)
        shards, ends = [], []
        for kind in range(len(counts)):
            own = [(shard, h[kind]) for shard, h in enumerate(held) if h[kind]]
            shards.append([shard for shard, _ in own])
            ends.append(pd.Series([n for _, n in own]).cumsum().tolist())
        return counts[ALIKE].assign(shards=shards, ends=ends)

    old = running.select("channel_id", F.col("shard_id").cast("int").alias("old_shard"))
    home = F.when(F.col("old_shard").between(0, k - 1), F.col("old_shard")).otherwise(-1)
    channels = (
        fresh.withColumnRenamed("shard_id", "fresh").join(old, "channel_id", "left").withColumn("home", home)
    )
    splits = channels.groupBy(*ALIKE).agg(F.count(F.lit(1)).alias("n")).groupBy().applyInPandas(split, SPLIT_SCHEMA)
    rank = F.row_number().over(Window.partitionBy(*ALIKE).orderBy("channel_id")) - 1
    return (
        channels.withColumn("_rank", rank)
        .join(splits, ALIKE)
        .withColumn("shard_id", F.get("shards", F.size(F.filter("ends", lambda end: end <= F.col("_rank")))))
        .select(
            "channel_id",
            "channel_name",
            "concurrent_user_count",
            "follower_count",
            "old_shard",
            "shard_id",
            F.coalesce(F.col("old_shard") != F.col("shard_id"), F.lit(False)).alias("moved"),
        )
    )


def move_summary(plan: DataFrame, k: int = SHARD_COUNT) -> DataFrame:
    """One row per shard: follower total, channels, and how many of them moved in or are new."""
    per_shard = plan.groupBy("shard_id").agg(
        F.sum("follower_count").alias("follower_sum"),
        F.count(F.lit(1)).alias("channel_count"),
        F.count_if("moved").alias("moved_in"),
        F.count_if(F.col("old_shard").isNull()).alias("new_channels"),
    )
    shards = plan.sparkSession.range(k).select(F.col("id").cast("int").alias("shard_id"))
    return shards.join(per_shard, "shard_id", "left").fillna(0)
