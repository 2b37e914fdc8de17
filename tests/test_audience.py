"""Chatter groups are near the best clustering; suggestions hold up against popular channels."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlake.functions.time import ts_lit
from chatlake.operators import audience
from chatlake.plans.audience import DEFAULT_BEFORE, classify_chatters, recommend_channels
from chatlake.schemas import CHAT_MESSAGES
from tests.oracle import duck

HABITS_SQL = """
SELECT nickname, count(*), count(*) FILTER (WHERE chat_type = '후원'), count(DISTINCT lower(channel_name)),
       count(DISTINCT CAST(timezone('Asia/Seoul', ts) AS DATE))
FROM chat_messages WHERE nickname <> '익명의 후원자' GROUP BY nickname
"""


def squared_distances(points: np.ndarray, groups: np.ndarray) -> float:
    return sum(((own - own.mean(0)) ** 2).sum() for g in np.unique(groups) for own in [points[groups == g]])


def best_known(points: np.ndarray, k: int, starts: int = 30) -> float:
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(40):
            groups = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[groups == g].mean(0) if (groups == g).any() else centres[g] for g in range(k)])
        best = min(best, squared_distances(points, groups))
    return best


def test_groups_are_close_to_the_best_known(spark, sf001):
    rows = classify_chatters(spark, sf001).collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(duck(sf001).execute(HABITS_SQL).fetchall())
    logs = np.log1p(np.array([tuple(r)[1:5] for r in rows], float))
    deviation = logs.std(0)
    points = (logs - logs.mean(0)) / np.where(deviation > 0, deviation, 1)
    groups = np.array([r.chatter_group for r in rows])
    assert squared_distances(points, groups) <= 1.2 * best_known(points, 4)
    assert len({tuple(r)[1:] for r in rows}) == len({tuple(r)[1:5] for r in rows})
    average = [np.mean([r.messages for r in rows if r.chatter_group == g]) for g in range(4)]
    assert average == sorted(average, reverse=True)


def chat(spark, rows: list[tuple]):
    """Messages made up for the test, from (nickname, channel)."""
    df = spark.createDataFrame(rows, "nickname string, channel_name string")
    extra = {"id": F.lit(1).cast("long"), "ts": ts_lit("2026-03-02"), "chat_type": F.lit("채팅"), "msg": F.lit("x")}
    return df.withColumns(extra).select(*CHAT_MESSAGES.names)


@pytest.mark.parametrize("names, groups", [([], set()), ("aab", {0, 1}), ("ab", {0}), ("aabbbbccccccddddddddee", {0, 1, 2, 3})])
def test_few_chatters(spark, names, groups):
    found = audience.group_chatters(chat(spark, [(n, "c") for n in names])).collect()
    assert {r.chatter_group for r in found} == groups


def test_suggestions_compare_well_with_popular_channels(spark, data_root):
    tables = f"{data_root}/sf0.1"
    suggested, ranks = defaultdict(set), defaultdict(list)
    for r in recommend_channels(spark, tables).collect():
        suggested[r.nickname].add(r.channel_key)
        ranks[r.nickname].append((r.rank, -r.score, r.channel_key))
    visits = "SELECT DISTINCT nickname, lower(channel_name) FROM chat_messages WHERE channel_name IS NOT NULL AND nickname <> '익명의 후원자' AND ts"
    seen, later = defaultdict(set), defaultdict(set)
    for target, sign in ((seen, "<"), (later, ">=")):
        for nickname, channel in duck(tables).execute(f"{visits} {sign} TIMESTAMPTZ '{DEFAULT_BEFORE}+00'").fetchall():
            target[nickname].add(channel)
    popular = [c for c, _ in Counter(c for own in seen.values() for c in own).most_common()]
    assert set(suggested) == {n for n, own in seen.items() if len(own) < len(popular)}
    assert all(len(own) == min(10, len(popular) - len(seen[n])) and not own & seen[n] for n, own in suggested.items())
    assert all(sorted(own) == sorted(own, key=lambda r: r[1:]) for own in ranks.values())
    judged = {n: new for n in seen if (new := (later[n] - seen[n]) & set(popular))}
    ours = sum(bool(suggested[n] & new) for n, new in judged.items())
    baseline = sum(bool(set([c for c in popular if c not in seen[n]][:10]) & new) for n, new in judged.items())
    assert ours >= 0.9 * baseline > 0, (ours, baseline)


def test_chatters_who_know_most_channels_get_the_rest(spark, monkeypatch):
    monkeypatch.setattr(audience, "RANKED", 5)
    rows = [("all", f"C{i:02}") for i in range(30)] + [("most", f"c{i:02}") for i in range(26)] + [("one", "c29")]
    found = defaultdict(list)
    for r in audience.recommend_channels(chat(spark, rows), "2026-03-03").orderBy("nickname", "rank").collect():
        found[r.nickname].append(r.channel_key)
    assert set(found) == {"most", "one"}
    assert found["most"] == ["c29", "c26", "c27", "c28"]
    assert len(found["one"]) == 10 and "c29" not in found["one"]
