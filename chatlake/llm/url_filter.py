"""Allow or block web addresses by host and path.

The rules form a trie: first the host's labels from the last to the first, then
the path's segments. The trie is built once from the rule list, a setting whose
size ``MAX_RULES`` bounds, and is broadcast. A rule fits its host and
all subdomains when the address's path starts with the rule's path. Of the
rules that fit, the one with the most host labels wins, then the one with the
longest path, then a block entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RULES = 1_000_000


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


class _Node:
    """Children by label or whole segment; path ends that stop inside a segment."""

    __slots__ = ("labels", "segments", "ends")

    def __init__(self) -> None:
        self.labels: dict[str, _Node] = {}
        self.segments: dict[str, _Node] = {}
        self.ends: dict[str, tuple[str, str]] = {}


def build_trie(rules: list[Rule]) -> _Node:
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can be broadcast")
    root = _Node()
    for rule in rules:
        node = root
        for label in reversed(rule.host.split(".")):
            node = node.labels.setdefault(label, _Node())
        *segments, end = rule.path.split("/")
        for segment in segments:
            node = node.segments.setdefault(segment, _Node())
        if node.ends.get(end, ("",))[0] != "block":
            node.ends[end] = (rule.verdict, rule.host + rule.path)
    return root


def _match_path(node: _Node, path: str) -> tuple[str, str] | None:
    found, at = None, 0
    while True:
        stop = path.find("/", at)
        segment = path[at:] if stop < 0 else path[at:stop]
        if node.ends:
            for length in range(len(segment), -1, -1):
                if segment[:length] in node.ends:
                    found = node.ends[segment[:length]]
                    break
        if stop < 0 or segment not in node.segments:
            return found
        node, at = node.segments[segment], stop + 1


def match(trie: _Node, host: str, path: str) -> tuple[str, str] | None:
    """The winning rule's verdict and text, or None where no rule fits."""
    node, found = trie, None
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        found = _match_path(node, path) or found
    return found


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def filter_urls(
    pages: DataFrame, rules: list[Rule], default: str = "allow", key: str = "page_id"
) -> DataFrame:
    """Judge every row's ``url``: ``key``, host, path, rule and verdict.

    Rows that no rule fits get ``default`` and a null rule. An address that is
    null or has no ``://`` has an empty host and path, so no rule fits it.
    Repeated rows are judged alike; other columns are not read.
    """
    spark = pages.sparkSession
    trie = spark.sparkContext.broadcast(build_trie(rules))
    if key in ("host", "path", "rule", "verdict"):
        raise ValueError(f"the key column may not be named {key}")

    @F.pandas_udf("struct<verdict string, rule string>")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [match(trie.value, h, p) or (default, None) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["verdict", "rule"])

    url = F.col("url")
    return (
        pages.select(F.col(key), host_of(url).alias("host"), path_of(url).alias("path"))
        .withColumn("judged", judge("host", "path"))
        .select(key, "host", "path", "judged.rule", "judged.verdict")
    )
