"""Dashboard searches over the chat table.

Channel, nickname and text comparisons ignore case and never trim. Searches
are plain filters, so Spark evaluates them inside the scan stage; only the
keyword search orders its result, as a top-k (``TakeOrderedAndProject``)
that keeps at most ``limit`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.constants import SEARCH_LIMIT
from chatlake.functions.text import contains_text, equals_ignore_case, like_contains
from chatlake.sources.tables import restrict_time

RESULT_COLUMNS = ["id", "ts", "nickname", "msg", "chat_type"]


def _require_channel(channel: str) -> None:
    if not channel:
        raise ValueError("channel must be a non-empty name")


def _equals(col: str, value: str, case_sensitive: bool):
    return F.col(col) == F.lit(value) if case_sensitive else equals_ignore_case(col, value)


def channel_history(messages: DataFrame, channel: str, case_sensitive: bool = False) -> DataFrame:
    """Every stored row of one channel, unordered and unlimited."""
    _require_channel(channel)
    return messages.filter(_equals("channel_name", channel, case_sensitive)).select(*RESULT_COLUMNS)


def nickname_search(
    messages: DataFrame, channel: str, nickname: str, case_sensitive: bool = False
) -> DataFrame:
    """Rows one nickname wrote in one channel (equality, ignoring case by default).

    An empty nickname returns the whole channel history.
    """
    _require_channel(channel)
    if not nickname:
        return channel_history(messages, channel, case_sensitive)
    return messages.filter(
        _equals("channel_name", channel, case_sensitive) & _equals("nickname", nickname, case_sensitive)
    ).select(*RESULT_COLUMNS)


def latest_matches(matches: DataFrame, limit: int = SEARCH_LIMIT) -> DataFrame:
    """The newest ``limit`` rows by ``ts`` then ``id``, descending, with a 1-based ``rank``.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps at most
    ``limit`` rows, and the ranking window sees only the final ``limit``.
    """
    top = matches.orderBy(F.desc("ts"), F.desc("id")).limit(limit)
    order = Window.orderBy(F.desc("ts"), F.desc("id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), *RESULT_COLUMNS)


def message_search(
    messages: DataFrame,
    channel: str,
    keyword: str,
    limit: int = SEARCH_LIMIT,
    literal: bool = False,
    ignore_accents: bool = False,
) -> DataFrame:
    """The newest ``limit`` rows of a channel whose text matches ``%keyword%``.

    ``%`` and ``_`` in the keyword are wildcards and case is ignored. Ties on
    ``ts`` are broken by ``id`` descending; ``rank`` is the 1-based position.
    With ``literal`` the keyword is matched as plain text; with
    ``ignore_accents`` channel and text comparisons also ignore accents
    (the keyword is then plain text, since accent folding applies to
    equality and containment, not to LIKE patterns).
    With an empty keyword the whole channel history is returned unordered,
    with a null rank.
    """
    _require_channel(channel)
    if not keyword:
        return channel_history(messages, channel).select(
            F.lit(None).cast("int").alias("rank"), *RESULT_COLUMNS
        )
    return latest_matches(
        messages.filter(_keyword_filter(channel, keyword, literal, ignore_accents)).select(*RESULT_COLUMNS),
        limit,
    )


def _keyword_filter(channel: str, keyword: str, literal: bool, ignore_accents: bool):
    """Channel equality plus the keyword test: a LIKE pattern, or literal containment."""
    text = (
        contains_text("msg", keyword, ignore_accents)
        if literal or ignore_accents
        else like_contains("msg", keyword)
    )
    return equals_ignore_case("channel_name", channel, ignore_accents) & text


def search_by_time_range(
    messages: DataFrame, channel: str, start, end, keyword: str | None = None
) -> DataFrame:
    """A channel's rows with ``start <= ts < end``, optionally matching a keyword.

    The time range reaches the scan and prunes date partitions.
    """
    _require_channel(channel)
    scoped = restrict_time(messages, start, end).filter(equals_ignore_case("channel_name", channel))
    if keyword:
        scoped = scoped.filter(like_contains("msg", keyword))
    return scoped.select(*RESULT_COLUMNS)
