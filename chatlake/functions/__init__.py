"""Column expressions shared by the operators."""

from chatlake.functions.text import (
    channel_key,
    equals_ignore_case,
    like_contains,
    split_words,
)
from chatlake.functions.time import (
    floor_time,
    format_local,
    hour_floor,
    local_date,
    to_local_time,
    ts_lit,
    utc_date,
)

__all__ = [
    "channel_key",
    "equals_ignore_case",
    "like_contains",
    "split_words",
    "floor_time",
    "format_local",
    "hour_floor",
    "local_date",
    "to_local_time",
    "ts_lit",
    "utc_date",
]
