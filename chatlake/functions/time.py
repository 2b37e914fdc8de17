"""Time expressions that give the same answer in any session time zone.

Window starts are epoch-aligned, so they are computed on microseconds since
the epoch. Local calendar values go through ``convert_timezone``, whose
two-argument form turns an instant into the wall-clock time of the target
zone regardless of the session zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatlake.constants import LOCAL_LABEL_FORMAT, LOCAL_TZ

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def epoch_micros(value) -> int:
    """Microseconds since the epoch for a datetime, ISO string or number.

    Strings and naive datetimes are read as UTC; a trailing ``UTC`` or
    ``Z`` is accepted.
    """
    if isinstance(value, (int,)):
        return value
    if isinstance(value, str):
        text = value.strip()
        if text.endswith(" UTC"):
            text = text[:-4]
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        value = _dt.datetime.fromisoformat(text)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def floor_micros(micros: int, seconds: int) -> int:
    """Round epoch microseconds down to a multiple of ``seconds``."""
    step = seconds * MICROS_PER_SECOND
    return micros - micros % step


def ts_lit(value) -> Column:
    """A timestamp literal for an instant given as datetime, string or micros."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def floor_time(col: Column | str, seconds: int) -> Column:
    """Round a timestamp down to an epoch-aligned boundary of ``seconds``."""
    us = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    step = F.lit(seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(us - F.pmod(us, step))


def hour_floor(col: Column | str) -> Column:
    """The UTC hour a timestamp falls in."""
    return floor_time(col, 3600)


def utc_date(col: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    us = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    return F.date_from_unix_date(F.floor(us / F.lit(MICROS_PER_DAY)).cast("int"))


def parse_stored_time(col: Column | str) -> Column:
    """A stored time as a timestamp: text is parsed (null when it does not parse)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c.cast("string"))


def to_local_time(col: Column | str, tz: str = LOCAL_TZ) -> Column:
    """Wall-clock time of an instant in ``tz``, as TIMESTAMP_NTZ."""
    c = F.col(col) if isinstance(col, str) else col
    return F.convert_timezone(None, F.lit(tz), c)


def local_date(col: Column | str, tz: str = LOCAL_TZ) -> Column:
    """Calendar date of an instant in ``tz``."""
    return F.to_date(to_local_time(col, tz))


def format_local(
    col: Column | str, pattern: str = LOCAL_LABEL_FORMAT, tz: str = LOCAL_TZ
) -> Column:
    """Format an instant as wall-clock text in ``tz``."""
    return F.date_format(to_local_time(col, tz), pattern)
