"""Normalize raw chat-socket frames into chat messages.

A frame is JSON text ``{"cmd": int, "bdy": [entry, ...]}``. Only chat
(93101) and donation (93102) commands carry messages. Each entry is parsed
as a ``map<string,string>`` so that an absent key stays distinct from a JSON
null, which both rule sets depend on.

Everything here is a stateless column transform: frames are filtered on
``cmd`` before their bodies are exploded, each entry is parsed once, and the
strict rule that a bad entry discards the rest of its frame is evaluated
with array functions inside the frame's row, so no shuffle is needed. The
same transforms run on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.constants import (
    ANONYMOUS_DONOR,
    ANONYMOUS_UID,
    CHAT,
    CMD_CHAT,
    CMD_DONATION,
    DONATION,
)
from chatlake.functions.text import is_json_object
from chatlake.schemas import ENTRY_JSON, FRAME_JSON

# Milliseconds of the first and last moment that a timestamp can show.
EARLIEST_TIME, LATEST_TIME = -62_135_596_800_000, 253_402_300_799_999

# A string right after a bracket or comma that begins with a brace or an escape.
STRING_ENTRY = r'[\[,]\s*"\s*[{\\]'

MESSAGE_COMMANDS = (CMD_CHAT, CMD_DONATION)

NORMALIZED_COLUMNS = [
    "channel_id",
    "received_at",
    "pos",
    "chat_type",
    "nickname",
    "msg",
    "event_time",
]


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add ``cmd`` and ``bdy``; both are null when the text is not a JSON object.

    An entry that is a string becomes null, so that object text inside a string
    does not pass for an object.
    """
    parsed = F.when(is_json_object(F.col("frame")), F.from_json("frame", FRAME_JSON))
    typed = F.from_json("frame", "bdy array<variant>")["bdy"]
    objects = F.zip_with(
        parsed["bdy"], typed, lambda e, v: F.when(F.schema_of_variant(v) != "STRING", e)
    )
    # Where a string element can't begin with a brace, the second parse is left out.
    suspect = F.col("frame").rlike(STRING_ENTRY)
    return frames.withColumn("cmd", parsed["cmd"]).withColumn(
        "bdy", F.when(suspect & typed.isNotNull(), objects).otherwise(parsed["bdy"])
    )


def chat_type_of(cmd: Column) -> Column:
    """The chat type a command carries, null for control commands."""
    return F.when(cmd == F.lit(CMD_CHAT), F.lit(CHAT)).when(
        cmd == F.lit(CMD_DONATION), F.lit(DONATION)
    )


def classify_frames(parsed: DataFrame) -> DataFrame:
    """Keep chat and donation frames and label them with ``chat_type``."""
    return parsed.filter(F.col("cmd").isin(*MESSAGE_COMMANDS)).withColumn(
        "chat_type", chat_type_of(F.col("cmd"))
    )


def entry_maps(bdy: Column) -> Column:
    """Each body element parsed as a map; null for elements that are not objects."""
    return F.transform(bdy, lambda e: F.from_json(e, ENTRY_JSON))


# Predicates over one parsed entry ``m``. They are plain column expressions,
# so they work on exploded rows and inside array lambdas alike.


def _has(m: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def _is_anonymous(m: Column) -> Column:
    return F.coalesce(m["uid"] == F.lit(ANONYMOUS_UID), F.lit(False))


def _profile(m: Column) -> Column:
    """The profile as a map: parsed from JSON text or from an inline object."""
    return F.when(is_json_object(m["profile"]), F.from_json(m["profile"], ENTRY_JSON))


def _msg_time(m: Column) -> Column:
    """Epoch milliseconds; null unless they fall in the years 1 to 9999."""
    time = m["msgTime"].try_cast("bigint")
    return F.when(time.between(EARLIEST_TIME, LATEST_TIME), time)


def entry_is_valid(m: Column, profile: Column | None = None) -> Column:
    """Whether an entry yields a message under the default (lenient) rules."""
    profile = _profile(m) if profile is None else profile
    named_ok = _has(m, "msg") & (~_has(m, "profile") | profile.isNotNull())
    time_ok = ~_has(m, "msgTime") | _msg_time(m).isNotNull()
    return m.isNotNull() & (_is_anonymous(m) | named_ok) & time_ok


def entry_is_cut(m: Column) -> Column:
    """Whether an entry ends its frame under the strict rules."""
    return (
        m.isNull()
        | ~_has(m, "uid")
        | ~_has(m, "msgTime")
        | _msg_time(m).isNull()
        | (_is_anonymous(m) & ~_has(m, "msg"))
    )


def entry_is_valid_strict(m: Column, profile: Column | None = None) -> Column:
    """Whether an uncut entry yields a message under the strict rules."""
    profile = _profile(m) if profile is None else profile
    named_ok = (
        _has(m, "msg")
        & _has(m, "profile")
        & profile.isNotNull()
        & F.coalesce(F.map_contains_key(profile, F.lit("nickname")), F.lit(False))
    )
    return _is_anonymous(m) | named_ok


def resolve_nickname(m: Column, profile: Column) -> Column:
    """The sender's display name: the anonymous-donor name, else the profile's nickname."""
    return F.when(_is_anonymous(m), F.lit(ANONYMOUS_DONOR)).otherwise(profile["nickname"])


def _with_profiles(entries: Column) -> Column:
    """Pair each parsed entry with its parsed profile, so each is parsed once."""
    return F.transform(entries, lambda m: F.struct(m.alias("m"), _profile(m).alias("p")))


def explode_entries(frames: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per body element of classified frames: ``pos``, entry map ``m``, profile ``p``.

    Expects ``entries`` (the parsed body) on each frame row; an empty body
    gives no rows.
    """
    keep = keep or []
    return frames.select(
        "channel_id",
        "received_at",
        "chat_type",
        *keep,
        F.posexplode(_with_profiles(F.col("entries"))).alias("pos", "e"),
    ).select("channel_id", "received_at", "chat_type", *keep, "pos", "e.m", "e.p")


def filter_entries(entries: DataFrame, strict: bool = False) -> DataFrame:
    """Keep the entries that yield a message under the default or strict rules."""
    m, profile = F.col("m"), F.col("p")
    valid = entry_is_valid(m, profile)
    if strict:
        valid = valid & entry_is_valid_strict(m, profile)
    return entries.filter(valid)


def normalize_entries(entries: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Message columns of valid entries.

    An absent ``msg`` becomes ``''`` (an explicit null stays null); an absent
    ``msgTime`` becomes the epoch.
    """
    keep = keep or []
    m = F.col("m")
    msg = F.when(_has(m, "msg"), m["msg"]).otherwise(F.lit(""))
    event_time = F.when(
        _has(m, "msgTime"), F.timestamp_millis(_msg_time(m))
    ).otherwise(F.timestamp_millis(F.lit(0)))
    return entries.select(
        "channel_id",
        "received_at",
        F.col("pos").cast("int").alias("pos"),
        "chat_type",
        resolve_nickname(m, F.col("p")).alias("nickname"),
        msg.alias("msg"),
        event_time.alias("event_time"),
        _has(m, "msgTime").alias("has_msg_time"),
        *keep,
    )


def cut_at_first_bad_entry(frames: DataFrame) -> DataFrame:
    """Strict rules: drop each frame's first cut entry and every entry after it."""
    cut = F.array_position(F.transform("entries", lambda m: entry_is_cut(m)), True)
    return frames.withColumn(
        "entries", F.when(cut > 0, F.slice("entries", 1, cut - 1)).otherwise(F.col("entries"))
    )


def normalize_frames(frames: DataFrame, strict: bool = False, keep: list[str] | None = None) -> DataFrame:
    """One row per message entry of chat and donation frames.

    Returns ``channel_id, received_at, pos, chat_type, nickname, msg,
    event_time`` plus ``has_msg_time`` and any ``keep`` columns of the
    frame (``frame`` itself is needed to derive stable ids).

    Default rules: a non-object entry is skipped; the anonymous uid gives the
    anonymous-donor nickname and skips the msg and profile tests; a named
    entry needs a ``msg`` key and, when ``profile`` is present, a profile that
    is an object or JSON text of one. An absent ``msgTime`` gives the epoch,
    a null one drops the entry, an absent ``msg`` gives ``''``.

    Strict rules: entries are taken in body order and the first entry that
    lacks ``uid`` or ``msgTime``, has a null ``msgTime``, or is anonymous
    without ``msg`` discards itself and every later entry of the frame; named
    entries also need a profile object with a ``nickname`` key.

    Each frame and each entry is parsed once: the entry maps and their
    profiles are built inside the frame's row before the body is exploded.
    """
    keep = keep or []
    base = classify_frames(parse_frames(frames)).filter(F.size("bdy") > 0)
    base = base.withColumn("entries", entry_maps(F.col("bdy")))
    if strict:
        base = cut_at_first_bad_entry(base)
    entries = filter_entries(explode_entries(base, keep), strict)
    return normalize_entries(entries, keep)


def channel_names(catalog: DataFrame) -> DataFrame:
    """One display name per channel id from the catalog.

    Among an id's rows with a non-null name, takes the one with the most
    viewers (null lowest), then the lowest name. The result is one row per
    channel, a dimension much smaller than the chat it labels.
    """
    ordering = F.struct(
        F.col("concurrent_user_count").isNull(),
        -F.col("concurrent_user_count"),
        F.col("channel_name"),
    )
    return (
        catalog.filter(F.col("channel_name").isNotNull())
        .groupBy("channel_id")
        .agg(F.min_by("channel_name", ordering).alias("channel_name"))
    )


def message_id(channel_id: Column, frame: Column, pos: Column) -> Column:
    """A 64-bit id that depends only on the channel, the frame text and the entry position."""
    return F.xxhash64(channel_id, frame, pos)


def entry_key(channel_id: Column, frame: Column, pos: Column) -> Column:
    """A 128-bit key of an entry, which tells entries apart that share a message id."""
    return F.unhex(F.md5(F.concat_ws("\n", channel_id, pos.cast("string"), frame)))


def name_messages(normalized: DataFrame, names: DataFrame) -> DataFrame:
    """Attach each message's channel display name; unknown channels give no rows.

    An inner equi-join on ``channel_id`` against the one-row-per-channel
    dimension. Messages are skewed by channel (one channel may carry a third
    of them). Spark broadcasts the dimension while its size in bytes is below
    the session's threshold; beyond it, adaptive execution splits the hot
    channel's partition of the shuffle join.
    """
    return normalized.join(names, "channel_id", "inner")


def to_chat_rows(named: DataFrame) -> DataFrame:
    """Chat-table rows, with their ``entry_key``, from named messages that still carry ``frame``."""
    return named.select(
        message_id(F.col("channel_id"), F.col("frame"), F.col("pos")).alias("id"),
        "channel_name",
        F.col("event_time").alias("ts"),
        "chat_type",
        "nickname",
        "msg",
        entry_key(F.col("channel_id"), F.col("frame"), F.col("pos")).alias("entry_key"),
    )


def frame_problems(frames: DataFrame, names: DataFrame) -> DataFrame:
    """Frames that yield no message, with the first reason that applies.

    Reasons, in order: ``not_object`` (no JSON object with an integer cmd),
    ``control`` (not a chat or donation command), ``no_body`` (absent, null,
    non-array or empty body), ``no_valid_entry`` (no entry passes the default
    rules) and ``unknown_channel`` (no catalog name for the channel).
    Repeated frames are reported as often as they occur.
    """
    parsed = parse_frames(frames)
    known = names.select("channel_id", F.lit(True).alias("_known"))
    has_valid = F.exists(entry_maps(F.col("bdy")), lambda m: entry_is_valid(m))
    reason = (
        F.when(F.col("cmd").isNull(), F.lit("not_object"))
        .when(~F.col("cmd").isin(*MESSAGE_COMMANDS), F.lit("control"))
        .when(F.col("bdy").isNull() | (F.size("bdy") == 0), F.lit("no_body"))
        .when(~has_valid, F.lit("no_valid_entry"))
        .when(F.col("_known").isNull(), F.lit("unknown_channel"))
    )
    return (
        parsed.join(known, "channel_id", "left")
        .select("channel_id", "received_at", "frame", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
