"""A row-at-a-time Python statement of the frame rules, used to test the Spark version."""

from __future__ import annotations

import datetime as dt
import json

ANON = "익명의 후원자"
TYPES = {93101: "채팅", 93102: "후원"}
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
MISSING = object()


def _text(v):
    """A JSON value as Spark's map<string,string> parse shows it."""
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _as_map(v):
    """Parse a profile value (text or inline object) to a dict, else None."""
    if isinstance(v, dict):
        return v
    if isinstance(v, str):
        try:
            obj = json.loads(v)
        except ValueError:
            return None
        return obj if isinstance(obj, dict) else None
    return None


def _millis(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str):
        try:
            return int(v.strip())
        except ValueError:
            return None
    return None


def normalize(rows, strict=False):
    """rows: (channel_id, received_at, frame) → list of normalized tuples."""
    out = []
    for channel_id, received_at, frame in rows:
        try:
            obj = json.loads(frame)
        except (ValueError, TypeError):
            continue
        if not isinstance(obj, dict):
            continue
        cmd = obj.get("cmd")
        if isinstance(cmd, bool) or not isinstance(cmd, int) or cmd not in TYPES:
            continue
        bdy = obj.get("bdy")
        if not isinstance(bdy, list) or not bdy:
            continue
        for pos, e in enumerate(bdy):
            if strict:
                if (
                    not isinstance(e, dict)
                    or "uid" not in e
                    or "msgTime" not in e
                    or _millis(e["msgTime"]) is None
                    or (e.get("uid") == "anonymous" and "msg" not in e)
                ):
                    break
            if not isinstance(e, dict):
                continue
            anon = e.get("uid") == "anonymous"
            profile = _as_map(e["profile"]) if "profile" in e else MISSING
            if not anon:
                if "msg" not in e:
                    continue
                if strict:
                    if profile is MISSING or profile is None or "nickname" not in profile:
                        continue
                elif profile is None:
                    continue
            if "msgTime" in e:
                ms = _millis(e["msgTime"])
                if ms is None:
                    continue
                event_time = EPOCH + dt.timedelta(milliseconds=ms)
            else:
                event_time = EPOCH
            if anon:
                nickname = ANON
            elif profile is MISSING or profile is None:
                nickname = None
            else:
                nickname = _text(profile.get("nickname"))
            msg = _text(e["msg"]) if "msg" in e else ""
            out.append((channel_id, received_at, pos, TYPES[cmd], nickname, msg, event_time))
    return out
