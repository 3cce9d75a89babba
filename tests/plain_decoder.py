"""A plain-Python restatement of the topic decoding rules, for tests."""

from __future__ import annotations

import datetime as dt
import json
import math

import pandas as pd

STRINGS = ["id", "title", "author", "subreddit", "url", "text"]
FIELDS = ["id", "title", "author", "subreddit", "upvotes", "url", "created_utc", "text", "is_self"]


def _num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def decode(value):
    """(reason, fields): reason is None for accepted records."""
    if value is None:
        return "null_value", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_json", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    out = {}
    for f in STRINGS:
        v = obj.get(f)
        out[f] = v if isinstance(v, str) else None
    up = obj.get("upvotes")
    out["upvotes"] = up if (isinstance(up, int) and not isinstance(up, bool) and -2**31 <= up < 2**31) else None
    cu = obj.get("created_utc")
    out["created_utc"] = float(cu) if _num(cu) else None
    sf = obj.get("is_self")
    out["is_self"] = sf if isinstance(sf, bool) else None
    if not out["id"]:
        return "missing_id", out
    c = out["created_utc"]
    if c is None or not math.isfinite(c) or not (0 <= c < 253402300800):
        return "bad_time", out
    return None, out


def decoded_frame(records: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for rec in records.itertuples(index=False):
        reason, f = decode(rec.value)
        if reason is None:
            t = dt.datetime.fromtimestamp(math.floor(f["created_utc"]), tz=dt.timezone.utc).replace(tzinfo=None)
            rows.append({"offset": rec.offset, "timestamp": rec.timestamp, **f,
                         "post_time": t, "post_date": t.date()})
    return pd.DataFrame(rows, columns=["offset", "timestamp", *FIELDS, "post_time", "post_date"])


def rejected_frame(records: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for rec in records.itertuples(index=False):
        reason, _ = decode(rec.value)
        if reason is not None:
            raw = None
            if rec.value is not None:
                try:
                    raw = bytes(rec.value).decode("utf-8")
                except UnicodeDecodeError:
                    raw = None
            rows.append({"offset": rec.offset, "timestamp": rec.timestamp, "raw": raw, "reason": reason})
    return pd.DataFrame(rows, columns=["offset", "timestamp", "raw", "reason"])
