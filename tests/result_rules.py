"""A plain-Python statement of the result-message rules, used as a brute-force check."""

from __future__ import annotations

import datetime as dt
import json
import math

from wintally.schemas import NATURAL_KEY, STORED_COLUMNS

SPECIAL = {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}


def _time(v):
    if not isinstance(v, str):
        return None
    try:
        t = dt.datetime.fromisoformat(v)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def _long(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _double(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and v in SPECIAL:
        return SPECIAL[v]
    return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, float):
        return repr(v)
    return json.dumps(v)


def flatten(value):
    """(13 stored columns as a dict, reason or None) for one message value."""
    if value is None:
        return None, "null_value"
    text = value.decode("utf-8", errors="replace")
    try:
        doc = json.loads(text)
    except ValueError:
        return None, "not_json"
    if not isinstance(doc, dict):
        return None, "not_json"
    window = doc.get("window")
    window = window if isinstance(window, dict) else {}
    start, end = _time(window.get("start")), _time(window.get("end"))
    if start is None or end is None:
        return None, "no_window"
    row = {
        "window_start": start,
        "window_end": end,
        "group_column_name": _text(doc.get("group_column_name")),
        "group_column_value": _text(doc.get("group_value")),
        "condition": _text(doc.get("condition")),
        "count": _long(doc.get("count")),
    }
    for c in STORED_COLUMNS[6:]:
        row[c] = _double(doc.get(c))
    return row, None


def latest(messages, key, accept=lambda row: True):
    """Apply accepted rows in (timestamp, partition, offset) order; last write wins per key."""
    table = {}
    for m in sorted(messages, key=lambda m: (m["timestamp"], m["partition"], m["offset"])):
        row, reason = flatten(m["value"])
        if reason is None and accept(row):
            table[tuple(row[k] for k in key)] = row
    return table


def natural(messages):
    return latest(messages, NATURAL_KEY)


def window_min(messages):
    return latest(messages, ["window_start", "window_end", "min"], accept=lambda r: r["min"] is not None)
