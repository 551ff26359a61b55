"""A plain-Python statement of the trip decoding rules, used as a brute-force check."""

from __future__ import annotations

import datetime as dt
import math
import re

from wintally.schemas import TRIP_FIELDS, TRIP_HEADER

INT = re.compile(r"[+-]?[0-9]+")
DOUBLE = re.compile(r"[ \t]*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)[ \t]*")
TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,9}))?")


def split_csv(line: str) -> list[str]:
    """Fields of a line, quoted fields unquoted; a broken quote does not quote."""
    out, i, n = [], 0, len(line)
    while True:
        field = None
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if closed and (j == n or line[j] == ","):
                field, i = ("q", "".join(buf)), j
        if field is None:
            k = line.find(",", i)
            k = n if k < 0 else k
            field, i = ("r", line[i:k]), k
        out.append(field)
        if i >= n:
            return out
        i += 1
        if i == n:
            out.append(("r", ""))
            return out


def parse(kind: str, raw: tuple[str, str]):
    """(value, failed) for one field."""
    quoted, text = raw
    if not quoted == "q" and text == "":
        return None, False
    name = type(kind).__name__
    if name == "StringType":
        return text, False
    if name == "IntegerType":
        if INT.fullmatch(text):
            v = int(text)
            if -(2**31) <= v < 2**31:
                return v, False
        return None, True
    if name == "DoubleType":
        if DOUBLE.fullmatch(text):
            return float(text.strip(" \t").replace("Infinity", "inf")), False
        return None, True
    m = TIME.fullmatch(text)
    if m:
        y, mo, d, h, mi, s, frac = m.groups()
        try:
            micros = int((frac or "0").ljust(6, "0")[:6])
            return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros), False
        except ValueError:
            return None, True
    return None, True


def strip_ending(text: str) -> str:
    for end in ("\r\n", "\n", "\r"):
        if text.endswith(end):
            return text[: -len(end)]
    return text


def decode(value: bytes | None):
    """(19 values, reason or None) for one message value."""
    if value is None:
        return [None] * 19, "null_value"
    try:
        text, utf8 = value.decode("utf-8"), True
    except UnicodeDecodeError:
        text, utf8 = value.decode("utf-8", errors="replace"), False
    line = strip_ending(text)
    fields = split_csv(line)
    values, bad = [], False
    for i, (_, kind) in enumerate(TRIP_FIELDS):
        v, failed = parse(kind, fields[i]) if i < len(fields) else (None, False)
        values.append(v)
        bad = bad or failed
    if not utf8:
        reason = "not_utf8"
    elif line == TRIP_HEADER:
        reason = "header"
    elif len(fields) != 19:
        reason = "field_count"
    elif bad:
        reason = "bad_field"
    else:
        reason = None
    return values, reason


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b
