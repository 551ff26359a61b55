"""Payload text helpers: UTF-8 decoding and encoding, line endings, keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(payload: Column) -> Column:
    """Decode a binary payload as UTF-8; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def is_utf8(payload: Column) -> Column:
    """True when the bytes of a binary payload are valid UTF-8."""
    return F.is_valid_utf8(payload.cast("string"))


def utf8_bytes(text: Column) -> Column:
    """Encode text as UTF-8 bytes."""
    return F.encode(text, "UTF-8")


def strip_line_ending(text: Column) -> Column:
    """Remove one trailing line ending (LF, CRLF or a lone CR)."""
    n = F.length(text)
    return (
        F.when(text.endswith("\r\n"), text.substr(F.lit(1), n - 2))
        .when(text.endswith("\n") | text.endswith("\r"), text.substr(F.lit(1), n - 1))
        .otherwise(text)
    )


def random_key() -> Column:
    """A fresh random version-4 UUID as 36 lower-case characters."""
    return F.expr("uuid()")
