"""Decode raw trip messages (one CSV line per message) into typed trips.

Every message is kept and classified.  A message is malformed, with the
first reason that applies, when:

* ``null_value`` - the value is null;
* ``not_utf8``   - its bytes are not valid UTF-8 (they decode with U+FFFD);
* ``header``     - the line is the trip file's header line;
* ``field_count`` - it does not have exactly 19 fields (empty lines included);
* ``bad_field``  - some non-empty field does not parse as its type.

The decoder and the rejects table come from the same classification, so
together they account for every message exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.csv_fields import field_text, split_fields, typed_fields
from ..functions.text import is_utf8, strip_line_ending, utf8_text
from ..schemas import TRIP_COLUMNS, TRIP_HEADER, TRIP_SCHEMA

REASONS = ("null_value", "not_utf8", "header", "field_count", "bad_field")


def parse_trip_lines(lines: DataFrame, line: str, keep: list[str]) -> DataFrame:
    """Parse a text column of CSV lines into the 19 typed trip fields.

    Adds ``_fields_n`` (number of fields, null for a null line) and
    ``_bad_field`` (a non-empty field failed to parse).
    """
    stripped = lines.select(*keep, strip_line_ending(F.col(line)).alias("_line"))
    split = stripped.select(*keep, "_line", split_fields(F.col("_line")).alias("_fields"))
    names = [f"_t{i}" for i in range(len(TRIP_SCHEMA.fields))]
    texts = split.select(
        *keep, "_line", F.size("_fields").alias("_fields_n"),
        *[field_text(F.col("_fields"), i).alias(n) for i, n in enumerate(names)],
    )
    typed, any_bad = typed_fields([F.col(n) for n in names], TRIP_SCHEMA)
    parsed = F.struct(F.col("_line").alias("_line"), *typed, F.col("_fields_n").alias("_fields_n"),
                      any_bad.alias("_bad_field"))
    # A generator is a barrier the optimizer does not push filters through, so
    # the parse runs once per line even when a filter on its result follows.
    return texts.select(*keep, F.inline(F.array(parsed)))


def _reason(value: Column) -> Column:
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~F.col("_utf8"), F.lit("not_utf8"))
        .when(F.col("_line") == TRIP_HEADER, F.lit("header"))
        .when(F.col("_fields_n") != len(TRIP_COLUMNS), F.lit("field_count"))
        .when(F.col("_bad_field"), F.lit("bad_field"))
    )


def classify_trip_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed trip fields of every message plus ``reason`` (null when good).

    ``keep`` lists the message columns carried along (by default partition,
    offset, key, value and timestamp).
    """
    keep = keep or ["partition", "offset", "key", "value", "timestamp"]
    carried = [c for c in keep if c != "value"]
    texts = messages.select(
        *carried,
        F.col("value").alias("_value"),
        utf8_text(F.col("value")).alias("_text"),
        F.coalesce(is_utf8(F.col("value")), F.lit(True)).alias("_utf8"),
    )
    parsed = parse_trip_lines(texts, "_text", carried + ["_value", "_utf8"])
    out = parsed.select(
        *carried,
        F.col("_value").alias("value") if "value" in keep else F.col("_value"),
        *TRIP_COLUMNS,
        _reason(F.col("_value")).alias("reason"),
    )
    if "value" not in keep:
        out = out.drop("_value")
    return out


def decode_trip_messages(messages: DataFrame) -> DataFrame:
    """One typed row per message with ``malformed``, keyed by partition and offset."""
    c = classify_trip_messages(messages, ["partition", "offset"])
    return c.select("partition", "offset", *TRIP_COLUMNS, F.col("reason").isNotNull().alias("malformed"))


def quarantine_trip_messages(messages: DataFrame) -> DataFrame:
    """The malformed messages, unchanged, with the reason they were rejected."""
    c = classify_trip_messages(messages, ["partition", "offset", "key", "value"])
    return c.where(F.col("reason").isNotNull()).select("partition", "offset", "key", "value", "reason")


def good_trips(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed trips of the well-formed messages only."""
    keep = keep or ["partition", "offset"]
    c = classify_trip_messages(messages, keep)
    return c.where(F.col("reason").isNull()).select(*keep, *TRIP_COLUMNS)


def all_trips(messages: DataFrame) -> DataFrame:
    """Typed trips of every message, malformed ones included (their bad fields null).

    This is how the streaming statistics job reads the topic: a header or a
    broken line simply has nulls where its fields did not parse.
    """
    return decode_trip_messages(messages).drop("malformed")


def repaired_trips(quarantined: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed trips of quarantined messages whose only fault are integers written with
    spaces around them or a fraction of zeros, such as ``' 2'`` or ``'1.0'``."""
    keep = keep or ["partition", "offset"]
    lines = quarantined.where("reason = 'bad_field'").select(*keep, strip_line_ending(utf8_text(F.col("value"))).alias("_line"))
    fields = lines.select(*keep, split_fields(F.col("_line")).alias("_fields"))

    def text(i: int, field: T.StructField) -> Column:
        found = field_text(F.col("_fields"), i)
        if not isinstance(field.dataType, T.IntegerType):
            return found
        whole = F.regexp_extract(found, r"^ *([+-]?[0-9]+)(?:\.0+)? *\z", 1)
        return F.when(whole != "", whole).otherwise(found)

    texts = fields.select(*keep, *[text(i, f).alias(f"_t{i}") for i, f in enumerate(TRIP_SCHEMA.fields)])
    typed, bad = typed_fields([F.col(f"_t{i}") for i in range(len(TRIP_SCHEMA.fields))], TRIP_SCHEMA)
    return texts.select(*keep, F.inline(F.array(F.struct(*typed, bad.alias("_bad"))))).where("not _bad").drop("_bad")
