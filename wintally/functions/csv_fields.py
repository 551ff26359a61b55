"""Positional CSV parsing of trip lines with built-in expressions.

A line is split into fields at commas outside double quotes; a quoted field
is unquoted (a doubled quote stands for one quote).  A quote that does not
close right before a comma or the line end does not quote: that field runs
to the next comma and is kept as it is.  Each field is then read
as its schema type under strict rules, so that dirty input becomes null
instead of a wrong value:

* integers are an optional sign and digits, nothing else;
* doubles are decimal or exponent numbers, ``.5``, ``NaN`` or ``Infinity``,
  with spaces or tabs around them allowed;
* times are ``yyyy-MM-dd HH:mm:ss`` with an optional fraction, read as UTC;
* text is kept as it is, spaces and all.

An empty field is null.  A non-empty field that does not parse is null too,
and marks the line as malformed.  Everything stays in the JVM: the split is
``split`` (or one regular expression when the line holds a quote) and every
check is ``rlike`` followed by ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One field: a quoted run (quotes inside doubled) that ends at a comma or the
# end of the line, or else anything up to the next comma.
_FIELD = r'(?s)(?:^|,)("(?:[^"]|"")*"(?=,|\z)|[^,]*)'
_QUOTED = r'(?s)^"((?:[^"]|"")*)"\z'
_INT = r"^[+-]?[0-9]+\z"
_DOUBLE = r"^[ \t]*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)[ \t]*\z"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?\z"


def split_fields(line: Column) -> Column:
    """The fields of a CSV line as an array of raw (still quoted) texts."""
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(
        F.regexp_extract_all(line, F.lit(_FIELD), 1)
    )


def unquote(raw: Column) -> Column:
    """Remove the quotes around a quoted field and undouble inner quotes.

    Only a field that starts with a quote is looked at closely.
    """
    inner = F.regexp_replace(F.regexp_extract(raw, _QUOTED, 1), '""', '"')
    return F.when(raw.startswith('"') & raw.rlike(_QUOTED), inner).otherwise(raw)


def field_text(fields: Column, i: int) -> Column:
    """Unquoted text of field ``i``; an empty (unquoted) or missing field is null."""
    raw = F.get(fields, i)
    return F.when(raw != "", unquote(raw))


def parse_field(text: Column, dtype: T.DataType) -> Column:
    """Read an unquoted field as ``dtype``; null when it does not parse."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.when(text.rlike(_INT), text.try_cast(dtype))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(text.rlike(_DOUBLE), F.trim(text, F.lit(" \t")).try_cast(dtype))
    if isinstance(dtype, T.TimestampType):
        return F.when(text.rlike(_TIME), text.try_cast(T.TimestampType()))
    return text.try_cast(dtype)


def typed_fields(texts: list[Column], schema: T.StructType) -> tuple[list[Column], Column]:
    """Typed columns for each schema field and a flag for an unparsable one.

    ``texts`` are the field texts of :func:`field_text`, one per schema
    field.  The flag is true when some non-empty field failed to parse.
    """
    columns: list[Column] = []
    any_bad = F.lit(False)
    for text, f in zip(texts, schema.fields):
        value = parse_field(text, f.dataType)
        columns.append(value.alias(f.name))
        if not isinstance(f.dataType, T.StringType):
            any_bad = any_bad | (text.isNotNull() & value.isNull())
    return columns, any_bad
