"""Decode result messages into flat result rows, splitting off rejects.

Each message value should be one UTF-8 JSON object.  A message is rejected,
with the first reason that applies, when:

* ``null_value`` - the value is null;
* ``not_json``   - the text is not one JSON object (truncated documents and
  plain text included);
* ``no_window``  - ``window.start`` or ``window.end`` is absent or not an
  ISO time.

Accepted messages become rows of the result table's thirteen columns: the
window bounds are lifted out, absent fields are null, unknown fields are
ignored and a field of the wrong type is null.  The group value becomes text
(a number keeps its digits, a string is kept exactly).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_results import parse_document
from ..functions.text import utf8_text
from ..schemas import STORED_COLUMNS

# The text is parsed as the first of two elements.  The second is a hash of the text, which
# the text can't hold itself: it comes out in its place only if the text is one JSON value.
PARSED = "try_parse_json(concat('[', value_text, ',', xxhash64(value_text), ']'))"
ONE_OBJECT = (
    "coalesce(try_variant_get(_json, '$[1]', 'long') = xxhash64(value_text) "
    "and startswith(schema_of_variant(try_variant_get(_json, '$[0]', 'variant')), 'OBJECT'), false)"
)
PLAIN_GROUP = (
    "schema_of_variant(try_variant_get(_json, '$[0].group_value', 'variant')) rlike '^(STRING|BIGINT|DOUBLE|FLOAT|DECIMAL)'"
)
MESSAGE_COLUMNS = ["partition", "offset", "timestamp"]


def classify_result_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flat result columns of every message, its text and ``reason`` (null when accepted)."""
    keep = keep or MESSAGE_COLUMNS
    texts = messages.select(*keep, utf8_text(F.col("value")).alias("value_text")).withColumn("_json", F.expr(PARSED))
    docs = texts.select(
        *keep,
        "value_text",
        F.expr(ONE_OBJECT).alias("_object"),
        F.expr(PLAIN_GROUP).alias("_plain"),
        parse_document(F.col("value_text")).alias("_doc"),
    )
    flat = docs.select(
        *keep,
        "value_text",
        "_object",
        F.col("_doc.window.start").try_cast("timestamp").alias("window_start"),
        F.col("_doc.window.end").try_cast("timestamp").alias("window_end"),
        F.col("_doc.group_column_name").alias("group_column_name"),
        F.when(F.col("_plain"), F.col("_doc.group_value")).alias("group_column_value"),
        F.col("_doc.condition").alias("condition"),
        *[F.col(f"_doc.{c}").alias(c) for c in STORED_COLUMNS[5:]],
    )
    reason = (
        F.when(F.col("value_text").isNull(), F.lit("null_value"))
        .when(~F.col("_object"), F.lit("not_json"))
        .when(F.col("window_start").isNull() | F.col("window_end").isNull(), F.lit("no_window"))
    )
    columns = [c for c in flat.columns if c not in keep and c != "_object"]
    # A generator keeps a later filter on the reason from re-parsing the JSON.
    decoded = F.struct(*[F.col(c) for c in columns], reason.alias("reason"))
    return flat.select(*keep, F.inline(F.array(decoded)))


def flatten_result_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted messages as flat result rows, identified by ``keep`` columns."""
    keep = keep or ["partition", "offset"]
    c = classify_result_messages(messages, keep)
    return c.where(F.col("reason").isNull()).select(*keep, *STORED_COLUMNS)


def quarantine_result_messages(messages: DataFrame) -> DataFrame:
    """Rejected messages: partition, offset, the value as text and the reason."""
    c = classify_result_messages(messages, ["partition", "offset"])
    return c.where(F.col("reason").isNotNull()).select("partition", "offset", "value_text", "reason")
