"""JSON result documents: one window group of one query per message.

A document nests the window bounds and leaves null fields out::

    {"window": {"start": "2015-01-15T18:00:00.000Z", "end": "2015-01-15T20:00:00.000Z"},
     "group_value": 2, "count": 1, "sum": 1.0, "min": 1.0, "max": 1.0, "avg": 1.0,
     "stddev": 0.0, "variance": 0.0, "median": 1.0,
     "condition": "Data where passenger_count less 3", "group_column_name": "VendorID"}

Times are UTC text with milliseconds.  NaN and infinities are written as the
strings ``"NaN"``, ``"Infinity"`` and ``"-Infinity"``, which the reader turns
back into doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field order of a result document.
DOCUMENT_FIELDS = [
    "window",
    "group_value",
    "count",
    "sum",
    "min",
    "max",
    "avg",
    "stddev",
    "variance",
    "median",
    "condition",
    "group_column_name",
]

JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}

# Schema a result document is read with.  Times stay text until checked;
# the group value is read as text (numbers keep their digits).
DOCUMENT_SCHEMA = (
    "window struct<start: string, `end`: string>, group_value string, count bigint, "
    "sum double, min double, max double, avg double, stddev double, variance double, "
    "median double, condition string, group_column_name string"
)


def result_document(stats_columns: dict[str, Column] | None = None) -> Column:
    """JSON text of a window-statistics row (columns as the statistics job names them)."""
    c = stats_columns or {}

    def col(name: str) -> Column:
        return c.get(name, F.col(name))

    body = F.struct(
        F.struct(col("window_start").alias("start"), col("window_end").alias("end")).alias("window"),
        *[col(name).alias(name) for name in DOCUMENT_FIELDS[1:]],
    )
    return F.to_json(body, JSON_WRITE_OPTIONS)


def encode_results(stats: DataFrame) -> DataFrame:
    """One message per statistics row: no key, the JSON document as value."""
    return stats.select(result_document().alias("value"))


def parse_document(text: Column) -> Column:
    """The document struct of a JSON text; wrong-typed fields come out null."""
    return F.from_json(text, DOCUMENT_SCHEMA)
