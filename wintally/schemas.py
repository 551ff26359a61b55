"""Schemas of the trip record, the topic messages and the result rows."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 fields of a trip record, in file order (name, Spark type).
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampType()),
    ("tpep_dropoff_datetime", T.TimestampType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("pickup_longitude", T.DoubleType()),
    ("pickup_latitude", T.DoubleType()),
    ("RateCodeID", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("dropoff_longitude", T.DoubleType()),
    ("dropoff_latitude", T.DoubleType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
]

TRIP_COLUMNS: list[str] = [name for name, _ in TRIP_FIELDS]
TRIP_TYPES: dict[str, T.DataType] = dict(TRIP_FIELDS)
TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])

# The header line of a trip file: the field names joined by commas.
TRIP_HEADER = ",".join(TRIP_COLUMNS)

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"

# Columns of a message as a topic source delivers it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Statistics columns of a window-statistics row, after the window and group.
STAT_COLUMNS = ["count", "sum", "min", "max", "avg", "stddev", "variance", "median"]

# A window-statistics row as the statistics job emits it.
STATS_COLUMNS = (
    ["window_start", "window_end", "group_value"]
    + STAT_COLUMNS
    + ["condition", "group_column_name"]
)

# A stored result row: the thirteen columns of the result table.
STORED_COLUMNS = [
    "window_start",
    "window_end",
    "group_column_name",
    "group_column_value",
    "condition",
    "count",
    "sum",
    "min",
    "max",
    "avg",
    "stddev",
    "variance",
    "median",
]

STORED_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("group_column_name", T.StringType(), True),
        T.StructField("group_column_value", T.StringType(), True),
        T.StructField("condition", T.StringType(), True),
        T.StructField("count", T.LongType(), True),
    ]
    + [
        T.StructField(c, T.DoubleType(), True)
        for c in ["sum", "min", "max", "avg", "stddev", "variance", "median"]
    ]
)

# The natural key of a stored result: one row per query, window and group.
NATURAL_KEY = ["condition", "group_column_name", "window_start", "window_end", "group_column_value"]

# A storage key of window and minimum only: groups sharing a minimum collide.
WINDOW_MIN_KEY = ["window_start", "window_end", "min"]

# Order in which messages of a topic apply: the greatest is the newest.
MESSAGE_ORDER = ["timestamp", "partition", "offset"]

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType, T.DecimalType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)
