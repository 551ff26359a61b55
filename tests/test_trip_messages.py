"""Trip message decoding and quarantine against a plain-Python statement of the rules."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from wintally.schemas import TOPIC_SCHEMA, TRIP_COLUMNS
from wintally.sources.trip_messages import decode_trip_messages, quarantine_trip_messages
from tests import trip_rules

# Made-up message values for the test, covering the dirty cases one by one.
HAND_MADE = [
    b"1,2015-01-15 18:00:00,2015-01-15 18:09:00,1,1.0,-73.99,40.75,1,N,-73.97,40.76,1,9,0,0.5,1,0,0.3,10.8\n",
    b"1,2015-01-15 18:00:00,2015-01-15 18:09:00,1,.50,-73.99,40.75,1, N,-73.97,40.76,1,9,0,0.5,1,0,0.3,10.8\r\n",
    b"1.0,2015-01-15 18:00:00,2015-01-15 18:09:00,1,1.0,-73.99,40.75,1,N,-73.97,40.76,1,9,0,0.5,1,0,0.3,10.8\n",
    b" 2,not-a-time,2015-01-15 18:09:00,1, NaN ,-73.99,40.75,1,y,-73.97,40.76,1,9,0,0.5,1,0,0.3,Infinity\n",
    b"1,2015-01-15 18:00:00,2015-01-15 18:09:00,1,1.0\n",
    b"1,2015-01-15 18:00:00,2015-01-15 18:09:00,1,1.0,-73.99,40.75,1,N,-73.97,40.76,1,9,0,0.5,1,0,0.3,10.8,extra,7\n",
    b"\n",
    b"",
    b"VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,pickup_longitude,"
    b"pickup_latitude,RateCodeID,store_and_fwd_flag,dropoff_longitude,dropoff_latitude,payment_type,"
    b"fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount\n",
    b'2,2015-01-15 18:00:00.250,,,1e3,,,,"a ""quoted"", text",,,,,,,,,,\n',
    b'2,2015-01-15 18:00:00,,,1,,,,"broken"quote,x,,,,,,,,,,\n',
    b"1,2015-01-15 18:00:00,2015-01-15 18:09:00,99999999999,1.5d,-73.99,40.75,1,N,-73.97,40.76,1,9,0,0.5,1,0,0.3,inf\n",
    b"1,2015-02-30 18:00:00,2015-01-15 18:09:00,1,1.0,-73.99,40.75,1,\xff\xfeN,-73.97,40.76,1,9,0,0.5,1,0,0.3,10.8\n",
    None,
]


def _messages(spark, values):
    rows = [(b"k%d" % i, v, "initial_data", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def _check(spark, messages_df, values):
    decoded = {(r["partition"], r["offset"]): r for r in decode_trip_messages(messages_df).collect()}
    rejected = {(r["partition"], r["offset"]): r["reason"] for r in quarantine_trip_messages(messages_df).collect()}
    assert len(decoded) == len(values)
    for key, value in values.items():
        want, reason = trip_rules.decode(value)
        got = decoded[key]
        for name, w in zip(TRIP_COLUMNS, want):
            assert trip_rules.same(got[name], w), (key, name, got[name], w, value)
        assert got["malformed"] == (reason is not None), (key, value)
        assert rejected.get(key) == reason, (key, value, rejected.get(key), reason)


def test_hand_made_lines(spark):
    from wintally.sources.trip_messages import REASONS

    df = _messages(spark, HAND_MADE)
    _check(spark, df, {(0, i): v for i, v in enumerate(HAND_MADE)})
    seen = {r["reason"] for r in quarantine_trip_messages(df).collect()}
    assert seen == set(REASONS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_lines(spark, data_root, folder):
    path = os.path.join(data_root, folder, "trip_messages.parquet")
    table = pq.read_table(path, columns=["partition", "offset", "value"]).to_pylist()
    values = {(r["partition"], r["offset"]): r["value"] for r in table}
    _check(spark, spark.read.parquet(path), values)
