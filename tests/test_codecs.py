"""Ride-message codecs: malformed input, NULL fields and exact round trips."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import assert_same, rows_of
from ridelake.streaming import codecs
from ridelake.streaming import rides
from ridelake.streaming.codecs import (
    DELIMITED_FIELDS,
    RIDE_COLUMNS,
    decode_delimited,
    decode_ride_json,
    encode_delimited,
    encode_ride_json,
    rides_from_text_columns,
)


def _messages(spark, values):
    return spark.createDataFrame(
        [("t", 0, i, v.encode() if v is not None else None) for i, v in enumerate(values)],
        "topic string, partition int, offset bigint, value binary")


def test_delimited_decoder_never_shifts_or_fails(spark):
    # Made-up messages: valid, short, NULL in the middle, junk tokens, extra tokens.
    values = [
        "1, 2019-01-01 00:10:00, 2019-01-01 00:25:00, 2, 3.5, 1, 7, 14.8",
        "2, 2019-01-01 00:10:00",
        ", 2019-01-01 00:10:00, 2019-01-01 00:25:00, , , , 161, ",
        "x, 2019-01-0 00:10:00, 2019-01-01 00:25:00, 2.0, abc, 1, 7.5, NaN",
        "1, 2019-01-01 00:10:00, 2019-01-01 00:25:00, 2, 3.5, 1, 7, 14.8, 99, extra",
        "",
    ]
    out = decode_delimited(_messages(spark, values)).orderBy("offset").collect()
    assert out[0].vendor_id == 1 and out[0].PUlocationID == 7
    assert out[0].tpep_dropoff_datetime == dt.datetime(2019, 1, 1, 0, 25)
    assert abs(out[0].total_amount - 14.8) < 1e-5
    assert out[1].vendor_id == 2 and out[1].tpep_dropoff_datetime is None and out[1].total_amount is None
    assert out[2].vendor_id is None and out[2].PUlocationID == 161 and out[2].passenger_count is None
    assert out[3].vendor_id is None and out[3].tpep_pickup_datetime is None
    assert out[3].passenger_count == 2 and out[3].trip_distance is None
    assert out[3].PUlocationID is None and out[3].total_amount is None
    assert out[4].total_amount is not None and abs(out[4].total_amount - 14.8) < 1e-5
    assert all(getattr(out[5], name) is None for name, _ in DELIMITED_FIELDS)


def test_delimited_round_trip(spark, odd_dir):
    decoded = rides.decode_delimited_rides(spark, odd_dir)
    encoded = encode_delimited(decoded, "PUlocationID")
    again = decode_delimited(encoded.withColumn("value", F.col("value").cast("binary")))
    assert rows_of(again.collect()) == rows_of(decoded.collect())
    keys = encoded.join(decoded, ["topic", "partition", "offset"])
    assert keys.where(~F.col("key").eqNullSafe(F.col("PUlocationID").cast("string"))).count() == 0


def test_decode_delimited_matches_sql(spark, odd_dir):
    assert_same(rides.decode_delimited_rides(spark, odd_dir), odd_dir,
                rides.DECODE_DELIMITED_RIDES_SQL)


def test_json_decoder_accepts_both_time_shapes(spark):
    # Made-up JSON messages, including broken ones.
    values = [
        '{"vendor_id": "1", "tpep_pickup_datetime": ["2019-01-01 00:10:00"], '
        '"passenger_count": 2, "trip_distance": "1.50", "pu_location_id": "7"}',
        '{"vendor_id": 2, "tpep_pickup_datetime": "2019-01-01 00:10:00", '
        '"passenger_count": "3", "trip_distance": 0.5, "fare_amount": null}',
        '{"tpep_pickup_datetime": ["2019-01-01 00:10", "x"], "passenger_count": "two"}',
        'not json',
        '{"vendor_id": "1", "tpep_pickup_datetime": ["2019-0',
    ]
    out = decode_ride_json(_messages(spark, values)).orderBy("offset").collect()
    assert out[0].tpep_pickup_datetime == dt.datetime(2019, 1, 1, 0, 10)
    assert out[0].trip_distance == Decimal("1.5") and out[0].pu_location_id == 7
    assert out[1].tpep_pickup_datetime == dt.datetime(2019, 1, 1, 0, 10)
    assert out[1].vendor_id == "2" and out[1].passenger_count == 3 and out[1].fare_amount is None
    assert out[2].tpep_pickup_datetime is None and out[2].passenger_count is None
    for r in out[3:]:
        assert all(getattr(r, c) is None for c in RIDE_COLUMNS)


def test_json_round_trip(spark, odd_dir):
    decoded = rides.decode_ride_json(spark, odd_dir).drop("topic", "partition", "offset")
    for lists in (True, False):
        encoded = encode_ride_json(decoded, times_as_lists=lists)
        again = decode_ride_json(encoded.withColumn("value", F.col("value").cast("binary")))
        assert rows_of(again.collect()) == rows_of(decoded.collect())


def test_json_encoding_shape(spark):
    row = [("1", dt.datetime(2019, 1, 1, 0, 10), None, 2, Decimal("1.50"), 1, "N", 7, 8, "2",
            Decimal("10"), None, None, None, None, None, None, None)]
    schema = ", ".join(f"{c} {t}" for c, t in [
        ("vendor_id", "string"), ("tpep_pickup_datetime", "timestamp_ntz"),
        ("tpep_dropoff_datetime", "timestamp_ntz"), ("passenger_count", "int"),
        ("trip_distance", "decimal(38,9)"), ("rate_code_id", "int"),
        ("store_and_fwd_flag", "string"), ("pu_location_id", "int"), ("do_location_id", "int"),
        ("payment_type", "string")] + [(c, "decimal(38,9)") for c in RIDE_COLUMNS[10:]])
    out = encode_ride_json(spark.createDataFrame(row, schema)).first()
    assert out.key == "7"
    assert '"tpep_pickup_datetime":["2019-01-01 00:10:00"]' in out.value
    assert '"tpep_dropoff_datetime":null' in out.value
    assert '"trip_distance":"1.5"' in out.value and '"fare_amount":"10"' in out.value
    assert '"passenger_count":2' in out.value and '"vendor_id":"1"' in out.value


def test_rides_from_text_columns(spark):
    # Made-up text rows of a trip file, by position.
    header = ["c%d" % i for i in range(19)]
    good = ["1", "2019-01-01 00:10:00", "2019-01-01 00:20:00", "2.0", "1.25", "1", "N", "7",
            "8", "1.0", "10.5", "0", "0.5", "2", "0", "0.3", "13.3", "", "file"]
    bad = ["1.0", "2019-01-01", "", "x", "abc", "1.5", "", "", "9", "", "", "", "", "", "", "",
           "", "2.75", "file"]
    df = spark.createDataFrame([good, bad], ", ".join(f"{h} string" for h in header))
    out = rides_from_text_columns(df).collect()
    assert out[0].vendor_id == "1" and out[0].payment_type == "1"
    assert out[0].passenger_count == 2 and out[0].trip_distance == Decimal("1.25")
    assert out[0].congestion_surcharge is None
    assert out[1].vendor_id == "1" and out[1].tpep_pickup_datetime is None
    assert out[1].passenger_count is None and out[1].rate_code_id is None
    assert out[1].congestion_surcharge == Decimal("2.75")


def test_decode_ride_json_matches_sql(spark, odd_dir):
    assert_same(rides.decode_ride_json(spark, odd_dir), odd_dir, rides.DECODE_RIDE_JSON_SQL)


def test_encode_keyed_matches_sql(spark, odd_dir):
    assert_same(rides.encode_keyed_rides(spark, odd_dir), odd_dir, rides.ENCODE_KEYED_RIDES_SQL)


def test_json_of_wrong_types_gives_nulls(spark):
    """Made-up messages: wrong types, other quotes, text behind the object."""
    good = '{"vendor_id": "1", "store_and_fwd_flag": "N", "pu_location_id": 7}'
    cases = {
        good: ("1", "N", 7),
        '{"vendor_id": 2, "store_and_fwd_flag": true, "pu_location_id": "8"}': ("2", None, 8),
        '{"vendor_id": ["1"], "store_and_fwd_flag": {"a": 1}, "pu_location_id": [7]}': (None, None, None),
        "{'vendor_id': '1'}": (None, None, None),
        good + " junk": (None, None, None),
        good + ", " + good: (None, None, None),
        "[" + good + "]": (None, None, None),
        '"text"': (None, None, None),
        "": (None, None, None),
    }
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(cases)], "offset long, value string")
    got = decode_ride_json(rows).orderBy("offset").collect()
    assert [(r.vendor_id, r.store_and_fwd_flag, r.pu_location_id) for r in got] == list(cases.values())


def test_decimal_text_is_cut_without_patterns(spark):
    rows = spark.sql("SELECT * FROM VALUES (CAST('100.000' AS DECIMAL(9, 3)), CAST('100' AS DECIMAL(9, 0))), (-0.500, 0), (NULL, NULL) AS t(a, b)")
    texts = rows.select(codecs._decimal_text(F.col("a")).alias("a"), codecs._decimal_text(F.col("b")).alias("b"))
    assert [tuple(r) for r in texts.collect()] == [("100", "100"), ("-0.5", "0"), (None, None)]
    assert "regexp" not in texts._jdf.queryExecution().optimizedPlan().toString()
