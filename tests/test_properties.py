"""Property tests: parsers against plain-Python definitions, codecs round-trip.

All inputs are generated for the tests, many of them deliberately malformed.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelake.functions import is_whole_or_blank, parse_time_text, whole_number
from ridelake.streaming.codecs import decode_delimited, encode_delimited

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

id_text = st.text(alphabet="0123456789.+- eA\n\t", max_size=8)


def expected_whole(text):
    t = text.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+(\.0+)?", t):
        value = int(t.split(".")[0])
        return value if -2**63 <= value < 2**63 else None
    return None


@SETTINGS
@given(st.lists(id_text, min_size=1, max_size=200))
def test_whole_number_matches_definition(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", whole_number("t").alias("v"), is_whole_or_blank("t").alias("ok")).collect()
    for r in rows:
        text = texts[r.i]
        assert r.v == expected_whole(text), text
        blank = text.strip(" ") == ""
        assert r.ok == (blank or re.fullmatch(r"[+-]?[0-9]+(\.0+)?", text.strip(" ")) is not None)


time_text = st.one_of(
    st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1))
      .map(lambda d: d.strftime("%Y-%m-%d %H:%M:%S")),
    st.text(alphabet="0123456789-: T\n", max_size=20))


def expected_time(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@SETTINGS
@given(st.lists(time_text, min_size=1, max_size=200))
def test_time_text_matches_definition(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for r in df.select("i", parse_time_text("t").alias("p")).collect():
        assert r.p == expected_time(texts[r.i]), texts[r.i]


ride = st.tuples(
    st.one_of(st.none(), st.integers(-5, 10)),
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2000, 1, 1),
                                      max_value=dt.datetime(2030, 1, 1)).map(lambda d: d.replace(microsecond=0))),
    st.one_of(st.none(), st.integers(0, 9)),
    st.one_of(st.none(), st.floats(min_value=-1e5, max_value=1e5, allow_nan=False, width=32)),
    st.one_of(st.none(), st.integers(0, 300)),
)


@SETTINGS
@given(st.lists(ride, min_size=1, max_size=100))
def test_delimited_round_trip(spark, rides):
    rows = [(i, v, t, t, p, d, p, z, d) for i, (v, t, p, d, z) in enumerate(rides)]
    schema = ("offset bigint, vendor_id int, tpep_pickup_datetime timestamp_ntz, "
              "tpep_dropoff_datetime timestamp_ntz, passenger_count int, trip_distance float, "
              "payment_type int, PUlocationID int, total_amount float")
    df = spark.createDataFrame(rows, schema)
    encoded = encode_delimited(df, "PUlocationID").withColumn("value", F.col("value").cast("binary"))
    decoded = decode_delimited(encoded).orderBy("offset").collect()
    original = df.orderBy("offset").collect()
    assert [tuple(r) for r in decoded] == [tuple(r) for r in original]
