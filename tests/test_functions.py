"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.functions import (
    calendar_date,
    duration_hours,
    duration_seconds,
    is_whole_or_blank,
    month_start,
    on_day,
    parse_time_text,
    payment_description,
    surrogate_key,
    whole_number,
)
from ridelake.functions.timestamps import instant_as_wall_time, wall_time_as_instant


def test_parse_time_text_lenient(spark):
    # Made-up time texts, several deliberately malformed.
    texts = ["2019-01-01 00:10:00", "2019-02-30 00:00:00", "", "NULL", "2019-01-01T00:10:00",
             "2019-1-1 00:10:00", " 2019-01-01 00:10:00", None, "2019-12-31 23:59:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_time_text("t").alias("p")).collect()]
    assert got == [dt.datetime(2019, 1, 1, 0, 10), None, None, None, None, None, None, None,
                   dt.datetime(2019, 12, 31, 23, 59, 59)]


def test_parse_time_text_strict_fails_on_bad_text(spark):
    ok = spark.createDataFrame([("2019-01-01 00:10:00",), (None,)], "t string")
    assert ok.select(parse_time_text("t", strict=True)).count() == 2
    # Made-up text with an impossible date.
    bad = spark.createDataFrame([("2019-01-01 00:10:00",), ("2019-02-30 00:00:00",)], "t string")
    with pytest.raises(Exception, match="unparsable time text"):
        bad.select(parse_time_text("t", strict=True).alias("p")).collect()


def test_whole_number_and_validity(spark):
    # Made-up id texts, several deliberately malformed.
    texts = ["7", "7.0", "7.00", " 7 ", "", "  ", "12.5", "abc", "7.", None, "-3", "99999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(whole_number("t").alias("v"), is_whole_or_blank("t").alias("ok")).collect()
    assert [r.v for r in rows] == [7, 7, 7, 7, None, None, None, None, None, None, -3, None]
    assert [r.ok for r in rows] == [True, True, True, True, True, True, False, False, False,
                                    None, True, True]


def test_payment_description_codes(spark):
    df = spark.createDataFrame([(c,) for c in [1, 2, 3, 4, 5, 6, 0, 7, None]], "c int")
    got = [r.d for r in df.select(payment_description("c").alias("d")).collect()]
    assert got == ["Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip",
                   None, None, None]


def test_payment_description_accepts_double_codes(spark):
    df = spark.createDataFrame([(1.0,), (6.0,), (2.5,)], "c double")
    got = [r.d for r in df.select(payment_description("c").alias("d")).collect()]
    assert got == ["Credit card", "Voided trip", None]


def test_surrogate_key_depends_only_on_values(spark):
    t1 = dt.datetime(2019, 1, 1, 0, 10)
    rows = [(1, t1), (1, t1), (2, t1), (1, t1 + dt.timedelta(seconds=1)),
            (1, t1 + dt.timedelta(microseconds=5))]
    df = spark.createDataFrame(rows, "v bigint, t timestamp_ntz")
    keys = [r.k for r in df.select(surrogate_key("v", "t").alias("k")).collect()]
    assert keys[0] == keys[1]
    assert len(set(keys)) == 4
    assert all(k is not None and len(k) == 32 for k in keys)


def test_durations_and_buckets(spark):
    a = dt.datetime(2021, 6, 15, 23, 0, 0)
    rows = [(a, a + dt.timedelta(hours=2)), (a, a - dt.timedelta(seconds=90)), (a, None)]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    out = df.select(duration_seconds("s", "e").alias("sec"),
                    duration_hours(duration_seconds("s", "e")).alias("h"),
                    calendar_date("s").alias("d"), month_start("s").alias("m")).collect()
    assert [r.sec for r in out] == [7200, -90, None]
    assert out[0].h == 2.0 and out[1].h == -90 / 3600
    assert out[0].d == dt.date(2021, 6, 15)
    assert out[0].m == dt.datetime(2021, 6, 1)


def test_on_day_bounds(spark):
    rows = [(dt.datetime(2019, 1, 15, 0, 0),), (dt.datetime(2019, 1, 15, 23, 59, 59, 999999),),
            (dt.datetime(2019, 1, 16, 0, 0),), (dt.datetime(2019, 1, 14, 23, 59, 59),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    assert df.where(on_day("t", "2019-01-15")).count() == 2


def test_wall_time_round_trip(spark):
    t = dt.datetime(2019, 3, 10, 2, 30)
    df = spark.createDataFrame([(t,)], "t timestamp_ntz")
    back = df.select(instant_as_wall_time(wall_time_as_instant("t")).alias("b")).first().b
    assert back == t
    micros = df.select(F.unix_micros(wall_time_as_instant("t")).alias("m")).first().m
    assert micros == int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
