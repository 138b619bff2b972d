"""Ride lateness and schema drift against plain Python and SQL."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, rows_of
from ridelake import tables
from ridelake.plans import drift, monitoring
from ridelake.streaming import lateness


@pytest.mark.parametrize("block", [lateness.BLOCK_OFFSETS, 7])
def test_lateness_in_any_storage_order_and_block_size(spark, odd_dir, block):
    messages = tables.read_table(spark, odd_dir, tables.MESSAGES).orderBy(F.xxhash64("value", "offset"))
    assert_same(lateness.lateness_report(messages, block), odd_dir, lateness.RIDE_LATENESS_SQL)


def test_lateness_by_hand(spark):
    """The messages are made up: pickups at these minutes, all of them sent later."""
    minutes = [10, 20, 15, None, 30, 30, 0, 90]
    sent = dt.datetime(2019, 1, 1, 1)
    rows = [(f"1, {dt.datetime(2019, 1, 1) + dt.timedelta(minutes=m)}, , , , , , ".encode() if m is not None else b"x",
             "rides_green", 0, offset, sent) for offset, m in enumerate(minutes)]
    frame = spark.createDataFrame(rows[::-1], "value binary, topic string, partition int, offset long, timestamp timestamp_ntz")
    found = sorted(tuple(r) for r in lateness.lateness_report(frame, 2).collect())
    assert found == [("rides_green", 0, 4, 2 / 6), ("rides_green", 5, 1, 1 / 6), ("rides_green", 30, 1, 0)]


def kind_by_hand(values: list) -> str:
    filled = [v for v in values if v is not None and not (isinstance(v, str) and not v.strip(" "))]

    def is_time(text: str) -> bool:
        try:
            return bool(re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII)) and bool(dt.datetime.fromisoformat(text))
        except ValueError:
            return False

    if not filled:
        return "empty"
    if not isinstance(filled[0], str):
        return {int: "integer", float: "number", dt.datetime: "time"}[type(filled[0])]
    checks = {"integer": lambda v: re.fullmatch("-?[0-9]+", v), "number": lambda v: re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v), "time": is_time}
    return next((kind for kind, fits in checks.items() if all(map(fits, filled))), "text")


def test_schema_drift_of_all_services(spark, odd_dir):
    expected = []
    for label, name in drift.SERVICE_TABLES.items():
        table = pq.read_table(tables.table_path(odd_dir, name)).to_pydict()
        files = table.pop("source_file")
        for column, values in table.items():
            before = None
            for file, count in sorted(Counter(files).items()):
                own = [v for v, f in zip(values, files) if f == file]
                empty = sum(v is None or isinstance(v, str) and not v.strip(" ") for v in own)
                kind = kind_by_hand(own)
                expected.append((label, file, column, count - empty, empty, kind, before not in (None, kind)))
                before = kind
    found = drift.monthly_schema_drift(spark, odd_dir)
    assert rows_of(found.collect()) == rows_of(expected)
    assert found.where("changed").count() > 0


def test_text_kinds(spark):
    """One made-up file for each case; the second column is its expected kind."""
    cases = {"a": (["1", "-2", None, " "], "integer"), "b": (["1", "2.0"], "number"), "c": (["2019-01-01 00:00:00"], "time"),
             "d": (["2019-02-30 00:00:00"], "text"), "e": ([" ", ""], "empty"), "f": (["1 "], "text"), "g": (["1."], "text"), "h": (["1\n"], "text")}
    rows = [(file, value) for file, (values, _) in cases.items() for value in values]
    found = drift.schema_drift(spark.createDataFrame(rows, "source_file string, id string")).collect()
    assert {row.source_file: row.kind for row in found} == {file: kind for file, (_, kind) in cases.items()}
    assert {row.source_file for row in found if not row.changed} == {"a", "g", "h"}


def test_repeated_keys_shuffle_no_whole_trips_and_tell_nulls_apart(spark, scratch):
    schema = "VendorID long, lpep_pickup_datetime timestamp_ntz, a long, b long"
    time = dt.datetime(2020, 1, 1)
    rows = [(1, time, 5, None), (1, time, None, 5), (1, time, None, 5), (2, time, 1, 1), (None, time, 1, 1), (None, time, 1, 1),
            (3, None, 7, 7), (3, None, 7, 7)]
    found = monitoring._trip_key_repeats(spark.createDataFrame(rows, schema), "Green", "lpep_pickup_datetime")
    assert {tuple(r)[1:] for r in found.collect()} == {(1, time, 3, 2), (3, None, 2, 1)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Join" in line or "Aggregate" in line and " a#" in line for line in plan.splitlines())
