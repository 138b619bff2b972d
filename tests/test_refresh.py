"""The revenue mart's refresh: what it rewrites, what it reads and what it clears."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from test_plans import plan_of
from ridelake import tables
from ridelake.plans.refresh import MonthlyRevenueMart, month_ranges
from ridelake.plans.services import YELLOW


def stored_files(mart: MonthlyRevenueMart) -> dict[str, float]:
    top = mart.root.removeprefix("file:")
    return {os.path.join(d, name): os.stat(os.path.join(d, name)).st_mtime_ns
            for d, _, names in os.walk(top) for name in names}


def test_rerun_writes_nothing_and_other_months_stay(spark, small_dir, scratch):
    mart = MonthlyRevenueMart(spark, small_dir, f"{scratch}/mart")
    mart.refresh([f"yellow_tripdata_2019-{m:02d}.csv.gz" for m in (1, 2, 3)])
    before = stored_files(mart)
    mart.refresh(["yellow_tripdata_2019-02.csv.gz"])
    assert stored_files(mart) == before
    mart.refresh(["green_tripdata_2019-06.csv.gz"])
    after = stored_files(mart)
    yellow = {path: time for path, time in before.items() if "service_type=Yellow" in path}
    assert yellow and yellow.items() <= after.items()


def test_month_whose_trips_vanish_is_cleared(spark, small_dir, scratch):
    """A made-up second file replaces a month's only trip by one from an unknown zone."""
    for name in (tables.ZONES, tables.GREEN):
        tables.read_table(spark, small_dir, name).write.parquet(f"{scratch}/{name}.parquet")
    trip = (tables.read_table(spark, small_dir, tables.YELLOW)
            .where("VendorID = 1").limit(1)
            .withColumn("PULocationID", F.lit(161).cast("long")).withColumn("DOLocationID", F.lit(161).cast("long"))
            .withColumn("tpep_pickup_datetime", F.lit("2019-04-02 10:00:00").cast("timestamp_ntz"))
            .withColumn("tpep_dropoff_datetime", F.lit("2019-04-02 10:20:00").cast("timestamp_ntz")))
    later = (trip.withColumn("PULocationID", F.lit(264).cast("long")).withColumn("source_file", F.lit("b"))
             .withColumn("tpep_dropoff_datetime", F.lit("2019-04-02 10:10:00").cast("timestamp_ntz")))
    trip.withColumn("source_file", F.lit("a")).union(later).write.parquet(f"{scratch}/{tables.YELLOW}.parquet")
    mart = MonthlyRevenueMart(spark, scratch, f"{scratch}/mart")
    assert mart.refresh(["a"]).count() == 1
    both = mart.refresh(["b"])
    whole = MonthlyRevenueMart(spark, scratch, f"{scratch}/whole").refresh(["a", "b"])
    assert rows_of(both.collect()) == rows_of(whole.collect())


def test_trips_without_a_vendor_touch_no_month(spark, small_dir, scratch):
    """A made-up second file holds only a trip that staging drops."""
    for name in (tables.ZONES, tables.GREEN):
        tables.read_table(spark, small_dir, name).write.parquet(f"{scratch}/{name}.parquet")
    trip = (tables.read_table(spark, small_dir, tables.YELLOW).where("VendorID = 1").limit(1)
            .withColumn("PULocationID", F.lit(161).cast("long")).withColumn("DOLocationID", F.lit(161).cast("long")))
    dropped = trip.withColumn("VendorID", F.lit(None).cast("long")).withColumn("source_file", F.lit("b"))
    trip.withColumn("source_file", F.lit("a")).union(dropped).write.parquet(f"{scratch}/{tables.YELLOW}.parquet")
    mart = MonthlyRevenueMart(spark, scratch, f"{scratch}/mart")
    assert mart.refresh(["a"]).count() == 1
    before = {path: time for path, time in stored_files(mart).items() if "service_type=" in path}
    assert mart.refresh(["b"]).count() == 1
    assert before and before.items() <= stored_files(mart).items()


def test_filters_reach_the_scan(spark, small_dir, scratch):
    mart = MonthlyRevenueMart(spark, small_dir, scratch)
    rows = mart._month_rows(YELLOW, ["yellow_tripdata_2019-02.csv.gz"], [dt.datetime(2019, 2, 1)])
    plan = plan_of(rows)
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan and "LessThan(tpep_pickup_datetime" in plan


def test_neighbouring_months_share_a_range():
    first = lambda year, month: dt.datetime(year, month, 1)
    assert month_ranges([first(2019, 12), first(2019, 11), first(2020, 1), first(2088, 5)]) == [
        (first(2019, 11), first(2020, 2)), (first(2088, 5), first(2088, 6))]


def test_mart_without_its_file_list_is_an_error(spark, small_dir, scratch):
    spark.range(1).write.parquet(f"{scratch}/mart/monthly_zone_revenue")
    with pytest.raises(RuntimeError):
        MonthlyRevenueMart(spark, small_dir, f"{scratch}/mart").refresh(["yellow_tripdata_2019-02.csv.gz"])
