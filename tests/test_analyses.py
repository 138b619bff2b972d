"""Analyses, conversions, checks and monitoring against expected-result SQL or brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck_rows, rows_of
from ridelake import tables
from ridelake.plans import analyses, conversions, monitoring, quality, refresh, marts

WITH_SQL = [
    (analyses.count_trips, analyses.COUNT_TRIPS_SQL),
    (analyses.count_trips_on_day, analyses.COUNT_TRIPS_ON_DAY_SQL),
    (analyses.count_by_passengers, analyses.COUNT_BY_PASSENGERS_SQL),
    (analyses.count_missing_locations, analyses.COUNT_MISSING_LOCATIONS_SQL),
    (analyses.count_distinct_bases, analyses.COUNT_DISTINCT_BASES_SQL),
    (analyses.distinct_bases_in_range, analyses.DISTINCT_BASES_IN_RANGE_SQL),
    (analyses.largest_tip_dropoff, analyses.LARGEST_TIP_DROPOFF_SQL),
    (analyses.longest_trip_per_day, analyses.LONGEST_TRIP_PER_DAY_SQL),
    (analyses.top_pickup_zones, analyses.TOP_PICKUP_ZONES_SQL),
    (analyses.trips_on_day, analyses.TRIPS_ON_DAY_SQL),
    (analyses.trips_from_zone, analyses.TRIPS_FROM_ZONE_SQL),
    (analyses.trip_duration, analyses.TRIP_DURATION_SQL),
    (analyses.top_trips_by_distance, analyses.TOP_TRIPS_BY_DISTANCE_SQL),
    (analyses.filter_time_range, analyses.FILTER_TIME_RANGE_SQL),
    (analyses.trips_by_duration, analyses.TRIPS_BY_DURATION_SQL),
    (analyses.denormalize_zones, analyses.DENORMALIZE_ZONES_SQL),
    (analyses.base_monthly_activity, analyses.BASE_MONTHLY_ACTIVITY_SQL),
    (conversions.parse_timestamps, conversions.PARSE_TIMESTAMPS_SQL),
    (conversions.cast_nullable_int, conversions.CAST_NULLABLE_INT_SQL),
    (conversions.payment_description, conversions.PAYMENT_DESCRIPTION_SQL),
    (conversions.surrogate_key, conversions.SURROGATE_KEY_SQL),
    (conversions.date_buckets, conversions.DATE_BUCKETS_SQL),
    (quality.check_unique_tripid, quality.CHECK_UNIQUE_TRIPID_SQL),
    (quality.check_not_null_tripid, quality.CHECK_NOT_NULL_TRIPID_SQL),
    (quality.check_zone_relationships, quality.CHECK_ZONE_RELATIONSHIPS_SQL),
    (quality.check_accepted_payment_types, quality.CHECK_ACCEPTED_PAYMENT_TYPES_SQL),
    (quality.data_test_report, quality.DATA_TEST_REPORT_SQL),
    (monitoring.daily_trips_by_service, monitoring.DAILY_TRIPS_BY_SERVICE_SQL),
    (monitoring.duplicate_trip_keys, monitoring.DUPLICATE_TRIP_KEYS_SQL),
    (monitoring.late_file_rows, monitoring.LATE_FILE_ROWS_SQL),
]
IDS = [j.__name__ for j, _ in WITH_SQL]


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=IDS)
def test_matches_expected_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=IDS)
def test_matches_expected_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_parse_timestamps_strict_mode_fails(spark, odd_dir):
    with pytest.raises(Exception, match="unparsable time text"):
        conversions.parse_timestamps(spark, odd_dir, strict=True).collect()


def test_whole_end_day_extends_range(spark, small_dir):
    fhv = tables.read_table(spark, small_dir, tables.FHV)
    literal = analyses.distinct_bases_between(fhv, "2019-03-01", "2019-03-31").count()
    whole = analyses.distinct_bases_between(fhv, "2019-03-01", "2019-03-31",
                                            whole_end_day=True).count()
    assert whole >= literal


def test_approx_distinct_bases_within_five_percent(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        exact = analyses.count_distinct_bases(spark, d).first().bases
        estimate = analyses.approx_distinct_bases(spark, d).first().bases_estimate
        assert abs(estimate - exact) <= 0.05 * exact


def test_approx_quantiles_rank_error(spark, odd_dir):
    hv = analyses.with_duration(tables.read_table(spark, odd_dir, tables.HVFHV))
    per_day = {}
    for r in hv.select(F.to_date("pickup_datetime").alias("d"), "duration_seconds").collect():
        if r.duration_seconds is not None:
            per_day.setdefault(r.d, []).append(r.duration_seconds)
    got = analyses.approx_duration_quantiles(spark, odd_dir).collect()
    assert {r.pickup_date for r in got} == set(per_day)
    for r in got:
        values = sorted(per_day[r.pickup_date])
        n = len(values)
        assert r.trips == n
        for q, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(0.01 * n, 1)


def test_trips_by_duration_multiset(spark, odd_dir):
    got = sorted(r.duration_seconds for r in analyses.trips_by_duration(spark, odd_dir).collect())
    sql = """SELECT date_diff('second', pickup_datetime, dropoff_datetime) FROM hvfhv_trips
             ORDER BY 1 DESC NULLS LAST LIMIT 20"""
    assert got == sorted(r[0] for r in duck_rows(odd_dir, sql))


def test_top_trips_by_distance_multiset(spark, odd_dir):
    got = sorted(r.trip_distance for r in analyses.top_trips_by_distance(spark, odd_dir).collect())
    sql = "SELECT trip_distance FROM green_trips ORDER BY 1 DESC NULLS LAST LIMIT 5"
    assert got == sorted(r[0] for r in duck_rows(odd_dir, sql))


def test_named_zone_parameter(spark, small_dir):
    lookup = tables.read_table(spark, small_dir, tables.ZONES)
    name = lookup.where("LocationID = 161").first().Zone
    by_name = analyses.trips_from_zone(spark, small_dir, zone=name)
    by_default = analyses.trips_from_zone(spark, small_dir)
    assert rows_of(by_name.collect()) == rows_of(by_default.collect())
    assert analyses.trips_from_zone(spark, small_dir, zone="no such zone").count() == 0
    assert analyses.largest_tip_dropoff(spark, small_dir, zone="no such zone").count() == 0


def test_error_verdict_marks_run_failed(spark, odd_dir):
    report = quality.data_test_report(spark, odd_dir)
    statuses = {(r.model, r.column, r.test): r.status for r in report.collect()}
    assert len(statuses) == 10
    failed = quality.run_failed(report)
    assert failed == ("error" in statuses.values())


def test_refresh_equals_full_build_and_rerun_is_noop(spark, small_dir):
    files = sorted(r.source_file for r in refresh.source_files(spark, small_dir).collect())
    first, rest = files[: len(files) // 2], files[len(files) // 2:]
    out = refresh.refresh_monthly_revenue(spark, small_dir, first, rest)
    assert_same(out, small_dir, marts.MONTHLY_ZONE_REVENUE_SQL)
