"""Physical plans: broadcast zone joins, pushed filters, pruned columns, no Python UDFs."""

from __future__ import annotations

import contextlib
import io

import pytest

from ridelake.operators import dedupe
from ridelake.plans import analyses, conversions, monitoring, quality, warehouse
from ridelake.plans.facts import build_fact_trips
from ridelake.plans.services import GREEN, YELLOW
from ridelake.plans.staging import stage_trips
from ridelake.plans.zones import build_dim_zones
from ridelake import tables


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _fact(spark, d):
    dim = build_dim_zones(tables.read_table(spark, d, tables.ZONES))
    return build_fact_trips(stage_trips(tables.read_table(spark, d, GREEN.table), GREEN),
                            stage_trips(tables.read_table(spark, d, YELLOW.table), YELLOW), dim)


def test_zone_joins_are_broadcast(spark, small_dir):
    plan = plan_of(_fact(spark, small_dir))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_dedupe_limits_rows_before_the_shuffle(spark, small_dir):
    plan = plan_of(stage_trips(tables.read_table(spark, small_dir, GREEN.table), GREEN))
    assert "WindowGroupLimit" in plan
    assert "Filter" in plan and "isnotnull(VendorID" in plan


def test_dedupe_sorts_no_whole_file(spark, small_dir):
    plan = plan_of(stage_trips(tables.read_table(spark, small_dir, YELLOW.table), YELLOW))
    tree = plan.split("\n\n")[0]
    reading = tree[tree.rindex("Exchange"):]
    assert "Scan parquet" in reading and "Sort" not in reading


def test_dedupe_limits_a_crowded_key_before_the_shuffle(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "TASK_ROWS", 1000)
    # Made-up rows: 5000 share key 0 and 5000 have a key of their own, one of them null.
    rows = spark.range(10_000).selectExpr("nullif(greatest(id - 4999, 0), 7) AS key", "10000 - id AS place")
    first = dedupe.first_per_key(rows, ["key"], dedupe.ascending_nulls_last(["place"]))
    tree = plan_of(first).split("\n\n")[0]
    assert "WindowGroupLimit" in tree[tree.rindex("Exchange"):]
    expected = {(None if key == 7 else key): 5001 - key for key in range(5001)}
    assert first.count() == len(expected) and dict(first.collect()) == expected


def test_day_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(analyses.trips_on_day(spark, small_dir))
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), GreaterThanOrEqual(lpep_pickup_datetime" in plan


def test_text_time_range_reaches_the_scan(spark, small_dir):
    plan = plan_of(analyses.distinct_bases_in_range(spark, small_dir))
    assert "GreaterThanOrEqual(pickup_datetime,2019-03-01 00:00:00)" in plan
    assert "ReadSchema: struct<dispatching_base_num:string,pickup_datetime:string>" in plan


def test_only_needed_columns_are_read(spark, small_dir):
    plan = plan_of(analyses.count_distinct_bases(spark, small_dir))
    assert "ReadSchema: struct<Affiliated_base_number:string>" in plan
    plan = plan_of(analyses.top_pickup_zones(spark, small_dir))
    assert "ReadSchema: struct<PULocationID:bigint>" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [
    analyses.count_by_passengers, analyses.largest_tip_dropoff, analyses.longest_trip_per_day,
    analyses.approx_duration_quantiles, conversions.cast_nullable_int, conversions.surrogate_key,
    monitoring.duplicate_trip_keys, monitoring.late_file_rows, quality.data_test_report,
], ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_mart_aggregates_partially_before_the_shuffle(spark, small_dir):
    from ridelake.plans.marts import build_monthly_zone_revenue

    plan = plan_of(build_monthly_zone_revenue(_fact(spark, small_dir)))
    assert "partial_sum" in plan and "partial_count" in plan
    assert warehouse.MODEL_MATERIALIZATION["monthly_zone_revenue"] == "table"


def test_broadcast_only_within_row_and_byte_limits(spark, small_dir):
    from ridelake.operators.joins import bounded_broadcast

    zones = tables.read_table(spark, small_dir, tables.ZONES)
    facts = tables.read_table(spark, small_dir, tables.YELLOW)
    ok = facts.join(bounded_broadcast(zones), facts["PULocationID"] == zones["LocationID"])
    assert "BroadcastHashJoin" in plan_of(ok)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for limits in ({"row_limit": 100}, {"byte_limit": 1000}):
            big = bounded_broadcast(zones, **limits)
            joined = facts.join(big, facts["PULocationID"] == zones["LocationID"])
            assert "BroadcastHashJoin" not in plan_of(joined)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))
        spark.conf.set("spark.sql.adaptive.enabled", "true")
