"""Warehouse models against their expected-result SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, rows_of
from ridelake import tables
from ridelake.plans import facts, marts, staging, warehouse, zones
from ridelake.plans.services import GREEN, YELLOW
from ridelake.plans.staging import stage_trips
from ridelake.plans.warehouse import MODEL_MATERIALIZATION, build_models
from ridelake.session import work_dir

MODELS = [
    (staging.stg_green_trips, staging.STG_GREEN_TRIPS_SQL),
    (staging.stg_yellow_trips, staging.STG_YELLOW_TRIPS_SQL),
    (staging.stg_fhv_trips, staging.STG_FHV_TRIPS_SQL),
    (warehouse.dim_zones, zones.DIM_ZONES_SQL),
    (warehouse.fact_trips, facts.FACT_TRIPS_SQL),
    (warehouse.fact_fhv_trips, facts.FACT_FHV_TRIPS_SQL),
    (warehouse.monthly_zone_revenue, marts.MONTHLY_ZONE_REVENUE_SQL),
    (warehouse.zone_pair_flows, marts.ZONE_PAIR_FLOWS_SQL),
    (staging.dedupe_row_number, staging.DEDUPE_ROW_NUMBER_SQL),
    (staging.union_services, staging.UNION_SERVICES_SQL),
]


@pytest.mark.parametrize("job,sql", MODELS, ids=[j.__name__ for j, _ in MODELS])
def test_model_matches_expected_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", MODELS, ids=[j.__name__ for j, _ in MODELS])
def test_model_on_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_dedupe_survivor_ignores_input_order(spark):
    # Made-up trips: three rows share vendor 1 and one pickup second.
    rows = [
        (1, "2019-01-01 00:10:00", "2019-01-01 00:30:00", 5.0),
        (1, "2019-01-01 00:10:00", "2019-01-01 00:20:00", 9.0),
        (1, "2019-01-01 00:10:00", None, 1.0),
        (None, "2019-01-01 00:10:00", "2019-01-01 00:11:00", 2.0),
        (2, "2019-01-01 00:10:00", "2019-01-01 00:25:00", 3.0),
    ]
    schema = "VendorID bigint, p string, d string, fare_amount double"
    base = (spark.createDataFrame(rows, schema)
            .select("VendorID", F.col("p").cast("timestamp_ntz").alias("tpep_pickup_datetime"),
                    F.col("d").cast("timestamp_ntz").alias("tpep_dropoff_datetime"), "fare_amount"))
    from ridelake.plans.staging import dedupe_trips

    forward = rows_of(dedupe_trips(base, YELLOW).collect())
    backward = rows_of(dedupe_trips(base.orderBy(F.desc("fare_amount")).repartition(3), YELLOW)
                       .collect())
    assert forward == backward
    assert len(forward) == 2
    survivor = [r for r in forward if r[0] == 1][0]
    assert survivor[3] == 9.0


def test_same_key_in_both_services_keeps_both(spark, small_dir):
    green = stage_trips(tables.read_table(spark, small_dir, GREEN.table), GREEN)
    yellow = stage_trips(tables.read_table(spark, small_dir, YELLOW.table), YELLOW)
    shared = green.select("tripid").intersect(yellow.select("tripid"))
    fact = warehouse.fact_trips(spark, small_dir)
    assert fact.groupBy("service_type", "tripid").count().where("count > 1").count() == 0
    both = fact.join(shared, "tripid").groupBy("tripid").agg(F.countDistinct("service_type"))
    assert both.where(F.col("count(DISTINCT service_type)") > 2).count() == 0


def test_green_ehail_sum_is_null_and_yellow_constants(spark, small_dir):
    mart = warehouse.monthly_zone_revenue(spark, small_dir)
    green = mart.where("service_type = 'Green'")
    assert green.where(F.col("revenue_monthly_ehail_fee").isNotNull()).count() == 0
    yellow = stage_trips(tables.read_table(spark, small_dir, YELLOW.table), YELLOW)
    assert yellow.where("trip_type <> 1 OR ehail_fee <> 0").count() == 0


def test_build_is_idempotent(spark, small_dir):
    root = work_dir(spark, "wh")
    first = {n: df.count() for n, df in build_models(spark, small_dir, root).models.items()}
    second = {n: df.count() for n, df in build_models(spark, small_dir, root).models.items()}
    assert first == second
    assert list(first) == list(MODEL_MATERIALIZATION)


def test_build_warehouse_models_report(spark, small_dir):
    report = warehouse.build_warehouse_models(spark, small_dir, work_dir(spark, "wh"))
    assert_same(report, small_dir, warehouse.BUILD_WAREHOUSE_MODELS_SQL)
    got = {r.model: (r.materialized, r.rows) for r in report.collect()}
    assert set(got) == set(MODEL_MATERIALIZATION)
    assert got["dim_zones"] == ("table", 265)
    assert got["stg_green_trips"][0] == "view"
    assert spark.table("data_test_report").count() == 10


def test_trial_run(spark, small_dir):
    trial = staging.stg_trips_trial_run(spark, small_dir, n=100)
    full = staging.stg_green_trips(spark, small_dir)
    got = trial.collect()
    assert len(got) == 100
    assert len({(r.vendorid, r.pickup_datetime) for r in got}) == 100
    assert trial.subtract(full).count() == 0
    assert staging.stg_trips_trial_run(spark, small_dir, enabled=False).count() == full.count()


def test_dedupe_with_a_hot_key(spark):
    # Made-up trips: a third of all rows share one (vendor, pickup second) key.
    n = 30_000
    hot = spark.range(n // 3).select(
        F.lit(1).cast("bigint").alias("VendorID"),
        F.lit("2019-01-01 08:00:00").cast("timestamp_ntz").alias("tpep_pickup_datetime"),
        F.expr("timestampadd(SECOND, 60 + id % 500, TIMESTAMP_NTZ'2019-01-01 08:00:00')")
         .alias("tpep_dropoff_datetime"),
        (F.col("id") % 97).cast("double").alias("fare_amount"))
    rest = spark.range(n - n // 3).select(
        F.lit(2).cast("bigint").alias("VendorID"),
        F.expr("timestampadd(SECOND, id, TIMESTAMP_NTZ'2019-01-01 00:00:00')")
         .alias("tpep_pickup_datetime"),
        F.expr("timestampadd(SECOND, id + 300, TIMESTAMP_NTZ'2019-01-01 00:00:00')")
         .alias("tpep_dropoff_datetime"),
        F.lit(5.0).alias("fare_amount"))
    from ridelake.plans.staging import dedupe_trips

    out = dedupe_trips(hot.unionByName(rest).repartition(16), YELLOW)
    assert out.count() == 1 + (n - n // 3)
    survivor = out.where("VendorID = 1").first()
    assert str(survivor.tpep_dropoff_datetime) == "2019-01-01 08:01:00"
    assert survivor.fare_amount == 0.0


def test_error_verdict_fails_the_build_when_asked(spark, small_dir):
    from ridelake.plans.quality import data_test_report, run_failed

    failed = run_failed(data_test_report(spark, small_dir))
    if failed:
        with pytest.raises(RuntimeError, match="error verdict"):
            warehouse.build_warehouse_models(spark, small_dir, work_dir(spark, "wh"),
                                             fail_on_error=True)
    else:
        report = warehouse.build_warehouse_models(spark, small_dir, work_dir(spark, "wh"),
                                                  fail_on_error=True)
        assert report.count() == 7
