"""The monthly revenue mart: per pickup zone, month and service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import month_start
from ridelake.plans.facts import FACT_TRIPS_SQL

# Summed amount columns: output suffix -> fact column.
REVENUE_SUMS = {
    "fare": "fare_amount",
    "extra": "extra",
    "mta_tax": "mta_tax",
    "tip_amount": "tip_amount",
    "tolls_amount": "tolls_amount",
    "ehail_fee": "ehail_fee",
    "improvement_surcharge": "improvement_surcharge",
    "total_amount": "total_amount",
    "congestion_surcharge": "congestion_surcharge",
}

MART_KEYS = ["revenue_zone", "revenue_month", "service_type"]

MART_COLUMNS = [
    *MART_KEYS,
    *[f"revenue_monthly_{name}" for name in REVENUE_SUMS],
    "total_monthly_trips", "avg_montly_passenger_count", "avg_montly_trip_distance",
]


MART_SCHEMA = ", ".join(
    ["revenue_zone string", "revenue_month timestamp_ntz", "service_type string"]
    + [f"revenue_monthly_{name} decimal(38,9)" for name in REVENUE_SUMS]
    + ["total_monthly_trips bigint", "avg_montly_passenger_count double",
       "avg_montly_trip_distance double"])


def _mean(column: str):
    # Exact sum divided by the count of non-NULL values; NULL when none.
    return F.try_divide(F.sum(column).cast("double"), F.count(column).cast("double"))


def build_monthly_zone_revenue(fact_trips: DataFrame) -> DataFrame:
    """Aggregate fact trips per (pickup zone name, month start, service).

    Sums stay ``decimal(38,9)`` and are exact; a group whose values are all
    NULL sums to NULL.  Zone names are grouped as stored, so ids sharing a
    name merge.  The aggregate runs partially on each map task, so only one
    row per group and task is shuffled.
    """
    grouped = fact_trips.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        F.col("service_type"))
    return grouped.agg(
        *[F.sum(src).alias(f"revenue_monthly_{name}") for name, src in REVENUE_SUMS.items()],
        F.count(F.lit(1)).alias("total_monthly_trips"),
        _mean("passenger_count").alias("avg_montly_passenger_count"),
        _mean("trip_distance").alias("avg_montly_trip_distance"),
    ).select(*MART_COLUMNS)


MONTHLY_ZONE_REVENUE_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL})
SELECT pickup_zone AS revenue_zone,
  CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
  service_type,
  {", ".join(f"sum({src}) AS revenue_monthly_{name}" for name, src in REVENUE_SUMS.items())},
  count(*) AS total_monthly_trips,
  CAST(sum(passenger_count) AS DOUBLE) / NULLIF(count(passenger_count), 0) AS avg_montly_passenger_count,
  CAST(sum(trip_distance) AS DOUBLE) / NULLIF(count(trip_distance), 0) AS avg_montly_trip_distance
FROM fact
GROUP BY 1, 2, 3"""


# ---------------------------------------------------------------- borough flows

FLOW_KEYS = ["revenue_month", "service_type", "pickup_borough", "dropoff_borough"]


def build_zone_pair_flows(fact_trips: DataFrame) -> DataFrame:
    """Monthly trips and revenue per (service, pickup borough, drop-off borough).

    A companion of the revenue mart that shows where trips go, not only where
    they start.  Sums stay exact decimals; the aggregate runs partially on
    every map task, so only one row per group and task is shuffled.
    """
    grouped = fact_trips.groupBy(month_start("pickup_datetime").alias("revenue_month"),
                                 "service_type", "pickup_borough", "dropoff_borough")
    return grouped.agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("tip_amount").alias("tip_amount"),
        _mean("trip_distance").alias("avg_trip_distance"),
    ).select(*FLOW_KEYS, "trips", "total_amount", "tip_amount", "avg_trip_distance")


ZONE_PAIR_FLOWS_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL})
SELECT CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month, service_type,
  pickup_borough, dropoff_borough, count(*) AS trips, sum(total_amount) AS total_amount,
  sum(tip_amount) AS tip_amount,
  CAST(sum(trip_distance) AS DOUBLE) / NULLIF(count(trip_distance), 0) AS avg_trip_distance
FROM fact GROUP BY 1, 2, 3, 4"""
