"""Core fact models: trips stacked by service with zone names at both ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import attach_role, bounded_broadcast
from ridelake.plans.staging import STG_FHV_TRIPS_SQL, STG_GREEN_TRIPS_SQL, STG_YELLOW_TRIPS_SQL
from ridelake.plans.zones import DIM_ZONES_SQL, known_zones

FACT_TRIP_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid",
    "pickup_locationid", "pickup_borough", "pickup_zone",
    "dropoff_locationid", "dropoff_borough", "dropoff_zone",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description", "congestion_surcharge",
]

FACT_FHV_COLUMNS = [
    "pickup_locationid", "dropoff_locationid", "dropoff_borough", "dropoff_zone",
    "pickup_datetime", "dropoff_datetime", "sr_flag",
]


def build_fact_trips(green_staged: DataFrame, yellow_staged: DataFrame,
                     dim_zones: DataFrame) -> DataFrame:
    """Green and yellow staged trips, tagged by service, with known zones at both ends.

    Both zone roles are broadcast hash joins against the (size-checked) known
    zones, so the trips are never shuffled for the join and a hot pickup zone
    costs nothing extra.  A trip whose pickup or drop-off id is NULL, unknown
    or missing from the dimension drops out.
    """
    trips = (green_staged.withColumn("service_type", F.lit("Green"))
             .unionByName(yellow_staged.withColumn("service_type", F.lit("Yellow"))))
    zones = bounded_broadcast(known_zones(dim_zones), name="known zones")
    with_pickup = attach_role(trips, zones, "pickup_locationid", "locationid",
                              {"borough": "pickup_borough", "zone": "pickup_zone"})
    both = attach_role(with_pickup, zones, "dropoff_locationid", "locationid",
                       {"borough": "dropoff_borough", "zone": "dropoff_zone"})
    return both.select(*FACT_TRIP_COLUMNS)


def build_fact_fhv_trips(fhv_staged: DataFrame, dim_zones: DataFrame) -> DataFrame:
    """For-hire trips whose pickup and drop-off zones are both known.

    The pickup side only filters (left semi join; zone ids are unique), the
    drop-off side adds the drop-off borough and zone.
    """
    zones = bounded_broadcast(known_zones(dim_zones), name="known zones")
    pickup_known = fhv_staged.join(
        zones.select(F.col("locationid").alias("__pu")),
        fhv_staged["pickup_locationid"] == F.col("__pu"), "left_semi")
    both = attach_role(pickup_known, zones, "dropoff_locationid", "locationid",
                       {"borough": "dropoff_borough", "zone": "dropoff_zone"})
    return both.select(*FACT_FHV_COLUMNS)


FACT_TRIPS_SQL = f"""
WITH stg_green AS ({STG_GREEN_TRIPS_SQL}),
stg_yellow AS ({STG_YELLOW_TRIPS_SQL}),
dim AS ({DIM_ZONES_SQL}),
known AS (SELECT * FROM dim WHERE borough IS NOT NULL AND borough <> 'Unknown'),
trips AS (
  SELECT *, 'Green' AS service_type FROM stg_green
  UNION ALL BY NAME
  SELECT *, 'Yellow' AS service_type FROM stg_yellow)
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid,
  t.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
  t.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
  t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
  t.trip_distance, t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
  t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.total_amount, t.payment_type,
  t.payment_type_description, t.congestion_surcharge
FROM trips t
JOIN known pz ON t.pickup_locationid = pz.locationid
JOIN known dz ON t.dropoff_locationid = dz.locationid"""

FACT_FHV_TRIPS_SQL = f"""
WITH stg AS ({STG_FHV_TRIPS_SQL}),
dim AS ({DIM_ZONES_SQL}),
known AS (SELECT * FROM dim WHERE borough IS NOT NULL AND borough <> 'Unknown')
SELECT s.pickup_locationid, s.dropoff_locationid, dz.borough AS dropoff_borough,
  dz.zone AS dropoff_zone, s.pickup_datetime, s.dropoff_datetime, s.sr_flag
FROM stg s
JOIN known pz ON s.pickup_locationid = pz.locationid
JOIN known dz ON s.dropoff_locationid = dz.locationid"""
