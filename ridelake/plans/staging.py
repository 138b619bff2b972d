"""Staging models: typed, keyed and deduplicated trips.

* green and yellow trips: drop rows without a vendor, keep one row per
  (vendor, pickup second), build ``tripid``, type every column and decode the
  payment type;
* for-hire trips: rename and type six columns, keeping every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import tables
from ridelake.functions import parse_time_text, payment_description, surrogate_key, whole_number
from ridelake.operators.dedupe import ascending_nulls_last, first_per_key
from ridelake.operators.joins import bounded_broadcast
from ridelake.plans.services import GREEN, YELLOW, TripService

MONEY = "decimal(38,9)"

STAGED_TRIP_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description", "congestion_surcharge",
]

STAGED_FHV_COLUMNS = [
    "dispatching_base_num", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "sr_flag",
]


def dedupe_trips(raw: DataFrame, service: TripService) -> DataFrame:
    """One raw row per (VendorID, pickup time), rows without a vendor dropped.

    The survivor is the earliest drop-off (NULL last); remaining ties go to
    the other raw columns in table order, ascending with NULL last, so the
    choice never depends on input order and exact repeats collapse.
    """
    keys = ["VendorID", service.pickup]
    tie_break = [c for c in raw.columns if c not in keys and c != service.dropoff]
    with_vendor = raw.where(F.col("VendorID").isNotNull())
    return first_per_key(with_vendor, keys, ascending_nulls_last([service.dropoff, *tie_break]))


def stage_trips(raw: DataFrame, service: TripService, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged green or yellow trips with the 22 staging columns, and raw columns to ``keep``."""
    d = dedupe_trips(raw, service)
    if service.has_trip_type:
        trip_type = F.col("trip_type").cast("int")
        ehail_fee = F.col("ehail_fee").cast(MONEY)
    else:
        trip_type = F.lit(1).cast("int")
        ehail_fee = F.lit(0).cast(MONEY)
    return d.select(
        surrogate_key("VendorID", service.pickup).alias("tripid"),
        F.col("VendorID").cast("int").alias("vendorid"),
        F.col("RatecodeID").cast("int").alias("ratecodeid"),
        F.col("PULocationID").cast("int").alias("pickup_locationid"),
        F.col("DOLocationID").cast("int").alias("dropoff_locationid"),
        F.col(service.pickup).alias("pickup_datetime"),
        F.col(service.dropoff).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance").cast(MONEY).alias("trip_distance"),
        trip_type.alias("trip_type"),
        F.col("fare_amount").cast(MONEY).alias("fare_amount"),
        F.col("extra").cast(MONEY).alias("extra"),
        F.col("mta_tax").cast(MONEY).alias("mta_tax"),
        F.col("tip_amount").cast(MONEY).alias("tip_amount"),
        F.col("tolls_amount").cast(MONEY).alias("tolls_amount"),
        ehail_fee.alias("ehail_fee"),
        F.col("improvement_surcharge").cast(MONEY).alias("improvement_surcharge"),
        F.col("total_amount").cast(MONEY).alias("total_amount"),
        F.col("payment_type").cast("int").alias("payment_type"),
        payment_description("payment_type").alias("payment_type_description"),
        F.col("congestion_surcharge").cast(MONEY).alias("congestion_surcharge"),
        *keep,
    )


def stage_fhv(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged for-hire trips: six typed columns (and raw ones to ``keep``), every input row kept."""
    return raw.select(
        F.col("dispatching_base_num"),
        whole_number("PUlocationID", "int").alias("pickup_locationid"),
        whole_number("DOlocationID", "int").alias("dropoff_locationid"),
        parse_time_text("pickup_datetime").alias("pickup_datetime"),
        parse_time_text("dropOff_datetime").alias("dropoff_datetime"),
        whole_number("SR_Flag", "int").alias("sr_flag"),
        *keep,
    )


def stg_green_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged green trips, published as the view ``stg_green_trips``."""
    staged = stage_trips(tables.read_table(spark, tables_dir, GREEN.table), GREEN)
    staged.createOrReplaceTempView(GREEN.stage_view)
    return spark.table(GREEN.stage_view)


def stg_yellow_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged yellow trips (trip_type 1, ehail_fee 0), view ``stg_yellow_trips``."""
    staged = stage_trips(tables.read_table(spark, tables_dir, YELLOW.table), YELLOW)
    staged.createOrReplaceTempView(YELLOW.stage_view)
    return spark.table(YELLOW.stage_view)


def stg_fhv_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged for-hire trips, published as the view ``stg_fhv_trips``."""
    staged = stage_fhv(tables.read_table(spark, tables_dir, tables.FHV))
    staged.createOrReplaceTempView("stg_fhv_trips")
    return spark.table("stg_fhv_trips")


def dedupe_row_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw green rows kept by the staging dedupe, with their raw columns."""
    return dedupe_trips(tables.read_table(spark, tables_dir, GREEN.table), GREEN)


def union_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged green and yellow trips stacked with their service_type (repeats kept)."""
    green = stage_trips(tables.read_table(spark, tables_dir, GREEN.table), GREEN)
    yellow = stage_trips(tables.read_table(spark, tables_dir, YELLOW.table), YELLOW)
    return (green.withColumn("service_type", F.lit(GREEN.label))
            .unionByName(yellow.withColumn("service_type", F.lit(YELLOW.label))))


def trial_run(staged: DataFrame, n: int = 100, enabled: bool = True) -> DataFrame:
    """A trial run: at most ``n`` staged rows when enabled, else the whole model."""
    return staged.limit(n) if enabled else staged


def stg_trips_trial_run(spark: SparkSession, tables_dir: str, n: int = 100,
                        enabled: bool = True) -> DataFrame:
    """Green staging in trial mode: only ``n`` staged rows (which ones is open).

    Staging keeps one row per vendor and pickup second, so the trial picks ``n`` such
    keys first and stages only their rows.
    """
    raw = tables.read_table(spark, tables_dir, GREEN.table)
    if enabled:
        keys = (raw.where(F.col("VendorID").isNotNull())
                .select(F.col("VendorID").alias("__vendor"), F.col(GREEN.pickup).alias("__pickup"))
                .distinct().limit(n))
        same = (F.col("VendorID") == F.col("__vendor")) & F.col(GREEN.pickup).eqNullSafe(F.col("__pickup"))
        raw = raw.join(bounded_broadcast(keys, name="trial keys"), same, "left_semi")
    staged = stage_trips(raw, GREEN)
    return trial_run(staged, n, enabled)


# Expected-result SQL (DuckDB) for the staging models, over the raw tables as views.

def _ranked_sql(table: str, prefix: str, tie_break: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in [f"{prefix}_dropoff_datetime", *tie_break])
    return f"""
  SELECT *, row_number() OVER (PARTITION BY VendorID, {prefix}_pickup_datetime ORDER BY {order}) AS rn
  FROM {table} WHERE VendorID IS NOT NULL"""


def _staged_trips_sql(table: str, prefix: str, has_trip_type: bool, tie_break: list[str]) -> str:
    trip_type = "CAST(trip_type AS INTEGER)" if has_trip_type else "CAST(1 AS INTEGER)"
    ehail = "CAST(ehail_fee AS DECIMAL(38,9))" if has_trip_type else "CAST(0 AS DECIMAL(38,9))"
    money = "DECIMAL(38,9)"
    return f"""
SELECT md5(concat_ws('-', CAST(VendorID AS VARCHAR), CAST({prefix}_pickup_datetime AS VARCHAR))) AS tripid,
  CAST(VendorID AS INTEGER) AS vendorid, CAST(RatecodeID AS INTEGER) AS ratecodeid,
  CAST(PULocationID AS INTEGER) AS pickup_locationid, CAST(DOLocationID AS INTEGER) AS dropoff_locationid,
  {prefix}_pickup_datetime AS pickup_datetime, {prefix}_dropoff_datetime AS dropoff_datetime,
  store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count,
  CAST(trip_distance AS {money}) AS trip_distance, {trip_type} AS trip_type,
  CAST(fare_amount AS {money}) AS fare_amount, CAST(extra AS {money}) AS extra,
  CAST(mta_tax AS {money}) AS mta_tax, CAST(tip_amount AS {money}) AS tip_amount,
  CAST(tolls_amount AS {money}) AS tolls_amount, {ehail} AS ehail_fee,
  CAST(improvement_surcharge AS {money}) AS improvement_surcharge,
  CAST(total_amount AS {money}) AS total_amount, CAST(payment_type AS INTEGER) AS payment_type,
  CASE CAST(payment_type AS INTEGER) WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
    WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
    WHEN 6 THEN 'Voided trip' END AS payment_type_description,
  CAST(congestion_surcharge AS {money}) AS congestion_surcharge
FROM ({_ranked_sql(table, prefix, tie_break)}
) WHERE rn = 1"""


_GREEN_TIE_BREAK = [
    "store_and_fwd_flag", "RatecodeID", "PULocationID", "DOLocationID", "passenger_count",
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge", "source_file"]

STG_GREEN_TRIPS_SQL = _staged_trips_sql("green_trips", "lpep", True, _GREEN_TIE_BREAK)

_YELLOW_TIE_BREAK = [
    "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID",
    "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
    "source_file"]

STG_YELLOW_TRIPS_SQL = _staged_trips_sql("yellow_trips", "tpep", False, _YELLOW_TIE_BREAK)

# Raw rows with a vendor; staging keeps those with rn = 1.
RANKED_GREEN_SQL = _ranked_sql("green_trips", "lpep", _GREEN_TIE_BREAK)
RANKED_YELLOW_SQL = _ranked_sql("yellow_trips", "tpep", _YELLOW_TIE_BREAK)


def _whole_number_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+(\\.0+)?') "
            f"THEN TRY_CAST(regexp_extract(trim({col}), '^([+-]?[0-9]+)', 1) AS INTEGER) END")


def _time_text_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_CAST({col} AS TIMESTAMP) END")


STG_FHV_TRIPS_SQL = f"""
SELECT dispatching_base_num,
  {_whole_number_sql('PUlocationID')} AS pickup_locationid,
  {_whole_number_sql('DOlocationID')} AS dropoff_locationid,
  {_time_text_sql('pickup_datetime')} AS pickup_datetime,
  {_time_text_sql('dropOff_datetime')} AS dropoff_datetime,
  {_whole_number_sql('SR_Flag')} AS sr_flag
FROM fhv_trips"""


DEDUPE_ROW_NUMBER_SQL = f"""
SELECT * EXCLUDE (rn) FROM ({_ranked_sql("green_trips", "lpep", _GREEN_TIE_BREAK)}
) WHERE rn = 1"""

UNION_SERVICES_SQL = f"""
SELECT *, 'Green' AS service_type FROM ({STG_GREEN_TRIPS_SQL})
UNION ALL
SELECT *, 'Yellow' AS service_type FROM ({STG_YELLOW_TRIPS_SQL})"""
