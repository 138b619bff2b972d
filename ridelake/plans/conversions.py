"""Jobs that expose the column functions over the raw tables.

They show, over whole tables, what each conversion does with the values it
meets: time text, id text, payment codes, surrogate keys and date buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import tables
from ridelake.functions import (
    calendar_date,
    is_whole_or_blank,
    month_start,
    parse_time_text,
    payment_description as describe_payment,
    surrogate_key as key_of,
    whole_number,
)
from ridelake.plans.services import GREEN, YELLOW


def parse_timestamps(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """For-hire pickup and drop-off text next to the times read from it.

    Lenient mode turns unreadable text into NULL; strict mode fails the job on
    the first non-NULL text that is not a valid ``yyyy-MM-dd HH:mm:ss`` time.
    """
    fhv = tables.read_table(spark, tables_dir, tables.FHV)
    return fhv.select(
        F.col("pickup_datetime").alias("pickup_text"),
        F.col("dropOff_datetime").alias("dropoff_text"),
        parse_time_text("pickup_datetime", strict).alias("pickup_datetime"),
        parse_time_text("dropOff_datetime", strict).alias("dropoff_datetime"))


def cast_nullable_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct non-NULL zone-id text of the for-hire trips and its integer."""
    fhv = tables.read_table(spark, tables_dir, tables.FHV)
    texts = (fhv.select(F.explode(F.array("PUlocationID", "DOlocationID")).alias("text"))
                .where(F.col("text").isNotNull()).distinct())
    return texts.select("text", whole_number("text").alias("value"),
                        is_whole_or_blank("text").alias("valid"))


def payment_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips per payment type with the type's description."""
    yellow = tables.read_table(spark, tables_dir, tables.YELLOW)
    counts = yellow.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips"))
    return counts.select("payment_type", describe_payment("payment_type").alias("description"),
                         "trips")


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip key of every distinct (vendor, pickup time) over green and yellow trips."""
    pairs = None
    for service in (GREEN, YELLOW):
        raw = tables.read_table(spark, tables_dir, service.table)
        part = raw.where(F.col("VendorID").isNotNull()).select(
            F.col("VendorID").alias("vendorid"), F.col(service.pickup).alias("pickup_datetime"))
        pairs = part if pairs is None else pairs.unionByName(part)
    distinct = pairs.distinct()
    return distinct.select("vendorid", "pickup_datetime",
                           key_of("vendorid", "pickup_datetime").alias("tripid"))


def date_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar date and month start of every distinct yellow pickup time."""
    yellow = tables.read_table(spark, tables_dir, tables.YELLOW)
    return (yellow.select("tpep_pickup_datetime").distinct()
                  .select("tpep_pickup_datetime",
                          calendar_date("tpep_pickup_datetime").alias("pickup_date"),
                          month_start("tpep_pickup_datetime").alias("pickup_month")))


# Expected-result SQL (DuckDB).

_TIME_OK = "regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"

PARSE_TIMESTAMPS_SQL = f"""
SELECT pickup_datetime AS pickup_text, dropOff_datetime AS dropoff_text,
  CASE WHEN {_TIME_OK.format(c='pickup_datetime')} THEN TRY_CAST(pickup_datetime AS TIMESTAMP) END AS pickup_datetime,
  CASE WHEN {_TIME_OK.format(c='dropOff_datetime')} THEN TRY_CAST(dropOff_datetime AS TIMESTAMP) END AS dropoff_datetime
FROM fhv_trips"""

CAST_NULLABLE_INT_SQL = """
WITH texts AS (
  SELECT DISTINCT text FROM (
    SELECT PUlocationID AS text FROM fhv_trips UNION ALL SELECT DOlocationID FROM fhv_trips)
  WHERE text IS NOT NULL)
SELECT text,
  CASE WHEN regexp_full_match(trim(text), '[+-]?[0-9]+(\\.0+)?')
       THEN TRY_CAST(regexp_extract(trim(text), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS value,
  regexp_full_match(trim(text), '[+-]?[0-9]+(\\.0+)?') OR trim(text) = '' AS valid
FROM texts"""

PAYMENT_DESCRIPTION_SQL = """
SELECT payment_type,
  CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
    WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS description,
  count(*) AS trips
FROM yellow_trips GROUP BY payment_type"""

SURROGATE_KEY_SQL = """
SELECT vendorid, pickup_datetime,
  md5(concat_ws('-', CAST(vendorid AS VARCHAR), CAST(pickup_datetime AS VARCHAR))) AS tripid
FROM (
  SELECT VendorID AS vendorid, lpep_pickup_datetime AS pickup_datetime FROM green_trips WHERE VendorID IS NOT NULL
  UNION
  SELECT VendorID, tpep_pickup_datetime FROM yellow_trips WHERE VendorID IS NOT NULL)"""

DATE_BUCKETS_SQL = """
SELECT DISTINCT tpep_pickup_datetime, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
  CAST(date_trunc('month', tpep_pickup_datetime) AS TIMESTAMP) AS pickup_month
FROM yellow_trips"""
