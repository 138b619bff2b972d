"""Volume and source-file monitoring across the trip services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import tables
from ridelake.functions import calendar_date, month_start
from ridelake.plans.services import GREEN, YELLOW
from ridelake.plans.staging import (
    STG_FHV_TRIPS_SQL,
    STG_GREEN_TRIPS_SQL,
    STG_YELLOW_TRIPS_SQL,
    stage_fhv,
)


def daily_trips_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per service and pickup date: staged green, yellow and for-hire trips
    and raw high-volume trips.  Rows without a pickup time are left out.

    Each service is counted per day on its own (partial aggregation before
    the shuffle), and the four small daily series are stacked.  Staging keeps one
    green or yellow trip per vendor and pickup second, so counting those pairs
    gives its rows without shuffling whole trips.
    """
    def read(name: str) -> DataFrame:
        return tables.read_table(spark, tables_dir, name)

    sources = [
        *[(service.label, read(service.table).where(F.col("VendorID").isNotNull())
           .select("VendorID", F.col(service.pickup).alias("pickup_datetime")).distinct())
          for service in (GREEN, YELLOW)],
        ("FHV", stage_fhv(read(tables.FHV))),
        ("HVFHV", read(tables.HVFHV)),
    ]
    out = None
    for label, df in sources:
        daily = (df.where(F.col("pickup_datetime").isNotNull())
                   .groupBy(calendar_date("pickup_datetime").alias("pickup_date"))
                   .agg(F.count(F.lit(1)).alias("trips"))
                   .select(F.lit(label).alias("service_type"), "pickup_date", "trips"))
        out = daily if out is None else out.unionByName(daily)
    return out


def _trip_key_repeats(raw: DataFrame, label: str, pickup: str) -> DataFrame:
    """Keys held by several raw rows, with their row and distinct-row counts.

    Every row travels as its key and a 128-bit hash of all its columns, so whole trips
    are never shuffled.  Exact repeats collapse on each map task, and the first shuffle
    spreads even a key shared by a huge number of different rows over many tasks.  The
    second grouping, by key, aggregates partially too.
    """
    keys = ["VendorID", pickup]
    # Hashes skip nulls, so which columns are null is hashed as well.
    content = [*[F.isnull(f"`{c}`") for c in raw.columns], *[F.col(f"`{c}`") for c in raw.columns]]
    hashed = raw.where(F.col("VendorID").isNotNull()).select(
        *keys, *[F.xxhash64(F.lit(seed), *content).alias(f"__hash{seed}") for seed in (1, 2)])
    per_row = hashed.groupBy(*hashed.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = (per_row.groupBy(*keys)
                      .agg(F.sum("__copies").cast("bigint").alias("rows"),
                           F.count(F.lit(1)).alias("distinct_rows"))
                      .where(F.col("rows") > 1))
    return per_key.select(F.lit(label).alias("service_type"), F.col("VendorID").alias("vendorid"),
                          F.col(pickup).alias("pickup_datetime"), "rows", "distinct_rows")


def duplicate_trip_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw (vendor, pickup second) keys held by several rows, and whether they differ.

    ``distinct_rows`` counts distinct full rows among them (NULLs equal), so
    1 means the key's rows are exact repeats.
    """
    green = _trip_key_repeats(tables.read_table(spark, tables_dir, GREEN.table),
                              GREEN.label, GREEN.pickup)
    yellow = _trip_key_repeats(tables.read_table(spark, tables_dir, YELLOW.table),
                               YELLOW.label, YELLOW.pickup)
    return green.unionByName(yellow)


LATE_FILE_SOURCES = [
    ("Green", tables.GREEN, "lpep_pickup_datetime"),
    ("Yellow", tables.YELLOW, "tpep_pickup_datetime"),
    ("HVFHV", tables.HVFHV, "pickup_datetime"),
]


def file_month(source_file) -> F.Column:
    """First instant of the yyyy-MM month named in a monthly file name (NULL if none)."""
    ym = F.regexp_extract(source_file, r"([0-9]{4}-[0-9]{2})", 1)
    return F.concat(ym, F.lit("-01 00:00:00")).try_cast("timestamp_ntz")


def late_file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly source file: rows, rows picked up outside the file's month,
    and the pickup range.

    Rows are first reduced to one row per (file, pickup month) on every map
    task; the file's own month is then read from the file name once per such
    group instead of once per trip.
    """
    out = None
    for label, name, pickup in LATE_FILE_SOURCES:
        df = tables.read_table(spark, tables_dir, name).select(
            F.lit(label).alias("service_type"), "source_file", F.col(pickup).alias("pickup"))
        out = df if out is None else out.unionByName(df)
    per_month = out.groupBy("service_type", "source_file",
                            month_start("pickup").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("pickup").alias("earliest_pickup"),
        F.max("pickup").alias("latest_pickup"))
    labelled = per_month.withColumn("file_month", file_month(F.col("source_file")))
    off_month = F.when(~F.col("pickup_month").eqNullSafe(F.col("file_month"))
                       & F.col("pickup_month").isNotNull(), F.col("rows"))
    return labelled.groupBy("service_type", "source_file", "file_month").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.coalesce(F.sum(off_month), F.lit(0)).cast("bigint").alias("off_month_rows"),
        F.min("earliest_pickup").alias("earliest_pickup"),
        F.max("latest_pickup").alias("latest_pickup"),
    ).select("service_type", "source_file", "file_month", "rows", "off_month_rows",
             "earliest_pickup", "latest_pickup")


# Expected-result SQL (DuckDB).

DAILY_TRIPS_BY_SERVICE_SQL = f"""
WITH g AS ({STG_GREEN_TRIPS_SQL}), y AS ({STG_YELLOW_TRIPS_SQL}), f AS ({STG_FHV_TRIPS_SQL}),
alltrips AS (
  SELECT 'Green' AS service_type, pickup_datetime FROM g
  UNION ALL SELECT 'Yellow', pickup_datetime FROM y
  UNION ALL SELECT 'FHV', pickup_datetime FROM f
  UNION ALL SELECT 'HVFHV', pickup_datetime FROM hvfhv_trips)
SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
FROM alltrips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_TRIP_KEYS_SQL = """
WITH g AS (SELECT 'Green' AS service_type, VendorID AS vendorid, lpep_pickup_datetime AS pickup_datetime,
                  count(*) AS rows, count(DISTINCT g) AS distinct_rows
           FROM green_trips g WHERE VendorID IS NOT NULL GROUP BY VendorID, lpep_pickup_datetime),
     y AS (SELECT 'Yellow' AS service_type, VendorID AS vendorid, tpep_pickup_datetime AS pickup_datetime,
                  count(*) AS rows, count(DISTINCT y) AS distinct_rows
           FROM yellow_trips y WHERE VendorID IS NOT NULL GROUP BY VendorID, tpep_pickup_datetime)
SELECT * FROM g WHERE rows > 1 UNION ALL SELECT * FROM y WHERE rows > 1"""

LATE_FILE_ROWS_SQL = """
WITH t AS (
  SELECT 'Green' AS service_type, source_file, lpep_pickup_datetime AS pickup FROM green_trips
  UNION ALL SELECT 'Yellow', source_file, tpep_pickup_datetime FROM yellow_trips
  UNION ALL SELECT 'HVFHV', source_file, pickup_datetime FROM hvfhv_trips)
SELECT service_type, source_file,
  CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) || '-01' AS TIMESTAMP) AS file_month,
  count(*) AS rows,
  count(*) FILTER (WHERE date_trunc('month', pickup) <> CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) || '-01' AS TIMESTAMP)) AS off_month_rows,
  min(pickup) AS earliest_pickup, max(pickup) AS latest_pickup
FROM t GROUP BY service_type, source_file"""
