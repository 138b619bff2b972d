"""Ad-hoc trip analyses: counts, distincts, top-k reports and lookups by zone.

Each job reads the raw tables it needs from ``tables_dir``.  Day filters
compare the raw time column with literal bounds so that they reach the
Parquet scan; zone lookups are broadcast after a size check; top-k reports
use a total order so that their output never depends on partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import tables
from ridelake.functions import (
    calendar_date,
    duration_hours,
    duration_seconds,
    month_start,
    on_day,
    parse_time_text,
)
from ridelake.functions.numbers import whole_number
from ridelake.functions.timestamps import wall_time_literal
from ridelake.operators.joins import attach_role, bounded_broadcast
from ridelake.operators.topk import top_k
from ridelake.plans.staging import STG_FHV_TRIPS_SQL, stage_fhv
from ridelake.session import work_dir
from ridelake.sources.catalog import sql_over_view

# Default parameters of the analyses.
DEFAULT_HVFHV_DAY = "2021-06-15"
DEFAULT_PASSENGER_DAY = "2019-01-01"
DEFAULT_GREEN_DAY = "2019-01-15"
DEFAULT_TIP_ZONE_ID = 7
DEFAULT_PICKUP_ZONE_ID = 161
DEFAULT_RANGE_FROM = "2019-03-01"
DEFAULT_RANGE_TO = "2019-03-31"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, name)


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == F.lit(""))


def _all_columns_order(df: DataFrame, first: list[Column]) -> list[Column]:
    """``first``, then every column ascending with NULL last, as a tie-break."""
    return [*first, *[F.col(c).asc_nulls_last() for c in df.columns]]


# ---------------------------------------------------------------- counts

def count_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of for-hire trip records, repeats and invalid text included."""
    return _read(spark, tables_dir, tables.FHV).agg(F.count(F.lit(1)).alias("trips"))


def count_trips_on_day(spark: SparkSession, tables_dir: str,
                       day: str = DEFAULT_HVFHV_DAY) -> DataFrame:
    """High-volume trips picked up on one calendar day, in SQL over a named view.

    The day is compared as a [midnight, next midnight) range on the raw
    column, so the predicate reaches the Parquet scan.
    """
    start = dt.date.fromisoformat(day)
    end = start + dt.timedelta(days=1)
    return sql_over_view(
        spark, _read(spark, tables_dir, tables.HVFHV), "hvfhv_trips_view",
        f"SELECT count(*) AS trips FROM hvfhv_trips_view "
        f"WHERE pickup_datetime >= TIMESTAMP_NTZ '{start} 00:00:00' "
        f"AND pickup_datetime < TIMESTAMP_NTZ '{end} 00:00:00'")


def count_by_passengers(spark: SparkSession, tables_dir: str,
                        day: str = DEFAULT_PASSENGER_DAY) -> DataFrame:
    """Green trips of one day with two and with three passengers, in one scan."""
    green = _read(spark, tables_dir, tables.GREEN).where(on_day("lpep_pickup_datetime", day))
    return green.agg(
        F.count_if(F.col("passenger_count") == 2).alias("trips_2"),
        F.count_if(F.col("passenger_count") == 3).alias("trips_3"))


def count_missing_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For-hire trips with both location ids missing (NULL or blank text)."""
    fhv = _read(spark, tables_dir, tables.FHV)
    return fhv.agg(F.count_if(_blank(F.col("PUlocationID")) & _blank(F.col("DOlocationID")))
                   .alias("trips"))


def count_distinct_bases_of(trips: DataFrame) -> DataFrame:
    """Exact distinct non-NULL affiliated base numbers, compared as stored."""
    return trips.agg(F.count_distinct("Affiliated_base_number").alias("bases"))


def count_distinct_bases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_distinct_bases_of(_read(spark, tables_dir, tables.FHV))


def approx_distinct_bases(spark: SparkSession, tables_dir: str,
                          relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct affiliated base numbers.

    Each task builds a fixed-size sketch and only sketches are shuffled, so
    memory does not grow with the number of distinct values.
    """
    fhv = _read(spark, tables_dir, tables.FHV)
    return fhv.agg(F.approx_count_distinct("Affiliated_base_number", relative_sd)
                   .cast("double").alias("bases_estimate"))


# ---------------------------------------------------------------- time ranges

def _time_text(ts: dt.datetime) -> str:
    return ts.strftime("%Y-%m-%d %H:%M:%S")


def range_bounds(start: str, end: str, whole_end_day: bool = False
                 ) -> tuple[dt.datetime, dt.datetime]:
    """Inclusive instants of a range given as dates or times.

    A bare end date means its midnight, as written; ``whole_end_day`` extends
    the range to the last microsecond of that day.
    """
    lo = dt.datetime.fromisoformat(start)
    hi = dt.datetime.fromisoformat(end)
    if whole_end_day:
        hi = dt.datetime.combine(hi.date(), dt.time.max)
    return lo, hi


def distinct_bases_between(fhv_text: DataFrame, start: str = DEFAULT_RANGE_FROM,
                           end: str = DEFAULT_RANGE_TO,
                           whole_end_day: bool = False) -> DataFrame:
    """Distinct dispatching bases of for-hire trips picked up within [start, end].

    Pickup text is parsed as in staging (invalid text never matches).  Valid
    text has a fixed ``yyyy-MM-dd HH:mm:ss`` layout whose string order is time
    order, so an equivalent string range is added: it reaches the Parquet scan
    as a pushed filter and skips row groups before any parsing happens.
    """
    lo, hi = range_bounds(start, end, whole_end_day)
    lo_text = _time_text(lo if lo.microsecond == 0 else lo.replace(microsecond=0) + dt.timedelta(seconds=1))
    hi_text = _time_text(hi)
    text = F.col("pickup_datetime")
    pickup = parse_time_text(text)
    matching = fhv_text.where(
        (text >= F.lit(lo_text)) & (text <= F.lit(hi_text))
        & (pickup >= wall_time_literal(lo)) & (pickup <= wall_time_literal(hi)))
    return matching.select("dispatching_base_num").distinct()


def trips_between(fhv_text: DataFrame, start: str = DEFAULT_RANGE_FROM,
                  end: str = DEFAULT_RANGE_TO, whole_end_day: bool = False) -> DataFrame:
    """Staged for-hire trips picked up within [start, end], both bounds inclusive.

    As for the distinct bases, an equivalent range on the raw pickup text is
    added so that it reaches the Parquet scan before any parsing.
    """
    lo, hi = range_bounds(start, end, whole_end_day)
    lo_text = _time_text(lo if lo.microsecond == 0 else lo.replace(microsecond=0) + dt.timedelta(seconds=1))
    text = F.col("pickup_datetime")
    prefiltered = fhv_text.where((text >= F.lit(lo_text)) & (text <= F.lit(_time_text(hi))))
    staged = stage_fhv(prefiltered)
    return staged.where(F.col("pickup_datetime").between(wall_time_literal(lo), wall_time_literal(hi)))


def filter_time_range(spark: SparkSession, tables_dir: str, start: str = DEFAULT_RANGE_FROM,
                      end: str = DEFAULT_RANGE_TO, whole_end_day: bool = False) -> DataFrame:
    return trips_between(_read(spark, tables_dir, tables.FHV), start, end, whole_end_day)


def distinct_bases_in_range(spark: SparkSession, tables_dir: str,
                            start: str = DEFAULT_RANGE_FROM, end: str = DEFAULT_RANGE_TO,
                            whole_end_day: bool = False) -> DataFrame:
    return distinct_bases_between(_read(spark, tables_dir, tables.FHV), start, end, whole_end_day)


def trips_on_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_GREEN_DAY) -> DataFrame:
    """Every green row picked up on one calendar day, unchanged."""
    return _read(spark, tables_dir, tables.GREEN).where(on_day("lpep_pickup_datetime", day))


# ---------------------------------------------------------------- zones

def zone_ids_named(lookup: DataFrame, zone: str | None, default_id: int) -> DataFrame:
    """Ids of every lookup row whose Zone equals ``zone`` exactly.

    Without a name, the name is that of ``default_id``; it is resolved by a
    join on the cluster, never fetched to the driver.
    """
    if zone is not None:
        names = lookup.sparkSession.createDataFrame([(zone,)], "Zone string")
    else:
        names = lookup.where(F.col("LocationID") == default_id).select("Zone")
    return (lookup.join(names, "Zone", "left_semi")
                  .select(F.col("LocationID").cast("bigint").alias("__zone_id")))


def trips_from_zone(spark: SparkSession, tables_dir: str, zone: str | None = None) -> DataFrame:
    """Yellow rows picked up in any zone carrying the given name.

    A left semi join never repeats a trip, even when several ids share the
    name; the id list is broadcast after a size check.
    """
    yellow = _read(spark, tables_dir, tables.YELLOW)
    ids = bounded_broadcast(zone_ids_named(_read(spark, tables_dir, tables.ZONES), zone,
                                           DEFAULT_PICKUP_ZONE_ID), name="zone ids")
    return yellow.join(ids, yellow["PULocationID"] == ids["__zone_id"], "left_semi")


def largest_tip_dropoff(spark: SparkSession, tables_dir: str, zone: str | None = None) -> DataFrame:
    """Drop-off location with the largest single tip among trips from one zone."""
    green = _read(spark, tables_dir, tables.GREEN)
    lookup = _read(spark, tables_dir, tables.ZONES)
    ids = bounded_broadcast(zone_ids_named(lookup, zone, DEFAULT_TIP_ZONE_ID), name="zone ids")
    from_zone = green.join(ids, green["PULocationID"] == ids["__zone_id"], "left_semi")
    per_dropoff = (from_zone.where(F.col("DOLocationID").isNotNull())
                   .groupBy("DOLocationID").agg(F.max("tip_amount").alias("max_tip_amount")))
    best = top_k(per_dropoff, 1, [F.col("max_tip_amount").desc_nulls_last(),
                                  F.col("DOLocationID").asc()])
    names = bounded_broadcast(lookup.select(F.col("LocationID").cast("bigint").alias("__id"),
                                            F.col("Zone").alias("dropoff_zone")),
                              name="zone lookup")
    return (best.join(names, best["DOLocationID"] == names["__id"], "left")
                .select(F.col("DOLocationID").alias("dropoff_locationid"), "dropoff_zone",
                        "max_tip_amount"))


def top_pickup_zones(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` pickup zone names with most high-volume trips.

    Trips are first counted per pickup id (partial aggregation, one row per
    id and task crosses the shuffle), then the few id counts are joined to
    the lookup and summed per name, so ids sharing a name merge.
    """
    hv = _read(spark, tables_dir, tables.HVFHV)
    per_id = (hv.where(F.col("PULocationID").isNotNull())
                .groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips")))
    zones = bounded_broadcast(
        _read(spark, tables_dir, tables.ZONES)
        .where(F.col("Zone").isNotNull())
        .select(F.col("LocationID").cast("bigint").alias("__id"), F.col("Zone").alias("pickup_zone")),
        name="zone lookup")
    per_name = (per_id.join(zones, per_id["PULocationID"] == zones["__id"])
                      .groupBy("pickup_zone").agg(F.sum("trips").cast("bigint").alias("trips")))
    return top_k(per_name, k, [F.col("trips").desc(), F.col("pickup_zone").asc()])


def numeric_zone_ids(lookup: DataFrame) -> DataFrame:
    """The lookup with LocationID as a number, whether it arrived as int or text."""
    return lookup.withColumn("LocationID", whole_number(F.col("LocationID").cast("string")))


def denormalize_trip_zones(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace pickup and drop-off ids by zone and borough names (Unknown kept).

    A trip stays, exactly once, only when both ids match a lookup row; both
    roles are broadcast joins against the size-checked lookup.
    """
    zones = bounded_broadcast(numeric_zone_ids(lookup), name="zone lookup")
    with_pickup = attach_role(trips, zones, "PULocationID", "LocationID",
                              {"Zone": "PUzone", "Borough": "PUBorough"})
    both = attach_role(with_pickup, zones, "DOLocationID", "LocationID",
                       {"Zone": "DOzone", "Borough": "DOBorough"})
    return both.drop("PULocationID", "DOLocationID")


def denormalize_zones(spark: SparkSession, tables_dir: str, target: str | None = None
                      ) -> DataFrame:
    """High-volume trips with zone names at both ends, written as Parquet and read back."""
    out = denormalize_trip_zones(_read(spark, tables_dir, tables.HVFHV),
                                 _read(spark, tables_dir, tables.ZONES))
    target = target or work_dir(spark, "hvfhv-zones")
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def base_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dispatching base and pickup month: for-hire trips, shared-ride trips,
    trips with both zones known and distinct affiliated bases.

    Base numbers are heavily skewed (a few bases dispatch most trips); every
    measure is computed by partial aggregation on each map task first, so a
    hot base never concentrates its rows in one task.  Trips with unreadable
    pickup text fall in a NULL month.
    """
    fhv = _read(spark, tables_dir, tables.FHV)
    typed = fhv.select(
        "dispatching_base_num", "Affiliated_base_number",
        month_start(parse_time_text("pickup_datetime")).alias("pickup_month"),
        whole_number("SR_Flag").alias("sr_flag"),
        whole_number("PUlocationID").alias("pu"), whole_number("DOlocationID").alias("do"))
    return typed.groupBy("dispatching_base_num", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("sr_flag") == 1).alias("shared_trips"),
        F.count_if(F.col("pu").isNotNull() & F.col("do").isNotNull()).alias("located_trips"),
        F.count_distinct("Affiliated_base_number").alias("affiliated_bases"))


# ---------------------------------------------------------------- durations

def with_duration(hv: DataFrame) -> DataFrame:
    return hv.withColumn("duration_seconds", duration_seconds("pickup_datetime", "dropoff_datetime"))


def trip_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per high-volume trip: duration in whole seconds and in hours."""
    hv = _read(spark, tables_dir, tables.HVFHV)
    secs = duration_seconds("pickup_datetime", "dropoff_datetime")
    return hv.select("pickup_datetime", "dropoff_datetime",
                     secs.alias("duration_seconds"), duration_hours(secs).alias("duration_hours"))


def trips_by_duration(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` longest high-volume trips, whole rows plus duration in seconds."""
    hv = with_duration(_read(spark, tables_dir, tables.HVFHV))
    return top_k(hv, k, _all_columns_order(hv, [F.col("duration_seconds").desc_nulls_last()]))


def longest_trip_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` pickup dates with the longest single trip, in hours."""
    hv = _read(spark, tables_dir, tables.HVFHV)
    hours = duration_hours(duration_seconds("pickup_datetime", "dropoff_datetime"))
    per_day = (hv.select(calendar_date("pickup_datetime").alias("pickup_date"),
                         hours.alias("hours"))
                 .where(F.col("hours").isNotNull())
                 .groupBy("pickup_date").agg(F.max("hours").alias("max_duration_hours")))
    return top_k(per_day, k, [F.col("max_duration_hours").desc(), F.col("pickup_date").asc()])


def approx_duration_quantiles(spark: SparkSession, tables_dir: str,
                              accuracy: int = 10_000) -> DataFrame:
    """Per pickup date: exact trip count and approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded quantile sketch per group and task
    (rank error at most n / accuracy), so a day with a huge number of trips
    never has to be sorted or collected in one place.
    """
    hv = with_duration(_read(spark, tables_dir, tables.HVFHV))
    durations = (hv.select(calendar_date("pickup_datetime").alias("pickup_date"), "duration_seconds")
                   .where(F.col("duration_seconds").isNotNull()))
    return durations.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("duration_seconds", 0.5, accuracy).cast("bigint").alias("p50_seconds"),
        F.percentile_approx("duration_seconds", 0.9, accuracy).cast("bigint").alias("p90_seconds"))


def top_trips_by_distance(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` green trips with the longest distance, as whole rows."""
    green = _read(spark, tables_dir, tables.GREEN)
    return top_k(green, k, _all_columns_order(green, [F.col("trip_distance").desc_nulls_last()]))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

COUNT_TRIPS_SQL = "SELECT count(*) AS trips FROM fhv_trips"

COUNT_TRIPS_ON_DAY_SQL = """
SELECT count(*) AS trips FROM hvfhv_trips
WHERE pickup_datetime >= TIMESTAMP '2021-06-15' AND pickup_datetime < TIMESTAMP '2021-06-16'"""

COUNT_BY_PASSENGERS_SQL = """
SELECT count(*) FILTER (WHERE passenger_count = 2) AS trips_2,
       count(*) FILTER (WHERE passenger_count = 3) AS trips_3
FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2019-01-01' AND lpep_pickup_datetime < TIMESTAMP '2019-01-02'"""

COUNT_MISSING_LOCATIONS_SQL = """
SELECT count(*) AS trips FROM fhv_trips
WHERE (PUlocationID IS NULL OR trim(PUlocationID) = '')
  AND (DOlocationID IS NULL OR trim(DOlocationID) = '')"""

COUNT_DISTINCT_BASES_SQL = "SELECT count(DISTINCT Affiliated_base_number) AS bases FROM fhv_trips"

DISTINCT_BASES_IN_RANGE_SQL = """
SELECT DISTINCT dispatching_base_num FROM fhv_trips
WHERE regexp_full_match(pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND TRY_CAST(pickup_datetime AS TIMESTAMP) BETWEEN TIMESTAMP '2019-03-01' AND TIMESTAMP '2019-03-31'"""

FILTER_TIME_RANGE_SQL = (
    f"SELECT * FROM ({STG_FHV_TRIPS_SQL}) WHERE pickup_datetime "
    "BETWEEN TIMESTAMP '2019-03-01 00:00:00' AND TIMESTAMP '2019-03-31 00:00:00'")

TRIPS_ON_DAY_SQL = """
SELECT * FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2019-01-15' AND lpep_pickup_datetime < TIMESTAMP '2019-01-16'"""

TRIPS_FROM_ZONE_SQL = """
SELECT * FROM yellow_trips
WHERE PULocationID IN (SELECT LocationID FROM zone_lookup
                       WHERE Zone = (SELECT Zone FROM zone_lookup WHERE LocationID = 161))"""

LARGEST_TIP_DROPOFF_SQL = """
WITH ids AS (SELECT LocationID FROM zone_lookup
             WHERE Zone = (SELECT Zone FROM zone_lookup WHERE LocationID = 7)),
best AS (
  SELECT DOLocationID, max(tip_amount) AS max_tip_amount FROM green_trips
  WHERE PULocationID IN (SELECT LocationID FROM ids) AND DOLocationID IS NOT NULL
  GROUP BY DOLocationID
  ORDER BY max_tip_amount DESC NULLS LAST, DOLocationID ASC LIMIT 1)
SELECT b.DOLocationID AS dropoff_locationid, z.Zone AS dropoff_zone, b.max_tip_amount
FROM best b LEFT JOIN zone_lookup z ON b.DOLocationID = z.LocationID"""

TOP_PICKUP_ZONES_SQL = """
SELECT z.Zone AS pickup_zone, count(*) AS trips
FROM hvfhv_trips t JOIN zone_lookup z ON t.PULocationID = z.LocationID
WHERE z.Zone IS NOT NULL
GROUP BY z.Zone ORDER BY trips DESC, pickup_zone ASC LIMIT 5"""

DENORMALIZE_ZONES_SQL = """
SELECT t.hvfhs_license_num, t.dispatching_base_num, t.pickup_datetime, t.dropoff_datetime,
  t.SR_Flag, t.source_file, pz.Zone AS PUzone, pz.Borough AS PUBorough,
  dz.Zone AS DOzone, dz.Borough AS DOBorough
FROM hvfhv_trips t
JOIN zone_lookup pz ON t.PULocationID = pz.LocationID
JOIN zone_lookup dz ON t.DOLocationID = dz.LocationID"""

BASE_MONTHLY_ACTIVITY_SQL = """
WITH s AS (
  SELECT dispatching_base_num, Affiliated_base_number,
    CASE WHEN regexp_full_match(pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(pickup_datetime AS TIMESTAMP) END AS pickup,
    CASE WHEN regexp_full_match(trim(SR_Flag), '[+-]?[0-9]+(\\.0+)?')
         THEN TRY_CAST(regexp_extract(trim(SR_Flag), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS sr,
    regexp_full_match(trim(PUlocationID), '[+-]?[0-9]+(\\.0+)?') AS pu_ok,
    regexp_full_match(trim(DOlocationID), '[+-]?[0-9]+(\\.0+)?') AS do_ok
  FROM fhv_trips)
SELECT dispatching_base_num, CAST(date_trunc('month', pickup) AS TIMESTAMP) AS pickup_month,
  count(*) AS trips, count(*) FILTER (WHERE sr = 1) AS shared_trips,
  count(*) FILTER (WHERE pu_ok AND do_ok) AS located_trips,
  count(DISTINCT Affiliated_base_number) AS affiliated_bases
FROM s GROUP BY 1, 2"""

_GREEN_COLUMNS = ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
                  "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
                  "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                  "improvement_surcharge", "total_amount", "payment_type", "trip_type",
                  "congestion_surcharge", "source_file"]
_HVFHV_COLUMNS = ["hvfhs_license_num", "dispatching_base_num", "pickup_datetime", "dropoff_datetime",
                  "PULocationID", "DOLocationID", "SR_Flag", "source_file"]

TOP_TRIPS_BY_DISTANCE_SQL = (
    "SELECT * FROM green_trips ORDER BY trip_distance DESC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS LAST" for c in _GREEN_COLUMNS) + " LIMIT 5")

TRIPS_BY_DURATION_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS BIGINT) AS duration_seconds
  FROM hvfhv_trips)
ORDER BY duration_seconds DESC NULLS LAST, {", ".join(f"{c} ASC NULLS LAST" for c in _HVFHV_COLUMNS)}
LIMIT 20"""

TRIP_DURATION_SQL = """
SELECT pickup_datetime, dropoff_datetime,
  CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS BIGINT) AS duration_seconds,
  date_diff('second', pickup_datetime, dropoff_datetime) / 3600.0 AS duration_hours
FROM hvfhv_trips"""

LONGEST_TRIP_PER_DAY_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
  max(date_diff('second', pickup_datetime, dropoff_datetime) / 3600.0) AS max_duration_hours
FROM hvfhv_trips
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
GROUP BY 1 ORDER BY max_duration_hours DESC, pickup_date ASC LIMIT 10"""
