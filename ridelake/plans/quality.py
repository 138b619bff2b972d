"""Declared data tests of the staging models and their graded report.

Declared tests, for each of ``stg_green_trips`` and ``stg_yellow_trips``:

* ``tripid`` unique and not null;
* ``pickup_locationid`` and ``dropoff_locationid`` exist in the zone lookup
  (NULL passes, Unknown zones pass because they are in the lookup);
* ``payment_type`` in 1..6 (NULL passes).

Every test is severity ``warn`` except the drop-off relationship test of
green trips, which is ``error``.  A failing ``error`` test marks a run failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import tables
from ridelake.operators.checks import orphan_values, repeated_values, unaccepted_values
from ridelake.operators.joins import bounded_broadcast
from ridelake.plans.services import GREEN, YELLOW
from ridelake.plans.staging import STG_GREEN_TRIPS_SQL, STG_YELLOW_TRIPS_SQL, stage_trips
from ridelake.plans.zones import build_dim_zones
from ridelake.session import written

ACCEPTED_PAYMENT_TYPES = [1, 2, 3, 4, 5, 6]
LOCATION_COLUMNS = ["pickup_locationid", "dropoff_locationid"]

# (model, column, test) -> severity of the declared tests.
DECLARED_TESTS = {
    (model, column, test): ("error" if (model, column) == ("stg_green_trips", "dropoff_locationid")
                            and test == "relationships" else "warn")
    for model in ("stg_green_trips", "stg_yellow_trips")
    for column, test in (("tripid", "unique"), ("tripid", "not_null"),
                         ("pickup_locationid", "relationships"),
                         ("dropoff_locationid", "relationships"),
                         ("payment_type", "accepted_values"))
}


TESTED_COLUMNS = ["tripid", *LOCATION_COLUMNS, "payment_type"]


def _staged_models(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Both staging models."""
    return {service.stage_view: stage_trips(tables.read_table(spark, tables_dir, service.table), service)
            for service in (GREEN, YELLOW)}


def _lookup_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_dim_zones(tables.read_table(spark, tables_dir, tables.ZONES)).select("locationid")


def unique_tripid_failures(models: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in models.items():
        part = repeated_values(df, "tripid").select(F.lit(name).alias("model"), "tripid",
                                                    "occurrences")
        out = part if out is None else out.unionByName(part)
    return out


def not_null_tripid_counts(models: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in models.items():
        part = df.agg(F.lit(name).alias("model"),
                      F.count_if(F.col("tripid").isNull()).alias("null_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def zone_relationship_failures(models: dict[str, DataFrame], zone_ids: DataFrame) -> DataFrame:
    out = None
    for name, df in models.items():
        for column in LOCATION_COLUMNS:
            part = orphan_values(df, column, zone_ids, "locationid").select(
                F.lit(name).alias("model"), F.lit(column).alias("column"),
                F.col(column).cast("int").alias("locationid"), "failures")
            out = part if out is None else out.unionByName(part)
    return out


def payment_type_failures(models: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in models.items():
        part = unaccepted_values(df, "payment_type", ACCEPTED_PAYMENT_TYPES).select(
            F.lit(name).alias("model"), F.col("payment_type").cast("int"), "failures")
        out = part if out is None else out.unionByName(part)
    return out


def _model_failures(df: DataFrame, zone_ids: DataFrame) -> DataFrame:
    """Failure counts of one model's five declared tests, in two passes.

    One pass counts NULL keys, orphan ids (broadcast lookups of the zone ids,
    no shuffle of the trips) and distinct unaccepted payment types; the other
    counts repeated keys.  The result has one row per test.
    """
    ids = bounded_broadcast(zone_ids.select(F.col("locationid").alias("__id")).distinct(),
                            name="zone ids")
    pu = ids.select(F.col("__id").alias("__pu"))
    do = ids.select(F.col("__id").alias("__do"))
    flagged = (df.join(pu, df["pickup_locationid"] == pu["__pu"], "left")
                 .join(do, df["dropoff_locationid"] == do["__do"], "left"))
    bad_payment = F.when(~F.col("payment_type").isin(ACCEPTED_PAYMENT_TYPES), F.col("payment_type"))
    row_level = flagged.agg(
        F.count_if(F.col("tripid").isNull()).alias("not_null"),
        F.count_if(F.col("pickup_locationid").isNotNull() & F.col("__pu").isNull())
         .alias("pickup_relationships"),
        F.count_if(F.col("dropoff_locationid").isNotNull() & F.col("__do").isNull())
         .alias("dropoff_relationships"),
        F.count_distinct(bad_payment).alias("accepted_values"))
    unique = repeated_values(df, "tripid").agg(F.count(F.lit(1)).alias("n"))
    per_test = row_level.select(F.expr(
        "stack(4, 'tripid', 'not_null', not_null, "
        "'pickup_locationid', 'relationships', pickup_relationships, "
        "'dropoff_locationid', 'relationships', dropoff_relationships, "
        "'payment_type', 'accepted_values', accepted_values) AS (column, test, failures)"))
    return per_test.unionByName(
        unique.select(F.lit("tripid").alias("column"), F.lit("unique").alias("test"),
                      F.col("n").alias("failures")))


def run_data_tests(green_staged: DataFrame, yellow_staged: DataFrame,
                   dim_zones: DataFrame) -> DataFrame:
    """One graded verdict per declared test (ten rows)."""
    models = {"stg_green_trips": green_staged, "stg_yellow_trips": yellow_staged}
    severities = F.create_map(*[x for (m, c, t), sev in DECLARED_TESTS.items()
                                for x in (F.lit(f"{m}|{c}|{t}"), F.lit(sev))])
    verdicts = None
    for model, df in models.items():
        part = _model_failures(df, dim_zones).withColumn("model", F.lit(model))
        verdicts = part if verdicts is None else verdicts.unionByName(part)
    severity = severities[F.concat_ws("|", "model", "column", "test")]
    return verdicts.select(
        "model", "column", "test", severity.alias("severity"),
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(severity).alias("status"))


def check_unique_tripid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trip keys held by more than one row of a staging model."""
    return unique_tripid_failures(_staged_models(spark, tables_dir))


def check_not_null_tripid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips without a key, per staging model (always both rows)."""
    return not_null_tripid_counts(_staged_models(spark, tables_dir))


def check_zone_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged pickup and drop-off ids missing from the zone lookup, with row counts."""
    return zone_relationship_failures(_staged_models(spark, tables_dir),
                                      _lookup_ids(spark, tables_dir))


def check_accepted_payment_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged payment types outside 1..6, with row counts."""
    return payment_type_failures(_staged_models(spark, tables_dir))


def data_test_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten declared tests graded as pass, warn or error."""
    # Two passes read each model, so the few tested columns are computed once and stored.
    models = {name: written(model.select(*TESTED_COLUMNS), f"tested-{name}")
              for name, model in _staged_models(spark, tables_dir).items()}
    dim = build_dim_zones(tables.read_table(spark, tables_dir, tables.ZONES))
    return run_data_tests(models["stg_green_trips"], models["stg_yellow_trips"], dim)


def run_failed(report: DataFrame) -> bool:
    """True when any verdict of a report is an error."""
    return report.where(F.col("status") == "error").limit(1).count() > 0


# Expected-result SQL (DuckDB).

_STAGED = f"""stg_green_trips AS ({STG_GREEN_TRIPS_SQL}),
stg_yellow_trips AS ({STG_YELLOW_TRIPS_SQL}),
staged AS (SELECT 'stg_green_trips' AS model, * FROM stg_green_trips
           UNION ALL SELECT 'stg_yellow_trips' AS model, * FROM stg_yellow_trips)"""

CHECK_UNIQUE_TRIPID_SQL = f"""
WITH {_STAGED}
SELECT model, tripid, count(*) AS occurrences FROM staged
WHERE tripid IS NOT NULL GROUP BY model, tripid HAVING count(*) > 1"""

CHECK_NOT_NULL_TRIPID_SQL = f"""
WITH {_STAGED}
SELECT m.model, count(s.model) AS null_rows
FROM (VALUES ('stg_green_trips'), ('stg_yellow_trips')) m(model)
LEFT JOIN (SELECT model FROM staged WHERE tripid IS NULL) s ON s.model = m.model
GROUP BY m.model"""

CHECK_ZONE_RELATIONSHIPS_SQL = f"""
WITH {_STAGED},
ids AS (SELECT pickup_locationid AS locationid, model, 'pickup_locationid' AS "column" FROM staged
        UNION ALL SELECT dropoff_locationid, model, 'dropoff_locationid' FROM staged)
SELECT model, "column", locationid, count(*) AS failures FROM ids
WHERE locationid IS NOT NULL AND locationid NOT IN (SELECT LocationID FROM zone_lookup)
GROUP BY model, "column", locationid"""

CHECK_ACCEPTED_PAYMENT_TYPES_SQL = f"""
WITH {_STAGED}
SELECT model, payment_type, count(*) AS failures FROM staged
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)
GROUP BY model, payment_type"""

DATA_TEST_REPORT_SQL = f"""
WITH {_STAGED},
results AS (
  SELECT model, 'tripid' AS "column", 'unique' AS test,
         (SELECT count(*) FROM (SELECT tripid FROM staged s WHERE s.model = m.model AND tripid IS NOT NULL
                                GROUP BY tripid HAVING count(*) > 1)) AS failures
  FROM (VALUES ('stg_green_trips'), ('stg_yellow_trips')) m(model)
  UNION ALL
  SELECT model, 'tripid', 'not_null',
         (SELECT count(*) FROM staged s WHERE s.model = m.model AND tripid IS NULL)
  FROM (VALUES ('stg_green_trips'), ('stg_yellow_trips')) m(model)
  UNION ALL
  SELECT model, 'pickup_locationid', 'relationships',
         (SELECT count(*) FROM staged s WHERE s.model = m.model AND pickup_locationid IS NOT NULL
            AND pickup_locationid NOT IN (SELECT LocationID FROM zone_lookup))
  FROM (VALUES ('stg_green_trips'), ('stg_yellow_trips')) m(model)
  UNION ALL
  SELECT model, 'dropoff_locationid', 'relationships',
         (SELECT count(*) FROM staged s WHERE s.model = m.model AND dropoff_locationid IS NOT NULL
            AND dropoff_locationid NOT IN (SELECT LocationID FROM zone_lookup))
  FROM (VALUES ('stg_green_trips'), ('stg_yellow_trips')) m(model)
  UNION ALL
  SELECT model, 'payment_type', 'accepted_values',
         (SELECT count(DISTINCT payment_type) FROM staged s WHERE s.model = m.model
            AND payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6))
  FROM (VALUES ('stg_green_trips'), ('stg_yellow_trips')) m(model))
SELECT model, "column", test,
  CASE WHEN model = 'stg_green_trips' AND "column" = 'dropoff_locationid' THEN 'error' ELSE 'warn' END AS severity,
  CAST(failures AS BIGINT) AS failures,
  CASE WHEN failures = 0 THEN 'pass'
       WHEN model = 'stg_green_trips' AND "column" = 'dropoff_locationid' THEN 'error'
       ELSE 'warn' END AS status
FROM results"""
