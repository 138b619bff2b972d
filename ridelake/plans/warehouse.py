"""Warehouse build: every model in dependency order, published as view or table.

```
green  -> stg_green_trips  -+
yellow -> stg_yellow_trips -+-> fact_trips -> monthly_zone_revenue
lookup -> dim_zones --------+
fhv    -> stg_fhv_trips ------> fact_fhv_trips   (also reads dim_zones)
```

Staging models are views (stored queries); core models are tables that are
fully rewritten on every build, so a rerun never appends copies.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridelake import tables
from ridelake.plans.facts import (
    FACT_FHV_TRIPS_SQL,
    FACT_TRIPS_SQL,
    build_fact_fhv_trips,
    build_fact_trips,
)
from ridelake.plans.marts import (
    MONTHLY_ZONE_REVENUE_SQL,
    build_monthly_zone_revenue,
    build_zone_pair_flows,
)
from ridelake.plans.quality import run_data_tests, run_failed
from ridelake.plans.services import GREEN, YELLOW
from ridelake.plans.staging import (
    STG_FHV_TRIPS_SQL,
    STG_GREEN_TRIPS_SQL,
    STG_YELLOW_TRIPS_SQL,
    stage_fhv,
    stage_trips,
)
from ridelake.plans.zones import DIM_ZONES_SQL, build_dim_zones
from ridelake.session import shared_dir, written
from ridelake.sinks.tables import Warehouse

log = logging.getLogger(__name__)

# Models in build order with their materialization.
MODEL_MATERIALIZATION = {
    "dim_zones": "table",
    "stg_green_trips": "view",
    "stg_yellow_trips": "view",
    "stg_fhv_trips": "view",
    "fact_trips": "table",
    "fact_fhv_trips": "table",
    "monthly_zone_revenue": "table",
}


@dataclass
class BuiltModels:
    warehouse: Warehouse
    models: dict[str, DataFrame]


def publish_lookup(warehouse: Warehouse, lookup: DataFrame) -> DataFrame:
    """The zone lookup as a table of its own, its ids typed as numbers."""
    typed = lookup.withColumn("LocationID", lookup["LocationID"].cast("int"))
    return warehouse.publish_table(typed, "taxi_zone_lookup")


def published_root(spark: SparkSession) -> str:
    """Where published tables live unless a run names another folder.

    It is the same on every run, so a rebuild replaces the last copy of a table.
    """
    return f"{shared_dir(spark)}/warehouse"


def publish_models(warehouse: Warehouse, lookup: DataFrame, staged: dict[str, DataFrame]) -> BuiltModels:
    """Publish every model; each one is built only from models already published.

    ``staged`` holds the rows of the three staging models by name.
    """
    m: dict[str, DataFrame] = {}

    def publish(name: str, df: DataFrame) -> DataFrame:
        m[name] = warehouse.publish(df, name, MODEL_MATERIALIZATION[name])
        return m[name]

    dim = publish("dim_zones", build_dim_zones(publish_lookup(warehouse, lookup)))
    for name in ("stg_green_trips", "stg_yellow_trips", "stg_fhv_trips"):
        publish(name, staged[name])
    fact = publish("fact_trips", build_fact_trips(m["stg_green_trips"], m["stg_yellow_trips"], dim))
    publish("fact_fhv_trips", build_fact_fhv_trips(m["stg_fhv_trips"], dim))
    publish("monthly_zone_revenue", build_monthly_zone_revenue(fact))
    return BuiltModels(warehouse, m)


def build_models(spark: SparkSession, tables_dir: str, warehouse_root: str,
                 keep_staging: bool = False) -> BuiltModels:
    """Publish every model from a folder of raw tables.

    With ``keep_staging`` the staging rows are written to the shared folder once and
    the views read them there, so that the core models, the size report and the data
    tests all reuse one computation.
    """
    def read(name: str) -> DataFrame:
        return tables.read_table(spark, tables_dir, name)

    staged = {"stg_green_trips": stage_trips(read(GREEN.table), GREEN),
              "stg_yellow_trips": stage_trips(read(YELLOW.table), YELLOW),
              "stg_fhv_trips": stage_fhv(read(tables.FHV))}
    if keep_staging:
        staged = {name: written(rows, name) for name, rows in staged.items()}
    return publish_models(Warehouse(spark, warehouse_root), read(tables.ZONES), staged)


def model_size_report(spark: SparkSession, built: BuiltModels) -> DataFrame:
    """One row per model: name, materialization and row count."""
    rows = [(name, MODEL_MATERIALIZATION[name], built.models[name].count())
            for name in MODEL_MATERIALIZATION]
    return spark.createDataFrame(rows, "model string, materialized string, rows bigint")


def build_warehouse_models(spark: SparkSession, tables_dir: str,
                           warehouse_root: str | None = None,
                           fail_on_error: bool = False) -> DataFrame:
    """Build all models, run the declared data tests, report each model's size.

    The data-test report is published as the table ``data_test_report``.  An
    error verdict marks the run failed: it is logged, and raised when
    ``fail_on_error`` is set.
    """
    built = build_models(spark, tables_dir, warehouse_root or published_root(spark),
                         keep_staging=True)
    report = model_size_report(spark, built)
    grade_models(built, fail_on_error)
    return report


def grade_models(built: BuiltModels, fail_on_error: bool) -> DataFrame:
    """Run the declared data tests and publish their verdicts as ``data_test_report``."""
    tests = run_data_tests(built.models["stg_green_trips"],
                           built.models["stg_yellow_trips"], built.models["dim_zones"])
    published = built.warehouse.publish_table(tests, "data_test_report")
    if run_failed(published):
        log.warning("data tests: at least one error verdict; the build run is marked failed")
        if fail_on_error:
            raise RuntimeError("data tests failed with an error verdict")
    return published


def _published_model(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Build what a single model needs and publish it, replacing its last copy."""
    wh = Warehouse(spark, published_root(spark))

    def read(name: str) -> DataFrame:
        return tables.read_table(spark, tables_dir, name)

    if name == "dim_zones":
        return wh.publish_table(build_dim_zones(publish_lookup(wh, read(tables.ZONES))), name)
    dim = build_dim_zones(read(tables.ZONES))
    if name == "fact_fhv_trips":
        return wh.publish_table(build_fact_fhv_trips(stage_fhv(read(tables.FHV)), dim), name)
    fact = build_fact_trips(stage_trips(read(GREEN.table), GREEN),
                            stage_trips(read(YELLOW.table), YELLOW), dim)
    if name == "fact_trips":
        return wh.publish_table(fact, name)
    if name == "monthly_zone_revenue":
        return wh.publish_table(build_monthly_zone_revenue(fact), name)
    if name == "zone_pair_flows":
        return wh.publish_table(build_zone_pair_flows(fact), name)
    raise ValueError(f"not a core model: {name}")


def dim_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone dimension, written as the table ``dim_zones``."""
    return _published_model(spark, tables_dir, "dim_zones")


def fact_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green and yellow trips with known zones, written as the table ``fact_trips``."""
    return _published_model(spark, tables_dir, "fact_trips")


def fact_fhv_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For-hire trips between known zones, written as the table ``fact_fhv_trips``."""
    return _published_model(spark, tables_dir, "fact_fhv_trips")


def monthly_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly revenue mart, written as the table ``monthly_zone_revenue``."""
    return _published_model(spark, tables_dir, "monthly_zone_revenue")


def zone_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly borough-to-borough trips and revenue, written as the table ``zone_pair_flows``."""
    return _published_model(spark, tables_dir, "zone_pair_flows")


def _build_report_sql() -> str:
    sql = {"dim_zones": DIM_ZONES_SQL, "stg_green_trips": STG_GREEN_TRIPS_SQL,
           "stg_yellow_trips": STG_YELLOW_TRIPS_SQL, "stg_fhv_trips": STG_FHV_TRIPS_SQL,
           "fact_trips": FACT_TRIPS_SQL, "fact_fhv_trips": FACT_FHV_TRIPS_SQL,
           "monthly_zone_revenue": MONTHLY_ZONE_REVENUE_SQL}
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS model, '{kind}' AS materialized, count(*) AS rows FROM ({sql[name]})"
        for name, kind in MODEL_MATERIALIZATION.items())


# Expected-result SQL (DuckDB): the size report of a warehouse build.
BUILD_WAREHOUSE_MODELS_SQL = _build_report_sql()
