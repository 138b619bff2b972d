"""One run from monthly trip files to published tables, with an account of every raw row.

```
green, yellow CSV -> lake ---------> {service}_tripdata -+
for-hire CSV -> typed CSV per month -> fhv_tripdata -----+-> staging -> facts -> revenue mart
                        \\-> quarantine (ids that are no whole numbers)
```

All tables lie under one root folder and are replaced there: monthly data for the chosen
months, models in full.  So a second run leaves the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.joins import bounded_broadcast
from ridelake.plans import ingest, warehouse
from ridelake.plans.services import TRIP_SERVICES
from ridelake.plans.staging import stage_fhv, stage_trips
from ridelake.plans.zones import build_dim_zones, known_zones
from ridelake.session import written
from ridelake.sinks.tables import Warehouse
from ridelake.sources.files import monthly_glob

SERVICES = ("green", "yellow", "fhv")
LABELS = {name: service.label for name, service in TRIP_SERVICES.items()} | {"fhv": "FHV"}
COUNTS = ["rows", "quarantined_rows", "no_vendor_rows", "duplicate_rows", "no_zone_rows", "fact_rows"]


def load_files(spark: SparkSession, csv_folder: str, root: str, service: str, year: int | None,
               months: list[int] | None) -> list[str]:
    """Load the chosen monthly files of one service into its warehouse table; returns their names."""
    names = ingest.file_names(spark, monthly_glob(csv_folder, service, year, months))
    if service == "fhv":
        ingest.backfill_fhv_csv(spark, csv_folder, f"{root}/fhv", year, months)
    else:
        ingest.backfill_to_lake(spark, csv_folder, f"{root}/lake", service, year, months)
    loaded: dict[int, list[int]] = {}
    for file_year, month in ingest.periods(names):
        loaded.setdefault(file_year, []).append(month)
    for file_year, file_months in loaded.items():
        if service == "fhv":
            ingest.load_fhv_to_warehouse(spark, f"{root}/fhv", f"{root}/warehouse", file_year, file_months)
        else:
            ingest.load_lake_to_warehouse(spark, f"{root}/lake", f"{root}/warehouse", service, file_year, file_months)
    return names


def count_by_file(rows: DataFrame, **counts: F.Column) -> DataFrame:
    return rows.groupBy("source_file").agg(*[count.alias(name) for name, count in counts.items()])


def account(spark: SparkSession, root: str, service: str, raw: DataFrame, staged: DataFrame, dim: DataFrame) -> DataFrame:
    """What became of every row of each file of one service.

    ``raw`` is the warehouse table and ``staged`` its staged rows, with their file.
    """
    zones = bounded_broadcast(known_zones(dim).select("locationid"), name="known zones")
    known = staged
    for end in ("pickup_locationid", "dropoff_locationid"):
        known = known.join(zones, known[end] == zones["locationid"], "left_semi")
    everything = F.count(F.lit(1))
    parts = [count_by_file(staged, staged=everything), count_by_file(known, fact_rows=everything)]
    if service == "fhv":
        rejected = ingest.read_fhv_backfill(spark, f"{root}/fhv", quarantine=True)
        parts += [count_by_file(raw, loaded=everything), count_by_file(rejected, quarantined_rows=everything)]
    else:
        parts.append(count_by_file(raw, loaded=everything, no_vendor_rows=F.count_if(F.col("VendorID").isNull())))
    joined = reduce(lambda left, right: left.join(right, "source_file", "full"), parts)
    number = lambda name: F.coalesce(F.col(name), F.lit(0)) if name in joined.columns else F.lit(0).cast("long")
    values = {"rows": number("loaded") + number("quarantined_rows"), "quarantined_rows": number("quarantined_rows"),
              "no_vendor_rows": number("no_vendor_rows"),
              "duplicate_rows": number("loaded") - number("no_vendor_rows") - number("staged"),
              "no_zone_rows": number("staged") - number("fact_rows"), "fact_rows": number("fact_rows")}
    return joined.select(F.lit(LABELS[service]).alias("service_type"), "source_file",
                         *[values[name].alias(name) for name in COUNTS])


def load_and_publish(spark: SparkSession, csv_folder: str, lookup: DataFrame, root: str,
                     services: tuple[str, ...] = SERVICES, year: int | None = None,
                     months: list[int] | None = None, fail_on_error: bool = False) -> DataFrame:
    """Load monthly files, rebuild all models from the warehouse tables and account for every row.

    Returns one row per loaded file; ``rows`` is the sum of the other counts.  The models
    hold all months that the warehouse tables have, also those of earlier runs.  A service
    that was never loaded is an error, as its models can't be built.  With
    ``fail_on_error`` an error verdict of the declared data tests fails the run, after
    everything is published.
    """
    root = root.rstrip("/")
    names = [name for service in services for name in load_files(spark, csv_folder, root, service, year, months)]
    raw = {service: spark.read.parquet(f"{root}/warehouse/{service}_tripdata").drop("year", "month") for service in SERVICES}
    file = ("source_file",)
    staged = {f"stg_{name}_trips": written(stage_fhv(rows, file) if name == "fhv" else stage_trips(rows, TRIP_SERVICES[name], file),
                                           f"stg-{name}") for name, rows in raw.items()}
    built = warehouse.publish_models(Warehouse(spark, f"{root}/warehouse"), lookup,
                                     {name: rows.drop("source_file") for name, rows in staged.items()})
    dim = build_dim_zones(lookup)
    report = reduce(DataFrame.unionAll, [account(spark, root, service, raw[service], staged[f"stg_{service}_trips"], dim)
                                         for service in SERVICES])
    report = written(report, "load-report")
    published = {table: built.models[table].count() for table in ("fact_trips", "fact_fhv_trips")}
    counted = report.agg(F.sum(F.when(F.col("service_type") != "FHV", F.col("fact_rows"))).alias("fact_trips"),
                         F.sum(F.when(F.col("service_type") == "FHV", F.col("fact_rows"))).alias("fact_fhv_trips")).first()
    if published != {table: counted[table] or 0 for table in published}:
        raise RuntimeError(f"fact tables hold {published}, but the files account for {counted.asDict()}")
    warehouse.grade_models(built, fail_on_error)
    chosen = spark.createDataFrame([(name,) for name in names], "source_file string")
    return report.join(F.broadcast(chosen), "source_file", "left_semi").select("service_type", "source_file", *COUNTS)

