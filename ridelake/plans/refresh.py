"""Incremental refresh of the monthly revenue mart as new monthly files arrive.

The mart is stored partitioned by service and revenue month.  Loading new
source files recomputes only the (service, month) partitions that the new
rows' pickups fall in, from every loaded row of those months (a new file may
hold late rows of earlier months, and staging dedupes across files), and
replaces exactly those partitions.  A ledger records which source files are
in the mart, so loading the same files again changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import tables
from ridelake.functions import month_start
from ridelake.functions.timestamps import wall_time_literal
from ridelake.plans.facts import build_fact_trips
from ridelake.plans.marts import MART_COLUMNS, MART_SCHEMA, build_monthly_zone_revenue
from ridelake.plans.services import GREEN, YELLOW, TripService
from ridelake.plans.staging import stage_trips
from ridelake.plans.zones import build_dim_zones
from ridelake.session import work_dir
from ridelake.sinks.files import path_exists, replace_partitions

log = logging.getLogger(__name__)

MART_PARTITIONS = ["service_type", "month_date"]


class MonthlyRevenueMart:
    """The revenue mart under ``root``, refreshed file by file from ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.root = root.rstrip("/")
        self.mart_path = f"{self.root}/monthly_zone_revenue"
        self.ledger_path = f"{self.root}/_loaded_files"

    # ---- state

    def loaded_files(self) -> list[str]:
        """Names of the source files in the mart: one per service and month, so a short list."""
        if path_exists(self.spark, self.ledger_path):
            rows = self.spark.read.parquet(self.ledger_path).distinct().collect()
            return sorted(r.source_file for r in rows)
        if path_exists(self.spark, self.mart_path):
            raise RuntimeError(f"{self.mart_path} exists without its list of loaded files")
        return []

    def mart(self) -> DataFrame:
        if not path_exists(self.spark, self.mart_path):
            return self.spark.createDataFrame([], MART_SCHEMA)
        return self.spark.read.schema(MART_SCHEMA).parquet(self.mart_path).select(*MART_COLUMNS)

    # ---- refresh

    def _raw(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.tables_dir, name)

    def _touched_months(self, service: TripService, files: list[str]) -> list[dt.datetime]:
        """First days of the months in which the files' trips were picked up.

        Staging drops trips without a vendor, so these touch no month.
        """
        months = (self._raw(service.table).where(F.col("source_file").isin(files) & F.col("VendorID").isNotNull())
                  .select(month_start(service.pickup).alias("month")).distinct().collect())
        return sorted(r.month for r in months if r.month is not None)

    def _month_rows(self, service: TripService, files: list[str], months: list[dt.datetime]) -> DataFrame:
        """Loaded rows of the given months; both filters reach the scan as literals."""
        in_months = F.lit(False)
        for first, after in month_ranges(months):
            pickup = F.col(service.pickup)
            in_months = in_months | ((pickup >= wall_time_literal(first)) & (pickup < wall_time_literal(after)))
        return self._raw(service.table).where(F.col("source_file").isin(files) & in_months)

    def refresh(self, new_files: list[str] | DataFrame) -> DataFrame:
        """Load ``new_files`` (names, or a DataFrame with a ``source_file``
        column) and replace the mart partitions they touch."""
        if isinstance(new_files, DataFrame):
            new_files = [r.source_file for r in new_files.select("source_file").distinct().collect()]
        known = self.loaded_files()
        fresh = sorted(set(new_files) - set(known))
        if not fresh:
            log.info("no new source files; the mart is unchanged")
            return self.mart()
        touched = {service: self._touched_months(service, fresh) for service in (GREEN, YELLOW)}
        green, yellow = (stage_trips(self._month_rows(service, known + fresh, months), service)
                         for service, months in touched.items())
        fact = build_fact_trips(green, yellow, build_dim_zones(self._raw(tables.ZONES)))
        refreshed = (build_monthly_zone_revenue(fact)
                     .withColumn("month_date", F.to_date("revenue_month")))
        # One task per (service, month): one file per partition folder instead
        # of one per aggregation task and month.  Mart rows are few per month.
        replace_partitions(refreshed.repartition(*MART_PARTITIONS), self.mart_path, MART_PARTITIONS,
                           [(service.label, month.date()) for service, months in touched.items()
                            for month in months])
        (self.spark.createDataFrame([(f,) for f in fresh], "source_file string").coalesce(1)
         .write.mode("append").parquet(self.ledger_path))
        return self.mart()


def month_ranges(months: list[dt.datetime]) -> list[tuple[dt.datetime, dt.datetime]]:
    """(first instant, first instant after) of each run of neighbouring months."""
    ranges: list[tuple[dt.datetime, dt.datetime]] = []
    for first in sorted(months):
        after = (first + dt.timedelta(days=32)).replace(day=1)
        if ranges and ranges[-1][1] == first:
            ranges[-1] = (ranges[-1][0], after)
        else:
            ranges.append((first, after))
    return ranges


def source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct source file names of the green and yellow tables (one per month)."""
    return (tables.read_table(spark, tables_dir, GREEN.table).select("source_file")
            .unionByName(tables.read_table(spark, tables_dir, YELLOW.table).select("source_file"))
            .distinct())


def refresh_monthly_revenue(spark: SparkSession, tables_dir: str,
                            initial_files: list[str] | None = None,
                            new_files: list[str] | None = None) -> DataFrame:
    """Build the mart from an initial set of files, then refresh it with the rest.

    By default the 2019 files form the existing mart and the later files
    arrive as new ones; the same files are then loaded a second time, which
    must leave the mart unchanged.
    """
    files = source_files(spark, tables_dir)
    if initial_files is None:
        initial = files.where(F.col("source_file").contains("_2019-"))
    else:
        initial = spark.createDataFrame([(f,) for f in initial_files], "source_file string")
    if new_files is None:
        new = files.join(initial, "source_file", "left_anti")
    else:
        new = spark.createDataFrame([(f,) for f in new_files], "source_file string")
    mart = MonthlyRevenueMart(spark, tables_dir, work_dir(spark, "revenue-mart"))
    mart.refresh(initial)
    mart.refresh(new)
    return mart.refresh(new)
