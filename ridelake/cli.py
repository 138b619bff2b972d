"""Command-line runner: ``python -m ridelake JOB TABLES_DIR [--out PATH] [--show N]``.

Runs one job over a folder of raw tables and either prints its first rows or
writes the whole result as Parquet (``--out``), which is what a scheduled run
on a cluster would do.  A run whose data tests give an error verdict ends with a
non-zero exit code.

Three commands take other arguments:

* ``python -m ridelake load CSV_FOLDER LOOKUP ROOT`` takes monthly files to published tables;
* ``python -m ridelake ingest CSV URL TABLE`` loads a CSV file into a database table;
* ``python -m ridelake stream NAME SOURCE CHECKPOINT`` runs a stream until it is stopped.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridelake.plans import (
    analyses,
    conversions,
    drift,
    forecast,
    ingest,
    monitoring,
    publish,
    quality,
    refresh,
    staging,
    warehouse,
)
from ridelake.session import build_session
from ridelake.streaming import jobs, lateness, rides
from ridelake.streaming.topics import FolderTopics, KafkaTopics

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "build_warehouse_models": partial(warehouse.build_warehouse_models, fail_on_error=True),
    "monthly_zone_revenue": warehouse.monthly_zone_revenue,
    "zone_pair_flows": warehouse.zone_pair_flows,
    "fact_trips": warehouse.fact_trips,
    "fact_fhv_trips": warehouse.fact_fhv_trips,
    "dim_zones": warehouse.dim_zones,
    "stg_green_trips": staging.stg_green_trips,
    "stg_yellow_trips": staging.stg_yellow_trips,
    "stg_fhv_trips": staging.stg_fhv_trips,
    "refresh_monthly_revenue": refresh.refresh_monthly_revenue,
    "data_test_report": quality.data_test_report,
    "daily_trips_by_service": monitoring.daily_trips_by_service,
    "duplicate_trip_keys": monitoring.duplicate_trip_keys,
    "late_file_rows": monitoring.late_file_rows,
    "monthly_schema_drift": drift.monthly_schema_drift,
    "ride_lateness": lateness.ride_lateness,
    "forecast_zone_demand": forecast.forecast_zone_demand,
    "base_monthly_activity": analyses.base_monthly_activity,
    "top_pickup_zones": analyses.top_pickup_zones,
    "longest_trip_per_day": analyses.longest_trip_per_day,
    "approx_duration_quantiles": analyses.approx_duration_quantiles,
    "denormalize_zones": analyses.denormalize_zones,
    "payment_description": conversions.payment_description,
    "decode_ride_json": rides.decode_ride_json,
    "stream_sliding_count": rides.stream_sliding_count,
}


# Streams by name: functions of (spark, topics, checkpoint, arguments, options of the start).
STREAMS: dict[str, Callable[..., StreamingQuery | list[StreamingQuery]]] = {
    "merge_republish": lambda *to, args, **how: jobs.start_merge_republish(*to, **how),
    "sliding_count": lambda *to, args, **how: jobs.start_sliding_count(*to, **how),
    "windowed_publish": lambda *to, args, **how: jobs.start_windowed_publish(*to, **how),
    "running_count": lambda *to, args, **how: jobs.start_running_count(*to, jobs.overwrite_folder(args.out), **how),
    "top_pickup": lambda *to, args, **how: jobs.start_top_pickup(*to, jobs.overwrite_folder(args.out), **how),
    "decode_json": lambda *to, args, **how: jobs.start_decode_json(*to, args.out, **how),
    "clean_rides": lambda spark, topics, checkpoint, args, **how: jobs.start_clean_rides(
        spark, topics, spark.read.parquet(args.lookup), args.out, checkpoint, **how),
}
STREAMS_WITH_OUT = {"running_count", "top_pickup", "decode_json", "clean_rides"}


def ingest_main(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="ridelake ingest")
    parser.add_argument("csv", help="CSV file with a header, plain or gzip")
    parser.add_argument("url", help="JDBC address of the database")
    parser.add_argument("table", help="table to replace")
    parser.add_argument("--time-columns", default="tpep_pickup_datetime,tpep_dropoff_datetime",
                        help="comma-separated columns to read as times")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name="ridelake-ingest")
    rows = ingest.ingest_csv_to_database(spark, args.csv, args.url, args.table,
                                         args.time_columns.split(","))
    print(f"{rows} rows loaded into {args.table}")


def load_main(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="ridelake load")
    parser.add_argument("csv_folder", help="folder of monthly CSV files")
    parser.add_argument("lookup", help="zone lookup in a Parquet file")
    parser.add_argument("root", help="folder of the lake and of all published tables")
    parser.add_argument("--services", default=",".join(publish.SERVICES), help="comma-separated services to load")
    parser.add_argument("--year", type=int, help="year to load; default all")
    parser.add_argument("--months", help="comma-separated months to load; default all")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name="ridelake-load")
    months = [int(month) for month in args.months.split(",")] if args.months else None
    report = publish.load_and_publish(spark, args.csv_folder, spark.read.parquet(args.lookup), args.root,
                                      tuple(args.services.split(",")), args.year, months)
    report.orderBy("service_type", "source_file").show(10_000, truncate=False)
    if quality.run_failed(spark.table("data_test_report")):
        sys.exit("data tests failed with an error verdict")


def stream_main(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="ridelake stream")
    parser.add_argument("name", choices=sorted(STREAMS))
    parser.add_argument("source", help="Kafka bootstrap servers; with --folder, a folder of messages in Parquet files")
    parser.add_argument("checkpoint", help="folder of this stream's checkpoint")
    parser.add_argument("--out", help=f"folder for the result, for {', '.join(sorted(STREAMS_WITH_OUT))}")
    parser.add_argument("--lookup", help="zone lookup in a Parquet file, for clean_rides")
    parser.add_argument("--folder", action="store_true", help="read messages from, and publish them to, Parquet folders")
    parser.add_argument("--once", action="store_true", help="end when all messages that are there now are processed")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    if args.name in STREAMS_WITH_OUT and not args.out:
        parser.error(f"{args.name} needs --out")
    if args.name == "clean_rides" and not args.lookup:
        parser.error("clean_rides needs --lookup")
    spark = build_session(args.master, app_name=f"ridelake-{args.name}")
    topics = FolderTopics(root=args.out or args.checkpoint, source=args.source) if args.folder else KafkaTopics(args.source)
    started = STREAMS[args.name](spark, topics, args.checkpoint, args=args,
                                 trigger={"availableNow": True} if args.once else None)
    queries = started if isinstance(started, list) else [started]
    if not args.once:
        # Ends with the first query that fails, so that a supervisor can start all again.
        spark.streams.awaitAnyTermination()
    for query in queries:
        query.awaitTermination()


COMMANDS = {"load": load_main, "ingest": ingest_main, "stream": stream_main}


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in COMMANDS:
        COMMANDS[argv[0]](argv[1:])
        return
    parser = argparse.ArgumentParser(prog="ridelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder with one Parquet file per raw table")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master, app_name=f"ridelake-{args.job}")
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    failed = args.job == "data_test_report" and quality.run_failed(result)
    spark.stop()
    if failed:
        sys.exit("data tests failed with an error verdict")
