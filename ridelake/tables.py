"""Raw input tables: one Parquet file (or folder) per table inside a folder.

The trip tables keep the layout they arrive in; timestamps are read as
``timestamp_ntz`` because the source files carry wall-clock times with no
time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ZONES = "zone_lookup"
GREEN = "green_trips"
YELLOW = "yellow_trips"
FHV = "fhv_trips"
HVFHV = "hvfhv_trips"
MESSAGES = "ride_messages"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table; Parquet column pruning and filter pushdown apply."""
    return spark.read.parquet(table_path(folder, name))
