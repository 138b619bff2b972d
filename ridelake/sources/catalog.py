"""Catalog helpers: seed tables from CSV and SQL over named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sinks.tables import Warehouse


def load_seed(spark: SparkSession, csv_path: str, name: str, warehouse: Warehouse,
              column_types: dict[str, str] | None = None) -> DataFrame:
    """Load a small CSV with a header as a catalog table.

    Every column is read as text, so values such as 'NA' or 'N/A' stay text;
    ``column_types`` then casts the named columns (e.g. ``{"LocationID":
    "int"}``).  The table is fully replaced on every load.
    """
    df = spark.read.option("header", True).csv(csv_path)
    for column, type_name in (column_types or {}).items():
        df = df.withColumn(column, F.col(column).cast(type_name))
    return warehouse.publish_table(df, name)


def sql_over_view(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Name a DataFrame as a temp view and run SQL over it.

    The SQL goes through the same optimizer as the DataFrame API, so filters
    and projections still reach the underlying scan.
    """
    df.createOrReplaceTempView(name)
    return spark.sql(sql)
