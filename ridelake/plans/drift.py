"""Columns that change their type, or go missing, from one monthly file to the next.

Text columns are typed by what they hold.  One pass over a table profiles all columns of
all its files; only these few rows are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake import tables
from ridelake.functions import parse_time_text

SERVICE_TABLES = {"Green": tables.GREEN, "Yellow": tables.YELLOW, "FHV": tables.FHV, "HVFHV": tables.HVFHV}
KINDS = {"bigint": "integer", "int": "integer", "double": "number", "timestamp": "time", "timestamp_ntz": "time"}
# What all filled values of a text column may be, narrowest first.
TEXT_KINDS = {
    "integer": lambda text: text.rlike(r"^-?[0-9]+\z"),
    "number": lambda text: text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"),
    "time": lambda text: parse_time_text(text).isNotNull(),
}


def column_profile(name: str, type_name: str) -> Column:
    """Aggregate of one column: its filled and empty values and their kind."""
    value = F.col(f"`{name}`")
    filled = value.isNotNull()
    if type_name == "string":
        filled = F.coalesce(F.trim(value) != "", F.lit(False))
        fitting = reduce(lambda kind, check: kind.when(F.count_if(filled & ~check[1](value)) == 0, check[0]),
                         TEXT_KINDS.items(), F.when(F.count_if(filled) == 0, "empty"))
        kind = fitting.otherwise("text")
    else:
        kind = F.when(F.count_if(filled) == 0, "empty").otherwise(KINDS[type_name])
    return F.struct(F.lit(name).alias("column"), F.count_if(filled).alias("filled_rows"),
                    F.count_if(~filled).alias("empty_rows"), kind.alias("kind"))


def schema_drift(trips: DataFrame) -> DataFrame:
    """Every column of every ``source_file``: its kind, and whether that differs from the file before.

    A kind is integer, number, time, text, or empty for a column without values.
    """
    columns = [column_profile(name, type_name) for name, type_name in trips.dtypes if name != "source_file"]
    profiles = trips.groupBy("source_file").agg(F.array(*columns).alias("columns")).select("source_file", F.inline("columns"))
    before = F.lag("kind").over(Window.partitionBy("column").orderBy("source_file"))
    return profiles.withColumn("changed", F.coalesce(F.col("kind") != before, F.lit(False)))


def monthly_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns of all monthly trip files, with those that changed from the month before."""
    return reduce(DataFrame.unionByName, [
        schema_drift(tables.read_table(spark, tables_dir, name)).select(F.lit(label).alias("service_type"), "*")
        for label, name in SERVICE_TABLES.items()])
