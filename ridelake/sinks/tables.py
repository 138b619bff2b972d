"""Publishing models as views or as fully rebuilt catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Warehouse:
    """A set of catalog tables stored as Parquet under one root folder.

    Views are session temp views (a stored query, recomputed on read); tables
    are written once and fully replaced when rebuilt, never appended to.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def publish_view(self, df: DataFrame, name: str) -> DataFrame:
        df.createOrReplaceTempView(name)
        return self.spark.table(name)

    def publish_table(self, df: DataFrame, name: str) -> DataFrame:
        (df.write.mode("overwrite").format("parquet")
           .option("path", self.location(name)).saveAsTable(name))
        return self.spark.table(name)

    def append_table(self, df: DataFrame, name: str) -> DataFrame:
        (df.write.mode("append").format("parquet")
           .option("path", self.location(name)).saveAsTable(name))
        return self.spark.table(name)

    def publish(self, df: DataFrame, name: str, materialized: str) -> DataFrame:
        if materialized == "view":
            return self.publish_view(df, name)
        if materialized == "table":
            return self.publish_table(df, name)
        raise ValueError(f"unknown materialization {materialized!r}")
