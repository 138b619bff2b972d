"""Generic data tests: each returns the failing rows or values as a DataFrame."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import bounded_broadcast


def repeated_values(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row (uniqueness test)."""
    return (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > 1))


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL (not-null test)."""
    return df.where(F.col(column).isNull())


def orphan_values(df: DataFrame, column: str, parent: DataFrame, parent_column: str,
                  count_name: str = "failures") -> DataFrame:
    """Non-NULL values of ``column`` absent from ``parent`` (relationships test).

    Values are first reduced per map task, so only distinct values take part in
    the anti join, and the parent keys are broadcast after a size check.
    """
    counts = (df.where(F.col(column).isNotNull())
                .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))
    keys = bounded_broadcast(parent.select(F.col(parent_column).alias("__parent_key"))
                             .where(F.col("__parent_key").isNotNull()).distinct(),
                             name="relationship parent")
    return counts.join(keys, counts[column] == keys["__parent_key"], "left_anti")


def unaccepted_values(df: DataFrame, column: str, accepted: Iterable,
                      count_name: str = "failures") -> DataFrame:
    """Non-NULL values of ``column`` outside ``accepted`` (accepted-values test)."""
    accepted = list(accepted)
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
              .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))
