"""Keep one row per key under a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Rows that one task should sort at most.
TASK_ROWS = 1_000_000
# Hash buckets whose rows are counted to find keys that many rows share.
KEY_BUCKETS = 65_536


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first under ``order``.

    Rows are shuffled by key before they are sorted, so a task sorts about ``TASK_ROWS``
    rows however long the file is that it reads.  One small job over the keys counts rows
    per hash bucket first.  Buckets with more rows than a task should sort may hold a key
    that a huge number of rows share; there each map task keeps only its first row per key
    before the shuffle.  The order must be total (break ties on every column) for a
    repeatable survivor.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS))
    sizes = df.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    found = sizes.agg(F.sum("rows").alias("rows"),
                      F.collect_list(F.when(F.col("rows") > TASK_ROWS, F.col("bucket"))).alias("crowded")).first()
    tasks = (found["rows"] or 0) // TASK_ROWS
    default = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Without a number, Spark joins small shuffle partitions.
    number = [tasks] if tasks > default else []
    if not found["crowded"]:
        return _first_rows(df.repartition(*number, *keys), keys, order)
    crowded = bucket.isin(found["crowded"])
    return (_first_rows(df.where(~crowded).repartition(*number, *keys), keys, order)
            .unionAll(_first_rows(df.where(crowded), keys, order)))


def _first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``row_number() = 1``, planned as a WindowGroupLimit before any shuffle it needs."""
    rank_col = "__first_per_key_rank"
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(window))
              .where(F.col(rank_col) == 1)
              .drop(rank_col))


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]
