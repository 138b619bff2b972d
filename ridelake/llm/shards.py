"""Shards of nearly equal bytes that keep equal texts together.

Texts are summed up in 262,144 hash ranges, the groups that are never split.  Groups
are put in an order that has small ones wherever a shard may end.  A binary search then
finds the smallest capacity with which a greedy pass fits all groups, in that order,
into the wanted number of shards.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.text import documents
from ridelake.session import written

SHARDS = 40
GROUP_BITS = 18
# Bytes that a document takes besides its text.
ROW_BYTES = 16


def smallest_capacity(ends: np.ndarray, shards: int) -> int:
    """The least capacity for which the groups fit in order; ``ends`` are running sums from 0."""
    low, high = max(int(np.diff(ends).max(initial=0)), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle, at = (low + high) // 2, 0
        for _ in range(shards):
            at = int(np.searchsorted(ends, ends[at] + middle, "right")) - 1
        low, high = (low, middle) if at == len(ends) - 1 else (middle + 1, high)
    return low


def cut_in_order(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each group: contiguous, within the smallest capacity, as even as that allows."""
    ends = np.concatenate(([0], np.cumsum(sizes)))
    capacity = smallest_capacity(ends, shards)
    # The first group that each shard may start with if the later ones are filled up.
    earliest, at = [], len(sizes)
    for _ in range(shards):
        earliest.append(at)
        at = int(np.searchsorted(ends, ends[at] - capacity, "left"))
    shard_of, start = np.zeros(len(sizes), np.int64), 0
    for shard, least in enumerate(reversed(earliest)):
        even = ends[start] + (ends[-1] - ends[start]) / (shards - shard)
        stop = int(np.searchsorted(ends, even))
        if stop > start and even - ends[stop - 1] < ends[min(stop, len(sizes))] - even:
            stop -= 1
        furthest = int(np.searchsorted(ends, ends[start] + capacity, "right")) - 1
        stop = min(max(stop, least), furthest)
        shard_of[start:stop] = shard
        start = stop
    return shard_of


def even_order(sizes: np.ndarray, shards: int) -> np.ndarray:
    """An order of the groups in which even cuts are possible.

    Groups are dealt, the largest first, to the run that holds least so far.  Runs
    follow each other, each with its large groups in the middle.
    """
    runs: list[tuple[int, int, list[int]]] = [(0, run, []) for run in range(shards)]
    for group in np.argsort(-sizes, kind="stable").tolist():
        held, run, groups = runs[0]
        groups.append(group)
        heapq.heapreplace(runs, (held + int(sizes[group]), run, groups))
    return np.array([group for _, _, groups in sorted(runs, key=lambda run: run[1])
                     for group in groups[1::2][::-1] + groups[::2]], np.int64)


def plan_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each group.

    A group larger than an even share gets a shard of its own; the others are ordered
    and cut into the shards that are left.
    """
    shard_of, rest, used = np.zeros(len(sizes), np.int64), np.arange(len(sizes)), 0
    while len(rest) and used < shards - 1 and sizes[rest].max() > sizes[rest].sum() / (shards - used):
        largest = int(np.argmax(sizes[rest]))
        shard_of[rest[largest]] = used
        rest, used = np.delete(rest, largest), used + 1
    rest = rest[even_order(sizes[rest], shards - used)]
    shard_of[rest] = used + cut_in_order(sizes[rest], shards - used)
    return shard_of


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def text_order() -> Column:
    return F.xxhash64(text_or_empty())


def group_of(order: str) -> Column:
    return F.shiftrightunsigned(order, 64 - GROUP_BITS).cast("int")


def group_shards(sized: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign each group, a range of ``order``, to a shard: (``group``, ``shard``).

    At most 262,144 sums reach the driver, whatever the size of the table.
    """
    sums = sized.groupBy(group_of("order").alias("group")).agg(F.sum("size").alias("size")).toPandas().sort_values("group")
    plan = pd.DataFrame({"group": sums["group"].astype("int32"),
                         "shard": plan_shards(sums["size"].to_numpy(np.int64), shards).astype("int32")})
    return sized.sparkSession.createDataFrame(plan, "group int, shard int")


def sizes_of(docs: DataFrame) -> DataFrame:
    """Id, bytes, checksum and hash order of every document; a null text counts as empty."""
    text = text_or_empty()
    return docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), text_order().alias("order"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every row: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    Slots run from 0 in each shard, by text hash and id.  Rows are numbered within
    range partitions, which also split a text that fills a large part of the table;
    only one count per partition and shard is added up across them.
    """
    sized = written(sizes_of(docs), "document-sizes")
    placed = (sized.join(F.broadcast(group_shards(sized, shards)), group_of("order") == F.col("group"))
              .repartitionByRange("shard", "order", "doc_id").sortWithinPartitions("shard", "order", "doc_id")
              .select("doc_id", "size", "text_crc32", "shard", F.monotonically_increasing_id().alias("place")))
    placed = written(placed, "shard-places").withColumn("part", F.shiftright("place", 33))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("shard", "part").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
             .select("shard", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return (placed.join(F.broadcast(parts), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") + F.col("shift")).alias("slot")))


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, tasks_per_shard: int = 8) -> None:
    """Write whole documents to ``folder``, one subfolder ``shard=N`` for each shard.

    All columns are kept, but for one named ``shard``, which gives way to the new number.
    """
    plan = group_shards(sizes_of(docs), shards).toDF("__group", "__shard")
    rows = docs.withColumn("__group", group_of(text_order()))
    (rows.join(F.broadcast(plan), "__group").withColumn("shard", F.col("__shard")).drop("__group", "__shard")
     .repartition(shards * tasks_per_shard, "shard", F.pmod(F.xxhash64("doc_id"), F.lit(tasks_per_shard)))
     .write.partitionBy("shard").parquet(folder))


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    return shard_documents(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
