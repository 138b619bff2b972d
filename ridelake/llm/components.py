"""Connected components of a link table, computed as Spark joins."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.session import written

# So few links are joined into groups by one task.
FEW_LINKS = 10_000


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (``node``, ``component``).

    ``links`` has the long columns ``a`` and ``b``, in either direction and with
    repeats; nodes that are linked with no other node don't appear.  In every round each
    node moves to the first of itself and its neighbours, in an order drawn anew, and
    links follow their ends.  Links within a group vanish, so each round works on a
    fraction of the last one's links, whatever the order of ids along a chain.  Moves are
    written to the shared folder and never pass through the driver.
    """
    rounds: list[DataFrame] = []
    links = written(distinct_links(links), "links")
    while links.count() > FEW_LINKS:
        place = lambda name: F.struct(F.xxhash64(F.lit(len(rounds)), name).alias("place"), F.col(name).alias("to"))
        ends = links.select("a", "b").union(links.select("b", "a"))
        moves = written(ends.groupBy(F.col("a").alias("node")).agg(F.min(place("b")).alias("first"))
                        .select("node", F.least("first", place("node"))["to"].alias("to")), "moves")
        for end in ("a", "b"):
            links = links.join(moves.withColumnRenamed("node", end).hint("merge"), end).drop(end).withColumnRenamed("to", end)
        links = written(distinct_links(links), "links")
        rounds.append(moves)
    groups = links.coalesce(1).mapInArrow(joined, "node long, to long")
    if rounds:
        # Going back, each node ends up where the node that it moved to went.
        for moves in reversed(rounds):
            later = groups.select(F.col("node").alias("to"), F.col("to").alias("last"))
            groups = moves.join(later.hint("merge"), "to", "left").select("node", F.coalesce("last", "to").alias("to"))
        groups = written(groups, "groups")
    smallest = groups.groupBy("to").agg(F.min("node").alias("component"))
    return groups.join(smallest.hint("merge"), "to").select("node", "component")


def distinct_links(links: DataFrame) -> DataFrame:
    """Every link between two nodes once, from the smaller to the larger."""
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of a few links with one node of its group."""
    to: dict[int, int] = {}

    def last(node: int) -> int:
        while (after := to.setdefault(node, node)) != node:
            to[node] = node = to[after]
        return node

    for batch in batches:
        for a, b in zip(*(column.to_pylist() for column in batch.columns)):
            to[last(a)] = last(b)
    nodes = list(to)
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(map(last, nodes), pa.int64())], names=["node", "to"])
