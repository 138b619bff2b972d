"""Mix sources to target weights by routing words through a min-cost flow.

Documents that belong to the same set of sources form one pattern.  A small network
routes each pattern's words to the sources that still need some: the first pass over
a pattern is free, each repetition costs more than the one before, so repeats are
spread evenly.  The flow says how many words a pattern gives; documents are then
taken in a seeded order until it has given them.  Sources and patterns stay in Spark,
however many there are.  Only sources that share documents need a network, one for each
connected group of them; any other source gives as many words as its target says.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components
from ridelake.llm.text import documents
from ridelake.operators.joins import bounded_broadcast
from ridelake.session import written

MAX_TIMES = 3
WEIGHTS = (1, 2, 3)
WORD = r"[^\x20\x09-\x0D]+"
ORDER_BITS = 16
# Documents on either side of a pattern's last one that may be swapped to fit its quota.
SWAPS = 24


def numbered(sources: DataFrame) -> DataFrame:
    """Add ``place``: 0, 1, 2 and so on by ``name``, in code-point order with null last."""
    order = [F.col("name").isNull(), F.col("name")]
    parts = written(sources.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "sources")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return parts.join(F.broadcast(before), "part").withColumn("place", F.col("before") + inside - 1).drop("part", "before")


def source_targets(sources: DataFrame, total: int, weights: Sequence[float] = WEIGHTS,
                   max_times: int = MAX_TIMES) -> DataFrame:
    """Share out ``total`` words by weight, at most ``max_times`` a source's own size.

    ``sources`` has ``name`` and ``source_size``; ``place`` and ``target`` are added.
    Sources take the weights in turn, in code-point order with null last.  What a
    source can't hold is shared out again among the others.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    rows = written(numbered(sources).withColumn("weight", weight), "source-weights")
    most = F.col("source_size") * max_times
    share, n_full = total / (rows.agg(F.sum("weight")).first()[0] or 1), 0
    while True:
        full = F.col("weight") * share > most
        found = rows.agg(F.count_if(full).alias("full"), F.sum(F.when(full, most)).alias("held"),
                         F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if found.full == n_full or not found.open:
            return rows.withColumn("target", F.when(full, most.cast("double")).otherwise(F.col("weight") * share)).drop("weight")
        share, n_full = (total - found.held) / found.open, found.full


def route_words(patterns: dict[tuple, int], targets: dict[int | str | None, float],
                max_times: int = MAX_TIMES) -> dict[tuple, int]:
    """Words that each pattern gives, at the lowest total cost of repetition.

    ``patterns`` maps a tuple of sources to its documents' words.  Successive
    cheapest paths fill the quotas; a path may take words back from one source to
    give them to another.  A quota stays partly open if its patterns are used up.
    """
    start, end = ("start",), ("end",)
    room: dict[tuple, dict[tuple, list[list[int]]]] = {start: {}, end: {}}

    def connect(a: tuple, b: tuple, capacity: int, cost: int) -> None:
        there, back = [capacity, cost], [0, -cost]
        room.setdefault(a, {}).setdefault(b, []).append([there, back])
        room.setdefault(b, {}).setdefault(a, []).append([back, there])

    for pattern, size in patterns.items():
        for repeat in range(max_times):
            connect(start, ("pattern", pattern), size, repeat)
        for source in pattern:
            connect(("pattern", pattern), ("source", source), max_times * size, 0)
    for source, target in targets.items():
        connect(("source", source), end, round(target), 0)

    while True:
        cost, came, waiting = {start: 0}, {}, deque([start])
        while waiting:
            here = waiting.popleft()
            for there, edges in room[here].items():
                for edge in edges:
                    if edge[0][0] > 0 and cost[here] + edge[0][1] < cost.get(there, float("inf")):
                        cost[there], came[there] = cost[here] + edge[0][1], (here, edge)
                        waiting.append(there)
        if end not in came:
            break
        path, here = [], end
        while here != start:
            here, edge = came[here]
            path.append(edge)
        amount = min(edge[0][0] for edge in path)
        for there, back in path:
            there[0] -= amount
            back[0] += amount
    return {pattern: sum(back[0] for _, back in room[start].get(("pattern", pattern), ())) for pattern in patterns}


def measured(docs: DataFrame, sources: Column, seed: int) -> DataFrame:
    """Add ``pattern`` (the sources as sorted JSON), ``size`` in words and the seeded ``order``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return (docs.withColumn("pattern", F.to_json(F.array_sort(F.array_distinct(F.coalesce(sources, F.array())))))
            .withColumn("size", size)
            .withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "text")))


def last_taken(rows: DataFrame, extra: DataFrame) -> DataFrame:
    """Up to which ``order`` each pattern's documents make up its ``extra`` words.

    Sums over slices of the order find the slice in which the words run out; only
    that slice's documents are then added up one by one.  Returns ``pattern``,
    ``last`` and ``open``, the words still missing or, if negative, too many.
    """
    part = F.shiftrightunsigned("order", 64 - ORDER_BITS)
    # The order is signed: its slices must run as its values do.
    rows = rows.withColumn("part", part.bitwiseXOR(F.lit(1 << (ORDER_BITS - 1))))
    along = Window.partitionBy("pattern").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = written(rows.groupBy("pattern", "part").agg(F.sum("size").alias("words"))
             .withColumn("before", F.coalesce(F.sum("words").over(along), F.lit(0)))
             .join(bounded_broadcast(extra), "pattern")
             .where("before < extra AND before + words >= extra")
             .select("pattern", "part", "before", "extra"), "mix-slices")
    one_by_one = Window.partitionBy("pattern").orderBy("order").rangeBetween(Window.unboundedPreceding, 0)
    fits = F.col("given") <= F.col("extra")
    return (rows.join(bounded_broadcast(parts), ["pattern", "part"])
            .withColumn("given", F.col("before") + F.sum("size").over(one_by_one))
            .groupBy("pattern", "before", "extra")
            .agg(F.max(F.when(fits, F.col("order"))).alias("taken_to"), F.max(F.when(fits, F.col("given"))).alias("given"),
                 F.min("order").alias("start"))
            .select("pattern", F.coalesce("taken_to", F.col("start") - 1).alias("last"),
                    (F.col("extra") - F.coalesce("given", "before")).alias("open")))


def closest_subset(sizes: list[int], goal: int) -> set[int]:
    """Indices of the sizes whose sum comes nearest to ``goal``.

    Reachable sums are bits of one number.  Above a million words in all, sums are
    counted in coarser steps.
    """
    step = max(1, sum(sizes) >> 20)
    reached = [1]
    for size in sizes:
        reached.append(reached[-1] | reached[-1] << size // step)
    goal = max(0, goal // step)
    below = (reached[-1] & ((1 << goal + 1) - 1)).bit_length() - 1
    above = reached[-1] >> goal
    at = below
    if above and (above & -above).bit_length() - 1 < goal - below:
        at = goal + (above & -above).bit_length() - 1
    chosen = set()
    for i in reversed(range(len(sizes))):
        if not reached[i] >> at & 1:
            chosen.add(i)
            at -= sizes[i] // step
    return chosen


def times_taken() -> Column:
    """How often a row's document is taken, given its pattern's plan."""
    changed = F.coalesce(F.element_at("changes", F.col("order")), F.lit(0))
    return F.when(F.col("size") == 0, F.lit(0)).otherwise(
        F.col("whole") + F.coalesce(F.col("order") <= F.col("last"), F.lit(False)).cast("int") + changed)


def words_given(patterns: DataFrame, sources: DataFrame, max_times: int = MAX_TIMES) -> DataFrame:
    """Words that each pattern with sources gives: (``pattern``, ``words``)."""
    named = patterns.select("pattern", "size", F.size("names").alias("n_names"), F.explode("names").alias("member"))
    members = written(named.join(sources, F.col("member").eqNullSafe(F.col("name")))
                      .select("pattern", "size", "n_names", "place", "target"), "mix-members")
    own = F.least(F.rint("target").cast("long"), F.col("size") * max_times).alias("words")
    shared = members.where("n_names > 1")
    if shared.isEmpty():
        return members.select("pattern", own)
    first = F.min("place").over(Window.partitionBy("pattern"))
    groups = connected_components(shared.select(F.col("place").alias("a"), first.alias("b")))

    def route(table: pa.Table) -> pa.Table:
        sizes, places, targets = {}, {}, {}
        for row in table.sort_by([("pattern", "ascending"), ("place", "ascending")]).to_pylist():
            sizes[row["pattern"]] = row["size"]
            places.setdefault(row["pattern"], []).append(row["place"])
            targets[row["place"]] = row["target"]
        words = route_words({tuple(places[p]): size for p, size in sizes.items()}, targets, max_times)
        return pa.table({"pattern": pa.array(list(sizes), pa.string()),
                         "words": pa.array([words[tuple(places[p])] for p in sizes], pa.int64())})

    linked = F.col("place") == F.col("node")
    routed = (members.join(groups, linked).select("component", "pattern", "size", "place", "target")
              .groupBy("component").applyInArrow(route, "pattern string, words long"))
    return members.join(groups, linked, "left_anti").select("pattern", own).union(routed)


def fitted(near: DataFrame) -> DataFrame:
    """Choose the documents next to each pattern's last one anew: ``changes`` by order.

    ``near`` has ``pattern``, ``last``, ``open`` and ``around``, a sorted array of
    (order, taken, size).
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            orders, steps = [], []
            for still_open, around in zip(batch.column("open").to_pylist(), batch.column("around").to_pylist()):
                goal = still_open + sum(d["size"] for d in around if d["taken"])
                chosen = closest_subset([d["size"] for d in around], goal)
                changed = [(d["order"], (i in chosen) - d["taken"]) for i, d in enumerate(around) if (i in chosen) != d["taken"]]
                orders.append([order for order, _ in changed])
                steps.append([step for _, step in changed])
            yield pa.RecordBatch.from_arrays(
                [batch.column("pattern"), batch.column("last"), pa.array(orders, pa.list_(pa.int64())),
                 pa.array(steps, pa.list_(pa.int32()))], names=["pattern", "last", "orders", "steps"])

    return (near.mapInArrow(choose, "pattern string, last long, orders array<long>, steps array<int>")
            .select("pattern", "last", F.map_from_arrays("orders", "steps").alias("changes")))


def plan_mix(rows: DataFrame, weights: Sequence[float] = WEIGHTS, max_times: int = MAX_TIMES) -> tuple[DataFrame, DataFrame]:
    """Decide how often to take every document of a measured table.

    Returns one small row per pattern (``whole`` repetitions for all its documents,
    one more up to order ``last``, and a few single ``changes``), and the sources with
    their sizes and targets.  Whole documents rarely add up to a quota, so the documents
    next to the last one are chosen anew, such that their sum fits best.
    """
    patterns = written(rows.groupBy("pattern").agg(F.sum("size").alias("size"))
                       .withColumn("names", F.from_json("pattern", "array<string>")), "patterns")
    sizes = patterns.select("size", F.explode("names").alias("name")).groupBy("name").agg(F.sum("size").alias("source_size"))
    total = patterns.where(F.size("names") > 0).agg(F.sum("size")).first()[0] or 0
    sources = written(source_targets(sizes, total, weights, max_times), "source-targets")
    whole = F.when(F.col("size") > 0, F.least(F.expr("words div size"), F.lit(max_times))).otherwise(0).cast("int")
    quotas = written(patterns.join(words_given(patterns, sources, max_times), "pattern").withColumn("whole", whole)
                     .select("pattern", "whole", (F.col("words") - F.col("whole") * F.col("size")).alias("extra")), "mix-quotas")
    cuts = written(last_taken(rows, quotas.where("extra > 0").select("pattern", "extra")), "mix-cuts")
    taken = F.col("order") <= F.col("last")
    nearest = Window.partitionBy("pattern", "taken").orderBy("distance")
    around = (rows.where("size > 0").join(bounded_broadcast(cuts), "pattern").withColumn("taken", taken)
              .withColumn("distance", F.when(taken, -F.col("order").cast("decimal(20)")).otherwise(F.col("order")))
              .withColumn("place", F.dense_rank().over(nearest)).where(F.col("place") <= SWAPS)
              .groupBy("pattern", "last", "open", "order", "taken").agg(F.sum("size").alias("size"))
              .groupBy("pattern", "last", "open")
              .agg(F.array_sort(F.collect_list(F.struct("order", "taken", "size"))).alias("around")))
    plan = quotas.drop("extra").join(fitted(around), "pattern", "left")
    return written(plan, "mix-plan"), sources


def mix_report(spark: SparkSession, folder: str, seed: int = 11) -> DataFrame:
    """Words that a mix by weights 1, 2, 3 takes from every document.

    A null text has no words and is never taken.  A null source is a source.
    """
    docs = documents(spark, folder).select("doc_id", "text", "source")
    rows = written(measured(docs, F.array("source"), seed).drop("text"), "document-sizes")
    plan, sources = plan_mix(rows)
    targets = sources.select(F.to_json(F.array("name")).alias("pattern"), "source_size", "target")
    lines = written(plan.join(targets, "pattern"), "mix-lines")
    return (rows.join(bounded_broadcast(lines), "pattern")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * times_taken()).alias("taken")))


def mix_documents(docs: DataFrame, sources: str = "source", seed: int = 11) -> DataFrame:
    """The documents of the mix: each row as often as it is taken, with all its columns.

    ``sources`` names a text column, or an array column for documents that belong to
    several sources.  Documents of no source and texts without words are not taken.
    """
    is_list = dict(docs.dtypes)[sources].startswith("array")
    rows = docs.select("doc_id", "text", (F.col(sources) if is_list else F.array(sources)).alias("sources"),
                       F.struct("*").alias("document"))
    sized = measured(rows, F.col("sources"), seed)
    plan, _ = plan_mix(written(sized.select("pattern", "size", "order"), "document-sizes"))
    return (sized.join(bounded_broadcast(plan), "pattern").where(times_taken() > 0)
            .select("document", F.explode(F.array_repeat(F.lit(0), times_taken()))).select("document.*"))
