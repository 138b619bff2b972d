"""How text filters overlap: what each one removes, alone and after the others.

Four filters look at a text alone; the fifth fails copies of a text with a smaller id.
Copies are found with compressed tries over whole texts.  Every task first puts its own
texts into a trie, so that of any number of copies only one leaves the task.  The texts
that remain are dealt out by ranges of the alphabet.  A range starts with a prefix just
long enough to tell two neighbouring texts apart, and each range gets a trie of its own.

Documents are then counted by the set of filters that they fail.  These few counts answer
for every order of the filters, without another look at the documents.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.text import documents, extended, slices, texts_of
from ridelake.tables import read_table

FILTERS = "ABCDE"
COPY = FILTERS.index("E")
# Text that one trie holds, and texts per trie that a range's start is chosen from.
TRIE_BYTES = 32 << 20
SAMPLED_TEXTS = 200

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUED = bytes(range(0x80, 0xC0))


def failed_by_text(text: bytes) -> int:
    """The filters that a text fails by itself: bit 0 for the first, and so on.

    A: under 50 words; B: under 65% different words; C: over 5% capitals A-Z;
    D: one of ``#$%&*|``.
    """
    words = text.split()
    characters = len(text.translate(None, _CONTINUED))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    failed = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * characters,
              any(mark in text for mark in b"#$%&*|"))
    return sum(fails << bit for bit, fails in enumerate(failed))


class TextTrie:
    """A radix trie: an edge carries all characters up to the next fork, a terminal the smallest id."""

    __slots__ = ("edges", "first", "rows")

    def __init__(self) -> None:
        self.edges: dict[int, tuple[bytes, TextTrie]] = {}
        self.first: int | None = None
        self.rows: list[int] = []

    def insert(self, text: bytes, doc_id: int | None, row: int) -> None:
        node, at = self, 0
        while at < len(text):
            label, child = node.edges.get(text[at], (b"", None))
            if child is None:
                child = TextTrie()
                node.edges[text[at]] = (text[at:], child)
                at = len(text)
            elif text.startswith(label, at):
                at += len(label)
            else:
                shared = shared_length(label, text[at:at + len(label)])
                fork = TextTrie()
                fork.edges[label[shared]] = (label[shared:], child)
                node.edges[text[at]] = (label[:shared], fork)
                at += shared
                child = fork
            node = child
        node.rows.append(row)
        if doc_id is not None and (node.first is None or doc_id < node.first):
            node.first = doc_id

    def terminals(self) -> Iterator[TextTrie]:
        waiting = [self]
        while waiting:
            node = waiting.pop()
            if node.rows:
                yield node
            waiting += [child for _, child in node.edges.values()]


def shared_length(left: bytes, right: bytes) -> int:
    """Length of the longest common prefix, by halving."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if left[low:middle] == right[low:middle] else (low, middle - 1)
    return low


def copies(texts: list[bytes], ids: list[int | None]) -> np.ndarray:
    """Which texts occur under a smaller id; a null id is larger than all others."""
    trie = TextTrie()
    for row, (text, doc_id) in enumerate(zip(texts, ids)):
        trie.insert(text, doc_id, row)
    flags = np.zeros(len(texts), bool)
    for terminal in trie.terminals():
        for row in terminal.rows:
            flags[row] = ids[row] != terminal.first
    return flags


def range_starts(docs: DataFrame) -> list[bytes]:
    """Prefixes at which the ranges of texts start, each range some 32 MB of different texts.

    They come from a share of the texts, chosen by hash, and decide only which texts meet
    in a task, not what is found.
    """
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    ranges = (size or 0) // TRIE_BYTES
    if not ranges:
        return []
    share = max(1, rows // (ranges * SAMPLED_TEXTS))
    some = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0).distinct()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, gathered = b"", 0
        for batch in slices(batches):
            starts = []
            for text in texts_of(batch.column("text")):
                if gathered >= TRIE_BYTES // share:
                    starts.append(text[:shared_length(before, text) + 1])
                    gathered = 0
                gathered += len(text)
                before = text
            yield pa.RecordBatch.from_arrays([pa.array(starts, pa.binary())], names=["start"])

    in_order = some.repartitionByRange(1 + ranges // 500, "text").sortWithinPartitions("text")
    return sorted({bytes(row.start) for row in in_order.mapInArrow(cut, "start binary").collect()})


def failed_filters(docs: DataFrame) -> DataFrame:
    """Which filters each row fails: ``doc_id``, ``source`` and ``failed`` (bit 0 for A, ..., bit 4 for E).

    Needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  A null text is
    empty.  A row fails E if a smaller id has the same text, whatever became of that row;
    a null id is larger than all others, and rows that repeat a whole row don't fail by it.
    Texts are compared whole, however long.  An empty table gives no rows.
    """
    rows = docs.select("doc_id", "source", "text")
    starts = range_starts(rows)
    kept = extended(rows.drop("text"), failed="integer")
    dealt = extended(rows.drop("text"), failed="integer", range="integer", text="binary")

    def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of up to some 32 MB of text, and all of one range if there are ranges."""
        waiting, size, number = [], 0, None
        for batch in slices(batches):
            ranges = batch.column("range").to_numpy() if "range" in batch.schema.names else np.zeros(batch.num_rows)
            for part in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(ranges)) + 1):
                if waiting and (ranges[part[0]] != number if "range" in batch.schema.names else size >= TRIE_BYTES):
                    yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                    waiting, size = [], 0
                waiting.append(batch.slice(part[0], len(part)))
                number, size = ranges[part[0]], size + waiting[-1].column("text").nbytes
        if waiting:
            yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts = texts_of(batch.column("text"))
            repeated = copies(texts, batch.column("doc_id").to_pylist())
            failed = np.fromiter(map(failed_by_text, texts), np.int32, len(texts)) | (repeated << COPY).astype(np.int32)
            # A row that is known to be a copy needs no range: it goes to any task, without its text.
            ranges = [row % (len(starts) + 1) if known else bisect_right(starts, text)
                      for row, (text, known) in enumerate(zip(texts, repeated))]
            left = pa.array([None if known else text for text, known in zip(texts, repeated)], pa.binary())
            columns = [batch.column("doc_id"), batch.column("source"), pa.array(failed), pa.array(ranges, pa.int32()), left]
            yield from slices([pa.RecordBatch.from_arrays(columns, names=dealt.names)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            failed = batch.column("failed").to_numpy().copy()
            open_rows = np.flatnonzero(batch.column("text").is_valid().to_numpy(zero_copy_only=False))
            rest = batch.take(pa.array(open_rows))
            failed[open_rows] |= copies(texts_of(rest.column("text")), rest.column("doc_id").to_pylist()).astype(np.int32) << COPY
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), pa.array(failed)], names=kept.names)

    return (rows.mapInArrow(measure, dealt).repartition("range").sortWithinPartitions("range")
            .mapInArrow(compare, kept))


def order_effects(counts: DataFrame) -> DataFrame:
    """What every filter does in every order, from counts by part and failed filters.

    ``counts`` has one row per ``part`` and ``failed`` with the counts ``documents``,
    ``good`` and ``toxic``.  Returns a row per part, order and step with ``kept``,
    ``removed``, ``redundant``, ``unique_fails``, ``good_lost``, ``toxic_lost`` and
    ``shapley``.
    """
    masks = np.arange(1 << len(FILTERS))
    steps = [(order, step) for order in permutations(range(len(FILTERS))) for step in range(len(FILTERS))]
    own = np.array([1 << order[step] for order, step in steps])[:, None]
    before = np.array([sum(1 << bit for bit in order[:step]) for order, step in steps])[:, None]
    fails, gone = (masks & own) > 0, (masks & before) > 0
    removes = (fails & ~gone).astype(np.int64)
    effects = {"kept": ~fails & ~gone, "removed": removes, "redundant": fails & gone, "unique_fails": masks == own}
    in_all_orders = np.stack([removes[own[:, 0] == 1 << bit].sum(axis=0) for bit in range(len(FILTERS))])
    effects["shapley"] = in_all_orders[[order[step] for order, step in steps]]
    orders = pa.array(["".join(FILTERS[bit] for bit in order) for order, _ in steps])
    numbers = pa.array([step + 1 for _, step in steps], pa.int32())
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, *found in zip(*(batch.column(name).to_pylist() for name in ("part", "failed", "documents", "good", "toxic"))):
                count, good, toxic = np.zeros((3, len(masks)), np.int64)
                count[found[0]], good[found[0]], toxic[found[0]] = found[1:]
                columns = {name: effect.astype(np.int64) @ count for name, effect in effects.items()}
                columns |= {"good_lost": removes @ good, "toxic_lost": removes @ toxic}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(steps), pa.string()), orders, numbers, *(pa.array(columns[name]) for name in names)],
                    names=["part", "filter_order", "step", *names])

    # At most 32 rows a part.
    rows = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("all"))
    packed = rows.select("part", *[F.col(f"all.{name}").alias(name) for name in ("failed", "documents", "good", "toxic")])
    return packed.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in names))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The effects of all orders of the filters, per source.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; ids without a label count as
    neither good nor toxic.  A null source is the empty one.
    """
    known = (labels.where("doc_id IS NOT NULL").groupBy("doc_id")
             .agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")))
    marked = failed_filters(docs).join(known, "doc_id", "left")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return order_effects(marked.groupBy(F.coalesce("source", F.lit("")).alias("part"), "failed")
                         .agg(F.count("*").alias("documents"), total("good"), total("toxic")))


def audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each filter removes from every source, in all 120 orders."""
    return audit_filters(documents(spark, folder), read_table(spark, folder, "labels"))
