"""Near-duplicate texts by 64-bit fingerprints that differ in two bits at most.

A fingerprint (SimHash) has a bit set if more than half of the hashes of the text's runs
of three words have it.  Equal fingerprints are merged first.  Each remaining one is cut
into two halves.  Of two fingerprints that differ in two bits, one half differs in one
bit at most, so it is equal after deleting the right bit.  An index holds each half 32
times, every time without another bit; an equality join on it finds candidates, and the
whole fingerprints decide.

An index entry with many fingerprints isn't compared pair by pair.  Its fingerprints are
listed under all values that differ from them in one bit at most.  Two fingerprints share
such a value exactly if they are two bits apart or less, and no value has more than 65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components
from ridelake.llm.text import documents, slices, texts_of
from ridelake.session import written

RUN_WORDS = 3
HASH_SEED = 42
HALF_BITS = 32
# Index entries with more fingerprints than this are linked through shared neighbours.
CROWDED = 32

_BITS = [int(np.uint64(1 << bit).view(np.int64)) for bit in range(64)]
# Per bit: the half that it lies in, without this bit.
_HALVES = [int(np.uint64((0xFFFFFFFF << (bit // HALF_BITS * HALF_BITS)) & ~(1 << bit)).view(np.int64))
           for bit in range(64)]


def fingerprint(text: bytes) -> int:
    """The text's fingerprint as a signed 64-bit number; zero without words.

    A text of one or two words has its whole word sequence as its only run.  Repeated
    runs count as often as they occur.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(RUN_WORDS, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[start:end], HASH_SEED) for start, end in
                          zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())), np.uint64)
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, 1 + len(hashes) // 65_536):
        counts += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row; a null text is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pa.array(map(fingerprint, texts_of(batch.column("text"))), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], names=["doc_id", "fingerprint"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, fingerprint long")


def close_links(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints two bits apart or less.

    ``prints`` holds different values of ``fingerprint``.
    """
    halves = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(half)) for half in _HALVES])
    index = prints.select("fingerprint", F.posexplode(halves).alias("bit", "half"))
    shared = index.groupBy("bit", "half").agg(F.count("*").alias("size")).where("size > 1")
    # Spark judges the index by the size of its 64 times smaller source and would broadcast it.
    entries = written(index.join(shared.hint("merge"), ["bit", "half"]), "halves")

    few = entries.where(F.col("size") <= CROWDED)
    left, right = few.withColumnRenamed("fingerprint", "a"), few.drop("size").withColumnRenamed("fingerprint", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    # Equal halves meet under each of their bits: one of these is enough.
    once = (F.col("bit") % HALF_BITS == 0) | F.expr("shiftrightunsigned(a ^ b, bit) & 1 = 1")
    verified = left.join(right.hint("merge"), ["bit", "half"]).where((F.col("a") < F.col("b")) & (F.bit_count(differing) <= 2) & once)

    crowded = entries.where(F.col("size") > CROWDED).select("fingerprint").distinct()
    around = F.array("fingerprint", *[F.col("fingerprint").bitwiseXOR(F.lit(bit)) for bit in _BITS])
    met = (crowded.select("fingerprint", F.explode(around).alias("value")).groupBy("value")
           .agg(F.collect_set("fingerprint").alias("near")).where(F.size("near") > 1))
    joined = met.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a != b")
    return verified.select("a", "b").union(joined)


def mark_close_fingerprints(docs: DataFrame) -> DataFrame:
    """Group texts whose fingerprints are linked: ``doc_id``, ``fingerprint``, ``component_id``.

    Needs ``doc_id`` and ``text``; other columns are ignored.  ``component_id`` is the
    smallest id that a row reaches over links of two bits or less.  Null and blank texts
    have fingerprint zero and are linked like all others.  Very long texts are read whole.
    Tables are joined by shuffles alone, so none passes through the driver.
    Null ids count as larger than all others; a group without any other id has a null one.
    Repeated rows are returned as often as they occur; an empty table gives no rows.
    """
    rows = written(fingerprints(docs), "fingerprints")
    prints = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "first-ids")
    groups = connected_components(close_links(prints.select("fingerprint")))
    grouped = (prints.join(groups.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = written(grouped.join(smallest.hint("merge"), "component").select("fingerprint", "component_id"), "named-fingerprints")
    return rows.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint in hexadecimal digits and group of every document."""
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return mark_close_fingerprints(documents(spark, folder)).withColumn("fingerprint", digits)
