"""Lines that many documents share, found with two Bloom filters.

One pass over the texts fills a filter of lines seen once and a filter of lines seen
again.  Only lines that the second filter suspects are shuffled, counted exactly and
taken out of all documents but one.  The filters never miss a repeat; a false alarm
costs one shuffled row and changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.text import documents, extended, slices, texts_of
from ridelake.session import written

MIN_CHARS = 40
MIN_DOCUMENTS = 5
PROBES = 3
# One bit for every 32 bytes of text is 8 or so per line of prose.  From 16 GB of text on,
# filters stay at 64 MB and raise more false alarms.
BYTES_PER_BIT = 32
MOST_BITS = 1 << 29
BLOCK_BYTES = 1 << 16
# Every task of the first pass sends a filter of its own, so their number is limited.
FILTER_TASKS = 1024


def line_key(line: bytes) -> bytes | None:
    """The line without white space around it, in lower case; None if it is short."""
    key = line.strip().lower()
    if len(key) < MIN_CHARS or len(key) < 4 * MIN_CHARS and len(key.decode()) < MIN_CHARS:
        return None
    return key


def long_keys(text: bytes) -> list[bytes]:
    """128-bit hashes of the text's distinct long lines."""
    return [xxhash.xxh3_128_digest(key) for key in {line_key(line) for line in text.split(b"\n")} - {None}]


def as_numbers(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


class RepeatFilter:
    """Bloom filters of the keys seen once and of those seen again."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once, self.again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)

    @staticmethod
    def places(keys: np.ndarray, bits: int) -> np.ndarray:
        steps = np.arange(PROBES, dtype=np.uint64)[:, None]
        return ((keys[:, 0] + steps * (keys[:, 1] | np.uint64(1))) & np.uint64(bits - 1)).astype(np.int64)

    @staticmethod
    def holds(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
        return (bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1).all(axis=0)

    def add(self, keys: np.ndarray) -> None:
        """Add keys, one for each document that holds them."""
        keys, counts = np.unique(keys, axis=0, return_counts=True)
        places = self.places(keys, self.bits)
        repeated = places[:, (counts > 1) | self.holds(self.once, places)]
        for bitmap, new in ((self.again, repeated), (self.once, places)):
            np.bitwise_or.at(bitmap, new.ravel() >> 3, (1 << (new.ravel() & 7)).astype(np.uint8))


def repeat_filter(docs: DataFrame) -> np.ndarray:
    """The merged filter of lines seen again, at most 64 MB."""
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_BITS, max(8 * BLOCK_BYTES, 1 << (volume // BYTES_PER_BIT).bit_length()))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = RepeatFilter(bits)
        for batch in slices(batches, 4096):
            if keys := [key for text in texts_of(batch.column(0)) for key in long_keys(text)]:
                filters.add(as_numbers(keys))
        for block in range(bits // 8 // BLOCK_BYTES):
            part = slice(block * BLOCK_BYTES, (block + 1) * BLOCK_BYTES)
            if filters.once[part].any():
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()),
                                                  "once": [filters.once[part].tobytes()],
                                                  "again": [filters.again[part].tobytes()]})

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(BLOCK_BYTES, np.uint8), np.zeros(BLOCK_BYTES, np.uint8)
        for batch in batches:
            for some_once, some_again in zip(batch.column("once"), batch.column("again")):
                new = np.frombuffer(some_once.as_buffer(), np.uint8)
                again |= np.frombuffer(some_again.as_buffer(), np.uint8) | (once & new)
                once |= new
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([again.tobytes()])],
                                         names=["block", "again"])

    parts = docs.select("text").coalesce(FILTER_TASKS).mapInArrow(fill, "block int, once binary, again binary")
    merged = np.zeros(bits // 8, np.uint8)
    for block, again in parts.groupBy("block").applyInArrow(merge, "block int, again binary").collect():
        merged[block * BLOCK_BYTES:(block + 1) * BLOCK_BYTES] = np.frombuffer(again, np.uint8)
    return merged


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Which long lines each document must lose: (``doc_id``, ``text_hash``, ``lost`` keys).

    A line goes if at least five different ids hold it.  The largest id keeps it.  Null
    ids count as one id, smaller than all others.
    """
    suspected = repeat_filter(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys = [long_keys(text) for text in texts_of(batch.column("text"))]
            rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            flat = [key for some in keys for key in some]
            if not flat:
                continue
            found = np.flatnonzero(RepeatFilter.holds(
                suspected, RepeatFilter.places(as_numbers(flat), 8 * len(suspected))))
            if len(found):
                held = batch.select(["doc_id", "text_hash"]).take(pa.array(rows[found]))
                yield pa.RecordBatch.from_arrays([*held.columns, pa.array([flat[i] for i in found], pa.binary())],
                                                 names=["doc_id", "text_hash", "key"])

    held = written(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
                   .mapInArrow(find, "doc_id long, text_hash long, key binary"), "suspected-lines")
    counted = (held.select("key", "doc_id").distinct().groupBy("key")
               .agg(F.count("*").alias("holders"), F.max("doc_id").alias("keeper"))
               .where(F.col("holders") >= MIN_DOCUMENTS))
    return (held.join(counted, "key").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("doc_id", "text_hash").agg(F.collect_set("key").alias("lost")))


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """Every document's text without the lines that it must lose.

    Needs ``doc_id`` and ``text``; returns ``doc_id``, ``n_lines`` (before), ``n_dropped``
    and ``text``.  A null or empty text is one empty line.
    """
    lost = repeated_lines(docs).withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("hash"))
    rows = docs.select("doc_id", "text").join(lost, same, "left").select("doc_id", "text", "lost")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            before, dropped, kept = [], [], []
            for text, keys in zip(texts_of(batch.column("text")), batch.column("lost").to_pylist()):
                lines = text.split(b"\n")
                before.append(len(lines))
                if keys:
                    keys = set(keys)
                    lines = [line for line in lines
                             if (key := line_key(line)) is None or xxhash.xxh3_128_digest(key) not in keys]
                dropped.append(before[-1] - len(lines))
                kept.append(b"\n".join(lines))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(before, pa.int64()), pa.array(dropped, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=schema.names)

    schema = extended(docs.select("doc_id"), n_lines="long", n_dropped="long", text="string")
    return rows.mapInArrow(cut, schema)


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the hash of the remaining text for every document."""
    return drop_shared_lines(documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
