"""Near-duplicate texts: HyperMinHash sketches propose links, full sets confirm them.

A text's set holds its distinct runs of five lower-cased words.  Texts with equal
sets are merged first, so that a large group of copies costs one row.  Each
remaining set gets 128 small registers.  A register keeps the smallest hash of its
bucket as a count of leading zeros and a few bits after them.  Sets that agree on
all registers of a band belong to one cluster.  The lower the wanted similarity, the
fewer registers make a band.

Every link lies inside a cluster.  There, registers rule out most pairs, full sets
decide the others, and sets that are already connected aren't compared again.  Large
clusters are cut into blocks, and every two blocks are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components
from ridelake.llm.text import documents, extended, scramble, slices, texts_of, window_hashes, word_hashes
from ridelake.session import written

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
REGISTERS = 128
MANTISSA_BITS = 9
# Most similar pairs that may share no band.
MISSED_PAIRS = 1e-6
# Most sets, and most runs in them, that one block of a large cluster should hold.
BLOCK_SETS = 2_000
BLOCK_RUNS = 2_000_000

_BUCKET_SEEDS = scramble(np.arange(1, REGISTERS + 1, dtype=np.uint64))
_BAND_SEEDS = scramble(np.arange(1001, 1001 + REGISTERS, dtype=np.uint64))


def smallest_near_set(percent: int) -> int:
    """Runs in the smallest set that can be so similar to a different one: n of n + 1 runs are shared.

    For 80% these are 4 (4 of 5 runs), for 85% they are 6 (6 of 7).
    """
    return -(-percent // (100 - percent))


def band_rows(percent: int) -> int:
    """The most registers per band with which pairs of this similarity still share a band."""
    missed = lambda rows: (1 - (percent / 100) ** rows) ** (REGISTERS // rows)
    return max((rows for rows in range(1, REGISTERS + 1) if missed(rows) <= MISSED_PAIRS), default=1)


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of five words.

    A text of one to four words has its whole word sequence as its only run.  A
    text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(word_hashes(words), min(SHINGLE_WORDS, len(words))))


def registers(shingles: np.ndarray) -> np.ndarray:
    """The 128 registers of a non-empty set, 16 bits each.

    A hash's top bits choose its bucket.  A bucket that no hash falls into takes the
    smallest of all hashes under a seed of its own and is marked by the lowest bit;
    so two sets agree on a register as often as they are alike, however small.
    """
    mixed = np.sort(scramble(shingles))
    bucket = (mixed >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    values = np.zeros(REGISTERS, np.uint64)
    own_seed = np.ones(REGISTERS, np.uint16)
    values[bucket[first]] = mixed[first] << np.uint64(7)
    own_seed[bucket[first]] = 0
    for part in np.array_split(np.flatnonzero(own_seed), 8):
        if len(part):
            values[part] = scramble(shingles[None, :] ^ _BUCKET_SEEDS[part][:, None]).min(axis=1)
    fraction, exponent = np.frexp((values >> np.uint64(11)).astype(np.float64))
    mantissa = ((2 * fraction - 1).clip(0) * 2 ** MANTISSA_BITS).astype(np.uint16)
    return ((53 - exponent).astype(np.uint16) << np.uint16(MANTISSA_BITS + 1)) | (mantissa << np.uint16(1)) | own_seed


def estimated_similarity(left: np.ndarray, right: np.ndarray, left_size: np.ndarray,
                         right_size: np.ndarray) -> np.ndarray:
    """Jaccard similarity from rows of registers, less the agreement due to chance.

    Different smallest hashes share a register if they fall into the same cell.  A
    cell's width is about 0.72 / 2**MANTISSA_BITS of its distance from zero, which
    gives the chance below for sets of these sizes.
    """
    agree = (left == right).mean(axis=1)
    chance = 0.72 * 2.0 ** -MANTISSA_BITS * left_size * right_size / (left_size + right_size) ** 2
    return (agree - chance) / (1 - chance)


def sketches(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Id, text hash, set size, 128-bit set key and registers of every text.

    A text without words has no key.  Sets too small to be similar to a different one
    have no registers.
    """
    smallest = smallest_near_set(percent)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = extended(texts.drop("text"), n_shingles="long", key_high="long", key_low="long",
                      registers="binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, high, low, kept = [], [], [], []
            for text in texts_of(batch.column("text")):
                found = shingle_set(text)
                sizes.append(len(found))
                key = np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), np.int64) if len(found) else (None, None)
                high.append(key[0])
                low.append(key[1])
                kept.append(registers(found).tobytes() if len(found) >= smallest else None)
            arrays = [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                      pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return texts.mapInArrow(run, schema)


def bands(sets: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per set and band: (``band``, ``node``), where ``band`` hashes the band's registers."""
    width = band_rows(percent)
    count = REGISTERS // width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, REGISTERS)
            rows = rows[:, :count * width].reshape(-1, count, width).astype(np.uint64)
            keys = np.broadcast_to(_BAND_SEEDS[:count], rows.shape[:2])
            for k in range(width):
                keys = scramble(keys ^ rows[:, :, k])
            nodes = np.repeat(batch.column(0).to_numpy(), count)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(nodes)],
                                             names=["band", "node"])

    return sets.where("registers IS NOT NULL").select("node", "registers").mapInArrow(run, "band long, node long")


def link_members(sizes: np.ndarray, marks: np.ndarray, found: list[np.ndarray],
                 blocks: np.ndarray, percent: int = SIMILAR_PERCENT) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a cluster, as few as that takes.

    ``marks`` holds a row of registers for each set.  If there are two blocks, only
    sets of different blocks are compared.
    """
    wanted = percent / 100
    # Five standard deviations below: this loses fewer than one link in a million.
    least = wanted - 5 * (wanted * (1 - wanted) / REGISTERS) ** 0.5
    group = np.arange(len(found))
    across = blocks.min() != blocks.max()
    links = []
    for i in range(len(found) - 1):
        rest = slice(i + 1, None)
        near = estimated_similarity(marks[i], marks[rest], sizes[i], sizes[rest])
        fits = 100 * np.minimum(sizes[i], sizes[rest]) >= percent * np.maximum(sizes[i], sizes[rest])
        if across:
            fits &= blocks[rest] != blocks[i]
        others = np.flatnonzero(fits & (near >= least))
        others = i + 1 + others[np.argsort(-near[others], kind="stable")]
        # The most alike few first: they often connect the set with all the others.
        for some in (others[:4], others[4:]):
            some = some[group[some] != group[i]]
            if not len(some):
                continue
            runs = np.concatenate([found[j] for j in some])
            place = np.minimum(np.searchsorted(found[i], runs), len(found[i]) - 1)
            starts = np.concatenate(([0], np.cumsum(sizes[some])[:-1]))
            shared = np.add.reduceat((found[i][place] == runs).astype(np.int64), starts)
            for j in some[100 * shared >= percent * (sizes[i] + sizes[some] - shared)]:
                if group[j] != group[i]:
                    links.append((i, int(j)))
                    group[group == group[j]] = group[i]
    return links


def near_links(sets: DataFrame, docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Links (``a``, ``b``) that connect every group of similar sets."""
    rows = written(bands(sets, percent), "bands")
    shared = rows.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    # A set and the first sets of all its bands are one cluster: linking each with the smallest is enough.
    met = rows.join(shared, "band").where("node != low").groupBy("node").agg(F.collect_set("low").alias("lows"))
    stars = met.select(F.array_min("lows").alias("a"), F.explode(F.array_append("lows", F.col("node"))).alias("b"))
    clusters = written(connected_components(stars).join(sets.drop("key_high", "key_low"), "node"), "clusters")

    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_RUNS))
    large = clusters.groupBy("component").agg(blocks.cast("int").alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1))).cast("int")
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), "text")
    # Ids may repeat, so a set's text is found by id and hash.
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    members = (clusters.join(texts, same).dropDuplicates(["node"]).join(large, "component", "left")
               .withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
               .select("component", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"),
                       "own", "node", "registers", "text"))

    def link(table: pa.Table) -> pa.Table:
        found = [shingle_set(t) for t in texts_of(table.column("text"))]
        marks = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        links = link_members(np.array([len(s) for s in found]), marks, found, table.column("own").to_numpy(), percent)
        nodes = table.column("node").to_numpy()
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[ends[:, 0]], "b": nodes[ends[:, 1]]})

    return members.groupBy("component", "left", "right").applyInArrow(link, "a long, b long")


def mark_near_copies(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group every text with all texts that it reaches over links of ``percent`` similarity or more.

    ``percent`` is a whole number below 100.  Needs ``doc_id`` and ``text``.  Returns per row ``doc_id``, ``n_shingles``,
    ``component_id`` (the group's smallest id), ``kept`` (true for rows with that
    id), ``text_hash`` and ``group_key``.  A text that is null or has no words is a
    group of its own, without a key.  Null ids count as larger than all others.
    """
    rows = written(sketches(docs, percent), "sketches")
    keys = ["key_high", "key_low"]
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    sets = written(rows.where("key_high IS NOT NULL").groupBy(*keys)
                   .agg(first, F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))
                   .select(F.monotonically_increasing_id().alias("node"), *keys, "first.doc_id", "first.text_hash",
                           "n_shingles", "registers"), "sets")
    groups = connected_components(near_links(sets, docs, percent))
    named = sets.select("node", *keys, F.col("doc_id").alias("set_id")).join(groups, "node", "left")
    smallest = (groups.join(sets, "node").groupBy("component").agg(F.min("doc_id").alias("group_id")))
    named = named.join(smallest, "component", "left").select(
        *keys, F.coalesce("group_id", "set_id").alias("group_id"), F.coalesce("component", "node").alias("group_key"))
    component = F.when(F.col("key_high").isNull(), F.col("doc_id")).otherwise(F.col("group_id"))
    return (rows.drop("registers").join(named, keys, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash", "group_key"))


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Set size, group and verdict for every document."""
    return mark_near_copies(documents(spark, folder), SIMILAR_PERCENT).drop("text_hash", "group_key")


def drop_near_copies(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One document of each group of near copies, with all its columns.

    Groups are those of ``mark_near_copies`` for the same ``percent``.  The document with the smallest id stays.  Of rows that share that id, one stays.
    """
    marked = mark_near_copies(docs, percent).where("kept")
    alone = marked.where("group_key IS NULL").select("doc_id", "text_hash")
    first = (marked.where("group_key IS NOT NULL").groupBy("group_key")
             .agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first.*"))
    kept = alone.union(first).select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("document"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("document.*")
