"""A hierarchical Pitman-Yor model of words, and the probability it gives to texts.

Every context is a restaurant in which words sit at tables.  A context is the last two
letters of the word before, its parent the last letter, and all share one root; a new
table in a context is a new customer of its parent.  Gibbs passes seat all customers
anew, given the tables that each restaurant had after the pass before.  A text's score
averages the predictive probabilities of several seatings.  Seatings aren't stored: they
follow from the counts, the seeds and the restaurants' totals after each pass.

Letters fall into 64 classes, so there are at most 4,161 restaurants however large the
corpus is, and their totals fit everywhere.  The counts of words grow with the corpus:
they are spread over buckets by word hash and stay in Spark, packed as sorted arrays.
A packed key holds 52 bits of the word's hash and 12 bits of its context.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.text import documents, slices, texts_of, word_hashes
from ridelake.session import written

CONTEXT_BITS, CLASS_BITS = 12, 6
CONTEXTS, CLASSES = 1 << CONTEXT_BITS, 1 << CLASS_BITS
CHUNK_TOKENS = 2_000_000
BUCKET_BYTES = 32 << 20
MOST_BUCKETS = 4096
# The end of a text, which no word can equal.
END_WORD = b"\n"
DISCOUNTS = (0.6, 0.7, 0.8)
STRENGTHS = (1.0, 1.0, 1.0)
BASE_COUNT = 0.1
RESULTS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


def letter_classes() -> np.ndarray:
    """a to z, digits, closing marks, other ASCII, nothing (white space), and 32 for bytes beyond ASCII."""
    classes = np.full(256, 28, np.uint64)
    classes[ord("a"):ord("z") + 1] = np.arange(26)
    classes[ord("0"):ord("9") + 1] = 26
    classes[list(b".,;:!?")] = 27
    classes[list(b" \t\n\v\f\r")] = 29
    classes[128:] = 32 + np.arange(128) % 32
    return classes


_CLASSES = letter_classes()


def token_keys(text: bytes) -> np.ndarray:
    """A key for every word of the text and for its end."""
    lowered = text.lower()
    letters = np.frombuffer(b"  " + lowered + b" ", np.uint8)
    solid = ~((letters == 32) | ((letters >= 9) & (letters <= 13)))
    last = np.concatenate(([1], np.flatnonzero(solid[:-1] & ~solid[1:])))
    contexts = _CLASSES[letters[last]] << np.uint64(CLASS_BITS) | _CLASSES[letters[last - 1]]
    hashes = word_hashes([*lowered.split(), END_WORD])
    return hashes & ~np.uint64(CONTEXTS - 1) | contexts


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Documents in portions of some two million tokens: their rows, tokens each, and all keys."""
    rows, keys, held = [], [], 0
    for batch in slices(batches):
        found = [token_keys(text) for text in texts_of(batch.column("text"))]
        rows.append(batch.drop_columns(["text"]))
        keys += found
        held += sum(map(len, found))
        if held >= CHUNK_TOKENS or len(keys) > 60_000:
            yield pa.Table.from_batches(rows), np.array([len(k) for k in keys]), np.concatenate(keys)
            rows, keys, held = [], [], 0
    if keys:
        yield pa.Table.from_batches(rows), np.array([len(k) for k in keys]), np.concatenate(keys)


def runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else np.empty(0, np.int64)


def bucket_slices(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """The part of sorted keys that belongs to each bucket, if any."""
    numbers = bucket_of(keys, buckets)
    starts = runs(numbers)
    for start, stop in zip(starts, [*starts[1:], len(keys)]):
        yield int(numbers[start]), slice(int(start), int(stop))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def count_words(training: DataFrame, buckets: int) -> DataFrame:
    """Exact counts of all words in all contexts, one packed row per bucket: ``keys`` and ``counts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, keys in chunks(batches):
            keys = np.sort(keys)
            starts = runs(keys)
            counts = np.diff(np.concatenate((starts, [len(keys)]))).astype(np.uint32)
            keys = keys[starts]
            for bucket, part in bucket_slices(keys, buckets):
                yield packed(bucket=bucket, keys=keys[part], counts=counts[part])

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, waiting = np.empty(0, np.uint64), np.empty(0, np.uint64), []

        def join() -> tuple[np.ndarray, np.ndarray]:
            every = np.concatenate([keys, *[k for k, _ in waiting]])
            order = np.argsort(every)
            every, numbers = every[order], np.concatenate([counts, *[c for _, c in waiting]])[order]
            starts = runs(every)
            return every[starts], np.add.reduceat(numbers, starts)

        for batch in batches:
            for new_keys, new_counts in zip(batch.column("keys"), batch.column("counts")):
                waiting.append((unpacked(new_keys, np.uint64), unpacked(new_counts, np.uint32).astype(np.uint64)))
                if sum(len(k) for k, _ in waiting) > 2_000_000 + len(keys):
                    keys, counts = join()
                    waiting = []
        keys, counts = join()
        yield packed(bucket=key[0].as_py(), keys=keys, counts=counts)

    schema = "bucket int, keys binary, counts binary"
    parts = training.select("text").mapInArrow(count, schema)
    return written(parts.groupBy("bucket").applyInArrow(merge, schema), "word-counts")


def packed(bucket: int, **arrays: np.ndarray) -> pa.RecordBatch:
    values = [pa.array([bucket], pa.int32())] + [pa.array([a.tobytes()], pa.binary()) for a in arrays.values()]
    return pa.RecordBatch.from_arrays(values, names=["bucket", *arrays])


def unpacked(value: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


@dataclass
class Totals:
    """Customers and tables of every restaurant, and the numbers of tokens and distinct words."""

    tokens: int
    words: int
    customers: tuple[np.ndarray, np.ndarray, np.ndarray]
    tables: tuple[np.ndarray, np.ndarray, np.ndarray]

    def share_of_parent(self, level: int) -> np.ndarray:
        """Probability of a new table in each restaurant of a level; 1 where nobody sits."""
        new = STRENGTHS[level] + DISCOUNTS[level] * self.tables[level]
        return new / (STRENGTHS[level] + self.customers[level])


def seat(customers: np.ndarray, weight: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables that each word's customers take when they come in one after the other.

    A customer opens a table with probability weight / (weight + seated - discount *
    tables).  The first 32 are seated singly, later ones in groups that grow by a tenth,
    so the time depends on the logarithm of a count.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    busy, seated = np.flatnonzero(customers > 1), 1
    while len(busy):
        group = 1 if seated < 32 else seated // 10
        coming = np.minimum(customers[busy] - seated, group).astype(np.int64)
        old = seated + (coming - 1) / 2 - discount * tables[busy]
        tables[busy] += random.binomial(coming, weight[busy] / (weight[busy] + old))
        seated += group
        busy = busy[customers[busy] > seated]
    return tables


class Seating:
    """One bucket's words at their tables, at all three levels."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, seed: int):
        starts2 = runs(keys >> np.uint64(CLASS_BITS))
        words = keys[starts2] >> np.uint64(CONTEXT_BITS)
        starts1 = runs(words)
        self.random = np.random.default_rng(seed)
        self.keys = [words[starts1], keys[starts2] >> np.uint64(CLASS_BITS), keys]
        self.places = [np.zeros(len(starts1), np.int64), (self.keys[1] & np.uint64(CLASSES - 1)).astype(np.int64),
                       (keys & np.uint64(CONTEXTS - 1)).astype(np.int64)]
        self.parents = [None, np.repeat(np.arange(len(starts1)), np.diff([*starts1, len(starts2)])),
                        np.repeat(np.arange(len(starts2)), np.diff([*starts2, len(keys)]))]
        self.starts = [None, starts1, starts2]
        self.counts = np.add.reduceat(np.add.reduceat(counts, starts2), starts1)
        self.customers, self.tables = [None, None, counts], [None, None, None]
        self.seat_all(lambda level, customers: np.ones(len(customers)))

    def seat_all(self, draw: Callable[[int, np.ndarray], np.ndarray]) -> None:
        """Seat the customers of each level; their tables are the parent's customers."""
        for level in (2, 1, 0):
            self.tables[level] = draw(level, self.customers[level])
            if level:
                self.customers[level - 1] = np.add.reduceat(self.tables[level], self.starts[level])

    def new_table_weights(self, totals: Totals, level: int) -> np.ndarray:
        return (STRENGTHS[level] + DISCOUNTS[level] * totals.tables[level])[self.places[level]]

    def chances(self, totals: Totals) -> list[np.ndarray]:
        """Predictive probability of every key at every level, given the totals of this seating."""
        found: list[np.ndarray] = []
        for level in range(3):
            parent = found[-1][self.parents[level]] if level else 1 / (totals.words + 1)
            own = self.customers[level] - DISCOUNTS[level] * self.tables[level]
            everybody = (STRENGTHS[level] + totals.customers[level])[self.places[level]]
            found.append((own + self.new_table_weights(totals, level) * parent) / everybody)
        return found

    def gibbs_pass(self, totals: Totals) -> None:
        chances = self.chances(totals)

        def draw(level: int, customers: np.ndarray) -> np.ndarray:
            parent = chances[level - 1][self.parents[level]] if level else 1 / (totals.words + 1)
            return seat(customers, self.new_table_weights(totals, level) * parent, DISCOUNTS[level], self.random)

        self.seat_all(draw)

    def sums(self) -> list[np.ndarray]:
        """Tables in each restaurant, from this bucket."""
        return [np.bincount(place, tables, size) for place, tables, size in
                zip(self.places, self.tables, (1, CLASSES, CONTEXTS))]


def fit_totals(counts: DataFrame, passes: int = 6) -> list[Totals]:
    """The restaurants' totals at the start and after each Gibbs pass over all words.

    Every pass is a job that repeats the earlier ones from their seeds.  Only one number
    per restaurant and pass reaches the driver.
    """
    sizes = (1, CLASSES, CONTEXTS, CONTEXTS)
    history: list[Totals] = []
    for _ in range(passes + 1):
        def run(batches: Iterator[pa.RecordBatch], known: tuple[Totals, ...] = tuple(history)) -> Iterator[pa.RecordBatch]:
            for keys, numbers, bucket in bucket_rows(batches):
                seating = Seating(keys, numbers, bucket)
                for totals in known:
                    seating.gibbs_pass(totals)
                sums = [*seating.sums(), np.bincount(seating.places[2], numbers, CONTEXTS)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.arange(4, dtype=np.int32), sizes)),
                     pa.array(np.concatenate([np.arange(size, dtype=np.int32) for size in sizes])),
                     pa.array(np.concatenate(sums).astype(np.float64))], names=["level", "place", "value"])

        sums = [np.zeros(size) for size in sizes]
        rows = counts.mapInArrow(run, "level int, place int, value double").where("value > 0")
        for level, place, value in rows.groupBy("level", "place").agg(F.sum("value")).collect():
            sums[level][place] = value
        *tables, seated = sums
        customers = (np.full(1, tables[1].sum()), tables[2].reshape(CLASSES, CLASSES).sum(axis=1), seated)
        words = history[0].words if history else int(tables[0][0])
        history.append(Totals(int(seated.sum()), words, customers, tuple(tables)))
    return history


def bucket_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    for batch in batches:
        for bucket, keys, counts in zip(batch.column("bucket"), batch.column("keys"), batch.column("counts")):
            if len(keys.as_buffer()):
                yield unpacked(keys, np.uint64), unpacked(counts, np.uint64).astype(np.int64), bucket.as_py()


def found_in(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted key among sorted ones, and whether it is there."""
    if not len(ordered):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return place, ordered[place] == wanted


class Predictor:
    """Probabilities of one bucket's words, averaged over the last ``kept`` seatings."""

    def __init__(self, history: list[Totals], kept: int, seating: Seating | None = None):
        self.seating, self.samples = seating, []
        for turn, totals in enumerate(history):
            if turn >= len(history) - kept:
                self.samples.append((totals, seating.chances(totals) if seating else None))
            if seating and turn < len(history) - 1:
                seating.gibbs_pass(totals)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability and training count of each key; unseen ones fall back to the parent."""
        contexts = (keys & np.uint64(CONTEXTS - 1)).astype(np.int64)
        places = [np.zeros(len(keys), np.int64), contexts >> CLASS_BITS, contexts]
        found = [found_in(ordered, keys >> np.uint64(shift)) for ordered, shift in
                 zip(self.seating.keys, (CONTEXT_BITS, CLASS_BITS, 0))] if self.seating else []
        mean, count = np.zeros(len(keys)), np.zeros(len(keys))
        for totals, chances in self.samples:
            chance = np.full(len(keys), 1 / (totals.words + 1))
            for level in range(3):
                chance *= totals.share_of_parent(level)[places[level]]
                if found:
                    place, there = found[level]
                    chance[there] = chances[level][place[there]]
            mean += chance / len(self.samples)
        if found:
            place, there = found[0]
            count[there] = self.seating.counts[place[there]]
        return mean, count


def score_texts(docs: DataFrame, training: DataFrame, passes: int = 6, kept: int = 3) -> DataFrame:
    """Learn from ``training`` and score every text of ``docs``.

    Needs ``text``; other columns of ``docs`` are returned beside ``n_tokens`` (with the
    end), ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score``
    (log10 probability under smoothed single-word counts) and ``score`` (under the
    model).  A null text is empty and has only its end.  Columns of ``docs`` with one of
    these names give way to the new ones.
    """
    volume = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = min(MOST_BUCKETS, volume // BUCKET_BYTES + 4)
    counts = count_words(training, buckets)
    history = fit_totals(counts, passes)
    totals = history[-1]
    names = [name for name in docs.columns if name.lower() not in ("text", *RESULTS)]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, (rows, sizes, keys) in enumerate(chunks(batches)):
            owners = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)
            order = np.argsort(keys)
            keys, owners = keys[order], owners[order]
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema) as stream:
                stream.write_table(rows)
            head = (sink.getvalue().to_pybytes(), sizes.tobytes())
            for bucket, part in bucket_slices(keys, buckets):
                starts = runs(keys[part])
                repeats = np.diff(np.concatenate((starts, [part.stop - part.start]))).astype(np.uint32)
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([bucket], pa.int32()), "keys": [keys[part][starts].tobytes()],
                    "counts": [repeats.tobytes()], "chunk": [task << 32 | number], "owners": [owners[part].tobytes()],
                    "size": pa.array([len(sizes)], pa.int32()), "rows": pa.array([head[0]], pa.binary()), "tokens": pa.array([head[1]], pa.binary())})
                head = (None, None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, predictor = -1, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                bucket, keys = row["bucket"].as_py(), unpacked(row["keys"], np.uint64)
                if bucket != at:
                    at, predictor = bucket, None
                if not row["chunk"].is_valid:
                    if len(keys):
                        numbers = unpacked(row["counts"], np.uint64).astype(np.int64)
                        predictor = Predictor(history, kept, Seating(keys, numbers, bucket))
                    continue
                predictor = predictor or Predictor(history, kept)
                chance, count = predictor.look_up(keys)
                repeats, owners = unpacked(row["counts"], np.uint32), unpacked(row["owners"], np.uint16)
                sums = [np.bincount(owners, np.repeat(value, repeats), row["size"].as_py()).tobytes()
                        for value in (np.log10(chance), np.log10(count + BASE_COUNT), (count > 0).astype(np.float64))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["chunk"].as_py()], pa.int64()), *[pa.array([s], pa.binary()) for s in sums],
                     pa.array([row["rows"].as_py()], pa.binary()), pa.array([row["tokens"].as_py()], pa.binary())],
                    names=["chunk", "score", "base", "known", "rows", "tokens"])

    def add_up(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, rows, sizes = [0.0, 0.0, 0.0], None, None
        for batch in batches:
            for i in range(batch.num_rows):
                sums = [s + unpacked(batch.column(name)[i], np.float64) for s, name in zip(sums, ("score", "base", "known"))]
                if batch.column("rows")[i].is_valid:
                    rows = pa.ipc.open_stream(batch.column("rows")[i].as_py()).read_all()
                    sizes = unpacked(batch.column("tokens")[i], np.int64)
        base = sums[1] - sizes * np.log10(totals.tokens + BASE_COUNT * (totals.words + 1))
        results = [sizes, sums[2].astype(np.int64), np.full(len(sizes), totals.tokens), base, sums[0]]
        table = rows.combine_chunks()
        for name, value in zip(RESULTS, results):
            table = table.append_column(name, pa.array(value))
        yield from table.to_batches()

    types = "bucket int, keys binary, counts binary, chunk long, owners binary, size int, rows binary, tokens binary"
    parts = docs.select(*names, "text").mapInArrow(split, types)
    # A bucket's counts have no chunk and come before its texts.
    scored = (parts.unionByName(counts, allowMissingColumns=True).repartition("bucket")
              .sortWithinPartitions("bucket", F.col("chunk").asc_nulls_first())
              .mapInArrow(score, "chunk long, score binary, base binary, known binary, rows binary, tokens binary"))
    kept_columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*names).schema)
    return scored.groupBy("chunk").applyInArrow(
        add_up, f"{kept_columns}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them.

    A document is held out if the CRC-32 of its id, as text, is divisible by 10, or if
    it has no id.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True))
    docs = documents(spark, folder).select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, docs.where("NOT held_out"))
