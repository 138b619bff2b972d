"""Quality rules: counts over whole texts, fixed limits, then an isolation forest.

Every text gets a few rule statistics (word length, symbols, repeated lines and
passages, capitals, stuttering).  Texts that break a fixed limit are rejected at
once.  The others are scored by an isolation forest: trees of random splits in
which unusual statistics end in a leaf after few steps.  The score from which a
text is rejected is read off the labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.text import documents, extended, slices, texts_of, window_hashes
from ridelake.session import written
from ridelake.tables import read_table

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Plain words added to every text's features, so that few odd words don't condemn a short text.
EXTRA_WORDS, EXTRA_CHARS = 40, 200

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["word_length", "symbol_share", "punctuation_share", "capital_share", "stutter_share"]


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more in the text."""
    if len(words) <= window:
        return 0
    # The hashes never leave this text, so Python's own hash will do.
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    found = window_hashes(hashes, window)
    ordered = np.sort(found)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(found, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: bytes) -> tuple[float, ...]:
    """The counts of one text, then its features."""
    words = text.split()
    n_words = len(words)
    if not n_words:
        return (0,) * (len(COUNTS) + len(FEATURES))
    dense = text.translate(None, SPACES)

    def count(chars: bytes) -> int:
        return len(dense) - len(dense.translate(None, chars))

    word_chars = len(dense.decode("utf-8", "replace"))
    symbols = count(SYMBOLS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    stutters = sum(map(eq, words, words[1:]))
    return (n_words, word_chars, symbols, dup_lines, repeats,
            (word_chars + EXTRA_CHARS) / (n_words + EXTRA_WORDS), symbols / (word_chars + EXTRA_CHARS),
            count(PUNCTUATION) / (word_chars + EXTRA_CHARS), count(CAPITALS) / (word_chars + EXTRA_CHARS),
            stutters / (n_words + EXTRA_WORDS))


@dataclass
class IsolationForest:
    """Trees as flat arrays: one row per tree, one column per node of a full binary tree.

    ``feature`` is -1 in a leaf, where ``depth`` holds the expected path length:
    the steps taken plus those that the leaf's remaining rows would still need.
    """

    feature: np.ndarray
    split: np.ndarray
    depth: np.ndarray
    rows_per_tree: int

    @staticmethod
    def expected_path(rows: int) -> float:
        """Mean path length of an unsuccessful search among ``rows`` sorted values."""
        if rows <= 1:
            return 0.0
        return 2.0 * (np.log(rows - 1) + np.euler_gamma) - 2.0 * (rows - 1) / rows

    @classmethod
    def fit(cls, sample: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int,
            rows_per_tree: int, seed: int) -> IsolationForest:
        """Grow trees on ordinary rows, with splits anywhere between ``low`` and ``high``.

        Splits are drawn over the whole region that a node covers, not only over
        its rows, so that regions without ordinary rows are cut off after few
        steps even if such rows never show any spread in a feature.
        """
        random = np.random.default_rng(seed)
        rows_per_tree = min(rows_per_tree, len(sample))
        height = max(1, int(np.ceil(np.log2(max(rows_per_tree, 2)))))
        nodes = 2 ** (height + 1) - 1
        forest = cls(np.full((trees, nodes), -1), np.zeros((trees, nodes)),
                     np.zeros((trees, nodes)), rows_per_tree)
        usable = np.flatnonzero(high > low)
        for tree in range(trees):
            rows = sample[random.choice(len(sample), rows_per_tree, replace=False)]
            waiting = [(0, 0, rows, low, high)]
            while waiting:
                node, steps, rows, low_here, high_here = waiting.pop()
                if steps == height or len(rows) <= 1 or len(usable) == 0:
                    forest.depth[tree, node] = steps + cls.expected_path(len(rows))
                    continue
                feature = random.choice(usable)
                split = random.uniform(low_here[feature], high_here[feature])
                forest.feature[tree, node], forest.split[tree, node] = feature, split
                left = rows[:, feature] <= split
                below, above = high_here.copy(), low_here.copy()
                below[feature] = above[feature] = split
                waiting += [(2 * node + 1, steps + 1, rows[left], low_here, below),
                            (2 * node + 2, steps + 1, rows[~left], above, high_here)]
        return forest

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 (ordinary) to 1 (isolated at once)."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, split, depth in zip(self.feature, self.split, self.depth):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(len(feature) + 1)) - 1):
                at = feature[node]
                right = rows[every, np.maximum(at, 0)] > split[node]
                node = np.where(at < 0, node, 2 * node + 1 + right)
            total += depth[node]
        normal = max(self.expected_path(self.rows_per_tree), 1e-9)
        return 2.0 ** (-total / len(self.feature) / normal)


@dataclass
class QualityModel:
    """A forest and the score from which it rejects a text."""

    forest: IsolationForest | None
    threshold: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        if self.forest is None or not len(rows):
            return np.zeros(len(rows))
        return self.forest.score(rows)


def rule_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    keep: list[str] | None = None, model: QualityModel | None = None) -> DataFrame:
    """Counts and features of every text, beside the id and the columns in ``keep``.

    With a ``model`` its scores are added as ``anomaly`` in the same pass.

    A null text counts as an empty one, whose statistics are all 0.
    """
    keep = [id_column] + (keep or [])
    columns = [F.col(c) for c in keep]
    schema = extended(docs.select(*columns), **dict.fromkeys(COUNTS, "long"),
                      **dict.fromkeys(FEATURES, "double"), **({"anomaly": "double"} if model else {}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = np.array([measure(t) for t in texts_of(batch.column(len(keep)))], np.float64)
            rows = rows.reshape(-1, len(COUNTS) + len(FEATURES))
            arrays = [batch.column(i) for i in range(len(keep))]
            arrays += [pa.array(rows[:, i].astype(np.int64)) for i in range(len(COUNTS))]
            arrays += [pa.array(rows[:, i]) for i in range(len(COUNTS), rows.shape[1])]
            if model:
                arrays.append(pa.array(model.scores(rows[:, len(COUNTS):])))
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.select(*columns, F.col(text_column)).mapInArrow(run, schema)


def base_failed() -> F.Column:
    """Too few words, or too many of them in repeated passages."""
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return (F.col("n_words") < MIN_WORDS) | repeats


def with_scores(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add the column ``anomaly``: the model's score of each row."""
    schema = extended(statistics, anomaly="double")
    places = [statistics.columns.index(name) for name in FEATURES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in places])
            arrays = [*batch.columns, pa.array(model.scores(rows))]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return statistics.mapInArrow(run, schema)


def fit_quality(statistics: DataFrame, labels: DataFrame, sample_rows: int = 20_000,
                trees: int = 200, rows_per_tree: int = 256, false_alarm_cost: float = 10.0,
                seed: int = 7) -> QualityModel:
    """Grow the forest on labelled good texts and set its threshold on all labelled texts.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  The trees draw their
    rows from at most ``sample_rows`` good texts, chosen by a hash of the id.  The
    feature ranges and the threshold come from every labelled text.  Rejecting a
    good text counts as much as keeping ``false_alarm_cost`` bad ones.  Without
    labels of both kinds the model rejects nothing.
    """
    marks = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("good"))
    labelled = statistics.where(~base_failed()).join(marks, "doc_id").select("doc_id", "good", *FEATURES)
    ends = labelled.agg(F.min("good"), F.max("good"), *[F.min(c) for c in FEATURES],
                        *[F.max(c) for c in FEATURES]).first()
    if ends[0] is None or ends[0] == ends[1]:
        return QualityModel(None, 1.0)
    sample = (labelled.where("good = 1").orderBy(F.xxhash64("doc_id"), *FEATURES).limit(sample_rows)
              .select(*FEATURES).toPandas().to_numpy(np.float64))
    low, high = np.array(ends[2:], np.float64).reshape(2, -1)
    forest = IsolationForest.fit(sample, low, high, trees, rows_per_tree, seed)
    steps = 1000
    counts = (with_scores(labelled, QualityModel(forest, 1.0))
              .groupBy((F.col("anomaly") * steps).cast("int").alias("step"), "good").count().collect())
    good, bad = np.zeros(steps + 2), np.zeros(steps + 2)
    for step, is_good, count in counts:
        (good if is_good else bad)[step] += count
    # Cost of rejecting from each step on: bad texts below it, good texts from it on.
    cost = np.cumsum(bad) - bad + false_alarm_cost * np.cumsum(good[::-1])[::-1]
    best = np.flatnonzero(cost == cost.min())
    # Of equally good thresholds, one near the bad texts is safer for new good ones.
    return QualityModel(forest, float(best[0] + 3 * best[-1]) / 4 / steps)


def judge(scored: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to scored rule statistics."""
    return (scored
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < model.threshold)))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns.

    Needs ``doc_id`` and ``text``.  Texts that are null, empty or blank have no words
    and go.  Repeated rows are judged alike, each on its own.
    """
    model = fit_quality(written(rule_statistics(docs), "rule-statistics"), labels)
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return judge(rule_statistics(rows, keep=["document"], model=model), model).where("kept").select("document.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics and verdict for every document.

    One row per row of ``documents``: a null text has no words and fails.  Extra
    columns of the table are ignored.
    """
    statistics = written(rule_statistics(documents(spark, folder)), "rule-statistics")
    model = fit_quality(statistics, read_table(spark, folder, "labels"))
    return judge(with_scores(statistics, model), model).select("doc_id", *COUNTS, "base_failed", "kept", "anomaly")
