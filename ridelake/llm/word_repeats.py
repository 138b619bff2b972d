"""Periodic runs: stretches of a text in which the same words come again and again.

A run is a stretch of words that repeats with some period at least four times and can't be
made longer.  Shift it by one period and it matches itself: these two places are a
maximal pair, equal for as long as the run less one period, with different words before
and after.  So texts are searched for maximal pairs whose places are close enough.

The places are sorted by what follows them, which puts equal beginnings side by side.
Neighbours are then joined into intervals, those with the longest common beginning first
(an LCP-interval tree, bottom up).  Every interval lists its places by the word on their
left, and whenever two intervals join, places of the smaller one look for close partners
with another left word.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.text import scramble, slices, texts_of, window_hashes

TIMES = 4
LEAST_WORDS = 6
# Any run contains two equal stretches of so many words, one period apart.
LEAST_SHARED = min(max(LEAST_WORDS - period, (TIMES - 1) * period) for period in range(1, LEAST_WORDS))


class Places:
    """Places with a common beginning, in order, by the word on their left."""

    __slots__ = ("low", "high", "size", "by_left")

    def __init__(self, rank: int, place: int, left: int):
        self.low = self.high = rank
        self.size = 1
        self.by_left = {left: [place]}


def sorted_places(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places by the words that follow, and the words that each shares with the one before it.

    The last word must be unique.  Ranks by 1, 2, 4, ... words are kept: they also tell how
    far two neighbours agree.
    """
    ranks, width = [np.unique(words, return_inverse=True)[1]], 1
    while ranks[-1].max() + 1 < len(words):
        behind = np.zeros(len(words), np.int64)
        behind[:-width] = ranks[-1][width:] + 1
        ranks.append(np.unique(ranks[-1] * (len(words) + 1) + behind, return_inverse=True)[1])
        width *= 2
    order = np.argsort(ranks[-1])
    shared = np.zeros(len(words), np.int64)
    left, right = order[:-1].copy(), order[1:].copy()
    for rank in reversed(ranks):
        same = np.flatnonzero(rank[left] == rank[right])
        left[same] += width
        right[same] += width
        shared[1 + same] += width
        width //= 2
    return order, shared


def close_pairs(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Maximal pairs that overlap enough for a run: first place, second place, words they share.

    Partners are looked up by distance or by left word, whichever are fewer.  Of the
    places with one left word the nearest on each side are enough, as a run's own period
    is the distance to the nearest place.
    """
    order, shared = sorted_places(words)
    lefts = np.concatenate(([-1], words[:-1])).tolist()
    places = order.tolist()
    ends: dict[int, Places] = {}
    holder: dict[int, Places] = {}
    wanted = np.flatnonzero(shared >= LEAST_SHARED)
    wanted = wanted[np.argsort(-shared[wanted], kind="stable")]
    for rank, length in zip(wanted.tolist(), shared[wanted].tolist()):
        groups = []
        for at in (rank - 1, rank):
            if at not in ends:
                place = places[at]
                ends[at] = holder[place] = Places(at, place, lefts[place])
            groups.append(ends[at])
        small, large = sorted(groups, key=lambda group: group.size)
        reach = length // (TIMES - 1)
        for left, own in small.by_left.items():
            for place in own:
                if reach <= len(large.by_left):
                    partners = [other for distance in range(1, reach + 1) for other in (place - distance, place + distance)
                                if holder.get(other) is large and lefts[other] != left]
                else:
                    partners = []
                    for other_left, others in large.by_left.items():
                        if other_left != left:
                            at = bisect_left(others, place)
                            partners += [other for other in others[max(0, at - 1):at + 1] if abs(other - place) <= reach]
                for other in partners:
                    yield min(place, other), max(place, other), length
        for left, own in small.by_left.items():
            known = large.by_left.setdefault(left, [])
            for place in own:
                insort(known, place)
                holder[place] = large
        large.size += small.size
        large.low, large.high = min(small.low, large.low), max(small.high, large.high)
        ends[large.low] = ends[large.high] = large


def runs_of(words: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of every run, by start and period.

    The last word must be unique.
    """
    periods: dict[tuple[int, int], int] = {}
    for first, second, shared in close_pairs(words):
        period = second - first
        if shared + period >= LEAST_WORDS:
            run = first, shared + period
            periods[run] = min(period, periods.get(run, period))
    found = sorted((start, period, length) for (start, length), period in periods.items())
    return np.array(found, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as its words.

    Only texts in which some five words come twice are searched, all of them at once: a
    mark of its own behind each text keeps runs inside it.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    words = pa.array([word for text in texts for word in text], pa.binary()).dictionary_encode()
    ids, marks = words.indices.to_numpy().astype(np.int64), len(words.dictionary) + np.arange(len(texts))
    ids = np.insert(ids, np.cumsum(sizes), marks)
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    stretches = window_hashes(ids.view(np.uint64), LEAST_SHARED)
    keys = stretches ^ scramble(owner[:len(stretches)].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    twice = np.zeros(len(texts), bool)
    twice[owner[order[1:][keys[order[1:]] == keys[order[:-1]]]]] = True
    found = [np.empty((0, 3), np.int64)] * len(texts)
    chosen = np.flatnonzero(twice)
    if len(chosen):
        runs = runs_of(ids[twice[owner]])
        starts = np.concatenate(([0], np.cumsum(sizes[chosen] + 1)))
        cuts = np.searchsorted(runs[:, 0], starts)
        for k, text in enumerate(chosen.tolist()):
            found[text] = runs[cuts[k]:cuts[k + 1]] - [starts[k], 0, 0]
    return found


def kept_words(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single spaces, of every run only the first period."""
    if not len(runs):
        return b" ".join(words)
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[place] for place in np.flatnonzero(np.cumsum(dropped)[:-1] == 0).tolist()])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text and cut each to its first period.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``, ``runs``
    (start, length and smallest period in words, by start and period) and ``collapsed``,
    the words that stay, joined by single spaces.  A null, empty or blank text has no runs
    and collapses to an empty one.  Texts are searched whole, however long.  Repeated rows
    and null ids are returned as they come; an empty table gives no rows.
    """
    rows = docs.select("doc_id", "text")
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text.split() for text in texts_of(batch.column("text"))]
            found = runs_of_texts(texts)
            ends = np.cumsum([0, *map(len, found)])
            values = pa.StructArray.from_arrays([pa.array(column) for column in np.concatenate(found).T], fields=list(run))
            columns = [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values),
                       pa.array(map(kept_words, texts, found), pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])

    return rows.mapInArrow(search, f"doc_id {dict(rows.dtypes)['doc_id']}, "
                           "runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs of equal length the first counts, then the one with the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run.length, -run.start, -run.period)))
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return (collapse_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    (-F.col("longest.col2")).alias("start"), F.col("longest.length").alias("length"),
                    (-F.col("longest.col3")).alias("period"),
                    F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
                    F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
