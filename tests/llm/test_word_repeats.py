"""Periodic runs against a search over all periods."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from ridelake.llm import word_repeats
from ridelake.llm.text import documents

SCHEMA = "doc_id long, text string, runs string, collapsed long"


def runs_by_hand(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run: for each period, stretches that equal themselves when shifted."""
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i + period - start >= max(6, 4 * period):
                    runs.setdefault((start, i + period - start), period)
                start = None
    return sorted(((start, length, period) for (start, length), period in runs.items()), key=lambda r: (r[0], r[2]))


def report_by_hand(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = runs_by_hand(words)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return (doc_id, len(runs), start, length, period, 1000 * length // period if runs else None,
            digest("".join(f"{a},{b},{c}\n" for a, b, c in runs)),
            digest(" ".join(word for i, word in enumerate(words) if i not in dropped)))


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(4)
    texts = []
    for _ in range(400):
        words: list[str] = []
        while len(words) < rng.choice([0, 5, 20, 80]):
            some = rng.choices("ab" if rng.random() < 0.5 else "abcdefgh", k=rng.randrange(1, 7))
            words += (some * rng.choice([1, 1, 3, 4, 5, 9]))[:rng.randrange(1, 50)]
        texts.append(words)
    found = word_repeats.runs_of_texts([[word.encode() for word in words] for words in texts])
    assert [[tuple(run) for run in runs.tolist()] for runs in found] == list(map(runs_by_hand, texts))
    assert sum(map(len, found)) > 100


@pytest.mark.parametrize("words", [["a"] * 30_000, ["a", "b"] * 15_000, [f"w{i % 700}" for i in range(30_000)],
                                   [w for i in range(3_000) for w in (f"x{i}", "the", "same", "five", "plain", "words", f"y{i}")]])
def test_long_texts_stay_fast(words):
    runs = word_repeats.runs_of_texts([[word.encode() for word in words]])[0]
    period = len(set(words))
    assert runs.tolist() == ([[0, len(words), period]] if period < 1_000 else [])


def test_report_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "no run here"), (4, "no run here"), (None, "x " * 6), (5, "a b " * 4 + "c"),
            (6, "é\x1f " * 7), (7, "a " * 9 + "b " * 9), (8, "w " * 100_000)]
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    report = word_repeats.run_report(frame)
    found = sorted(map(tuple, report.where("doc_id IS NULL OR doc_id < 8").collect()), key=repr)
    assert found == sorted((report_by_hand(*row) for row in rows[:-1]), key=repr)
    assert report.where("doc_id = 8").first()[:6] == (8, 1, 0, 100_000, 1, 100_000_000)
    assert word_repeats.run_report(frame.limit(0)).collect() == []


def test_tables_with_odd_rows(spark, odd_dir):
    docs = documents(spark, odd_dir).where("length(text) < 20000")
    rows = [report_by_hand(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, word_repeats.run_report(docs).collect()), key=repr) == sorted(rows, key=repr)


def test_collapsed_text_keeps_the_first_period(spark):
    row = word_repeats.collapse_runs(spark.createDataFrame([(1, "say it now " + "ha ho " * 5 + "end")], "doc_id long, text string")).first()
    assert (row.collapsed, [tuple(run) for run in row.runs]) == ("say it now ha ho end", [(3, 10, 2)])
    assert np.array_equal(word_repeats.runs_of_texts([[]])[0], np.empty((0, 3)))
