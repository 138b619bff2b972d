"""The word model: exact counts, proper probabilities and better guesses on new texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ridelake.llm import word_model
from ridelake.llm.text import documents


def tokens_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "\n"]


def expected(rows: list[tuple]) -> list[tuple]:
    """(id, held out, tokens, known tokens, training tokens, base score) of every document."""
    out = lambda i: i is None or zlib.crc32(str(i).encode()) % 10 == 0
    counts = Counter(token for i, text in rows if not out(i) for token in tokens_of(text))
    every = sum(counts.values())
    floor = math.log10(every + 0.1 * (len(counts) + 1))
    result = []
    for i, text in rows:
        tokens = tokens_of(text)
        score = sum(math.log10(counts[t] + 0.1) - floor for t in tokens)
        result.append((i, out(i), len(tokens), sum(t in counts for t in tokens), every, round(score, 5)))
    return sorted(result, key=repr)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_counts_and_scores_of_stored_documents(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = word_model.score_report(spark, tables).collect()
    rows = [tuple(r) for r in documents(spark, tables).select("doc_id", "text").collect()]
    assert sorted(((*tuple(r)[:5], round(r.base_score, 5)) for r in got), key=repr) == expected(rows)
    new = [r for r in got if r.held_out]
    assert all(r.score < 0 for r in got)
    assert sum(r.score for r in new) > sum(r.base_score for r in new)


def test_probabilities_add_up_to_one(spark):
    """Made-up texts in which the next word depends on the last letters of the one before."""
    rng = random.Random(14)
    follow = {"ab": ["cd", "xcd"], "cd": ["ab", "yab", "zz"], "zz": ["ab"]}

    def text() -> str:
        words = ["ab"]
        while len(words) < 60:
            words.append(rng.choice(follow[words[-1][-2:]]))
        return " ".join(words)

    docs = spark.createDataFrame([(text(),) for _ in range(200)], "text string")
    counts = word_model.count_words(docs, 4)
    history = word_model.fit_totals(counts, 5)
    totals = history[-1]
    rows = counts.collect()
    known = np.unique(np.concatenate([np.frombuffer(r["keys"], np.uint64) for r in rows]) >> np.uint64(12))
    assert totals.words == len(known) == 6 and totals.tokens == 200 * 61
    contexts = word_model.token_keys(b"ab cd zz q") & np.uint64(4095)
    sums = np.zeros(len(contexts))
    for r in rows:
        keys, numbers = np.frombuffer(r["keys"], np.uint64), np.frombuffer(r["counts"], np.int64)
        predictor = word_model.Predictor(history, 3, word_model.Seating(keys, numbers, r.bucket))
        for word in np.unique(keys >> np.uint64(12)):
            sums += predictor.look_up(word << np.uint64(12) | contexts)[0]
    unknown = word_model.Predictor(history, 3).look_up(contexts)[0]
    assert np.allclose(sums + unknown, 1, atol=1e-9)


def test_seating_follows_the_restaurant_process():
    rng = np.random.default_rng(2)
    for customers, weight, discount in ((10, 2.0, 0.5), (3000, 5.0, 0.7)):
        slow = []
        for _ in range(150):
            tables = 1
            for seated in range(1, customers):
                tables += rng.random() < weight / (weight + seated - discount * tables)
            slow.append(tables)
        quick = word_model.seat(np.full(3000, customers), np.full(3000, weight), discount, rng)
        assert abs(np.mean(quick) - np.mean(slow)) < 4 * np.std(slow) / 150 ** 0.5 + 0.05 * np.mean(slow)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert word_model.score_texts(docs, docs).collect() == []
    some = spark.createDataFrame([(1, "a b", "x"), (2, None, "y")], "doc_id long, text string, score_name string")
    got = word_model.score_texts(some, docs).collect()
    assert sorted((r.doc_id, r.score_name, r.n_tokens, r.n_known, r.train_tokens) for r in got) == [(1, "x", 3, 0, 0), (2, "y", 1, 0, 0)]


def test_columns_named_like_the_results(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 7)], "doc_id long, text string, score string, N_TOKENS int")
    got = word_model.score_texts(docs, docs).collect()
    assert [(r.doc_id, r.n_tokens, r.score < 0) for r in got] == [(1, 3, True)]
