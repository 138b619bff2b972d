"""Rule statistics against plain counts, and the forest on labelled texts it has not seen."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ridelake.llm import quality_forest
from ridelake.llm.text import documents
from ridelake.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def expected(text: str | None) -> tuple:
    """Words, their characters, symbols, repeated lines, repeated words and the fixed verdict."""
    text = text or ""
    words, lines = re.findall(WORD, text), text.split("\n")
    seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for k in range(8)}
    again = sum(bool(re.search(WORD, line)) and line in lines[:i] for i, line in enumerate(lines))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def counted(rows) -> list[str]:
    return sorted(repr((r.doc_id, *(r[c] for c in quality_forest.COUNTS), r.base_failed)) for r in rows)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stored_documents(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = quality_forest.quality_report(spark, tables).collect()
    assert counted(rows) == sorted(repr((d.doc_id, *expected(d.text))) for d in documents(spark, tables).collect())
    assert not any(r.kept for r in rows if r.base_failed)


def test_made_up_texts(spark):
    rng = random.Random(15)
    parts = ["a b c d e f g h\n", "x\n", "\n", " ", "\t|", "\x1f", "é#", "w1 w2 w3 w4 w5 w6 w7 w8 ", "zz ", "\r\n"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(25))), "p", 1) for i in range(800)]
    rows += [(None, None, "p", 1), (3, "", "p", 1), (4, "same words " * 9000, "p", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, document string, n_words int")
    statistics = quality_forest.rule_statistics(docs).withColumn("base_failed", quality_forest.base_failed())
    assert counted(statistics.collect()) == sorted(repr((i, *expected(t))) for i, t, *_ in rows)
    unlabelled = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality_forest.keep_good_documents(docs, unlabelled)
    assert kept.columns == docs.columns
    assert sorted(map(repr, kept.collect())) == sorted(repr(r) for r in docs.collect() if not expected(r.text)[5])


def test_verdicts_on_labels_that_the_model_has_not_seen(spark, small_dir):
    tables = small_dir.replace("sf0.001", "sf0.01")
    docs, labels = documents(spark, tables), read_table(spark, tables, "labels")
    known, hidden = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")
    kept = quality_forest.keep_good_documents(docs, known).select("doc_id")
    passed = [r.doc_id for r in quality_forest.rule_statistics(docs).where(~quality_forest.base_failed()).collect()]
    truth = {r.doc_id: r.quality for r in hidden.collect() if r.doc_id in set(passed)}
    kept_ids = {r.doc_id for r in kept.collect()}
    right = sum((i in kept_ids) == (quality == 1) for i, quality in truth.items())
    assert right >= 0.97 * len(truth)
    assert all(i in kept_ids for i, quality in truth.items() if quality == 1)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality_forest.keep_good_documents(docs, spark.createDataFrame([], "doc_id long, quality int")).collect() == []
