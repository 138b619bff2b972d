"""Near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from ridelake.llm import near_copies
from ridelake.llm.text import documents


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def runs_of(text: str | None) -> set[tuple[str, ...]]:
    words = words_of(text)
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def groups_by_brute_force(rows: list[tuple[int | None, str | None]], percent: int = 85) -> list[tuple]:
    """(id, set size, smallest id reached) of every row."""
    sets = [runs_of(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    holders: dict[tuple, list[int]] = {}
    for i, found in enumerate(sets):
        shared: dict[int, int] = {}
        for run in found:
            for j in holders.setdefault(run, []):
                shared[j] = shared.get(j, 0) + 1
            holders[run].append(i)
        for j, count in shared.items():
            if 100 * count >= percent * (len(found) + len(sets[j]) - count):
                parent[root(i)] = root(j)
    smallest: dict[int, int] = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[root(i)] = min(doc_id, smallest.get(root(i), doc_id))
    return [(doc_id, len(sets[i]), smallest.get(root(i))) for i, (doc_id, _) in enumerate(rows)]


def marked(docs, **options) -> list[tuple]:
    rows = near_copies.mark_near_copies(docs, **options).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return sorted((tuple(r)[:3] for r in rows), key=repr)


def made_up_rows() -> list[tuple[int | None, str | None]]:
    """Made-up texts: chains of edits, groups of copies, short, blank and null texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefg", k=4))
    rows: list[tuple[int | None, str | None]] = []
    for size in (1, 4, 5, 9, 10, 30, 120, 900):
        words = [word() for _ in range(size)]
        for _ in range(12):
            rows.append((len(rows), " ".join(words)))
            words = list(words)
            words[rng.randrange(size)] = word()
    rows += [(500 + i, rows[60][1].upper()) for i in range(40)]
    rows += [(600, None), (601, ""), (602, " \n\t "), (None, rows[3][1]), (None, None), (7, rows[3][1]),
             (7, "another text under a repeated id"), (7, "another text under a repeated id"),
             (603, "Été été\x1f \x1c x"), (604, "été été\x1f \x1c X")]
    return rows


def test_groups_of_made_up_texts(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, node string, band int")
    assert marked(docs.repartition(3)) == sorted(groups_by_brute_force(rows), key=repr)


def test_groups_of_a_lower_similarity(spark):
    """Made-up texts; the last two share 4 of 5 runs, the fewest that make 80%."""
    rows = made_up_rows() + [(700, "k l m n o p q r"), (701, "k l m n o p q r s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = sorted(groups_by_brute_force(rows, 80), key=repr)
    assert expected != sorted(groups_by_brute_force(rows), key=repr)
    assert (701, 5, 700) in expected
    assert marked(docs, percent=80) == expected


def test_pipeline_drops_texts_that_are_80_percent_alike(spark):
    docs = spark.createDataFrame([(1, "k l m n o p q r"), (2, "k l m n o p q r s")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_copies(spark, docs, "").collect()] == [1]


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_SETS", 5)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert marked(docs) == sorted(groups_by_brute_force(rows), key=repr)


def test_one_document_of_each_group_stays(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, document string")
    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns
    stay = [r[:2] for r in left.collect()]
    assert len(stay) == len(set(stay))
    assert {i for i, _ in stay} == {c for _, _, c in groups_by_brute_force(rows)}


def test_empty_table(spark):
    assert marked(spark.createDataFrame([], "doc_id long, text string")) == []


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_groups_of_stored_documents(spark, request, folder):
    docs = documents(spark, request.getfixturevalue(folder))
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert marked(docs) == sorted(groups_by_brute_force(rows), key=repr)


def test_registers_estimate_the_similarity():
    rng = np.random.default_rng(1)
    for size in (8, 60, 2000):
        errors = []
        for _ in range(60):
            shared, own = rng.integers(0, 2**63, size, np.uint64), rng.integers(0, 2**63, size // 2, np.uint64)
            left, right = np.concatenate([shared, own[::2]]), np.concatenate([shared, own[1::2]])
            got = near_copies.estimated_similarity(near_copies.registers(left)[None], near_copies.registers(right)[None],
                                                   np.array([len(left)]), np.array([len(right)]))
            errors.append(got[0] - size / (size + size // 2))
        assert abs(np.mean(errors)) < 0.02
