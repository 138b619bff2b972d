"""Shards: the smallest capacity, atomic groups and gapless slots."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pytest

from ridelake.llm import shards
from ridelake.llm.text import documents


def test_capacity_is_the_least_of_all_contiguous_cuts():
    rng = random.Random(9)
    for _ in range(150):
        sizes, n = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))], rng.randrange(1, 5)
        best = min(max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cuts, len(sizes)]))
                   for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), n - 1))
        got = shards.cut_in_order(np.array(sizes), n)
        assert (np.diff(got) >= 0).all() and got.max() < n
        assert np.bincount(got, sizes).max() == best


def check(rows: list, texts: list[tuple], count: int) -> None:
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in rows) == sorted(
        (str(i), len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in texts)
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(0 <= s < count and sorted(found) == list(range(len(found))) for s, found in slots.items())
    together = {}
    for r in rows:
        assert together.setdefault((r.size, r.text_crc32), r.shard) == r.shard


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stored_documents(spark, request, folder):
    docs = documents(spark, request.getfixturevalue(folder))
    rows = shards.shard_documents(docs, 5).collect()
    check(rows, [tuple(r) for r in docs.select("doc_id", "text").collect()], 5)
    sums = np.bincount([r.shard for r in rows], [r.size for r in rows])
    assert sums.max() < 1.1 * sums.min()


def test_text_that_fills_most_of_the_table(spark, scratch):
    rows = [(i, "same text " * 40, "x") for i in range(500)] + [(i, f"text {i}", "x") for i in range(500, 900)]
    rows += [(None, None, "x"), (None, "", "x"), (1, "text 1", "x"), (1, "text 1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard_name string").repartition(6)
    got = shards.shard_documents(docs, 4).collect()
    check(got, [r[:2] for r in rows], 4)
    sums = sorted(np.bincount([r.shard for r in got], [r.size for r in got]))
    assert sums[3] == 500 * 416 and sums[2] < 1.05 * sums[0]
    shards.write_shards(docs, scratch, 4)
    written = spark.read.parquet(scratch)
    assert sorted(map(repr, written.drop("shard").collect())) == sorted(map(repr, docs.collect()))
    assert {r.doc_id: r.shard for r in written.collect()} == {r.doc_id: r.shard for r in got}


def test_columns_named_like_the_shards(spark, scratch):
    rows = [(i, f"text {i}", "g", -1) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group string, shard int")
    shards.write_shards(docs, scratch, 4)
    written = spark.read.parquet(scratch)
    assert sorted(map(tuple, written.select("doc_id", "text", "group").collect())) == [r[:3] for r in rows]
    assert {r.shard for r in written.collect()} == {0, 1, 2, 3}


def test_empty_table(spark):
    assert shards.shard_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
