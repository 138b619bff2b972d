"""Shared lines against exact counts of all lines."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ridelake.llm import shared_lines
from ridelake.llm.text import documents

SPACES = "\x20\x09\x0a\x0b\x0c\x0d"


def key_of(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def expected(rows: list[tuple]) -> list[tuple]:
    """(id, lines, dropped lines, remaining text) of every document."""
    holders: dict[str, set] = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key := key_of(line)) >= 40:
                holders.setdefault(key, set()).add(-1 if doc_id is None else doc_id)
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        own = -1 if doc_id is None else doc_id
        kept = [line for line in lines
                if len(held := holders.get(key_of(line), ())) < 5 or max(held) == own]
        result.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result, key=repr)


def cut(docs) -> list[tuple]:
    return sorted((tuple(r) for r in shared_lines.drop_shared_lines(docs).collect()), key=repr)


def test_made_up_documents(spark):
    rng = random.Random(8)
    lines = ["é" * 39, "é" * 40, "x" * 39, "Y" * 40, "\x1f" + "z" * 39, "", "short", "a b " * 15, "w" * 500]
    rows = [(i, "\n".join(rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str])(rng.choice(lines)) + rng.choice(["", "\r"])
                          for _ in range(rng.randrange(5)))) for i in range(40)]
    rows += [(None, "Y" * 40), (None, None), (3, "Y" * 40), (3, "Y" * 40), (90, None), (91, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lost string").repartition(5)
    assert cut(docs) == expected(rows)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stored_documents(spark, request, folder):
    docs = documents(spark, request.getfixturevalue(folder))
    assert cut(docs) == expected([tuple(r) for r in docs.select("doc_id", "text").collect()])


def test_empty_table(spark):
    assert cut(spark.createDataFrame([], "doc_id long, text string")) == []


def test_filters_never_miss_a_repeat():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**63, (3000, 2), np.uint64)
    filters = shared_lines.RepeatFilter(1 << 15)
    for part in (keys[:2000], keys[1500:], keys[:10], keys[:10]):
        filters.add(part)
    places = shared_lines.RepeatFilter.places(keys, filters.bits)
    assert filters.holds(filters.again, places)[[*range(10), *range(1500, 2000)]].all()
    assert filters.holds(filters.once, places).all()
