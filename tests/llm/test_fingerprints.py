"""Fingerprint groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from ridelake.llm import fingerprints
from ridelake.llm.text import documents

SCHEMA = "doc_id long, text string, fingerprint string, component_id int"


def fingerprint_by_hand(text: str | None) -> int:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    size = min(3, len(words))
    runs = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_by_hand(rows: list[tuple[int | None, int]]) -> list[tuple]:
    """(id, fingerprint, smallest id reached) of every row."""
    values = sorted({value for _, value in rows})
    group = {value: value for value in values}

    def root(value: int) -> int:
        while group[value] != value:
            value = group[value]
        return value

    for i, left in enumerate(values):
        for right in values[:i]:
            if (left ^ right).bit_count() <= 2:
                group[root(left)] = root(right)
    smallest: dict[int, int] = {}
    for doc_id, value in rows:
        if doc_id is not None:
            smallest[root(value)] = min(doc_id, smallest.get(root(value), doc_id))
    return sorted(((doc_id, value, smallest.get(root(value))) for doc_id, value in rows), key=repr)


def marked(frame) -> list[tuple]:
    rows = fingerprints.mark_close_fingerprints(frame).collect()
    return sorted(((r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in rows), key=repr)


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: small edits of one text, copies, short, blank and null ones."""
    rng = random.Random(5)
    base = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(150):
        words = list(base)
        words[rng.randrange(400)] = f"edit{i}"
        rows.append((900 - i, " ".join(words)))
    rows += [(i, rows[0][1].upper()) for i in range(1000, 1030)]
    return rows + [(3, None), (2, ""), (4, " \t\n"), (None, None), (None, "only text without an id"), (5, "one"), (6, "One two"),
                   (6, "One two"), (7, "Été\x1fété a"), (8, "été\x1fété A"), (9, "long " * 200_000)]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = made_up_texts()
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    assert marked(frame) == groups_by_hand([(doc_id, fingerprint_by_hand(text)) for doc_id, text in rows])


@pytest.mark.parametrize("crowded", [2, 10_000])
def test_crowded_and_other_index_entries_give_the_same_groups(spark, monkeypatch, crowded):
    monkeypatch.setattr(fingerprints, "CROWDED", crowded)
    rng = random.Random(6)
    values = {rng.getrandbits(64) for _ in range(20)}
    for _ in range(600):
        values.add(rng.choice(sorted(values)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    signed = lambda value: value - (value >> 63 << 64)
    links = fingerprints.close_links(spark.createDataFrame([(signed(v),) for v in values], "fingerprint long"))
    found = [(link.a % 2 ** 64, link.b % 2 ** 64) for link in links.collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in found)
    groups = {row.node: row.component for row in fingerprints.connected_components(links).collect()}
    ids = {value: i for i, value in enumerate(sorted(values))}
    expected = {value: least for _, value, least in groups_by_hand([(i, value) for value, i in ids.items()])}
    in_group = lambda names: sorted(sorted(ids[v] for v in values if names(v) == name) for name in {names(v) for v in values})
    assert in_group(lambda v: groups.get(signed(v), signed(v))) == in_group(expected.get)


def test_tables_with_odd_rows(spark, odd_dir):
    rows = documents(spark, odd_dir).select("doc_id", "text").collect()
    expected = groups_by_hand([(r.doc_id, fingerprint_by_hand(r.text)) for r in rows])
    assert marked(documents(spark, odd_dir)) == expected


def test_empty_table(spark):
    assert marked(spark.createDataFrame([], SCHEMA)) == []


def test_no_table_is_sent_through_the_driver(spark):
    """With broadcasts of a few bytes at most, any broadcast table would fail the job."""
    rows = [(i, f"some words that texts share {i % 40}") for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "8")
    try:
        found = marked(frame)
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert found == groups_by_hand([(doc_id, fingerprint_by_hand(text)) for doc_id, text in rows])
