"""The filter audit against filters applied one after the other."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from ridelake.llm import filter_audit
from ridelake.llm.text import documents
from ridelake.tables import read_table

SCHEMA = "doc_id long, text string, source string, failed string, range long"
LABELS = "doc_id long, quality int, toxic int"


def audit_by_hand(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    good = {doc_id for doc_id, quality, _ in labels if doc_id is not None and quality == 1}
    toxic = {doc_id for doc_id, _, bad in labels if doc_id is not None and bad == 1}
    smallest: dict[str, int] = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    parts: dict[str, list[tuple]] = {}
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {name for name, failed in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search(r"[#$%&*|]", text) is not None,
            "E": text in smallest and doc_id != smallest[text]}.items() if failed}
        parts.setdefault(source or "", []).append((doc_id, fails))
    found = []
    for part, docs in parts.items():
        steps, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                removed = [doc for doc in left if name in doc[1]]
                earlier = sum(name in fails for _, fails in docs) - len(removed)
                left = [doc for doc in left if name not in doc[1]]
                shapley[name] += len(removed)
                steps.append((name, (part, "".join(order), step, len(left), len(removed), earlier,
                                     sum(fails == {name} for _, fails in docs),
                                     sum(doc_id in good for doc_id, _ in removed), sum(doc_id in toxic for doc_id, _ in removed))))
        found += [(*row, shapley[name]) for name, row in steps]
    return sorted(found)


def made_up_rows() -> list[tuple]:
    """Made-up texts with common beginnings, copies in several sources, short, blank and null ones."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeé", k=4)) for _ in range(300)]
    start = " ".join(words[:80])
    rows = [(i, f"{start} {' '.join(rng.sample(words, rng.randrange(90)))}{rng.choice(['', ' $', ' LOUD WORDS ' * 9])}", rng.choice("xyz"))
            for i in range(80)]
    rows += [(200 - i, rows[rng.randrange(20)][1], rng.choice(["x", None, ""])) for i in range(60)]
    return rows + [(500, None, "x"), (501, "", None), (None, "", "y"), (None, start, "y"), (None, start, "y"), (7, rows[3][1], "z"),
                   (502, " \n", "x"), (503, start[:40], "x"), (504, start[:40] + "é", "x"), (505, "word " * 100_000, "x"), (505, "word " * 100_000, "x")]


def labels_of(rows: list[tuple]) -> list[tuple]:
    rng = random.Random(9)
    some = sorted({row[0] for row in rows if row[0] is not None and rng.random() < 0.5})
    return [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in some] + [(None, 1, 1), (9_999, 1, 1)]


@pytest.mark.parametrize("trie_bytes", [1 << 25, 3_000])
def test_audit_equals_filters_applied_in_turn(spark, monkeypatch, trie_bytes):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", trie_bytes)
    rows = made_up_rows()
    labels = labels_of(rows)
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    assert trie_bytes > 10_000 or len(filter_audit.range_starts(frame)) > 3
    found = filter_audit.audit_filters(frame, spark.createDataFrame(labels, LABELS)).collect()
    assert sorted(map(tuple, found)) == audit_by_hand(rows, labels)


def test_tables_with_odd_rows(spark, odd_dir):
    rows = [tuple(r) for r in documents(spark, odd_dir).select("doc_id", "text", "source").collect()]
    labels = [tuple(r) for r in read_table(spark, odd_dir, "labels").select("doc_id", "quality", "toxic").collect()]
    assert sorted(map(tuple, filter_audit.audit_report(spark, odd_dir).collect())) == audit_by_hand(rows, labels)


def test_empty_tables(spark):
    found = filter_audit.audit_filters(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS))
    assert found.collect() == [] and found.columns[:3] == ["part", "filter_order", "step"]
