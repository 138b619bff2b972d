"""Private spans against plain regular expressions, and the trees on made-up secrets."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ridelake.llm import private_spans
from ridelake.llm.text import documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(rows: list[tuple]) -> list[tuple]:
    """(id, counts, hash of the strict spans) of every document."""
    result = []
    for doc_id, text in rows:
        spans = [(m.start(), i, m.end(), kind) for i, (kind, pattern) in enumerate(PATTERNS.items())
                 for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        counts = [sum(s[3] == kind for s in spans) for kind in PATTERNS]
        result.append((doc_id, *counts, hashlib.sha256(listed.encode()).hexdigest()))
    return sorted(result, key=repr)


def reported(spark, monkeypatch, docs) -> list:
    monkeypatch.setattr(private_spans, "documents", lambda *_: docs)
    return sorted(private_spans.private_report(spark, "").collect(), key=lambda r: repr(tuple(r)))


def test_made_up_texts_of_digits_and_signs(spark, monkeypatch):
    rng = random.Random(12)
    parts = ["a@b.co", "@", ".", "-", " ", "+", "(", ")", "1", "22", "256", "255", "1.2.3.4", "4539578763621486",
             "+1 (017) 555-7713", "é", "\U0001f600", "x", "_", "\n", "٣", "a", "%"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(40)))) for i in range(3000)]
    rows += [(None, "a@b.cc"), (None, None), (1, ""), (5, "1" * 50_000), (6, "a" * 50_000 + "@"), (7, "1 " * 30_000 + "@" * 9)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, kind string, row int").repartition(4)
    assert sorted((tuple(r)[:6] for r in reported(spark, monkeypatch, docs)), key=repr) == expected(rows)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stored_documents(spark, monkeypatch, request, folder):
    docs = documents(spark, request.getfixturevalue(folder)).select("doc_id", "text")
    got = reported(spark, monkeypatch, docs)
    assert sorted((tuple(r)[:6] for r in got), key=repr) == expected([tuple(r) for r in docs.collect()])


def test_trees_add_secrets_and_leave_plain_words_alone(spark):
    """The keys are made up; some stand behind a name, the others must be recognised by their form."""
    rng = random.Random(13)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    word = lambda: "".join(rng.choices("abcdefghij", k=24)) + rng.choice(["", "-2"])
    rows = [(i, f'so token = "{key()}" ends') for i in range(400)] + [(i, f"a {word()} b") for i in range(400, 800)]
    rows += [(900 + i, f'see "{key()}" here') for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = private_spans.find_private_spans(docs)
    texts = dict(rows)
    spans = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans] for r in found.collect()}
    assert all(40 in map(len, spans[i]) for i in [*range(400), *range(900, 920)])
    assert not any(spans[i] for i in range(400, 800))
    hidden = (found.where("doc_id = 900").withColumnRenamed("doc_id", "id").join(docs, docs.doc_id == 900)
              .select(private_spans.redacted("text", "spans")).first()[0])
    assert hidden == 'see "<secret>" here'


def test_a_rare_kind_and_copies_in_a_bounded_sample(spark):
    """Made-up keys, words and numbers: three phone numbers among thousands of other candidates."""
    rng = random.Random(14)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    word = lambda: "".join(rng.choices("abcdefghij", k=24)) + "-2"
    rows = [("secret", 1.0, key()) for _ in range(2000)] + [("secret", 0.0, word()) for _ in range(2000)]
    rows += [("phone", 1.0, f"(030) 555-01{i} 7713") for i in (17, 28, 39)] + [("secret", 0.0, "copied-footer-number-2")] * 2000
    spans = spark.createDataFrame([(*r, " ", " ") for r in rows], "kind string, label double, match string, before string, after string")
    _, thresholds = private_spans.fit_span_model(private_spans.with_features(spans), sample_rows=1200)
    assert set(thresholds) == {"secret", "phone"}


def test_a_named_secret_without_other_candidates(spark):
    """The key is made up."""
    docs = spark.createDataFrame([(1, 'token = "0123456789abcdef0123456789abcdef"')], "doc_id long, text string")
    assert [(s.kind, s.start, s.end) for s in private_spans.find_private_spans(docs).first().spans] == [("secret", 9, 41)]


def test_long_secrets_are_one_span_each(spark):
    """The keys are made up."""
    sizes = {1: 520, 2: 5_000, 3: 2_000_000}
    docs = spark.createDataFrame([(i, f'token = "{"0a1b" * (size // 4)}"') for i, size in sizes.items()], "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in private_spans.find_private_spans(docs).collect()}
    assert found == {i: [(9, 9 + size)] for i, size in sizes.items()}


def test_empty_table(spark, monkeypatch):
    assert reported(spark, monkeypatch, spark.createDataFrame([], "doc_id long, text string")) == []
