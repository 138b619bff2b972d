"""Chat texts are read back exactly, whatever they hold."""

from __future__ import annotations

import hashlib
import random

import pytest

from ridelake.llm import chat_format
from ridelake.tables import read_table


def expected(rows: list[tuple]) -> list[tuple]:
    """(id, turns, their hash, trained characters, their hash) of every conversation."""
    chats: dict = {}
    for conv_id, turn, role, text in rows:
        chats.setdefault(conv_id, []).append((turn, role or "", text or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    result = []
    for conv_id, turns in chats.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        trained = "".join(text for _, role, text in turns if role == "assistant")
        result.append((conv_id, len(turns), digest("".join(f"{r}\n{t}\n" for _, r, t in turns)), len(trained), digest(trained)))
    return sorted(result, key=repr)


def reported(rows) -> list[tuple]:
    got = chat_format.chat_report(rows).collect()
    assert all(r.formatted_chars >= r.loss_chars for r in got)
    return sorted((tuple(r)[:5] for r in got), key=repr)


def test_made_up_texts_full_of_control_strings(spark):
    rng = random.Random(10)
    parts = [*chat_format.CONTROLS, "\\", "\\\\", "<", "[", "<\\s>", "[\\\\INST]", "|im_end|>", "\n", " ", "é", "\U0001f600", "$1", ""]
    text = lambda: "".join(rng.choices(parts, k=rng.randrange(9)))
    rows = [(i // 4, i % 4, rng.choice(["user", "assistant", "system", text()]), text()) for i in range(2000)]
    rows += [(900, 0, None, None), (901, None, "assistant", "x"), (901, 3, "assistant", None), (None, 1, "user", "y")]
    table = spark.createDataFrame([(*r, "p", "q") for r in rows],
                                  "conv_id long, turn long, role string, text string, prompt string, formatted string")
    assert reported(table) == expected(rows)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stored_conversations(spark, request, folder):
    table = read_table(spark, request.getfixturevalue(folder), "conversations")
    rows = [tuple(r) for r in table.select("conv_id", "turn", "role", "text").collect()]
    got = reported(table)
    assert {r[:2] + r[3:4] for r in got} == {r[:2] + r[3:4] for r in expected(rows)}
    if folder == "small_dir":
        assert got == expected(rows)


def test_layouts_are_told_apart_by_their_fields(spark):
    chat = [("user", "q"), ("assistant", "a")]
    tables = {
        "prompt string, completion string, id int": ("q", "a", 1),
        "response string, prompt string": ("a", "q"),
        "instruction string, output string": ("q", "a"),
        "instruction string, input string, output string": ("q", "", "a"),
        "messages array<struct<role: string, content: string, weight: int>>": ([("user", "q", 1), ("assistant", "a", 1)],),
        "conversations array<struct<`from`: string, value: string>>": ([("human", "q"), ("gpt", "a")],),
    }
    for schema, row in tables.items():
        got = chat_format.canonical_turns(spark.createDataFrame([row], schema)).first()
        assert [tuple(t) for t in got.turns] == chat, schema
    with pytest.raises(ValueError):
        chat_format.canonical_turns(spark.createDataFrame([(1,)], "number int"))


def test_empty_table(spark):
    assert reported(spark.createDataFrame([], "conv_id long, turn long, role string, text string")) == []
