"""Chat training texts from tables of different layouts.

A table's nested field paths are hashed into a fingerprint, which selects a declared
mapping to canonical turns.  Turns are written in one template; control strings inside
texts are escaped, so every turn can be read back exactly.  A mask marks the assistant's
texts, the only ones that count in training.  Everything is a DataFrame expression.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|newline|>"
# Control strings of common chat templates.  None holds "<" or "[" after its first character.
CONTROLS = [START, END, NEWLINE, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]
_RESTS = "|".join(re.escape(control[1:]) for control in CONTROLS)


def field_paths(kind: DataType, above: str = "") -> set[str]:
    """Paths of all leaf fields, such as ``messages[].role``."""
    if isinstance(kind, StructType):
        return set().union(*(field_paths(f.dataType, f"{above}.{f.name}".lstrip(".")) for f in kind.fields))
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{above}[]")
    return {above}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


@dataclass(frozen=True)
class Layout:
    """Field paths and the SQL for their turns, an array of (role, text).

    With ``key``, a table has one row per turn: ``turns`` then aggregates the rows
    that share that column.
    """

    paths: frozenset[str]
    turns: str
    key: str | None = None


def _pair(question: str, answer: str) -> Layout:
    return Layout(frozenset([question, answer]),
                  f"array(struct('user' AS role, {question} AS text), struct('assistant' AS role, {answer} AS text))")


def _messages(column: str, role: str, text: str) -> Layout:
    named = f"CASE m.{role} WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.{role} END"
    return Layout(frozenset([f"{column}[].{role}", f"{column}[].{text}"]),
                  f"transform({column}, m -> struct({named} AS role, m.{text} AS text))")


LAYOUTS = [
    Layout(frozenset(["conv_id", "turn", "role", "text"]),
           "transform(array_sort(collect_list(struct(turn, role, text))), t -> struct(t.role AS role, t.text AS text))",
           key="conv_id"),
    Layout(frozenset(["instruction", "input", "output"]),
           "array(struct('user' AS role, concat_ws('\\n\\n', instruction, nullif(input, '')) AS text),"
           " struct('assistant' AS role, output AS text))"),
    _messages("messages", "role", "content"),
    _messages("conversations", "from", "value"),
    _pair("instruction", "output"),
    _pair("prompt", "completion"),
    _pair("prompt", "response"),
    _pair("question", "answer"),
]
BY_FINGERPRINT = {fingerprint(set(layout.paths)): layout for layout in LAYOUTS}


def layout_of(schema: StructType) -> Layout:
    """The layout whose fingerprint the schema has; fields that a layout doesn't know are ignored.

    If several fit, the first in ``LAYOUTS`` counts.
    """
    paths = field_paths(schema)
    for layout in LAYOUTS:
        if found := BY_FINGERPRINT.get(fingerprint(paths & layout.paths)):
            return found
    raise ValueError(f"no chat layout has the fields {sorted(paths)}")


def canonical_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, an array of (role, text).

    Missing roles and texts are empty.  Tables with a row per turn are ordered by turn,
    then role and text; rows without a conversation id form one conversation.  Other
    tables give their ``conv_id`` column, or null.
    """
    layout = layout_of(rows.schema)
    turns = F.expr(layout.turns)
    if layout.key:
        found = rows.groupBy(F.col(layout.key).alias("conv_id")).agg(turns.alias("turns"))
    else:
        conv_id = F.col("conv_id") if "conv_id" in rows.columns else F.lit(None).cast("long")
        found = rows.select(conv_id.alias("conv_id"), turns.alias("turns"))
    filled = F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(
        F.coalesce(t.role, F.lit("")).alias("role"), F.coalesce(t.text, F.lit("")).alias("text")))
    return found.select("conv_id", filled.alias("turns"))


def escaped(text: Column) -> Column:
    """Put a backslash behind the first character of every control string.

    Backslashes that already stand there stay, so one more or less is reversible.
    """
    return F.regexp_replace(text, rf"([<\[])(\\*)({_RESTS})", r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\({_RESTS})", "$1$2$3")


def format_turns(conversations: DataFrame) -> DataFrame:
    """Add ``formatted``, the training text, and ``loss_mask``: (first, length) of each trained stretch.

    Both count in code points, from 0.
    """
    safe = F.transform("turns", lambda t: F.struct(
        F.replace(escaped(t.role), F.lit("\n"), F.lit(NEWLINE)).alias("role"), escaped(t.text).alias("text"),
        (t.role == "assistant").alias("trained")))
    # The accumulator holds the place behind the last turn and the stretches so far.
    nothing = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<first: int, length: int>>)").alias("mask"))

    def add(done: Column, turn: Column) -> Column:
        first = done.at + len(START) + F.char_length(turn.role) + 1
        length = F.char_length(turn.text)
        stretch = F.when(turn.trained, F.array(F.struct(first.alias("first"), length.alias("length")))).otherwise(F.array())
        return F.struct((first + length + len(END) + 1).alias("at"), F.concat(done.mask, stretch).alias("mask"))

    segment = lambda t: F.concat(F.lit(START), t.role, F.lit("\n"), t.text, F.lit(END + "\n"))
    return (conversations.withColumn("safe", safe)
            .withColumn("formatted", F.array_join(F.transform("safe", segment), ""))
            .withColumn("loss_mask", F.aggregate("safe", nothing, add, lambda done: done.mask)).drop("safe"))


def read_turns(formatted: str) -> Column:
    """The turns of a formatted text, an array of (role, text)."""
    segments = F.filter(F.split(formatted, re.escape(END) + "\n"), lambda s: s != "")

    def turn(segment: Column) -> Column:
        role = F.substring_index(segment, "\n", 1)
        text = F.substring(segment, F.char_length(role) + 2, F.char_length(segment))
        name = F.replace(F.substring(role, F.lit(len(START) + 1), F.char_length(role)), F.lit(NEWLINE), F.lit("\n"))
        return F.struct(unescaped(name).alias("role"), unescaped(text).alias("text"))

    return F.transform(segments, turn)


def trained_text(formatted: str, loss_mask: str) -> Column:
    """All text under the mask, unescaped and joined."""
    return F.array_join(F.transform(loss_mask, lambda m: unescaped(
        F.substring(F.col(formatted), m["first"] + 1, m.length))), "")


def chat_report(rows: DataFrame) -> DataFrame:
    """Format a table of chats and digest what can be read back from the result.

    A conversation without any text still gives a row.
    """
    done = (format_turns(canonical_turns(rows)).select("conv_id", "formatted", "loss_mask")
            .withColumn("turns", read_turns("formatted")).withColumn("trained", trained_text("formatted", "loss_mask")))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
