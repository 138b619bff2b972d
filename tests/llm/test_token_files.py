"""Token files: ids equal those of whole texts, and every document comes back."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from ridelake.llm import token_files
from ridelake.llm.pretokens import WordCache
from ridelake.llm.text import documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(VOCABULARY)


def ids_of(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()


def test_pieces_give_the_ids_of_the_whole_text(tokenizer):
    """Made-up texts full of white space of all kinds, quotes and control strings."""
    rng = random.Random(6)
    parts = [" ", " ", " ", "\n", "\t", "\x1c", "\x85", " ", "　", "​", "a", "The", "é", "ß", "12", "'s", "'",
             ".", "-", "\U0001f600", "<|endoftext|>", "́", "\x00", "中"]
    texts = [None, "", " "] + ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(4000)]
    for text, ids in zip(texts, WordCache(tokenizer).encode(texts)):
        assert ids + b"\0\0\0\0" == ids_of(tokenizer, text), repr(text)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_documents_come_back_in_order(spark, tokenizer, request, folder):
    tables = request.getfixturevalue(folder)
    rows = sorted(((d.doc_id, ids_of(tokenizer, d.text)) for d in documents(spark, tables).collect()),
                  key=lambda r: (r[0] is not None, r[0] or 0))
    got = sorted(token_files.token_report(spark, tables).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [doc_id for doc_id, _ in rows]
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in got) == sorted(
        (str(doc_id), len(ids) // 4, zlib.crc32(ids)) for doc_id, ids in rows)
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got[:-1]]]).tolist()


def test_frames_are_independent_and_checked(tmp_path):
    writer = token_files.TokenFileWriter(f"file://{tmp_path}")
    texts = [os.urandom(4 * n) for n in (3, 0, 70_000, 5, 1)]
    places = [writer.add(t) for t in texts]
    writer.close()
    path = tmp_path / writer.name
    with open(path, "rb") as file:
        assert zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read() == b"".join(texts)
    reader = token_files.TokenFileReader(f"file://{tmp_path}", writer.name)
    for text, (frame, offset) in zip(texts, places):
        assert reader.frame(frame)[4 * offset:4 * offset + len(text)] == text
    assert places[-1][0] == 1
    damaged = bytearray(path.read_bytes())
    damaged[-25] ^= 1  # a made-up fault in the first frame's checksum
    (tmp_path / "damaged").write_bytes(damaged)
    with pytest.raises(ValueError):
        for frame in (0, 1):
            token_files.TokenFileReader(f"file://{tmp_path}", "damaged").frame(frame)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.tokenize_documents(docs).collect() == []
