"""Byte-level BPE over whole texts, each distinct word encoded once.

The encoding never joins a character with a single space behind it, so a text may be
cut there: the pieces' ids in a row are the ids of the whole text.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from itertools import islice
from operator import add

import numpy as np
from tokenizers import Tokenizer

WHITE_RUN = re.compile(r"\s\s")
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# A word of Latin letters and what follows it.  The encoding always cuts between letters and
# ASCII marks, so words are encoded once, whatever marks stand behind them.
WORD_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~][\x00-\U0010FFFF]*)")
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
CLOSING_MARKS = ".,;:!?"
CACHE_PIECES = 700_000
WORDS_AT_ONCE = 4096


def pieces_of(text: str) -> list[str]:
    """The text cut at every single space, which belongs to the piece behind it; runs of
    white space stay whole."""
    return SINGLE_SPACE.split(text) if WHITE_RUN.search(text) else text.split(" ")


class WordCache:
    """Encodes texts, with the ids of pieces met lately at hand.

    When 700,000 pieces have come in, they become the older half of the cache; pieces
    of that half which are met again move to the newer one, the others are forgotten.
    """

    def __init__(self, tokenizer: Tokenizer):
        # Spark already runs one worker per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        vocabulary = tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[number for token, number in vocabulary.items() if token.startswith("Ġ")]] = True

    def ids_of(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (encoding.ids for encoding in found)]

    def ids_of_words(self, words: list[str]) -> list[bytes]:
        """The ids of words of letters, each with a space before it.

        Many are encoded as one text, in which every word starts at a token with a space.
        """
        found = []
        for start in range(0, len(words), WORDS_AT_ONCE):
            data = self.ids_of([" " + " ".join(words[start:start + WORDS_AT_ONCE])])[0]
            starts = 4 * np.flatnonzero(self.after_space[np.frombuffer(data, "<u4")])
            found += [data[first:end] for first, end in zip(starts.tolist(), [*starts[1:].tolist(), len(data)])]
        return found

    def learn(self, pieces: set[str]) -> None:
        """Add pieces that aren't known yet."""
        whole, others, marked, starts, rests = [], [], [], [], []
        for piece in pieces:
            word = piece.rstrip(CLOSING_MARKS)
            if not (word.isascii() and word.isalpha() or LETTERS.fullmatch(word)):
                found = WORD_AND_MARKS.fullmatch(piece)
                if not found:
                    others.append(piece)
                    continue
                word = found[1]
            if len(word) == len(piece):
                whole.append(piece)
            else:
                marked.append(piece)
                starts.append(word)
                rests.append(piece[len(word):])
        self.known.update(zip(others, self.ids_of([" " + piece for piece in others])))
        words = list(set(starts).difference(self.known, whole)) + whole
        self.known.update(zip(words, self.ids_of_words(words)))
        marks = list(set(rests))
        ids_of_marks = dict(zip(marks, self.ids_of(marks)))
        self.known.update(zip(marked, map(add, map(self.known.__getitem__, starts), map(ids_of_marks.__getitem__, rests))))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null is empty."""
        cut = [pieces_of(text or "") for text in texts]
        if len(self.known) > CACHE_PIECES:
            self.known, self.older = {}, self.known
        new = set().union(*cut) - self.known.keys()
        again = new & self.older.keys()
        self.known.update((piece, self.older[piece]) for piece in again)
        self.learn(new - again)
        firsts = self.ids_of([pieces[0] for pieces in cut])
        return [first + b"".join(map(self.known.__getitem__, islice(pieces, 1, None)))
                for first, pieces in zip(firsts, cut)]


@functools.lru_cache(maxsize=1)
def shared_cache(rules: str) -> WordCache:
    """One cache per worker process, kept from task to task."""
    return WordCache(Tokenizer.from_str(rules))
