"""Whole-text encoding with a lower-casing word BPE tokenizer file, one distinct word at a time."""

from __future__ import annotations

import struct

import numpy as np
from tokenizers import Tokenizer

from linewise.llm.memo import Memo

#: Marks that often end a word; the tokenizer always separates them from its letters.
TRAILING_MARKS = ".,;:!?*$%&#"


def byte_letters() -> dict[int, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class WordTokens:
    """Ids of whole texts, equal to the tokenizer's own without special tokens.

    The tokenizer drops white space and never joins across it, so each run of
    other characters can be encoded by itself and remembered.  Plain Latin
    words go straight to the vocabulary's merges; everything else takes the
    tokenizer's full path.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._letters = byte_letters()
        self._packed = Memo(self._pack)

    def _pack(self, chunk: str) -> bytes:
        # Lower case of İ ends in a combining dot, which the tokenizer doesn't separate from a mark behind it.
        word = chunk if "İ" in chunk else chunk.rstrip(TRAILING_MARKS)
        if word != chunk and word.isalpha():
            return self._packed[word] + self._packed[chunk[len(word):]]
        if word.isalpha() and max(word) < "ɐ" and "İ" not in word:
            lower = word.lower()
            if lower != word:
                return self._packed[lower]
            tokens = self._tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self._letters))
            ids = [token.id for token in tokens]
        else:
            ids = self._tokenizer.encode(chunk, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> np.ndarray:
        chunks = text.replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self._packed.__getitem__, chunks)), "<u4")
