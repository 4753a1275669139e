"""Byte-level BPE with the tokenizers library, remembered word by word.

A byte-level tokenizer never joins a character to the blank behind it, so a
text can be cut in front of every blank and each piece encoded on its own.
Words repeat, so a worker merges each word once and joins remembered ids.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Pieces, and words, that a worker remembers; beyond that it starts anew.
REMEMBERED = 400_000
#: Longer pieces are rare and not remembered.
LONG_PIECE = 60
TOKENIZER_FILE = "byte_bpe_50k.json"

_PIECE = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
_OTHER_BLANK = re.compile(r"[^\S \t\n\r]")


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer file's content, from `folder` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> str:
    """The letter that stands for each byte in the vocabulary.

    Visible characters stand for themselves, the others for the letters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return "".join(chr(b if b in visible else 0x100 + hidden.index(b)) for b in range(256))


class _Remembered(dict):
    """Computes a missing value from its key and keeps it, up to a bounded number of keys."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self.compute(key)
        if len(key) < LONG_PIECE:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class _MixedBlanks(Exception):
    """A text holds blanks at which it can't be cut safely."""


class WordTokens:
    """Encodes texts as token ids in little-endian bytes, `id_type` each."""

    def __init__(self, definition: str, id_type: str = "<u4"):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.id_type = np.dtype(id_type)
        self._split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self._letters = _byte_letters()
        model = self.tokenizer.model
        self._words = _Remembered(lambda word: self._bytes([token.id for token in model.tokenize(word)]))
        self._pieces = _Remembered(self._encode_piece)

    def _encode_piece(self, piece: str) -> bytes:
        if _OTHER_BLANK.search(piece):
            raise _MixedBlanks
        blank = piece[0] == " "
        word = piece[blank:].rstrip(".,;:!?")
        if not word.isalpha():
            return b"".join([self._words[part] for part, _ in self._split(piece)])
        # The common case, one word and the signs behind it, needs no pattern.
        end = blank + len(word)
        ids = self._words[self._spelled(piece[:end])]
        return ids + self._words[piece[end:]] if end < len(piece) else ids

    def _spelled(self, word: str) -> str:
        return word.encode().decode("latin-1").translate(self._letters)

    def _bytes(self, ids: list[int]) -> bytes:
        return np.array(ids, dtype=self.id_type).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text, special tokens read as plain text. A null text is empty."""
        if not text:
            return b""
        try:
            return b"".join(map(self._pieces.__getitem__, _PIECE.findall(text)))
        except _MixedBlanks:
            return self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str | None) -> int:
        return len(self.encode(text)) // self.id_type.itemsize


@lru_cache(maxsize=2)
def shared_words(definition: str, id_type: str = "<u4") -> WordTokens:
    """One encoder for all tasks that a worker process runs."""
    return WordTokens(definition, id_type)
