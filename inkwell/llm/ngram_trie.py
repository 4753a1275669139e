"""A trie of n-grams in compact levels that lie in a mapped file.

A level holds the last words of its n-grams, grouped by the n-gram without that
word (the context). Words are numbers; each group continues from the last
number of the one before, so a level is one rising sequence, kept in Elias-Fano
form. So are the pointers, which tell where each context's group starts. A
search adds the end of the group before to a word and looks for the successor.

Each n-gram has its smoothed probability given its context, as a logarithm
rounded to 1/4096 of a power of ten.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from inkwell.llm.elias_fano import EliasFano

#: Steps of a power of ten in a stored probability. The smallest one is 1e-16; 0 stands for none.
STEPS = 4096
#: Searches done at once, so that their intermediate values stay in the processor's cache.
TOGETHER = 1 << 15


def quantised(share: np.ndarray) -> np.ndarray:
    """Probabilities above 0 as 16-bit numbers from 1."""
    return np.clip(np.rint(-STEPS * np.log10(share)) + 1, 1, 65535).astype("<u2")


def restored(codes: np.ndarray) -> np.ndarray:
    """The probabilities that `quantised` numbers stand for."""
    return np.where(codes > 0, 10.0 ** ((1.0 - codes) / STEPS), 0.0)


def _mapped(arrays: Sequence[np.ndarray]) -> list[np.ndarray]:
    """The arrays in a mapped file that goes when they do."""
    with tempfile.TemporaryFile() as file:
        starts = []
        for array in arrays:
            starts.append(file.tell())
            file.write(array.tobytes() + bytes(-array.nbytes % 8 + 8))
        file.flush()
        whole = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    return [np.frombuffer(whole, a.dtype, len(a), start) for a, start in zip(arrays, starts, strict=True)]


def _in_file(sequence: EliasFano) -> EliasFano:
    return EliasFano(sequence.length, sequence.bits, *_mapped([sequence.low, sequence.high, sequence.before]))


@dataclass(frozen=True)
class Level:
    """N-grams of one length, by context and then by last word."""

    pointers: EliasFano
    words: EliasFano
    codes: np.ndarray

    @classmethod
    def build(cls, contexts: int, parents: np.ndarray, words: np.ndarray, shares: np.ndarray) -> Level:
        """A level of n-grams with rising (parent, word); parents are places in the level before."""
        pointers = np.searchsorted(parents, np.arange(contexts + 1))
        last = np.concatenate([[0], words + 1])[pointers[1:]] * (np.diff(pointers) > 0)
        base = np.concatenate([[0], np.cumsum(last)])[parents]
        (codes,) = _mapped([quantised(shares)])
        return cls(_in_file(EliasFano.pack(pointers)), _in_file(EliasFano.pack(base + words)), codes)

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Places of n-grams in the level, -1 where there is none. A parent of -1 has none."""
        found = np.full(len(words), -1, np.int64)
        for start in range(0, len(words) if self.words.length else 0, TOGETHER):
            asked = start + np.flatnonzero(parents[start : start + TOGETHER] >= 0)
            first = self.pointers[parents[asked]]
            base = np.where(first > 0, self.words[np.maximum(first, 1) - 1] + 1, 0)
            value = base + words[asked]
            place = np.minimum(self.words.successor(value), self.words.length - 1)
            same = (self.words[place] == value) & (place < self.pointers[parents[asked] + 1])
            found[asked] = np.where(same, place, -1)
        return found


@dataclass(frozen=True)
class NgramTrie:
    """The first level has the words and their counts, each further one the n-grams that are a word longer."""

    words: EliasFano
    counts: np.ndarray
    levels: list[Level]

    @classmethod
    def build(cls, words: np.ndarray, counts: np.ndarray, longer: Sequence[tuple], prior: float) -> NgramTrie:
        """From rising words with their counts, and (parents, words, counts) of each longer length.

        All counts are above 0. The share of an n-gram is its count divided by
        its context's, which is taken to be greater by `prior`.
        """
        levels, above = [], counts
        for parents, last, held in longer:
            levels.append(Level.build(len(above), parents, last, held / (above[parents] + prior)))
            above = held
        return cls(_in_file(EliasFano.pack(words)), _mapped([counts])[0], levels)

    def find_words(self, words: np.ndarray) -> np.ndarray:
        """Places of words in the first level, -1 for unknown ones."""
        found = np.full(len(words), -1, np.int64)
        for start in range(0, len(words) if self.words.length else 0, TOGETHER):
            value = words[start : start + TOGETHER]
            place = np.minimum(self.words.successor(value), self.words.length - 1)
            found[start : start + TOGETHER] = np.where(self.words[place] == value, place, -1)
        return found
