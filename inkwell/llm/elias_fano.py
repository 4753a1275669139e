"""Non-decreasing integers in little more space than their differences need, read without unpacking them.

Each value is cut in two. The low bits are packed side by side. The high parts
are a row of bits: one set bit per value, one clear bit per step of the high
part. Counts of set bits before every 64-bit word lead to any value, and to
the few values that share a high part, so a search looks at those alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

#: Low bits of one value lie within eight bytes from the byte in which they start.
MOST_LOW_BITS = 56


def _place_of(rank: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The place of the set bit of each word that has `rank` set bits in front of it."""
    rank, place = rank.astype(np.int64), np.zeros(len(words), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        lower = words & np.uint64((1 << width) - 1)
        held = np.bitwise_count(lower).astype(np.int64)
        beyond = rank >= held
        rank -= held * beyond
        place += width * beyond
        words = np.where(beyond, words >> np.uint64(width), lower)
    return place


def _packed(values: np.ndarray, bits: int) -> np.ndarray:
    """The lowest `bits` bits of each value, side by side, with eight spare bytes at the end."""
    parts = []
    for start in range(0, len(values) if bits else 0, 1 << 16):  # a multiple of eight values ends with a full byte
        raw = values[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        parts.append(np.packbits(np.unpackbits(raw, axis=1, bitorder="little")[:, :bits], bitorder="little"))
    return np.concatenate([*parts, np.zeros(8, np.uint8)])


@dataclass(frozen=True)
class EliasFano:
    """A sequence made by `pack`; its arrays may lie in a mapped file."""

    length: int
    bits: int
    low: np.ndarray
    high: np.ndarray
    before: np.ndarray

    @classmethod
    def pack(cls, values: np.ndarray) -> EliasFano:
        """Packs non-negative, non-decreasing 64-bit integers."""
        most = int(values[-1]) if len(values) else 0
        bits = min(MOST_LOW_BITS, max(0, (most // max(1, len(values))).bit_length() - 1))
        row = np.zeros((len(values) + (most >> bits) + 64) // 64 * 64, np.uint8)
        row[(values >> bits) + np.arange(len(values))] = 1
        high = np.packbits(row, bitorder="little").view("<u8")
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])
        return cls(len(values), bits, _packed(values, bits), high, before)

    def _low(self, index: np.ndarray) -> np.ndarray:
        if not self.bits:
            return np.zeros(len(index), np.int64)
        first = index * self.bits
        windows = np.ndarray((len(self.low) - 7,), "<u8", self.low, strides=(1,))
        cut = windows[first >> 3] >> (first & 7).astype(np.uint64)
        return (cut & np.uint64((1 << self.bits) - 1)).astype(np.int64)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """The values at `index`, which must lie within the sequence."""
        word = np.searchsorted(self.before, index, side="right") - 1
        place = 64 * word + _place_of(index - self.before[word], self.high[word])
        return ((place - index) << self.bits) | self._low(index)

    @cached_property
    def _clear_before(self) -> np.ndarray:
        return 64 * np.arange(len(self.before), dtype=np.int64) - self.before

    def _first_of(self, part: np.ndarray) -> np.ndarray:
        """How many values have a smaller high part than `part`."""
        clear = self._clear_before
        inside = np.clip(part - 1, 0, max(0, clear[-1] - 1))
        word = np.searchsorted(clear, inside, side="right") - 1
        place = 64 * word + _place_of(inside - clear[word], ~self.high[word])
        return np.where(part <= 0, 0, np.where(part > clear[-1], self.length, np.minimum(place - inside, self.length)))

    def successor(self, values: np.ndarray) -> np.ndarray:
        """The index of the first value of the sequence that isn't smaller; its length if there is none."""
        part, low = values >> self.bits, values & ((1 << self.bits) - 1)
        start, end = self._first_of(part), self._first_of(part + 1)
        while (open_ := start < end).any():
            middle = (start + end) >> 1
            smaller = open_ & (self._low(np.minimum(middle, max(0, self.length - 1))) < low)
            start = np.where(smaller, middle + 1, start)
            end = np.where(open_ & ~smaller, middle, end)
        return start
