"""SimHash fingerprints over word shingles.

Every shingle is hashed to 64 bits; a fingerprint bit is set when it is set in
more than half of the shingles' hashes, so texts that share most shingles get
fingerprints that differ in few bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SEED = 42
#: Characters of a long text whose words are held at once.
PIECE_CHARS = 1 << 20

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_BLANK = re.compile(r"[\x20\x09-\x0D]")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def _pieces(text: str) -> Iterator[list[str]]:
    """The text's words in order, in lists of bounded length; words are never cut."""
    start = 0
    while start < len(text):
        blank = _BLANK.search(text, start + PIECE_CHARS)
        end = blank.start() if blank else len(text)
        yield _WORD.findall(text, start, end)
        start = end


def _bit_counts(hashes: list[int]) -> np.ndarray:
    """How often each of the 64 bits is set, lowest bit first."""
    raw = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(raw, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The text's fingerprint as an unsigned integer.

    Only A-Z are lower-cased. A text with fewer words than a shingle hashes its
    whole word sequence; a null text or one without words gets 0.
    """
    counts, total, carried = np.zeros(64, dtype=np.int64), 0, []
    for words in _pieces((text or "").translate(_LOWER)):
        carried += words
        if len(carried) >= shingle_words:
            shingles = map(" ".join, zip(*(carried[i:] for i in range(shingle_words)), strict=False))
            hashes = [xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles]
            counts += _bit_counts(hashes)
            total += len(hashes)
            carried = carried[len(carried) - shingle_words + 1 :]
    if not total and carried:
        counts, total = _bit_counts([xxhash.xxh64_intdigest(" ".join(carried), HASH_SEED)]), 1
    return sum(1 << bit for bit in np.flatnonzero(2 * counts > total).tolist())


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a signed 64-bit column (same bits)."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = [fingerprint(t, shingle_words) for t in texts]
        return pd.Series(np.array(values, dtype=np.uint64).view(np.int64))

    return of(text)


def as_hex(fingerprints: Column) -> Column:
    """A signed 64-bit fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprints), 16, "0"))
