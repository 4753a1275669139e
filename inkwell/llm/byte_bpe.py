"""Byte-level BPE with the tiktoken library and a local rank file.

Long texts are cut where the split pattern always ends a piece, in front of a
blank that follows a character that is none, so the ids are those of the whole
text. Very long runs of blanks would exhaust the pattern's look-ahead; they are
one piece each (but for the last blank before a word) and encoded as such.
Decoding joins the ranks' raw bytes, so no character is lost at token borders.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.tables import read_corpus

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How a text is split before merging: endings like 's, then words, numbers and signs with a leading blank, then blanks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 100_000
LONG_BLANK = 2_000

#: What the split pattern takes for blanks: Python's are those and four control characters.
_LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{%d,}" % LONG_BLANK)
_CUT = re.compile(r"(?<=\S)[ \t\n\r]")


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file's content, from `folder` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class ByteBpe:
    """Encodes and decodes texts by a rank file's content."""

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._words = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
        self._blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=merges, special_tokens={})

    def encode(self, text: str | None) -> list[int]:
        """Ids of the whole text, special tokens read as plain text. A null text is empty."""
        text, ids, start = text or "", [], 0
        for run in _LONG_BLANKS.finditer(text) if len(text) >= LONG_BLANK else ():
            first, end = run.start(), run.end() - (run.end() < len(text))
            ids += self._encode_words(text, start, first)
            ids += self._blanks.encode_ordinary(text[first:end])
            start = end
        return ids + self._encode_words(text, start, len(text))

    def _encode_words(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= PIECE_CHARS:
            return self._words.encode_ordinary(text[start:end])
        ids = []
        while start < end:
            cut = _CUT.search(text, start + PIECE_CHARS, end) if start + PIECE_CHARS < end else None
            stop = cut.start() if cut else end
            ids += self._words.encode_ordinary(text[start:stop])
            start = stop
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The raw bytes of the ids; a token may end inside a character."""
        return self._words.decode_bytes(ids)


@lru_cache(maxsize=2)
def shared_bpe(ranks: bytes) -> ByteBpe:
    """One encoder for all tasks that a worker process runs."""
    return ByteBpe(ranks)


def encode_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    ending: Sequence[int] = (),
) -> DataFrame:
    """`doc_id` and `ids` (array of int) of every document, `ending` last. Null and empty texts have no other ids."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))
    last = array("i", ending)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_bpe(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids, ends = array("i"), [0]  # one flat array, far faster to hand over than nested lists
                for t in part.column(1):
                    ids.fromlist(bpe.encode(t.as_py()))
                    ids.extend(last)
                    ends.append(len(ids))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.asarray(ids, np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["doc_id", "ids"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """`doc_id` and `data`, the bytes that `ids` stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_bpe(ranks.value)
        for batch in batches:
            data = pa.array([bpe.decode(ids.as_py() or []) for ids in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), data], ["doc_id", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, data binary")


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Digests of each document's ids and of the bytes they decode to, in one pass.

    `n_tokens`, `ids_sha256` (of the decimal ids joined by commas) and
    `decoded_sha256`. An empty text has no ids and decodes to no bytes.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_bpe(ranks.value)
        decimals = [str(i) for i in range(ranks.value.count(b"\n") + 1)]
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py())
                listed = ",".join([decimals[i] for i in ids]).encode()
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
            counts, listed, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(listed, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return round_trip(read_corpus(spark, data_dir, "documents"))
