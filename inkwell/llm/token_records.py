"""Token sequences as length-delimited binary records with an offset index.

A record file is a run of frames, one per document, little-endian:

    length of the payload       uint64
    masked checksum of length   uint32
    payload                     int64 document id (or -1 with the null flag), uint8 flags, token ids
    masked checksum of payload  uint32

Checksums are CRC-32, rotated and shifted by a constant so that a checksum
stored inside checked data doesn't check itself. Token ids take two bytes
where the vocabulary allows it, else four (flag bit 1). Beside each file lies
an index with each frame's offset and token count, so single records can be
read in any order without scanning.

Every task writes its files under names of its own and reports them; only
reported files belong to the data set, so a task that ran twice adds nothing.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from inkwell.llm.tables import read_corpus
from inkwell.llm.word_tokens import shared_words, tokenizer_json
from inkwell.plans.storage import new_workspace, shared_dir

END_ID = 0
MASK_SHIFT = 0xA282EAD8
NULL_ID, WIDE_IDS = 1, 2
_HEAD = struct.Struct("<QI")
_INDEX = np.dtype([("offset", "<u8"), ("tokens", "<u4")])
_FILES = "part int, path string, records long, tokens long"


def masked(data: bytes) -> int:
    """The masked CRC-32 of `data`."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_SHIFT) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, wide: bool) -> bytes:
    """One record: a document's id and its token ids as bytes."""
    flags = NULL_ID * (doc_id is None) | WIDE_IDS * wide
    payload = struct.pack("<qB", -1 if doc_id is None else doc_id, flags) + ids
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def read_frame(file, offset: int | None = None) -> tuple[int | None, np.ndarray]:
    """The record at `offset`, or the next one: its document id and token ids. Raises on a wrong checksum."""
    if offset is not None:
        file.seek(offset)
    head = file.read(_HEAD.size)
    length, check = _HEAD.unpack(head)
    if masked(head[:8]) != check:
        raise ValueError("wrong checksum of a record's length")
    payload = file.read(length)
    if struct.unpack("<I", file.read(4))[0] != masked(payload):
        raise ValueError("wrong checksum of a record's payload")
    doc_id, flags = struct.unpack_from("<qB", payload)
    ids = np.frombuffer(payload, "<u4" if flags & WIDE_IDS else "<u2", offset=9)
    return None if flags & NULL_ID else doc_id, ids


def write_records(
    docs: DataFrame, folder: str, tokenizer_dir: str | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encodes every document, ends it with id 0 and writes record files in ascending id order.

    Returns one row per file: `part` (files in order), `path`, `records` and
    `tokens`. Null texts are empty, null ids come first, and rows with equal
    ids are ordered by text. `folder` must be reachable by all executors.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    definition = spark.sparkContext.broadcast(tokenizer_json(tokenizer_dir))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        small = shared_words(definition.value).tokenizer.get_vocab_size() <= 1 << 16
        words = shared_words(definition.value, "<u2" if small else "<u4")
        end = np.array([END_ID], dtype=words.id_type).tobytes()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        path = f"{root}/part-{part:06d}-{uuid.uuid4().hex}"
        offset, index = 0, []
        with store.open_output_stream(f"{path}.records") as out:
            while first is not None:
                for doc, body in zip(first.column(0), first.column(1), strict=True):
                    ids = words.encode(body.as_py()) + end
                    record = frame(doc.as_py(), ids, not small)
                    out.write(record)
                    index.append((offset, len(ids) // words.id_type.itemsize))
                    offset += len(record)
                first = next(batches, None)
        table = np.array(index, dtype=_INDEX)
        with store.open_output_stream(f"{path}.index") as out:
            out.write(table.tobytes())
        name = f"{folder}/{path.rsplit('/', 1)[1]}"
        columns = [[part], [name], [len(table)], [int(table["tokens"].sum())]]
        types = (pa.int32(), pa.string(), pa.int64(), pa.int64())
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, ["part", "path", "records", "tokens"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(write, _FILES).checkpoint()


def read_records(files: DataFrame) -> DataFrame:
    """Reads record files back: `doc_id`, `start` (ids of all documents before it), `n_tokens` and `ids_crc32`.

    `ids_crc32` is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, so ordering them in one task is cheap.
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(f"{name}.index") as file:
                    index = np.frombuffer(file.read(), _INDEX)
                starts = start + np.cumsum(index["tokens"], dtype=np.int64) - index["tokens"]
                with store.open_input_stream(f"{name}.records", buffer_size=1 << 20) as file:
                    for low in range(0, len(index), 4096):
                        counts = index["tokens"][low : low + 4096]
                        records = (read_frame(file) for _ in counts)
                        rows = [(doc, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for doc, ids in records]
                        if [r[1] for r in rows] != counts.tolist():
                            raise ValueError(f"the index of {path} doesn't fit its records")
                        doc_ids, lengths, sums = zip(*rows, strict=True)
                        columns = (doc_ids, starts[low : low + 4096], lengths, sums)
                        arrays = [pa.array(c, pa.int64()) for c in columns]
                        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = max(1, files.count())
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return placed.repartition(tasks, "path").mapInArrow(read, schema)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token records and read back."""
    folder = new_workspace(spark, "token-records")
    return read_records(write_records(read_corpus(spark, data_dir, "documents"), folder))
