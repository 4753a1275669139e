"""Training batches of sequences of like length, with as little padding as possible.

The lengths of all sequences are counted in one histogram. Dynamic programming
over it finds the bucket boundaries that minimise the padding of the whole
corpus when every sequence is padded to its bucket's boundary. Batches then
form inside each bucket, each holding as many sequences as its token budget
allows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.byte_bpe import encode_documents, read_ranks
from inkwell.llm.numbering import with_slots
from inkwell.llm.tables import read_corpus
from inkwell.plans.storage import new_workspace, stored

#: Longest sequence, in tokens; longer documents become several sequences.
MAX_TOKENS = 4096
BUCKETS = 16
#: Tokens of a batch, padding included.
BATCH_TOKENS = 65_536


def best_boundaries(lengths: Sequence[int], counts: Sequence[int], buckets: int = BUCKETS) -> list[int]:
    """At most `buckets` boundaries, ascending, with the least total padding over a histogram of lengths.

    The last boundary is the greatest length. No lengths give no boundaries.
    """
    if not len(lengths):
        return []
    order = np.argsort(lengths)
    length = np.asarray(lengths, dtype=np.float64)[order]
    below = np.concatenate([[0.0], np.cumsum(np.asarray(counts, dtype=np.float64)[order])])
    size, rounds = len(length), min(buckets, len(length))
    # cost[j]: padded tokens of the j shortest lengths; a bucket of lengths i..j-1 takes their count times length j-1.
    cost = np.concatenate([[0.0], below[1:] * length])
    starts = []
    for _ in range(rounds - 1):
        next_cost, start = cost.copy(), np.zeros(size + 1, dtype=np.int64)
        for j in range(1, size + 1):
            padded = cost[:j] + (below[j] - below[:j]) * length[j - 1]
            start[j] = int(np.argmin(padded))
            next_cost[j] = padded[start[j]]
        starts.append(start)
        cost = next_cost
    boundaries, end = [], size
    for start in reversed(starts):
        boundaries.append(int(length[end - 1]))
        end = int(start[end])
        if end == 0:
            return boundaries[::-1]
    boundaries.append(int(length[end - 1]))
    return boundaries[::-1]


def _boundary(length: Column, boundaries: Sequence[int]) -> Column:
    return F.array_min(F.filter(F.lit([int(b) for b in boundaries]), lambda b: b >= length))


def pack(
    counts: DataFrame, max_tokens: int = MAX_TOKENS, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS
) -> DataFrame:
    """One row per sequence: `doc_id`, `part`, `start`, `n_tokens`, `bucket_tokens`, `batch` and `place`.

    `counts` has `doc_id` and `n_tokens`. A document of more than `max_tokens`
    is cut into consecutive parts, none of its tokens left out. `bucket_tokens`
    is the length its batch is padded to, `batch` counts from 0 in the bucket,
    and `place` is the row in the batch.
    """
    parts = F.explode(F.sequence(F.lit(0), F.floor((F.col("n_tokens") - 1) / max_tokens).cast("int")))
    whole = F.col("total") - F.col("start")
    sequences = (
        counts.select("doc_id", F.col("n_tokens").alias("total"), parts.alias("part"))
        .withColumn("start", F.col("part").cast("long") * max_tokens)
        .select("doc_id", "part", "start", F.least(whole, F.lit(max_tokens)).cast("int").alias("n_tokens"))
        .checkpoint()
    )
    # One row per length at most, so never more than max_tokens rows.
    histogram = sequences.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n")).collect()
    boundaries = best_boundaries([r["n_tokens"] for r in histogram], [r["n"] for r in histogram], buckets)
    bucketed = sequences.withColumn("bucket_tokens", _boundary(F.col("n_tokens"), boundaries or [max_tokens]))
    capacity = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_tokens")))
    placed = with_slots(bucketed, "bucket_tokens")
    return placed.select(
        *bucketed.columns,
        F.floor(F.col("slot") / capacity).cast("long").alias("batch"),
        (F.col("slot") % capacity).cast("int").alias("place"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    max_tokens: int = MAX_TOKENS,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """The sequences of all documents in their batches: the columns of `pack` and `ids`, the sequence's tokens.

    Every document ends with the id that follows the tokenizer's last one, so
    null and empty texts are sequences of that id alone. `ids` holds no padding.
    """
    end = read_ranks(tokenizer_dir).count(b"\n")
    # Ids may be null or repeated, so each document gets a number, fixed by storing it with the tokens.
    encoded = encode_documents(docs, tokenizer_dir, ending=[end]).select(
        F.monotonically_increasing_id().alias("number"), "doc_id", F.size("ids").alias("n_tokens"), "ids"
    )
    texts = stored(encoded, f"{new_workspace(docs.sparkSession, 'packing')}/tokens")
    counts = texts.select(F.col("number").alias("doc_id"), "n_tokens")
    plan = pack(counts, max_tokens, buckets, batch_tokens).withColumnRenamed("doc_id", "number")
    ids = F.slice("ids", (F.col("start") + 1).cast("int"), F.col("n_tokens")).alias("ids")
    # The plan is narrow: hashing it spares sorting all tokens.
    return texts.drop("n_tokens").join(plan.hint("shuffle_hash"), "number").select(
        "doc_id", "part", "start", "n_tokens", "bucket_tokens", "batch", "place", ids
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of all documents in training batches of 65,536 tokens, padding included."""
    return pack_documents(read_corpus(spark, data_dir, "documents"))
