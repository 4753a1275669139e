"""Nearest vectors by a forest of hash prefixes.

Vectors are dealt to shards of bounded size. In a shard, every tree gives each
vector a string of random-hyperplane bits and keeps the strings sorted, so all
vectors that share a prefix with a query lie side by side. A query descends to
its longest matching prefix in each tree, then ascends in all trees together,
one bit at a time, until the ranges hold enough candidates. Those are ranked
by exact distance, and the best of all shards are merged.

Equal vectors are one entry of the forest, so copies neither fill a query's
candidates nor slow it down. Queries meet the shards in blocks, so no task
holds more than one shard and one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from inkwell.llm.tables import read_corpus
from inkwell.plans import storage

NEAREST = 10
TREES = 48
#: Length of a hash string.
BITS = 24
#: Candidates looked for in a shard, as a share of its vectors, repeats over trees included.
CANDIDATE_SHARE = 1.0
SHARD_VECTORS = 4096
BLOCK_QUERIES = 2048
LEAST_SHARDS = 16
SEED = 7


def _codes(vectors: np.ndarray, trees: int, bits: int) -> np.ndarray:
    """Hash strings as integers, one row per tree. All shards use the same planes."""
    planes = np.random.default_rng(SEED).standard_normal((vectors.shape[1], trees * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), trees, bits)
    return (signs @ (1 << np.arange(bits - 1, -1, -1, dtype=np.int64))).T


class PrefixForest:
    """Sorted hash strings of distinct vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS):
        self.vectors, self.trees, self.bits = vectors, trees, bits
        codes = _codes(vectors, trees, bits)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query the rows that share the longest prefixes with it, at least `wanted` if there are so many.

        All trees stand at the same prefix length when the ascent ends; rows
        found in several trees count several times towards `wanted`.
        """
        codes = _codes(queries, self.trees, self.bits)
        low = np.empty((self.bits + 1, self.trees, len(queries)), dtype=np.int64)
        high = np.empty_like(low)
        for length in range(self.bits + 1):
            rest = self.bits - length
            for tree in range(self.trees):
                first = codes[tree] >> rest << rest
                low[length, tree] = np.searchsorted(self.sorted[tree], first)
                high[length, tree] = np.searchsorted(self.sorted[tree], first + (1 << rest))
        enough = (high - low).sum(axis=1) >= wanted
        enough[0] = True  # the empty prefix holds every row
        length = self.bits - np.argmax(enough[::-1], axis=0)
        for query, level in enumerate(length):
            found = np.zeros(len(self.vectors), dtype=bool)
            for tree in range(self.trees):
                found[self.order[tree, low[level, tree, query] : high[level, tree, query]]] = True
            yield np.flatnonzero(found)


def _search(group: pa.Table, nearest: int, trees: int, share: float) -> pa.Table:
    """The nearest of one shard for each query of one block."""
    names = ["query_id", "vec_id", "score"]
    asked = group.column("asked").to_numpy(zero_copy_only=False)
    ids = group.column("vec_id").to_numpy()
    vectors = np.stack(group.column("vector").to_numpy(zero_copy_only=False)).astype(np.float64)
    queries, rows, out = np.flatnonzero(asked), np.flatnonzero(~asked), []
    if len(queries) and len(rows):
        rows = rows[np.argsort(ids[rows], kind="stable")]
        distinct, member = np.unique(vectors[rows], axis=0, return_inverse=True)
        by_vector = np.argsort(member.ravel(), kind="stable")  # ids stay ascending within a vector
        ends = np.cumsum(np.bincount(member.ravel(), minlength=len(distinct)))
        # Of equal vectors only the smallest ids can be among the nearest; one more stands in for the query's own.
        copies = [ids[rows[by_vector[a:b]]][: nearest + 1] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        # An id may have several vectors; more than this many always belong to more than `nearest` ids.
        enough = nearest * int(np.unique(ids[rows], return_counts=True)[1].max())
        forest = PrefixForest(distinct, trees)
        found = forest.candidates(vectors[queries], max(int(share * len(distinct)), trees * (enough + 1)))
        for query, near in zip(queries, found, strict=True):
            distance = np.sqrt(((distinct[near] - vectors[query]) ** 2).sum(axis=1))
            if len(near) > enough + 1:
                near = near[keep := distance <= np.partition(distance, enough)[enough]]
                distance = distance[keep]
            hits = sorted((d, i) for n, d in zip(near, distance, strict=True) for i in copies[n] if i != ids[query])
            best = {}
            for d, i in hits:
                best.setdefault(i, d)
            out += [(ids[query], i, d) for i, d in islice(best.items(), nearest)]
    columns = zip(*out, strict=True) if out else ((), (), ())
    types = (pa.int64(), pa.int64(), pa.float64())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not all zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    nearest: int = NEAREST,
    trees: int = TREES,
    share: float = CANDIDATE_SHARE,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The `nearest` rows of smallest Euclidean distance for each row that `is_query` selects, its own id left out.

    Returns `query_id`, `rank` from 1, `vec_id` and `score` (the distance).
    Ties go to the smaller id. Unusable vectors (see `usable`) and null ids
    take no part; vectors of different lengths never meet. Repeated rows count
    as one candidate, and so does an id with several vectors, at its smallest
    distance. With fewer candidates than `nearest`, all are returned.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"), is_query.alias("query"))
    rows = rows.filter(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    once = rows.groupBy("vec_id", "vector").agg(F.max("query").alias("query")).withColumn("size", F.size("vector"))
    rows = storage.stored(once, f"{storage.new_workspace(vectors.sparkSession, 'neighbours')}/vectors")
    counts = rows.agg(F.count(F.lit(1)), F.count_if("query")).first()
    shards = max(LEAST_SHARDS, -(-counts[0] // SHARD_VECTORS))
    blocks = max(1, -(-counts[1] // BLOCK_QUERIES))
    dealt = F.xxhash64("vec_id", "vector")

    def spread(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    stored = rows.select("vec_id", "vector", "size", F.lit(False).alias("asked"), F.pmod(dealt, F.lit(shards)).cast("int").alias("shard"), spread(blocks).alias("block"))
    asked = rows.filter("query").select("vec_id", "vector", "size", F.lit(True).alias("asked"), spread(shards).alias("shard"), F.pmod(dealt, F.lit(blocks)).cast("int").alias("block"))

    def search(group: pa.Table) -> pa.Table:
        return _search(group, nearest, trees, share)

    found = stored.unionByName(asked).groupBy("size", "shard", "block").applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    nearest_of_id = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = nearest_of_id.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= nearest)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
