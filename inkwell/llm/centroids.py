"""Clusters of vectors around centroids, with the nearest centroid found by the threshold algorithm.

For every dimension the centroids are listed in order of their value. A vector
walks outward from its own value in all lists at once and measures its whole
distance to each centroid it meets. A centroid not met yet is at least as far
away as the sum of the distances at the lists' frontiers, so the walk ends as
soon as that sum exceeds the best distance. A sum that only equals it may
still hide a centroid of a smaller number, so the walk goes on then.

Vectors are whole numbers, so sums, means and distances are exact and don't
depend on how Spark divides the rows. Only centroids pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.tables import read_corpus
from inkwell.plans.storage import new_workspace, stored

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
#: A component is multiplied by this and rounded down.
SCALE = 64
#: Greater components are cut to this, so that every distance fits a long.
LIMIT = 1 << 27
#: Vectors that walk together.
TOGETHER = 4096


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (ties: the smaller number) and squared distance, in whole numbers."""
    count, (number, dimensions) = len(centroids), vectors.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, axis=0)
    # Beyond both ends lies a value that is farther than any other.
    lists = np.vstack([np.full(dimensions, -8 * LIMIT), lists, np.full(dimensions, 8 * LIMIT)])
    order = np.vstack([order[:1], order, order[:1]])
    above = np.column_stack([np.searchsorted(lists[:, d], vectors[:, d]) for d in range(dimensions)])
    below, every = above - 1, np.arange(dimensions)
    best, chosen = np.full(number, np.iinfo(np.int64).max), np.full(number, count)
    met, walking = np.zeros((number, count), bool), np.arange(number)
    while len(walking):
        own, up, down = vectors[walking], above[walking], below[walking]
        far_up, far_down = lists[up, every] - own, own - lists[down, every]
        upward = far_up < far_down
        new = np.zeros((len(walking), count), bool)
        new[np.arange(len(walking))[:, None], order[np.where(upward, up, down), every]] = True
        new &= ~met[walking]
        met[walking] |= new
        for centroid in range(count):
            here = np.flatnonzero(new[:, centroid])
            rows, distance = walking[here], ((own[here] - centroids[centroid]) ** 2).sum(axis=1)
            closer = (distance < best[rows]) | ((distance == best[rows]) & (centroid < chosen[rows]))
            best[rows[closer]], chosen[rows[closer]] = distance[closer], centroid
        above[walking], below[walking] = up + upward, down - ~upward
        frontier = (np.minimum(far_up, far_down) ** 2).sum(axis=1)
        walking = walking[(frontier <= best[walking]) & ~met[walking].all(axis=1)]
    return chosen, best


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """The batch's vectors in pieces, as whole numbers, with their centroids and distances."""
    flat = batch.column(batch.num_columns - 1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.clip(np.floor(SCALE * flat), -LIMIT, LIMIT).astype(np.int64).reshape(batch.num_rows, -1)
    for start in range(0, len(whole), TOGETHER):
        piece = slice(start, start + TOGETHER)
        yield piece, whole[piece], *nearest(whole[piece], centroids)


def usable(vectors: DataFrame, embedding: str, dimensions: int) -> DataFrame:
    """Rows whose vector has so many components, all of them finite numbers."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter((F.size(embedding) == dimensions) & finite)


def first_centroids(rows: DataFrame, clusters: int) -> np.ndarray:
    """The vectors with the smallest digests of their ids."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = rows.orderBy(digest, "embedding").limit(clusters).select("embedding").collect()
    values = np.array([row.embedding for row in chosen], np.float64)
    return np.clip(np.floor(SCALE * values), -LIMIT, LIMIT).astype(np.int64)


def next_centroids(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each centroid's vectors, rounded down; a centroid without vectors stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, vectors, chosen, _ in _assigned(batch, centroids):
                np.add.at(sums, chosen, vectors)
                counts += np.bincount(chosen, minlength=len(centroids))
        columns = [pa.array(range(len(centroids)), pa.int32()), pa.array(counts), pa.array(list(sums), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

    added = rows.select("embedding").mapInArrow(add, "cluster int, n long, sums array<long>")
    totals = added.groupBy("cluster").agg(F.sum("n"), *(F.sum(F.get("sums", F.lit(d))) for d in range(centroids.shape[1])))
    moved = centroids.copy()
    for cluster, count, *sums in totals.collect():
        if count:
            moved[cluster] = [total // count for total in sums]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    dimensions: int = DIMENSIONS,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Assigns every usable vector to a cluster after `rounds` moves of the centroids.

    One row per row: `vec_id`, `cluster`, squared `distance` in whole numbers,
    its sum over the cluster (`cluster_inertia`) and over all (`inertia`), null
    where it exceeds a long, and the digest of the centroid. Null vectors,
    those of another length and those with null or non-finite components take
    no part. Repeated rows count as often as they occur. With fewer vectors
    than clusters, each is a first centroid.
    """
    named = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"))
    rows = usable(named, "embedding", dimensions)
    centroids = first_centroids(rows, clusters)
    schema = "vec_id long, cluster int, distance long"
    if not len(centroids):
        columns = f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string"
        return vectors.sparkSession.createDataFrame([], columns)
    for _ in range(rounds):
        centroids = next_centroids(rows, centroids)
    last = stored(rows.mapInArrow(_assigner(centroids), schema), new_workspace(vectors.sparkSession, "clusters"))
    sums = dict(last.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())

    def fitting(total: int) -> int | None:
        return int(total) if total < 1 << 63 else None

    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, fitting(total), fitting(sum(sums.values())), digests[c]) for c, total in sums.items()]
    names = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    return last.join(F.broadcast(vectors.sparkSession.createDataFrame(facts, names)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _assigner(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, _, chosen, distance in _assigned(batch, centroids):
                ids = batch.column(0)[piece]
                yield pa.RecordBatch.from_arrays([ids, pa.array(chosen, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return assign


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in sixteen clusters."""
    return cluster_vectors(read_corpus(spark, data_dir, "embeddings"))
