"""Clusters against plain exhaustive assignment, on small rows."""

from __future__ import annotations

from hashlib import sha256
from math import floor

import numpy as np

from inkwell.llm import centroids


def plain_clusters(rows: list, dimensions: int, clusters: int, rounds: int) -> list:
    """Every row's figures with whole Python numbers and all distances measured."""
    usable = [(i, v) for i, v in rows if v and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)]
    whole = [(i, [floor(64 * float(np.float32(x))) for x in v]) for i, v in usable]
    first = sorted(whole, key=lambda r: sha256(f"1:{r[0]}".encode()).hexdigest())
    middle = [v for _, v in first[:clusters]]

    def assign() -> list:
        every = [[sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in middle] for _, v in whole]
        return [(d.index(min(d)), min(d)) for d in every]

    for _ in range(rounds):
        chosen = [c for c, _ in assign()]
        for number in set(chosen):
            own = [v for (_, v), c in zip(whole, chosen, strict=True) if c == number]
            middle[number] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    last = assign()
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    total = sum(d for _, d in last)
    return sorted((i, c, d, sum(y for x, y in last if x == c), total, digests[c]) for (i, _), (c, d) in zip(whole, last, strict=True))


def test_clusters_equal_plain_assignment(spark):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((400, 6)).astype(np.float32)
    vectors[100:250] = vectors[7]  # many copies
    vectors[:40] = np.round(vectors[:40])  # many ties
    odd = [None, [], [1.0] * 5, [0.0] * 6, [-0.0] * 6, [float("nan")] + [0.0] * 5, [float("inf")] * 6, [None] + [1.0] * 5]
    rows = [*enumerate(vectors.tolist()), *enumerate(odd, 400), (5, vectors[5].tolist())]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, cluster string")
    for clusters in (1, 7):
        got = centroids.cluster_vectors(frame, dimensions=6, clusters=clusters, rounds=3).collect()
        assert sorted(map(tuple, got)) == plain_clusters(rows, 6, clusters, 3)


def test_a_walk_ends_early_but_not_at_a_tie():
    middle = np.array([[10, 0], [-10, 0], [500, 500], [10, 0]])
    chosen, distance = centroids.nearest(np.array([[0, 0], [499, 499], [10, 1]]), middle)
    assert chosen.tolist() == [0, 2, 0] and distance.tolist() == [100, 2, 1]


def test_few_empty_and_huge_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (None, [3e38, -3e38])], schema)
    assert centroids.cluster_vectors(frame.limit(0), dimensions=2).count() == 0
    got = centroids.cluster_vectors(frame, dimensions=2).collect()
    assert sorted(r.distance for r in got) == [0, 0] and len({r.cluster for r in got}) == 2
