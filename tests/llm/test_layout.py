"""Sharding, packing and nearest vectors on small rows."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from inkwell.llm import byte_bpe, neighbours, packing, sharding


def test_shards_are_gapless_and_grow_without_moves(spark):
    texts = [(i if i % 50 else None, "é" * (i % 9) if i % 7 else None) for i in range(3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    layout = sharding.even_layout(24)
    placed = sharding.place_documents(docs, layout)
    placed = placed.withColumn("grown", sharding.shard_of(F.col("doc_id"), sharding.grown(layout))).collect()
    slots = defaultdict(list)
    for row in placed:
        slots[row.shard].append(row.slot)
        assert row.grown in (row.shard, 24)
    assert len(placed) == 3000 and set(slots) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_weights_move_documents_only_where_they_change(spark):
    layout = sharding.even_layout(24)
    heavier = [sharding.Shard(s.number, s.region, s.rack, 3.0 if s.number == 5 else 1.0) for s in layout]
    keys = spark.range(20_000)
    moved = keys.select(sharding.shard_of(F.col("id"), layout).alias("old"), sharding.shard_of(F.col("id"), heavier).alias("new"))
    region = {s.number: s.region for s in layout}
    rows = moved.filter("old != new").collect()
    assert rows and all(region[r.new] == region[5] for r in rows)
    share = moved.filter("new = 5").count() / 20_000
    assert abs(share - 3 / 26) < 0.015


def padding(lengths, counts, boundaries):
    return sum(n * (min(b for b in boundaries if b >= x) - x) for x, n in zip(lengths, counts, strict=True))


def test_boundaries_are_the_best_ones():
    rng = np.random.default_rng(1)
    for size in range(1, 9):
        lengths = sorted(rng.choice(100, size, replace=False) + 1)
        counts = rng.integers(1, 50, size)
        for buckets in (1, 2, 3):
            got = packing.best_boundaries(lengths, counts, buckets)
            every = [(*c, lengths[-1]) for r in range(buckets) for c in combinations(lengths[:-1], r)]
            assert len(got) <= buckets
            assert padding(lengths, counts, got) == min(padding(lengths, counts, b) for b in every)
    assert packing.best_boundaries([], []) == []


def test_batches_hold_every_token_once(spark):
    counts = {i: n for i, n in enumerate([1, 1, 5, 90, 100, 101, 250, 1000, *range(1, 60)])}
    frame = spark.createDataFrame(list(counts.items()), "doc_id long, n_tokens long")
    rows = packing.pack(frame, max_tokens=100, buckets=4, batch_tokens=400).collect()
    tokens, batches = defaultdict(int), defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.doc_id, r.part)):
        assert row.start == tokens[row.doc_id] and row.n_tokens <= row.bucket_tokens
        tokens[row.doc_id] += row.n_tokens
        batches[row.bucket_tokens, row.batch].append(row.place)
    assert tokens == counts and len({b for b, _ in batches}) <= 4
    assert all(sorted(p) == list(range(len(p))) and len(p) * b <= 400 for (b, _), p in batches.items())
    assert packing.pack(frame.limit(0)).count() == 0


def test_batches_carry_the_tokens_of_every_text(spark):
    texts = ["the grey sea " * 50, None, "", "old mills", "quiet farms and a river", "old mills"]
    docs = spark.createDataFrame(list(zip([1, 2, None, None, 3, 3], texts, strict=True)), "doc_id long, text string")
    bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks())
    end = byte_bpe.read_ranks().count(b"\n")
    read, batches = [], defaultdict(list)
    for row in packing.pack_documents(docs, max_tokens=40, buckets=3, batch_tokens=80).collect():
        assert len(row.ids) == row.n_tokens <= row.bucket_tokens
        batches[row.bucket_tokens, row.batch].append(row.place)
        read.append((row.doc_id, row.part, row.ids))
    assert all(sorted(p) == list(range(len(p))) and len(p) * b <= 80 for (b, _), p in batches.items())
    long = [i for _, _, ids in sorted(r for r in read if r[0] == 1) for i in ids]
    assert long == [*bpe.encode(texts[0]), end]
    short = sorted((str(i), [*bpe.encode(t), end]) for i, t in zip([2, None, None, 3, 3], texts[1:], strict=True))
    assert sorted((str(i), ids) for i, _, ids in read if i != 1) == short


def test_neighbours_reach_high_recall_and_exact_ties(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 16)).astype(np.float32)
    vectors[1000:2000] = vectors[7]  # a third of all rows are copies
    odd = [None, [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [*enumerate(vectors.tolist()), *enumerate(odd, 3000), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for row in neighbours.nearest_vectors(frame, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got[row.query_id].append((row.vec_id, row.score))
    assert set(got) == set(range(0, 3000, 100))
    exact, hits = vectors.astype(np.float64), 0
    for query, near in got.items():
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(3000), distance)) if i != query][:10]
        hits += len({i for i, _ in near} & set(best))
        assert len(near) == 10 and all(abs(distance[i] - score) < 1e-12 for i, score in near)
    assert hits / (10 * len(got)) >= 0.9
    assert [i for i, _ in got[1500]] == [7, *range(1000, 1009)]
    assert neighbours.nearest_vectors(frame.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_leave_room_for_other_neighbours(spark):
    line = [(i, [1.0, float(i)]) for i in range(40)]
    again = [(1, [1.0, 1.0])] * 20 + [(2, [1.0, 2.0 + i / 100]) for i in range(1, 30)]
    frame = spark.createDataFrame(line + again, "vec_id long, embedding array<float>")
    got = neighbours.nearest_vectors(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(i, i, float(i)) for i in range(1, 11)]


def test_a_shard_finds_enough_ids_among_repeated_ones():
    stored = [(1, [1.0, 1.0])] * 20 + [(2, [1.0, 2.0 + i / 100]) for i in range(30)] + [(i, [1.0, float(i)]) for i in range(3, 40)]
    rows = [(0, [1.0, 0.0], True), *((i, v, False) for i, v in dict.fromkeys((i, tuple(v)) for i, v in stored))]
    ids, vectors, asked = zip(*rows, strict=True)
    found = neighbours._search(pa.table({"vec_id": ids, "vector": list(map(list, vectors)), "asked": asked}), 10, 48, 1.0)
    assert found.column("vec_id").to_pylist() == list(range(1, 11))
