"""Global ordinals match a plain sort, whatever the partitioning."""

from __future__ import annotations

import random

from inkwell.operators.ranking import global_ordinal


def test_ordinals_follow_the_sort(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k INT, i INT").repartition(13)
    got = {(r.k, r.i): r.ordinal for r in global_ordinal(df, ["k", "i"], partitions=5).collect()}
    expected = {key: n for n, key in enumerate(sorted(rows), start=1)}
    assert got == expected


def test_empty_input(spark):
    df = spark.createDataFrame([], "k INT")
    assert global_ordinal(df, ["k"]).count() == 0
