"""Label validity runs against a brute-force walk over hand-made sightings."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from inkwell.operators.history import label_validity

SCHEMA = StructType(
    [
        StructField("section_id", StringType(), True),
        StructField("section_name", StringType(), True),
        StructField("_ingested_at_utc", TimestampType(), True),
    ]
)


def brute_force(rows):
    """Walks each key's distinct sightings in (time, label) order and cuts a run at each label change."""
    kept = sorted({r for r in rows if r[0] is not None and r[1] is not None and r[1].strip()})
    by_key: dict[str, list] = {}
    for key, label, ts in kept:
        by_key.setdefault(key, []).append((ts, label))
    out = set()
    for key, seq in by_key.items():
        seq.sort()
        starts = [seq[0]] + [cur for prev, cur in zip(seq, seq[1:]) if cur[1] != prev[1]]
        for i, (ts, label) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            out.add((key, label, ts, nxt, i + 1, nxt is None))
    return out


def made_up_sightings(seed: int = 11):
    # Invented section keys and labels: one hot key flipping between labels
    # across many hours, same-instant ties, repeated rows and blank labels.
    rng = random.Random(seed)
    start = dt.datetime(2026, 1, 1, 0, 0)
    rows = []
    for i in range(3000):
        ts = start + dt.timedelta(minutes=rng.randint(0, 60 * 72), microseconds=rng.choice([0, 1, 2]))
        rows.append(("hot", rng.choice(["News", "News", "World news", "news"]), ts))
    for i in range(200):
        ts = start + dt.timedelta(hours=rng.randint(0, 48))
        rows.append((rng.choice(["a", "b", "c"]), rng.choice(["Alpha", "Beta", " ", "", None]), ts))
    tie = start + dt.timedelta(hours=5)
    rows += [("tie", "Zed", tie), ("tie", "Ann", tie), ("tie", "Ann", tie + dt.timedelta(hours=2))]
    rows += [(None, "Orphan", start), ("solo", "Only", start)] * 2
    return rows


def test_runs_match_brute_force(spark):
    rows = made_up_sightings()
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        got = {tuple(r) for r in label_validity(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == brute_force(rows)


def test_same_instant_labels_order_by_text(spark):
    t = dt.datetime(2026, 2, 1, 12, 0)
    rows = [("k", "Zed", t), ("k", "Ann", t)]
    got = sorted(tuple(r) for r in label_validity(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("k", "Ann", t, t, 1, False), ("k", "Zed", t, None, 2, True)]
