"""Article lifetimes against a brute-force count, with the run table broadcast and shuffled."""

from __future__ import annotations

import datetime as dt
import random


from inkwell.operators import history


def made_up_feed(seed: int = 5):
    # Invented runs and articles: one run carries most sightings, some ids are
    # empty, and a few articles are seen in scattered runs.
    rng = random.Random(seed)
    base = dt.datetime(2026, 3, 1)
    runs = [(f"run-{i:03d}", base + dt.timedelta(minutes=30 * i)) for i in range(40)]
    bronze = []
    for i in range(1500):
        run_id, start = runs[7] if rng.random() < 0.4 else rng.choice(runs)
        art = rng.choice(["", "x"] + [f"a{k}" for k in range(60)])
        bronze.append((art, run_id, start + dt.timedelta(seconds=rng.randint(0, 60))))
    current = [(f"a{k}", base - dt.timedelta(hours=k)) for k in range(0, 60, 2)] + [("x", base)]
    return bronze, current


def brute_force(bronze, current):
    starts = {}
    for _, run_id, ts in bronze:
        starts[run_id] = min(ts, starts.get(run_id, ts))
    order = {r: n for n, r in enumerate(sorted(starts, key=lambda r: (starts[r], r)), 1)}
    out = set()
    for art, published in current:
        rows = [(run_id, ts) for a, run_id, ts in bronze if a == art]
        if not rows:
            continue
        first, last = min(ts for _, ts in rows), max(ts for _, ts in rows)
        seen = {r for r, _ in rows}
        span = max(order[r] for r in seen) - min(order[r] for r in seen) + 1
        hours = lambda t: round((t - published).total_seconds() / 3600, 6)
        out.add((art, published, first, last, hours(first), hours(last), len(rows), len(seen), span,
                 round(len(seen) / span, 6)))
    return out


def test_lifetimes_match_brute_force(spark):
    bronze, current = made_up_feed()
    b = spark.createDataFrame(bronze, "id STRING, _run_id STRING, _ingested_at_utc TIMESTAMP")
    c = spark.createDataFrame(current, "id STRING, published_at TIMESTAMP")
    rows = history.article_lifetime(b, c).collect()
    got = {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows}
    assert got == brute_force(bronze, current)
