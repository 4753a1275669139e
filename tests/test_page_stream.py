"""Streamed pages end like the batch, however answers are split over batches."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from inkwell.operators import pages as P
from inkwell.plans.storage import new_workspace
from inkwell.schemas import SEARCH_PAGES, TABLES
from inkwell.streaming.pages import PageStream

NOON = dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)


def answer(search: int, page: int, attempt: int, ids: list[str] | None, pages: int = 1, status: int = 200, size: int = 2):
    """A made-up response; without ids, a body that is no JSON."""
    body = "<html>" if ids is None else json.dumps({"response": {"status": "ok", "pages": pages, "results": [{"id": i} for i in ids]}})
    return {"search_id": search, "term": "t", "page_size": size, "page": page, "attempt": attempt, "http_status": status,
            "fetched_at": NOON, "body": body}


def searches_of(spark, sizes: dict[int, int]):
    schema = TABLES["searches"]
    rows = [{"search_id": s, "term": f"t{s}", "page_size": n, "to_date": NOON.date(), "requested_at": NOON + dt.timedelta(hours=-s)}
            for s, n in sizes.items()]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def pages_of(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in SEARCH_PAGES.fieldNames()) for r in rows], SEARCH_PAGES)


ANSWERS = [
    answer(1, 1, 1, ["a", "b"], pages=3),
    answer(1, 2, 1, None),
    answer(1, 2, 2, ["c"]),  # mends page 2
    answer(1, 3, 1, ["d", "e", "f"]),  # more items than asked for
    answer(2, 1, 1, ["old"]),
    answer(2, 1, 2, ["new", "newer"]),  # replaces what had landed
    answer(3, 1, 1, ["gone"]),
    answer(3, 1, 2, None),  # withdraws it
    answer(4, 1, 1, ["x"], status=503),
]


@pytest.mark.parametrize("seed", range(3))
def test_any_order_of_answers_ends_like_the_batch(spark, seed):
    draw = random.Random(seed)
    rows = [*ANSWERS, ANSWERS[0], ANSWERS[5]]  # two responses are replayed
    draw.shuffle(rows)
    searches = searches_of(spark, {1: 2, 2: 2, 3: 2, 4: 2, 5: 2})
    state = PageStream(new_workspace(spark, "page-stream"), searches, F.lit(NOON))
    state.init(spark)
    for number in range(3):
        part = pages_of(spark, rows[number::3])
        state.process(part, number)
        if number == 1:
            state.process(part, number)  # a replayed batch
    successes = P.last_success(pages_of(spark, rows))
    landing = P.landing_pages(searches, successes)
    batch = P.stamped(P.records_of(P.items_of(landing)), searches, P.room_of(landing), F.lit(NOON))
    assert sorted(map(str, state.records(spark).collect())) == sorted(map(str, batch.collect()))
    assert sorted(r.id for r in batch.collect()) == ["a", "b", "c", "d", "e", "f", "new", "newer"]
    assert sorted(map(tuple, state.finish(spark).collect())) == sorted(map(tuple, P.failed_searches(searches, successes).collect()))
