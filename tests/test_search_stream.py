"""Searches followed as a stream: stops, restarts, retries and failures. All responses here are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from inkwell.jobs.streams import stream_searches
from inkwell.operators import pages as P
from inkwell.plans.storage import new_workspace
from inkwell.schemas import SEARCH_PAGES, SEARCHES
from inkwell.sources.search_api import fetch_pages, live, recorded
from inkwell.sources.tables import read_input
from inkwell.streaming.searches import SearchStream, follow_searches

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def request(spark, base, *ids):
    rows = [(i, "storm", None, NOON.date(), 50, None, NOON) for i in ids]
    spark.createDataFrame(rows, SEARCHES).coalesce(1).write.mode("append").parquet(base)


def api(log: Path, broken: Path, pages: int):
    """An API that answers a page at its second attempt, notes every request, and stops the job while `broken` exists."""

    def fetch(batches):
        import pandas as pd

        for batch in batches:
            for r in batch.to_dict("records"):
                if broken.exists() and r["page"] == pages:
                    raise InterruptedError("stopped")
                with log.open("a") as out:
                    out.write(f"{r['search_id']} {r['page']}\n")
                body = json.dumps({"response": {"status": "ok", "pages": pages, "results": [{"id": f"a{r['page']}"}]}})
                tries = [r | {"attempt": a, "http_status": s, "fetched_at": NOON, "body": b} for a, s, b in ((1, 503, ""), (2, 200, body))]
                yield pd.DataFrame(tries)[SEARCH_PAGES.fieldNames()]

    return lambda requests: requests.repartition(8, "search_id", "page").mapInPandas(fetch, SEARCH_PAGES)


def test_a_restart_asks_for_no_finished_page_again(spark, tmp_path):
    root, log, broken = new_workspace(spark, "search-stream"), tmp_path / "log", tmp_path / "broken"
    state = SearchStream(f"{root}/state", api(log, broken, pages=40), round_pages=15)
    request(spark, f"{root}/requested", 1)
    broken.touch()
    with pytest.raises(Exception, match="stopped"):
        follow_searches(spark, f"{root}/requested", state)
    kept = {(r.search_id, r.page) for r in spark.read.parquet(f"{root}/state/answers").collect()}
    asked = len(log.read_text().splitlines())
    assert (1, 1) in kept and 1 < len(kept) < 40

    broken.unlink()
    request(spark, f"{root}/requested", 1, 2)  # search 1 is requested once more
    follow_searches(spark, f"{root}/requested", state)
    again = [tuple(map(int, line.split())) for line in log.read_text().splitlines()[asked:]]
    assert not kept & set(again) and len(again) == len(set(again)) == 80 - len(kept)
    got = state.pages(spark).collect()
    assert sorted((r.search_id, r.page, r.attempts) for r in got) == [(s, p, 2) for s in (1, 2) for p in range(1, 41)]
    assert state.failures(spark).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_stream_ends_like_one_fetch(spark, folder):
    data = sf_dir(folder)
    searches, responses = read_input(spark, data, "searches").dropDuplicates(["search_id"]), read_input(spark, data, "search_pages")
    fetched = fetch_pages(searches, recorded(responses), new_workspace(spark, "fetch-test"))
    plan = P.landing_plan(searches, P.last_success(fetched)).select("search_id", "n_pages")
    answers = fetched.join(plan, "search_id").filter("page <= n_pages")
    expected = answers.groupBy("search_id", "page").agg(F.count("*").alias("attempts"), F.max_by("body", "attempt").alias("body"))
    got = stream_searches(spark, data)
    assert got.columns == expected.columns and got.count() > 0
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_no_searches_give_no_pages(spark):
    root = new_workspace(spark, "search-stream")
    spark.createDataFrame([], SEARCHES).write.parquet(f"{root}/requested")
    state = SearchStream(f"{root}/state", recorded(spark.createDataFrame([], SEARCH_PAGES)))
    follow_searches(spark, f"{root}/requested", state)
    assert state.pages(spark).count() == state.failures(spark).count() == 0

    request(spark, f"{root}/requested", 7)  # nothing is recorded for it
    follow_searches(spark, f"{root}/requested", state)
    assert [tuple(r) for r in state.failures(spark).collect()] == [(7, "storm", "http_error", 1)]


def test_an_endpoint_without_a_scheme_is_refused_before_any_request():
    with pytest.raises(ValueError, match="http address"):
        live("api.example.org/search")
