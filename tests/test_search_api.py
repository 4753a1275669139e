"""Fetching search pages: retries, page plans and recorded responses. All responses here are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from conftest import sf_dir
from inkwell.operators import pages as P
from inkwell.plans.storage import new_workspace
from inkwell.schemas import SEARCH_PAGES, SEARCHES
from inkwell.sources.search_api import attempts, fetch_pages, recorded
from inkwell.sources.tables import read_input

DAY = dt.date(2026, 3, 1)
NOW = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def _searches(spark, *ids):
    return spark.createDataFrame([(i, "storm", None, DAY, 50, None, NOW) for i in ids], SEARCHES)


def _pages(spark, *rows):
    return spark.createDataFrame([(s, "storm", p, 50, a, status, NOW, body) for s, p, a, status, body in rows], SEARCH_PAGES)


def _body(pages, status="ok"):
    return json.dumps({"response": {"status": status, "pages": pages, "results": [{"id": "a"}]}})


def _made(fetched):
    return sorted((r.search_id, r.page, r.attempt, r.http_status) for r in fetched.collect())


def test_retries_stop_at_the_first_lasting_answer(spark):
    recordings = _pages(
        spark,
        (1, 1, 1, 503, ""), (1, 1, 2, 429, ""), (1, 1, 3, 200, _body(3)), (1, 1, 4, 200, _body(9)),
        *[(1, 2, a, 503, "") for a in range(1, 7)],  # gives up after three retries
        (1, 3, 2, 200, _body(3)),  # its first attempt has no recording
        (2, 1, 1, 401, "denied"), (2, 1, 2, 200, _body(1)),
        (3, 1, 1, 200, _body(2, "error")), (3, 2, 1, 200, _body(2)),
        (4, 1, 1, 200, _body(0)),
    )
    fetched = fetch_pages(_searches(spark, 1, 2, 3, 4, 5), recorded(recordings), new_workspace(spark, "fetch-test"))
    assert _made(fetched) == [
        (1, 1, 1, 503), (1, 1, 2, 429), (1, 1, 3, 200), (1, 2, 1, 503), (1, 2, 2, 503), (1, 2, 3, 503),
        (1, 2, 4, 503), (2, 1, 1, 401), (3, 1, 1, 200), (4, 1, 1, 200),
    ]


def test_a_live_request_waits_longer_before_each_retry(monkeypatch):
    waits = []
    monkeypatch.setattr("time.sleep", waits.append)
    answers = iter([(503, ""), (429, ""), (500, ""), (504, "")])
    made = list(attempts({"search_id": 1, "page": 1}, lambda request: next(answers), backoff=1.0))
    assert [(a["attempt"], a["http_status"]) for a in made] == [(1, 503), (2, 429), (3, 500), (4, 504)]
    assert waits == [1.0, 2.0, 4.0]


def test_requests_default_to_the_look_back(spark):
    asked = []

    def transport(requests):
        asked.extend(requests.collect())
        return recorded(_pages(spark))(requests)

    fetch_pages(_searches(spark, 1), transport, new_workspace(spark, "fetch-test"))
    assert [(r.page, r.from_date, r.to_date) for r in asked] == [(1, DAY - dt.timedelta(days=1), DAY)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fetching_the_recorded_pages_gives_back_the_fetched_table(spark, folder):
    data = sf_dir(folder)
    searches, pages = read_input(spark, data, "searches"), P.unique_attempts(read_input(spark, data, "search_pages"))
    fetched = fetch_pages(searches, recorded(pages), new_workspace(spark, "fetch-test"))
    cols = ["search_id", "term", "page", "page_size", "attempt", "http_status", "body"]
    assert Counter(tuple(r) for r in fetched.select(*cols).collect()) == Counter(_requested(pages.collect(), cols))


def _requested(rows, cols):
    """The recorded rows that a fetcher following the rules asks for: page 1, then 2..N if it is 'ok'."""
    by_page = {}
    for r in rows:
        by_page.setdefault((r.search_id, r.page), []).append(r)
    out = []
    for search in {r.search_id for r in rows}:
        first = sorted(by_page.get((search, 1), []), key=lambda r: r.attempt)
        out += first
        if not first or first[-1].http_status != 200:
            continue
        try:
            response = json.loads(first[-1].body).get("response", {})
        except ValueError:
            continue
        if not isinstance(response, dict) or response.get("status") != "ok":
            continue
        pages = response.get("pages", 1)
        for page in range(2, (int(pages) if str(pages).isdigit() else 1) + 1):
            out += by_page.get((search, page), [])
    return [tuple(getattr(r, c) for c in cols) for r in out]
