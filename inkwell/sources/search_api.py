"""Fetches every page of news searches as a Spark job, from the live API or from recorded responses.

A transport answers a table of page requests (search_id, term, from_date,
to_date, page_size, page) with one row per attempt, in the fetched-pages
schema that every page job reads. Page 1 of all searches is asked for first;
it tells how many pages follow, and those are then spread over the tasks,
whichever search they belong to. All attempts at a page come from one task.

Statuses 429, 500, 502, 503 and 504 are retried, three times at most; any
other status ends the page.
"""

from __future__ import annotations

import datetime as dt
import http.client
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.operators import pages as P
from inkwell.plans.storage import stored
from inkwell.schemas import SEARCH_PAGES

TRANSIENT = (429, 500, 502, 503, 504)
ATTEMPTS = 4

Transport = Callable[[DataFrame], DataFrame]


def recorded(pages: DataFrame) -> Transport:
    """Answers attempt k at a page with the response recorded for it; one without a recording ends the page."""

    def answer(requests: DataFrame) -> DataFrame:
        status = [F.max(F.when(F.col("attempt") == k, F.col("http_status"))) for k in range(1, ATTEMPTS + 1)]
        last = F.coalesce(
            *[F.when(s.isNull() | ~s.isin(*TRANSIENT), F.lit(k)) for k, s in enumerate(status, 1)], F.lit(ATTEMPTS)
        )
        ends = pages.groupBy("search_id", "page").agg(last.alias("_last"))
        responses = P.unique_attempts(pages).select("search_id", "page", "attempt", "http_status", "fetched_at", "body")
        answered = requests.join(ends, ["search_id", "page"]).join(responses, ["search_id", "page"])
        made = answered.filter(F.col("attempt").between(1, F.col("_last"))).select(*SEARCH_PAGES.fieldNames())
        return made.repartition("search_id", "page")

    return answer


def http_get(endpoint: str, api_key: str, timeout: float) -> Callable[[dict], tuple[int, str]]:
    """A function that sends one page request; its key stands in the request alone, never in what it returns."""

    def get(request: dict) -> tuple[int, str]:
        query = {
            "q": request["term"],
            "from-date": request["from_date"],
            "to-date": request["to_date"],
            "page-size": request["page_size"],
            "page": request["page"],
            "api-key": api_key,
        }
        try:
            with urllib.request.urlopen(f"{endpoint}?{urllib.parse.urlencode(query)}", timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", "replace")
        except (OSError, http.client.HTTPException):  # unreachable, too slow, or cut off within the answer
            return 504, ""

    return get


def attempts(request: dict, get: Callable[[dict], tuple[int, str]], backoff: float) -> Iterator[dict]:
    """All attempts at one page, waiting twice as long before each further one."""
    for attempt in range(1, ATTEMPTS + 1):
        status, body = get(request)
        now = dt.datetime.now(dt.timezone.utc)
        yield request | {"attempt": attempt, "http_status": status, "fetched_at": now, "body": body}
        if status not in TRANSIENT:
            return
        if attempt < ATTEMPTS:
            time.sleep(backoff * 2 ** (attempt - 1))


def live(
    endpoint: str, api_key_env: str = "SEARCH_API_KEY", timeout: float = 30.0, backoff: float = 1.0, tasks: int = 8
) -> Transport:
    """Asks the API itself; `tasks` bounds the requests under way at a time.

    Each executor reads the key from its own environment.
    """
    if not endpoint.startswith(("https://", "http://")):
        raise ValueError(f"the endpoint must be an http address: {endpoint}")  # later, the message would hold the key

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = http_get(endpoint, os.environ.get(api_key_env, ""), timeout)
        for batch in batches:
            for request in batch.to_dict("records"):
                yield pd.DataFrame(attempts(request, get, backoff))[SEARCH_PAGES.fieldNames()]

    return lambda requests: requests.repartition(tasks, "search_id", "page").mapInPandas(fetch, SEARCH_PAGES)


def first_requests(searches: DataFrame) -> DataFrame:
    """A request for page 1 of each search, over its effective date range."""
    window = P.lookback_window(searches).select("search_id", "from_date", "to_date")
    return searches.select("search_id", "term", "page_size").join(window, "search_id").withColumn("page", F.lit(1))


def later_requests(first: DataFrame, answers: DataFrame) -> DataFrame:
    """Requests for pages 2..N, N as page 1 tells; none past a first page that isn't 'ok'."""
    opened = P.last_success(answers).filter(F.col("is_json") & (F.col("status") == "ok"))
    page = F.explode(F.sequence(F.lit(1), F.greatest("pages", F.lit(1)))).alias("page")
    return first.drop("page").join(opened.select("search_id", page), "search_id").filter(F.col("page") > 1)


def fetch_pages(searches: DataFrame, transport: Transport, root: str) -> DataFrame:
    """Every attempt at every page of the searches.

    Responses are stored under `root` as they come, so no later step asks again.
    """
    asked = first_requests(searches)
    first = stored(transport(asked), f"{root}/first_pages")
    return first.unionByName(stored(transport(later_requests(asked, first)), f"{root}/later_pages"))
