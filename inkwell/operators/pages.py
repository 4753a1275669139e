"""Fetched search pages as tables: decoding, page plans, failures and flat records.

A search is one paginated request. Its pages arrive as rows of (search_id,
page, attempt, http_status, body); retries add attempts. Everything here is a
keyed aggregation or a join between per-search and per-page summaries, so the
records of one search never have to sit in one process: bodies are decoded
where they are read and items are exploded in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from inkwell.functions.instants import utc_iso_text
from inkwell.operators.ranking import earlier_total
from inkwell.schemas import BATCH_RECORD, ENVELOPE, ITEM_FIELDS

PAGE_KEY = ["search_id", "page", "attempt"]


def unique_attempts(pages: DataFrame) -> DataFrame:
    """One row per (search, page, attempt); repeated identical rows count once."""
    return pages.dropDuplicates(PAGE_KEY)


def page_count(text: Column) -> Column:
    """An advertised page count from JSON number or digit text; null when absent or not a count."""
    return F.when(text.rlike(r"^\d+$"), text.try_cast("int"))


def is_json(body: str) -> Column:
    """Whether a text is one JSON value and nothing else."""
    # Parsers stop behind the first value; only inside brackets must it be the whole text.
    inside = (F.concat(F.lit("["), body, F.lit("]")), F.concat(F.lit('{"v":'), body, F.lit("}")))
    return F.get_json_object(inside[0], "$").isNotNull() & F.get_json_object(inside[1], "$").isNotNull()


def decode(pages: DataFrame) -> DataFrame:
    """Adds is_json, status, pages (absent means 1) and the results array to each attempt.

    An empty or missing body, HTML, truncated JSON and JSON followed by other text all give is_json false
    and null envelope fields.
    """
    env = F.from_json("body", ENVELOPE)
    decoded = pages.withColumn("is_json", is_json("body")).withColumn("_env", F.when(F.col("is_json"), env))
    return decoded.select(
        *pages.columns,
        "is_json",
        F.col("_env.response.status").alias("status"),
        F.when(F.col("is_json"), F.coalesce(page_count(F.col("_env.response.pages")), F.lit(1))).alias("pages"),
        F.col("_env.response.results").alias("results"),
    )


def envelope_summary(pages: DataFrame) -> DataFrame:
    """Per attempt: status, page count and number of results, without the bodies."""
    d = decode(unique_attempts(pages))
    count = F.when(F.col("is_json"), F.coalesce(F.size("results"), F.lit(0)).cast("int"))
    return d.select(
        "search_id", "page", "attempt", "http_status", "is_json", "status", "pages", count.alias("result_count")
    )


def last_success(pages: DataFrame) -> DataFrame:
    """Per (search, page): the last attempt with HTTP 200, decoded.

    Bodies of failed attempts are left at the scan, and only the winning body
    is decoded. Jobs store this table and answer everything from it.
    """
    ok = pages.filter(F.col("http_status") == 200).groupBy("search_id", "page")
    return decode(ok.agg(F.max("attempt").alias("attempt"), F.max_by("body", "attempt").alias("body"))).drop("body")


def first_pages(successes: DataFrame) -> DataFrame:
    """Per search: page 1's status and page count, from its last successful attempt."""
    p1 = successes.filter(F.col("page") == 1)
    return p1.select(
        "search_id",
        F.col("is_json").alias("p1_json"),
        F.col("status").alias("p1_status"),
        F.col("pages").alias("p1_pages"),
    )


def verdicts(searches: DataFrame, successes: DataFrame) -> DataFrame:
    """One row per search: page 1's outcome, N, and the first failure (reason null when it lands).

    Pages are examined in fetch order: page 1 fails on a missing HTTP 200, a
    body that is not JSON, or a status other than 'ok'; pages 2..N fail on a
    missing HTTP 200 or a body that is not JSON. Every page question below is
    answered from this table, and `successes` is the stored table of decoded pages.
    """
    first = first_pages(successes)
    s = searches.select("search_id", "term", "page_size", "requested_at").join(first, "search_id", "left")
    page1_reason = (
        F.when(F.col("p1_json").isNull(), F.lit("http_error"))
        .when(~F.col("p1_json"), F.lit("malformed_body"))
        .when(F.coalesce(F.col("p1_status") != "ok", F.lit(True)), F.lit("status_not_ok"))
    )
    n_pages = F.greatest(F.coalesce(F.col("p1_pages"), F.lit(1)), F.lit(1))
    s = s.withColumn("_p1_reason", page1_reason).withColumn("n_pages", n_pages)
    later = s.filter(F.col("_p1_reason").isNull()).select(
        "search_id", F.explode(F.sequence(F.lit(1), F.col("n_pages"))).alias("page")
    ).filter(F.col("page") >= 2)
    checked = later.join(successes.select("search_id", "page", "is_json"), ["search_id", "page"], "left")
    reason = F.when(F.col("is_json").isNull(), F.lit("http_error")).when(~F.col("is_json"), F.lit("malformed_body"))
    bad = checked.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    first_bad = bad.groupBy("search_id").agg(F.min(F.struct("page", "reason")).alias("_f"))
    out = s.join(first_bad, "search_id", "left")
    return out.select(
        "search_id", "term", "page_size", "requested_at", "p1_json", "p1_status", "p1_pages", "n_pages",
        F.coalesce(F.col("_p1_reason"), F.col("_f.reason")).alias("reason"),
        F.when(F.col("_p1_reason").isNotNull(), F.lit(1)).otherwise(F.col("_f.page")).cast("int").alias("failed_page"),
    )


def page_requests(searches: DataFrame, successes: DataFrame) -> DataFrame:
    """One request per page 1..N for each search whose first page succeeded."""
    v = verdicts(searches, successes).filter(F.col("p1_json") & (F.col("p1_status") == "ok"))
    return v.select("search_id", F.explode(F.sequence(F.lit(1), F.col("n_pages"))).alias("page"), "page_size")


def failures_of(v: DataFrame) -> DataFrame:
    return v.filter(F.col("reason").isNotNull()).select("search_id", "term", "reason", "failed_page")


def failed_searches(searches: DataFrame, successes: DataFrame) -> DataFrame:
    """Searches that land nothing, with the first reason and page of failure."""
    return failures_of(verdicts(searches, successes))


def plan_of(v: DataFrame) -> DataFrame:
    """Per search that lands: term, page size, request time and N."""
    return v.filter(F.col("reason").isNull()).select("search_id", "term", "page_size", "requested_at", "p1_pages", "n_pages")


def landing_plan(searches: DataFrame, successes: DataFrame) -> DataFrame:
    return plan_of(verdicts(searches, successes))


def pages_of(plan: DataFrame, successes: DataFrame) -> DataFrame:
    """Decoded pages 1..N of the searches in `plan`, with the plan's columns and how many results each page has."""
    # Counted before the join, so that whoever needs only the number doesn't move the results.
    decoded = successes.select("search_id", "page", "is_json", "status", "results", F.size("results").alias("n_results"))
    return decoded.join(plan, "search_id").filter(F.col("page") <= F.col("n_pages"))


def landing_pages(searches: DataFrame, successes: DataFrame) -> DataFrame:
    """Decoded pages 1..N of every search that lands, with the search's plan columns."""
    return pages_of(plan_of(verdicts(searches, successes)), successes)


def items_of(landing: DataFrame) -> DataFrame:
    """Result items of landing pages in page order, repeats kept, with positions and ordinals.

    A page whose status is not 'ok' contributes nothing. `ordinal` is the
    item's place in the whole search: (page - 1) * page_size + position.
    """
    lp = landing.filter(F.col("status") == "ok")
    items = lp.select(
        "search_id", "term", "page", "page_size", "requested_at", "n_pages",
        F.posexplode("results").alias("position", "item"),
    )
    ordinal = (F.col("page").cast("long") - 1) * F.col("page_size") + F.col("position")
    return items.withColumn("position", F.col("position").cast("int")).withColumn("ordinal", ordinal)


def merged_items(searches: DataFrame, successes: DataFrame) -> DataFrame:
    """Result items of every landing search in page order, repeats kept."""
    return items_of(landing_pages(searches, successes))


def hosted_flag(text: Column) -> Column:
    """A JSON boolean or text true/false in any case; anything else is null."""
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def run_id(search_id: Column, requested_at: Column) -> Column:
    """A UUID-shaped run id derived from the search, the same on every rerun of it."""
    h = F.md5(F.concat_ws("|", F.lit("run"), search_id.cast("string"), F.unix_micros(requested_at).cast("string")))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def records_of(items: DataFrame) -> DataFrame:
    """Flat raw records from merged items, with their run id and search term but no ingestion stamp yet."""
    fields = {raw: F.col(f"item.{api}") for api, raw in ITEM_FIELDS.items()}
    fields["is_hosted"] = hosted_flag(F.col("item.isHosted"))
    return items.select(
        "search_id",
        "page",
        "position",
        *[fields[c].alias(c) for c in (
            "id", "type", "section_id", "section_name", "published_at", "title", "web_url", "api_url",
            "is_hosted", "pillar_id", "pillar_name",
        )],
        run_id(F.col("search_id"), F.col("requested_at")).alias("_run_id"),
        F.col("term").alias("_search_term"),
    )


def room_of(landing: DataFrame) -> DataFrame:
    """Per landing search: its pages, and the most item places that any of them takes."""
    places = F.greatest(F.col("page_size"), F.coalesce("n_results", F.lit(0)), F.lit(1)).cast("long")
    return landing.groupBy("search_id").agg(F.max(places).alias("places"), F.max("n_pages").alias("n_pages"))


def stamped(records: DataFrame, searches: DataFrame, room: DataFrame, after: Column) -> DataFrame:
    """Adds ingestion stamps to records, increasing with (requested_at, page, position).

    `after` is an instant every stamp must exceed (the newest stamp already
    landed). Searches take their turns after it by request order. Each gets as
    many whole seconds as its item places (`room_of`) need at one microsecond
    each, so no number of items is too large.
    """
    turns = searches.select("search_id", "requested_at").join(room, "search_id", "left")
    micros = F.coalesce(F.col("places") * F.col("n_pages"), F.lit(1))
    seconds = F.floor((micros + 999_999) / F.lit(1_000_000)).cast("long")
    starts = earlier_total(turns, ["requested_at", "search_id"], seconds, "_start").select("search_id", "_start", "places")
    place = (F.col("page").cast("long") - 1) * F.col("places") + F.col("position")
    stamp = F.timestamp_micros(F.unix_micros(after) + (F.col("_start") + 1) * F.lit(1_000_000) + place)
    timed = records.join(starts, "search_id").withColumn("_ingested_at_utc", utc_iso_text(stamp))
    return timed.select(*BATCH_RECORD.fieldNames())


def fetch_summary(searches: DataFrame, successes: DataFrame) -> DataFrame:
    """One row per search: page 1's status and count, pages fetched and succeeded, rows landed."""
    v = verdicts(searches, successes)
    status = F.when(F.col("p1_json"), F.col("p1_status"))
    ok = F.coalesce(status == "ok", F.lit(False))
    s = v.select(
        "search_id",
        status.alias("status"),
        F.when(ok, F.col("p1_pages")).alias("pages"),
        F.when(ok, F.greatest(F.col("p1_pages"), F.lit(1))).alias("fetched_pages"),
        F.when(ok, F.col("page_size")).alias("page_size"),
        F.col("reason").isNull().alias("landed"),
    )
    good = successes.filter(F.col("is_json") & (F.col("status") == "ok")).select("search_id", "page")
    ok_pages = (
        s.filter(F.col("fetched_pages").isNotNull())
        .select("search_id", "fetched_pages")
        .join(good, "search_id")
        .filter(F.col("page") <= F.col("fetched_pages"))
        .groupBy("search_id")
        .agg(F.count(F.lit(1)).alias("ok_pages"))
    )
    rows = items_of(pages_of(plan_of(v), successes)).groupBy("search_id").agg(F.count(F.lit(1)).alias("result_rows"))
    out = s.join(ok_pages, "search_id", "left").join(rows, "search_id", "left")
    return out.select(
        "search_id",
        "status",
        F.col("pages").cast("int").alias("pages"),
        F.col("fetched_pages").cast("int").alias("fetched_pages"),
        F.col("page_size").cast("int").alias("page_size"),
        F.coalesce("ok_pages", F.lit(0)).cast("int").alias("ok_pages"),
        F.coalesce("result_rows", F.lit(0)).cast("long").alias("result_rows"),
        "landed",
    )


def retry_stats(searches: DataFrame, pages: DataFrame) -> DataFrame:
    attempts = unique_attempts(pages)
    per = attempts.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("http_status") != 200).alias("retries"),
        F.max("attempt").alias("max_attempts"),
        F.array_sort(F.collect_set(F.when(F.col("http_status") != 200, F.col("http_status")))).alias(
            "failed_statuses"
        ),
        F.max("fetched_at").alias("_last"),
    )
    joined = per.join(searches.select("search_id", "requested_at"), "search_id", "left")
    elapsed = (F.unix_micros("_last") - F.unix_micros("requested_at")) / F.lit(1_000_000.0)
    return joined.select(
        "search_id", "attempts", "retries", F.col("max_attempts").cast("int").alias("max_attempts"),
        "failed_statuses", elapsed.alias("elapsed_seconds"),
    )


def short_pages(searches: DataFrame, successes: DataFrame) -> DataFrame:
    """Non-final pages of landing searches that returned fewer results than the page size."""
    lp = landing_pages(searches, successes).filter(F.col("page") < F.col("n_pages"))
    got = F.when(F.col("status") == "ok", F.coalesce(F.size("results"), F.lit(0))).otherwise(F.lit(0))
    out = lp.select("search_id", "page", F.col("page_size").alias("expected"), got.cast("int").alias("got"))
    return out.filter(F.col("got") < F.col("expected"))


def lookback_window(searches: DataFrame) -> DataFrame:
    """Effective date range per search: a missing start is the end minus the look-back days (default 1)."""
    start = F.coalesce(F.col("from_date"), F.date_sub("to_date", F.coalesce(F.col("overlap_days"), F.lit(1))))
    out = searches.select("search_id", start.alias("from_date"), "to_date")
    valid = F.coalesce(F.col("from_date") <= F.col("to_date"), F.lit(False))
    days = F.when(valid, F.datediff("to_date", "from_date") + 1).otherwise(F.lit(0))
    return out.select("search_id", "from_date", "to_date", valid.alias("valid"), days.cast("int").alias("days"))


def coverage_gaps(searches: DataFrame, successes: DataFrame) -> DataFrame:
    """Per normalised term, runs of days inside its covered period that no landing search covered."""
    from inkwell.functions.text import normalize_term

    landed_ids = landing_plan(searches, successes).select("search_id")
    ranges = lookback_window(searches).filter("valid").join(landed_ids, "search_id")
    ranges = ranges.join(searches.select("search_id", normalize_term("term").alias("term")), "search_id")
    covered = ranges.select("term", F.explode(F.sequence("from_date", "to_date")).alias("day")).distinct()
    bounds = covered.groupBy("term").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    period = bounds.select("term", F.explode(F.sequence("lo", "hi")).alias("day"))
    gaps = period.join(covered, ["term", "day"], "left_anti")
    island = F.date_sub("day", F.row_number().over(Window.partitionBy("term").orderBy("day")))
    runs = gaps.withColumn("_island", island).groupBy("term", "_island").agg(
        F.min("day").alias("gap_start"), F.max("day").alias("gap_end"), F.count(F.lit(1)).alias("days")
    )
    return runs.select("term", "gap_start", "gap_end", F.col("days").cast("int").alias("days"))
