"""Articles that later searches should have returned but did not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from inkwell.functions.instants import utc_day
from inkwell.functions.text import normalize_term
from inkwell.operators import pages as P
from inkwell.operators.refine import non_empty


def withdrawn(current: DataFrame, searches: DataFrame, successes: DataFrame) -> DataFrame:
    """Current articles missed by a complete search made after they were last seen.

    A search should return an article if all its pages are 'ok', it asks for
    the term that found the article, and its dates include the publication
    day. Articles and searches meet per term and day in order of time, so no
    article is paired with every search.
    """
    plan = P.landing_plan(searches, successes)
    pages = P.pages_of(plan, successes)
    returned = P.items_of(pages).groupBy(F.col("item.id").alias("id")).agg(F.max("requested_at").alias("_returned"))
    seen = non_empty(current, "id").join(returned, "id", "left").select(
        "id",
        normalize_term("_search_term").alias("term"),
        utc_day("published_at").alias("day"),
        F.greatest("_ingested_at_utc", "_returned").alias("last_seen"),
    )

    whole = pages.groupBy("search_id").agg(
        F.count_if(F.col("status") == "ok").alias("_ok"), F.first("n_pages").alias("_pages")
    )
    dates = P.lookback_window(searches).filter("valid")
    covering = plan.join(whole.filter("_ok = _pages"), "search_id").join(dates, "search_id").select(
        normalize_term("term").alias("term"),
        F.explode(F.sequence("from_date", "to_date")).alias("day"),
        F.col("requested_at").alias("asked"),
    )

    both = seen.filter("term is not null").unionByName(covering, allowMissingColumns=True)
    both = both.withColumn("_back", -F.unix_micros(F.coalesce("asked", "last_seen")))
    later = Window.partitionBy("term", "day").orderBy("_back").rangeBetween(Window.unboundedPreceding, -1)
    missed = both.withColumns(
        {"missed_since": F.min("asked").over(later), "misses": F.count("asked").over(later)}
    )
    return missed.filter("id is not null and misses > 0").select("id", "last_seen", "missed_since", "misses")
