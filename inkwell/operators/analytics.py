"""Reports over the current articles (silver) and the valid sightings (bronze).

All of them are keyed aggregations, so Spark combines rows map-side before any
shuffle. Joins are between tables holding one row per key, never against the
raw sightings, so a heavily sighted article cannot skew them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from inkwell.functions.instants import hours_between, month_start, utc_day, week_start
from inkwell.functions.text import normalize_term, normalize_title, words
from inkwell.operators.refine import non_empty, rank_key

CONTENT_TYPES = ("article", "liveblog", "gallery", "video", "interactive")


def counts_by_day_and(current: DataFrame, key: str) -> DataFrame:
    """Current articles per (UTC publication day, key); a null key is its own group."""
    return current.groupBy(utc_day("published_at").alias("published_day"), F.col(key)).agg(
        F.count(F.lit(1)).alias("articles")
    )


def weekly_share(current: DataFrame, key: str = "section_id") -> DataFrame:
    """Articles per (ISO week, key) and their share of the week's articles."""
    per = current.groupBy(week_start(utc_day("published_at")).alias("week_start"), F.col(key)).agg(
        F.count(F.lit(1)).alias("articles")
    )
    week = Window.partitionBy("week_start")
    return per.withColumn("share", F.col("articles") / F.sum("articles").over(week))


def type_mix(current: DataFrame) -> DataFrame:
    """Per day, one count column per known content type plus `other`."""
    known = [F.count_if(F.col("type") == t).alias(t) for t in CONTENT_TYPES]
    other = F.count_if(F.col("type").isNull() | ~F.col("type").isin(*CONTENT_TYPES)).alias("other")
    return current.groupBy(utc_day("published_at").alias("published_day")).agg(*known, other)


def hosted_share(current: DataFrame) -> DataFrame:
    per = current.groupBy(utc_day("published_at").alias("published_day")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_hosted")).alias("hosted")
    )
    return per.withColumn("hosted_share", F.col("hosted") / F.col("total"))


def term_daily(bronze: DataFrame) -> DataFrame:
    """Sightings and distinct ids per normalised search term and UTC ingestion day."""
    return bronze.groupBy(
        normalize_term("_search_term").alias("term"), utc_day("_ingested_at_utc").alias("ingest_day")
    ).agg(F.count(F.lit(1)).alias("sightings"), F.count_distinct("id").alias("distinct_ids"))


def term_overlap(bronze: DataFrame) -> DataFrame:
    """Distinct ids found under both terms, for every pair of terms.

    Ids are first reduced to the set of terms that found them; ids sharing a
    term set are counted together, and pairs are expanded per term set, not
    per id. The expansion is bounded by the (small) number of distinct sets.
    """
    per_id = (
        bronze.filter(F.length("id") > 0)
        .select("id", normalize_term("_search_term").alias("term"))
        .groupBy("id")
        .agg(F.array_sort(F.collect_set("term")).alias("terms"))
    )
    per_set = per_id.filter(F.size("terms") > 1).groupBy("terms").agg(F.count(F.lit(1)).alias("ids"))
    indexed = per_set.select("terms", "ids", F.posexplode("terms").alias("i", "term_a"))
    pairs = indexed.select(
        "term_a", "ids", F.explode(F.slice("terms", F.col("i") + 2, F.size("terms"))).alias("term_b")
    )
    return pairs.groupBy("term_a", "term_b").agg(F.sum("ids").alias("shared_ids"))


def term_precision(bronze: DataFrame) -> DataFrame:
    """Per search term, the share of the articles it found whose headline contains the term.

    Both sides are normalised as for duplicate headlines (trimmed, lower-cased,
    white space collapsed). An article counts as matching when
    any of its sightings under the term carries such a headline. Sightings are
    first reduced to one row per (term, id), so a hot term is split across ids
    before the per-term count.
    """
    term = normalize_term("_search_term")
    hit = F.coalesce(normalize_title("title").contains(normalize_title("_search_term")), F.lit(False))
    per_id = (
        bronze.filter(F.length("id") > 0)
        .groupBy(term.alias("term"), "id")
        .agg(F.max(hit).alias("hit"))
    )
    per_term = per_id.groupBy("term").agg(
        F.count(F.lit(1)).alias("articles"), F.count_if("hit").alias("matching")
    )
    return per_term.withColumn("precision", F.col("matching") / F.col("articles"))


def top_sections_monthly(current: DataFrame, k: int = 3) -> DataFrame:
    per = (
        current.filter(F.col("section_id").isNotNull())
        .groupBy(month_start(utc_day("published_at")).alias("month"), "section_id")
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("articles"), F.asc("section_id")))
    ranked = per.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "section_id", "articles")


def latencies(bronze: DataFrame) -> DataFrame:
    """Hours from stated publication to first sighting, per current article; one grouping finds both."""
    per_id = non_empty(bronze, "id").groupBy("id").agg(
        F.max(rank_key()).alias("newest"), F.min("_ingested_at_utc").alias("first_seen")
    )
    published = per_id.select("id", F.col("newest.published_at").alias("published_at"), "first_seen")
    return published.select("id", "published_at", hours_between("first_seen", "published_at").alias("latency"))


def latency_by_day(bronze: DataFrame) -> DataFrame:
    lat = latencies(bronze)
    return lat.groupBy(utc_day("published_at").alias("published_day")).agg(
        F.count(F.lit(1)).alias("articles"),
        F.avg("latency").alias("avg_latency_hours"),
        F.min("latency").alias("min_latency_hours"),
        F.max("latency").alias("max_latency_hours"),
    )


def latency_quantiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 latency per publication month (rank error about 1/accuracy)."""
    lat = latencies(bronze)
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    per = lat.groupBy(month_start(utc_day("published_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("articles"), q.alias("q")
    )
    return per.select(
        "month", "articles", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"),
        F.col("q")[2].alias("p99_hours"),
    )


def label_per_key(dim: DataFrame, key: str, label: str) -> DataFrame:
    """One label per non-null key: the greatest by code point when a key has several."""
    return dim.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias(label))


def labelled_content(content: DataFrame, dim_section: DataFrame, dim_pillar: DataFrame) -> DataFrame:
    """Content rows with their section and pillar labels; row count is preserved.

    Each dimension is reduced to one row per key before the join, so the join
    cannot repeat content rows. The planner broadcasts a dimension only when
    its measured size at run time is under the broadcast threshold.
    """
    sec = label_per_key(dim_section, "section_id", "section_name")
    pil = label_per_key(dim_pillar, "pillar_id", "pillar_name")
    joined = content.join(sec, "section_id", "left").join(pil, "pillar_id", "left")
    return joined.select("id", "section_id", "section_name", "pillar_id", "pillar_name", "title", "published_day")


def title_words(silver: DataFrame) -> DataFrame:
    """Per word: articles whose title holds it, and total occurrences."""
    exploded = silver.filter(F.col("title").isNotNull()).select("id", F.explode(words("title")).alias("word"))
    per_article = exploded.groupBy("id", "word").agg(F.count(F.lit(1)).alias("n"))
    return per_article.groupBy("word").agg(F.count(F.lit(1)).alias("articles"), F.sum("n").alias("occurrences"))


def title_duplicates(silver: DataFrame) -> DataFrame:
    norm = silver.filter(F.col("title").isNotNull()).select("id", normalize_title("title").alias("normalized_title"))
    grouped = norm.groupBy("normalized_title").agg(
        F.count(F.lit(1)).alias("articles"), F.array_sort(F.collect_list("id")).alias("ids")
    )
    return grouped.filter(F.col("articles") >= 2)


def archive_search(silver: DataFrame, term: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """Current articles published in [lo, hi] whose title contains `term`, ignoring case."""
    day = utc_day("published_at")
    hit = F.lower(F.col("title")).contains(F.lower(F.lit(term)))
    return silver.filter(day.between(F.lit(lo), F.lit(hi)) & hit).select("id", "title", "section_id", "published_at")


def url_consistency(silver: DataFrame) -> DataFrame:
    suffix = F.concat(F.lit("/"), F.col("id"))
    web_ok = F.coalesce(F.col("web_url").endswith(suffix), F.lit(False))
    api_ok = F.coalesce(F.col("api_url").endswith(suffix), F.lit(False))
    flagged = silver.select("id", web_ok.alias("web_ok"), api_ok.alias("api_ok"))
    return flagged.filter(~F.col("web_ok") | ~F.col("api_ok"))


def label_conflicts(dim: DataFrame, key: str, label: str) -> DataFrame:
    """Keys (null as one group) carrying more than one distinct label."""
    grouped = dim.groupBy(key).agg(F.array_sort(F.collect_set(label)).alias("labels"))
    return grouped.withColumn("label_count", F.size("labels").cast("int")).filter(F.col("label_count") > 1)


def orphan_keys(content: DataFrame, dim_section: DataFrame, dim_pillar: DataFrame) -> DataFrame:
    """Content keys that are null or missing from their dimension, with content row counts."""
    parts = []
    for name, key, dim in (("section", "section_id", dim_section), ("pillar", "pillar_id", dim_pillar)):
        known = dim.filter(F.col(key).isNotNull()).select(key).distinct()
        per_key = content.groupBy(key).agg(F.count(F.lit(1)).alias("content_rows"))
        orphans = per_key.join(known, per_key[key].eqNullSafe(known[key]), "left_anti")
        parts.append(orphans.select(F.lit(name).alias("dimension"), F.col(key).alias("key_value"), "content_rows"))
    return parts[0].unionByName(parts[1])


def late_sightings(bronze: DataFrame, late_hours: float = 168.0) -> DataFrame:
    lag = hours_between("_ingested_at_utc", "published_at")
    return bronze.groupBy(utc_day("_ingested_at_utc").alias("ingest_day")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(lag > late_hours).alias("late"),
        F.count_if(lag < 0).alias("early"),
    )


def approx_distinct_daily(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact sightings and a HyperLogLog++ estimate of distinct ids per ingestion day."""
    return bronze.groupBy(utc_day("_ingested_at_utc").alias("ingest_day")).agg(
        F.count(F.lit(1)).alias("sightings"),
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_distinct_ids"),
    )


def heavy_hitters(bronze: DataFrame, share: float = 0.01) -> DataFrame:
    """Ids holding at least `share` of all rows, with their counts.

    Counting per id is a partial aggregation, so even an id holding a third of
    the rows reaches the shuffle as one row per map task; the total is a scalar
    subquery. The counts are exact, well inside any sketch's error bound.
    """
    total = bronze.select(F.count(F.lit(1))).scalar()
    per_id = bronze.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.filter(F.col("n") >= F.lit(share) * total).select(
        "id", F.col("n").cast("double").alias("est_sightings")
    )


def stratified_sample(df: DataFrame, fraction: float, seed: int, key: str = "id") -> DataFrame:
    """A repeatable Bernoulli sample: a row is kept when a seeded hash of its key falls under `fraction`.

    Each stratum is sampled at the same rate independently of the others, and
    the choice depends only on the key and seed, not on partitioning or order.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets))
    return df.filter(h < F.lit(int(fraction * buckets)))


def trending_words(silver: DataFrame, base_weeks: int = 4, least_articles: int = 3, best: int = 10) -> DataFrame:
    """Per week (from Monday), the headline words whose share of articles rose most over the weeks before.

    A week's counts are added to the base of each week that follows it, so
    both shares come from one grouping. Weeks without articles in their base
    are left out. Ties in the rise, rounded to nine decimals, go by word.
    """
    week = week_start(utc_day("published_at")).alias("week_start")
    titled = silver.filter(F.col("title").isNotNull()).select(week, F.array_distinct(words("title")).alias("found"))

    def with_base(counts: DataFrame, keys: list[str]) -> DataFrame:
        later = F.explode(F.sequence(F.lit(0), F.lit(base_weeks))).alias("after")
        own = F.sum(F.when(F.col("after") == 0, F.col("n")))
        base = F.coalesce(F.sum(F.when(F.col("after") > 0, F.col("n"))), F.lit(0))
        moved = counts.select("*", later).withColumn("week_start", F.date_add("week_start", F.col("after") * 7))
        return moved.groupBy("week_start", *keys).agg(own.alias("own"), base.alias("base"))

    count = F.count(F.lit(1)).alias("n")
    weeks = with_base(titled.groupBy("week_start").agg(count), []).filter("own > 0 and base > 0")
    per_word = titled.select("week_start", F.explode("found").alias("word")).groupBy("week_start", "word").agg(count)
    risen = with_base(per_word, ["word"]).filter(F.col("own") >= least_articles).join(
        weeks.select("week_start", F.col("own").alias("all_own"), F.col("base").alias("all_base")), "week_start"
    )
    shares = risen.select(
        "week_start",
        "word",
        F.col("own").alias("articles"),
        (F.col("own") / F.col("all_own")).alias("share"),
        (F.col("base") / F.col("all_base")).alias("base_share"),
    ).withColumn("rise", F.round(F.col("share") - F.col("base_share"), 9))
    rank = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("rise"), "word"))
    ranked = shares.filter("rise > 0").withColumn("rank", rank).filter(F.col("rank") <= best)
    return ranked.select("week_start", "rank", "word", "articles", "share", "base_share")
