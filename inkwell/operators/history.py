"""Per-article history over the valid sightings: revisions, moves, states at an instant.

Sequential questions ("what changed since the previous sighting?") need an
order within each id. A window partitioned by id alone would put every
sighting of a heavily sighted article into one task. The few ids with very many
sightings are therefore ordered within (id, ingestion hour) buckets, and each
bucket's first and last rows are linked to the buckets beside it through a
per-bucket summary. All other ids are one bucket each and need no summary, so
the sightings are shuffled once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from inkwell.functions.instants import floor_instant, hours_between, utc_day
from inkwell.functions.text import strip_space
from inkwell.operators.ranking import global_ordinal
from inkwell.operators.refine import RANK_COLUMNS, latest_per_key, rank_key, silver
from inkwell.schemas import ARTICLE_COLUMNS

# Columns describing an article's content (everything but identity and lineage).
CONTENT_COLUMNS = [c for c in ARTICLE_COLUMNS if c not in ("id", "_run_id", "_search_term", "_ingested_at_utc")]


#: Rows of a key up to which they are ordered in one piece.
ONE_BUCKET = 100_000


def with_bucket(df: DataFrame, key: str, minutes: int = 60) -> DataFrame:
    """Adds `_bucket`: the start of the row's time bucket for a key of very many rows, null for any other key."""
    # Keys are counted by their hash. Where two share one, a key gets buckets that it doesn't need.
    hashed = F.xxhash64(key)
    busy = df.groupBy(hashed.alias("_busy")).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > ONE_BUCKET).select("_busy")
    bucket = F.when(F.col("_busy").isNotNull(), floor_instant("_ingested_at_utc", minutes))
    return df.join(F.broadcast(busy), hashed == F.col("_busy"), "left").withColumn("_bucket", bucket).drop("_busy")


def with_neighbours(df: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """Adds `_prev` and `_next`, the payload structs of the rows before and after in the same key by the columns `order`.

    `df` has the `_bucket` of `with_bucket`. `order` must be a total order
    within a key, save for rows that are equal throughout, and begin with the
    ingestion time. At a key's ends the structs are null. `_pos` is the row's place in its bucket, from 1.
    """
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order)

    def beside(step: int) -> Column:
        there = F.lag(F.lit(True), step).over(in_bucket)
        return F.when(there, F.struct(*[F.lag(c, step).over(in_bucket).alias(c) for c in payload]))

    rows = df.withColumns({"_pos": F.row_number().over(in_bucket), "_prev": beside(1), "_next": beside(-1)})
    values, place = F.struct(*payload), F.struct(*order)
    ends = df.filter(F.col("_bucket").isNotNull()).groupBy(key, "_bucket")
    ends = ends.agg(F.min_by(values, place).alias("_first"), F.max_by(values, place).alias("_last"))
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    links = ends.select(
        key, "_bucket", F.lag("_last").over(by_bucket).alias("_before"), F.lead("_first").over(by_bucket).alias("_after")
    )
    linked = rows.join(links, [key, "_bucket"], "left")
    both = {"_prev": F.coalesce("_prev", "_before"), "_next": F.coalesce("_next", "_after")}
    return linked.withColumns(both).drop("_before", "_after")


def title_revisions(bronze: DataFrame) -> DataFrame:
    """Every headline change of every article, ordered as silver orders sightings."""
    rows = with_neighbours(with_bucket(bronze.select(*ARTICLE_COLUMNS), "id"), "id", RANK_COLUMNS, ["title"])
    changed = F.col("_prev").isNotNull() & ~F.col("_prev.title").eqNullSafe(F.col("title"))
    return rows.filter(changed).select(
        "id", F.col("_ingested_at_utc").alias("changed_at"), F.col("_prev.title").alias("old_title"),
        F.col("title").alias("new_title"),
    )


def change_feed(bronze: DataFrame) -> DataFrame:
    """Insert and content-update events per article, numbered in ingestion order."""
    # Exact repeats follow one another and change nothing.
    rows = with_neighbours(with_bucket(bronze.select(*ARTICLE_COLUMNS), "id"), "id", RANK_COLUMNS, CONTENT_COLUMNS)
    current = F.struct(*[F.col(c) for c in CONTENT_COLUMNS])
    is_first = F.col("_prev").isNull()
    events = rows.filter(is_first | ~F.col("_prev").eqNullSafe(current)).select(
        "id", "_bucket", "_pos", F.when(is_first, F.lit("insert")).otherwise(F.lit("update")).alias("op"),
        F.col("_ingested_at_utc").alias("changed_at"), "title", "section_id", "published_at",
    )
    # Number events per id: rank within the bucket plus all events of earlier buckets.
    per_bucket = events.filter(F.col("_bucket").isNotNull()).groupBy("id", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("id", "_bucket", F.sum("_n").over(earlier).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy("id", "_bucket").orderBy("_pos"))
    numbered = events.withColumn("_rank", rank).join(offsets, ["id", "_bucket"], "left")
    seq = (F.coalesce("_offset", F.lit(0)) + F.col("_rank")).cast("int")
    return numbered.select("id", seq.alias("seq"), "op", "changed_at", "title", "section_id", "published_at")


def revision_summary(bronze: DataFrame) -> DataFrame:
    version = F.struct(*[F.col(c) for c in CONTENT_COLUMNS])
    return bronze.groupBy("id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct(version).alias("versions"),
        F.min("_ingested_at_utc").alias("first_seen"),
        F.max("_ingested_at_utc").alias("last_seen"),
        F.count_distinct("_run_id").alias("runs"),
        F.count_distinct("_search_term").alias("terms"),
    )


def article_lifetime(bronze: DataFrame, current: DataFrame) -> DataFrame:
    """How long and how steadily each current article keeps being found.

    Per article: first and last sighting and their hours after publication,
    the runs that saw it, the runs that started between its first and last
    run (runs are numbered by start, then id), and the share of those that
    saw it. Long tails of sightings argue for a longer look-back window; a
    low share means the search finds the article only now and then.

    Sightings are reduced to one row per (id, run) before the run numbers
    are joined on; adaptive execution splits a run that holds most of the rows.
    """
    runs = bronze.groupBy("_run_id").agg(F.min("_ingested_at_utc").alias("_start"))
    numbered = global_ordinal(runs, ["_start", "_run_id"], "_n").select("_run_id", "_n")
    per_run = (
        bronze.filter(F.length("id") > 0)
        .groupBy("id", "_run_id")
        .agg(
            F.count(F.lit(1)).alias("_sightings"),
            F.min("_ingested_at_utc").alias("_first"),
            F.max("_ingested_at_utc").alias("_last"),
        )
    )
    per_id = per_run.join(numbered, "_run_id").groupBy("id").agg(
        F.sum("_sightings").alias("sightings"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
        F.count(F.lit(1)).alias("runs_seen"),
        (F.max("_n") - F.min("_n") + 1).alias("runs_in_span"),
    )
    joined = current.select("id", "published_at").join(per_id, "id")
    return joined.select(
        "id",
        "published_at",
        "first_seen",
        "last_seen",
        hours_between("first_seen", "published_at").alias("hours_to_first"),
        hours_between("last_seen", "published_at").alias("hours_to_last"),
        "sightings",
        "runs_seen",
        "runs_in_span",
        (F.col("runs_seen") / F.col("runs_in_span")).alias("run_share"),
    )


def day_moves(bronze: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Current articles whose UTC publication day differs from their first sighting's."""
    first = bronze.groupBy("id").agg(F.min(rank_key()).alias("_first"))
    joined = first.join(silver_df.select("id", "published_at"), "id")
    out = joined.select(
        "id", utc_day(F.col("_first.published_at")).alias("first_day"), utc_day("published_at").alias("current_day")
    )
    return out.filter(F.col("first_day") != F.col("current_day"))


def as_of(bronze: DataFrame, instant: dt.datetime) -> DataFrame:
    """Silver as it stood at `instant`: only sightings stamped at or before it count."""
    return silver(bronze.filter(F.col("_ingested_at_utc") <= F.lit(instant)))


def compare_states(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids inserted, updated or deleted between two current-state tables (one row per id each)."""
    cols = [c for c in ARTICLE_COLUMNS if c != "id"]
    b = before.select("id", F.struct(*cols).alias("_b"))
    a = after.select("id", F.struct(*cols).alias("_a"))
    joined = b.join(a, "id", "full_outer")
    change = (
        F.when(F.col("_b").isNull(), F.lit("inserted"))
        .when(F.col("_a").isNull(), F.lit("deleted"))
        .when(~F.col("_a").eqNullSafe(F.col("_b")), F.lit("updated"))
    )
    return joined.select("id", change.alias("change")).filter(F.col("change").isNotNull())


def stale(bronze: DataFrame, days: int = 14) -> DataFrame:
    """Ids whose last sighting is more than `days` days before the newest sighting of all."""
    newest = bronze.select(F.max("_ingested_at_utc")).scalar()
    per_id = bronze.groupBy("id").agg(F.max("_ingested_at_utc").alias("last_seen"))
    gap = F.unix_micros(newest) - F.unix_micros(F.col("last_seen"))
    day_micros = 86_400_000_000
    out = per_id.withColumn("_gap", gap).filter(F.col("_gap") > F.lit(days * day_micros))
    return out.select("id", "last_seen", F.floor(F.col("_gap") / F.lit(day_micros)).cast("int").alias("days_since"))


def label_history(bronze: DataFrame, key: str = "section_id", label: str = "section_name") -> DataFrame:
    rows = bronze.filter(F.col(key).isNotNull() & (F.length(label) > 0))
    pairs = rows.groupBy(key, label).agg(
        F.min("_ingested_at_utc").alias("first_seen"),
        F.max("_ingested_at_utc").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"),
    )
    latest = rows.groupBy(key).agg(F.max(F.struct("_ingested_at_utc", label)).alias("_cur"))
    joined = pairs.join(latest, key)
    return joined.select(
        key, label, "first_seen", "last_seen", "sightings", (F.col(label) == F.col(f"_cur.{label}")).alias("is_current")
    )


def label_validity(bronze: DataFrame, key: str = "section_id", label: str = "section_name") -> DataFrame:
    """A key's labels as a type-2 dimension: one row per unbroken run of one label.

    Sightings without a key or with a blank label are left out; the rest are
    ordered per key by (ingestion time, label). A run starts
    where the label differs from the previous sighting's; it is valid from its
    first sighting until the next run of the same key starts (`valid_to` null
    for the current label). A label that comes back after another gets a new
    run. `version` numbers a key's runs from 1.

    Ordering uses `with_neighbours` (time buckets, so a hot key never sorts in
    one task), and each run start is linked to the next one through global
    ordinals rather than a window over the whole key.
    """
    rows = (
        bronze.filter(F.col(key).isNotNull() & (F.length(strip_space(label)) > 0))
        .select(key, label, "_ingested_at_utc")
        .distinct()
    )
    # Ten-minute buckets: a key holding a third of all sightings still sorts
    # only ten minutes of them per task, and its chain of buckets stays short.
    linked = with_neighbours(with_bucket(rows, key, minutes=10), key, ["_ingested_at_utc", label], [label])
    starts = linked.filter(F.col("_prev").isNull() | (F.col(f"_prev.{label}") != F.col(label))).select(
        key, label, F.col("_ingested_at_utc").alias("valid_from")
    )
    numbered = global_ordinal(starts, [key, "valid_from", label], "_n")
    following = numbered.select(
        F.col(key).alias("_next_key"), (F.col("_n") - 1).alias("_n"), F.col("valid_from").alias("_next_from")
    )
    joined = numbered.join(following, "_n", "left")
    valid_to = F.when(F.col("_next_key") == F.col(key), F.col("_next_from"))
    firsts = numbered.groupBy(key).agg(F.min("_n").alias("_first"))
    out = joined.withColumn("valid_to", valid_to).join(firsts, key)
    return out.select(
        key,
        label,
        "valid_from",
        "valid_to",
        (F.col("_n") - F.col("_first") + 1).cast("int").alias("version"),
        F.col("valid_to").isNull().alias("is_current"),
    )


def upsert(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merges sightings into a current-state table; each id keeps its newest row, nothing is deleted."""
    from inkwell.operators.refine import TIE_BREAK

    both = current.select(*ARTICLE_COLUMNS).unionByName(new_rows.select(*ARTICLE_COLUMNS))
    return latest_per_key(both, ["id"], ["_ingested_at_utc"], TIE_BREAK)
