"""Report jobs over the article tables, each a function of (spark, data_dir).

Every job reads the whole landing table of `data_dir` and derives bronze and
silver in the same plan; nothing is sampled or capped unless sampling is the
report's purpose.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.jobs.articles import tables
from inkwell.operators import analytics, history, restated, series, term_order
from inkwell.operators.landings import is_valid
from inkwell.operators.refine import bronze as to_bronze
from inkwell.operators.refine import newer_than, safe_cast
from inkwell.functions.instants import utc_day
from inkwell.plans import storage
from inkwell.plans.articles import write_silver
from inkwell.plans.lasting import exclusive, table_root
from inkwell.plans.title_index import search_titles, write_title_index
from inkwell.schemas import ARTICLE
from inkwell.sources.tables import landed, landing_date, read_input

UTC = dt.timezone.utc


def section_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.counts_by_day_and(tables(spark, data_dir).current, "section_id")


def pillar_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.counts_by_day_and(tables(spark, data_dir).current, "pillar_id")


def daily_counts_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.fill_days(tables(spark, data_dir).daily_counts)


def rolling_week_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.trailing_sum(daily_counts_filled(spark, data_dir), 7)


def section_weekly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekly_share(tables(spark, data_dir).current)


def type_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.type_mix(tables(spark, data_dir).current)


def hosted_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hosted_share(tables(spark, data_dir).current)


def term_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.term_daily(tables(spark, data_dir).bronze)


def term_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.term_overlap(tables(spark, data_dir).bronze)


def term_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.term_precision(tables(spark, data_dir).bronze)


def top_sections_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_sections_monthly(tables(spark, data_dir).current)


def ingestion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return analytics.latency_by_day(t.bronze)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return analytics.latency_quantiles(t.bronze)


def content_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return analytics.labelled_content(t.content, t.dim_section, t.dim_pillar)


def title_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.title_words(tables(spark, data_dir).silver)


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten headline words of each week that rose most over the four weeks before."""
    return analytics.trending_words(tables(spark, data_dir).silver)


def title_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.title_duplicates(tables(spark, data_dir).silver)


def daily_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.anomalies(daily_counts_filled(spark, data_dir))


def approx_distinct_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_daily(tables(spark, data_dir).bronze)


def approx_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.heavy_hitters(tables(spark, data_dir).bronze, 0.01)


def sample_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.stratified_sample(tables(spark, data_dir).silver, 0.1, 42)


def archive_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current articles of March 2026 with 'Rivers' in the headline, found through the index of the stored ones."""
    root = table_root(spark, data_dir)
    with exclusive(spark, root):
        write_silver(tables(spark, data_dir), root)
        write_title_index(spark, root)
    return search_titles(spark, root, "Rivers", dt.date(2026, 3, 1), dt.date(2026, 3, 31))


def url_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.url_consistency(tables(spark, data_dir).silver)


def section_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.label_conflicts(tables(spark, data_dir).dim_section, "section_id", "section_name")


def pillar_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.label_conflicts(tables(spark, data_dir).dim_pillar, "pillar_id", "pillar_name")


def orphan_content_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return analytics.orphan_keys(t.content, t.dim_section, t.dim_pillar)


def late_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_sightings(tables(spark, data_dir).bronze)


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.revision_summary(tables(spark, data_dir).bronze)


def article_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return history.article_lifetime(t.bronze, t.current)


def title_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.title_revisions(tables(spark, data_dir).bronze)


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.change_feed(tables(spark, data_dir).bronze)


def day_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return history.day_moves(t.bronze, t.silver)


POINT_IN_TIME = dt.datetime(2026, 3, 1, tzinfo=UTC)
CHANGES_FROM = dt.datetime(2026, 3, 1, tzinfo=UTC)
CHANGES_TO = dt.datetime(2026, 4, 1, tzinfo=UTC)


def point_in_time_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.as_of(tables(spark, data_dir).bronze, POINT_IN_TIME)


def silver_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    b = tables(spark, data_dir).bronze
    return history.compare_states(history.as_of(b, CHANGES_FROM), history.as_of(b, CHANGES_TO))


def stale_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.stale(tables(spark, data_dir).bronze, 14)


def section_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.label_history(tables(spark, data_dir).bronze)


def section_label_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.label_validity(tables(spark, data_dir).bronze)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest ingestion stamp of the refreshed state and of the valid landings."""
    prior = read_input(spark, data_dir, "prior_silver")
    valid = tables(spark, data_dir).bronze
    marks = [
        prior.agg(F.max("_ingested_at_utc").alias("mark"), F.count(F.lit(1)).alias("rows")).select(
            F.lit("prior_silver").alias("table_name"), "mark", "rows"
        ),
        valid.agg(F.max("_ingested_at_utc").alias("mark"), F.count(F.lit(1)).alias("rows")).select(
            F.lit("bronze").alias("table_name"), "mark", "rows"
        ),
    ]
    return marks[0].unionByName(marks[1])


def incremental_bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends to bronze the valid landed rows stamped after the refreshed state's mark.

    Rows at or before the mark are skipped even if they were never refreshed:
    a late landing is lost by this rule, which is why the streaming refresh
    exists as the safe alternative.
    """
    prior = read_input(spark, data_dir, "prior_silver")
    fresh = newer_than(to_bronze(landed(spark, data_dir)), prior)
    path = f"{storage.new_workspace(spark, 'incremental_bronze_append')}/tb_bronze"
    dated = fresh.withColumn("published_day", utc_day("published_at"))
    storage.write_table(dated, path, "published_day", ["id"], mode="append")
    return storage.read_by_day(spark, path, ARTICLE)


def restated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which published daily counts each landing date changed, from what to what."""
    valid = landed(spark, data_dir).withColumn("landing_date", landing_date()).filter(is_valid())
    return restated.restated_counts(safe_cast(valid))


def compare_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver as rebuilt from all landings against the one in use, column by column."""
    return restated.compare_builds(read_input(spark, data_dir, "prior_silver"), tables(spark, data_dir).silver)


def search_term_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search terms in the order in which each adds the most articles, to see which could be dropped."""
    storage.shared_dir(spark)
    return term_order.search_term_order(tables(spark, data_dir).bronze)


def label_components(spark: SparkSession, data_dir: str) -> DataFrame:
    from inkwell.operators.clusters import label_components as components

    t = tables(spark, data_dir)
    return components(t.dim_section, t.dim_pillar).select(
        F.col("node"), F.col("component"), F.col("size")
    )


def duplicate_story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from inkwell.operators.clusters import story_clusters

    return story_clusters(tables(spark, data_dir).current)
