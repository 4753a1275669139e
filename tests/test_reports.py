"""Report jobs against their expected-result SQL on the shared tables and the odd rows."""

from __future__ import annotations

import pytest

from conftest import assert_same, sf_dir
from inkwell.jobs import reports
from inkwell.jobs import reports_sql as q

CASES = [
    (reports.section_daily_counts, q.SECTION_DAILY_COUNTS_SQL),
    (reports.pillar_daily_counts, q.PILLAR_DAILY_COUNTS_SQL),
    (reports.daily_counts_filled, q.DAILY_COUNTS_FILLED_SQL),
    (reports.rolling_week_counts, q.ROLLING_WEEK_COUNTS_SQL),
    (reports.section_weekly_share, q.SECTION_WEEKLY_SHARE_SQL),
    (reports.type_mix_daily, q.TYPE_MIX_DAILY_SQL),
    (reports.hosted_share_daily, q.HOSTED_SHARE_DAILY_SQL),
    (reports.term_daily_counts, q.TERM_DAILY_COUNTS_SQL),
    (reports.term_overlap, q.TERM_OVERLAP_SQL),
    (reports.term_precision, q.TERM_PRECISION_SQL),
    (reports.top_sections_monthly, q.TOP_SECTIONS_MONTHLY_SQL),
    (reports.ingestion_latency, q.INGESTION_LATENCY_SQL),
    (reports.content_with_labels, q.CONTENT_WITH_LABELS_SQL),
    (reports.title_word_counts, q.TITLE_WORD_COUNTS_SQL),
    (reports.trending_words, q.TRENDING_WORDS_SQL),
    (reports.title_duplicates, q.TITLE_DUPLICATES_SQL),
    (reports.daily_count_anomalies, q.DAILY_COUNT_ANOMALIES_SQL),
    (reports.archive_search, q.ARCHIVE_SEARCH_SQL),
    (reports.url_consistency, q.URL_CONSISTENCY_SQL),
    (reports.section_label_conflicts, q.SECTION_LABEL_CONFLICTS_SQL),
    (reports.pillar_label_conflicts, q.PILLAR_LABEL_CONFLICTS_SQL),
    (reports.orphan_content_keys, q.ORPHAN_CONTENT_KEYS_SQL),
    (reports.late_sightings, q.LATE_SIGHTINGS_SQL),
    (reports.revision_summary, q.REVISION_SUMMARY_SQL),
    (reports.article_lifetime, q.ARTICLE_LIFETIME_SQL),
    (reports.title_revisions, q.TITLE_REVISIONS_SQL),
    (reports.change_feed, q.CHANGE_FEED_SQL),
    (reports.day_moves, q.DAY_MOVES_SQL),
    (reports.point_in_time_silver, q.POINT_IN_TIME_SILVER_SQL),
    (reports.silver_changes, q.SILVER_CHANGES_SQL),
    (reports.stale_articles, q.STALE_ARTICLES_SQL),
    (reports.section_label_history, q.SECTION_LABEL_HISTORY_SQL),
    (reports.section_label_validity, q.SECTION_LABEL_VALIDITY_SQL),
    (reports.high_water_mark, q.HIGH_WATER_MARK_SQL),
    (reports.incremental_bronze_append, q.INCREMENTAL_BRONZE_APPEND_SQL),
    (reports.restated_counts, q.RESTATED_COUNTS_SQL),
    (reports.compare_builds, q.COMPARE_BUILDS_SQL),
    (reports.label_components, q.LABEL_COMPONENTS_SQL),
    (reports.duplicate_story_clusters, q.DUPLICATE_STORY_CLUSTERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, job, sql, folder):
    assert_same(spark, job, sql, sf_dir(folder))
