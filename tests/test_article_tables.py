"""The refresh jobs against expected-result SQL on the shared scale-factor tables and the odd rows."""

from __future__ import annotations

import pytest

from conftest import assert_same, sf_dir
from inkwell.jobs import articles, articles_sql

CASES = [
    (articles.refresh_bronze, articles_sql.REFRESH_BRONZE_SQL),
    (articles.refresh_silver, articles_sql.REFRESH_SILVER_SQL),
    (articles.refresh_daily_counts, articles_sql.DAILY_COUNTS_SQL),
    (articles.refresh_content, articles_sql.CONTENT_SQL),
    (articles.refresh_dim_section, articles_sql.DIM_SECTION_SQL),
    (articles.refresh_dim_pillar, articles_sql.DIM_PILLAR_SQL),
    (articles.quality_report, articles_sql.QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, job, sql, folder):
    assert_same(spark, job, sql, sf_dir(folder))
