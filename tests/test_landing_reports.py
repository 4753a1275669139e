"""Landing-zone jobs against their expected-result SQL, and the reject law."""

from __future__ import annotations

import pytest

from conftest import assert_same, sf_dir
from inkwell.jobs import articles, landing_reports
from inkwell.jobs import landing_reports_sql as q
from inkwell.sources.tables import landed

CASES = [
    (landing_reports.bronze_rejects, q.BRONZE_REJECTS_SQL),
    (landing_reports.landing_range_scan, q.LANDING_RANGE_SCAN_SQL),
    (landing_reports.duplicate_landings, q.DUPLICATE_LANDINGS_SQL),
    (landing_reports.raw_column_profile, q.RAW_COLUMN_PROFILE_SQL),
    (landing_reports.published_at_formats, q.PUBLISHED_AT_FORMATS_SQL),
    (landing_reports.run_summary, q.RUN_SUMMARY_SQL),
    (landing_reports.run_gaps, q.RUN_GAPS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, job, sql, folder):
    assert_same(spark, job, sql, sf_dir(folder))


def test_rejects_and_bronze_partition_the_landings(spark):
    data = sf_dir("odd")
    total = landed(spark, data).count()
    assert articles.tables(spark, data).bronze.count() + landing_reports.bronze_rejects(spark, data).count() == total
