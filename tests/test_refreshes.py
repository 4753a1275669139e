"""Whole refreshes: merge, backfill and the scheduled run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, sf_dir
from inkwell.jobs import articles, refreshes
from inkwell.jobs import refreshes_sql as q

CASES = [
    (refreshes.silver_upsert, q.SILVER_UPSERT_SQL),
    (refreshes.upsert_daily_counts, q.UPSERT_DAILY_COUNTS_SQL),
    (refreshes.backfill_day_range, q.BACKFILL_DAY_RANGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, job, sql, folder):
    assert_same(spark, job, sql, sf_dir(folder))


def test_full_refresh_counts_every_table(spark):
    data = sf_dir("sf0.01")
    counts = {r.table_name: r.row_count for r in refreshes.full_refresh(spark, data).collect()}
    assert set(counts) == {"tb_raw", "tb_bronze", "tb_silver", "tb_news_qty", "tb_content", "tb_dim_section", "tb_dim_pillar"}
    t = articles.tables(spark, data)
    assert counts["tb_raw"] > t.raw.count()
    assert counts["tb_bronze"] > t.bronze.count()
    assert counts["tb_silver"] >= t.silver.count()
    assert counts["tb_content"] == counts["tb_silver"]


def test_merging_the_same_landings_twice_changes_nothing(spark):
    from inkwell.plans import refresh
    from inkwell.sources.tables import landed, read_input

    data = sf_dir("odd")
    prior = read_input(spark, data, "prior_silver")
    raw = landed(spark, data)
    once = refresh.merge_landings(prior, raw)
    twice = refresh.merge_landings(once, raw)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_backfill_leaves_other_days_untouched(spark):
    from inkwell.plans import refresh, storage
    from inkwell.schemas import DAILY_COUNTS

    data = sf_dir("sf0.01")
    t = articles.tables(spark, data)
    path = f"{storage.new_workspace(spark, 'backfill-test')}/tb_news_qty"
    # An earlier table whose counts are all off by one, so untouched days stay recognisable.
    stale = t.daily_counts.withColumn("qtd_news", F.col("qtd_news") + 1)
    storage.store_by_day(stale, path, DAILY_COUNTS, key=None)
    refresh.backfill_days(t.silver, path, refreshes.BACKFILL_FROM, refreshes.BACKFILL_TO)
    stored = refresh.read_counts(spark, path)
    in_range = F.col("published_day").between(F.lit(refreshes.BACKFILL_FROM), F.lit(refreshes.BACKFILL_TO))
    assert stored.filter(~in_range).exceptAll(stale.filter(~in_range)).count() == 0
    assert stored.filter(in_range).exceptAll(t.daily_counts.filter(in_range)).count() == 0
