"""Streaming refreshes end equal to the batch tables, whatever the batch split, and survive restarts."""

from __future__ import annotations

import pytest

from conftest import assert_same, sf_dir
from inkwell.jobs import articles, streams
from inkwell.jobs import streams_sql as q
from inkwell.plans import storage
from inkwell.plans.articles import ArticleTables
from inkwell.schemas import LANDED
from inkwell.sources.tables import landed, write_landing_zone
from inkwell.streaming import monitors
from inkwell.streaming.refresh import ArticleStream, refresh

CASES = [
    (streams.stream_refresh, q.STREAM_REFRESH_SQL),
    (streams.stream_daily_counts, q.STREAM_DAILY_COUNTS_SQL),
    (streams.stream_dims, q.STREAM_DIMS_SQL),
    (streams.stream_quality_report, q.STREAM_QUALITY_REPORT_SQL),
    (streams.stream_run_windows, q.STREAM_RUN_WINDOWS_SQL),
    (streams.stream_late_landings, q.STREAM_LATE_LANDINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_ends_equal_to_expected_sql(spark, job, sql):
    assert_same(spark, job, sql, sf_dir("odd"))


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_late_arrivals_and_a_restart_give_the_batch_tables(spark):
    from pyspark.sql import functions as F

    data = sf_dir("sf0.001")
    root = storage.new_workspace(spark, "stream-test")
    raw = landed(spark, data)
    zone = f"{root}/landing"
    # Newer landings arrive first; older ones arrive after a stop.
    write_landing_zone(raw.filter(F.col("_landing") >= "parquet-2026-04-01"), zone)
    first = refresh(spark, zone, f"{root}/tables", max_files=40)
    assert first.silver(spark).count() > 0
    write_landing_zone(raw.filter(F.col("_landing") < "parquet-2026-04-01"), zone)
    resumed = refresh(spark, zone, f"{root}/tables", max_files=40)
    t = articles.tables(spark, data)
    assert _same(resumed.silver(spark), t.silver)
    assert _same(resumed.counts(spark), t.daily_counts)
    # Running again with nothing new changes nothing.
    again = refresh(spark, zone, f"{root}/tables")
    assert _same(again.silver(spark), t.silver)


def test_a_batch_stopped_after_any_write_is_replayed_whole(spark, monkeypatch):
    """Articles a and b share a day; a then moves to the next one, and c leaves a day empty."""

    def sightings(*rows):
        full = [(i, "article", "news", "News", day, f"{i} {day}", None, None, False, "p", "P", seen, "r", "t", "parquet-2026-01-05")
                for i, day, seen in rows]
        return spark.createDataFrame(full, LANDED)

    first = sightings(("a", "2026-01-01", "2026-01-03T00:00:00Z"), ("b", "2026-01-01", "2026-01-03T00:00:00Z"),
                      ("c", "2026-01-04", "2026-01-04T00:00:00Z"))
    second = sightings(("a", "2026-01-02", "2026-01-05T00:00:00Z"), ("c", "2026-01-02", "2026-01-05T00:00:00Z"))
    state = ArticleStream(storage.new_workspace(spark, "stopped-batch"))
    state.process(first, 0)

    write = storage.write_table
    for table in ("tb_bronze", "tb_silver", "id_days", "tally", "assertions"):

        def stopping(df, path, *args, table=table, **options):
            write(df, path, *args, **options)
            if path.startswith(f"{state.root}/{table}/"):
                raise InterruptedError

        monkeypatch.setattr(storage, "write_table", stopping)
        with pytest.raises(InterruptedError):
            state.process(second, 1)
        assert _same(state.silver(spark), ArticleTables(first).silver)
    monkeypatch.setattr(storage, "write_table", write)
    state.process(second, 1)
    state.process(second, 1)

    expected = ArticleTables(first.unionByName(second))
    assert _same(state.silver(spark), expected.silver)
    assert _same(state.content(spark), expected.content)
    assert _same(state.counts(spark), expected.daily_counts)
    assert _same(state.dimension(spark, "section"), expected.dim_section)
    assert _same(state.final_report(spark), expected.quality_report())
    assert state.reports(spark).select("batch_id").distinct().count() == 2


def test_a_batch_reads_only_the_days_and_ids_it_touches(spark, monkeypatch):
    """One article among 300 on 30 days moves to a day that was empty."""

    def sightings(*rows):
        full = [(i, "article", "news", "News", day, i, None, None, False, "p", "P", seen, "r", "t", "parquet-2026-02-05") for i, day, seen in rows]
        return spark.createDataFrame(full, LANDED)

    first = sightings(*((f"a{i}", f"2026-01-{i % 30 + 1:02d}", "2026-02-01T00:00:00Z") for i in range(300)))
    second = sightings(("a7", "2026-01-31", "2026-02-02T00:00:00Z"))
    state = ArticleStream(storage.new_workspace(spark, "touched-days"))
    state.process(first, 0)

    opened = []
    parts = ArticleStream._parts

    def noting(self, spark, table, *args):
        rows = parts(self, spark, table, *args)
        opened.extend((table, f.rpartition("/")[0].rpartition("/")[2]) for f in rows.inputFiles())
        return rows

    monkeypatch.setattr(ArticleStream, "_parts", noting)
    state.process(second, 1)
    monkeypatch.setattr(ArticleStream, "_parts", parts)
    assert {day for table, day in opened if table == "tb_silver"} == {"published_day=2026-01-08", "published_day=2026-01-31"}
    assert len({bucket for table, bucket in opened if table == "id_days"}) == 1
    expected = ArticleTables(first.unionByName(second))
    assert _same(state.silver(spark), expected.silver)
    assert _same(state.content(spark), expected.content)
    assert _same(state.counts(spark), expected.daily_counts)


def test_streams_without_landings_end_empty(spark):
    root = storage.new_workspace(spark, "no-landings")
    zone = write_landing_zone(spark.createDataFrame([], LANDED), f"{root}/landing")
    state = refresh(spark, zone, f"{root}/tables")
    assert state.silver(spark).isEmpty() and state.content(spark).isEmpty() and state.counts(spark).isEmpty()
    assert state.final_report(spark).count() == 8
    assert monitors.run_windows(spark, zone, root).isEmpty()
    assert monitors.late_landings(spark, zone, root).isEmpty()
