"""Incremental runs against full refreshes, with late files, stops and repeated runs."""

from __future__ import annotations

import datetime as dt

import pytest
from inkwell.jobs import refreshes
from inkwell.plans import incremental, storage
from inkwell.plans.articles import ArticleTables
from inkwell.plans.refresh import current_silver, run
from inkwell.schemas import LANDED
from inkwell.sources.tables import write_landing_zone


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def assert_in_line(spark, tables, raw) -> None:
    expected = ArticleTables(raw)
    assert same(tables.bronze(spark), expected.bronze)
    assert same(tables.silver(spark), expected.silver)
    assert same(tables.content(spark), expected.content)
    assert same(tables.daily_counts(spark), expected.daily_counts)
    assert same(tables.dimension(spark, "section"), expected.dim_section)
    assert same(tables.dimension(spark, "pillar"), expected.dim_pillar)


def sightings(spark, *rows):
    """Made-up sightings of (id, publication day, section label, ingestion time)."""
    full = [(i, "article", "news", label, day, f"{i} {day}", None, None, False, "p", "P", seen, "r", "t", "parquet-2026-01-05") for i, day, label, seen in rows]
    return spark.createDataFrame(full, LANDED)


def test_late_files_and_stopped_runs(spark, monkeypatch):
    tables = incremental.IncrementalTables(storage.new_workspace(spark, "incremental-test"), buckets=4)
    first = sightings(spark, ("a", "2026-01-01", "News", "2026-01-03T00:00:00Z"), ("b", "2026-01-01", "Old", "2026-01-03T00:00:00Z"))
    write_landing_zone(first, tables.landing)
    assert tables.refresh(spark) and not tables.refresh(spark)
    assert_in_line(spark, tables, first)

    # A file arrives late in the same folder, stamped before the others; the run that takes it stops at its end.
    second = sightings(spark, ("b", "2026-01-02", "News", "2026-01-04T00:00:00Z"), ("c", "2026-01-02", "", "2026-01-01T00:00:00Z"), ("", "2026-01-09", "News", "2026-01-02T00:00:00Z"))
    write_landing_zone(second, tables.landing)
    write = incremental.tally

    def stopping(articles, sign):
        raise InterruptedError

    monkeypatch.setattr(incremental, "tally", stopping)
    with pytest.raises(InterruptedError):
        tables.refresh(spark)
    monkeypatch.setattr(incremental, "tally", write)
    assert_in_line(spark, tables, first)
    assert tables.refresh(spark)
    assert_in_line(spark, tables, first.unionByName(second))
    rows = tables.runs(spark).orderBy("run").select(*incremental.REPORT).collect()
    assert [tuple(r) for r in rows] == [(1, 2, 2, 0, 2, 0, 2), (2, 3, 3, 2, 2, 1, 4)]


def test_a_run_reads_only_the_buckets_of_its_articles(spark):
    tables = incremental.IncrementalTables(storage.new_workspace(spark, "incremental-test"), buckets=64)
    write_landing_zone(sightings(spark, *((f"a{i}", "2026-01-01", "News", "2026-01-03T00:00:00Z") for i in range(300))), tables.landing)
    tables.refresh(spark)
    write_landing_zone(sightings(spark, ("a7", "2026-01-02", "News", "2026-01-04T00:00:00Z")), tables.landing)
    tables.refresh(spark)
    last = tables._last(spark)
    assert sum(folder == last.folder for folder in last.buckets.values()) == 1 and len(last.buckets) > 50
    assert tables.silver(spark).count() == 300


def test_a_run_moves_each_article_once(spark, monkeypatch):
    tables = incremental.IncrementalTables(storage.new_workspace(spark, "incremental-test"), buckets=4)
    write, shuffles = incremental._write, {}

    def counting(df, path, *folders):
        plan = df._jdf.queryExecution().executedPlan().toString()
        shuffles[path.split("/")[-2]] = plan.count("Exchange hashpartitioning(")
        write(df, path, *folders)

    monkeypatch.setattr(incremental, "_write", counting)
    for label, seen in (("Old", "2026-01-03T00:00:00Z"), ("News", "2026-01-04T00:00:00Z")):
        write_landing_zone(sightings(spark, ("a", "2026-01-01", label, seen)), tables.landing)
        tables.refresh(spark)
    # The stored articles once; the new sightings to find each article's newest, and that one to its bucket.
    assert shuffles == {"tb_bronze": 0, "tb_silver": 3, "tb_content": 0}


def test_a_run_without_valid_rows_changes_nothing(spark):
    tables = incremental.IncrementalTables(storage.new_workspace(spark, "incremental-test"), buckets=4)
    good, bad = (sightings(spark, (i, "2026-01-01", "News", "2026-01-03T00:00:00Z")) for i in ("a", None))
    for landing in (bad, good, bad):
        write_landing_zone(landing, tables.landing)
        assert tables.refresh(spark)
    rows = tables.runs(spark).orderBy("run").select(*incremental.REPORT).collect()
    assert [tuple(r) for r in rows] == [(1, 1, 0, 0, 0, 0, 0), (2, 1, 1, 0, 1, 0, 1), (3, 1, 0, 0, 0, 0, 1)]
    assert_in_line(spark, tables, bad.unionByName(good))
