"""Searches through the headline index find what a full scan finds, and open only files that can match."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import sf_dir
from inkwell.jobs.articles import tables
from inkwell.operators.analytics import archive_search
from inkwell.plans.articles import ArticleTables, write_silver
from inkwell.plans.lasting import current_version
from inkwell.plans.storage import new_workspace
from inkwell.plans.title_index import files_to_search, search_titles, write_title_index
from inkwell.schemas import ARTICLE

LO, HI = dt.date(2026, 2, 10), dt.date(2026, 4, 20)


@pytest.fixture(scope="module")
def archive(spark):
    root = new_workspace(spark, "index-test")
    return root, write_silver(tables(spark, sf_dir("sf0.001")), root)


@pytest.mark.parametrize("term", ["Rivers", "rIVERS", "São", "a", "", "no headline has this", "weather and"])
def test_the_index_changes_no_result(spark, archive, term):
    root, silver = archive
    expected = sorted(map(tuple, archive_search(silver, term, LO, HI).collect()), key=str)
    write_title_index(spark, root)
    assert sorted(map(tuple, search_titles(spark, root, term, LO, HI).collect()), key=str) == expected


def test_only_files_that_can_match_are_read(spark, archive):
    root, silver = archive
    write_title_index(spark, root)
    version = current_version(spark, f"{root}/tb_silver")
    files = files_to_search(spark, version, "Rivers", LO, HI)
    all_files = archive_search(silver, "", LO, HI).select("_metadata.file_path").distinct().count()
    matching = archive_search(silver, "Rivers", LO, HI).select("_metadata.file_path").distinct().count()
    assert 0 < matching <= len(files) < all_files / 2
    assert len(search_titles(spark, root, "Rivers", LO, HI).inputFiles()) == len(files)


def test_a_new_silver_is_searched_before_it_is_indexed(spark):
    root, noon = new_workspace(spark, "index-test"), dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    assert search_titles(spark, root, "storm", LO, HI).count() == 0  # no silver yet

    def publish(*titles):
        rows = [{"id": str(i), "title": t, "published_at": noon} for i, t in enumerate(titles)]
        df = spark.createDataFrame([tuple(r.get(c) for c in ARTICLE.fieldNames()) for r in rows], ARTICLE)
        write_silver(ArticleTables(None, df), root)

    publish("Storm ahead", None, "", "st")
    write_title_index(spark, root)
    assert [r.id for r in search_titles(spark, root, "STORM", LO, HI).collect()] == ["0"]
    publish("Calm", "After the storm")
    assert [r.id for r in search_titles(spark, root, "STORM", LO, HI).collect()] == ["1"]
