"""Row rules counted while tables are written agree with a scan of the stored tables, which they replace."""

from __future__ import annotations

import pytest

from conftest import sf_dir
from inkwell.operators import quality
from inkwell.plans.articles import ArticleTables
from inkwell.plans.refresh import rebuild
from inkwell.plans.storage import new_workspace, write_table
from inkwell.schemas import LANDED
from inkwell.sources.tables import landed

RULES = (quality.Rule("t", "non_null", ("a", "b")), quality.Rule("t", "row_condition", ("a > 1",)), quality.Rule("t", "unique_key", ("a",)))


def test_rows_are_counted_as_they_are_written(spark):
    df = spark.createDataFrame([(1, "x", 1), (None, "y", 1), (3, None, 2), (3, "z", 2)], "a INT, b STRING, part INT")
    for options in ({}, {"partition_by": "part"}, {"cluster_by": ["a"]}):  # sorting by range reads the rows twice
        path, counted = new_workspace(spark, "rules-test"), {}
        with quality.counting("t", counted, RULES) as watch:
            write_table(df, path, watch=watch, **options)
        assert counted == {RULES[0]: 2, RULES[1]: 1}
        stored = {"t": spark.read.parquet(path)}
        report = quality.report(stored, RULES, counted)
        assert report.collect() == quality.report(stored, RULES).collect()


@pytest.mark.parametrize("empty", [False, True])
def test_a_refresh_reports_the_same_without_a_second_scan(spark, empty):
    raw = spark.createDataFrame([], LANDED) if empty else landed(spark, sf_dir("odd"))
    _, gold = rebuild(raw, new_workspace(spark, "rules-test"))
    assert len(gold.counted) == 4
    scanned = ArticleTables(None, gold.silver).quality_report()
    assert gold.quality_report().collect() == scanned.collect()
    # What is left to read are the keys of the four unique_key rules.
    scans = [r._jdf.queryExecution().optimizedPlan().toString().count("Relation [") for r in (gold.quality_report(), scanned)]
    assert scans == [4, 8]
