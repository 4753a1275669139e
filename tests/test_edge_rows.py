"""Hand-made landed rows covering each rule of the gate, the latest-row choice and the checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inkwell.operators import quality
from inkwell.operators.refine import newer_than
from inkwell.plans.articles import ArticleTables
from inkwell.schemas import LANDED

EARLY = "2026-01-05T00:00:00+00:00"
LATE = "2026-01-05T00:30:00.000001+00:00"

# (id, published_at, _ingested_at_utc, is_hosted, section_id, section_name, pillar_id, pillar_name)
EDGE = [
    ("a", "2026-01-01T10:00:00Z", EARLY, False, "world", "World", "p/news", "News"),
    ("a", "2026-01-02T10:00:00Z", LATE, False, "world", "World", "p/news", "News"),
    ("b", "2026-01-02T23:30:00-03:00", EARLY, True, "sport", "Sport", "p/sport", "Sport"),
    ("b", "not-a-date", LATE, True, "sport", "Sport", "p/sport", "Sport"),
    (None, "2026-01-02T10:00:00Z", EARLY, False, "world", "World", "p/news", "News"),
    ("c", "2026-01-02T10:00:00Z", "bad", False, "world", "World", "p/news", "News"),
    ("d", "2026-01-02T10:00:00Z", EARLY, None, "world", "World", "p/news", "News"),
    ("", "2026-01-02T08:00:00Z", EARLY, False, "world", "World", "p/news", "News"),
    ("e", "2026-01-02T09:00:00Z", EARLY, False, "world", "World news", None, None),
    ("f", "2026-01-03T00:00:00Z", EARLY, False, "misc", "", None, "Arts"),
    ("g", "2026-01-03T12:00:00Z", EARLY, False, "blank", " ", "p/news", "News"),
    ("g", "2026-01-03T12:00:00Z", EARLY, False, "blank", " ", "p/news", "News"),
]


@pytest.fixture()
def tables(spark):
    rows = [
        (i, "article", sid, sname, pub, "t", "https://w/x", "https://a/x", hosted, pid, pname, ing, "r", "s", "parquet-2026-01-05")
        for i, pub, ing, hosted, sid, sname, pid, pname in EDGE
    ]
    return ArticleTables(spark.createDataFrame(rows, LANDED))


def test_gate_keeps_valid_sightings(tables):
    got = sorted((r.id, r.section_name) for r in tables.bronze.collect())
    assert got == sorted([("a", "World"), ("a", "World"), ("b", "Sport"), ("", "World"), ("e", "World news"),
                          ("f", ""), ("g", " "), ("g", " ")])


def test_silver_keeps_the_newest_valid_row(tables):
    from inkwell.functions.instants import utc_day

    rows = {r.id: r for r in tables.silver.withColumn("day", utc_day("published_at")).collect()}
    assert set(rows) == {"a", "b", "", "e", "f", "g"}
    # The revision moved a to 2 January; b's invalid revision lost to its valid sighting.
    assert rows["a"].day == dt.date(2026, 1, 2)
    assert rows["b"].day == dt.date(2026, 1, 3)


def test_daily_counts_use_utc_days_and_skip_the_empty_id(tables):
    got = sorted((r.qtd_news, str(r.published_day)) for r in tables.daily_counts.collect())
    assert got == [(2, "2026-01-02"), (3, "2026-01-03")]


def test_dimensions_keep_conflicts(tables):
    sec = sorted((r.section_id, r.section_name) for r in tables.dim_section.collect())
    assert sec == sorted([("world", "World"), ("world", "World news"), ("sport", "Sport"), ("blank", " ")])
    pil = {(r.pillar_id, r.pillar_name) for r in tables.dim_pillar.collect()}
    assert pil == {("p/news", "News"), ("p/sport", "Sport"), (None, "Arts")}


def test_exactly_two_rules_fail(tables):
    report = {(r.table_name, r.rule): r for r in tables.quality_report().collect()}
    failed = {k: r.violations for k, r in report.items() if not r.passed}
    assert len(report) == 8
    assert failed == {("tb_dim_section", "unique_key(section_id)"): 1, ("tb_dim_pillar", "non_null(pillar_id)"): 1}


def test_single_rule_checks(tables):
    assert quality.unique_key(tables.dim_section, ["section_id"]).collect()[0]["section_id"] == "world"
    assert quality.non_null(tables.dim_pillar, ["pillar_id"]).count() == 1
    assert quality.row_condition(tables.daily_counts, "qtd_news > 2").count() == 1


@pytest.mark.parametrize("mark,expected", [(EARLY, ["a"]), (LATE, []), (None, None)])
def test_high_water_filter(spark, tables, mark, expected):
    marks = spark.createDataFrame([(mark,)] if mark else [], "t STRING").select(
        F.col("t").try_cast("timestamp").alias("_ingested_at_utc")
    )
    got = sorted(r.id for r in newer_than(tables.bronze, marks).collect())
    if expected is None:
        assert got == sorted(r.id for r in tables.bronze.collect())
    else:
        assert got == expected


def test_session_time_zone_does_not_move_days(spark, tables):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = sorted((r.qtd_news, str(r.published_day)) for r in tables.daily_counts.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tokyo == [(2, "2026-01-02"), (3, "2026-01-03")]
