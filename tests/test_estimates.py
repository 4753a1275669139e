"""Estimating and sampling jobs stay inside their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import sf_dir
from inkwell.jobs import articles, reports
from inkwell.functions.instants import utc_day


def test_distinct_estimates_within_five_percent(spark):
    data = sf_dir("sf0.1")
    bronze = articles.tables(spark, data).bronze
    exact = {
        r.d: (r.n, r.k)
        for r in bronze.groupBy(utc_day("_ingested_at_utc").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("k"))
        .collect()
    }
    got = reports.approx_distinct_daily(spark, data).collect()
    assert {r.ingest_day for r in got} == set(exact)
    for r in got:
        n, k = exact[r.ingest_day]
        assert r.sightings == n
        assert abs(r.approx_distinct_ids - k) <= 0.05 * k


def test_latency_quantiles_within_one_percent_rank(spark):
    from inkwell.operators.analytics import latencies
    from inkwell.functions.instants import month_start

    data = sf_dir("sf0.1")
    t = articles.tables(spark, data)
    lat = latencies(t.bronze).select(month_start(utc_day("published_at")).alias("m"), "latency")
    per_month: dict = {}
    for r in lat.collect():
        per_month.setdefault(r.m, []).append(r.latency)

    def exact(values, q):
        values = sorted(values)
        n = len(values)
        q = min(max(q, 0.0), 1.0)
        idx = max(math.ceil(q * n) - 1, 0)
        return values[idx]

    for r in reports.approx_latency_quantiles(spark, data).collect():
        values = per_month[r.month]
        assert r.articles == len(values)
        for q, est in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            assert exact(values, q - 0.01) - 1e-9 <= est <= exact(values, q + 0.01) + 1e-9


def test_heavy_hitters(spark):
    data = sf_dir("sf0.1")
    bronze = articles.tables(spark, data).bronze
    n = bronze.count()
    counts = {r.id: r.c for r in bronze.groupBy("id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.id: r.est_sightings for r in reports.approx_top_articles(spark, data).collect()}
    assert {i for i, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[i] >= 0.009 * n for i in got)
    assert all(abs(est - counts[i]) <= 0.001 * n for i, est in got.items())


def test_sample_is_repeatable_and_stratified(spark):
    data = sf_dir("sf0.1")
    silver = articles.tables(spark, data).silver
    first = reports.sample_by_section(spark, data)
    second = reports.sample_by_section(spark, data)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert first.select("id").distinct().count() == first.count()
    assert first.exceptAll(silver).count() == 0
    sizes = {r.section_id: r.c for r in silver.groupBy("section_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    taken = {r.section_id: r.c for r in first.groupBy("section_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    for section, size in sizes.items():
        slack = 3 * math.sqrt(0.09 * size) + 1
        assert 0.1 * size - slack <= taken.get(section, 0) <= 0.1 * size + slack
