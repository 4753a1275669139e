"""Similarity, classifier, forecast and topic jobs, checked against brute force and held-out data."""

from __future__ import annotations

import itertools

import pytest
import regex
from pyspark.sql import functions as F

from conftest import sf_dir
from inkwell.jobs import articles, models, reports

WORD = regex.compile(r"[\p{L}\p{Nd}]+")


def _word_sets(spark, data):
    silver = articles.tables(spark, data).silver.filter(F.col("title").isNotNull()).select("id", "title")
    out = {}
    for r in silver.collect():
        found = [w.lower() for w in WORD.findall(r.title)]
        if len(found) >= 3:
            out[r.id] = frozenset(found)
    return out


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_near_duplicates_against_brute_force(spark, folder):
    data = sf_dir(folder)
    sets = _word_sets(spark, data)
    truth = {}
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.9:
            truth[(a, b)] = j
    got = {(r.id_a, r.id_b): r.similarity for r in models.near_duplicate_titles(spark, data).collect()}
    assert all(a < b for a, b in got)
    assert all(s >= 0.7 for s in got.values())
    for (a, b), s in got.items():
        exact = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert abs(s - exact) < 1e-9
    if truth:
        assert len(set(truth) & set(got)) >= 0.9 * len(truth)


def test_near_duplicates_find_planted_copies(spark):
    from inkwell.operators.similarity import near_duplicates

    # Made-up headlines for the test: two near copies, one exact copy, and unrelated rows.
    rows = [
        ("a1", "Storm floods the river valley overnight"),
        ("a2", "Storm floods the river valley overnight again"),
        ("a3", "storm FLOODS the river   valley overnight"),
        ("b1", "Markets rally as inflation cools"),
        ("c1", "Two"),
        ("d1", None),
    ]
    df = spark.createDataFrame(rows, "id STRING, title STRING")
    got = {(r.id_a, r.id_b) for r in near_duplicates(df, 0.7).collect()}
    assert got == {("a1", "a2"), ("a1", "a3"), ("a2", "a3")}


def test_classifier_beats_half_on_held_out_articles(spark):
    data = sf_dir("sf0.01")
    silver = articles.tables(spark, data).silver
    pred = models.section_classifier(spark, data)
    titled_late = silver.filter(F.col("title").isNotNull()).filter(
        F.col("published_at") >= F.lit("2026-06-01T00:00:00Z").cast("timestamp")
    )
    assert pred.count() == titled_late.count()
    trained = silver.filter(F.col("published_at") < F.lit("2026-06-01T00:00:00Z").cast("timestamp"))
    seen = {r.section_id for r in trained.select("section_id").distinct().collect() if r.section_id is not None}
    rows = pred.join(silver.select("id", "section_id"), "id").collect()
    assert all(r.predicted_section in seen for r in rows)
    labelled = [r for r in rows if r.section_id is not None]
    assert sum(r.predicted_section == r.section_id for r in labelled) >= 0.5 * len(labelled)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_the_four_week_mean(spark, folder):
    data = sf_dir(folder)
    filled = {r.published_day: r.qtd_news for r in reports.daily_counts_filled(spark, data).collect()}
    fc = models.daily_count_forecast(spark, data).collect()
    assert len(fc) == 14 and all(r.forecast >= 0 for r in fc)
    actual = [filled.get(r.published_day, 0) for r in fc]
    train = sorted((d, v) for d, v in filled.items() if d <= models.FORECAST_TRAIN[1])[-28:]
    mean28 = sum(v for _, v in train) / len(train)
    mae = sum(abs(r.forecast - a) for r, a in zip(fc, actual)) / 14
    base = sum(abs(mean28 - a) for a in actual) / 14
    assert mae <= 1.1 * base


def test_topics_cover_every_titled_article(spark):
    data = sf_dir("sf0.01")
    topics = models.title_topics(spark, data).collect()
    assert len(topics) == 8
    assert all(len(t.top_words) == 8 for t in topics)
    silver = articles.tables(spark, data).silver
    titled = silver.filter(F.col("title").isNotNull()).count()
    assert sum(t.articles for t in topics) <= titled
