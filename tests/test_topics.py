"""Headline topics: planted subjects are found, every headline counts, and the spread of the rows doesn't matter."""

from __future__ import annotations

import random

import numpy as np
import pytest

from inkwell.operators.learning import title_topics
from inkwell.operators.topics import digamma, exp_digamma, mixtures, trigamma

# Made-up headlines for the test: each is about one of two subjects.
SUBJECTS = [
    ["match", "goal", "league", "coach", "striker", "penalty", "cup", "stadium", "referee", "derby"],
    ["bank", "rates", "inflation", "shares", "bond", "budget", "tax", "profit", "market", "loan"],
]


def headlines(spark, count=3_000):
    draw = random.Random(5)
    rows = [(f"a{i}", " ".join(draw.choices(SUBJECTS[i % 3 % 2], k=draw.randint(1, 9))).title()) for i in range(count)]
    return spark.createDataFrame([*rows, ("empty", " – "), ("none", None)], "id string, title string")


def test_planted_subjects_are_found_however_rows_are_spread(spark):
    silver = headlines(spark)
    once, again = (
        {t.topic: t for t in title_topics(df, k=2).collect()} for df in (silver.repartition(3, "id"), silver.repartition(7, "title"))
    )
    assert sorted(t.articles for t in once.values()) == [1_000, 2_000]
    assert all(any(set(t.top_words) <= set(s) for s in SUBJECTS) for t in once.values())
    for topic, t in once.items():
        assert (t.top_words, t.articles) == (again[topic].top_words, again[topic].articles)
        assert t.weights == pytest.approx(again[topic].weights, rel=1e-6)


def test_no_headlines_give_no_topics(spark):
    assert title_topics(spark.createDataFrame([("a", None), ("b", "?")], "id string, title string")).collect() == []


def test_mixtures_are_those_of_plain_steps():
    draw = np.random.default_rng(3)
    likely, prior = draw.dirichlet(np.full(40, 0.1), 4)[:, draw.integers(0, 40, (9, 200))] + 1e-4, np.full(4, 0.25)
    plain = np.ones((4, 200))
    for _ in range(3_000):
        own = likely * np.exp(digamma(plain))[:, None]
        plain = (own / own.sum(axis=0)).sum(axis=1) + prior[:, None]
    found = mixtures(likely, prior)
    assert found.sum(axis=0) == pytest.approx(np.full(200, 10), rel=1e-3)
    assert (np.abs(found - plain).max(axis=0) < 0.05).mean() > 0.95


def test_gamma_functions():
    x = np.array([0.5, 1.0])
    assert digamma(x) == pytest.approx([-1.9635100260214235, -0.5772156649015329], abs=1e-8)
    assert exp_digamma(x) == pytest.approx(np.exp(digamma(x)), rel=1e-6)
    assert trigamma(x) == pytest.approx([np.pi**2 / 2, np.pi**2 / 6], abs=1e-7)
