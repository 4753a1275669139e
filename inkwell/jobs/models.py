"""Similarity, classification, forecasting and topic jobs, each a function of (spark, data_dir)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.jobs.articles import tables
from inkwell.operators import learning, related, series
from inkwell.operators.similarity import near_duplicates
from inkwell.plans.storage import shared_dir

CLASSIFIER_CUTOFF = dt.date(2026, 6, 1)
FORECAST_TRAIN = (dt.date(2026, 1, 1), dt.date(2026, 5, 31))
FORECAST_START = dt.date(2026, 6, 1)
FORECAST_DAYS = 14


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of current articles whose headline word sets have Jaccard index of at least 0.7."""
    return near_duplicates(tables(spark, data_dir).silver, threshold=0.7)


def section_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections predicted from headlines for articles published from 2026-06-01 on."""
    return learning.section_classifier(tables(spark, data_dir).silver, CLASSIFIER_CUTOFF)


def daily_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two weeks of daily counts from 2026-06-01, forecast from January to May only."""
    filled = series.fill_days(tables(spark, data_dir).daily_counts)
    return learning.forecast_days(filled, *FORECAST_TRAIN, FORECAST_START, FORECAST_DAYS)


def title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics of the current headlines, with their top words and the articles each dominates."""
    return learning.title_topics(tables(spark, data_dir).silver)


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five related articles for every current one, by their headlines."""
    shared_dir(spark)
    return related.related_articles(tables(spark, data_dir).current.filter(F.col("title").isNotNull()).select("id", "title"))
