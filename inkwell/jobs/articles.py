"""Refresh jobs of the article tables, each a function of (spark, data_dir).

`data_dir` is the folder holding the feed's input tables. Jobs that replace a
stored table add its next version to the tables kept for that folder and
return it as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators import quality
from inkwell.plans import articles
from inkwell.plans.articles import ArticleTables
from inkwell.plans.lasting import exclusive, table_root
from inkwell.sources.tables import landed


def tables(spark: SparkSession, data_dir: str) -> ArticleTables:
    """The article table family over every landing of `data_dir`."""
    return ArticleTables(landed(spark, data_dir))


def refresh_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces bronze, stored by UTC publication day: every valid landed sighting, typed."""
    root = table_root(spark, data_dir)
    with exclusive(spark, root):
        return articles.write_bronze(tables(spark, data_dir), root)


def refresh_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces silver (newest valid sighting per id) and checks its two rules."""
    root, counted = table_root(spark, data_dir), {}
    rules = [r for r in quality.ARTICLE_RULES if r.table == "tb_silver"]
    with exclusive(spark, root):
        stored = articles.write_silver(tables(spark, data_dir), root, counted)
        report = articles.write_report(quality.report({"tb_silver": stored}, rules, counted), root)
    failed = quality.failed_rules(report)
    if failed:
        raise quality_error(failed)
    return stored


def quality_error(failed: list[str]) -> Exception:
    return quality.QualityFailure(failed)


def refresh_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the daily news quantity table, stored by day, and checks its rules."""
    root, counted = table_root(spark, data_dir), {}
    rules = [r for r in quality.ARTICLE_RULES if r.table == "tb_news_qty"]
    with exclusive(spark, root):
        stored = articles.write_daily_counts(tables(spark, data_dir), root, counted)
        report = articles.write_report(quality.report({"tb_news_qty": stored}, rules, counted), root)
    failed = quality.failed_rules(report)
    if failed:
        raise quality_error(failed)
    return stored


def refresh_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the content fact table, stored by publication day."""
    root = table_root(spark, data_dir)
    with exclusive(spark, root):
        return articles.write_content(tables(spark, data_dir), root)


def clustered_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the content fact table and its copy for readers of single days or sections.

    Returns what each file of the copy holds. A day's or section's readers need the files whose range covers it.
    """
    root = table_root(spark, data_dir)
    with exclusive(spark, root):
        copy = articles.write_clustered_content(articles.write_content(tables(spark, data_dir), root), root)
    return copy.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("published_day").alias("first_day"),
        F.max("published_day").alias("last_day"),
        F.min("section_id").alias("first_section"),
        F.max("section_id").alias("last_section"),
    )


def _refresh_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    root, counted = table_root(spark, data_dir), {}
    t = tables(spark, data_dir)
    rules = [r for r in quality.ARTICLE_RULES if r.table == f"tb_{name}"]
    with exclusive(spark, root):
        stored = articles.write_dimension({"dim_section": t.dim_section, "dim_pillar": t.dim_pillar}[name], root, name, counted)
        # Key failures are reported, not raised: conflicting labels are real upstream data.
        articles.write_report(quality.report({f"tb_{name}": stored}, rules, counted), root)
    return stored


def refresh_dim_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the section dimension, sorted by key, and reports its key checks."""
    return _refresh_dimension(spark, data_dir, "dim_section")


def refresh_dim_pillar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the pillar dimension, sorted by key, and reports its key checks."""
    return _refresh_dimension(spark, data_dir, "dim_pillar")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight declared rules over the derived tables, written to the assertions namespace."""
    root = table_root(spark, data_dir)
    with exclusive(spark, root):
        return articles.write_report(tables(spark, data_dir).quality_report(), root)
