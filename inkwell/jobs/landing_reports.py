"""Jobs over the raw landing zone, each a function of (spark, data_dir)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from inkwell.jobs.articles import tables
from inkwell.operators import landings
from inkwell.plans import storage
from inkwell.sources.tables import landed, landed_between

RANGE_FROM = dt.date(2026, 2, 1)
RANGE_TO = dt.date(2026, 2, 7)


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landed rows with their broken rules, written to a quarantine table beside bronze."""
    path = f"{storage.new_workspace(spark, 'bronze_rejects')}/tb_bronze_rejects"
    landings.rejects(landed(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def landing_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows of the landing dates 2026-02-01 to 2026-02-07, unvalidated."""
    return landed_between(landed(spark, data_dir), RANGE_FROM, RANGE_TO)


def duplicate_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return landings.duplicate_landings(landed(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return landings.column_profile(landed(spark, data_dir))


def published_at_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    return landings.published_at_formats(landed(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return landings.run_summary(landed(spark, data_dir))


def run_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return landings.run_gaps(tables(spark, data_dir).bronze)
