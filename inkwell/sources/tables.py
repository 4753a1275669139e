"""Reads of the feed's input tables and of the landing zone, always with declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.plans.storage import write_table
from inkwell.schemas import LANDED, RAW, TABLES


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads `<data_dir>/<name>.parquet` with the table's declared schema.

    A declared schema tolerates reordered or extra columns in the files and
    lets Catalyst prune columns and push filters into the Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed sighting, with its landing folder name."""
    return read_input(spark, data_dir, "landed_articles")


def landing_date(landing: str = "_landing"):
    """The date written after 'parquet-' in a landing folder name, or null."""
    return F.try_to_date(F.regexp_extract(F.col(landing), r"^parquet-(\d{4}-\d{2}-\d{2})$", 1), "yyyy-MM-dd")


def landed_between(df: DataFrame, lo: dt.date, hi: dt.date, landing: str = "_landing") -> DataFrame:
    """Landed rows whose landing date lies in [lo, hi].

    The text range on the folder name reaches the Parquet scan as a pushed
    filter (row groups outside it are skipped); the exact date test follows.
    """
    coarse = (F.col(landing) >= F.lit(f"parquet-{lo.isoformat()}")) & (
        F.col(landing) <= F.lit(f"parquet-{hi.isoformat()}")
    )
    day = landing_date(landing)
    return df.filter(coarse).filter(day.between(F.lit(lo), F.lit(hi)))


def _days(lo: dt.date, hi: dt.date) -> list[str]:
    return [(lo + dt.timedelta(days=i)).isoformat() for i in range((hi - lo).days + 1)]


def scan_landings(
    spark: SparkSession, base: str, lo: dt.date | None = None, hi: dt.date | None = None
) -> DataFrame:
    """Reads `<base>/parquet-<date>/` folders as one raw table with the declared schema.

    With a date range only the folders of those days are listed and read. A
    range (or a base) matching no folder gives an empty table, not an error.
    The landing folder name is returned as `_landing`.
    """
    base = base.rstrip("/")
    if lo is not None and hi is not None:
        if hi < lo:
            return spark.createDataFrame([], LANDED)
        pattern = f"{base}/parquet-{{{','.join(_days(lo, hi))}}}"
    else:
        pattern = f"{base}/parquet-*"
    try:
        df = spark.read.schema(RAW).parquet(pattern)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], LANDED)
        raise
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/(parquet-[^/]+)/[^/]*$", 1)
    return df.withColumn("_landing", F.when(folder != "", folder))


def write_landing_zone(df: DataFrame, base: str) -> str:
    """Lays landed rows out as one `_landing=<folder>/` directory per landing, as a stream reads them.

    A large landing is written by several tasks, each into a file of its own.
    """
    write_table(df, base, partition_by="_landing", mode="append")
    return base
