"""An index of the stored articles' headlines, so that a search reads only the files that can match.

For every file of silver the index lists the three-letter sequences in its
headlines. A headline that contains a term contains all of the term's
sequences, so files that lack one are never opened. The files that are left
are searched exactly.

An index belongs to one version of silver. While that has none yet, and for
terms of fewer than three letters, all files of the asked days are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from inkwell.operators.analytics import archive_search
from inkwell.plans import storage
from inkwell.plans.lasting import COMPLETE, current_version, entries
from inkwell.schemas import ARTICLE

LETTERS = 3
INDEX = "letters STRING, day DATE, file STRING"


def sequences(text: Column) -> Column:
    """The distinct three-letter sequences of a lower-cased text; none if it is shorter or null."""
    low = F.lower(text)
    starts = F.sequence(F.lit(1), F.length(low) - LETTERS + 1)
    cut = F.array_distinct(F.transform(starts, lambda i: F.substr(low, i, F.lit(LETTERS))))
    return F.when(F.length(low) >= LETTERS, cut).otherwise(F.array())


def _index_path(silver: str) -> str:
    table, _, version = silver.rpartition("/")
    return f"{table}_titles/{version}"


def write_title_index(spark: SparkSession, root: str) -> None:
    """Indexes the newest silver under `root`, unless that is done already."""
    silver = current_version(spark, f"{root}/tb_silver")
    if silver is None or COMPLETE in entries(spark, _index_path(silver)):
        return
    stored = spark.read.schema("title STRING, published_day DATE").parquet(silver)
    file = F.concat_ws("/", F.element_at(F.split("_metadata.file_path", "/"), -2), "_metadata.file_name")
    held = stored.select(F.explode(sequences(F.col("title"))).alias("letters"), F.col("published_day").alias("day"), file.alias("file"))
    storage.write_table(held.distinct(), _index_path(silver), cluster_by=["letters", "day"])


def files_to_search(spark: SparkSession, silver: str, term: str, lo: dt.date, hi: dt.date) -> list[str] | None:
    """The files of a silver version that may hold `term` in a headline of the days [lo, hi]; None if the index can't tell."""
    wanted = [r.letters for r in spark.range(1).select(F.explode(sequences(F.lit(term))).alias("letters")).collect()]
    if not wanted or COMPLETE not in entries(spark, _index_path(silver)):
        return None
    index = spark.read.schema(INDEX).parquet(_index_path(silver))
    held = index.filter(F.col("letters").isin(wanted) & F.col("day").between(F.lit(lo), F.lit(hi)))
    complete = held.groupBy("file").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == len(wanted))
    return [f"{silver}/{r.file}" for r in complete.select("file").collect()]


def search_titles(spark: SparkSession, root: str, term: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """Stored current articles published in [lo, hi] whose headline contains `term`, ignoring case."""
    silver = current_version(spark, f"{root}/tb_silver")
    files = files_to_search(spark, silver, term, lo, hi) if silver else []
    if files is None:
        stored = spark.read.schema(StructType([*ARTICLE.fields, StructField("published_day", DateType())])).parquet(silver)
        return archive_search(stored.filter(F.col("published_day").between(F.lit(lo), F.lit(hi))), term, lo, hi)
    stored = spark.read.schema(ARTICLE).parquet(*files) if files else spark.createDataFrame([], ARTICLE)
    return archive_search(stored, term, lo, hi)
