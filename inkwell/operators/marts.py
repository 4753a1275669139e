"""Gold tables derived from silver: daily counts, the content fact table and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.instants import utc_day
from inkwell.operators.refine import non_empty, select_except


def with_published_day(df: DataFrame, ts: str = "published_at") -> DataFrame:
    return df.withColumn("published_day", utc_day(ts))


def daily_counts(silver: DataFrame, key: str = "id", ts: str = "published_at") -> DataFrame:
    """Articles with a non-empty key per UTC publication day (count first, then the day).

    Days without articles are absent. The aggregate is partial before the
    shuffle, so the exchange carries one row per day per map task.
    """
    counted = non_empty(silver, key).groupBy(utc_day(ts).alias("published_day")).agg(F.count(key).alias("qtd_news"))
    return counted.select("qtd_news", "published_day")


def content(silver: DataFrame) -> DataFrame:
    """The fact table: dimension keys and the publication day, without labels or lineage."""
    dated = with_published_day(silver)
    return select_except(dated, ["section_name", "pillar_name", "_ingested_at_utc", "_run_id", "published_at"])


def dimension(silver: DataFrame, key: str, label: str) -> DataFrame:
    """Distinct (key, label) pairs whose label is non-empty.

    Conflicts are kept on purpose: a key with two labels gives two rows and a
    label without a key gives a null-key row, so the checks can report them.
    """
    return non_empty(silver.select(key, label), label).distinct()


def dim_section(silver: DataFrame) -> DataFrame:
    return dimension(silver, "section_id", "section_name")


def dim_pillar(silver: DataFrame) -> DataFrame:
    return dimension(silver, "pillar_id", "pillar_name")
