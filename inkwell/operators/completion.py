"""Gives current articles back the values that their newest sighting lacks but an earlier one had."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions.text import strip_space
from inkwell.operators.refine import non_empty, rank_key

VALUES = ("type", "section_id", "pillar_id", "title", "web_url", "api_url")
#: A label counts only together with its key.
LABELS = {"section_name": "section_id", "pillar_name": "pillar_id"}


def present(c: str) -> Column:
    """Whether a text is more than white space."""
    return F.coalesce(F.length(strip_space(c)) > 0, F.lit(False))


def lost_values(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Values to restore: `id`, `column_name`, `value` and `seen_at`, the time of the sighting that they come from.

    That is the newest sighting with a value in the column. A label comes from
    a sighting whose key equals the article's own, restored if need be.
    """
    lacks = reduce(Column.__or__, [~present(c) for c in (*VALUES, *LABELS)])
    articles = non_empty(silver, "id").filter(lacks)
    sightings = bronze.join(articles.select("id"), "id", "left_semi")
    newest = sightings.groupBy("id").agg(*(F.max(F.when(present(c), rank_key())).alias(f"_{c}") for c in VALUES))
    known = articles.select("id", *VALUES, *LABELS).join(newest, "id")

    keys = known.select("id", *(F.when(present(k), F.col(k)).otherwise(F.col(f"_{k}")[k]).alias(f"_own_{k}") for k in LABELS.values()))
    labelled = sightings.join(keys, "id")
    of_key = {c: present(c) & F.when(present(k), F.col(k)).eqNullSafe(F.col(f"_own_{k}")) for c, k in LABELS.items()}
    labels = labelled.groupBy("id").agg(*(F.max(F.when(fits, rank_key())).alias(f"_{c}") for c, fits in of_key.items()))

    found = [
        F.when(~present(c), F.struct(F.lit(c).alias("column_name"), F.col(f"_{c}")[c].alias("value"), F.col(f"_{c}")["_ingested_at_utc"].alias("seen_at")))
        for c in (*VALUES, *LABELS)
    ]
    return known.join(labels, "id").select("id", F.inline(F.array_compact(F.array(*found)))).filter(F.col("value").isNotNull())


def completed(silver: DataFrame, values: DataFrame) -> DataFrame:
    """Silver with the restored `values` in place; every other value stays as it is."""
    columns = (*VALUES, *LABELS)
    per_article = values.groupBy("id").agg(*(F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(f"_{c}") for c in columns))
    joined = silver.join(per_article, "id", "left")
    return joined.select(*(F.coalesce(f"_{c}", c).alias(c) if c in columns else F.col(c) for c in silver.columns))
