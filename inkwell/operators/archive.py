"""Compacts the landing archive without changing what can be derived from it."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.operators.history import CONTENT_COLUMNS, with_bucket, with_neighbours
from inkwell.operators.refine import RANK_COLUMNS, safe_cast, validity_rules
from inkwell.schemas import ARTICLE_COLUMNS, LANDED

_TEXTS = ["_landing", "published_at", "_ingested_at_utc"]


def compact(landed: DataFrame) -> DataFrame:
    """The landed rows that current articles and their history of changes depend on.

    An article seen again and again without a change keeps the first and the
    last of those sightings. Rows that differ only in how their times are
    written, or in their folder, count once. Rejected rows are kept, repeats
    once. Compacting the result again changes nothing.
    """
    broken = F.coalesce(reduce(or_, validity_rules().values()), F.lit(True))
    rejected = landed.filter(broken).distinct()
    texts = F.struct(*[F.col(c).alias(f"text{i}") for i, c in enumerate(_TEXTS)]).alias("_texts")
    typed = with_bucket(safe_cast(landed.filter(~broken).select("*", texts)).select(*ARTICLE_COLUMNS, "_texts"), "id")
    # Gathered once, by article. Grouping equal rows and walking each article need no further shuffle.
    gathered = typed.repartition("id", "_bucket")
    seen = gathered.groupBy("id", "_bucket", *RANK_COLUMNS).agg(F.min("_texts").alias("_texts"))

    content = F.struct(*[F.col(c) for c in CONTENT_COLUMNS])
    inside = F.col("_prev").eqNullSafe(content) & F.col("_next").eqNullSafe(content)
    ends = with_neighbours(seen, "id", RANK_COLUMNS, CONTENT_COLUMNS).filter(~inside)
    kept = ends.withColumns({c: F.col(f"_texts.text{i}") for i, c in enumerate(_TEXTS)})
    return kept.select(*LANDED.fieldNames()).unionByName(rejected.select(*LANDED.fieldNames()))
