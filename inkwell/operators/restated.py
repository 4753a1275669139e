"""How a table's figures change as more lands or as it is built anew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from inkwell.functions.instants import utc_day
from inkwell.operators.refine import non_empty, rank_key
from inkwell.schemas import ARTICLE_COLUMNS


def restated_counts(sightings: DataFrame) -> DataFrame:
    """Daily counts that each landing date changed: `landing_date`, `published_day`, `before_count`, `after_count`.

    `sightings` are valid, typed rows with their `landing_date`; rows without one
    came before all others. An article is counted on the day that its newest
    sighting so far names, so only the landings that move it to another day
    matter. Those moves, not the whole table per date, are what is summed.
    """
    newest = non_empty(sightings, "id").groupBy("id", "landing_date").agg(F.max(rank_key()).alias("newest"))
    by_landing = Window.partitionBy("id").orderBy("landing_date")
    so_far = F.max("newest").over(by_landing.rowsBetween(Window.unboundedPreceding, 0))
    days = newest.select("id", "landing_date", utc_day(so_far["published_at"]).alias("day"))
    moves = days.withColumn("old", F.lag("day").over(by_landing)).filter(~F.col("old").eqNullSafe(F.col("day")))
    signed = F.array(F.struct(F.col("day"), F.lit(1).alias("n")), F.struct(F.col("old").alias("day"), F.lit(-1).alias("n")))
    changes = moves.select("landing_date", F.inline(signed)).filter(F.col("day").isNotNull())
    changes = changes.groupBy(F.col("day").alias("published_day"), "landing_date").agg(F.sum("n").alias("change")).filter("change <> 0")
    after = F.sum("change").over(Window.partitionBy("published_day").orderBy("landing_date"))
    counted = changes.withColumn("after_count", after).filter(F.col("landing_date").isNotNull())
    return counted.select("landing_date", "published_day", (F.col("after_count") - F.col("change")).alias("before_count"), "after_count")


def compare_builds(in_use: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Per column of two current-state tables: values that are the `same`, `changed`, `lost` or `gained` in the rebuilt one.

    Rows are matched by id. For id itself, lost and gained are the ids of one table alone.
    """
    old, new = (df.select("id", F.struct(*ARTICLE_COLUMNS).alias(name)) for df, name in ((in_use, "old"), (rebuilt, "new")))
    matched = old.join(new, "id", "full_outer")
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    counts = {"id": (both, F.lit(False), F.col("new").isNull(), F.col("old").isNull())}
    for c in ARTICLE_COLUMNS:
        if c != "id":
            a, b = F.col("old")[c], F.col("new")[c]
            counts[c] = (both & a.eqNullSafe(b), both & (a != b), both & a.isNotNull() & b.isNull(), both & a.isNull() & b.isNotNull())
    kinds = ("same", "changed", "lost", "gained")
    each = [F.struct(*(F.count_if(cond).alias(k) for k, cond in zip(kinds, conds))).alias(c) for c, conds in counts.items()]
    wide = matched.agg(*each)
    return wide.unpivot([], ARTICLE_COLUMNS, "column_name", "n").select("column_name", "n.*")
