"""Reports over the raw landing zone itself: rejects, reruns, profiles and run health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.instants import DATE_ONLY, floor_instant, parse_instant
from inkwell.operators.ranking import global_ordinal
from inkwell.operators.refine import validity_rules
from inkwell.schemas import LANDED


def rejects(raw: DataFrame) -> DataFrame:
    """Landed rows the bronze gate rejects, unchanged, with the rules each breaks in gate order."""
    flags = [F.when(cond, F.lit(name)) for name, cond in validity_rules().items()]
    reasons = F.filter(F.array(*flags), lambda r: r.isNotNull())
    return raw.withColumn("reasons", reasons).filter(F.size("reasons") > 0)


def is_valid():
    """True for a raw row the bronze gate accepts."""
    cond = F.lit(True)
    for broken in validity_rules().values():
        cond = cond & ~broken
    return cond


def duplicate_landings(raw: DataFrame) -> DataFrame:
    """Per run with repeated rows: rows, distinct rows and extra copies (all columns, null equal null)."""
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_run = per_row.groupBy("_run_id").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_run.withColumn("extra_copies", F.col("rows") - F.col("distinct_rows")).filter(F.col("extra_copies") > 0)


def column_profile(raw: DataFrame) -> DataFrame:
    """Nulls, empty and blank texts and distinct values of every landed column.

    Cells are unpivoted to (column, value) pairs; distinct values are counted
    by a two-step aggregation (distinct pairs first, map-side), never by
    collecting a column's values in one place.
    """
    fields = [f for f in LANDED.fields if f.name in raw.columns]
    cells = raw.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col(f.name).cast("string").alias("value"),
                        F.lit(f.dataType.simpleString() == "string").alias("is_text"),
                    )
                    for f in fields
                ]
            )
        ).alias("c")
    ).select("c.*")
    blank = F.col("is_text") & (F.length("value") > 0) & F.col("value").rlike(r"(?U)^\s+$")
    per_value = cells.groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
    prof = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.col("is_text") & (F.length("value") == 0), F.col("n")).otherwise(0)).alias("empty_count"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blank_count"),
        F.count("value").alias("distinct_count"),
    )
    return prof.select(
        "column_name", *[F.col(c).cast("long").alias(c) for c in ("null_count", "empty_count", "blank_count", "distinct_count")]
    )


# Publication-time text classes, first match wins, and whether the bronze gate accepts each.
FORMAT_CLASSES = [
    ("utc_z", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z", True),
    ("utc_z_fraction", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+Z\z", True),
    ("offset", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}\z", True),
    ("no_zone", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?\z", True),
    ("date_only", DATE_ONLY, True),
]


def published_at_formats(raw: DataFrame) -> DataFrame:
    c = F.col("published_at")
    cls = F.when(c.isNull(), F.lit("null"))
    for name, pattern, _ in FORMAT_CLASSES:
        cls = cls.when(c.rlike(pattern), F.lit(name))
    cls = cls.otherwise(F.lit("other"))
    accepted = F.col("format_class").isin(*[n for n, _, ok in FORMAT_CLASSES if ok])
    counted = raw.groupBy(cls.alias("format_class")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.withColumn("valid", accepted)


def run_summary(raw: DataFrame) -> DataFrame:
    valid = is_valid()
    stamp = F.when(valid, parse_instant("_ingested_at_utc"))
    return raw.groupBy("_run_id").agg(
        F.min("_search_term").alias("search_term"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min(stamp).alias("first_ingested"),
        F.max(stamp).alias("last_ingested"),
        F.count_distinct("_landing").alias("landings"),
    )


def run_gaps(bronze_rows: DataFrame, schedule_minutes: int = 30) -> DataFrame:
    """Consecutive run slots further apart than the schedule, with the runs missed between them.

    Distinct slots get global ordinals (range-partitioned, never gathered in
    one task) and each slot is joined to the one numbered after it.
    """
    starts = bronze_rows.groupBy("_run_id").agg(F.min("_ingested_at_utc").alias("start"))
    slots = starts.select(floor_instant("start", schedule_minutes).alias("slot")).distinct()
    numbered = global_ordinal(slots, ["slot"], "_n")
    following = numbered.select((F.col("_n") - 1).alias("_n"), F.col("slot").alias("next"))
    nxt = numbered.join(following, "_n")
    gap_us = F.unix_micros("next") - F.unix_micros("slot")
    step = schedule_minutes * 60_000_000
    gaps = nxt.filter(gap_us > step)
    return gaps.select(
        F.col("slot").alias("gap_start"), F.col("next").alias("gap_end"), (gap_us / F.lit(step) - 1).cast("long").alias("missed_runs")
    )
