"""Calendar series over daily counts: gap filling, trailing sums and anomaly scores.

Trailing windows are computed by fanning each day's value out to the days
whose window it belongs to and aggregating by target day. That keeps every
step a keyed, partial aggregation instead of one global ordered window that
would run in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_days(counts: DataFrame, day: str = "published_day", value: str = "qtd_news") -> DataFrame:
    """One row per calendar day from the first to the last day, zero where absent."""
    bounds = counts.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias(day)).filter(F.col(day).isNotNull())
    filled = calendar.join(counts.select(day, value), day, "left")
    return filled.select(day, F.coalesce(F.col(value), F.lit(0)).cast("long").alias(value))


def trailing_sum(series: DataFrame, days: int, day: str = "published_day", value: str = "qtd_news") -> DataFrame:
    """Adds the sum of `value` over each day and the `days - 1` days before it."""
    fanned = series.select(
        F.explode(F.sequence(F.col(day), F.date_add(F.col(day), days - 1))).alias("_target"), F.col(value)
    )
    sums = fanned.groupBy("_target").agg(F.sum(value).alias("_sum"))
    joined = series.join(sums.withColumnRenamed("_target", day), day, "left")
    return joined.select(day, value, F.coalesce("_sum", F.lit(0)).cast("long").alias("week_total"))


def preceding_stats(
    series: DataFrame, days: int, day: str = "published_day", value: str = "qtd_news"
) -> DataFrame:
    """For each day: n, sum and sum of squares of `value` over the `days` days before it.

    Integer sums keep the variance exact, so a flat window has a standard
    deviation of exactly zero.
    """
    fanned = series.select(
        F.explode(F.sequence(F.date_add(F.col(day), 1), F.date_add(F.col(day), days))).alias(day),
        F.col(value).cast("long").alias("_v"),
    )
    return fanned.groupBy(day).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("_v").alias("s"),
        F.sum(F.col("_v") * F.col("_v")).alias("ss"),
    )


def anomalies(
    series: DataFrame, window_days: int = 28, min_days: int = 7, threshold: float = 3.0,
    day: str = "published_day", value: str = "qtd_news",
) -> DataFrame:
    """Days whose value lies more than `threshold` population deviations from the preceding window."""
    stats = preceding_stats(series, window_days, day, value)
    joined = series.join(stats, day, "inner").filter(F.col("n") >= min_days)
    n = F.col("n").cast("double")
    mean = F.col("s") / n
    var_num = (F.col("n") * F.col("ss") - F.col("s") * F.col("s")).cast("double")
    std = F.sqrt(var_num) / n
    scored = joined.select(
        day, value, mean.alias("mean"), std.alias("std"), var_num.alias("_var_num")
    ).withColumn("z", (F.col(value) - F.col("mean")) / F.col("std"))
    return scored.filter((F.col("_var_num") > 0) & (F.abs("z") > threshold)).select(day, value, "mean", "std", "z")
