"""Running totals and dense ordinals over a whole table, without moving it into one partition.

Rows are range-partitioned on the order columns and added up within each
partition; each partition starts from the total of the partitions before it.
Only one sum per partition reaches the driver, and the starts join back as a
table whose size is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def earlier_total(df: DataFrame, order_by: Sequence[str], amount: Column, name: str, partitions: int | None = None) -> DataFrame:
    """Adds `name`, the sum of `amount` (whole numbers) over all rows before this one by `order_by` (ascending).

    `order_by` must order rows totally (ties would be taken in any order).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumn("_amount", amount).repartitionByRange(n, *order_by).withColumn("_part", F.spark_partition_id())
    so_far = F.sum("_amount").over(Window.partitionBy("_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0))
    local = ranged.withColumn("_local", so_far)
    # Cached so the checkpoint writes what its count computed instead of computing it again.
    local.persist(StorageLevel.MEMORY_AND_DISK)
    added = local.checkpoint()
    local.unpersist()
    totals = sorted((r["_part"], r["n"]) for r in added.groupBy("_part").agg(F.sum("_amount").alias("n")).collect())
    starts = [0, *accumulate(n for _, n in totals)][:-1]
    offsets = spark.createDataFrame([(p, s) for (p, _), s in zip(totals, starts)], "_part INT, _offset LONG")
    out = added.join(F.broadcast(offsets), "_part")
    before = F.col("_offset") + F.col("_local") - F.col("_amount")
    return out.withColumn(name, before.cast("long")).drop("_part", "_local", "_offset", "_amount")


def global_ordinal(df: DataFrame, order_by: Sequence[str], name: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """Adds `name`, 1 for the first row by `order_by` (ascending), 2 for the next, and so on."""
    numbered = earlier_total(df, order_by, F.lit(1), name, partitions)
    return numbered.withColumn(name, F.col(name) + 1)
