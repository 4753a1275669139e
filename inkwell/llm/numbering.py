"""Gapless row numbers within groups of any size.

A window over a whole group would sort it in one task. Here rows are numbered
within (task, group) pieces, and each piece starts where the group's earlier
pieces end, so a group that holds most rows is still numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from inkwell.plans.storage import shared_dir


def with_slots(rows: DataFrame, group: str, name: str = "slot") -> DataFrame:
    """Adds `name`: 0 to n-1 in each value of `group` (null is a group too).

    `rows` should be narrow: it is stored once in the shared checkpoint folder,
    which also fixes the numbers for tasks that run again.
    """
    shared_dir(rows.sparkSession)
    columns = rows.columns
    stored = rows.withColumn("_piece", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        stored.groupBy(group, "_piece")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(F.col(group).alias("_group"), F.col("_piece").alias("_of"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_piece").orderBy(*columns))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_piece") == F.col("_of"))
    numbered = stored.withColumn("_inside", inside).join(starts, same)
    return numbered.select(*columns, (F.col("_start") + F.col("_inside") - 1).alias(name))
