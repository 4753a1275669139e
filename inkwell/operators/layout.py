"""A file layout for tables that readers filter by either of two columns.

Rows are laid out like tiles: the first column cuts the table into slabs of
about equal size, and each slab runs through the second column, forwards and
backwards in turn, so that neighbouring slabs meet at the same values. A file
is an equal share of that line. It then holds few values of both columns, and
the minimum and maximum in its footer let readers of either skip it.

Places come from the counts of the value pairs alone. The rows of a pair are
spread over its stretch of the line by a hash, so one value may hold any share
of the table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.operators.ranking import earlier_total

FEWEST_FILES = 36


def with_file_number(df: DataFrame, first: str, second: str, file_rows: int, spread_by: str) -> tuple[DataFrame, int]:
    """Adds `_file`, from 0, to every row; also returns the number of files, each of at most about `file_rows` rows.

    Nulls are values like any other. A small table still gets `FEWEST_FILES`, without which nothing could be skipped.
    """
    pairs = df.groupBy(F.col(first).alias("_a"), F.col(second).alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    pairs = pairs.checkpoint()
    total = pairs.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n")).first().n
    files = max(FEWEST_FILES, math.ceil(total / file_rows))
    if not total:
        return df.withColumn("_file", F.lit(0)), files

    def places(column: str, name: str) -> DataFrame:
        sizes = pairs.groupBy(F.col(column).alias(f"{name}_of")).agg(F.sum("_n").alias("_rows"))
        return earlier_total(sizes, [f"{name}_of"], F.col("_rows"), name).drop("_rows")

    line = pairs.join(places("_a", "_slab"), F.col("_a").eqNullSafe(F.col("_slab_of")))
    line = line.join(places("_b", "_turn"), F.col("_b").eqNullSafe(F.col("_turn_of")))
    slab = F.floor(F.col("_slab") * math.isqrt(files) / total)
    line = line.select("_a", "_b", "_n", slab.alias("_slab"), F.when(slab % 2 == 0, F.col("_turn")).otherwise(-F.col("_turn")).alias("_turn"))
    line = earlier_total(line, ["_slab", "_turn", "_a"], F.col("_n"), "_start")

    placed = df.join(line, F.col(first).eqNullSafe(F.col("_a")) & F.col(second).eqNullSafe(F.col("_b")))
    place = F.col("_start") + F.pmod(F.xxhash64(spread_by), F.col("_n"))
    return placed.withColumn("_file", F.floor(place * files / total).cast("int")).select(*df.columns, "_file"), files


def write_tiled(df: DataFrame, path: str, first: str, second: str, spread_by: str, file_rows: int = 1_000_000) -> None:
    """Writes a table to a new folder in this layout, each file sorted by both columns."""
    numbered, files = with_file_number(df, first, second, file_rows, spread_by)
    numbered.repartitionById(files, "_file").sortWithinPartitions(first, second).drop("_file").write.parquet(path)
