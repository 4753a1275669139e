"""Where jobs keep their tables, and how tables are written and read back.

Tables live under the cluster's shared checkpoint folder (`spark.checkpoint.dir`),
which every executor can reach. A job takes a fresh folder per run, so reruns
and concurrent runs never overwrite one another's files. Only a local-mode
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from inkwell.functions.instants import utc_day


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    When it is unset (tests on a local master), one is created and set so that
    `checkpoint()` works too. On a cluster an unset folder is an error, since a
    machine-local folder would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="inkwell-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared folder."""
    return f"{shared_dir(spark)}/inkwell/{name}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a stored table with its declared schema, columns in declared order.

    Partition columns found in folder names are typed by the schema, and an
    empty table (no data files) reads back as zero rows, not an error.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stored(df: DataFrame, path: str) -> DataFrame:
    """Writes an intermediate result to a new folder and reads it back, so that later steps don't compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    cluster_by: Sequence[str] | None = None,
    mode: str = "overwrite",
    dynamic: bool = False,
    watch: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Writes a table as Parquet.

    `partition_by` stores one folder per value; rows are gathered by that
    column first, a large value split across tasks by its measured size, so
    each task writes few folders and the input is read once. `cluster_by` sorts
    rows within files so Parquet min/max statistics skip row groups on key lookups.
    `dynamic` overwrites only the partitions present in `df`. `watch` is applied last, to measure the rows as they are
    written.
    """
    keys = ([partition_by] if partition_by else []) + list(cluster_by or [])
    if keys:
        gathered = df.hint("rebalance", partition_by) if partition_by else df.repartitionByRange(*keys)
        df = gathered.sortWithinPartitions(*keys)
    writer = (watch(df) if watch else df).write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def store_by_day(
    df: DataFrame,
    path: str,
    schema: StructType,
    ts: str = "published_at",
    key: str | None = "id",
    watch: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Stores a table partitioned by UTC publication day and returns it read back.

    Tables holding an instant get a stored `published_day` folder column; the
    read-back drops it again so the table keeps its declared columns.
    """
    spark = df.sparkSession
    cluster = [key] if key else None
    if "published_day" in schema.fieldNames():
        write_table(df, path, partition_by="published_day", cluster_by=cluster, watch=watch)
        return read_table(spark, path, schema)
    dated = df.withColumn("published_day", utc_day(ts))
    write_table(dated, path, partition_by="published_day", cluster_by=cluster, watch=watch)
    return read_by_day(spark, path, schema)


def read_by_day(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a table stored with an added `published_day` folder column, without that column."""
    stored = StructType(schema.fields + [StructField("published_day", DateType(), True)])
    return read_table(spark, path, stored).select(*schema.fieldNames())
