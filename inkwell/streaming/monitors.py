"""Streaming monitors of the landing zone: per-window run activity and late landings.

Both keep exact results without a watermark (no row is dropped for lateness).
Late landings use Spark's stateful streaming aggregation, whose state lives in
the checkpoint. Run windows need exact distinct counts, which streaming
aggregation cannot keep, so each batch stores its partial per
(window, id, run) counts under its batch id (a replay overwrites them) and
the result aggregates the partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.instants import floor_instant, parse_instant, utc_day
from inkwell.operators.landings import is_valid
from inkwell.operators.refine import bronze as to_bronze
from inkwell.plans.lasting import entries
from inkwell.sources.tables import landing_date
from inkwell.streaming.refresh import drain, read_landing_stream, start

WINDOW_MINUTES = 30
PARTIALS = "window_start TIMESTAMP, id STRING, _run_id STRING, n LONG"
LATE = "landing_date DATE, late_rows LONG, max_lag_days INT, total_rows LONG"


def run_window_partials(batch: DataFrame) -> DataFrame:
    valid = to_bronze(batch)
    return valid.groupBy(
        floor_instant("_ingested_at_utc", WINDOW_MINUTES).alias("window_start"), "id", "_run_id"
    ).agg(F.count(F.lit(1)).alias("n"))


def run_windows_from(partials: DataFrame) -> DataFrame:
    per = partials.groupBy("window_start").agg(
        F.sum("n").alias("sightings"), F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("_run_id").alias("runs"),
    )
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(WINDOW_MINUTES * 60_000_000))
    return per.select("window_start", end.alias("window_end"), F.col("sightings").cast("long").alias("sightings"),
                      "distinct_ids", "runs")


def run_windows(spark: SparkSession, landing_base: str, root: str, once: bool = True,
                max_files: int | None = None) -> DataFrame:
    """Valid sightings, distinct ids and runs per 30-minute ingestion window, from the landing stream."""
    partials = f"{root}/run_window_partials"

    def handle(batch: DataFrame, batch_id: int) -> None:
        run_window_partials(batch).write.mode("overwrite").parquet(f"{partials}/batch_id={batch_id}")

    query = start(read_landing_stream(spark, landing_base, max_files), f"{root}/_checkpoint_windows", handle, once)
    if once:
        drain(query)
    found = spark.read.schema(PARTIALS).parquet(partials) if entries(spark, partials) else spark.createDataFrame([], PARTIALS)
    return run_windows_from(found)


def late_landings(spark: SparkSession, landing_base: str, root: str, once: bool = True,
                  max_files: int | None = None) -> DataFrame:
    """Landing folders receiving sightings two or more days after ingestion, kept by streaming state."""
    stream = read_landing_stream(spark, landing_base, max_files)
    valid = stream.filter(is_valid()).select(
        landing_date("_landing").alias("landing_date"), utc_day(parse_instant("_ingested_at_utc")).alias("ingest_day")
    )
    lag = F.datediff("landing_date", "ingest_day")
    agg = valid.groupBy("landing_date").agg(
        F.sum(F.when(lag >= 2, 1).otherwise(0)).cast("long").alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    result = f"{root}/late_landings"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    query = start(agg, f"{root}/_checkpoint_late", handle, once, mode="complete")
    if once:
        drain(query)
    found = spark.read.schema(LATE).parquet(result) if entries(spark, result) else spark.createDataFrame([], LATE)
    return found.filter(F.col("late_rows") > 0)
