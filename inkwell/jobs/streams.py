"""Streaming jobs over the landing zone, each a function of (spark, data_dir).

Each job lays the landed rows of `data_dir` out as a landing zone (one folder
per landing, as the ingestion job writes them), streams it in micro-batches
of a few landing files, and returns the state once every file is consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.plans import storage
from inkwell.sources.search_api import Transport, recorded
from inkwell.sources.tables import landed, read_input, write_landing_zone
from inkwell.streaming import monitors
from inkwell.streaming.refresh import ArticleStream, refresh
from inkwell.streaming.searches import SearchStream, follow_searches

# Landing files per micro-batch; small enough that a refresh spans several batches.
FILES_PER_BATCH = 100


def _zone(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    root = storage.new_workspace(spark, name)
    return write_landing_zone(landed(spark, data_dir), f"{root}/landing"), root


def _refreshed(spark: SparkSession, data_dir: str, name: str) -> tuple[ArticleStream, SparkSession]:
    zone, root = _zone(spark, data_dir, name)
    return refresh(spark, zone, f"{root}/tables", max_files=FILES_PER_BATCH), spark


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver kept current batch by batch from the landing stream."""
    state, _ = _refreshed(spark, data_dir, "stream_refresh")
    return state.silver(spark)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts maintained from the landing stream, changed by what each batch adds to and takes from its days."""
    state, _ = _refreshed(spark, data_dir, "stream_daily_counts")
    return state.counts(spark)


def stream_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Section and pillar dimensions maintained from the landing stream."""
    state, _ = _refreshed(spark, data_dir, "stream_dims")
    sec = state.dimension(spark, "section").select(
        F.lit("section").alias("dimension"), F.col("section_id").alias("key_id"), F.col("section_name").alias("label")
    )
    pil = state.dimension(spark, "pillar").select(
        F.lit("pillar").alias("dimension"), F.col("pillar_id").alias("key_id"), F.col("pillar_name").alias("label")
    )
    return sec.unionByName(pil)


def stream_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight rules re-evaluated after every streamed batch; the newest batch's report."""
    state, _ = _refreshed(spark, data_dir, "stream_quality_report")
    return state.final_report(spark)


def stream_run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    zone, root = _zone(spark, data_dir, "stream_run_windows")
    return monitors.run_windows(spark, zone, root, max_files=FILES_PER_BATCH)


def stream_late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    zone, root = _zone(spark, data_dir, "stream_late_landings")
    return monitors.late_landings(spark, zone, root, max_files=FILES_PER_BATCH)


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands search results as page responses arrive; ends equal to the batch ingestion."""
    from inkwell.jobs.searches import newest_stamp
    from inkwell.streaming.pages import ingest_stream

    root = storage.new_workspace(spark, "stream_ingest_pages")
    pages = read_input(spark, data_dir, "search_pages")
    # Responses arrive as files of a few searches each.
    pages.repartition(8, "search_id").write.parquet(f"{root}/responses")
    searches = read_input(spark, data_dir, "searches")
    after = newest_stamp(landed(spark, data_dir), searches)
    state = ingest_stream(spark, searches, f"{root}/responses", after, f"{root}/state", max_files=2)
    return state.records(spark)


def stream_searches(spark: SparkSession, data_dir: str, transport: Transport | None = None) -> DataFrame:
    """Fetches all pages of each newly requested search; the pages of those that land, with the requests they took.

    Without a transport to the live API (`search_api.live`), the responses in `search_pages` are replayed.
    """
    root = storage.new_workspace(spark, "stream_searches")
    # Requests arrive as a few files.
    read_input(spark, data_dir, "searches").repartition(4, "search_id").write.parquet(f"{root}/requested")
    if transport:
        state = SearchStream(f"{root}/state", transport)
    else:
        state = SearchStream(f"{root}/state", recorded(read_input(spark, data_dir, "search_pages")), round_pages=None)
    return follow_searches(spark, f"{root}/requested", state, max_files=2).pages(spark)
