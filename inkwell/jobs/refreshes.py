"""Whole-refresh jobs, each a function of (spark, data_dir)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.instants import month_start
from inkwell.jobs.articles import tables
from inkwell.jobs.searches import ingest, writer_local_day
from inkwell.operators import marts
from inkwell.operators import pages as P
from inkwell.operators.archive import compact
from inkwell.operators.completion import completed, lost_values
from inkwell.operators.refine import silver as to_silver
from inkwell.operators.withdrawals import withdrawn
from inkwell.plans import articles, refresh, storage
from inkwell.plans.incremental import REPORT, IncrementalTables
from inkwell.plans.lasting import exclusive, next_version, table_root
from inkwell.schemas import DAILY_COUNTS, LANDED
from inkwell.sources.search_api import Transport, fetch_pages, recorded
from inkwell.sources.tables import landed, landing_date, read_input

BACKFILL_FROM = dt.date(2026, 2, 1)
BACKFILL_TO = dt.date(2026, 2, 28)


def full_refresh(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Lands the fetched batch, rebuilds the six tables and checks them; row count per table.

    Give every run the same landing zone `base`, and what earlier runs fetched stays in the tables.

    A failed rule is recorded in the run log as a failed run; the counts of
    the written tables are still returned so the failure can be inspected.
    """
    root = table_root(spark, data_dir)
    result = refresh.run(
        spark,
        read_input(spark, data_dir, "searches"),
        read_input(spark, data_dir, "search_pages"),
        landed(spark, data_dir),
        root,
        writer_local_day(),
        fail_on_check=False,
        base=base,
    )
    return result.counts


def fetch_and_refresh(
    spark: SparkSession, data_dir: str, transport: Transport | None = None, base: str | None = None
) -> DataFrame:
    """Fetches all searches, lands what they return and rebuilds the tables; one row per search.

    Without a transport to the live API (`search_api.live`), the responses in
    `search_pages` are replayed. A search that fails lands nothing and stops
    no other. `requests` counts the attempts a landed search took. `base` is the
    landing zone, as in `full_refresh`.
    """
    searches = read_input(spark, data_dir, "searches")
    transport = transport or recorded(read_input(spark, data_dir, "search_pages"))
    pages = fetch_pages(searches, transport, storage.new_workspace(spark, "fetched_pages"))
    root = table_root(spark, data_dir)
    earlier = landed(spark, data_dir)
    batch = refresh.run(spark, searches, pages, earlier, root, writer_local_day(), fail_on_check=False, base=base).batch
    landing = P.landing_plan(searches, P.last_success(pages)).select("search_id", F.lit(True).alias("landed"))
    records = batch.groupBy("search_id").agg(F.count(F.lit(1)).alias("records"))
    requests = pages.groupBy("search_id").agg(F.count(F.lit(1)).alias("requests"))
    sent = P.lookback_window(searches).select("search_id", "from_date", "to_date")
    for part in (landing, records, requests):
        sent = sent.join(part, "search_id", "left")
    return sent.select(
        "search_id",
        "from_date",
        "to_date",
        F.coalesce("landed", F.lit(False)).alias("landed"),
        F.coalesce("records", F.lit(0)).alias("records"),
        F.when(F.col("landed"), F.col("requests")).alias("requests"),
    )


def incremental_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes tables run by run, one for each landing month and one for the fetched batch; what each run took and changed.

    Rows without a readable landing date come with the first run.
    """
    tables = IncrementalTables(storage.new_workspace(spark, "incremental_refreshes"))
    archive, month = landed(spark, data_dir), month_start(landing_date())
    months = sorted({r.month or dt.date.min for r in archive.select(month.alias("month")).distinct().collect()})
    if len(months) > 1 and months[0] == dt.date.min:
        months.pop(0)
    for number, start in enumerate(months):
        # An archive is mostly in landing order, so rows go to their landing's folder from where they are read.
        rows = archive.filter(F.coalesce(month == F.lit(start), F.lit(number == 0)))
        rows.write.mode("append").option("compression", "zstd").partitionBy("_landing").parquet(tables.landing)
        tables.refresh(spark)
    searches, pages = read_input(spark, data_dir, "searches"), read_input(spark, data_dir, "search_pages")
    ingest(spark, searches, pages, archive, storage.new_workspace(spark, "batch"), writer_local_day(), tables.landing)
    tables.refresh(spark)
    return tables.runs(spark).select(*REPORT)


def replay_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds lost tables from the landing archive, one refresh per landing month; row counts of each."""
    log = storage.new_workspace(spark, "replay_refreshes")
    return refresh.replay(landed(spark, data_dir), table_root(spark, data_dir), log)


def remove_withdrawn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takes articles withdrawn upstream out of silver and the tables built from it; returns those articles.

    The landings stay as they are.
    """
    prior = read_input(spark, data_dir, "prior_silver")
    root = storage.new_workspace(spark, "remove_withdrawn")
    successes = storage.stored(P.last_success(read_input(spark, data_dir, "search_pages")), f"{root}/decoded_pages")
    gone = storage.stored(withdrawn(prior, read_input(spark, data_dir, "searches"), successes), f"{root}/withdrawn")
    tables_root = table_root(spark, data_dir)
    with exclusive(spark, tables_root):
        articles.write_gold(refresh.publish_silver(prior.join(gone, "id", "left_anti"), tables_root), tables_root)
    return gone


def restore_lost_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completes silver, and the tables built from it, with values that earlier sightings had; returns those values.

    The landings stay as they are.
    """
    t, root = tables(spark, data_dir), table_root(spark, data_dir)
    with exclusive(spark, root):
        bronze = articles.write_bronze(t, root)
        silver = storage.stored(to_silver(bronze), f"{storage.new_workspace(spark, 'restore_lost_values')}/silver")
        values = storage.stored(lost_values(silver, bronze), f"{storage.new_workspace(spark, 'restore_lost_values')}/values")
        articles.write_gold(refresh.publish_silver(completed(silver, values), root), root)
    return values


def compact_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds a compacted version of the landing archive, one folder per landing, and returns it.

    The landings themselves stay, so rows that arrive meanwhile wait there for
    the next compaction.
    """
    root = table_root(spark, data_dir)
    foldered = compact(landed(spark, data_dir)).withColumn("folder", F.col("_landing"))
    with exclusive(spark, root):
        path = next_version(spark, f"{root}/landing_archive")
        storage.write_table(foldered, path, partition_by="folder", cluster_by=["id"])
    return storage.read_table(spark, path, LANDED)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the valid landings into the prior current state and publishes a new silver version."""
    root = table_root(spark, data_dir)
    merged = refresh.merge_landings(read_input(spark, data_dir, "prior_silver"), landed(spark, data_dir))
    with exclusive(spark, root):
        return refresh.publish_silver(merged, root)


def upsert_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts after the merge, rewriting only the days whose count changed."""
    root = storage.new_workspace(spark, "upsert_daily_counts")
    prior = read_input(spark, data_dir, "prior_silver")
    path = f"{root}/tb_news_qty"
    storage.write_table(marts.daily_counts(prior), path, partition_by="published_day")
    old = refresh.read_counts(spark, path)
    refresh.publish_silver(refresh.merge_landings(prior, landed(spark, data_dir)), root)
    new = marts.daily_counts(refresh.current_silver(spark, root))
    return refresh.rewrite_changed_days(old, new, path)


def backfill_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recounts publication days 2026-02-01..2026-02-28 from the full silver, touching no other day."""
    root = storage.new_workspace(spark, "backfill_day_range")
    t = tables(spark, data_dir)
    path = f"{root}/tb_news_qty"
    storage.store_by_day(t.daily_counts, path, DAILY_COUNTS, key=None)
    return refresh.backfill_days(t.silver, path, BACKFILL_FROM, BACKFILL_TO)
