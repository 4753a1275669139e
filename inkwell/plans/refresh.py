"""Whole refreshes: land a batch and rebuild every table, merge new sightings, backfill days.

A refresh writes bronze, reads it back, writes silver once and builds the four
consumers from the stored silver, so each shuffle runs once and lineage stays
short. Checks run on what was written. Day-partitioned count tables record a
day that lost all its articles as a zero-count row, which every reader skips:
overwriting only the changed days can then also empty a day.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.instants import month_start
from inkwell.operators import marts, quality
from inkwell.operators.refine import bronze as to_bronze
from inkwell.operators.refine import silver as to_silver
from inkwell.plans import articles, storage
from inkwell.plans.articles import ArticleTables
from inkwell.plans.lasting import RefreshRunning, current_version, exclusive
from inkwell.schemas import ARTICLE, DAILY_COUNTS, LANDED
from inkwell.sources.tables import landing_date, scan_landings

REPLAYED = "landing_month DATE, table_name STRING, row_count LONG"


@dataclass
class RefreshResult:
    batch: DataFrame
    counts: DataFrame
    report: DataFrame
    failed_rules: list[str]

    @property
    def ok(self) -> bool:
        return not self.failed_rules


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table, computed by the executors."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def rebuild(raw: DataFrame, root: str, earlier: dict[str, DataFrame] | None = None) -> tuple[dict[str, DataFrame], ArticleTables]:
    """Replaces the six derived tables under `root` from raw; returns them by name and as a family.

    With the tables of an `earlier` refresh, raw is what landed since, and the new tables hold both.
    """
    if earlier:
        stored_bronze = articles.extend_bronze(earlier["tb_bronze"], to_bronze(raw), root)
        silver = merge_landings(earlier["tb_silver"], raw)
    else:
        stored_bronze = articles.write_bronze(ArticleTables(raw), root)
        silver = to_silver(stored_bronze)
    counted: dict[quality.Rule, int] = {}
    stored_silver = articles.write_silver(ArticleTables(None, silver), root, counted)
    gold = articles.write_gold(stored_silver, root, counted)
    tables = {
        "tb_bronze": stored_bronze,
        "tb_silver": stored_silver,
        "tb_news_qty": gold.daily_counts,
        "tb_content": gold.content,
        "tb_dim_section": gold.dim_section,
        "tb_dim_pillar": gold.dim_pillar,
    }
    return tables, gold


def replay(raw: DataFrame, root: str, log: str) -> DataFrame:
    """Rebuilds the tables under `root` month by month, so that each time they hold all that had landed by then.

    Each refresh reads its own month's landings and adds them to the tables of
    the one before. Rows without a readable landing date come with the first,
    and so take part in every refresh. Row counts are stored in `log` after each refresh and returned: one row per
    landing month and table.
    """
    spark = raw.sparkSession
    landed_in = month_start(landing_date())
    months = sorted(r.month for r in raw.select(landed_in.alias("month")).distinct().collect() if r.month)
    tables = None
    spark.createDataFrame([], REPLAYED).write.parquet(log)
    with exclusive(spark, root):
        for month in months:
            # The folder's name begins with the month, which lets the scan skip the others.
            new = F.col("_landing").startswith(f"parquet-{month.isoformat()[:7]}") & (landed_in == F.lit(month))
            tables, _ = rebuild(raw.filter(new if tables else F.coalesce(landed_in == F.lit(month), F.lit(True))), root, tables)
            counted = row_counts(tables).withColumn("landing_month", F.lit(month))
            counted.select("landing_month", "table_name", "row_count").write.mode("append").parquet(log)
    return spark.read.schema(REPLAYED).parquet(log)


def run(
    spark: SparkSession,
    searches: DataFrame,
    pages: DataFrame,
    earlier: DataFrame,
    root: str,
    day: dt.date,
    fail_on_check: bool = True,
    base: str | None = None,
) -> RefreshResult:
    """One scheduled refresh: land the fetched batch, rebuild all six tables, check them.

    The batch is appended to the landing zone `base`, and the tables are built
    from all that ever landed there, besides the `earlier` landings. Without a
    base, nothing but this batch is added to those.

    Everything is written before the checks decide the run's fate; a failed
    rule never blocks a table. The run is recorded in `<root>/runs` as
    succeeded or failed, and with `fail_on_check` a failed rule also raises.
    """
    from inkwell.jobs.searches import ingest

    with exclusive(spark, root):
        work = storage.new_workspace(spark, "batch")
        zone = base or f"{work}/landing"
        before = earlier.select(*LANDED.fieldNames()).unionByName(scan_landings(spark, zone))
        batch = ingest(spark, searches, pages, before, work, day, zone)
        raw = earlier.select(*LANDED.fieldNames()).unionByName(scan_landings(spark, zone))
        tables, gold = rebuild(raw, root)
        report = articles.write_report(gold.quality_report(), root)
        counts = row_counts({"tb_raw": raw, **tables})
        failed = quality.failed_rules(report)
        status = "failed" if failed else "succeeded"
        record = spark.createDataFrame(
            [(uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc), status, ",".join(failed))],
            "run STRING, finished_at TIMESTAMP, status STRING, failed_rules STRING",
        )
        record.write.mode("append").parquet(f"{root}/runs")
    if failed and fail_on_check:
        raise quality.QualityFailure(failed)
    return RefreshResult(batch, counts, report, failed)


def upsert_counts_by_day(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Rows to rewrite: each day whose count changed, with zero for a day that lost every article."""
    o = old_counts.select("published_day", F.col("qtd_news").alias("_old"))
    n = new_counts.select("published_day", F.col("qtd_news").alias("_new"))
    j = o.join(n, "published_day", "full_outer")
    changed = j.filter(~F.col("_old").eqNullSafe(F.col("_new")))
    return changed.select(F.coalesce("_new", F.lit(0)).cast("long").alias("qtd_news"), "published_day")


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """A stored daily count table without its zero-count markers."""
    return storage.read_table(spark, path, DAILY_COUNTS).filter(F.col("qtd_news") > 0)


def rewrite_changed_days(old_counts: DataFrame, new_counts: DataFrame, path: str) -> DataFrame:
    """Overwrites only the day partitions whose count changed; returns the table read back."""
    changes = upsert_counts_by_day(old_counts, new_counts)
    storage.write_table(changes, path, partition_by="published_day", mode="overwrite", dynamic=True)
    return read_counts(new_counts.sparkSession, path)


def merge_landings(prior_silver: DataFrame, raw: DataFrame) -> DataFrame:
    """prior current state plus valid new sightings; each id keeps its newest row."""
    from inkwell.operators.history import upsert

    return upsert(prior_silver, to_bronze(raw))


def publish_silver(df: DataFrame, root: str) -> DataFrame:
    """Replaces silver as a whole, so an article that moved day leaves nothing in its old day's folder."""
    return articles.write_silver(ArticleTables(None, df), root)


def current_silver(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete silver table under `root`."""
    path = current_version(spark, f"{root}/tb_silver")
    return spark.createDataFrame([], ARTICLE) if path is None else storage.read_by_day(spark, path, ARTICLE)


def backfill_days(silver: DataFrame, path: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """Recounts days in [lo, hi] from silver and overwrites only those day partitions."""
    spark = silver.sparkSession
    in_range = F.col("published_day").between(F.lit(lo), F.lit(hi))
    new = marts.daily_counts(silver).filter(in_range)
    old = read_counts(spark, path).filter(in_range)
    changes = upsert_counts_by_day(old, new)
    storage.write_table(changes, path, partition_by="published_day", mode="overwrite", dynamic=True)
    return read_counts(spark, path).filter(in_range)


__all__ = [
    "ArticleTables",
    "RefreshResult",
    "RefreshRunning",
    "backfill_days",
    "current_silver",
    "merge_landings",
    "publish_silver",
    "read_counts",
    "rebuild",
    "rewrite_changed_days",
    "run",
]
