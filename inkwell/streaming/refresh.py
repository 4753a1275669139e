"""Structured Streaming refreshes of the article tables from the landing zone.

New landing files are read as a stream with the declared raw schema and each
micro-batch is merged with `foreachBatch`. What a batch costs follows the
batch, not the tables:

* an index in buckets of ids knows each current article's publication day. A
  batch reads the buckets of its own ids, and from them learns which days hold
  older rows of its articles;
* silver is stored by publication day, and content is read from the same files.
  Only those days and the days of the new sightings are read and written
  again. The newest row per id wins whatever the arrival order, so an article
  that moves day leaves its old one;
* daily counts, dimensions and the rules on silver change by differences: what
  the rewritten days added before is taken away, what they add now is added.

Every batch writes to folders of its own. The state, which names the folder
that holds each day and bucket, is written last. A batch stopped anywhere
before has changed nothing and is replayed whole; one replayed after it is
passed over.

No watermark is used: the feed declares no lateness bound, and a late
sighting must still be merged. Progress lives in the stream checkpoint, so a
restart resumes after the last committed batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.instants import utc_day
from inkwell.operators import marts, quality
from inkwell.operators.history import upsert
from inkwell.operators.refine import bronze as to_bronze
from inkwell.plans import storage
from inkwell.plans.articles import ArticleTables
from inkwell.plans.incremental import DIMENSIONS, TALLY, tally
from inkwell.plans.lasting import current_version, entries, next_version
from inkwell.schemas import ARTICLE, LANDED

#: The newest batch, and the folder that holds each publication day and each bucket of the index.
STATE = "batch_id LONG, folder STRING, days MAP<STRING, STRING>, buckets MAP<STRING, STRING>"
ID_DAYS = "id STRING, day STRING"
SILVER_RULES = [r for r in quality.ARTICLE_RULES if r.table == "tb_silver"]


def read_landing_stream(spark: SparkSession, landing_base: str, max_files: int | None = None) -> DataFrame:
    """New files of a landing zone laid out as `_landing=<folder>/` directories, as a stream."""
    reader = spark.readStream.schema(LANDED)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_base)


def start(df: DataFrame, checkpoint: str, handler, once: bool = True, interval: str = "30 minutes", mode: str = "append"):
    """Starts a foreachBatch stream; `once` drains what is available, else it runs on `interval`."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def drain(query) -> None:
    """Waits for an available-now stream to finish and surfaces its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def violations(articles: DataFrame, places: DataFrame, sign: int) -> DataFrame:
    """Rows that break silver's two rules, as tally rows. `places` has one row per article, whatever its day."""
    without_value, repeated = (rule.name for rule in SILVER_RULES)
    found = [(without_value, quality.non_null(articles, SILVER_RULES[0].args)), (repeated, quality.unique_key(places, SILVER_RULES[1].args))]
    nulls = [F.lit(None).cast("date").alias("day"), *(F.lit(None).cast("string").alias(c) for c in ("key", "label"))]
    parts = [rows.select(F.lit(name).alias("kind"), *nulls, F.lit(sign).cast("long").alias("n")) for name, rows in found]
    return parts[0].unionByName(parts[1])


@dataclass
class ArticleStream:
    """State and tables of a streaming article refresh rooted at `root`."""

    root: str
    #: Buckets of the index from ids to days.
    buckets: int = 64

    def state(self, spark: SparkSession) -> Row:
        """The state after the newest finished batch."""
        path = current_version(spark, f"{self.root}/state")
        return spark.read.schema(STATE).parquet(path).first() if path else Row(batch_id=-1, folder=None, days={}, buckets={})

    def _parts(self, spark: SparkSession, table: str, key: str, schema, held: dict[str, str], only: Iterable[str] | None = None) -> DataFrame:
        """The stored rows of a table for the given values of its folder column, or for all."""
        values = held if only is None else [v for v in only if v in held]
        paths = [f"{self.root}/{table}/{held[v]}/{key}={v}" for v in values]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def _write_parts(self, df: DataFrame, table: str, key: str, folder: str, held: dict[str, str], replaced: Iterable[str]) -> dict[str, str]:
        """Writes rows by their folder column; returns what holds each value now. A replaced value without rows is gone."""
        path = f"{self.root}/{table}/{folder}"
        storage.write_table(df, path, partition_by=key, cluster_by=["id"])
        written = [name.partition("=")[2] for name in entries(df.sparkSession, path) if name.startswith(f"{key}=")]
        return {v: f for v, f in held.items() if v not in replaced} | dict.fromkeys(written, folder)

    def silver(self, spark: SparkSession) -> DataFrame:
        return self._parts(spark, "tb_silver", "published_day", ARTICLE, self.state(spark).days)

    def content(self, spark: SparkSession) -> DataFrame:
        """The fact table. It has no columns that silver lacks, so it is read from silver's files and never behind them."""
        return marts.content(self.silver(spark))

    def _tally(self, spark: SparkSession, state: Row) -> DataFrame:
        return spark.read.schema(TALLY).parquet(f"{self.root}/tally/{state.folder}") if state.folder else spark.createDataFrame([], TALLY)

    def counts(self, spark: SparkSession) -> DataFrame:
        return _counts(self._tally(spark, self.state(spark)))

    def dimension(self, spark: SparkSession, kind: str) -> DataFrame:
        """The (key, label) pairs of `section` or `pillar`."""
        return _dimension(self._tally(spark, self.state(spark)), kind)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark, last = batch.sparkSession, self.state(batch.sparkSession)
        if batch_id <= last.batch_id:
            return
        folder = f"batch-{batch_id:08d}-{uuid.uuid4().hex[:8]}"
        day = utc_day("published_at")
        bucket = F.pmod(F.xxhash64("id"), F.lit(self.buckets)).cast("string").alias("bucket")

        bronze = f"{self.root}/tb_bronze/{folder}"
        storage.write_table(to_bronze(batch).sortWithinPartitions("published_at", "id"), bronze)
        new = storage.read_table(spark, bronze, ARTICLE)
        ids = new.select("id").distinct()

        touched = [r.bucket for r in ids.select(bucket).distinct().collect()]
        places = self._parts(spark, "id_days", "bucket", ID_DAYS, last.buckets, touched)
        old_days = places.join(ids, "id", "left_semi").select("day")
        days = {r.day for r in old_days.union(new.select(day.cast("string"))).distinct().collect()}

        before = self._parts(spark, "tb_silver", "published_day", ARTICLE, last.days, days)
        merged = upsert(before, new).withColumn("published_day", day)
        held_days = self._write_parts(merged, "tb_silver", "published_day", folder, last.days, days)
        after = self._parts(spark, "tb_silver", "published_day", ARTICLE, held_days, days)

        moved = after.join(ids, "id", "left_semi").select("id", day.cast("string").alias("day"))
        index = places.join(ids, "id", "left_anti").unionByName(moved).withColumn("bucket", bucket)
        held_buckets = self._write_parts(index, "id_days", "bucket", folder, last.buckets, touched)
        placed = self._parts(spark, "id_days", "bucket", ID_DAYS, held_buckets, touched)

        sums = self._tally(spark, last)
        for rows, where, sign in ((after, placed, 1), (before, places, -1)):
            sums = sums.unionByName(tally(rows, sign)).unionByName(violations(rows, where, sign))
        sums = sums.groupBy("kind", "day", "key", "label").agg(F.sum("n").alias("n")).filter("n <> 0")
        storage.write_table(sums.coalesce(1), f"{self.root}/tally/{folder}")
        report = _report(spark.read.schema(TALLY).parquet(f"{self.root}/tally/{folder}"))
        storage.write_table(report.coalesce(1), f"{self.root}/assertions/quality_report/batch_id={batch_id}")

        state = spark.createDataFrame([(batch_id, folder, held_days, held_buckets)], STATE)
        storage.write_table(state.coalesce(1), next_version(spark, f"{self.root}/state"))

    def reports(self, spark: SparkSession) -> DataFrame:
        """The reports of all batches, by `batch_id`."""
        return spark.read.parquet(f"{self.root}/assertions/quality_report")

    def final_report(self, spark: SparkSession) -> DataFrame:
        """The report of the newest batch, in the batch report's columns."""
        last = self.state(spark)
        if last.folder is None:
            return ArticleTables(None, spark.createDataFrame([], ARTICLE)).quality_report()
        return self.reports(spark).filter(F.col("batch_id") == last.batch_id).select("table_name", "rule", "violations", "passed")


def _counts(sums: DataFrame) -> DataFrame:
    return sums.filter("kind = 'day'").select(F.col("n").alias("qtd_news"), F.col("day").alias("published_day"))


def _dimension(sums: DataFrame, kind: str) -> DataFrame:
    key, label = DIMENSIONS[kind]
    return sums.filter(F.col("kind") == kind).select(F.col("key").alias(key), F.col("label").alias(label))


def _report(sums: DataFrame) -> DataFrame:
    """The eight rules from the sums alone: silver's are counted there, the small tables are checked as they stand."""
    silver = sums.agg(*(F.coalesce(F.sum(F.when(F.col("kind") == r.name, F.col("n"))), F.lit(0)).alias(r.name) for r in SILVER_RULES))
    counted = silver.unpivot([], [F.col(f"`{r.name}`") for r in SILVER_RULES], "rule", "violations")
    counted = counted.select(F.lit("tb_silver").alias("table_name"), "rule", "violations", (F.col("violations") == 0).alias("passed"))
    small = {"tb_news_qty": _counts(sums), "tb_dim_section": _dimension(sums, "section"), "tb_dim_pillar": _dimension(sums, "pillar")}
    return counted.unionByName(quality.report(small, [r for r in quality.ARTICLE_RULES if r.table in small]))


def refresh(
    spark: SparkSession,
    landing_base: str,
    root: str,
    once: bool = True,
    max_files: int | None = None,
) -> ArticleStream:
    """Runs the streaming refresh of `root` from the landing zone at `landing_base`.

    With `once` it drains the available files and returns; otherwise it keeps
    running on a 30-minute trigger (the returned state can be read meanwhile).
    """
    state = ArticleStream(root)
    stream = read_landing_stream(spark, landing_base, max_files)
    query = start(stream, f"{root}/_checkpoint", state.process, once=once)
    if once:
        drain(query)
    return state
