"""Article tables that each run refreshes from exactly the landed files that no earlier run took.

A ledger has one row per finished run: the files it took, what it found in
them, and which folders hold the tables since then. Files are told apart by
name, not by time, so one that arrives late in an old folder is still taken,
and none is taken twice. The ledger row is written last. A run that stops
before has changed nothing: the next one takes the same files again and writes
folders of its own.

Silver and content are stored in buckets of ids. A run reads and writes only
the buckets of the articles it has seen. The counts and dimensions change by
differences: what an article added before is taken away, what it adds now is
added.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.instants import utc_day
from inkwell.operators import marts, refine
from inkwell.operators.history import CONTENT_COLUMNS
from inkwell.plans.lasting import entries, exclusive
from inkwell.schemas import ARTICLE, CONTENT, RAW

RUNS = (
    "run INT, files ARRAY<STRING>, folder STRING, buckets MAP<INT, STRING>, newest TIMESTAMP, rows LONG, "
    "valid_rows LONG, behind LONG, inserted LONG, updated LONG, silver_rows LONG"
)
REPORT = ["run", "rows", "valid_rows", "behind", "inserted", "updated", "silver_rows"]
#: What is counted: current articles per day, and per (key, label) of both dimensions.
TALLY = "kind STRING, day DATE, key STRING, label STRING, n LONG"
DIMENSIONS = {"section": ("section_id", "section_name"), "pillar": ("pillar_id", "pillar_name")}


def tally(articles: DataFrame, sign: int) -> DataFrame:
    """What articles add to the daily counts and dimensions (`sign` 1), or take away from them (-1)."""
    n = F.sum(F.lit(sign)).alias("n")
    empty = F.lit(None).cast("string")
    parts = [refine.non_empty(articles, "id").select(F.lit("day").alias("kind"), utc_day("published_at").alias("day"), empty.alias("key"), empty.alias("label"))]
    for kind, (key, label) in DIMENSIONS.items():
        labelled = refine.non_empty(articles, label)
        parts.append(labelled.select(F.lit(kind).alias("kind"), F.lit(None).cast("date").alias("day"), F.col(key).alias("key"), F.col(label).alias("label")))
    return reduce(DataFrame.unionByName, parts).groupBy("kind", "day", "key", "label").agg(n)


def _write(df: DataFrame, path: str, *folders: str) -> None:
    """Writes rows where they are, without a shuffle. Tables that grow with every run are kept in few bytes."""
    df.write.option("compression", "zstd").partitionBy(*folders).parquet(path)


@dataclass(frozen=True)
class IncrementalTables:
    """The tables under `root`. Landed files lie in folders of `<root>/landing`."""

    root: str
    #: Buckets of ids. A run touches at most as many as it has articles.
    buckets: int = 32

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    def runs(self, spark: SparkSession) -> DataFrame:
        """The ledger."""
        if not entries(spark, f"{self.root}/runs"):
            return spark.createDataFrame([], RUNS)
        return spark.read.schema(RUNS).parquet(f"{self.root}/runs/*")

    def _last(self, spark: SparkSession) -> Row | None:
        return self.runs(spark).drop("files").orderBy(F.desc("run")).first()

    def waiting(self, spark: SparkSession) -> list[str]:
        """Landed files that no run has taken, as `<folder>/<file>`. Like Spark's own scans, this lists all files on the driver."""
        taken = {r.file for r in self.runs(spark).select(F.explode("files").alias("file")).collect()}
        folders = [f for f in entries(spark, self.landing) if "parquet-" in f]
        landed = {f"{folder}/{name}" for folder in folders for name in entries(spark, f"{self.landing}/{folder}") if name.startswith("part-")}
        return sorted(landed - taken)

    def _in_buckets(self, spark: SparkSession, name: str, schema, last: Row | None, only: list[int] | None = None) -> DataFrame:
        held = last.buckets if last else {}
        paths = [f"{self.root}/{name}/{folder}/bucket={b}" for b, folder in held.items() if only is None or b in only]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def silver(self, spark: SparkSession) -> DataFrame:
        return self._in_buckets(spark, "tb_silver", ARTICLE, self._last(spark))

    def content(self, spark: SparkSession) -> DataFrame:
        return self._in_buckets(spark, "tb_content", CONTENT, self._last(spark))

    def bronze(self, spark: SparkSession) -> DataFrame:
        """The valid sightings of all runs."""
        folders = [r.folder for r in self.runs(spark).select("folder").collect()]
        return spark.read.schema(ARTICLE).parquet(*(f"{self.root}/tb_bronze/{f}" for f in folders)) if folders else spark.createDataFrame([], ARTICLE)

    def _tally(self, spark: SparkSession, last: Row | None) -> DataFrame:
        return spark.read.schema(TALLY).parquet(f"{self.root}/tally/{last.folder}") if last else spark.createDataFrame([], TALLY)

    def daily_counts(self, spark: SparkSession) -> DataFrame:
        return self._tally(spark, self._last(spark)).filter("kind = 'day'").select(F.col("n").alias("qtd_news"), F.col("day").alias("published_day"))

    def dimension(self, spark: SparkSession, kind: str) -> DataFrame:
        """The (key, label) pairs of `section` or `pillar`."""
        key, label = DIMENSIONS[kind]
        return self._tally(spark, self._last(spark)).filter(F.col("kind") == kind).select(F.col("key").alias(key), F.col("label").alias(label))

    def refresh(self, spark: SparkSession) -> bool:
        """One run over the files that wait; returns whether there were any."""
        with exclusive(spark, self.root):
            files = self.waiting(spark)
            if files:
                self._take(spark, files, self._last(spark))
        return bool(files)

    def _take(self, spark: SparkSession, files: list[str], last: Row | None) -> None:
        run = last.run + 1 if last else 1
        folder = f"run-{run:08d}-{uuid.uuid4().hex[:8]}"
        bucket = F.pmod(F.xxhash64("id"), F.lit(self.buckets)).cast("int").alias("bucket")

        # Counted while bronze is written, so the files are read once.
        found, valid = Observation(), Observation()
        raw = spark.read.schema(RAW).parquet(*(f"{self.landing}/{f}" for f in files)).observe(found, F.count(F.lit(1)).alias("rows"))
        late = F.col("_ingested_at_utc") <= F.lit(last.newest if last else None).cast("timestamp")
        measures = F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("behind"), F.max("_ingested_at_utc").alias("newest")
        _write(refine.bronze(raw).observe(valid, *measures), f"{self.root}/tb_bronze/{folder}")
        new = spark.read.schema(ARTICLE).parquet(f"{self.root}/tb_bronze/{folder}")

        # Articles meet their older rows where their bucket is written, so each row is moved once.
        touched = [r.bucket for r in new.select(bucket).distinct().collect()]
        before = self._in_buckets(spark, "tb_silver", ARTICLE, last, touched)
        old, now = (
            rows.select(bucket, "id", F.struct(*refine.RANK_COLUMNS).alias(name)).repartition("bucket")
            for rows, name in ((before, "old"), (refine.silver(new), "new"))
        )
        both = old.join(now, ["bucket", "id"], "full_outer").withColumn("kept", F.greatest("old", "new"))
        added = F.col("old").isNull()
        content = [F.struct(*(F.col(f"{side}.{c}") for c in CONTENT_COLUMNS)) for side in ("old", "kept")]
        changed = Observation()
        both = both.observe(changed, F.count_if(added).alias("inserted"), F.count_if(~added & ~content[0].eqNullSafe(content[1])).alias("updated"))
        merged = both.select("bucket", "id", "kept.*").select(*ARTICLE.fieldNames(), "bucket").sortWithinPartitions("bucket", "id")
        _write(merged, f"{self.root}/tb_silver/{folder}", "bucket")
        held = {**(last.buckets if last else {}), **dict.fromkeys(touched, folder)}
        after = self._in_buckets(spark, "tb_silver", ARTICLE, Row(buckets=held), touched)
        _write(marts.content(after).withColumn("bucket", bucket), f"{self.root}/tb_content/{folder}", "bucket")
        sums = self._tally(spark, last).unionByName(tally(after, 1)).unionByName(tally(before, -1))
        sums = sums.groupBy("kind", "day", "key", "label").agg(F.sum("n").alias("n")).filter("n <> 0")
        sums.coalesce(1).write.parquet(f"{self.root}/tally/{folder}")

        inserted, updated = changed.get["inserted"], changed.get["updated"]
        newest = max((t for t in (valid.get["newest"], last and last.newest) if t), default=None)
        silver_rows = inserted + (last.silver_rows if last else 0)
        row = (run, files, folder, held, newest, found.get["rows"], valid.get["rows"], valid.get["behind"], inserted, updated, silver_rows)
        spark.createDataFrame([row], RUNS).coalesce(1).write.parquet(f"{self.root}/runs/{folder}")
