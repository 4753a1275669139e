"""Landing search results continuously as page responses arrive.

Fetched page rows are read as a stream; the searches table is static. Every
micro-batch stores its decoded answers, then decides the searches that it has
answers for, from all answers so far:

* a search lands once page 1 and every page 1..N it requires have an HTTP 200
  attempt with a valid JSON body;
* a later answer may change or withdraw what landed, so each search's newest
  decision counts and the records stored with it are its records;
* while pages can still arrive no failure is certain, so failed searches are
  reported when the stream is drained.

All that a batch stores carries its id. A batch that is replayed after a stop
writes the same folders again, so no search is lost or landed twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators import pages as P
from inkwell.schemas import BATCH_RECORD, ENVELOPE, SEARCH_PAGES
from inkwell.streaming.refresh import drain, start

#: Answers are stored by a hash of their search, so a batch reads only the parts that hold its searches.
PARTS = 16

RESULTS = ENVELOPE["response"].dataType["results"].dataType.simpleString()
STATE = {
    "answers": f"search_id LONG, page INT, attempt INT, is_json BOOLEAN, status STRING, pages INT, results {RESULTS}, part INT",
    "decisions": "search_id LONG, reason STRING, failed_page INT, places LONG, n_pages INT",
    "records": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BATCH_RECORD if f.name != "_ingested_at_utc"),
}


def read_page_stream(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SEARCH_PAGES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(base)


@dataclass
class PageStream:
    """Decides and lands searches as their pages arrive; state lives under `root`."""

    root: str
    searches: DataFrame
    after: Column

    def _stored(self, spark: SparkSession, name: str) -> DataFrame:
        """A state table with the id of the batch that wrote each row."""
        return spark.read.schema(f"{STATE[name]}, batch_id LONG").parquet(f"{self.root}/{name}")

    def init(self, spark: SparkSession) -> None:
        """Creates the state folders unless a previous run left them (appending nothing keeps them)."""
        for name, ddl in STATE.items():
            spark.createDataFrame([], ddl).write.mode("append").parquet(f"{self.root}/{name}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def write(df: DataFrame, name: str, *by: str) -> None:
            df.write.mode("overwrite").partitionBy(*by).parquet(f"{self.root}/{name}/batch_id={batch_id}")

        part = F.pmod(F.xxhash64("search_id"), F.lit(PARTS)).cast("int")
        write(P.last_success(batch).withColumn("part", part).repartition("part"), "answers", "part")
        answers = self._stored(spark, "answers").filter(F.col("batch_id") <= batch_id)
        new = answers.filter(F.col("batch_id") == batch_id).select("search_id", "part").distinct()
        touched = [r.part for r in new.select("part").distinct().collect()]  # at most PARTS
        known = answers.filter(F.col("part").isin(touched)).join(new.select("search_id"), "search_id", "left_semi")
        # Of a page's answers the last attempt counts, whichever batch brought it.
        answer = F.struct("attempt", "is_json", "status", "pages", "results")
        newest = known.groupBy("search_id", "page").agg(F.max_by(answer, "attempt").alias("a")).select("search_id", "page", "a.*")

        asked = self.searches.join(new.select("search_id"), "search_id", "left_semi")
        verdicts = P.verdicts(asked, newest)
        landing = P.pages_of(P.plan_of(verdicts), newest)
        write(P.records_of(P.items_of(landing)), "records")
        decided = verdicts.select("search_id", "reason", "failed_page").join(P.room_of(landing), "search_id", "left")
        write(decided, "decisions")

    def _decisions(self, spark: SparkSession) -> DataFrame:
        """Each search's newest decision; searches without any answer have none."""
        decision = F.struct("batch_id", "reason", "failed_page", "places", "n_pages")
        return self._stored(spark, "decisions").groupBy("search_id").agg(F.max_by(decision, "batch_id").alias("d")).select("search_id", "d.*")

    def records(self, spark: SparkSession) -> DataFrame:
        """The records of all searches that land by the answers so far, stamped as one batch would stamp them."""
        landed = self._decisions(spark).filter(F.col("reason").isNull())
        records = self._stored(spark, "records").join(landed.select("search_id", "batch_id"), ["search_id", "batch_id"], "left_semi")
        return P.stamped(records, self.searches, landed.select("search_id", "places", "n_pages"), self.after)

    def failures(self, spark: SparkSession) -> DataFrame:
        """Searches that don't land by the answers so far, with the first reason and page."""
        decided = self.searches.select("search_id", "term").join(self._decisions(spark), "search_id", "left")
        unanswered = F.col("batch_id").isNull()
        return decided.filter(unanswered | F.col("reason").isNotNull()).select(
            "search_id",
            "term",
            F.when(unanswered, F.lit("http_error")).otherwise(F.col("reason")).alias("reason"),
            F.when(unanswered, F.lit(1)).otherwise(F.col("failed_page")).cast("int").alias("failed_page"),
        )

    def finish(self, spark: SparkSession) -> DataFrame:
        """Reports, after all input, every search that failed."""
        self.failures(spark).write.mode("overwrite").parquet(f"{self.root}/failed_searches")
        return spark.read.parquet(f"{self.root}/failed_searches")


def ingest_stream(
    spark: SparkSession, searches: DataFrame, pages_base: str, after: Column, root: str, once: bool = True,
    max_files: int | None = None,
) -> PageStream:
    state = PageStream(root, searches, after)
    state.init(spark)
    query = start(read_page_stream(spark, pages_base, max_files), f"{root}/_checkpoint", state.process, once)
    if once:
        drain(query)
        state.finish(spark)
    return state
