"""Follows a search API: newly requested searches are a stream, and all their pages are fetched as they appear.

Each micro-batch asks for page 1 of its searches, then for the pages that page
1 announces. What a task has fetched is kept as soon as the task ends, even if
its job never does. A batch that is replayed after a stop therefore asks only
for the pages that no finished task has stored. Requests go out in rounds of
a bounded number of pages, so that a stop loses little.

Everything a batch stores carries its id. A search that an earlier batch
already had is passed over.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators import pages as P
from inkwell.schemas import SEARCH_PAGES, SEARCHES
from inkwell.sources.search_api import Transport, first_requests, later_requests
from inkwell.streaming.refresh import drain, start

DECISIONS = "search_id LONG, term STRING, reason STRING, failed_page INT, n_pages INT"

#: Moves a task's files to the table when the task ends, not when the whole job does.
KEEP_FINISHED_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


@dataclass
class SearchStream:
    """Fetches searches through `transport`; requests, answers and decisions live under `root`."""

    root: str
    transport: Transport
    #: Pages asked for in one round; None asks for all at once, as suits recorded responses.
    round_pages: int | None = 1_000

    def _stored(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        return spark.read.schema(f"{schema}, batch_id LONG").parquet(f"{self.root}/{name}")

    def init(self, spark: SparkSession) -> None:
        """Creates the tables unless a previous run left them (appending nothing keeps them)."""
        for name, schema in {"searches": SEARCHES, "answers": SEARCH_PAGES, "decisions": DECISIONS}.items():
            spark.createDataFrame([], schema).write.mode("append").parquet(f"{self.root}/{name}")

    def _ask(self, requests: DataFrame, answers: str) -> DataFrame:
        """Fetches the requested pages that `answers` lacks, and returns all its rows."""
        spark = requests.sparkSession
        spark.createDataFrame([], SEARCH_PAGES).write.mode("append").parquet(answers)
        finished = spark.read.schema(SEARCH_PAGES).parquet(answers).select("search_id", "page")
        missing = requests.join(finished, ["search_id", "page"], "left_anti")
        rounds = -(-missing.count() // self.round_pages) if self.round_pages else 1
        turn = F.pmod(F.xxhash64("search_id", "page"), F.lit(max(rounds, 1)))
        for number in range(rounds):
            fetched = self.transport(missing.filter(turn == number))
            fetched.write.mode("append").options(**KEEP_FINISHED_TASKS).parquet(answers)
        return spark.read.schema(SEARCH_PAGES).parquet(answers)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def write(df: DataFrame, name: str) -> DataFrame:
            path = f"{self.root}/{name}/batch_id={batch_id}"
            df.write.mode("overwrite").parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        known = self._stored(spark, "searches", "search_id LONG").filter(F.col("batch_id") < batch_id)
        new = batch.dropDuplicates(["search_id"]).join(known, "search_id", "left_anti")
        searches = write(new.select(*SEARCHES.fieldNames()), "searches")

        answers, first = f"{self.root}/answers/batch_id={batch_id}", first_requests(searches)
        opened = self._ask(first, answers).filter(F.col("page") == 1)
        fetched = self._ask(later_requests(first, opened), answers)
        verdicts = P.verdicts(searches, P.last_success(fetched).drop("results"))
        write(verdicts.select("search_id", "term", "reason", "failed_page", "n_pages"), "decisions")

    def pages(self, spark: SparkSession) -> DataFrame:
        """Every page of the searches that landed: the requests it took and the text of its answer."""
        landed = self._stored(spark, "decisions", DECISIONS).filter(F.col("reason").isNull())
        # A page's requests end with its first answer of status 200, so that attempt's number is their count.
        answers = self._stored(spark, "answers", "search_id LONG, page INT, attempt INT, http_status INT, body STRING")
        answered = answers.filter(F.col("http_status") == 200).join(landed, ["batch_id", "search_id"])
        return answered.filter(F.col("page") <= F.col("n_pages")).select("search_id", "page", F.col("attempt").alias("attempts"), "body")

    def failures(self, spark: SparkSession) -> DataFrame:
        """Searches that gave nothing, with the first reason and page."""
        return P.failures_of(self._stored(spark, "decisions", DECISIONS))


def follow_searches(
    spark: SparkSession, searches_base: str, state: SearchStream, once: bool = True, max_files: int | None = None
) -> SearchStream:
    """Fetches the searches that appear as files under `searches_base`, resuming where an earlier run stopped."""
    state.init(spark)
    reader = spark.readStream.schema(SEARCHES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = start(reader.parquet(searches_base), f"{state.root}/_checkpoint", state.process, once)
    if once:
        drain(query)
    return state
