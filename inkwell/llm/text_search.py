"""Exact top-k search by BM25 over an inverted index in shards.

Every task indexes its share of the documents into shards of bounded size:
each word's documents and frequencies, sorted. Word counts over all shards
give the global statistics, so a document's score doesn't depend on its shard
and the best of all shards merge exactly.

Within a shard, documents are skipped by upper bounds (block-max WAND, taken a
block of documents at a time). The postings of a query's rarer words are added
up; for its frequent words only the greatest contribution in each block of
documents is looked at. Documents whose sum and bound together can't reach the
k-th best score known are never scored; the others are scored in full. A shard
numbers its documents by length, so that those of a block have like bounds.

Queries meet the shards in a few rounds. Each round starts from the k-th best
scores of those before, so most shards have little to score or to return.

A query is the set of its distinct words. Scores are rounded to nine decimals,
so that equal texts tie and ties go to the smaller id.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from inkwell.llm.tables import read_corpus
from inkwell.plans.storage import shared_dir

BEST = 10
K1, B = 1.2, 0.75
SHARD_DOCUMENTS = 8192
#: A shard is also full at so many words, so very long documents don't outgrow a task.
SHARD_WORDS = 4_000_000
#: Documents that share one upper bound per frequent word.
BLOCK = 16
#: Words in more than this share of a shard's documents count as frequent.
FREQUENT = 1 / 16
#: Queries sent to the tasks at a time, and about how many words they have together, but for a longer one among them.
QUERY_BLOCK = 4096
BLOCK_WORDS = 1 << 20
#: Shards that a query meets in the first round, and how many times more it has met after each further one.
FIRST_SHARDS = 3
ROUND_GROWTH = 16

_WORD = re.compile(r"\w+")
_SHARD = "doc_ids binary, lengths binary, terms array<string>, held array<int>, docs binary, counts binary, words long"


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _shard(doc_ids: list[int], lengths: list[int], words: list[np.ndarray], terms: list[str]) -> pa.RecordBatch:
    size = len(doc_ids)
    by_length = np.argsort(lengths, kind="stable")
    place = np.argsort(by_length)
    keys, counts = np.unique(np.concatenate(words) * size + np.repeat(place, lengths), return_counts=True)
    row = {
        "doc_ids": np.array(doc_ids, "<i8")[by_length].tobytes(),
        "lengths": np.array(lengths, "<u4")[by_length].tobytes(),
        "terms": terms,
        "held": np.bincount(keys // size, minlength=len(terms)).astype(np.int32),
        "docs": (keys % size).astype("<u2").tobytes(),
        "counts": counts.astype("<u4").tobytes(),
        "words": int(sum(lengths)),
    }
    types = (pa.binary(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], list(row))


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per shard, stored in the shared checkpoint folder. Rows with a null id are left out."""
    shared_dir(docs.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def begin():
            known = defaultdict()
            known.default_factory = known.__len__
            return [], [], [], known

        ids, lengths, words, known = begin()
        held = 0
        for batch in batches:
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = list(map(known.__getitem__, words_of(body.as_py())))
                ids.append(doc)
                lengths.append(len(found))
                words.append(np.array(found, np.int64))
                held += len(found)
                if len(ids) >= SHARD_DOCUMENTS or held >= SHARD_WORDS:
                    yield _shard(ids, lengths, words, list(known))
                    ids, lengths, words, known = begin()
                    held = 0
        if ids:
            yield _shard(ids, lengths, words, list(known))

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.filter("doc_id is not null").mapInArrow(index, _SHARD).checkpoint()


def weighed_queries(queries: DataFrame, index: DataFrame, documents: int) -> DataFrame:
    """`query_id`, `terms` and `weights` (inverse document frequencies over all shards)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, body in zip(batch.column(0), batch.column(1), strict=True):
                terms = sorted(set(words_of(body.as_py())))
                ids = pa.array([query.as_py()] * len(terms), pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array(terms, pa.string())], ["query_id", "term"])

    asked = queries.mapInArrow(split, "query_id long, term string").distinct()
    held = index.select(F.explode(F.arrays_zip("terms", "held")).alias("entry"))
    held = held.groupBy(F.col("entry.terms").alias("term")).agg(F.sum("entry.held").alias("n"))
    weight = F.log1p((F.lit(float(documents)) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    entries = F.array_sort(F.collect_list(F.struct("term", weight.alias("weight"))))  # one text's words
    weighed = asked.join(held, "term").groupBy("query_id").agg(entries.alias("entries"))
    return weighed.select("query_id", F.col("entries.term").alias("terms"), F.col("entries.weight").alias("weights"))


@dataclass(frozen=True)
class QueryBlock:
    """Queries as positions in the list of all their words, with each word's weight.

    `least` is a score that each query's k-th best document is known to reach, 0 where nothing is known.
    """

    ids: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    terms: pa.Array
    weights: np.ndarray
    least: np.ndarray

    @classmethod
    def of(cls, queries: pa.Table) -> QueryBlock:
        terms, weights = (queries.column(name).combine_chunks() for name in ("terms", "weights"))
        coded = terms.flatten().dictionary_encode()
        words = coded.indices.to_numpy()
        of_word = np.zeros(len(coded.dictionary))
        of_word[words] = weights.flatten().to_numpy()
        ends = np.cumsum(pc.list_value_length(terms).to_numpy(), dtype=np.int64)
        ids = queries.column("query_id").to_numpy()
        return cls(ids, ends, words, coded.dictionary, of_word, np.zeros(len(ids)))

    def in_round(self, shard: int, low: float, high: float) -> np.ndarray:
        """Queries whose draw for this shard, evenly spread over 0 to 1, lies in [low, high)."""
        mixed = (self.ids.astype(np.uint64) + np.uint64(shard)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        draw = (mixed >> np.uint64(11)) / float(1 << 53)
        return np.flatnonzero((draw >= low) & (draw < high))


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best distinct ids, best first, ties to the smaller id."""
    order = np.lexsort((ids, -scores))
    _, first = np.unique(ids[order], return_index=True)
    return order[np.sort(first)[:k]]


class ShardSearch:
    """One shard, ready to answer the queries of a block."""

    def __init__(self, shard: dict[str, pa.Scalar], mean_length: float, block: QueryBlock):
        self.block = block
        self.ids = np.frombuffer(shard["doc_ids"].as_py(), "<i8")
        lengths = np.frombuffer(shard["lengths"].as_py(), "<u4")
        self.docs = np.frombuffer(shard["docs"].as_py(), "<u2").astype(np.int64)
        counts = np.frombuffer(shard["counts"].as_py(), "<u4").astype(np.float64)
        held = shard["held"].values.to_numpy().astype(np.int64)
        self.ends = np.cumsum(held)
        self.starts = self.ends - held
        place = pc.index_in(block.terms, value_set=shard["terms"].values.cast(block.terms.type))
        self.place = place.fill_null(-1).to_numpy()
        weight, known = np.zeros(len(held)), self.place >= 0
        weight[self.place[known]] = block.weights[known]
        norm = K1 * (1 - B + B * lengths / max(mean_length, 1e-9))
        self.impacts = np.repeat(weight, held) * counts * (K1 + 1) / (counts + norm[self.docs])
        frequent = np.flatnonzero((held > FREQUENT * len(self.ids)) & (weight > 0))
        blocks = -(-len(self.ids) // BLOCK)
        self.row = np.full(len(held), -1)
        self.row[frequent] = np.arange(len(frequent))
        dense = np.zeros((len(frequent), blocks * BLOCK))
        for row, term in enumerate(frequent):
            span = slice(self.starts[term], self.ends[term])
            dense[row, self.docs[span]] = self.impacts[span]
        self.dense = dense.reshape(len(frequent), blocks, BLOCK)
        self.block_best = self.dense.max(axis=2)

    def best(self, query: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents but the query's own that reach its least score, best first."""
        block = self.block
        place = self.place[block.words[block.ends[query - 1] if query else 0 : block.ends[query]]]
        place = place[place >= 0]
        rows = self.row[place]
        rare, rows = place[rows < 0], rows[rows >= 0]
        starts = self.starts[rare]
        sizes = self.ends[rare] - starts
        postings = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        sums = np.bincount(self.docs[postings], self.impacts[postings], minlength=self.dense.shape[1] * BLOCK)
        sums = sums.reshape(-1, BLOCK)
        bound = sums.max(axis=1) + self.block_best[rows].sum(axis=0)

        def scored(blocks: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
            """The k best of these blocks' documents."""
            scores = np.round(sums[blocks] + self.dense[np.ix_(rows, blocks)].sum(axis=0), 9).ravel()
            docs = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            reached = np.flatnonzero((scores > 0) & (scores >= least))
            ids, scores = self.ids[docs[reached]], scores[reached]
            other = ids != block.ids[query]
            ids, scores = ids[other], scores[other]
            first = _first(ids, scores, k)
            return ids[first], scores[first]

        least = block.least[query]
        if not least and len(bound) > 2 * k:
            known = scored(np.argpartition(-bound, 2 * k)[: 2 * k], 0.0)[1]
            least = known[-1] if len(known) == k else 0.0
        return scored(np.flatnonzero(bound >= least - 1e-8), least)


def _search_round(index: DataFrame, block: QueryBlock, low: float, high: float, mean_length: float, k: int) -> DataFrame:
    """The best of each shard for the queries that meet it in this round."""
    shared = index.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                asked = shared.value.in_round(zlib.crc32(row["doc_ids"].as_py()), low, high)
                if not len(asked):
                    continue
                shard = ShardSearch(row, mean_length, shared.value)
                found = [shard.best(query, k) for query in asked]
                queries = np.repeat(shared.value.ids[asked], [len(ids) for ids, _ in found])
                columns = (queries, *map(np.concatenate, zip(*found, strict=True)))
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query_id", "doc_id", "score"])

    hits = index.mapInArrow(search, "query_id long, doc_id long, score double").checkpoint()
    shared.destroy()
    return hits


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    best = hits.groupBy("query_id", "doc_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return best.select("query_id", rank.alias("rank"), "doc_id", "score").filter(F.col("rank") <= k)


def _search_block(index: DataFrame, shards: int, block: QueryBlock, mean_length: float, k: int) -> DataFrame:
    """Each query meets a few shards first, then ever more, which only return what beats the k-th best so far."""
    found, low, high = None, 0.0, FIRST_SHARDS / shards
    while low < 1:
        part = _search_round(index, block, low, high if high < 1 else 2.0, mean_length, k)
        found = part if found is None else found.unionByName(part)
        low, high = high, high * ROUND_GROWTH
        if low < 1:
            # One number for each query of the block.
            known = _ranked(found, k).filter(F.col("rank") == k).select("query_id", "score").toArrow()
            least = dict(zip(*(known.column(name).to_pylist() for name in ("query_id", "score")), strict=True))
            block = replace(block, least=np.array([least.get(query, 0.0) for query in block.ids.tolist()]))
    return found


def search(docs: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The `k` best of `docs` (`doc_id`, `text`) for each of `queries` (`query_id`, `text`).

    Returns `query_id`, `rank` from 1, `doc_id` and `score`. A document is never
    found by a query of its own id. Only documents that share a word with the
    query are found, so queries without words have no rows. Repeated ids are
    one result, the best.
    """
    index = build_index(docs)
    shards, documents, words = index.agg(F.count(F.lit(1)), F.sum(F.octet_length("doc_ids") / 8), F.sum("words")).first()
    asked = queries.select(F.col("query_id").cast("long"), F.col("text").cast("string")).filter("query_id is not null")
    weighed = weighed_queries(asked, index, int(documents or 0)).checkpoint()
    number, size = weighed.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    blocks = max(-(-number // QUERY_BLOCK), -(-size // BLOCK_WORDS))
    if not blocks:
        return docs.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    found = []
    for part in range(blocks):
        block = weighed.filter(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == part).toArrow()
        if block.num_rows:
            found.append(_search_block(index, shards, QueryBlock.of(block), words / documents, k))
    return _ranked(reduce(DataFrame.unionByName, found), k)


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most related to every hundredth one, searched by its whole text."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return search(docs, docs.filter("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id"))
