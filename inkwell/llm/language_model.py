"""Log-probabilities of texts under an n-gram model of the corpus itself.

Texts are read in chunks of bounded size. A chunk asks for each of its distinct
n-grams once and adds how often they occur in its own training texts. Requests
go to shards by an n-gram's first word (and second, if the first is a frequent
one), so a shard sees all that it needs to build its part of the trie. It looks
up the requests there, and every chunk scores its texts from the answers.
All counts are of the whole corpus, and no step holds more than a shard or a
chunk, whatever the size of the input.

An n-gram's probability is its count plus `PRIOR` times the probability of the
n-gram without its first word, divided by its context's count plus `PRIOR`.
Words are known by 63 bits of a hash, and inside an n-gram's context by 32.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.ngram_trie import NgramTrie, restored
from inkwell.llm.tables import read_corpus
from inkwell.plans.storage import new_workspace, stored

#: Words of the longest n-grams.
ORDER = 2
PRIOR = 1000.0
#: A chunk ends with the text that reaches so many tokens; shards are as many as such chunks.
CHUNK_TOKENS = 2_000_000
HASH_SEED = 42

CHUNKS = (
    "chunk long, doc_ids array<long>, held_out array<boolean>, sizes array<int>, "
    "words array<long>, trained array<int>, tokens binary"
)
LISTS = "chunk long, shard long, lists array<binary>"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


class _Numbers(dict):
    """Numbers new keys in the order in which they are asked for."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


def _chunk(number: int, ids: list, held: list, sizes: list, codes: array, words: _Numbers) -> pa.RecordBatch:
    codes = np.asarray(codes, "<u4")
    trained = np.bincount(codes[~np.repeat(np.array(held, bool), sizes)], minlength=len(words))
    hashes = np.array([xxhash.xxh64_intdigest(w, HASH_SEED) >> 1 for w in words], np.int64)
    packed = pa.compress(codes.tobytes(), codec="zstd", asbytes=True)
    values = ((pa.int64(), number), (pa.list_(pa.int64()), ids), (pa.list_(pa.bool_()), held), (pa.list_(pa.int32()), sizes),
              (pa.list_(pa.int64()), hashes), (pa.list_(pa.int32()), trained), (pa.binary(), packed))
    names = ("chunk", "doc_ids", "held_out", "sizes", "words", "trained", "tokens")
    return pa.RecordBatch.from_arrays([pa.array([value], kind) for kind, value in values], names)


def _narrow(values: np.ndarray) -> bytes:
    """Non-negative numbers in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _lists(lists: list[bytes]) -> list[np.ndarray]:
    """A request's lists: for each length of n-grams the hashes and, as many, the counts and numbers of longer ones."""
    arrays = []
    for place, raw in enumerate(lists):
        hashes = place % 3 == 0
        width = (4 if place else 8) if hashes else len(raw) // max(1, len(arrays[place - place % 3]))
        arrays.append(np.frombuffer(raw, f"<u{width or 1}"))
    return arrays


def _chunks(batches: Iterator[pa.RecordBatch], chunk_tokens: int) -> Iterator[pa.RecordBatch]:
    """Texts as numbered words, with the words' hashes and counts in training texts; every text ends with an empty word."""
    number = TaskContext.get().partitionId() << 32
    ids, held, sizes, codes, words = [], [], [], array("I"), _Numbers()
    for batch in batches:
        for doc_id, held_out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            tokens = (text.as_py() or b"").lower().split()  # on bytes, both touch ASCII only
            codes.extend(map(words.__getitem__, tokens))
            codes.append(words[b""])
            ids.append(doc_id)
            held.append(held_out)
            sizes.append(len(tokens) + 1)
            if len(codes) >= chunk_tokens:
                yield _chunk(number, ids, held, sizes, codes, words)
                number += 1
                ids, held, sizes, codes, words = [], [], [], array("I"), _Numbers()
    if ids:
        yield _chunk(number, ids, held, sizes, codes, words)


@dataclass(frozen=True)
class Corpus:
    """What all tasks know: tokens and distinct words of the training texts, shards, and the frequent words."""

    tokens: int
    distinct: int
    shards: int
    #: Hashes, rising, and counts of words that hold a large part of a shard's tokens; at most two a shard.
    frequent: np.ndarray
    counts: np.ndarray

    def home(self, words: np.ndarray) -> np.ndarray:
        """The shard of each word; it rises with the hash."""
        return (words >> 31) * self.shards >> 32

    def frequent_places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the words are frequent, and their places among the frequent ones."""
        place = np.searchsorted(self.frequent, words)
        held = place < len(self.frequent)
        held[held] = self.frequent[place[held]] == words[held]
        return held, place[held]

    def shard_of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The shard of n-grams by their first two words; those of a frequent first word are spread by the second."""
        shard = self.home(first)
        held, place = self.frequent_places(first)
        parts = 1 + 2 * self.shards * self.counts[place] // max(1, self.tokens)
        shard[held] = (shard[held] + (second[held] >> 7) % parts) % self.shards
        return shard


class ChunkNgrams:
    """A chunk's distinct n-grams in the order in which they are asked for: by shard, context and word.

    `levels` has the words, counts in training texts and numbers of longer
    n-grams of each length; `bounds` where each shard's part starts; `at` the
    n-gram that ends at each token, -1 where the text is too short for it.
    """

    def __init__(self, row: dict, corpus: Corpus, order: int):
        hashes = np.asarray(row["words"], np.int64)
        by_hash = np.argsort(hashes)
        self.hashes, distinct = hashes[by_hash], len(hashes)
        renumbered = np.empty(distinct, np.int64)
        renumbered[by_hash] = np.arange(distinct)
        codes = renumbered[np.frombuffer(pa.decompress(row["tokens"], 4 * sum(row["sizes"]), "zstd"), "<u4")]
        self.sizes = np.asarray(row["sizes"], np.int64)
        starts = np.cumsum(self.sizes) - self.sizes
        # The end of a text is also the context of the next one's first word.
        ending = codes[self.sizes[0] - 1]
        self.tokens = np.insert(codes, starts, ending)
        self.leading = np.insert(np.zeros(len(codes), bool), starts, True)
        trained = np.repeat(~np.asarray(row["held_out"], bool), self.sizes + 1)

        counts = np.asarray(row["trained"], np.int64)[by_hash]
        home = corpus.home(self.hashes)
        self.at, found = [self.tokens], []
        for _ in range(order - 1):
            above = np.concatenate([[-1], self.at[-1][:-1]])
            ends = np.flatnonzero(~self.leading & (above >= 0))
            keys, inverse = np.unique(above[ends] * distinct + self.tokens[ends], return_inverse=True)
            held = np.bincount(inverse, trained[ends], len(keys)).astype(np.int64)
            place = np.full(len(self.tokens), -1, np.int64)
            place[ends] = inverse
            if found:  # in a text's first tokens no longer n-gram ends
                place[self.leading] = -1
            self.at.append(place)
            found.append((keys // distinct, keys % distinct, held))

        # Words go to their own shard, and wherever longer n-grams that start with them go.
        entries, place = home * distinct + np.arange(distinct), None
        if found:
            parents, last, _ = found[0]
            shard = corpus.shard_of(self.hashes[parents], self.hashes[last])
            wanted = shard * distinct + parents
            entries = np.unique(np.concatenate([entries, wanted[shard != home[parents]]]))
            place = np.searchsorted(entries, wanted)
        self.words = entries % distinct
        self.own = entries // distinct == home[self.words]
        self.levels = [[self.hashes[self.words], np.where(self.own, counts[self.words], 0)]]
        self.bounds = [np.searchsorted(entries // distinct, np.arange(corpus.shards + 1))]
        for number, (_, last, held) in enumerate(found, 1):
            order_here = np.argsort(place, kind="stable")
            self.levels[-1].append(np.bincount(place, minlength=len(self.levels[-1][0])))
            ends = np.concatenate([[0], np.cumsum(self.levels[-1][2])])
            self.bounds.append(ends[self.bounds[-1]])
            self.levels.append([self.hashes[last[order_here]] & 0xFFFFFFFF, held[order_here]])
            moved = np.empty(len(last), np.int64)
            moved[order_here] = np.arange(len(last))
            self.at[number] = np.where(self.at[number] >= 0, moved[self.at[number]], -1)
            if number < len(found):
                place = moved[found[number][0]]

    def requests(self) -> Iterator[tuple[int, list[bytes]]]:
        """For each shard its number and the lists that it gets."""
        for shard in np.flatnonzero(np.diff(self.bounds[0])).tolist():
            parts = []
            for n, (arrays, bounds) in enumerate(zip(self.levels, self.bounds, strict=True)):
                hashes, *numbers = (a[bounds[shard] : bounds[shard + 1]] for a in arrays)
                parts += [hashes.astype("<u4" if n else "<u8").tobytes(), *map(_narrow, numbers)]
            yield shard, parts

    def answers(self, rows: list[dict]) -> list[np.ndarray]:
        """The shards' answers in the chunk's own order: counts of words, then codes of longer n-grams."""
        whole = [np.zeros(len(arrays[0]), np.int64) for arrays in self.levels]
        for row in rows:
            for n, (values, raw) in enumerate(zip(whole, row["lists"], strict=True)):
                start, end = self.bounds[n][row["shard"] : row["shard"] + 2]
                values[start:end] = np.frombuffer(raw, f"<u{len(raw) // (end - start)}") if end > start else 0
        counts = np.zeros(len(self.hashes), np.int64)
        counts[self.words[self.own]] = whole[0][self.own]
        return [counts, *whole[1:]]


def _answer(requests: pa.Table, corpus: Corpus, prior: float) -> pa.Table:
    """Builds one shard's part of the trie from all chunks' counts and looks up their requests in it."""
    rows = [_lists(lists) for lists in requests.column("lists").to_pylist()]

    def gathered(place: int) -> np.ndarray:
        return np.concatenate([lists[place].astype(np.int64) for lists in rows])

    words, inverse = np.unique(gathered(0), return_inverse=True)
    counts = np.bincount(inverse, gathered(1), len(words)).astype(np.int64)
    held, place = corpus.frequent_places(words)
    counts[held] = corpus.counts[place]
    inverses, asked, longer, known = [inverse], [], [], counts > 0
    kept = [words[known], counts[known]]
    for children in range(2, len(rows[0]), 3):
        above = np.repeat(inverse, gathered(children))
        keys, inverse = np.unique(above << 32 | gathered(children + 1), return_inverse=True)
        times = np.bincount(inverse, gathered(children + 2), len(keys)).astype(np.int64)
        parents, last = keys >> 32, keys & 0xFFFFFFFF
        numbers, known = np.cumsum(known) - 1, times > 0
        longer.append((numbers[parents[known]], last[known], times[known]))
        asked.append((parents, last))
        inverses.append(inverse)
    trie = NgramTrie.build(*kept, longer, prior)

    found = trie.find_words(words)
    values = [np.where(found >= 0, trie.counts[found] if len(trie.counts) else 0, 0).astype("<i8")]
    for level, (parents, last) in zip(trie.levels, asked, strict=True):
        found = level.find(found[parents], last)
        values.append(np.where(found >= 0, level.codes[found] if len(level.codes) else 0, 0).astype("<u2"))
    lists, starts = [], [0] * len(values)
    for row in rows:
        parts = []
        for n, (every, back) in enumerate(zip(values, inverses, strict=True)):
            end = starts[n] + len(row[3 * n])
            answer = every[back[starts[n] : end]]
            parts.append(answer.tobytes() if n else _narrow(answer))
            starts[n] = end
        lists.append(parts)
    return pa.table([requests.column("chunk"), requests.column("shard"), pa.array(lists, pa.list_(pa.binary()))], ["chunk", "shard", "lists"])


def _scores(row: dict, answers: list[dict], corpus: Corpus, order: int, prior: float) -> pa.Table:
    """Each text's figures from the answers to its chunk."""
    ngrams = ChunkNgrams(row, corpus, order)
    counts, *codes = ngrams.answers(answers)
    seen = counts[ngrams.tokens].astype(float)
    base = (seen + 1) / (corpus.tokens + corpus.distinct + 1)
    chance = base
    for place, code in zip(ngrams.at[1:], codes, strict=True):
        share = np.where(place >= 0, restored(code)[place], 0.0)
        context = np.concatenate([[0.0], seen[:-1]])
        chance = np.where(place >= 0, share + prior / (context + prior) * chance, chance)
        seen = share * (context + prior)
    own = ~ngrams.leading
    starts = np.cumsum(ngrams.sizes) - ngrams.sizes

    def summed(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[own], starts)

    columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["held_out"], pa.bool_()), pa.array(ngrams.sizes),
               pa.array(summed((counts[ngrams.tokens] > 0).astype(np.int64))), pa.array(summed(np.log10(base))), pa.array(summed(np.log10(chance)))]
    return pa.table(columns, ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])


def _learn_corpus(chunks: DataFrame, chunk_tokens: int) -> Corpus:
    trained = F.explode(F.arrays_zip("words", "trained")).alias("w")
    sizes = chunks.select(
        F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"),
        F.aggregate("trained", F.lit(0).cast("long"), lambda a, n: a + n).alias("t"),
    ).agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("t"), F.lit(0)))
    total, tokens = sizes.first()
    shards = -(-total // chunk_tokens) or 1
    words = chunks.select(trained).groupBy("w.words").agg(F.sum("w.trained").alias("n")).filter("n > 0")
    large = F.when(F.col("n") >= max(1, tokens // (2 * shards)), F.struct("words", "n"))
    distinct, frequent = words.agg(F.count(F.lit(1)), F.collect_list(large)).first()  # at most two a shard
    frequent = sorted(frequent)
    return Corpus(tokens, distinct, shards, *(np.array([w[i] for w in frequent], np.int64) for i in (0, 1)))


def score_texts(
    docs: DataFrame,
    held_out: Column,
    doc_id: str = "doc_id",
    text: str = "text",
    order: int = ORDER,
    prior: float = PRIOR,
    chunk_tokens: int = CHUNK_TOKENS,
) -> DataFrame:
    """Scores every text by a model of those that aren't `held_out` (null counts as false).

    One row per row of `docs`: `doc_id`, `held_out`, `n_tokens` (words, and one
    for the end), `n_known` (those found in training texts), `train_tokens`,
    `base_score` (log10 probability by word counts alone) and `score` (by the
    n-gram model). Null and empty texts are an end without words. Without
    training texts all probabilities are 1 over one.
    """
    folder = new_workspace(docs.sparkSession, "language-model")
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(text).cast("string").cast("binary").alias("text"),
    )
    chunks = stored(rows.mapInArrow(lambda batches: _chunks(batches, chunk_tokens), CHUNKS), f"{folder}/chunks")
    corpus = _learn_corpus(chunks, chunk_tokens)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for shard, lists in ChunkNgrams(row, corpus, order).requests():
                    values = [[row["chunk"]], [shard], pa.array([lists], pa.list_(pa.binary()))]
                    yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["chunk", "shard", "lists"])

    def score(key: tuple, chunk: pa.Table, answers: pa.Table) -> pa.Table:
        return _scores(chunk.to_pylist()[0], answers.to_pylist(), corpus, order, prior)

    requests = chunks.mapInArrow(ask, LISTS)
    answers = requests.groupBy("shard").applyInArrow(lambda table: _answer(table, corpus, prior), LISTS)
    scored = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, SCORES)
    named = scored.withColumn("train_tokens", F.lit(corpus.tokens).cast("long"))
    return named.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents scored by a model of six sevenths of them, dealt by a checksum of their id."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs, held_out)
