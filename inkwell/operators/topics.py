"""Topics of short texts (latent Dirichlet allocation), learned in passes over all of them.

In a pass, each task finds the mixture of topics behind its texts, many texts of
equal length at a time, and adds up how much of each word every topic accounts
for. Spark adds up the tasks' sums. Only the topics, one number for each topic
and word, are gathered in one place, never texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Mean change of a text's topic weights from which on they count as settled.
SETTLED = 1e-3
#: A pass moves the topics by (OFFSET + its number) ** -DECAY of the way to what it found.
OFFSET, DECAY = 1024, 0.51
#: Steps of a text's weights that may leap; later ones are plain, so that every text settles.
LEAPS = 50
#: Words handled at once within a task.
TOGETHER = 1 << 14
TINY = 1e-100


def digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of the log-gamma function at positive numbers."""
    # The series is exact enough from 6 on; the steps up to there, 1/x to 1/(x+5), are added in pairs.
    pair, y = x * (x + 5), x + 6
    s = 1 / (y * y)
    steps = (2 * x + 5) * (1 / pair + 1 / (pair + 4) + 1 / (pair + 6))
    return np.log(y) - 0.5 / y - s * (1 / 12 - s * (1 / 120 - s / 252)) - steps


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """exp(digamma(x)) to six digits, at a third of the cost."""
    pair, y = x * (x + 3), x + 3.5
    s = 1 / (y * y)
    steps = (4 * x + 6) * (pair + 1) / (pair * (pair + 2))
    return y * (1 + s * (1 / 24 - s * (37 / 5760 - s * (10313 / 2903040)))) * np.exp(-steps)


def trigamma(x: np.ndarray) -> np.ndarray:
    """Derivative of `digamma`."""
    y = x + 6
    s = 1 / (y * y)
    return (1 + 0.5 / y + s * (1 / 6 - s * (1 / 30 - s / 42))) / y + sum(1 / (x + i) ** 2 for i in range(6))


@dataclass(frozen=True)
class Topics:
    #: The words' numbers in the texts, ascending.
    vocabulary: np.ndarray
    #: Weight of each word (column) in each topic (row).
    words: np.ndarray
    #: Weight of each topic in a text before its words are known.
    prior: np.ndarray

    def likely(self) -> np.ndarray:
        return np.exp(digamma(self.words) - digamma(self.words.sum(axis=1, keepdims=True)))


def mixtures(likely: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Weight of each topic (row) in each text (column).

    `likely` tells how likely each topic makes the texts' words, by topic, word and text. Weights that two steps move
    slowly are carried on in the same direction, which changes how soon they settle, not when they count as settled.
    """
    found = np.empty((len(likely), likely.shape[2]))
    rest, start, turn = np.arange(found.shape[1]), np.ones_like(found), 0
    moving = np.ones(len(rest), bool)
    while len(rest):
        once = _step(likely, prior, start)
        twice = _step(likely, prior, once)
        first, second = once - start, twice - once
        settled = moving & (np.abs(second).mean(axis=0) <= SETTLED)
        found[:, rest[settled]] = twice[:, settled]
        moving &= ~settled
        if 2 * moving.sum() <= len(rest):
            rest, likely = rest[moving], likely[:, :, moving]
            start, twice, first, second = (a[:, moving] for a in (start, twice, first, second))
            moving = moving[moving]
        turn += 1
        if turn < LEAPS:
            bend = second - first
            far = np.maximum(1, np.sqrt((first**2).sum(axis=0) / ((bend**2).sum(axis=0) + TINY)))
            start = np.maximum(start + 2 * far * first + far**2 * bend, prior[:, None])
        else:
            start = twice
    return found


def _step(likely: np.ndarray, prior: np.ndarray, mixture: np.ndarray) -> np.ndarray:
    theta, share = _shares(likely, mixture)
    return theta * np.einsum("twd,wd->td", likely, share) + prior[:, None]


def _shares(likely: np.ndarray, mixture: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Topic t accounts for theta[t, text] * likely[t, word, text] * share[word, text] of a word."""
    theta = exp_digamma(mixture)
    return theta, 1 / (np.einsum("twd,td->wd", likely, theta) + TINY)


def _by_length(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[np.ndarray]:
    """The words of texts of equal length by their place in the vocabulary, a column for each text."""
    for batch in batches:
        ends, words = batch.column(0).offsets.to_numpy(), np.searchsorted(vocabulary, batch.column(0).values.to_numpy())
        lengths = np.diff(ends)
        for length in np.unique(lengths[lengths > 0]):
            starts, step = ends[:-1][lengths == length], max(1, TOGETHER // int(length))
            for i in range(0, len(starts), step):
                yield words[starts[i : i + step] + np.arange(length)[:, None]]


def _pass(texts: DataFrame, topics: Topics) -> tuple[np.ndarray, np.ndarray]:
    """How much of each word every topic accounts for, and the sum of the texts' expected log shares of topics."""
    likely, prior, vocabulary = topics.likely(), topics.prior, topics.vocabulary

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, logs = np.zeros_like(likely), np.zeros_like(prior)
        for words in _by_length(batches, vocabulary):
            own = likely[:, words]
            mixture = mixtures(own, prior)
            theta, share = _shares(own, mixture)
            for topic, weight in enumerate(theta):
                np.add.at(sums[topic], words, weight * share)
            logs += (digamma(mixture) - digamma(mixture.sum(axis=0))).sum(axis=1)
        used = np.flatnonzero(sums.any(axis=0))
        values = np.concatenate([logs[None], sums[:, used].T])
        columns = [pa.array(np.concatenate([[-1], used]), pa.int32()), *(pa.array(c) for c in values.T)]
        yield pa.RecordBatch.from_arrays(columns, names)

    names = ["word", *(f"topic_{t}" for t in range(len(prior)))]
    added = texts.mapInArrow(add, "word int, " + ", ".join(f"{c} double" for c in names[1:]))
    total = added.groupBy("word").agg(*(F.sum(c).alias(c) for c in names[1:])).toArrow()
    word, values = total["word"].to_numpy(), np.array([total[c].to_numpy() for c in names[1:]])
    sums = np.zeros_like(likely)
    sums[:, word[word >= 0]] = values[:, word >= 0]
    return sums * likely, values[:, word < 0].sum(axis=1)


def _next_prior(prior: np.ndarray, logs: np.ndarray, rate: float) -> np.ndarray:
    """A part of a Newton step to the prior under which the texts' mean log shares of topics are likeliest."""
    slope = logs - digamma(prior) + digamma(prior.sum())
    bend = -trigamma(prior)
    level = (slope / bend).sum() / (1 / trigamma(prior.sum()) + (1 / bend).sum())
    moved = prior - rate * (slope - level) / bend
    return moved if (moved > 0).all() else prior


def learn_topics(texts: DataFrame, vocabulary: np.ndarray, k: int, passes: int, seed: int) -> Topics:
    """Learns `k` topics from texts, given as one column of arrays of the numbers in `vocabulary`."""
    start = np.random.default_rng(seed).gamma(100, 1 / 100, (k, len(vocabulary)))
    topics, count = Topics(vocabulary, start, np.full(k, 1 / k)), max(1, texts.count())
    for turn in range(1, passes + 1):
        found, logs = _pass(texts, topics)
        rate = (OFFSET + turn) ** -DECAY
        moved = (1 - rate) * topics.words + rate * (found + 1 / k)
        topics = Topics(vocabulary, moved, _next_prior(topics.prior, logs / count, rate))
    return topics


def texts_by_topic(texts: DataFrame, topics: Topics) -> DataFrame:
    """Number of texts (`n`) in which each topic weighs most."""
    likely, prior, vocabulary = topics.likely(), topics.prior, topics.vocabulary

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(prior), np.int64)
        for words in _by_length(batches, vocabulary):
            n += np.bincount(mixtures(likely[:, words], prior).argmax(axis=0), minlength=len(n))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(n)), pa.int32()), pa.array(n)], ["topic", "n"])

    return texts.mapInArrow(tally, "topic int, n long").groupBy("topic").agg(F.sum("n").alias("n"))
