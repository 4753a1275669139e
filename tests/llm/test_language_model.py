"""The n-gram model against plain counting, on small rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkwell.llm import language_model
from inkwell.llm.elias_fano import EliasFano

DOCS = "doc_id long, text string, held boolean, score string"
WORDS = "the river runs past old mills and quiet farms before it meets the grey northern sea".split()


@pytest.mark.parametrize(("length", "most"), [(0, 1), (1, 1), (1, 1 << 62), (100, 1 << 62), (999, 40), (5000, 1 << 40)])
def test_packed_sequences_find_what_a_sorted_array_finds(length, most):
    draw = np.random.default_rng(length)
    values = np.sort(draw.integers(0, most, length))
    packed = EliasFano.pack(values)
    assert length == 0 or (packed[np.arange(length)] == values).all()
    asked = np.concatenate([draw.integers(0, most, 500), values, values + 1, [0]])
    assert (packed.successor(asked) == np.searchsorted(values, asked)).all()


def tokens_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), ""]


def counted(rows: list, order: int, prior: float) -> list:
    """Figures of each row by plain dictionaries."""
    grams = Counter()
    for _, text, held, _ in rows:
        if not held:
            tokens = ["", *tokens_of(text)]
            grams.update((t,) for t in tokens[1:])
            for n in range(2, order + 1):
                grams.update(tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1))
    total = sum(n for g, n in grams.items() if len(g) == 1)
    distinct = sum(len(g) == 1 for g in grams)

    def chance(gram: tuple) -> float:
        if len(gram) == 1:
            return (grams[gram] + 1) / (total + distinct + 1)
        return (grams[gram] + prior * chance(gram[1:])) / (grams[gram[:-1]] + prior)

    figures = []
    for number, text, held, _ in rows:
        tokens = ["", *tokens_of(text)]
        ends = range(1, len(tokens))
        base = sum(math.log10(chance((tokens[i],))) for i in ends)
        score = sum(math.log10(chance(tuple(tokens[max(0, i - order + 1) : i + 1]))) for i in ends)
        known = sum(grams[t,] > 0 for t in tokens[1:])
        figures.append((number, bool(held), len(tokens) - 1, known, total, base, score))
    return figures


@pytest.mark.parametrize(("order", "chunk_tokens"), [(1, 300), (2, 300), (2, 10**6), (3, 150)])
def test_scores_equal_plain_counting(spark, order, chunk_tokens):
    draw = random.Random(order)
    texts = [" ".join(draw.choices(WORDS, range(len(WORDS), 0, -1), k=draw.randrange(40))) for _ in range(60)]
    texts += [None, "", " \t\n", "the " * 900, "The RIVER Élan élan\x0bsea\x1cdry", "unseen words", *["old mills and quiet farms"] * 30]
    rows = [(i if i % 11 else None, t, [False, False, True, None][i % 4], "kept out") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS)
    got = language_model.score_texts(docs, F.col("held"), order=order, prior=5.0, chunk_tokens=chunk_tokens).collect()
    for one, other in zip(sorted(got, key=str), sorted(counted(rows, order, 5.0), key=str), strict=True):
        assert one[:5] == other[:5]
        assert one.base_score == pytest.approx(other[5], abs=1e-9)
        assert one.score == pytest.approx(other[6], abs=2e-4 * one.n_tokens)


def test_empty_tables_and_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b", True, None)], DOCS)
    assert language_model.score_texts(docs.limit(0), F.col("held")).count() == 0
    (row,) = language_model.score_texts(docs, F.col("held")).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0.0, 0.0)
