"""Restored values and the order of search terms, against plain Python."""

from __future__ import annotations

import pytest

from conftest import sf_dir
from inkwell.functions.text import normalize_term
from inkwell.jobs import refreshes, reports
from inkwell.jobs.articles import tables
from inkwell.operators.completion import LABELS, VALUES, completed, lost_values
from inkwell.operators.refine import TIE_BREAK
from inkwell.operators.term_order import search_term_order
from inkwell.plans.lasting import table_root
from inkwell.plans.refresh import current_silver
from inkwell.schemas import ARTICLE


def by_age(row):
    """Order of an article's sightings, nulls first; texts compare by code point."""
    return [(row[c] is not None, row[c]) if row[c] is not None else (False,) for c in ("_ingested_at_utc", *TIE_BREAK)]


def restored(sightings):
    """The values that one article lacks, from its newest sighting that has them."""
    ordered = sorted(sightings, key=by_age, reverse=True)

    def has(row, c):
        return bool(row[c] and row[c].strip())

    def key(row, k):
        return row[k] if has(row, k) else None

    own = {k: next((r[k] for r in ordered if has(r, k)), None) for k in LABELS.values()}
    for c in (*VALUES, *LABELS):
        fits = [r for r in ordered if has(r, c) and (c not in LABELS or key(r, LABELS[c]) == own[LABELS[c]])]
        if not has(ordered[0], c) and fits:
            yield ordered[0].id, c, fits[0][c], fits[0]._ingested_at_utc


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lost_values_come_from_the_newest_sighting_that_has_them(spark, folder):
    data, sightings = sf_dir(folder), {}
    for row in tables(spark, data).bronze.collect():
        if row.id:
            sightings.setdefault(row.id, []).append(row)
    expected = sorted(v for rows in sightings.values() for v in restored(rows))
    got = refreshes.restore_lost_values(spark, data)
    assert got.columns == ["id", "column_name", "value", "seen_at"] and expected
    assert sorted(map(tuple, got.collect())) == expected

    before, after = ({r.id: r for r in df.collect()} for df in (tables(spark, data).silver, current_silver(spark, table_root(spark, data))))
    changes = {(i, c): after[i][c] for i in before for c in ARTICLE.fieldNames() if before[i][c] != after[i][c]}
    assert before.keys() == after.keys() and changes == {(i, c): v for i, c, v, _ in expected}


def test_restoring_twice_changes_nothing_more(spark):
    t = tables(spark, sf_dir("odd"))
    once = completed(t.silver, lost_values(t.silver, t.bronze))
    assert lost_values(once, t.bronze).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_term_adds_the_most_articles_left(spark, folder):
    ids = {}
    for r in tables(spark, sf_dir(folder)).bronze.select("id", normalize_term("_search_term").alias("term")).collect():
        if r.id:
            ids.setdefault(r.term, set()).add(r.id)
    everything, seen, expected = set().union(*ids.values()), set(), []
    while len(expected) < len(ids):
        term = min(ids.keys() - {e[1] for e in expected}, key=lambda t: (-len(ids[t] - seen), t))
        new, seen = len(ids[term] - seen), seen | ids[term]
        expected.append((len(expected) + 1, term, len(ids[term]), new, pytest.approx(len(seen) / len(everything))))
    assert sorted(map(tuple, reports.search_term_order(spark, sf_dir(folder)).collect())) == expected


def test_no_sightings_give_no_terms(spark):
    assert search_term_order(spark.createDataFrame([], ARTICLE)).count() == 0
