"""How the sightings of an article are walked: in one piece or in buckets, and shuffled how often."""

from __future__ import annotations

import re

import pytest

from conftest import sf_dir
from inkwell.operators import archive, history, refine
from inkwell.sources.tables import landed


@pytest.mark.parametrize("job", [history.change_feed, history.title_revisions, history.label_validity])
def test_buckets_give_the_same_history(spark, monkeypatch, job):
    bronze = refine.bronze(landed(spark, sf_dir("odd")))
    whole = job(bronze).collect()
    monkeypatch.setattr(history, "ONE_BUCKET", 2)
    assert sorted(map(repr, job(bronze).collect())) == sorted(map(repr, whole))


def test_buckets_compact_to_the_same_landings(spark, monkeypatch):
    raw = landed(spark, sf_dir("odd"))
    whole = archive.compact(raw).collect()
    monkeypatch.setattr(history, "ONE_BUCKET", 2)
    assert sorted(map(repr, archive.compact(raw).collect())) == sorted(map(repr, whole))


@pytest.mark.parametrize("job", ["change_feed", "compact"])
def test_sightings_are_shuffled_once(spark, capsys, job):
    raw = landed(spark, sf_dir("sf0.01"))
    result = history.change_feed(refine.bronze(raw)) if job == "change_feed" else archive.compact(raw)
    result.collect()
    result.explain("formatted")
    rows = re.findall(r"ShuffleQueryStage.*rowCount=([0-9.E+]+)", capsys.readouterr().out)
    assert 0.9 < sum(map(float, rows)) / raw.count() < 1.5
