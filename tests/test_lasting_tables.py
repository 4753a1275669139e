"""Tables that outlive their runs, and the jobs that maintain them."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from inkwell.functions.instants import utc_day
from inkwell.jobs import refreshes
from inkwell.operators import archive, history, refine
from inkwell.operators import pages as P
from inkwell.operators.withdrawals import withdrawn
from inkwell.plans import lasting, refresh, storage
from inkwell.schemas import ARTICLE, LANDED
from inkwell.sources.tables import landed, read_input


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_readers_find_the_newest_complete_version(spark):
    table = f"{storage.new_workspace(spark, 'lasting')}/numbers"
    assert lasting.current_version(spark, table) is None
    for n in (1, 2):
        spark.range(n).write.parquet(lasting.next_version(spark, table))
    stopped = lasting.next_version(spark, table)
    os.makedirs(stopped.removeprefix("file:"))
    assert spark.read.parquet(lasting.current_version(spark, table)).count() == 2
    assert lasting.next_version(spark, table) > stopped[:-8]


def test_only_one_refresh_runs_at_a_time(spark):
    root = storage.new_workspace(spark, "claims")
    with lasting.exclusive(spark, root):
        with pytest.raises(lasting.RefreshRunning), lasting.exclusive(spark, root):
            pass
        # A claim whose run was killed stops counting in the end.
        with lasting.exclusive(spark, root, expiry=dt.timedelta(0)):
            pass
    with lasting.exclusive(spark, root):
        pass


def test_replaying_ends_like_one_refresh_over_all_landings(spark):
    raw = landed(spark, sf_dir("sf0.001"))
    root = storage.new_workspace(spark, "replay")
    in_two_months = raw.filter(F.substring("_landing", 9, 7).isin("2026-02", "2026-05"))
    counts = refresh.replay(in_two_months, root, f"{root}/log").collect()
    assert sorted({r.landing_month for r in counts}) == [dt.date(2026, 2, 1), dt.date(2026, 5, 1)]
    silver = refine.silver(refine.bronze(in_two_months))
    assert _same(refresh.current_silver(spark, root), silver)
    by_table = {(r.landing_month.month, r.table_name): r.row_count for r in counts}
    assert by_table[5, "tb_silver"] == silver.count() >= by_table[2, "tb_silver"]


def test_a_replayed_month_reads_only_its_own_landings(spark, monkeypatch):
    folders = ("parquet-2026-02-03", "undated", "parquet-2026-03-01", "parquet-2026-03-31")
    # Made-up sightings of one article in every landing, and of one that is new there.
    rows = [
        (i, "article", "s", "S", "2026-01-01", f"{i} {n}", None, None, False, "p", "P", f"2026-04-0{n}", "r", "t", folder)
        for n, folder in enumerate(folders, 1) for i in ("a", folder)
    ]
    raw, root, read = spark.createDataFrame(rows, LANDED), storage.new_workspace(spark, "replay"), []

    def reading(landings):
        read.append({r._landing for r in landings.select("_landing").collect()})
        return refine.bronze(landings)

    monkeypatch.setattr(refresh, "to_bronze", reading)
    counts = {(r.landing_month.month, r.table_name): r.row_count for r in refresh.replay(raw, root, f"{root}/log").collect()}
    assert read and all(landings == {"parquet-2026-03-01", "parquet-2026-03-31"} for landings in read)
    assert [counts[m, t] for m in (2, 3) for t in ("tb_bronze", "tb_silver", "tb_content")] == [4, 3, 3, 8, 5, 5]
    bronze = storage.read_by_day(spark, lasting.current_version(spark, f"{root}/tb_bronze"), ARTICLE)
    assert _same(bronze, refine.bronze(raw)) and _same(refresh.current_silver(spark, root), refine.silver(refine.bronze(raw)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compacting_keeps_current_articles_and_their_changes(spark, folder):
    raw = landed(spark, sf_dir(folder))
    kept = storage.stored(archive.compact(raw), f"{storage.new_workspace(spark, 'compact')}/kept")
    before, after = refine.bronze(raw), refine.bronze(kept)
    assert kept.count() < raw.count()
    assert kept.exceptAll(raw).isEmpty()
    assert _same(refine.silver(before), refine.silver(after))
    assert _same(history.change_feed(before), history.change_feed(after))
    assert _same(archive.compact(kept), kept)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_withdrawn_articles_match_a_pair_by_pair_check(spark, folder):
    data = sf_dir(folder)
    searches = read_input(spark, data, "searches")
    successes = P.last_success(read_input(spark, data, "search_pages")).cache()
    current = read_input(spark, data, "prior_silver")
    got = Counter(tuple(r) for r in withdrawn(current, searches, successes).collect())

    pages = defaultdict(dict)
    for r in successes.collect():
        pages[r.search_id][r.page] = r
    dates = {r.search_id: r for r in P.lookback_window(searches).collect()}
    returned, covering = defaultdict(list), []
    for s in searches.collect():
        first = pages[s.search_id].get(1)
        if not first or not first.is_json or first.status != "ok":
            continue
        wanted = [pages[s.search_id].get(n) for n in range(1, max(first.pages, 1) + 1)]
        if not all(p and p.is_json for p in wanted):
            continue
        for item in (i for p in wanted if p.status == "ok" for i in p.results or []):
            if item:
                returned[item.id].append(s.requested_at)
        if all(p.status == "ok" for p in wanted):
            covering.append((s.term.strip().lower(), dates[s.search_id], s.requested_at))
    expected = Counter()
    for a in current.withColumn("day", utc_day("published_at")).filter("id <> ''").collect():
        seen = max([a["_ingested_at_utc"], *returned[a.id]])
        term = a["_search_term"] and a["_search_term"].strip().lower()
        missed = [t for q, d, t in covering if q == term and d.valid and d.from_date <= a.day <= d.to_date and t > seen]
        if missed:
            expected[a.id, seen, min(missed), len(missed)] += 1
    assert got == expected and expected


def test_removed_articles_leave_every_table(spark):
    data = sf_dir("odd")
    gone = refreshes.remove_withdrawn(spark, data).select("id")
    root = lasting.table_root(spark, data)
    silver = refresh.current_silver(spark, root)
    content = spark.read.parquet(lasting.current_version(spark, f"{root}/tb_content"))
    prior = read_input(spark, data, "prior_silver")
    assert silver.count() == prior.count() - gone.count()
    assert silver.join(gone, "id").isEmpty() and content.join(gone, "id").isEmpty()
