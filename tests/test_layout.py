"""Files of the tiled layout: whole copies, few files for one value of either column, hot and missing values."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest

from conftest import sf_dir
from inkwell.jobs.articles import clustered_content, tables
from inkwell.operators.layout import write_tiled
from inkwell.plans.lasting import current_version, table_root
from inkwell.plans.storage import new_workspace, read_table
from inkwell.schemas import CONTENT


def read_share(ranges, values) -> float:
    """The share of all rows in files whose range covers a value, averaged over the values. Ranges are (rows, low, high)."""
    needed = [sum(n for n, low, high in ranges if low is not None and low <= v <= high) for v in values]
    return sum(needed) / len(needed) / sum(n for n, _, _ in ranges)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_the_copy_is_whole_and_readers_skip_most_of_it(spark, folder):
    data = sf_dir(folder)
    files = clustered_content(spark, data).collect()
    content = tables(spark, data).content
    copy = read_table(spark, current_version(spark, f"{table_root(spark, data)}/tb_content_clustered"), CONTENT)
    assert copy.exceptAll(content).count() == content.exceptAll(copy).count() == 0
    rows = content.select("published_day", "section_id").collect()
    assert sum(f.rows for f in files) == len(rows) and len(files) <= 64
    days, sections = ({r[i] for r in rows} - {None} for i in (0, 1))
    if len(rows) >= 1000 and min(len(days), len(sections)) >= 10:
        assert read_share([(f.rows, f.first_day, f.last_day) for f in files], days) < 0.4
        assert read_share([(f.rows, f.first_section, f.last_section) for f in files], sections) < 0.4


def test_a_hot_value_fills_many_files_of_equal_size(spark):
    path = new_workspace(spark, "layout-test")
    # A third of the rows share one pair, a tenth have no second value.
    a = "IF(id % 3 = 0, 7, id % 20)"
    b = "IF(id % 3 = 0, 'hot', IF(id % 10 = 1, NULL, CONCAT('s', id * 7 % 31)))"
    df = spark.range(60_000).selectExpr("id", f"{a} AS a", f"{b} AS b")
    write_tiled(df, path, "a", "b", spread_by="id", file_rows=1_000)
    copy = spark.read.parquet(path)
    assert copy.exceptAll(df).count() == 0 and copy.count() == 60_000
    footers = [pq.read_metadata(f) for f in glob.glob(f"{path}/*.parquet")]
    assert len(footers) == 60 and max(f.num_rows for f in footers) < 1_300
    stats = [(f.num_rows, *(f.row_group(0).column(c).statistics for c in (1, 2))) for f in footers]
    assert read_share([(n, s.min, s.max) for n, s, _ in stats], range(20)) < 0.3
    assert read_share([(n, s.min, s.max) for n, _, s in stats if s.has_min_max], [f"s{i}" for i in range(31)]) < 0.4


def test_an_empty_table_gives_an_empty_copy(spark):
    path = new_workspace(spark, "layout-test")
    write_tiled(spark.createDataFrame([], CONTENT), path, "published_day", "section_id", spread_by="id")
    assert read_table(spark, path, CONTENT).count() == 0
