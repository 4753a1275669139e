"""Landing batches into parquet-<date> folders and scanning them back by date range."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from inkwell.schemas import RAW


def _batch(spark, ids):
    rows = [(i, "article", "s", "S", "2026-01-02T10:00:00Z", "t", None, None, True, None, None,
             "2026-01-05T00:00:00+00:00", "r", "q") for i in ids]
    return spark.createDataFrame(rows, RAW)


def test_range_scan_filter_reaches_the_parquet_reader(spark):
    import io
    import contextlib

    from conftest import sf_dir
    from inkwell.jobs import landing_reports

    df = landing_reports.landing_range_scan(spark, sf_dir("sf0.01"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    assert "GreaterThanOrEqual(_landing,parquet-2026-02-01)" in buf.getvalue()
    assert df.filter(F.col("_landing") < "parquet-2026-02-01").count() == 0
