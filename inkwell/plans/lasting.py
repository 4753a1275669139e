"""Tables that outlive their runs: each run adds a numbered version, and one refresh runs at a time.

A table is a folder of versions. A version counts once Spark has marked it as
complete, so a reader finds the old table or the new one, never a part, and a
stopped write is passed over. Older versions stay for readers that still use
them; how long is up to the storage's own retention rules.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from inkwell.plans.storage import shared_dir

COMPLETE = "_SUCCESS"


class RefreshRunning(RuntimeError):
    """Another refresh holds the same tables."""


def table_root(spark: SparkSession, data_dir: str) -> str:
    """The folder of the tables derived from `data_dir`, the same in every run."""
    return f"{shared_dir(spark)}/inkwell/tables-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def _path(spark: SparkSession, path: str):
    """A path and the file system that holds it, by the cluster's own settings."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def entries(spark: SparkSession, folder: str) -> dict[str, int]:
    """Names in a folder with their modification times in milliseconds; none if it doesn't exist."""
    place, files = _path(spark, folder)
    if not files.exists(place):
        return {}
    return {e.getPath().getName(): e.getModificationTime() for e in files.listStatus(place)}


def _versions(spark: SparkSession, table: str) -> list[str]:
    return sorted(name for name in entries(spark, table) if re.fullmatch(r"v\d{8}-[0-9a-f]{8}", name))


def next_version(spark: SparkSession, table: str) -> str:
    """The folder to write a table's next version to."""
    last = int((_versions(spark, table) or ["v00000000"])[-1][1:9])
    return f"{table}/v{last + 1:08d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, table: str) -> str | None:
    """The folder of a table's newest complete version; None before the first."""
    for name in reversed(_versions(spark, table)):
        place, files = _path(spark, f"{table}/{name}/{COMPLETE}")
        if files.exists(place):
            return f"{table}/{name}"
    return None


@contextmanager
def exclusive(spark: SparkSession, root: str, expiry: dt.timedelta = dt.timedelta(hours=6)) -> Iterator[None]:
    """Holds the tables under `root` for one refresh, on the file system that they are on.

    A run claims the next number by creating its file, which only one run can
    do, and adds a second file when it ends. A claim that was never ended (its
    run was killed) stops counting after `expiry`, which must exceed the
    longest refresh.
    """
    folder = f"{root}/_claims"
    found = entries(spark, folder)
    last = max((name[:8] for name in found), default="00000000")
    now = dt.datetime.now(dt.timezone.utc).timestamp() * 1000
    if last in found and f"{last}.ended" not in found and now - found[last] < expiry.total_seconds() * 1000:
        raise RefreshRunning(f"a refresh of {root} is already running")
    claim = f"{folder}/{int(last) + 1:08d}"
    place, files = _path(spark, claim)
    try:
        files.create(place, False).close()
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            raise RefreshRunning(f"a refresh of {root} has just started") from error
        raise
    try:
        yield
    finally:
        ended, _ = _path(spark, f"{claim}.ended")
        files.create(ended, False).close()
