"""Raw landings to typed bronze, and bronze to current-state silver.

Bronze is a narrow, shuffle-free transformation of the scan. Silver keeps the
newest row of each key with an aggregate rather than a ranked window: the
aggregate combines rows map-side before the shuffle, so an article sighted by
every run (a live blog can hold a large share of all rows) costs one row per
map task in the exchange instead of landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions.instants import parse_instant
from inkwell.schemas import ARTICLE_COLUMNS

TIMESTAMP_COLUMNS = ("published_at", "_ingested_at_utc")
# Order of the tie-break among rows of one id sharing the newest stamp: the
# remaining columns in output order.
TIE_BREAK = [c for c in ARTICLE_COLUMNS if c not in ("id", "_ingested_at_utc")]
# The whole order of an id's rows: silver keeps the last.
RANK_COLUMNS = ["_ingested_at_utc", *TIE_BREAK]


def safe_cast(raw: DataFrame, columns: Sequence[str] = TIMESTAMP_COLUMNS) -> DataFrame:
    """Casts instant texts to TIMESTAMP, giving null for anything not strictly ISO."""
    return raw.withColumns({c: parse_instant(c) for c in columns})


def validity_rules() -> dict[str, Column]:
    """The bronze gate over a raw row, one broken-rule flag per rule, in report order."""
    return {
        "null_id": F.col("id").isNull(),
        "bad_published_at": parse_instant("published_at").isNull(),
        "bad_ingested_at": parse_instant("_ingested_at_utc").isNull(),
        "null_is_hosted": F.col("is_hosted").isNull(),
    }


def require(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keeps rows where every listed column is non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def bronze(raw: DataFrame) -> DataFrame:
    """Every valid sighting, typed, in the 14 article columns.

    Valid means a non-null id (empty and blank ids pass), strict ISO instants
    in both time columns, and a non-null hosted flag. Nothing else is touched.
    """
    typed = safe_cast(raw)
    return require(typed, ["id", "published_at", "_ingested_at_utc", "is_hosted"]).select(*ARTICLE_COLUMNS)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], tie_breakers: Sequence[str] | None = None
) -> DataFrame:
    """The greatest row of each key by `order_by`, then `tie_breakers`, compared ascending.

    Null sorts below any value and strings compare by code point, so rows tied
    on every column collapse to one. Output keeps the input's column order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    tie_breakers = list(tie_breakers) if tie_breakers is not None else [c for c in rest if c not in order_by]
    carried = [c for c in rest if c not in order_by and c not in tie_breakers]
    ranked = F.struct(*[F.col(c) for c in list(order_by) + tie_breakers + carried])
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def silver(bronze_df: DataFrame) -> DataFrame:
    """Current state: the newest valid sighting of each id, one row per id."""
    return latest_per_key(bronze_df.select(*ARTICLE_COLUMNS), ["id"], ["_ingested_at_utc"], TIE_BREAK)


def rank_key(prefix: str = "") -> Column:
    """Struct ordering article rows the way silver does: stamp, then the tie-break."""
    return F.struct(*[F.col(prefix + c) for c in RANK_COLUMNS])


def non_empty(df: DataFrame, column: str) -> DataFrame:
    """Drops null and empty strings; white space counts as content."""
    return df.filter(F.length(column) > 0)


def select_except(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """All columns but the named ones, in order; unknown names are an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot exclude unknown columns {missing}")
    return df.select(*[c for c in df.columns if c not in columns])


def high_water_mark(df: DataFrame, column: str = "_ingested_at_utc") -> DataFrame:
    """One row holding the newest value of a column (null when the table is empty) and the row count."""
    return df.agg(F.max(column).alias("mark"), F.count(F.lit(1)).alias("rows"))


def newer_than(df: DataFrame, marks: DataFrame, column: str = "_ingested_at_utc") -> DataFrame:
    """Rows strictly newer than the newest `column` of `marks`; no mark keeps every row.

    The mark is planned as an uncorrelated scalar subquery, computed once and
    compared inside the scan's filter; no join is involved.
    """
    mark = marks.select(F.max(column)).scalar()
    return df.filter(F.coalesce(F.col(column) > mark, F.lit(True)))
