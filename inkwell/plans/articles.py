"""The article tables as one lazily built family: raw -> bronze -> silver -> gold.

`ArticleTables` builds each table from the one before it in a single logical
plan, so a query that needs only daily counts never materialises bronze.
`materialize` stores silver once and rebuilds its four consumers from the
stored copy, which cuts the lineage and keeps the silver shuffle from being
recomputed per consumer.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame

from inkwell.operators import marts, quality, refine
from inkwell.operators.layout import write_tiled
from inkwell.operators.quality import Rule, counting
from inkwell.operators.refine import non_empty
from inkwell.plans import storage
from inkwell.plans.lasting import next_version
from inkwell.schemas import ARTICLE, CONTENT, DAILY_COUNTS, DIM_PILLAR, DIM_SECTION


@dataclass
class ArticleTables:
    raw: DataFrame | None
    silver_override: DataFrame | None = field(default=None)
    #: Violations of row rules that were counted while the tables were written.
    counted: dict[Rule, int] = field(default_factory=dict)

    @cached_property
    def bronze(self) -> DataFrame:
        return refine.bronze(self.raw)

    @cached_property
    def silver(self) -> DataFrame:
        if self.silver_override is not None:
            return self.silver_override
        return refine.silver(self.bronze)

    @cached_property
    def current(self) -> DataFrame:
        """Silver rows with a non-empty id, the rows every count is made of."""
        return non_empty(self.silver, "id")

    @cached_property
    def daily_counts(self) -> DataFrame:
        return marts.daily_counts(self.silver)

    @cached_property
    def content(self) -> DataFrame:
        return marts.content(self.silver)

    @cached_property
    def dim_section(self) -> DataFrame:
        return marts.dim_section(self.silver)

    @cached_property
    def dim_pillar(self) -> DataFrame:
        return marts.dim_pillar(self.silver)

    def checked(self) -> dict[str, DataFrame]:
        return {
            "tb_silver": self.silver,
            "tb_news_qty": self.daily_counts,
            "tb_dim_section": self.dim_section,
            "tb_dim_pillar": self.dim_pillar,
        }

    def quality_report(self) -> DataFrame:
        return quality.report(self.checked(), counted=self.counted)


# Given a `counted` mapping, the functions below add to it how many of the written rows break each row rule.


def write_bronze(tables: ArticleTables, root: str) -> DataFrame:
    path = next_version(tables.bronze.sparkSession, f"{root}/tb_bronze")
    return storage.store_by_day(tables.bronze, path, ARTICLE)


def extend_bronze(stored: DataFrame, new: DataFrame, root: str) -> DataFrame:
    """Adds a version with the rows of a stored bronze table and new ones.

    Stored rows lie by day already, so they are copied where they are read and only the new ones are gathered.
    """
    path = next_version(new.sparkSession, f"{root}/tb_bronze")
    kept, added = (marts.with_published_day(rows) for rows in (stored, new))
    added = added.hint("rebalance", "published_day").sortWithinPartitions("published_day", "id")
    kept.unionByName(added).write.partitionBy("published_day").parquet(path)
    return storage.read_by_day(new.sparkSession, path, ARTICLE)


def write_silver(tables: ArticleTables, root: str, counted: dict[Rule, int] | None = None) -> DataFrame:
    path = next_version(tables.silver.sparkSession, f"{root}/tb_silver")
    with counting("tb_silver", counted) as watch:
        return storage.store_by_day(tables.silver, path, ARTICLE, watch=watch)


def write_content(tables: ArticleTables, root: str) -> DataFrame:
    path = next_version(tables.content.sparkSession, f"{root}/tb_content")
    return storage.store_by_day(tables.content, path, CONTENT)


def write_clustered_content(content: DataFrame, root: str) -> DataFrame:
    """Adds a copy of the stored facts whose files readers can skip by day and by section alike."""
    path = next_version(content.sparkSession, f"{root}/tb_content_clustered")
    write_tiled(content, path, "published_day", "section_id", spread_by="id")
    return storage.read_table(content.sparkSession, path, CONTENT)


def write_daily_counts(tables: ArticleTables, root: str, counted: dict[Rule, int] | None = None) -> DataFrame:
    path = next_version(tables.daily_counts.sparkSession, f"{root}/tb_news_qty")
    with counting("tb_news_qty", counted) as watch:
        return storage.store_by_day(tables.daily_counts, path, DAILY_COUNTS, key=None, watch=watch)


def write_dimension(dim: DataFrame, root: str, name: str, counted: dict[Rule, int] | None = None) -> DataFrame:
    """Replaces `dim_section` or `dim_pillar`, sorted by its key."""
    key, schema = {"dim_section": ("section_id", DIM_SECTION), "dim_pillar": ("pillar_id", DIM_PILLAR)}[name]
    path = next_version(dim.sparkSession, f"{root}/tb_{name}")
    with counting(f"tb_{name}", counted) as watch:
        storage.write_table(dim, path, cluster_by=[key], watch=watch)
    return storage.read_table(dim.sparkSession, path, schema)


def write_gold(stored_silver: DataFrame, root: str, counted: dict[Rule, int] | None = None) -> ArticleTables:
    """Replaces the four consumers of a stored silver table; returns them read back, with their rules' counts.

    `counted` holds what was counted as silver was written.
    """
    src = ArticleTables(raw=None, silver_override=stored_silver)
    out = ArticleTables(raw=None, silver_override=stored_silver, counted=dict(counted or {}))
    out.__dict__["daily_counts"] = write_daily_counts(src, root, out.counted)
    out.__dict__["content"] = write_content(src, root)
    out.__dict__["dim_section"] = write_dimension(src.dim_section, root, "dim_section", out.counted)
    out.__dict__["dim_pillar"] = write_dimension(src.dim_pillar, root, "dim_pillar", out.counted)
    return out


def write_report(report: DataFrame, root: str) -> DataFrame:
    """Stores a quality report in the tables' own assertions namespace."""
    path = next_version(report.sparkSession, f"{root}/assertions/quality_report")
    report.coalesce(1).write.parquet(path)
    return report.sparkSession.read.parquet(path)
