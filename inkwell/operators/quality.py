"""Declared data rules over tables, evaluated as ordinary aggregations.

A rule returns its violating rows (empty means pass); `report` turns a set of
rules into one (table_name, rule, violations, passed) row each. Each table is
scanned once for all its row rules; each key rule is one partial aggregate.

Row rules of a table that is being written need no scan at all: `counting` has
Spark count their violations as the rows pass on their way to storage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def null_condition(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a null in any listed column."""
    return df.filter(null_condition(columns))


def unique_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their counts; nulls form one value."""
    return df.groupBy(*columns).count().filter(F.col("count") > 1)


def row_condition(df: DataFrame, condition: str) -> DataFrame:
    """Rows for which a SQL predicate is false; a null result passes."""
    return df.filter(~F.coalesce(F.expr(condition), F.lit(True)))


@dataclass(frozen=True)
class Rule:
    """One declared rule: kind is 'non_null', 'unique_key' or 'row_condition'."""

    table: str
    kind: str
    args: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"{self.kind}({','.join(self.args)})"


# The eight rules declared on the derived article tables.
ARTICLE_RULES = (
    Rule("tb_silver", "non_null", ("id", "published_at")),
    Rule("tb_silver", "unique_key", ("id",)),
    Rule("tb_news_qty", "unique_key", ("published_day",)),
    Rule("tb_news_qty", "row_condition", ("qtd_news > 0",)),
    Rule("tb_dim_section", "unique_key", ("section_id",)),
    Rule("tb_dim_section", "non_null", ("section_id",)),
    Rule("tb_dim_pillar", "unique_key", ("pillar_id",)),
    Rule("tb_dim_pillar", "non_null", ("pillar_id",)),
)


def _violations(rule: Rule) -> Column:
    """The number of rows that break a row rule."""
    broken = null_condition(rule.args) if rule.kind == "non_null" else ~F.coalesce(F.expr(rule.args[0]), F.lit(True))
    return F.count_if(broken).alias(rule.name)


def _row_rule_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """All row rules of one table in a single pass."""
    wide = df.agg(*map(_violations, rules))
    stacked = [
        F.struct(F.lit(r.table).alias("table_name"), F.lit(r.name).alias("rule"), F.col(f"`{r.name}`").alias("violations"))
        for r in rules
    ]
    return wide.select(F.explode(F.array(*stacked)).alias("r")).select("r.*")


@contextmanager
def counting(
    table: str, counted: dict[Rule, int] | None, rules: Sequence[Rule] = ARTICLE_RULES
) -> Iterator[Callable[[DataFrame], DataFrame] | None]:
    """Gives a function to put around the rows of `table` as they are written; adds the row rules' violations to `counted`.

    The function must be the last step before the write, behind every shuffle:
    there each row counts once, even if a task runs again.
    """
    row_rules = [r for r in rules if r.table == table and r.kind != "unique_key"]
    if counted is None or not row_rules:
        yield None
        return
    seen = Observation()
    yield lambda df: df.observe(seen, *map(_violations, row_rules))
    counted.update({r: seen.get.get(r.name, 0) for r in row_rules})


def _key_rule_count(df: DataFrame, rule: Rule) -> DataFrame:
    dups = unique_key(df, rule.args).agg(F.count(F.lit(1)).alias("violations"))
    return dups.select(F.lit(rule.table).alias("table_name"), F.lit(rule.name).alias("rule"), "violations")


def report(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule] = ARTICLE_RULES, counted: Mapping[Rule, int] | None = None
) -> DataFrame:
    """One row per rule, in declaration order: violations and whether it passed.

    Violations in `counted` are taken as they are; the other rules are evaluated.
    """
    counted = counted or {}
    parts = []
    order = {r.name + "@" + r.table: i for i, r in enumerate(rules)}
    for table in dict.fromkeys(r.table for r in rules):
        df = tables[table]
        known = [(r.table, r.name, counted[r]) for r in rules if r.table == table and r in counted]
        if known:
            parts.append(df.sparkSession.createDataFrame(known, "table_name STRING, rule STRING, violations LONG"))
        row_rules = [r for r in rules if r.table == table and r.kind != "unique_key" and r not in counted]
        if row_rules:
            parts.append(_row_rule_counts(df, row_rules))
        for r in rules:
            if r.table == table and r.kind == "unique_key":
                parts.append(_key_rule_count(df, r))
    unioned = reduce(DataFrame.unionByName, parts)
    ordinal = F.create_map(*[x for k, i in order.items() for x in (F.lit(k), F.lit(i))])
    return (
        unioned.withColumn("passed", F.col("violations") == 0)
        .withColumn("_ord", ordinal[F.concat(F.col("rule"), F.lit("@"), F.col("table_name"))])
        .orderBy("_ord")
        .drop("_ord")
    )


def failed_rules(report_df: DataFrame) -> list[str]:
    """Names of failed rules; the report has one row per rule, so this is bounded."""
    return [f"{r.table_name}.{r.rule}" for r in report_df.filter(~F.col("passed")).collect()]


class QualityFailure(RuntimeError):
    """Raised after writing when declared rules failed."""

    def __init__(self, failed: list[str]):
        super().__init__(f"data rules failed: {', '.join(failed)}")
        self.failed = failed
