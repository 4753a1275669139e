"""Marked stretches of text, found and replaced by SQL functions alone.

Positions count characters (code points) from 0; ends are exclusive. A span is
a struct of `start`, `end`, `value` and `before`, the characters in front of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BEFORE_CHARS = 24
#: Matches handled at once. Appending to one array for all would take time with the square of their number.
TOGETHER = 256
SPAN = "struct<start:int,end:int,value:string,before:string>"


def find_spans(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches of `pattern` in `text`, in order.

    The text between matches tells where each one starts, so the positions are
    running sums of lengths: first of whole pieces of the list of matches, then
    inside each piece. Texts without a match are only searched once.
    """
    none = F.array().cast(f"array<{SPAN}>")
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )

    def step(state: Column, part: Column) -> Column:
        first = state["at"] + F.length(part["gap"])
        end = first + F.coalesce(F.length(part["value"]), F.lit(0))
        before = F.right(part["gap"], F.lit(BEFORE_CHARS))
        span = F.struct(first.alias("start"), end.alias("end"), part["value"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), F.array_append(state["found"], span).alias("found"))

    def length(piece: Column) -> Column:
        return F.aggregate(piece, F.lit(0), lambda n, p: n + F.length(p["gap"]) + F.coalesce(F.length(p["value"]), F.lit(0)))

    def place(state: Column, piece: Column) -> Column:
        begun = F.struct(state["at"].alias("at"), piece.alias("parts"))
        return F.struct((state["at"] + length(piece)).alias("at"), F.array_append(state["pieces"], begun).alias("pieces"))

    nothing = F.array().cast("array<struct<at:int,parts:array<struct<gap:string,value:string>>>>")

    def spans(parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(parts), F.lit(TOGETHER))
        pieces = F.transform(firsts, lambda first: F.slice(parts, first, F.lit(TOGETHER)))
        begun = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), nothing.alias("pieces")), place, lambda s: s["pieces"])
        start = none.alias("found")
        return F.flatten(
            F.transform(begun, lambda p: F.aggregate(p["parts"], F.struct(p["at"].alias("at"), start), step, lambda s: s["found"]))
        )

    # As the only element of an array, the list of matches is computed once, however often it is used.
    found = F.flatten(F.transform(F.array(parts), spans))
    return F.when(text.rlike(pattern), F.filter(found, lambda s: s["value"].isNotNull())).otherwise(none)


def of_kind(spans: Column, kind: str, order: int) -> Column:
    """Spans as (start, order, end, kind), which sort by start and then by the kinds' order."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )


def joined(kinds: Sequence[Column]) -> Column:
    return F.array_sort(F.concat(*kinds))


def listed(spans: Column) -> Column:
    """`kind:start:end` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _up_to(values: Column, most: Column) -> Column:
    """How many of the sorted `values` don't exceed `most`, found by halving."""
    steps = F.lit([1 << k for k in range(30, -1, -1)])

    def step(count: Column, more: Column) -> Column:
        inside = (count + more <= F.size(values)) & (F.get(values, count + more - 1) <= most)
        return F.when(inside, count + more).otherwise(count)

    return F.aggregate(steps, F.lit(0), step)


def edges(spans: Column) -> Column:
    """The sorted starts and ends of spans, for `touches`."""
    starts, ends = F.transform(spans, lambda s: s["start"]), F.transform(spans, lambda s: s["end"])
    return F.struct(F.array_sort(starts).alias("starts"), F.array_sort(ends).alias("ends"))


def touches(span: Column, others: Column) -> Column:
    """Whether a span overlaps any of those whose `edges` are given: more of them start before its end than end before it."""
    return _up_to(others["starts"], span["end"] - 1) > _up_to(others["ends"], span["start"])


def counted(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def redacted(text: Column, spans: Column, mark: str) -> Column:
    """The text with every span, in order of start, replaced by `mark`; overlapping spans are one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        new = span["start"] >= state["at"]
        kept = F.when(new | (state["at"] == 0), F.concat(state["kept"], gap, F.lit(mark))).otherwise(state["kept"])
        return F.struct(F.greatest(span["end"], state["at"]).alias("at"), kept.alias("kept"))

    rest = F.aggregate(
        spans, start, step, lambda s: F.concat(s["kept"], F.substring(text, s["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) > 0, rest).otherwise(text)
