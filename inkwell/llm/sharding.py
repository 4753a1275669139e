"""Placement of documents in shards by a weighted hash tree.

The tree has regions, racks and shards. A document descends from the top: at
each level every child draws a number from a hash of the document's key and
the child's name, scaled by the child's weight (the weights of its shards
added up), and the smallest draw wins. A draw depends on nothing but the key,
the name and the weight of its own child, so when a weight changes, documents
move only into or out of that child's subtree.

A layout grows by whole regions: added shards get a region of their own, so
the draws of all others stay as they are and the new shards only take
documents, never shuffle them between old shards.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.numbering import with_slots
from inkwell.llm.tables import read_corpus

SHARDS = 24
#: Bytes of framing that each stored document takes beside its text.
FRAME_BYTES = 8


@dataclass(frozen=True)
class Shard:
    """A place for documents: its number, where it stands, and its share of the documents."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_layout(shards: int, per_rack: int = 4, racks: int = 2) -> list[Shard]:
    """Shards 0 to n-1 of weight 1, filling racks and regions in order."""
    rack = [i // per_rack for i in range(shards)]
    return [Shard(i, f"region-{r // racks}", f"rack-{r % racks}") for i, r in enumerate(rack)]


def grown(layout: Sequence[Shard], more: int = 1, weight: float = 1.0) -> list[Shard]:
    """The layout with `more` shards in a region of their own."""
    start = max(s.number for s in layout) + 1
    region = f"added-{start}"
    return [*layout, *(Shard(start + i, region, "rack-0", weight) for i in range(more))]


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw of rate `weight`: the smallest of several falls on each in proportion to its weight."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11)
    return -F.log((bits + 0.5) / float(1 << 53)) / F.lit(weight)


def _descend(key: Column, shards: Sequence[Shard], levels: Sequence[Callable[[Shard], str]], path: str = "") -> Column:
    if not levels:
        return F.lit(shards[0].number)
    children: dict[str, list[Shard]] = {}
    for shard in shards:
        children.setdefault(levels[0](shard), []).append(shard)
    names = {f"{path}/{name}": below for name, below in children.items()}
    if len(names) == 1:
        (name, below), *_ = names.items()
        return _descend(key, below, levels[1:], name)
    draws = [
        F.struct(_draw(key, name, sum(s.weight for s in below)).alias("draw"), F.lit(i).alias("child"))
        for i, (name, below) in enumerate(names.items())
    ]
    winner = F.least(*draws)["child"]
    inside = [_descend(key, below, levels[1:], name) for name, below in names.items()]
    return F.element_at(F.array(*inside), winner + 1) if len(levels) == 1 else _choose(winner, inside)


def _choose(winner: Column, inside: Sequence[Column]) -> Column:
    """Only the winning child's subtree is drawn in."""
    chosen = F.when(winner == 0, inside[0])
    for i, column in enumerate(inside[1:], 1):
        chosen = chosen.when(winner == i, column)
    return chosen


def shard_of(key: Column, layout: Sequence[Shard]) -> Column:
    """The number of the shard that holds the key. A null key is a key like any other."""
    weighted = [s for s in layout if s.weight > 0]
    if not weighted:
        raise ValueError("a layout needs a shard of positive weight")
    return _descend(key, weighted, [lambda s: s.region, lambda s: s.rack, lambda s: str(s.number)])


def place_documents(docs: DataFrame, layout: Sequence[Shard], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id`, `size`, `text_crc32`, `shard` and `slot` (0 to n-1 within the shard) of every document.

    Null texts count as empty. Repeated rows each get a slot; an id's shard
    depends on the id and the layout alone.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(body) + F.lit(FRAME_BYTES)).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        shard_of(F.col(doc_id), layout).alias("shard"),
    )
    return with_slots(rows, "shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents placed in 24 equal shards, and where each would be with one shard more."""
    layout = even_layout(SHARDS)
    placed = place_documents(read_corpus(spark, data_dir, "documents"), layout)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), grown(layout)).alias("grown_shard"),
    )
