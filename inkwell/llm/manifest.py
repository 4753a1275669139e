"""A Merkle tree over a dataset, with a proof for every row that it belongs to the tree's root.

Rows are leaves, ordered by id within each group (a language). Every eight
consecutive nodes become one, level by level, until one is left; the groups'
roots form the last levels in the same way.

Proofs grow as the tree does. Leaves are appended to an aligned block, whose
open subtrees carry the partial witness of each leaf below them: the nodes
beside its path so far. When a run of siblings is complete, all witnesses below
it are extended. The roots of the blocks, built in parallel, are then appended
to larger blocks in the same way, and what their witnesses gain holds for all
leaves below.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.numbering import with_slots
from inkwell.llm.tables import read_corpus
from inkwell.plans.storage import new_workspace, stored

RUN = 8
#: Levels that one block adds to the tree.
BLOCK_LEVELS = 4
#: The nodes left and right of a path, one pair a level.
WITNESS = "array<struct<left:string,right:string>>"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Block:
    """An aligned part of a tree that nodes are appended to."""

    def __init__(self, run: int = RUN):
        self.run = run
        self.witnesses: list[list[tuple[str, str]]] = []
        self._open: list[list[tuple[str, range]]] = [[]]

    def append(self, node: str) -> None:
        """Adds the next node, and closes every run that it completes."""
        self._open[0].append((node, range(len(self.witnesses), len(self.witnesses) + 1)))
        self.witnesses.append([])
        level = 0
        while len(self._open[level]) == self.run:
            self._close(level)
            level += 1

    def _close(self, level: int) -> None:
        """Makes one node of the level's open run and extends the witnesses below it."""
        siblings = [node for node, _ in self._open[level]]
        for place, (_, below) in enumerate(self._open[level]):
            beside = "".join(siblings[:place]), "".join(siblings[place + 1 :])
            for leaf in below:
                self.witnesses[leaf].append(beside)
        covered = range(self._open[level][0][1].start, self._open[level][-1][1].stop)
        self._open[level] = []
        if level + 1 == len(self._open):
            self._open.append([])
        self._open[level + 1].append((digest("".join(siblings)), covered))

    def finish(self, levels: int | None = None) -> str:
        """The block's root: the node at `levels`, or else the first that is alone on the highest level."""
        level = 0
        while level != levels:
            if levels is None and len(self._open[level]) == 1 and not any(self._open[level + 1 :]):
                break
            if self._open[level]:
                self._close(level)
            level += 1
        return self._open[level][0][0]


def _built(block: int, nodes: Sequence[str], levels: int, run: int) -> tuple[str, list]:
    """A block's root and its nodes' witnesses.

    Only a tree's last block can lack nodes. If it is also the first one, the
    tree ends at its root; any other is raised to the height of those before.
    """
    tree = Block(run)
    for node in nodes:
        tree.append(node)
    return tree.finish(levels if block else None), tree.witnesses


def _raised(nodes: DataFrame, folder: str, levels: int, run: int) -> tuple[DataFrame, DataFrame]:
    """Builds trees of (`tree`, `place`, `node`) to their roots.

    Returns the roots (`tree`, `node`) and every node's `witness`, by `tree` and `place`.
    """
    width = run**levels
    schema = f"tree string, place long, witness {WITNESS}, root string"

    def build(key: tuple, table: pa.Table) -> pa.Table:
        rows = table.sort_by("place")
        root, witnesses = _built(key[1].as_py(), rows.column("node").to_pylist(), levels, run)
        pairs = [[{"left": left, "right": right} for left, right in w] for w in witnesses]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        columns = [rows.column("tree"), rows.column("place"), pa.array(pairs, kind), pa.array([root] * len(pairs))]
        return pa.table(columns, ["tree", "place", "witness", "root"])

    rounds = []
    while True:
        grouped = nodes.groupBy("tree", F.floor(F.col("place") / width).cast("long").alias("block"))
        rounds.append(stored(grouped.applyInArrow(build, schema), f"{folder}/{len(rounds)}"))
        above = F.floor(F.col("place") / width).cast("long")
        nodes = rounds[-1].filter(F.col("place") % width == 0).select("tree", above.alias("place"), F.col("root").alias("node"))
        if nodes.filter("place > 0").isEmpty():
            break

    def joined(upper: DataFrame, lower: DataFrame) -> DataFrame:
        over = upper.select("tree", F.col("place").alias("_above"), F.col("witness").alias("_more"))
        lower = lower.withColumn("_above", F.floor(F.col("place") / width).cast("long")).join(over, ["tree", "_above"])
        return lower.select("tree", "place", F.concat("witness", "_more").alias("witness"))

    return nodes.select("tree", "node"), reduce(joined, reversed(rounds)).select("tree", "place", "witness")


def leaf(fields: Sequence[Column]) -> Column:
    """The digest of a row: each value's UTF-8 length, a colon and the value; a hyphen for null."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def proven_rows(rows: DataFrame, levels: int = BLOCK_LEVELS, run: int = RUN) -> DataFrame:
    """Proves (`doc_id`, `lang`, `leaf`, `claimed`) against the tree of all leaves.

    `claimed` is the leaf as found now. Adds each row's `subroot` (its
    language's root), the `root`, `proof_sha256` (of all nodes beside its path),
    `folded_root` (from the claimed leaf and those nodes) and `verified`. Null
    ids and languages come first; rows of equal id are ordered by leaf.
    """
    folder = new_workspace(rows.sparkSession, "manifest")
    # A language gets a sign in front, so that none is the empty string; the row number parts equal rows.
    tree = F.coalesce(F.concat(F.lit("+"), "lang"), F.lit(""))
    keyed = rows.select(tree.alias("tree"), "doc_id", "leaf", "claimed", F.monotonically_increasing_id().alias("row"))
    placed = with_slots(keyed.repartitionByRange("tree", "doc_id", "leaf", "row"), "tree", "place").drop("row")
    width = run**levels
    block = F.floor(F.col("place") / width).cast("long").alias("block")
    leaves = stored(placed.withColumn("block", block), f"{folder}/leaves")

    def root_of(key: tuple, table: pa.Table) -> pa.Table:
        root, _ = _built(key[1].as_py(), table.sort_by("place").column("leaf").to_pylist(), levels, run)
        return pa.table([pa.array([key[0].as_py()]), pa.array([key[1].as_py()]), pa.array([root])], ["tree", "place", "node"])

    blocks = leaves.groupBy("tree", "block").applyInArrow(root_of, "tree string, place long, node string")
    subroots, in_tree = _raised(blocks, f"{folder}/blocks", levels, run)
    ordered = with_slots(subroots.select(F.lit("").alias("all"), "tree", "node").repartitionByRange("tree"), "all", "place")
    roots, over_trees = _raised(ordered.select(F.col("all").alias("tree"), "place", "node"), f"{folder}/roots", levels, run)
    top = ordered.select("tree", "place", F.col("node").alias("subroot")).join(
        over_trees.select("place", F.col("witness").alias("last")), "place"
    )
    above = (
        in_tree.join(top.drop("place"), "tree")
        .select("tree", F.col("place").alias("block"), F.concat("witness", "last").alias("witness"), "subroot")
        .crossJoin(F.broadcast(roots.select(F.col("node").alias("root"))))  # one row
    )

    def prove(key: tuple, table: pa.Table, over: pa.Table) -> pa.Table:
        table, shared = table.sort_by("place"), over.to_pylist()[0]
        later = [(pair["left"], pair["right"]) for pair in shared["witness"]]
        _, witnesses = _built(key[1].as_py(), table.column("leaf").to_pylist(), levels, run)
        proofs, folded = [], []
        for node, witness in zip(table.column("claimed").to_pylist(), witnesses, strict=True):
            path = witness + later
            proofs.append(digest("".join([side for pair in path for side in pair])))
            folded.append(reduce(lambda n, pair: digest(pair[0] + n + pair[1]), path, node))
        count = table.num_rows
        columns = [table.column("doc_id"), table.column("leaf"), *(pa.array([shared[c]] * count) for c in ("subroot", "root")),
                   pa.array(proofs), pa.array(folded), pa.array([f == shared["root"] for f in folded])]
        return pa.table(columns, ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return leaves.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(prove, schema)


def audited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs of all documents. In a third of them, chosen by a checksum of the id, the text is found in lower case."""
    docs = read_corpus(spark, data_dir, "documents")
    original = leaf([F.col(name) for name in FIELDS])
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    found = F.when(changed, leaf([*(F.col(name) for name in FIELDS[:-1]), lower])).otherwise(original)
    return proven_rows(docs.select("doc_id", "lang", original.alias("leaf"), found.alias("claimed")))
