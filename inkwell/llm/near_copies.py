"""Near-duplicate documents: SimHash fingerprints linked at a few differing bits.

Fingerprints are cut into just so few segments that two linked ones must have
a segment that differs in at most one bit. Each segment is indexed once per
bit with that bit blanked out (a deletion variant), so such a pair shares a
variant and meets in an equality join, where the whole distance is checked.

Copies share one fingerprint and are one row from then on. Variants held by
many fingerprints (a large family of near copies) are cut again: members of
such a bucket already agree in the segment, so the bits outside it are split
and indexed in the same way, which keeps the compared groups small without
losing a link.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from inkwell.llm.fingerprints import as_hex, fingerprint_column
from inkwell.llm.tables import read_corpus
from inkwell.operators.graph import connected_components
from inkwell.plans.storage import shared_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints in a bucket from which on the bucket is cut again. Both ways find the same links.
CROWDED = 64


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def _segments(bits: Sequence[int], count: int) -> list[list[int]]:
    """The bit positions in `count` runs of about equal length."""
    edges = [round(i * len(bits) / count) for i in range(count + 1)]
    return [list(bits[a:b]) for a, b in zip(edges, edges[1:], strict=False)]


def _masks(bits: Sequence[int], max_bits: int) -> list[int]:
    """For each of `bits` the mask that keeps the rest of its segment, in segment order."""
    wholes = [(segment, sum(1 << b for b in segment)) for segment in _segments(bits, max_bits // 2 + 1)]
    return [_signed(whole & ~(1 << b)) for segment, whole in wholes for b in segment]


def _within(rows: DataFrame, keys: list[str], max_bits: int) -> DataFrame:
    """Pairs that share all `keys` and differ in at most `max_bits` bits."""
    left = rows.select(*keys, F.col("fingerprint").alias("src"))
    right = rows.select(*keys, F.col("fingerprint").alias("dst"))
    near = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits
    return left.join(right, keys).filter((F.col("src") < F.col("dst")) & near).select("src", "dst")


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """All pairs (src, dst) of the distinct values of `fingerprint` at `max_bits` or fewer differing bits."""
    shared_dir(fingerprints.sparkSession)
    every = list(range(64))
    variants = F.posexplode(F.lit(_masks(every, max_bits))).alias("bit", "mask")
    keyed = fingerprints.select("fingerprint", variants).withColumn("rest", F.col("fingerprint").bitwiseAND(F.col("mask")))
    held = F.count(F.lit(1)).over(Window.partitionBy("bit", "rest"))
    shared = keyed.drop("mask").withColumn("held", held).filter("held > 1").checkpoint()
    pairs = _within(shared.filter(F.col("held") <= crowded), ["bit", "rest"], max_bits)
    for segment in _segments(every, max_bits // 2 + 1):
        full = shared.filter((F.col("held") > crowded) & F.col("bit").isin(segment))
        if full.isEmpty():
            continue
        outside = _masks([b for b in every if b not in segment], max_bits)
        cut = full.select("fingerprint", "bit", "rest", F.posexplode(F.lit(outside)).alias("bit2", "mask2"))
        cut = cut.withColumn("rest2", F.col("fingerprint").bitwiseAND(F.col("mask2")))
        pairs = pairs.unionByName(_within(cut, ["bit", "rest", "bit2", "rest2"], max_bits))
    return pairs.distinct()


def _linked(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Adds `component`, the smallest fingerprint reachable over links, to rows of distinct `fingerprint`."""
    members = connected_components(fingerprint_links(fingerprints, max_bits)).withColumnRenamed("node", "fingerprint")
    return fingerprints.join(members, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def near_copy_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: `doc_id`, `fingerprint` (signed 64 bits) and `component_id`.

    The component is the smallest id reachable over links, the document's own
    included. Null and empty texts have fingerprint 0 and are linked like any
    other; repeated rows stay repeated; null ids never name a component unless
    it has no other.
    """
    shared_dir(docs.sparkSession)
    stored = docs.select(
        F.col(doc_id).alias("doc_id"), fingerprint_column(F.col(text), shingle_words).alias("fingerprint")
    ).checkpoint()
    distinct = stored.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = _linked(distinct, max_bits)
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return stored.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The documents without their near copies: one row of each group stays, that of the smallest id.

    Groups follow from the texts alone. Rows are told apart by id and text
    digest, so null and repeated ids cost no document that has no near copy.
    """
    shared_dir(docs.sparkSession)
    # The whole row is one column, so that its names can't clash with those used here.
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    keyed = docs.select(row, F.col(doc_id).alias("id"), F.md5(F.col(text)).alias("digest"))
    stored = docs.select(
        F.col(doc_id).alias("id"), F.md5(F.col(text)).alias("digest"), fingerprint_column(F.col(text), shingle_words).alias("fingerprint")
    ).checkpoint()
    entry = F.struct(F.col("id").isNull().alias("unnamed"), "id", "digest")  # null ids come last
    firsts = stored.groupBy("fingerprint").agg(F.min(entry).alias("first"))
    chosen = _linked(firsts, max_bits).groupBy("component").agg(F.min("first").alias("first"))
    chosen = chosen.select(F.col("first.id").alias("_id"), F.col("first.digest").alias("_digest"))
    same = F.col("id").eqNullSafe(F.col("_id")) & F.col("digest").eqNullSafe(F.col("_digest"))
    kept = stored.join(chosen, same, "left_semi").groupBy(F.col("id").alias("_id"), F.col("digest").alias("_digest"))
    kept = kept.agg(F.count(F.lit(1)).alias("n")).checkpoint()
    once = keyed.join(kept.filter("n = 1"), same, "left_semi")
    repeated = kept.filter("n > 1")
    if not repeated.isEmpty():
        once = once.unionByName(keyed.join(repeated, same, "left_semi").dropDuplicates(["id", "digest"]))
    return once.select(*(F.col("row")[name].alias(name) for name in docs.columns))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest id of its near-copy group."""
    groups = near_copy_groups(read_corpus(spark, data_dir, "documents"))
    return groups.select("doc_id", as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")
