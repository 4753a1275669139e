"""Grouping of keys and articles that probably denote the same thing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.text import normalize_title, normalize_term, strip_space
from inkwell.operators.graph import connected_components

# Node names carry a rank prefix so that members (rank 0) always sort before
# hub nodes (rank 1) and a component is named after its smallest member.
MEMBER, HUB = "0", "1"


def _named(components: DataFrame) -> DataFrame:
    members = components.filter(F.col("node").startswith(MEMBER))
    sized = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sized, "component").select(
        F.expr("substring(node, 2)").alias("node"), F.expr("substring(component, 2)").alias("component"), "size"
    )


def label_components(dim_section: DataFrame, dim_pillar: DataFrame) -> DataFrame:
    """Section and pillar keys linked through shared normalised labels; one row per key node."""
    parts = []
    for prefix, key, label, dim in (
        ("section:", "section_id", "section_name", dim_section),
        ("pillar:", "pillar_id", "pillar_name", dim_pillar),
    ):
        rows = dim.filter(F.col(key).isNotNull()).select(
            F.concat(F.lit(MEMBER + prefix), F.col(key)).alias("src"), normalize_term(label).alias("_label")
        )
        parts.append(rows)
    rows = parts[0].unionByName(parts[1])
    nodes = rows.select(F.col("src").alias("node"))
    edges = rows.filter(F.length("_label") > 0).select("src", F.concat(F.lit(HUB), F.col("_label")).alias("dst"))
    return _named(connected_components(edges, nodes))


def story_clusters(current: DataFrame) -> DataFrame:
    """Articles linked by equal normalised headlines or ids equal after trimming; clusters of two or more."""
    ids = current.select("id", "title")
    by_title = ids.filter(F.col("title").isNotNull()).select(
        F.concat(F.lit(MEMBER), F.col("id")).alias("src"),
        F.concat(F.lit(HUB + "t:"), normalize_title("title")).alias("dst"),
    )
    by_id = ids.select(
        F.concat(F.lit(MEMBER), F.col("id")).alias("src"), F.concat(F.lit(HUB + "i:"), strip_space("id")).alias("dst")
    )
    nodes = ids.select(F.concat(F.lit(MEMBER), F.col("id")).alias("node"))
    named = _named(connected_components(by_title.unionByName(by_id), nodes))
    return named.filter(F.col("size") >= 2).select(
        F.col("node").alias("id"), F.col("component").alias("cluster"), "size"
    )
