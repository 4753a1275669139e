"""Gradient-boosted trees fitted by Spark and scored as a SQL expression.

A fitted ensemble becomes nested conditions over an array of features, so it
can score elements inside an array column without exploding or shuffling rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TREES = 10
DEPTH = 3


def _tree(node, features: Column) -> Column:
    """A fitted tree below `node` as nested conditions."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    left = F.get(features, F.lit(split.featureIndex())) <= float(split.threshold())
    return F.when(left, _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


def fit_margin(rows: DataFrame, features: str = "features", label: str = "label") -> Callable[[Column], Column] | None:
    """Fits trees to rows of an array of doubles and a 0/1 label; returns a function from features to the margin.

    The margin is positive where label 1 is likelier. Rows of a single label give None.
    """
    if rows.select(label).distinct().count() < 2:
        return None
    vectors = rows.select(array_to_vector(F.col(features)).alias("features"), F.col(label).cast("double").alias("label"))
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, cacheNodeIds=False).fit(vectors)
    roots = [(float(w), tree._call_java("rootNode")) for w, tree in zip(model.treeWeights, model.trees, strict=True)]

    def margin(values: Column) -> Column:
        return sum((_tree(root, values) * weight for weight, root in roots), F.lit(0.0))

    return margin
