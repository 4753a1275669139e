"""The order of search terms in which each adds the most articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.text import normalize_term
from inkwell.operators.refine import non_empty


def search_term_order(bronze: DataFrame) -> DataFrame:
    """Ranks the terms: `rank`, `term`, its `articles`, the `new_articles` that no earlier term has, and the share `covered`.

    Ties go to the smallest term. Articles found by the same terms are counted
    together once; each further rank only adds up those sets again. The
    session holds one row per term, which is the result.
    """
    spark = bronze.sparkSession
    pairs = non_empty(bronze, "id").select("id", normalize_term("_search_term").alias("term"))
    sets = pairs.groupBy("id").agg(F.collect_set("term").alias("terms"))
    sets = sets.groupBy(F.array_sort("terms").alias("terms")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    per_term = sets.select(F.explode("terms").alias("term"), "n").groupBy("term").agg(F.sum("n").alias("articles")).checkpoint()

    total = sets.agg(F.sum("n").alias("n")).first().n
    order, left, found = [], sets, 0
    while best := left.select(F.explode("terms").alias("term"), "n").groupBy("term").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "term").first():
        found += best.n
        order.append((len(order) + 1, best.term, best.n, found / total))
        left = sets.filter(~F.arrays_overlap("terms", F.array(*(F.lit(term) for _, term, _, _ in order))))
    ranked = {term for _, term, _, _ in order}
    rest = sorted(r.term for r in per_term.select("term").collect() if r.term not in ranked)
    order += [(rank, term, 0, 1.0) for rank, term in enumerate(rest, len(order) + 1)]
    ranks = spark.createDataFrame(order, "rank INT, term STRING, new_articles LONG, covered DOUBLE")
    return ranks.join(per_term, "term").select("rank", "term", "articles", "new_articles", "covered")
