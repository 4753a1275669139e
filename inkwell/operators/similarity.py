"""Near-duplicate headlines by word-set Jaccard similarity, with MinHash banding.

Each headline's word set gets BANDS x ROWS MinHash values, computed with
built-in hash and array functions (JVM side, no Python). Two headlines become
candidates when all ROWS values of some band agree; the chance of that is
1 - (1 - J^ROWS)^BANDS for Jaccard index J: about 0.99999 at J = 0.9 and
about 0.01 at J = 0.3. Candidates are then scored exactly on their word sets,
so no reported pair is below the threshold.

Headlines with the same words are one set here. Signatures, candidates and
scores are worked out once for each distinct set, so a headline repeated
thousands of times fills no bucket; its articles come in only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.text import words

BANDS = 15
ROWS = 6


def _seeded(seed: int):
    """A one-argument hash of a word under `seed` (transform treats a second argument as the index)."""
    return lambda w: F.xxhash64(F.lit(seed), w)


def minhash_signature(word_set, hashes: int):
    """Array of `hashes` MinHash values of a word array (one seeded 64-bit hash each)."""
    return F.array(*[F.array_min(F.transform(word_set, _seeded(i))) for i in range(hashes)])


def jaccard(a, b):
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicates(silver: DataFrame, threshold: float = 0.7, min_words: int = 3) -> DataFrame:
    """Pairs of distinct ids (id_a < id_b) whose headline word sets have Jaccard index >= threshold."""
    titled = silver.select("id", words("title").alias("words")).filter(F.size("words") >= min_words)
    word_set = F.array_sort(F.array_distinct("words"))
    docs = titled.select("id", F.array_join(word_set, " ").alias("headline"))
    sets = docs.select("headline").distinct().withColumn("ws", F.split("headline", " "))
    sig = sets.select("headline", minhash_signature(F.col("ws"), BANDS * ROWS).alias("mh"))
    bands = sig.select(
        "headline",
        F.posexplode(
            F.array(*[F.xxhash64(*[F.col("mh")[b * ROWS + r] for r in range(ROWS)]) for b in range(BANDS)])
        ).alias("band", "bucket"),
    )
    a, b = bands.alias("a"), bands.alias("b")
    pairs = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")))
        .filter(F.col("a.headline") < F.col("b.headline"))
        .select(F.col("a.headline").alias("a"), F.col("b.headline").alias("b"))
        .distinct()
    )
    scored = pairs.withColumn("similarity", jaccard(F.split("a", " "), F.split("b", " "))).filter(F.col("similarity") >= threshold)
    first, second = docs.select(F.col("id").alias("x"), F.col("headline").alias("a")), docs.select(F.col("id").alias("y"), F.col("headline").alias("b"))
    alike = scored.join(first, "a").join(second, "b").select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity")
    same = first.join(second, (F.col("a") == F.col("b")) & (F.col("x") < F.col("y")))
    return alike.unionByName(same.select(F.col("x").alias("id_a"), F.col("y").alias("id_b"), F.lit(1.0).alias("similarity")))
