"""Document quality by a factorisation machine.

A document is a sparse vector of hashed words, statistics of its structure and
its length. The machine weighs every feature and, through a short vector per
feature, every pair of features. The pairs' sum equals half the difference
between the square of the summed vectors and the sum of their squares, so
scoring takes time linear in the document's features. Spark's own learner fits
it; scoring is a plain projection over the corpus.

Labels only ever teach: language, source, ids and labels are no features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.tables import read_corpus

HASHED_WORDS = 1 << 12
FACTORS = 4
STATISTICS = 10
ROUNDS = 40
#: At most about so many labelled documents are read to fit the machine, chosen by a hash of the id.
SAMPLE_LABELS = 20_000
#: Documents of at least this score are kept.
GOOD = 0.7


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(part / F.greatest(whole, F.lit(1)), F.lit(0.0))


def structure(text: Column, words: Column, lines: Column) -> Column:
    """Statistics of a text's form, each about 0 to 1."""
    size, n = F.length(text), F.size(words)

    def share_of(pattern: str) -> Column:
        return _share(size - F.length(F.regexp_replace(text, pattern, "")), size)

    return F.array(
        F.least(F.log1p(size) / 12, F.lit(1.0)),
        F.least(F.log1p(n) / 10, F.lit(1.0)),
        share_of(r"[A-Z]+"),
        share_of(r"[0-9]+"),
        share_of(r"[^\w\s]+"),
        share_of(r"\s+"),
        _share(F.size(F.array_distinct(words)), n),
        _share(F.size(F.array_distinct(lines)), F.size(lines)),
        F.least(_share(size, n) / 20, F.lit(1.0)),
        (size == 0).cast("double"),
    )


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the vector column `features`. A null text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.withColumn("_body", body)
    rows = rows.withColumns({"_words": F.split(F.trim(F.lower("_body")), r"\s+"), "_lines": F.split("_body", "\n")})
    rows = rows.withColumn("_form", array_to_vector(structure(F.col("_body"), F.col("_words"), F.col("_lines"))))
    rows = HashingTF(numFeatures=HASHED_WORDS, inputCol="_words", outputCol="_counts").transform(rows)
    rows = Normalizer(inputCol="_counts", outputCol="_hashed").transform(rows)
    rows = VectorSizeHint(inputCol="_form", size=STATISTICS, handleInvalid="optimistic").transform(rows)
    rows = VectorAssembler(inputCols=["_hashed", "_form"], outputCol="features").transform(rows)
    return rows.drop("_body", "_words", "_lines", "_form", "_counts", "_hashed")


@dataclass(frozen=True)
class QualityModel:
    """A fitted machine, or the share of good labels where they don't differ."""

    machine: FMClassificationModel | None
    share: float

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Adds `score`, 0 to 1, higher for better documents. Empty and null texts are scored too."""
        if self.machine is None:
            return docs.withColumn("score", F.lit(self.share))
        scored = self.machine.transform(with_features(docs, text))
        return scored.select(*(f"`{c}`" for c in docs.columns), vector_to_array("probability")[1].alias("score"))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_LABELS) -> QualityModel:
    """Fits the machine to `docs` (`doc_id`, `text`) whose `labels` (`doc_id`, `quality`) are 0 or 1.

    Of repeated ids in `labels` the lowest mark counts. Without labels every score is 0.5.
    """
    marks = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"))
    step = max(1, -(-marks.count() // sample))
    marks = marks.filter(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0)
    known = with_features(docs.select("doc_id", "text").join(marks, "doc_id")).select("features", F.col("label").cast("double"))
    known = known.checkpoint()
    n, good = known.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not n or good in (0, n):
        return QualityModel(None, float(good / n) if n else 0.5)
    learner = FMClassifier(factorSize=FACTORS, maxIter=ROUNDS, stepSize=0.1, regParam=1e-4, initStd=0.01, seed=1)
    return QualityModel(learner.fit(known), good / n)


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text", least: float = GOOD) -> DataFrame:
    """The documents of at least `least` score, columns as they are."""
    named = docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("row"), F.col(text).alias("text"))
    return model.score(named).filter(F.col("score") >= least).select("row.*")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from learning: every fourth id by its CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def corpus_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """The machine fitted to the corpus's own labels, those held out aside."""
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    return learn_quality(read_corpus(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score, whether it is good enough, and whether its label was held out."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    scored = corpus_model(spark, data_dir).score(docs)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
