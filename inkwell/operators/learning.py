"""Learned summaries of the current articles.

Models train on distributed DataFrames: features are hashed or counted from
headline words, and only model parameters, never article rows, are gathered in
one place.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions.instants import utc_day
from inkwell.functions.text import words
from inkwell.operators.topics import learn_topics, texts_by_topic
from inkwell.plans.storage import new_workspace, stored

FEATURES = 1 << 16


def with_tokens(df: DataFrame) -> DataFrame:
    """Adds `tokens`, the lower-cased headline words (an empty array for a null title)."""
    return df.withColumn("tokens", F.coalesce(words("title"), F.array().cast("array<string>")))


def section_classifier(silver: DataFrame, cutoff: dt.date) -> DataFrame:
    """Predicts the section of articles published on or after `cutoff` from their headline alone.

    Multinomial naive Bayes over TF-IDF of headline words, trained on the
    articles published before `cutoff` that carry a section. Predictions are
    always sections seen in training.
    """
    titled = with_tokens(silver.filter(F.col("title").isNotNull())).withColumn("_day", utc_day("published_at"))
    train = titled.filter((F.col("_day") < F.lit(cutoff)) & F.col("section_id").isNotNull())
    score = titled.filter(F.col("_day") >= F.lit(cutoff))
    indexer = StringIndexer(inputCol="section_id", outputCol="label", handleInvalid="skip")
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=FEATURES),
            IDF(inputCol="tf", outputCol="features"),
            indexer,
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.5, modelType="multinomial"),
        ]
    )
    model = pipeline.fit(train)
    labels = model.stages[2].labels
    back = IndexToString(inputCol="prediction", outputCol="predicted_section", labels=labels)
    # The indexer stage only matters for training; scoring rows may carry unseen sections.
    scoring = PipelineModel(stages=[model.stages[0], model.stages[1], model.stages[3], back])
    return scoring.transform(score).select("id", "predicted_section")


def forecast_days(series: DataFrame, train_from: dt.date, train_to: dt.date, start: dt.date, days: int,
                  window_days: int = 91) -> DataFrame:
    """Forecasts a daily series by the median of its last `window_days` training days.

    Under absolute error the best constant forecast is the median, and a
    quarter-year window halves the variance of the usual four-week mean while
    shrugging off single-day spikes. Only training days are used.
    """
    day, value = "published_day", "qtd_news"
    train = series.filter(F.col(day).between(F.lit(train_from), F.lit(train_to)))
    recent = train.filter(F.col(day) > F.date_sub(F.lit(train_to), window_days))
    level = recent.select(F.median(value)).scalar()
    horizon = series.sparkSession.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(day))
    forecast = F.greatest(F.lit(0.0), F.coalesce(level.cast("double"), F.lit(0.0)))
    return horizon.select(day, forecast.alias("forecast"))


#: Words are hashed to so many buckets: none is left out, and the model's size stays bounded.
WORD_BUCKETS = 1 << 16


def _word_bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_BUCKETS)).cast("int")


def title_topics(silver: DataFrame, k: int = 8, top_words: int = 8, passes: int = 20, seed: int = 7) -> DataFrame:
    """Topics of the current headlines: top words per topic and the articles it dominates (LDA)."""
    spark = silver.sparkSession
    tokens = with_tokens(silver.filter(F.col("title").isNotNull()).select("title")).filter(F.size("tokens") > 0)
    tokens = tokens.select("tokens", F.transform("tokens", _word_bucket).alias("buckets"))
    # Headlines of equal length are compared with the topics together.
    tokens = stored(tokens.sortWithinPartitions(F.size("tokens")), new_workspace(spark, "topics"))
    # At most one entry per bucket; a bucket is named by its most frequent word.
    uses = tokens.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    names = uses.groupBy(_word_bucket(F.col("word")).alias("bucket")).agg(F.max_by("word", F.struct("n", "word")).alias("word"))
    vocabulary = sorted(names.collect())
    columns = "topic int, top_words array<string>, weights array<double>, articles long"
    if not vocabulary:
        return spark.createDataFrame([], columns)
    texts = tokens.select("buckets")
    model = learn_topics(texts, np.array([row.bucket for row in vocabulary], np.int32), k, passes, seed)
    articles = dict(texts_by_topic(texts, model).collect())
    rows = []
    for topic, weights in enumerate(model.words / model.words.sum(axis=1, keepdims=True)):
        top = np.argsort(-weights, kind="stable")[:top_words]
        rows.append((topic, [vocabulary[i].word for i in top], weights[top].tolist(), articles[topic]))
    return spark.createDataFrame(rows, columns)
