"""Turns raw documents into training batches: keep good texts, drop near copies, mask secrets, pack.

Each stage is a function of (spark, docs, data_dir) that works on all that the
stage before it kept. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkwell.llm.near_copies import drop_near_copies
from inkwell.llm.packing import pack_documents
from inkwell.llm.quality import corpus_model, keep_good
from inkwell.llm.secret_scan import redact_secrets
from inkwell.llm.tables import read_corpus
from inkwell.plans.storage import new_workspace


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, taught by the corpus's labels, finds good."""
    return keep_good(docs, corpus_model(spark, data_dir))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with keys and passwords masked."""
    return redact_secrets(docs)


def batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's tokens and their place in a training batch."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near copies", one_of_each),
    ("secrets", without_secrets),
    ("packing", batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents; each one's result is stored and read back for the next."""
    docs = read_corpus(spark, data_dir, "documents")
    folder = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
