"""Reads of the corpus tables, with declared columns so scans prune and missing columns read as null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG",
    "labels": "doc_id LONG, quality INT, toxic INT",
    "embeddings": "vec_id LONG, embedding ARRAY<FLOAT>, label INT",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """`<data_dir>/<name>.parquet` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
