"""Declared schemas of every table the article feed reads or writes.

Schemas are always declared, never inferred: inference sorts columns by name,
fails on empty batches and cannot tell a boolean from text that looks like one.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(spec: str) -> StructType:
    """Builds a nullable StructType from 'name TYPE, name TYPE' text."""
    types = {
        "STRING": StringType(),
        "BOOLEAN": BooleanType(),
        "BIGINT": LongType(),
        "INT": IntegerType(),
        "DATE": DateType(),
        "TIMESTAMP": TimestampType(),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


# One sighting of an article by one ingestion run, as landed (all text but the flag).
RAW = _struct(
    "id STRING, type STRING, section_id STRING, section_name STRING, published_at STRING, "
    "title STRING, web_url STRING, api_url STRING, is_hosted BOOLEAN, pillar_id STRING, "
    "pillar_name STRING, _ingested_at_utc STRING, _run_id STRING, _search_term STRING"
)

# The raw record plus the landing folder it was written to.
LANDED = StructType(RAW.fields + [StructField("_landing", StringType(), True)])

# Typed article row shared by bronze and silver, in output order.
ARTICLE = _struct(
    "id STRING, type STRING, section_id STRING, section_name STRING, pillar_id STRING, "
    "pillar_name STRING, title STRING, web_url STRING, api_url STRING, _run_id STRING, "
    "_search_term STRING, published_at TIMESTAMP, is_hosted BOOLEAN, _ingested_at_utc TIMESTAMP"
)
ARTICLE_COLUMNS = [f.name for f in ARTICLE.fields]

CONTENT = _struct(
    "id STRING, type STRING, section_id STRING, pillar_id STRING, title STRING, web_url STRING, "
    "api_url STRING, _search_term STRING, is_hosted BOOLEAN, published_day DATE"
)

DAILY_COUNTS = _struct("qtd_news BIGINT, published_day DATE")
DIM_SECTION = _struct("section_id STRING, section_name STRING")
DIM_PILLAR = _struct("pillar_id STRING, pillar_name STRING")

SEARCHES = StructType(
    [
        StructField("search_id", LongType(), True),
        StructField("term", StringType(), True),
        StructField("from_date", DateType(), True),
        StructField("to_date", DateType(), True),
        StructField("page_size", IntegerType(), True),
        StructField("overlap_days", IntegerType(), True),
        StructField("requested_at", TimestampType(), True),
    ]
)

SEARCH_PAGES = StructType(
    [
        StructField("search_id", LongType(), True),
        StructField("term", StringType(), True),
        StructField("page", IntegerType(), True),
        StructField("page_size", IntegerType(), True),
        StructField("attempt", IntegerType(), True),
        StructField("http_status", IntegerType(), True),
        StructField("fetched_at", TimestampType(), True),
        StructField("body", StringType(), True),
    ]
)

# Fields of one search result item, in the API's spelling, mapped to raw column names.
ITEM_FIELDS = {
    "id": "id",
    "type": "type",
    "sectionId": "section_id",
    "sectionName": "section_name",
    "webPublicationDate": "published_at",
    "webTitle": "title",
    "webUrl": "web_url",
    "apiUrl": "api_url",
    "isHosted": "is_hosted",
    "pillarId": "pillar_id",
    "pillarName": "pillar_name",
}

# The response envelope, narrowed to what is read. Numbers and flags are read as
# text and cast afterwards, since the API sometimes quotes them.
ENVELOPE = StructType(
    [
        StructField(
            "response",
            StructType(
                [
                    StructField("status", StringType(), True),
                    StructField("pages", StringType(), True),
                    StructField(
                        "results",
                        ArrayType(
                            StructType([StructField(k, StringType(), True) for k in ITEM_FIELDS])
                        ),
                        True,
                    ),
                ]
            ),
            True,
        )
    ]
)

# A landed record of a fetched batch, with the page position it came from.
BATCH_RECORD = StructType(
    [
        StructField("search_id", LongType(), True),
        StructField("page", IntegerType(), True),
        StructField("position", IntegerType(), True),
    ]
    + [f for f in RAW.fields]
)

TABLES = {
    "landed_articles": LANDED,
    "prior_silver": ARTICLE,
    "searches": SEARCHES,
    "search_pages": SEARCH_PAGES,
}
