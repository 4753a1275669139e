"""Term precision on hand-made sightings: normalisation, null headlines, any-sighting matches."""

from __future__ import annotations

from inkwell.operators.analytics import term_precision


def test_term_precision_counts_each_article_once(spark):
    # Invented ids, terms and headlines.
    rows = [
        ("a1", " São Paulo ", "Rain floods  SÃO   PAULO streets"),
        ("a1", "são paulo", "Rain floods streets"),
        ("a2", "São Paulo", "Traffic report"),
        ("a2", "São Paulo", "Traffic report from são paulo"),
        ("a3", "são paulo", None),
        ("a3", "climate", "Climate talks stall"),
        ("", "climate", "climate"),
        ("a4", "climate", "Weather"),
    ]
    df = spark.createDataFrame(rows, "id STRING, _search_term STRING, title STRING")
    got = {r.term: (r.articles, r.matching, r.precision) for r in term_precision(df).collect()}
    assert got == {"são paulo": (3, 2, 2 / 3), "climate": (2, 1, 0.5)}
