"""Expected-result SQL (DuckDB dialect) stating what the landing-zone jobs return."""

from inkwell.jobs.articles_sql import BRONZE_SQL, instant_sql
from inkwell.jobs.reports_sql import WS

_VALID = (
    f"(id IS NOT NULL AND {instant_sql('published_at')} IS NOT NULL "
    f"AND {instant_sql('_ingested_at_utc')} IS NOT NULL AND is_hosted IS NOT NULL)"
)

BRONZE_REJECTS_SQL = f"""
SELECT *, list_filter([
    CASE WHEN id IS NULL THEN 'null_id' END,
    CASE WHEN {instant_sql('published_at')} IS NULL THEN 'bad_published_at' END,
    CASE WHEN {instant_sql('_ingested_at_utc')} IS NULL THEN 'bad_ingested_at' END,
    CASE WHEN is_hosted IS NULL THEN 'null_is_hosted' END], lambda x: x IS NOT NULL) AS reasons
FROM landed_articles WHERE NOT {_VALID}"""

LANDING_RANGE_SCAN_SQL = """
SELECT * FROM landed_articles
WHERE TRY_CAST(regexp_extract(_landing, '^parquet-(\\d{4}-\\d{2}-\\d{2})$', 1) AS DATE)
      BETWEEN DATE '2026-02-01' AND DATE '2026-02-07'"""

DUPLICATE_LANDINGS_SQL = """
SELECT _run_id, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS extra_copies
FROM (SELECT *, count(*) AS n FROM landed_articles GROUP BY ALL) g GROUP BY _run_id HAVING sum(n) > count(*)"""


def _profile(column: str, text: bool) -> str:
    empty = f"count(*) FILTER (WHERE length({column}) = 0)" if text else "0"
    blank = (
        f"count(*) FILTER (WHERE length({column}) > 0 AND regexp_full_match({column}, '{WS}+'))" if text else "0"
    )
    return (
        f"SELECT '{column}' AS column_name, count(*) FILTER (WHERE {column} IS NULL) AS null_count, "
        f"CAST({empty} AS BIGINT) AS empty_count, CAST({blank} AS BIGINT) AS blank_count, "
        f"count(DISTINCT {column}) AS distinct_count FROM landed_articles"
    )


_LANDED_COLUMNS = [
    "id", "type", "section_id", "section_name", "published_at", "title", "web_url", "api_url", "is_hosted",
    "pillar_id", "pillar_name", "_ingested_at_utc", "_run_id", "_search_term", "_landing",
]

RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile(c, c != "is_hosted") for c in _LANDED_COLUMNS)

PUBLISHED_AT_FORMATS_SQL = """
WITH c AS (
  SELECT CASE
    WHEN published_at IS NULL THEN 'null'
    WHEN regexp_full_match(published_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z') THEN 'utc_z'
    WHEN regexp_full_match(published_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d+Z') THEN 'utc_z_fraction'
    WHEN regexp_full_match(published_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?[+-]\\d{2}:\\d{2}') THEN 'offset'
    WHEN regexp_full_match(published_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?') THEN 'no_zone'
    WHEN regexp_full_match(published_at, '\\d{4}-\\d{2}-\\d{2}') THEN 'date_only'
    ELSE 'other' END AS format_class
  FROM landed_articles)
SELECT format_class, count(*) AS rows,
       format_class IN ('utc_z', 'utc_z_fraction', 'offset', 'no_zone', 'date_only') AS valid
FROM c GROUP BY 1"""

RUN_SUMMARY_SQL = f"""
SELECT _run_id, min(_search_term) AS search_term, count(*) AS rows, count(*) FILTER (WHERE {_VALID}) AS valid_rows,
  count(DISTINCT id) AS distinct_ids,
  timezone('UTC', min(CASE WHEN {_VALID} THEN {instant_sql('_ingested_at_utc')} END)) AS first_ingested,
  timezone('UTC', max(CASE WHEN {_VALID} THEN {instant_sql('_ingested_at_utc')} END)) AS last_ingested,
  count(DISTINCT _landing) AS landings
FROM landed_articles GROUP BY _run_id"""

RUN_GAPS_SQL = f"""
WITH s AS (SELECT _run_id, min(_ingested_at_utc) AS start FROM ({BRONZE_SQL}) b GROUP BY 1),
sl AS (SELECT DISTINCT epoch_us(start) - (epoch_us(start) % 1800000000) AS slot FROM s),
n AS (SELECT slot, lead(slot) OVER (ORDER BY slot) AS nxt FROM sl)
SELECT timezone('UTC', make_timestamptz(slot)) AS gap_start, timezone('UTC', make_timestamptz(nxt)) AS gap_end,
       CAST((nxt - slot) // 1800000000 - 1 AS BIGINT) AS missed_runs
FROM n WHERE nxt IS NOT NULL AND nxt - slot > 1800000000"""
