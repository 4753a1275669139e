"""Expected-result SQL (DuckDB dialect) stating what the whole-refresh jobs return."""

from inkwell.jobs.articles_sql import BRONZE_SQL, DAILY_COUNTS_SQL, TIE_ORDER_DESC, utc_day_sql

_ARTICLE_OUT = (
    "id, type, section_id, section_name, pillar_id, pillar_name, title, web_url, api_url, _run_id, "
    "_search_term, timezone('UTC', published_at) AS published_at, is_hosted, "
    "timezone('UTC', _ingested_at_utc) AS _ingested_at_utc"
)

_MERGED = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {TIE_ORDER_DESC}) AS rn FROM (
    SELECT id, type, section_id, section_name, pillar_id, pillar_name, title, web_url, api_url, _run_id,
           _search_term, published_at, is_hosted, _ingested_at_utc FROM prior_silver
    UNION ALL
    SELECT * FROM ({BRONZE_SQL}) b) u
) WHERE rn = 1"""

SILVER_UPSERT_SQL = f"SELECT {_ARTICLE_OUT} FROM ({_MERGED}) m"

UPSERT_DAILY_COUNTS_SQL = f"""
SELECT count(*) AS qtd_news, {utc_day_sql('published_at')} AS published_day
FROM ({_MERGED}) m WHERE length(id) > 0 GROUP BY 2"""

BACKFILL_DAY_RANGE_SQL = f"""
SELECT * FROM ({DAILY_COUNTS_SQL}) d WHERE published_day BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'"""
