"""Expected-result SQL (DuckDB dialect) stating what the article jobs return.

Each constant reads the input tables as views under their own names and is
used by the tests as an independent statement of a job's result. The shared
fragments restate the bronze gate and the silver choice in plain SQL.
"""

# Strict ISO instant: yyyy-MM-dd[THH:mm:ss[.fff][Z|+HH:mm]]; no zone means UTC.
_INSTANT = """TRY_CAST(CASE
    WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})') THEN {c}
    WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?') THEN {c} || 'Z'
    WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN {c} || 'T00:00:00Z'
  END AS TIMESTAMPTZ)"""


def instant_sql(column: str) -> str:
    """DuckDB expression parsing a text column as a strict instant (TIMESTAMPTZ or NULL)."""
    return _INSTANT.format(c=column)


def utc_ts_sql(expr: str) -> str:
    return f"timezone('UTC', {expr})"


def utc_day_sql(expr: str) -> str:
    return f"CAST(timezone('UTC', {expr}) AS DATE)"


TYPED_SQL = f"""
SELECT id, type, section_id, section_name, pillar_id, pillar_name, title, web_url, api_url,
       _run_id, _search_term, {instant_sql('published_at')} AS published_at, is_hosted,
       {instant_sql('_ingested_at_utc')} AS _ingested_at_utc, _landing
FROM landed_articles"""

BRONZE_SQL = f"""
SELECT * EXCLUDE (_landing) FROM ({TYPED_SQL}) t
WHERE id IS NOT NULL AND published_at IS NOT NULL AND _ingested_at_utc IS NOT NULL AND is_hosted IS NOT NULL"""

TIE_ORDER_DESC = (
    "_ingested_at_utc DESC, type DESC NULLS LAST, section_id DESC NULLS LAST, section_name DESC NULLS LAST, "
    "pillar_id DESC NULLS LAST, pillar_name DESC NULLS LAST, title DESC NULLS LAST, web_url DESC NULLS LAST, "
    "api_url DESC NULLS LAST, _run_id DESC NULLS LAST, _search_term DESC NULLS LAST, published_at DESC, "
    "is_hosted DESC"
)

SILVER_TZ_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {TIE_ORDER_DESC}) AS rn FROM ({BRONZE_SQL}) b
) WHERE rn = 1"""

_ARTICLE_OUT = (
    "id, type, section_id, section_name, pillar_id, pillar_name, title, web_url, api_url, _run_id, "
    "_search_term, timezone('UTC', published_at) AS published_at, is_hosted, "
    "timezone('UTC', _ingested_at_utc) AS _ingested_at_utc"
)

REFRESH_BRONZE_SQL = f"SELECT {_ARTICLE_OUT} FROM ({BRONZE_SQL}) b"

REFRESH_SILVER_SQL = f"SELECT {_ARTICLE_OUT} FROM ({SILVER_TZ_SQL}) s"

DAILY_COUNTS_SQL = f"""
SELECT count(id) AS qtd_news, {utc_day_sql('published_at')} AS published_day
FROM ({SILVER_TZ_SQL}) s WHERE length(id) > 0 GROUP BY 2"""

CONTENT_SQL = f"""
SELECT id, type, section_id, pillar_id, title, web_url, api_url, _search_term, is_hosted,
       {utc_day_sql('published_at')} AS published_day
FROM ({SILVER_TZ_SQL}) s"""

DIM_SECTION_SQL = f"""
SELECT DISTINCT section_id, section_name FROM ({SILVER_TZ_SQL}) s WHERE length(section_name) > 0"""

DIM_PILLAR_SQL = f"""
SELECT DISTINCT pillar_id, pillar_name FROM ({SILVER_TZ_SQL}) s WHERE length(pillar_name) > 0"""

QUALITY_REPORT_SQL = f"""
WITH silver AS ({SILVER_TZ_SQL}),
news AS ({DAILY_COUNTS_SQL}),
sec AS ({DIM_SECTION_SQL}),
pil AS ({DIM_PILLAR_SQL}),
r AS (
  SELECT 'tb_silver' AS table_name, 'non_null(id,published_at)' AS rule,
         (SELECT count(*) FROM silver WHERE id IS NULL OR published_at IS NULL) AS violations
  UNION ALL SELECT 'tb_silver', 'unique_key(id)',
         (SELECT count(*) FROM (SELECT id FROM silver GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'tb_news_qty', 'unique_key(published_day)',
         (SELECT count(*) FROM (SELECT published_day FROM news GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'tb_news_qty', 'row_condition(qtd_news > 0)',
         (SELECT count(*) FROM news WHERE NOT coalesce(qtd_news > 0, true))
  UNION ALL SELECT 'tb_dim_section', 'unique_key(section_id)',
         (SELECT count(*) FROM (SELECT section_id FROM sec GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'tb_dim_section', 'non_null(section_id)',
         (SELECT count(*) FROM sec WHERE section_id IS NULL)
  UNION ALL SELECT 'tb_dim_pillar', 'unique_key(pillar_id)',
         (SELECT count(*) FROM (SELECT pillar_id FROM pil GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'tb_dim_pillar', 'non_null(pillar_id)',
         (SELECT count(*) FROM pil WHERE pillar_id IS NULL)
)
SELECT table_name, rule, violations, violations = 0 AS passed FROM r"""
