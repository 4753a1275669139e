"""Expected-result SQL (DuckDB dialect) stating what the streaming jobs end with.

A stream over the whole landing zone must end equal to the batch tables, so
most statements are the batch ones.
"""

from inkwell.jobs.articles_sql import (
    BRONZE_SQL,
    DAILY_COUNTS_SQL,
    DIM_PILLAR_SQL,
    DIM_SECTION_SQL,
    QUALITY_REPORT_SQL,
    REFRESH_SILVER_SQL,
    TYPED_SQL,
    utc_day_sql,
)

STREAM_REFRESH_SQL = REFRESH_SILVER_SQL
STREAM_DAILY_COUNTS_SQL = DAILY_COUNTS_SQL
STREAM_QUALITY_REPORT_SQL = QUALITY_REPORT_SQL

STREAM_DIMS_SQL = f"""
SELECT 'section' AS dimension, section_id AS key_id, section_name AS label FROM ({DIM_SECTION_SQL}) s
UNION ALL
SELECT 'pillar', pillar_id, pillar_name FROM ({DIM_PILLAR_SQL}) p"""

STREAM_RUN_WINDOWS_SQL = f"""
WITH w AS (
  SELECT epoch_us(_ingested_at_utc) - (epoch_us(_ingested_at_utc) % 1800000000) AS ws, id, _run_id FROM ({BRONZE_SQL}) b)
SELECT timezone('UTC', make_timestamptz(ws)) AS window_start, timezone('UTC', make_timestamptz(ws + 1800000000)) AS window_end,
       count(*) AS sightings, count(DISTINCT id) AS distinct_ids, count(DISTINCT _run_id) AS runs
FROM w GROUP BY ws"""

STREAM_LATE_LANDINGS_SQL = f"""
WITH v AS (
  SELECT TRY_CAST(regexp_extract(_landing, '^parquet-(\\d{{4}}-\\d{{2}}-\\d{{2}})$', 1) AS DATE) AS landing_date,
         {utc_day_sql('_ingested_at_utc')} AS ingest_day
  FROM ({TYPED_SQL}) t
  WHERE id IS NOT NULL AND published_at IS NOT NULL AND _ingested_at_utc IS NOT NULL AND is_hosted IS NOT NULL),
g AS (
  SELECT landing_date, count(*) FILTER (WHERE landing_date - ingest_day >= 2) AS late_rows,
         CAST(max(landing_date - ingest_day) AS INTEGER) AS max_lag_days, count(*) AS total_rows
  FROM v GROUP BY 1)
SELECT * FROM g WHERE late_rows > 0"""
