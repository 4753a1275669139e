"""Expected-result SQL (DuckDB dialect) stating what the search-page jobs return."""

_DIGITS = "'\\d+'"

# Shared CTEs: unique attempts, decoded; last HTTP 200 attempt per page; page 1;
# first failure per search; the plan of landing searches; their result items.
_BASE = f"""
pg AS (SELECT DISTINCT ON (search_id, page, attempt) * FROM search_pages),
dec AS (
  SELECT search_id, page, attempt, http_status, fetched_at, body, coalesce(json_valid(body), false) AS is_json FROM pg),
env AS (
  SELECT *,
    CASE WHEN is_json THEN json_extract_string(body, '$.response.status') END AS status,
    CASE WHEN is_json THEN coalesce(CASE WHEN regexp_full_match(json_extract_string(body, '$.response.pages'), {_DIGITS})
         THEN TRY_CAST(json_extract_string(body, '$.response.pages') AS INTEGER) END, 1) END AS pages,
    CASE WHEN is_json THEN CAST(coalesce(json_array_length(body, '$.response.results'), 0) AS INTEGER) END AS result_count
  FROM dec),
ls AS (SELECT * FROM env WHERE http_status = 200 QUALIFY row_number() OVER (PARTITION BY search_id, page ORDER BY attempt DESC) = 1),
p1 AS (SELECT search_id, is_json AS p1_json, status AS p1_status, pages AS p1_pages FROM ls WHERE page = 1),
s AS (
  SELECT s.search_id, s.term, s.page_size, s.requested_at, p1.p1_json, p1.p1_status, p1.p1_pages,
    CASE WHEN p1.p1_json IS NULL THEN 'http_error' WHEN NOT p1.p1_json THEN 'malformed_body'
         WHEN coalesce(p1.p1_status <> 'ok', true) THEN 'status_not_ok' END AS p1_reason
  FROM searches s LEFT JOIN p1 USING (search_id)),
later AS (SELECT search_id, unnest(range(2, greatest(coalesce(p1_pages, 1), 1) + 1)) AS page FROM s WHERE p1_reason IS NULL),
chk AS (
  SELECT l.search_id, l.page,
    CASE WHEN ls.is_json IS NULL THEN 'http_error' WHEN NOT ls.is_json THEN 'malformed_body' END AS reason
  FROM later l LEFT JOIN ls ON ls.search_id = l.search_id AND ls.page = l.page),
fb AS (SELECT search_id, arg_min(reason, page) AS reason, min(page) AS page FROM chk WHERE reason IS NOT NULL GROUP BY 1),
failed AS (
  SELECT search_id, term, coalesce(p1_reason, fb.reason) AS reason,
         CAST(CASE WHEN p1_reason IS NOT NULL THEN 1 ELSE fb.page END AS INTEGER) AS failed_page
  FROM s LEFT JOIN fb USING (search_id) WHERE coalesce(p1_reason, fb.reason) IS NOT NULL),
plan AS (
  SELECT search_id, term, page_size, requested_at, greatest(p1_pages, 1) AS n_pages FROM s
  WHERE p1_reason IS NULL AND search_id NOT IN (SELECT search_id FROM failed)),
lp AS (
  SELECT ls.search_id, ls.page, ls.status, ls.body, ls.result_count, ls.is_json, plan.page_size, plan.term, plan.n_pages
  FROM ls JOIN plan USING (search_id) WHERE ls.page <= plan.n_pages),
items AS (
  SELECT search_id, page, page_size, term, pos AS position,
         json_extract(body, '$.response.results[' || pos || ']') AS item
  FROM (SELECT *, unnest(range(0, CAST(result_count AS BIGINT))) AS pos FROM lp WHERE status = 'ok'))"""

PARSE_ENVELOPE_SQL = f"""
WITH {_BASE}
SELECT search_id, page, attempt, http_status, is_json, status, pages, result_count FROM env"""

PAGE_REQUESTS_SQL = f"""
WITH {_BASE},
ok AS (SELECT search_id, page_size, greatest(coalesce(p1_pages, 1), 1) AS n FROM s WHERE p1_json AND p1_status = 'ok')
SELECT search_id, CAST(unnest(range(1, n + 1)) AS INTEGER) AS page, page_size FROM ok"""

FAILED_SEARCHES_SQL = f"""
WITH {_BASE}
SELECT search_id, term, reason, failed_page FROM failed"""

MERGE_PAGE_RESULTS_SQL = f"""
WITH {_BASE}
SELECT search_id, page, CAST(position AS INTEGER) AS position,
       CAST((page - 1) AS BIGINT) * page_size + position AS ordinal,
       json_extract_string(item, '$.id') AS item_id
FROM items"""

FETCH_SUMMARY_SQL = f"""
WITH {_BASE},
okp AS (
  SELECT s.search_id, count(*) AS ok_pages FROM s JOIN ls USING (search_id)
  WHERE s.p1_json AND s.p1_status = 'ok' AND ls.is_json AND ls.status = 'ok' AND ls.page <= greatest(s.p1_pages, 1)
  GROUP BY 1),
rr AS (SELECT search_id, count(*) AS result_rows FROM items GROUP BY 1)
SELECT s.search_id,
  CASE WHEN p1_json THEN p1_status END AS status,
  CASE WHEN p1_json AND p1_status = 'ok' THEN p1_pages END AS pages,
  CASE WHEN p1_json AND p1_status = 'ok' THEN greatest(p1_pages, 1) END AS fetched_pages,
  CASE WHEN p1_json AND p1_status = 'ok' THEN page_size END AS page_size,
  CAST(coalesce(okp.ok_pages, 0) AS INTEGER) AS ok_pages,
  coalesce(rr.result_rows, 0) AS result_rows,
  s.search_id NOT IN (SELECT search_id FROM failed) AS landed
FROM s LEFT JOIN okp USING (search_id) LEFT JOIN rr USING (search_id)"""

PAGE_RETRY_STATS_SQL = f"""
WITH {_BASE}
SELECT pg.search_id, count(*) AS attempts, count(*) FILTER (WHERE http_status <> 200) AS retries,
  CAST(max(attempt) AS INTEGER) AS max_attempts,
  coalesce(list_sort(list(DISTINCT http_status) FILTER (WHERE http_status <> 200)), []) AS failed_statuses,
  (epoch_us(max(fetched_at)) - epoch_us(any_value(s.requested_at))) / 1000000.0 AS elapsed_seconds
FROM pg LEFT JOIN searches s USING (search_id) GROUP BY pg.search_id"""

SHORT_PAGES_SQL = f"""
WITH {_BASE}
SELECT search_id, page, page_size AS expected,
       CAST(CASE WHEN status = 'ok' THEN result_count ELSE 0 END AS INTEGER) AS got
FROM lp WHERE page < n_pages AND (CASE WHEN status = 'ok' THEN result_count ELSE 0 END) < page_size"""

SEARCH_LOOKBACK_WINDOW_SQL = """
WITH w AS (
  SELECT search_id, coalesce(from_date, CAST(to_date - coalesce(overlap_days, 1) AS DATE)) AS from_date, to_date FROM searches)
SELECT search_id, from_date, to_date, coalesce(from_date <= to_date, false) AS valid,
       CAST(CASE WHEN coalesce(from_date <= to_date, false) THEN to_date - from_date + 1 ELSE 0 END AS INTEGER) AS days
FROM w"""

WS = "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

SEARCH_COVERAGE_GAPS_SQL = f"""
WITH {_BASE},
w AS ({SEARCH_LOOKBACK_WINDOW_SQL}),
r AS (
  SELECT lower(regexp_replace(plan.term, '^{WS}+|{WS}+$', '', 'g')) AS term, w.from_date, w.to_date
  FROM plan JOIN w USING (search_id) WHERE w.valid),
cov AS (SELECT DISTINCT term, CAST(unnest(generate_series(from_date, to_date, INTERVAL 1 DAY)) AS DATE) AS day FROM r),
b AS (SELECT term, min(day) AS lo, max(day) AS hi FROM cov GROUP BY 1),
per AS (SELECT term, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
gaps AS (SELECT * FROM per WHERE (term, day) NOT IN (SELECT (term, day) FROM cov)),
isl AS (SELECT term, day, day - CAST(row_number() OVER (PARTITION BY term ORDER BY day) AS INTEGER) AS k FROM gaps)
SELECT term, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS days FROM isl GROUP BY term, k"""
