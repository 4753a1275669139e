"""Expected-result SQL (DuckDB dialect) stating what the report jobs return."""

from inkwell.jobs.articles_sql import (
    BRONZE_SQL,
    CONTENT_SQL,
    DAILY_COUNTS_SQL,
    DIM_PILLAR_SQL,
    DIM_SECTION_SQL,
    SILVER_TZ_SQL,
    TIE_ORDER_DESC,
    TYPED_SQL,
    utc_day_sql,
)
from inkwell.schemas import ARTICLE_COLUMNS

_CURRENT = f"(SELECT * FROM ({SILVER_TZ_SQL}) s WHERE length(id) > 0)"
_PDAY = utc_day_sql("published_at")
_IDAY = utc_day_sql("_ingested_at_utc")
# Unicode white space, as Java's (?U)\s matches it.
WS = "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
_TERM = f"lower(regexp_replace(_search_term, '^{WS}+|{WS}+$', '', 'g'))"
_TITLE = f"lower(regexp_replace(regexp_replace(title, '^{WS}+|{WS}+$', '', 'g'), '{WS}+', ' ', 'g'))"
_HOURS = "(epoch_us({a}) - epoch_us({b})) / 3600000000.0"

SECTION_DAILY_COUNTS_SQL = f"""
SELECT {_PDAY} AS published_day, section_id, count(*) AS articles FROM {_CURRENT} c GROUP BY 1, 2"""

PILLAR_DAILY_COUNTS_SQL = f"""
SELECT {_PDAY} AS published_day, pillar_id, count(*) AS articles FROM {_CURRENT} c GROUP BY 1, 2"""

DAILY_COUNTS_FILLED_SQL = f"""
WITH d AS ({DAILY_COUNTS_SQL}),
cal AS (SELECT CAST(unnest(generate_series(min(published_day), max(published_day), INTERVAL 1 DAY)) AS DATE) AS published_day FROM d)
SELECT cal.published_day, coalesce(d.qtd_news, 0) AS qtd_news FROM cal LEFT JOIN d USING (published_day)"""

ROLLING_WEEK_COUNTS_SQL = f"""
WITH f AS ({DAILY_COUNTS_FILLED_SQL})
SELECT a.published_day, a.qtd_news,
       (SELECT coalesce(sum(b.qtd_news), 0) FROM f b
         WHERE b.published_day BETWEEN a.published_day - 6 AND a.published_day) AS week_total
FROM f a"""

SECTION_WEEKLY_SHARE_SQL = f"""
WITH w AS (
  SELECT CAST(date_trunc('week', {_PDAY}) AS DATE) AS week_start, section_id, count(*) AS articles
  FROM {_CURRENT} c GROUP BY 1, 2)
SELECT week_start, section_id, articles, articles / sum(articles) OVER (PARTITION BY week_start) AS share FROM w"""

TYPE_MIX_DAILY_SQL = f"""
SELECT {_PDAY} AS published_day,
  count(*) FILTER (WHERE type = 'article') AS article,
  count(*) FILTER (WHERE type = 'liveblog') AS liveblog,
  count(*) FILTER (WHERE type = 'gallery') AS gallery,
  count(*) FILTER (WHERE type = 'video') AS video,
  count(*) FILTER (WHERE type = 'interactive') AS interactive,
  count(*) FILTER (WHERE type IS NULL OR type NOT IN ('article', 'liveblog', 'gallery', 'video', 'interactive')) AS other
FROM {_CURRENT} c GROUP BY 1"""

HOSTED_SHARE_DAILY_SQL = f"""
SELECT {_PDAY} AS published_day, count(*) AS total, count(*) FILTER (WHERE is_hosted) AS hosted,
       count(*) FILTER (WHERE is_hosted) / count(*) AS hosted_share
FROM {_CURRENT} c GROUP BY 1"""

TERM_DAILY_COUNTS_SQL = f"""
SELECT {_TERM} AS term, {_IDAY} AS ingest_day, count(*) AS sightings, count(DISTINCT id) AS distinct_ids
FROM ({BRONZE_SQL}) b GROUP BY 1, 2"""

TERM_OVERLAP_SQL = f"""
WITH t AS (SELECT DISTINCT {_TERM} AS term, id FROM ({BRONZE_SQL}) b WHERE length(id) > 0)
SELECT a.term AS term_a, b.term AS term_b, count(*) AS shared_ids
FROM t a JOIN t b ON a.id = b.id AND a.term < b.term GROUP BY 1, 2"""

TERM_PRECISION_SQL = f"""
WITH i AS (
  SELECT {_TERM} AS term, id, bool_or(coalesce(contains({_TITLE}, {_TERM}), false)) AS hit
  FROM ({BRONZE_SQL}) b WHERE length(id) > 0 GROUP BY 1, 2)
SELECT term, count(*) AS articles, count(*) FILTER (WHERE hit) AS matching,
       count(*) FILTER (WHERE hit) / count(*) AS precision
FROM i GROUP BY term"""

TOP_SECTIONS_MONTHLY_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', {_PDAY}) AS DATE) AS month, section_id, count(*) AS articles
  FROM {_CURRENT} c WHERE section_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY articles DESC, section_id) AS INTEGER) AS rank FROM m)
SELECT month, rank, section_id, articles FROM r WHERE rank <= 3"""

_LATENCY = f"""
WITH fs AS (SELECT id, min(_ingested_at_utc) AS first_seen FROM ({BRONZE_SQL}) b GROUP BY id)
SELECT c.id, c.published_at, {_HOURS.format(a='fs.first_seen', b='c.published_at')} AS latency
FROM {_CURRENT} c JOIN fs USING (id)"""

INGESTION_LATENCY_SQL = f"""
SELECT {_PDAY} AS published_day, count(*) AS articles, avg(latency) AS avg_latency_hours,
       min(latency) AS min_latency_hours, max(latency) AS max_latency_hours
FROM ({_LATENCY}) l GROUP BY 1"""

CONTENT_WITH_LABELS_SQL = f"""
WITH c AS ({CONTENT_SQL}),
s AS (SELECT section_id, max(section_name) AS section_name FROM ({DIM_SECTION_SQL}) d WHERE section_id IS NOT NULL GROUP BY 1),
p AS (SELECT pillar_id, max(pillar_name) AS pillar_name FROM ({DIM_PILLAR_SQL}) d WHERE pillar_id IS NOT NULL GROUP BY 1)
SELECT c.id, c.section_id, s.section_name, c.pillar_id, p.pillar_name, c.title, c.published_day
FROM c LEFT JOIN s ON c.section_id = s.section_id LEFT JOIN p ON c.pillar_id = p.pillar_id"""

TITLE_WORD_COUNTS_SQL = f"""
WITH w AS (
  SELECT id, lower(unnest(regexp_extract_all(title, '[\\p{{L}}\\p{{Nd}}]+'))) AS word
  FROM ({SILVER_TZ_SQL}) s WHERE title IS NOT NULL)
SELECT word, count(DISTINCT id) AS articles, count(*) AS occurrences FROM w GROUP BY word"""

TRENDING_WORDS_SQL = f"""
WITH t AS (
  SELECT id, CAST(date_trunc('week', {_PDAY}) AS DATE) AS week_start, title
  FROM ({SILVER_TZ_SQL}) s WHERE title IS NOT NULL),
w AS (SELECT DISTINCT id, week_start, lower(unnest(regexp_extract_all(title, '[\\p{{L}}\\p{{Nd}}]+'))) AS word FROM t),
c AS (SELECT week_start, word, count(*) AS n FROM w GROUP BY 1, 2),
a AS (SELECT week_start, count(*) AS n FROM t GROUP BY 1),
b AS (
  SELECT a.week_start, any_value(a.n) AS n, sum(p.n) AS base
  FROM a JOIN a p ON p.week_start BETWEEN a.week_start - 28 AND a.week_start - 7 GROUP BY 1),
r AS (
  SELECT c.week_start, c.word, c.n AS articles, c.n / b.n AS share,
         coalesce((SELECT sum(p.n) FROM c p
                   WHERE p.word = c.word AND p.week_start BETWEEN c.week_start - 28 AND c.week_start - 7), 0) / b.base AS base_share
  FROM c JOIN b USING (week_start) WHERE c.n >= 3)
SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY round(share - base_share, 9) DESC, word) AS INT) AS rank,
       word, articles, share, base_share
FROM r WHERE round(share - base_share, 9) > 0 QUALIFY rank <= 10"""

TITLE_DUPLICATES_SQL = f"""
WITH n AS (
  SELECT id, {_TITLE} AS normalized_title
  FROM ({SILVER_TZ_SQL}) s WHERE title IS NOT NULL)
SELECT normalized_title, count(*) AS articles, list_sort(list(id)) AS ids FROM n GROUP BY 1 HAVING count(*) >= 2"""

DAILY_COUNT_ANOMALIES_SQL = f"""
WITH f AS ({DAILY_COUNTS_FILLED_SQL}),
w AS (
  SELECT a.published_day, a.qtd_news, count(b.qtd_news) AS n, avg(b.qtd_news) AS mean,
         stddev_pop(b.qtd_news) AS std
  FROM f a JOIN f b ON b.published_day BETWEEN a.published_day - 28 AND a.published_day - 1
  GROUP BY 1, 2)
SELECT published_day, qtd_news, mean, std, (qtd_news - mean) / std AS z
FROM w WHERE n >= 7 AND std > 1e-12 AND abs((qtd_news - mean) / std) > 3"""

ARCHIVE_SEARCH_SQL = f"""
SELECT id, title, section_id, timezone('UTC', published_at) AS published_at FROM ({SILVER_TZ_SQL}) s
WHERE {_PDAY} BETWEEN DATE '2026-03-01' AND DATE '2026-03-31' AND contains(lower(title), lower('Rivers'))"""

URL_CONSISTENCY_SQL = f"""
WITH u AS (
  SELECT id, coalesce(ends_with(web_url, '/' || id), false) AS web_ok, coalesce(ends_with(api_url, '/' || id), false) AS api_ok
  FROM ({SILVER_TZ_SQL}) s)
SELECT * FROM u WHERE NOT web_ok OR NOT api_ok"""

SECTION_LABEL_CONFLICTS_SQL = f"""
SELECT section_id, list_sort(list(DISTINCT section_name)) AS labels, CAST(count(DISTINCT section_name) AS INTEGER) AS label_count
FROM ({DIM_SECTION_SQL}) d GROUP BY 1 HAVING count(DISTINCT section_name) > 1"""

PILLAR_LABEL_CONFLICTS_SQL = f"""
SELECT pillar_id, list_sort(list(DISTINCT pillar_name)) AS labels, CAST(count(DISTINCT pillar_name) AS INTEGER) AS label_count
FROM ({DIM_PILLAR_SQL}) d GROUP BY 1 HAVING count(DISTINCT pillar_name) > 1"""

ORPHAN_CONTENT_KEYS_SQL = f"""
WITH c AS ({CONTENT_SQL})
SELECT 'section' AS dimension, section_id AS key_value, count(*) AS content_rows FROM c
WHERE section_id IS NULL OR section_id NOT IN (SELECT section_id FROM ({DIM_SECTION_SQL}) d WHERE section_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'pillar', pillar_id, count(*) FROM c
WHERE pillar_id IS NULL OR pillar_id NOT IN (SELECT pillar_id FROM ({DIM_PILLAR_SQL}) d WHERE pillar_id IS NOT NULL)
GROUP BY 2"""

LATE_SIGHTINGS_SQL = f"""
SELECT {_IDAY} AS ingest_day, count(*) AS total,
  count(*) FILTER (WHERE {_HOURS.format(a='_ingested_at_utc', b='published_at')} > 168) AS late,
  count(*) FILTER (WHERE {_HOURS.format(a='_ingested_at_utc', b='published_at')} < 0) AS early
FROM ({BRONZE_SQL}) b GROUP BY 1"""

REVISION_SUMMARY_SQL = f"""
SELECT id, count(*) AS sightings,
  count(DISTINCT (type, section_id, section_name, pillar_id, pillar_name, title, web_url, api_url, published_at, is_hosted)) AS versions,
  timezone('UTC', min(_ingested_at_utc)) AS first_seen, timezone('UTC', max(_ingested_at_utc)) AS last_seen,
  count(DISTINCT _run_id) AS runs, count(DISTINCT _search_term) AS terms
FROM ({BRONZE_SQL}) b GROUP BY id"""

ARTICLE_LIFETIME_SQL = f"""
WITH b AS ({BRONZE_SQL}),
r AS (SELECT _run_id, row_number() OVER (ORDER BY min(_ingested_at_utc), _run_id) AS n FROM b GROUP BY _run_id),
a AS (
  SELECT id, count(*) AS sightings, min(_ingested_at_utc) AS first_seen, max(_ingested_at_utc) AS last_seen,
         count(DISTINCT _run_id) AS runs_seen, max(n) - min(n) + 1 AS runs_in_span
  FROM b JOIN r USING (_run_id) WHERE length(id) > 0 GROUP BY id)
SELECT c.id, timezone('UTC', c.published_at) AS published_at, timezone('UTC', a.first_seen) AS first_seen,
       timezone('UTC', a.last_seen) AS last_seen,
       {_HOURS.format(a='a.first_seen', b='c.published_at')} AS hours_to_first,
       {_HOURS.format(a='a.last_seen', b='c.published_at')} AS hours_to_last,
       sightings, runs_seen, runs_in_span, runs_seen / runs_in_span AS run_share
FROM {_CURRENT} c JOIN a USING (id)"""

_ORDERED = f"""
SELECT *, row_number() OVER (PARTITION BY id ORDER BY {TIE_ORDER_DESC.replace(' DESC NULLS LAST', ' ASC NULLS FIRST').replace(' DESC', ' ASC')}) AS k
FROM (SELECT DISTINCT * FROM ({BRONZE_SQL}) b) d"""

TITLE_REVISIONS_SQL = f"""
WITH o AS ({_ORDERED}),
l AS (SELECT *, lag(title) OVER (PARTITION BY id ORDER BY k) AS old_title FROM o)
SELECT id, timezone('UTC', _ingested_at_utc) AS changed_at, old_title, title AS new_title
FROM l WHERE k > 1 AND old_title IS DISTINCT FROM title"""

CHANGE_FEED_SQL = f"""
WITH o AS ({_ORDERED}),
l AS (
  SELECT *, lag((type, section_id, section_name, pillar_id, pillar_name, title, web_url, api_url, published_at, is_hosted))
            OVER (PARTITION BY id ORDER BY k) AS prev
  FROM o),
e AS (
  SELECT * FROM l
  WHERE k = 1 OR prev IS DISTINCT FROM (type, section_id, section_name, pillar_id, pillar_name, title, web_url, api_url, published_at, is_hosted))
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY k) AS INTEGER) AS seq,
       CASE WHEN k = 1 THEN 'insert' ELSE 'update' END AS op,
       timezone('UTC', _ingested_at_utc) AS changed_at, title, section_id, timezone('UTC', published_at) AS published_at
FROM e"""

DAY_MOVES_SQL = f"""
WITH o AS ({_ORDERED}),
f AS (SELECT id, {_PDAY} AS first_day FROM o WHERE k = 1),
c AS (SELECT id, {_PDAY} AS current_day FROM ({SILVER_TZ_SQL}) s)
SELECT id, first_day, current_day FROM f JOIN c USING (id) WHERE first_day <> current_day"""

_ARTICLE_OUT = (
    "id, type, section_id, section_name, pillar_id, pillar_name, title, web_url, api_url, _run_id, "
    "_search_term, timezone('UTC', published_at) AS published_at, is_hosted, "
    "timezone('UTC', _ingested_at_utc) AS _ingested_at_utc"
)


def _as_of(instant: str) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {TIE_ORDER_DESC}) AS rn
  FROM ({BRONZE_SQL}) b WHERE _ingested_at_utc <= TIMESTAMPTZ '{instant}'
) WHERE rn = 1"""


POINT_IN_TIME_SILVER_SQL = f"SELECT {_ARTICLE_OUT} FROM ({_as_of('2026-03-01 00:00:00+00')}) s"

SILVER_CHANGES_SQL = f"""
WITH a AS ({_as_of('2026-03-01 00:00:00+00')}), b AS ({_as_of('2026-04-01 00:00:00+00')}),
j AS (
  SELECT coalesce(a.id, b.id) AS id,
    CASE WHEN a.id IS NULL THEN 'inserted' WHEN b.id IS NULL THEN 'deleted'
         WHEN (a.type, a.section_id, a.section_name, a.pillar_id, a.pillar_name, a.title, a.web_url, a.api_url,
               a._run_id, a._search_term, a.published_at, a.is_hosted, a._ingested_at_utc)
              IS DISTINCT FROM
              (b.type, b.section_id, b.section_name, b.pillar_id, b.pillar_name, b.title, b.web_url, b.api_url,
               b._run_id, b._search_term, b.published_at, b.is_hosted, b._ingested_at_utc) THEN 'updated' END AS change
  FROM a FULL OUTER JOIN b ON a.id = b.id)
SELECT id, change FROM j WHERE change IS NOT NULL"""

STALE_ARTICLES_SQL = f"""
WITH b AS ({BRONZE_SQL}),
l AS (SELECT id, max(_ingested_at_utc) AS last_seen FROM b GROUP BY id),
n AS (SELECT max(_ingested_at_utc) AS newest FROM b)
SELECT id, timezone('UTC', last_seen) AS last_seen,
       CAST(floor((epoch_us(newest) - epoch_us(last_seen)) / 86400000000) AS INTEGER) AS days_since
FROM l, n WHERE epoch_us(newest) - epoch_us(last_seen) > 14 * 86400000000"""

SECTION_LABEL_HISTORY_SQL = f"""
WITH b AS (SELECT * FROM ({BRONZE_SQL}) x WHERE section_id IS NOT NULL AND length(section_name) > 0),
p AS (SELECT section_id, section_name, min(_ingested_at_utc) AS first_seen, max(_ingested_at_utc) AS last_seen,
             count(*) AS sightings FROM b GROUP BY 1, 2),
c AS (SELECT section_id, arg_max(section_name, (_ingested_at_utc, section_name)) AS cur FROM b GROUP BY 1)
SELECT p.section_id, p.section_name, timezone('UTC', first_seen) AS first_seen, timezone('UTC', last_seen) AS last_seen,
       sightings, p.section_name = c.cur AS is_current
FROM p JOIN c USING (section_id)"""

SECTION_LABEL_VALIDITY_SQL = f"""
WITH b AS (
  SELECT DISTINCT section_id, section_name, _ingested_at_utc AS ts FROM ({BRONZE_SQL}) x
  WHERE section_id IS NOT NULL AND length(regexp_replace(section_name, '^{WS}+|{WS}+$', '', 'g')) > 0),
l AS (SELECT *, lag(section_name) OVER (PARTITION BY section_id ORDER BY ts, section_name) AS prev FROM b),
s AS (SELECT section_id, section_name, ts FROM l WHERE prev IS NULL OR prev <> section_name),
n AS (
  SELECT *, lead(ts) OVER (PARTITION BY section_id ORDER BY ts, section_name) AS next_ts,
         row_number() OVER (PARTITION BY section_id ORDER BY ts, section_name) AS version FROM s)
SELECT section_id, section_name, timezone('UTC', ts) AS valid_from, timezone('UTC', next_ts) AS valid_to,
       CAST(version AS INTEGER) AS version, next_ts IS NULL AS is_current
FROM n"""

HIGH_WATER_MARK_SQL = f"""
SELECT 'prior_silver' AS table_name, timezone('UTC', max(_ingested_at_utc)) AS mark, count(*) AS rows FROM prior_silver
UNION ALL
SELECT 'bronze', timezone('UTC', max(_ingested_at_utc)), count(*) FROM ({BRONZE_SQL}) b"""

INCREMENTAL_BRONZE_APPEND_SQL = f"""
SELECT {_ARTICLE_OUT} FROM ({BRONZE_SQL}) b
WHERE (SELECT max(_ingested_at_utc) FROM prior_silver) IS NULL
   OR _ingested_at_utc > (SELECT max(_ingested_at_utc) FROM prior_silver)"""

RAW_TYPED_SQL = TYPED_SQL

# Expected-result statements of the two clustering jobs use DuckDB's recursive CTE to
# close the links transitively over (member, hub) edges.
_COMPONENTS = """
WITH RECURSIVE e AS ({edges}),
und AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
reach(node, other) AS (
  SELECT node, node FROM ({nodes}) n
  UNION
  SELECT r.node, u.dst FROM reach r JOIN und u ON u.src = r.other
),
comp AS (SELECT node, min(other) FILTER (WHERE other LIKE '0%') AS component FROM reach WHERE node LIKE '0%' GROUP BY node),
sized AS (SELECT component, count(*) AS size FROM comp GROUP BY 1)
SELECT substring(node, 2) AS node, substring(component, 2) AS component, size FROM comp JOIN sized USING (component)"""

_KEY_LABEL_ROWS = f"""
SELECT '0section:' || section_id AS src, lower(regexp_replace(section_name, '^{WS}+|{WS}+$', '', 'g')) AS lab
FROM ({DIM_SECTION_SQL}) d WHERE section_id IS NOT NULL
UNION ALL
SELECT '0pillar:' || pillar_id, lower(regexp_replace(pillar_name, '^{WS}+|{WS}+$', '', 'g'))
FROM ({DIM_PILLAR_SQL}) d WHERE pillar_id IS NOT NULL"""

LABEL_COMPONENTS_SQL = _COMPONENTS.format(
    edges=f"SELECT src, '1' || lab AS dst FROM ({_KEY_LABEL_ROWS}) k WHERE length(lab) > 0",
    nodes=f"SELECT src AS node FROM ({_KEY_LABEL_ROWS}) k",
)

_STORY_ROWS = f"SELECT id, title FROM {_CURRENT} c"

DUPLICATE_STORY_CLUSTERS_SQL = f"""
SELECT node AS id, component AS cluster, size FROM (
{_COMPONENTS.format(
    edges=(
        f"SELECT '0' || id AS src, '1t:' || lower(regexp_replace(regexp_replace(title, '^{WS}+|{WS}+$', '', 'g'), '{WS}+', ' ', 'g')) AS dst "
        f"FROM ({_STORY_ROWS}) s WHERE title IS NOT NULL "
        f"UNION ALL SELECT '0' || id, '1i:' || regexp_replace(id, '^{WS}+|{WS}+$', '', 'g') FROM ({_STORY_ROWS}) s"
    ),
    nodes=f"SELECT '0' || id AS node FROM ({_STORY_ROWS}) s",
)}) x WHERE size >= 2"""

_LANDING_DATE = "TRY_CAST(regexp_extract(_landing, '^parquet-(\\d{4}-\\d{2}-\\d{2})$', 1) AS DATE)"

# The counts of every landing date are built anew from all rows landed by then.
RESTATED_COUNTS_SQL = f"""
WITH l AS (
  SELECT *, coalesce({_LANDING_DATE}, DATE '0001-01-01') AS landed_on FROM ({TYPED_SQL}) t
  WHERE length(id) > 0 AND published_at IS NOT NULL AND _ingested_at_utc IS NOT NULL AND is_hosted IS NOT NULL),
d AS (SELECT DATE '0001-01-01' AS landing_date UNION SELECT landed_on FROM l),
s AS (
  SELECT landing_date, {_PDAY} AS published_day FROM l JOIN d ON landed_on <= landing_date
  QUALIFY row_number() OVER (PARTITION BY landing_date, id ORDER BY {TIE_ORDER_DESC}) = 1),
c AS (SELECT landing_date, published_day, count(*) AS n FROM s GROUP BY 1, 2),
g AS (
  SELECT d.landing_date, p.published_day, coalesce(n, 0) AS n
  FROM d CROSS JOIN (SELECT DISTINCT published_day FROM c) p LEFT JOIN c USING (landing_date, published_day)),
b AS (SELECT *, lag(n) OVER (PARTITION BY published_day ORDER BY landing_date) AS old FROM g)
SELECT landing_date, published_day, old AS before_count, n AS after_count FROM b WHERE old <> n"""


def _compared_sql(column: str) -> str:
    same = f"a.{column} IS NOT DISTINCT FROM b.{column}"
    lost, gained = (f"{x}.{column} IS NOT NULL AND {y}.{column} IS NULL" for x, y in ("ab", "ba"))
    return f"""
SELECT '{column}' AS column_name, count(*) FILTER ({same}) AS same, count(*) FILTER (a.{column} <> b.{column}) AS changed,
       count(*) FILTER ({lost}) AS lost, count(*) FILTER ({gained}) AS gained FROM o a JOIN n b ON a.id = b.id"""


COMPARE_BUILDS_SQL = f"""
WITH n AS ({SILVER_TZ_SQL}), o AS (SELECT * FROM prior_silver)
SELECT 'id' AS column_name, count(*) FILTER (a.id = b.id) AS same, 0 AS changed, count(*) FILTER (b.id IS NULL) AS lost,
       count(*) FILTER (a.id IS NULL) AS gained FROM o a FULL JOIN n b ON a.id = b.id
UNION ALL """ + " UNION ALL ".join(_compared_sql(c) for c in ARTICLE_COLUMNS if c != "id")
