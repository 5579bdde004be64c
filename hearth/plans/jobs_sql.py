"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant computes the same rows as the job of the same name, over the
crawl tables registered as views under their table names (``markets``,
``crawl_runs``, ``search_pages``, ``fetch_log``), with the session time zone
set to UTC. Tests compare the jobs with these. Jobs that depend on page
extraction have no entry: their search rules are not expressible in SQL, so
their tests use a brute-force extractor instead.
"""

LOAD_MARKETS = """
SELECT seed_idx, name, abbreviation, capital FROM markets
"""

PICK_SEEDS = """
SELECT seed_idx, name, abbreviation, capital FROM markets WHERE seed_idx IN (20)
"""

LOCATION_SLUGS = """
SELECT seed_idx, name, abbreviation, capital,
       replace(url_encode(capital || ', ' || abbreviation), '%20', '+') AS slug
FROM markets
"""

EXPAND_PAGES = """
SELECT c.crawl_id, CAST(s.i - 1 AS INTEGER) AS seed_ord, c.seeds[s.i] AS seed_idx,
       CAST(p.page_num AS INTEGER) AS page_num
FROM crawl_runs c,
     generate_series(1, len(c.seeds)) AS s(i),
     generate_series(1, greatest(coalesce(c.max_page, 0), 0)) AS p(page_num)
WHERE c.seeds[s.i] IS NOT NULL AND c.max_page >= 1
"""

BUILD_FRONTIER = f"""
WITH e AS ({EXPAND_PAGES}),
     m AS (SELECT seed_idx,
                  replace(url_encode(capital || ', ' || abbreviation), '%20', '+') AS slug
           FROM markets)
SELECT e.crawl_id, e.seed_ord, e.seed_idx, e.page_num, m.slug,
       CASE WHEN e.page_num = 1 THEN c.base_url || '/' || m.slug || '/'
            ELSE c.base_url || '/' || m.slug || '/' || e.page_num || '_p' END AS url
FROM e JOIN m ON e.seed_idx = m.seed_idx
       JOIN crawl_runs c ON c.crawl_id = e.crawl_id
WHERE m.slug IS NOT NULL
"""

LOOKUP_PAGES = f"""
WITH f AS ({BUILD_FRONTIER}),
     p AS (SELECT crawl_id, url,
                  arg_max(struct_pack(fetched_at, http_status, html), fetched_at) AS l
           FROM search_pages GROUP BY crawl_id, url)
SELECT f.crawl_id, f.seed_ord, f.seed_idx, f.page_num, f.url, p.l.fetched_at AS fetched_at,
       p.l.http_status AS http_status, p.l.html AS html,
       CASE WHEN p.l IS NULL THEN 'not_in_archive' END AS fetch_error
FROM f LEFT JOIN p ON f.crawl_id = p.crawl_id AND f.url = p.url
"""

DEDUPE_FETCH_LOG = """
SELECT DISTINCT crawl_id, url, host, seed_idx, page_num, attempt, requested_at, logged_at,
       http_status, error, bytes, elapsed_ms
FROM fetch_log
"""

HTTP_STATUS_REPORT = f"""
SELECT host, CAST(timezone('UTC', requested_at) AS DATE) AS day,
       coalesce(CAST(http_status AS VARCHAR), error) AS outcome, count(*) AS attempts
FROM ({DEDUPE_FETCH_LOG})
GROUP BY ALL
"""

RETRY_OUTCOMES = f"""
WITH d AS (SELECT *, coalesce(CAST(http_status AS VARCHAR), error) AS outcome
           FROM ({DEDUPE_FETCH_LOG})),
     g AS (SELECT crawl_id, url, count(*) AS attempts,
                  arg_min(struct_pack(outcome), requested_at).outcome AS first_outcome,
                  arg_max(struct_pack(outcome), requested_at).outcome AS final_outcome
           FROM d GROUP BY crawl_id, url)
SELECT *, (first_outcome IS DISTINCT FROM '200') AND (final_outcome IS NOT DISTINCT FROM '200')
          AS recovered
FROM g
"""

PACING_VIOLATIONS = f"""
WITH d AS (SELECT * FROM ({DEDUPE_FETCH_LOG}) WHERE attempt = 1),
     w AS (SELECT crawl_id, url, requested_at,
                  lag(url) OVER o AS prev_url,
                  lag(requested_at) OVER o AS prev_at,
                  lag(elapsed_ms) OVER o AS prev_ms
           FROM d WINDOW o AS (PARTITION BY crawl_id ORDER BY requested_at, url))
SELECT w.crawl_id, w.url, w.prev_url, w.requested_at,
       (epoch_us(w.requested_at) - epoch_us(w.prev_at) - w.prev_ms * 1000) / 1e6 AS idle_s,
       c.delay_s
FROM w JOIN crawl_runs c ON c.crawl_id = w.crawl_id
WHERE w.prev_at IS NOT NULL
  AND (epoch_us(w.requested_at) - epoch_us(w.prev_at) - w.prev_ms * 1000) / 1e6 < c.delay_s
"""

LATE_LOG_ROWS = f"""
SELECT crawl_id, url, attempt, requested_at, logged_at,
       (epoch_us(logged_at) - epoch_us(requested_at) - elapsed_ms * 1000) / 1e6 AS lag_s
FROM ({DEDUPE_FETCH_LOG})
WHERE (epoch_us(logged_at) - epoch_us(requested_at) - elapsed_ms * 1000) / 1e6 > 3600
"""

FETCH_LATENCY_STATS = f"""
WITH d AS (SELECT host, elapsed_ms FROM ({DEDUPE_FETCH_LOG})),
     r AS (SELECT host, elapsed_ms,
                  count(*) OVER (PARTITION BY host ORDER BY elapsed_ms
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
                  count(*) OVER (PARTITION BY host) AS n
           FROM d)
SELECT host, max(n) AS attempts, min(elapsed_ms) AS min_ms, max(elapsed_ms) AS max_ms,
       min(elapsed_ms) FILTER (WHERE upto * 100 >= n * 50) AS p50_ms,
       min(elapsed_ms) FILTER (WHERE upto * 100 >= n * 95) AS p95_ms
FROM r GROUP BY host
"""

RECONCILE_LOG_PAGES = f"""
WITH s AS (SELECT crawl_id, url, http_status, count(*) AS stored_rows
           FROM (SELECT DISTINCT crawl_id, url, fetched_at, http_status FROM search_pages)
           GROUP BY ALL),
     l AS (SELECT crawl_id, url, http_status, count(*) AS logged_responses
           FROM ({DEDUPE_FETCH_LOG}) WHERE http_status IS NOT NULL GROUP BY ALL)
SELECT coalesce(s.crawl_id, l.crawl_id) AS crawl_id, coalesce(s.url, l.url) AS url,
       coalesce(s.http_status, l.http_status) AS http_status,
       coalesce(stored_rows, 0) AS stored_rows, coalesce(logged_responses, 0) AS logged_responses
FROM s FULL OUTER JOIN l
  ON s.crawl_id = l.crawl_id AND s.url = l.url AND s.http_status = l.http_status
WHERE coalesce(stored_rows, 0) <> coalesce(logged_responses, 0)
"""

VALIDATE_MARKETS = """
WITH m AS (
  SELECT *, row_number() OVER (PARTITION BY name, abbreviation, capital ORDER BY seed_idx) AS rn
  FROM markets)
SELECT seed_idx, 'null_field' AS issue FROM m
 WHERE name IS NULL OR abbreviation IS NULL OR capital IS NULL
UNION ALL
SELECT seed_idx, 'untrimmed' FROM m
 WHERE regexp_matches(name, '^\\s|\\s$') OR regexp_matches(abbreviation, '^\\s|\\s$')
    OR regexp_matches(capital, '^\\s|\\s$')
UNION ALL
SELECT seed_idx, 'repeat' FROM m WHERE rn > 1
"""

VALIDATE_CRAWL_RUNS = """
SELECT crawl_id, 'no_pages' AS issue FROM crawl_runs WHERE max_page IS NULL OR max_page < 1
UNION ALL
SELECT crawl_id, 'no_seeds' FROM crawl_runs WHERE len(seeds) = 0
UNION ALL
SELECT DISTINCT c.crawl_id, 'unknown_seed' FROM crawl_runs c, unnest(c.seeds) AS u(seed)
 WHERE u.seed IS NULL OR u.seed NOT IN (SELECT seed_idx FROM markets)
UNION ALL
SELECT crawl_id, 'repeated_seed' FROM crawl_runs
 WHERE len(list_distinct(seeds)) < len(list_filter(seeds, lambda x: x IS NOT NULL))
"""

LATEST_PAGE_PER_URL = """
SELECT url, arg_max(crawl_id, fetched_at) AS crawl_id, max(fetched_at) AS fetched_at,
       arg_max(struct_pack(html), fetched_at).html AS html,
       count(DISTINCT (crawl_id, fetched_at)) AS n_fetches
FROM search_pages
WHERE http_status = 200 AND html IS NOT NULL
GROUP BY url
"""

DUPLICATE_CONTENT_PAGES = """
SELECT crawl_id, list_sort(list(DISTINCT url)) AS urls,
       CAST(count(DISTINCT url) AS INTEGER) AS n_urls
FROM search_pages
WHERE http_status = 200 AND html IS NOT NULL
GROUP BY crawl_id, html
HAVING count(DISTINCT url) >= 2
"""

ARCHIVE_UPSERT = """
SELECT crawl_id, url, max(fetched_at) AS fetched_at,
       arg_max(struct_pack(http_status, html), fetched_at).http_status AS http_status,
       arg_max(struct_pack(http_status, html), fetched_at).html AS html
FROM search_pages GROUP BY crawl_id, url
"""

RESUME_CRAWL = f"""
WITH f AS ({BUILD_FRONTIER}),
     done AS (SELECT DISTINCT crawl_id, url FROM search_pages
              WHERE http_status = 200 AND html IS NOT NULL),
     h AS (SELECT crawl_id, url, count(*) AS attempts,
                  arg_max(struct_pack(http_status, error), requested_at).http_status
                      AS last_status,
                  arg_max(struct_pack(http_status, error), requested_at).error AS last_error
           FROM ({DEDUPE_FETCH_LOG}) GROUP BY crawl_id, url)
SELECT f.crawl_id, f.seed_ord, f.seed_idx, f.page_num, f.url,
       coalesce(h.attempts, 0) AS attempts, h.last_status, h.last_error
FROM f LEFT JOIN h ON f.crawl_id = h.crawl_id AND f.url = h.url
WHERE NOT EXISTS (SELECT 1 FROM done WHERE done.crawl_id = f.crawl_id AND done.url = f.url)
"""

STREAM_DEDUPE_FETCH_LOG = DEDUPE_FETCH_LOG

STREAM_HOST_HOURLY_STATUS = f"""
SELECT host, date_trunc('hour', timezone('UTC', requested_at)) AS window_start,
       coalesce(CAST(http_status AS VARCHAR), error) AS outcome, count(*) AS attempts
FROM ({DEDUPE_FETCH_LOG})
GROUP BY ALL
"""

STREAM_CRAWL_PROGRESS = f"""
SELECT crawl_id, count(*) AS attempts, count(DISTINCT url) AS urls_attempted,
       count(DISTINCT url) FILTER (WHERE http_status = 200) AS urls_ok,
       min(requested_at) AS first_request, max(requested_at) AS last_request
FROM ({DEDUPE_FETCH_LOG})
GROUP BY crawl_id
"""

HOST_PACING_REPORT = f"""
WITH d AS (SELECT * FROM ({DEDUPE_FETCH_LOG}) WHERE attempt = 1),
     w AS (SELECT host, crawl_id, requested_at,
                  (epoch_us(requested_at) - epoch_us(lag(requested_at) OVER o)
                   - lag(elapsed_ms) OVER o * 1000) / 1e6 AS idle_s
           FROM d WINDOW o AS (PARTITION BY crawl_id ORDER BY requested_at, url))
SELECT w.host, CAST(timezone('UTC', w.requested_at) AS DATE) AS day, count(*) AS requests,
       count(idle_s) AS gaps, avg(idle_s) AS mean_idle_s,
       count(*) FILTER (WHERE idle_s < c.delay_s) / count(idle_s) AS short_gap_share
FROM w LEFT JOIN crawl_runs c ON c.crawl_id = w.crawl_id
GROUP BY ALL
"""

MARKET_FETCH_HEALTH = f"""
WITH d AS ({DEDUPE_FETCH_LOG}),
     u AS (SELECT seed_idx, crawl_id, url,
                  arg_max(struct_pack(http_status), requested_at).http_status AS last_status
           FROM d GROUP BY ALL),
     uo AS (SELECT seed_idx, count(*) AS urls,
                   count(*) FILTER (WHERE last_status = 200) AS ok FROM u GROUP BY seed_idx)
SELECT d.seed_idx, count(*) AS attempts, any_value(uo.urls) AS urls,
       count(*) FILTER (WHERE http_status IS NULL) / count(*) AS raised_share,
       count(*) FILTER (WHERE http_status = 403) / count(*) AS challenge_share,
       count(*) FILTER (WHERE http_status = 429) / count(*) AS rate_limited_share,
       count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) / count(*) AS server_error_share,
       any_value(uo.ok) / any_value(uo.urls) AS ok_url_share
FROM d JOIN uo ON d.seed_idx = uo.seed_idx
GROUP BY d.seed_idx
"""
