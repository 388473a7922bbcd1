"""DuckDB reference queries that define the expected output of the page store reports."""

PAGE_CHANGES = """
SELECT url, count(*) AS n_fetches, count(DISTINCT html) AS n_versions, count(*) FILTER (is_change) AS n_changes,
       max(fetched_at) FILTER (is_change) AS last_changed_at,
       last(page_id ORDER BY fetched_at, page_id) AS current_page_id
FROM (SELECT *, html <> lag(html) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS is_change
      FROM web_pages WHERE http_status < 400 AND html IS NOT NULL)
GROUP BY url
"""

FETCH_HEALTH = """
WITH fetches AS (SELECT *, coalesce(http_status < 400 AND html IS NOT NULL, false) AS is_good FROM web_pages)
SELECT lower(regexp_extract(url, '://([^/?#:]*)', 1)) AS host, CAST(fetched_at AS DATE) AS fetch_date,
       count(*) AS n_fetches, count(DISTINCT url) AS n_urls, count(*) FILTER (is_good) AS n_good,
       count(*) FILTER (http_status = 429) AS n_throttled, count(*) FILTER (http_status IS NULL) AS n_no_answer,
       count(*) FILTER (NOT is_good AND fetched_at < last_good_at) AS n_recovered
FROM (SELECT *, max(fetched_at) FILTER (is_good) OVER (PARTITION BY url) AS last_good_at FROM fetches)
GROUP BY 1, 2
"""
