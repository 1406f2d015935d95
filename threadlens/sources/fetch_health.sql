-- Crawl quality per (run_date, kind); distinct page_ids count once.
WITH per_id AS (
  SELECT page_id, count(*) AS copies, any_value(run_date) AS run_date, any_value(kind) AS kind,
         any_value(community) AS community, any_value(url) AS url,
         any_value(http_status) AS http_status, any_value(fetched_at) AS fetched_at,
         bool_or(html IS NULL) AS html_null, bool_or(contains(html, '</html>')) AS has_end
  FROM crawl_pages GROUP BY page_id
), refetched AS (
  SELECT run_date, kind, count(*) AS n FROM (
    SELECT run_date, kind, community, url FROM per_id GROUP BY ALL HAVING count(*) > 1
  ) GROUP BY ALL
)
SELECT p.run_date, p.kind,
       count(*) AS n_fetches,
       sum(copies) - count(*) AS n_replayed,
       sum(CASE WHEN http_status <> 200 OR html_null THEN 1 ELSE 0 END) AS n_failed,
       sum(CASE WHEN http_status = 200 AND NOT html_null AND NOT coalesce(has_end, false) THEN 1 ELSE 0 END) AS n_truncated,
       sum(CASE WHEN CAST(timezone('UTC', fetched_at) AS DATE) > p.run_date THEN 1 ELSE 0 END) AS n_late,
       coalesce(any_value(r.n), 0) AS n_refetched_urls
FROM per_id p LEFT JOIN refetched r ON p.run_date = r.run_date AND p.kind = r.kind
GROUP BY p.run_date, p.kind
