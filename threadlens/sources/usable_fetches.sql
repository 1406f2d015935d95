-- Latest usable fetch per (run_date, community, kind, url); ties keep the larger page_id.
SELECT page_id, run_date, community, kind, url, CAST(timezone('UTC', fetched_at) AS TIMESTAMP) AS fetched_at, html
FROM (
  SELECT *, row_number() OVER (PARTITION BY run_date, community, kind, url
                               ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM crawl_pages
  WHERE http_status = 200 AND html IS NOT NULL
)
WHERE rn = 1
