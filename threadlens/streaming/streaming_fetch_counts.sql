-- Final crawl counts per run date, community and kind; copies of a page count once.
WITH per_id AS (
  SELECT page_id, any_value(run_date) AS run_date, any_value(community) AS community, any_value(kind) AS kind,
         any_value(fetched_at) AS fetched_at, bool_or(http_status = 200 AND html IS NOT NULL) AS usable
  FROM crawl_pages GROUP BY page_id
)
SELECT run_date, community, kind, count(*) AS n_fetches, sum(CAST(usable AS BIGINT)) AS n_usable,
       sum(CASE WHEN CAST(timezone('UTC', fetched_at) AS DATE) > run_date THEN 1 ELSE 0 END) AS n_late,
       CAST(timezone('UTC', max(fetched_at)) AS TIMESTAMP) AS last_fetched_at
FROM per_id GROUP BY run_date, community, kind
