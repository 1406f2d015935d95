-- Rejected input rows per source, run date and reason.
WITH lines AS (
  SELECT source_file, line_no, any_value(body) AS body FROM comment_trees GROUP BY source_file, line_no
), tree_rejects AS (
  SELECT CAST(try_strptime(regexp_extract(source_file, '(?:^|[^0-9])([0-9]{2}_[0-9]{2}_[0-9]{2})(?:[^0-9]|$)', 1),
                           '%d_%m_%y') AS DATE) AS run_date,
         CASE WHEN body IS NULL THEN 'null'
              WHEN body = '' THEN 'empty'
              WHEN NOT (json_valid(body) AND regexp_full_match(
                     regexp_replace(regexp_replace(body, '"(?:[^"\\]|\\.)*"', 'S', 'g'), '[ \t\n\r]+', '', 'g'),
                     '\{(?:S:\{(?:S:\[(?:S(?:,S)*)?\](?:,S:\[(?:S(?:,S)*)?\])*)?\}(?:,S:\{(?:S:\[(?:S(?:,S)*)?\](?:,S:\[(?:S(?:,S)*)?\])*)?\})*)?\}'))
                THEN 'invalid' END AS reason
  FROM lines
), per_id AS (
  SELECT page_id, any_value(run_date) AS run_date, any_value(http_status) AS http_status,
         bool_or(html IS NULL) AS html_null, bool_or(contains(html, '</html>')) AS has_end
  FROM crawl_pages GROUP BY page_id
), page_rejects AS (
  SELECT run_date, CASE WHEN http_status <> 200 OR html_null THEN 'failed'
                        WHEN NOT coalesce(has_end, false) THEN 'truncated' END AS reason
  FROM per_id
)
SELECT 'comment_trees' AS source, run_date, reason, count(*) AS n_rows FROM tree_rejects WHERE reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'crawl_pages' AS source, run_date, reason, count(*) AS n_rows FROM page_rejects WHERE reason IS NOT NULL GROUP BY ALL
