-- Comment counts of listed posts and how they changed since the same community last listed the post.
WITH links AS ({listing_links}), posts AS ({daily_post_links}), fetches AS (
  SELECT DISTINCT page_id, run_date, community, url,
         coalesce(CAST(nullif(regexp_extract(url, '[?&]count=([0-9]+)', 1), '') AS BIGINT), 0) AS page_count
  FROM crawl_pages
), anchors AS (
  SELECT run_date, community,
         CASE WHEN starts_with(href, '/') THEN 'https://forum.example' ELSE '' END || href || '?sort=top' AS link,
         arg_min(anchor_text, (page_count, url, link_pos)) AS anchor_text
  FROM links JOIN fetches USING (page_id)
  GROUP BY 1, 2, 3
), counted AS (
  SELECT run_date, community, link,
         coalesce(try_cast(replace(regexp_extract(anchor_text, '^[0-9][0-9,]*'), ',', '') AS BIGINT), 0) AS n_comments
  FROM posts JOIN anchors USING (run_date, community, link)
)
SELECT run_date, community, link, n_comments, lag(run_date) OVER post AS prev_date, lag(n_comments) OVER post AS prev_comments,
       n_comments - lag(n_comments) OVER post AS gained
FROM counted
WINDOW post AS (PARTITION BY community, link ORDER BY run_date)
