-- The href of the first link in the fifth menu item of each usable listing page.
WITH usable AS (
  SELECT page_id, run_date, community, kind, url, fetched_at, html
  FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, community, kind, url
                                 ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM crawl_pages
    WHERE http_status = 200 AND html IS NOT NULL AND kind = 'listing'
  )
  WHERE rn = 1
), cleaned AS (
  SELECT page_id, url,
         regexp_replace(html, '(?is)<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)|<!--.*?(?:-->|\z)',
                        ' ', 'g') AS h
  FROM usable
), menu AS (
  SELECT page_id, url,
         regexp_extract(h, '(?is)(<[a-z0-9]+\b[^>]*\sid\s*=\s*(?:"header-bottom-left"|''header-bottom-left''|header-bottom-left(?:[\s/][^>]*)?>)[^>]*>?.*)', 1) AS m
  FROM cleaned
), items AS (
  SELECT page_id, url, string_split_regex(regexp_extract(m, '(?is)^.*?(?:</div\s*>|\z)', 0), '(?i)<li\b') AS parts
  FROM menu
), fifth AS (
  SELECT page_id, url, nullif(regexp_extract(CASE WHEN len(parts) >= 6 THEN parts[6] END, '(?is)<a\b[^>]*>', 0), '') AS a
  FROM items
)
SELECT page_id, url, CASE WHEN regexp_extract(a, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 0) = '' THEN NULL WHEN regexp_matches(regexp_extract(a, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 0), '(?is)\shref\s*=\s*(?:""|'''')') THEN '' ELSE coalesce(nullif(regexp_extract(regexp_extract(a, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 0), '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 1), ''), nullif(regexp_extract(regexp_extract(a, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 0), '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 2), ''), nullif(regexp_extract(regexp_extract(a, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 0), '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 3), '')) END AS top_href FROM fifth
