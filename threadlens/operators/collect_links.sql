-- Each community's cleaned links of a run date as one ordered list.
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
), anchor_lists AS (
  SELECT page_id, regexp_extract_all(h, '(?is)<a\b[^>]*>.*?(?:</a\s*>|\z)') AS anchors FROM cleaned
), anchors AS (
  SELECT page_id, unnest(generate_series(1, len(anchors))) AS i, unnest(anchors) AS a FROM anchor_lists
), tagged AS (
  SELECT page_id, i, a, regexp_extract(a, '(?is)^<a\b[^>]*>', 0) AS start FROM anchors
), matching AS (
  SELECT page_id, i, a, start FROM tagged
  WHERE list_contains(regexp_split_to_array(regexp_replace(coalesce(CASE WHEN regexp_extract(start, '(?is)\sclass\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 0) = '' THEN NULL WHEN regexp_matches(regexp_extract(start, '(?is)\sclass\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 0), '(?is)\sclass\s*=\s*(?:""|'''')') THEN '' ELSE coalesce(nullif(regexp_extract(regexp_extract(start, '(?is)\sclass\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 0), '(?is)\sclass\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 1), ''), nullif(regexp_extract(regexp_extract(start, '(?is)\sclass\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 0), '(?is)\sclass\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 2), ''), nullif(regexp_extract(regexp_extract(start, '(?is)\sclass\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 0), '(?is)\sclass\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 3), '')) END, ''), '^\s+|\s+$', '', 'g'), '\s+'), 'bylink')
), inner_text AS (
  SELECT page_id, i, start,
         regexp_replace(regexp_replace(regexp_replace(substr(a, length(start) + 1), '(?is)</a\s*>$', ''),
                                       '(?i)<br\b[^>]*>', chr(10), 'g'), '<[^>]*>', '', 'g') AS text
  FROM matching
), listing_links AS (
  SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY i) - 1 AS INTEGER) AS link_pos,
       CASE WHEN regexp_extract(start, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 0) = '' THEN NULL WHEN regexp_matches(regexp_extract(start, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 0), '(?is)\shref\s*=\s*(?:""|'''')') THEN '' ELSE coalesce(nullif(regexp_extract(regexp_extract(start, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 0), '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 1), ''), nullif(regexp_extract(regexp_extract(start, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 0), '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 2), ''), nullif(regexp_extract(regexp_extract(start, '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 0), '(?is)\shref\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 3), '')) END AS href,
       regexp_replace(replace(list_reduce(regexp_extract_all(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(text, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&nbsp;', ' '), '&copy;', '©'), '&reg;', '®'), '&trade;', '™'), '&middot;', '·'), '&hellip;', '…'), '&mdash;', '—'), '&ndash;', '–'), '&lsquo;', '‘'), '&rsquo;', '’'), '&sbquo;', '‚'), '&ldquo;', '“'), '&rdquo;', '”'), '&bdquo;', '„'), '&laquo;', '«'), '&raquo;', '»'), '&bull;', '•'), '&deg;', '°'), '&euro;', '€'), '&pound;', '£'), '&cent;', '¢'), '&yen;', '¥'), '&sect;', '§'), '&para;', '¶'), '&times;', '×'), '&divide;', '÷'), '&plusmn;', '±'), '&frac12;', '½'), '&frac14;', '¼'), '&frac34;', '¾'), '&iexcl;', '¡'), '&iquest;', '¿'), '&shy;', '­'), '&ensp;', ' '), '&emsp;', ' '), '&thinsp;', ' '), '&zwj;', '‍'), '&zwnj;', '‌'), '&dagger;', '†'), '&prime;', '′'), '&larr;', '←'), '&rarr;', '→'), '&uarr;', '↑'), '&darr;', '↓'), '&hearts;', '♥'), '&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});'), lambda acc, ref: replace(acc, ref, chr(CAST(CASE WHEN ref[3] IN ('x', 'X') THEN CAST(('0x' || substr(ref, 4, length(ref) - 4)) AS BIGINT) ELSE CAST(substr(ref, 3, length(ref) - 3) AS BIGINT) END AS INTEGER))), replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(text, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&nbsp;', ' '), '&copy;', '©'), '&reg;', '®'), '&trade;', '™'), '&middot;', '·'), '&hellip;', '…'), '&mdash;', '—'), '&ndash;', '–'), '&lsquo;', '‘'), '&rsquo;', '’'), '&sbquo;', '‚'), '&ldquo;', '“'), '&rdquo;', '”'), '&bdquo;', '„'), '&laquo;', '«'), '&raquo;', '»'), '&bull;', '•'), '&deg;', '°'), '&euro;', '€'), '&pound;', '£'), '&cent;', '¢'), '&yen;', '¥'), '&sect;', '§'), '&para;', '¶'), '&times;', '×'), '&divide;', '÷'), '&plusmn;', '±'), '&frac12;', '½'), '&frac14;', '¼'), '&frac34;', '¾'), '&iexcl;', '¡'), '&iquest;', '¿'), '&shy;', '­'), '&ensp;', ' '), '&emsp;', ' '), '&thinsp;', ' '), '&zwj;', '‍'), '&zwnj;', '‌'), '&dagger;', '†'), '&prime;', '′'), '&larr;', '←'), '&rarr;', '→'), '&uarr;', '↑'), '&darr;', '↓'), '&hearts;', '♥')), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS anchor_text
FROM inner_text
), raw_links AS (
  SELECT u.run_date, u.community, u.url, l.link_pos, l.href,
         coalesce(CAST(nullif(regexp_extract(u.url, '[?&]count=([0-9]+)', 1), '') AS BIGINT), 0) AS page_count,
         CASE WHEN starts_with(l.href, '/') THEN 'https://forum.example' || l.href ELSE l.href END AS link
  FROM listing_links l JOIN usable u USING (page_id)
  WHERE u.community IN (SELECT community FROM communities)
), cleaned_links AS (
  SELECT run_date, community, link || '?sort=top' AS link,
         min((page_count, url, link_pos)) AS first_seen
  FROM raw_links WHERE NOT contains(link, '/user/')
  GROUP BY run_date, community, link || '?sort=top'
), post_links AS (
  SELECT run_date, community,
         CAST(row_number() OVER (PARTITION BY run_date, community ORDER BY first_seen) - 1 AS INTEGER) AS link_pos, link
  FROM cleaned_links
)
SELECT run_date, community, list(link ORDER BY link_pos) AS links, CAST(count(*) AS INTEGER) AS n_links
FROM post_links GROUP BY run_date, community
