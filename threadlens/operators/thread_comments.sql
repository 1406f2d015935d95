-- First paragraphs of top-level comments of each usable thread page, up to the first missing one, at most eight.
WITH usable AS (
  SELECT page_id, run_date, community, kind, url, html
  FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, community, kind, url
                                 ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM crawl_pages
    WHERE http_status = 200 AND html IS NOT NULL AND kind = 'thread'
  )
  WHERE rn = 1
), cleaned AS (
  SELECT page_id, run_date, community, url,
         regexp_replace(html, '(?is)<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)|<!--.*?(?:-->|\z)',
                        ' ', 'g') AS h
  FROM usable
), bodies AS (
  SELECT page_id, run_date, community, url,
         regexp_extract_all(
           regexp_extract(h, '(?is)(<div\b[^>]*\sclass\s*=\s*(?:(?:"(?:[^"]*\s)?thread(?:\s[^"]*)?"|''(?:[^'']*\s)?thread(?:\s[^'']*)?'')[^>]*>|thread(?:[\s/][^>]*)?>).*)', 1),
           '<[^>]*>|[^<]+|<') AS parts
  FROM cleaned
), pieces AS (
  SELECT page_id, run_date, community, url, idx, piece FROM (
    SELECT page_id, run_date, community, url,
           unnest(CASE WHEN len(parts) = 0 THEN [NULL] ELSE generate_series(0, len(parts) - 1) END) AS idx,
           unnest(CASE WHEN len(parts) = 0 THEN [NULL] ELSE parts END) AS piece
    FROM bodies)
), typed AS (
  SELECT *, lower(regexp_extract(piece, '^<\s*/?\s*([A-Za-z][A-Za-z0-9]*)', 1)) AS tag,
         regexp_matches(piece, '^<\s*/') AS closing
  FROM pieces
), flagged AS (
  SELECT *,
         CASE WHEN tag = 'div' AND NOT closing AND NOT regexp_matches(piece, '/\s*>$') THEN 1
              WHEN tag = 'div' AND closing THEN -1 ELSE 0 END AS div_delta,
         coalesce(tag IN ('p', 'div'), false) AS is_pdiv,
         coalesce(tag = 'p' AND NOT closing, false) AS p_open,
         CASE WHEN tag = '' THEN piece WHEN tag = 'br' THEN chr(10) ELSE '' END AS text_value
  FROM typed
), step1 AS (
  SELECT *, coalesce(sum(div_delta) OVER (PARTITION BY page_id ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS depth,
         max(CASE WHEN is_pdiv THEN idx END) OVER (PARTITION BY page_id) AS last_pdiv
  FROM flagged
), step2 AS (
  SELECT *, div_delta = 1 AND depth = 1 AS block_open,
         CASE WHEN div_delta = 1 AND depth = 1 THEN list_contains(regexp_split_to_array(regexp_replace(coalesce(nullif(regexp_extract(regexp_extract(piece, '(?is)\sclass\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 0), '(?is)\sclass\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 1), ''), nullif(regexp_extract(regexp_extract(piece, '(?is)\sclass\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 0), '(?is)\sclass\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 2), ''), nullif(regexp_extract(regexp_extract(piece, '(?is)\sclass\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 0), '(?is)\sclass\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 3), ''), ''), '^\s+|\s+$', '', 'g'), '\s+'), 'comment') END AS block_kind,
         p_open AND depth = 2 AS p_cand
  FROM step1
), step3 AS (
  SELECT *,
         coalesce(max(CAST(div_delta = -1 AND depth = 1 AS INTEGER)) OVER (PARTITION BY page_id ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) = 1 AS closed,
         sum(CAST(block_open AS INTEGER)) OVER (PARTITION BY page_id ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block_no,
         last_value(block_kind IGNORE NULLS) OVER (PARTITION BY page_id ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS in_block,
         sum(CAST(p_cand AS INTEGER)) OVER (PARTITION BY page_id ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_cum
  FROM step2
), step4 AS (
  SELECT *, last_value(CASE WHEN block_open THEN p_cum END IGNORE NULLS)
              OVER (PARTITION BY page_id ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_cum_at_open
  FROM step3
), step5 AS (
  SELECT *, coalesce(p_cand AND coalesce(in_block, false) AND NOT closed AND p_cum - p_cum_at_open = 1, false) AS first_para
  FROM step4
), step6 AS (
  SELECT *, last_value(CASE WHEN is_pdiv THEN first_para END IGNORE NULLS)
              OVER (PARTITION BY page_id ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after_para
  FROM step5
), blocks AS (
  SELECT page_id, run_date, community, url, coalesce(block_no, 0) AS block_no,
         bool_or(coalesce(block_open AND in_block, false)) AS is_block,
         bool_or(first_para) AS has_para,
         bool_or(first_para AND idx = last_pdiv) AS cut_off,
         coalesce(string_agg(CASE WHEN NOT is_pdiv AND coalesce(after_para, false) THEN text_value END, '' ORDER BY idx), '') AS raw
  FROM step6
  WHERE idx IS NULL OR idx = 0 OR (coalesce(in_block, false) AND NOT closed AND (block_open OR depth >= 2))
  GROUP BY page_id, run_date, community, url, coalesce(block_no, 0)
), texts AS (
  SELECT *, regexp_replace(replace(list_reduce(regexp_extract_all(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(raw, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&nbsp;', ' '), '&copy;', '©'), '&reg;', '®'), '&trade;', '™'), '&middot;', '·'), '&hellip;', '…'), '&mdash;', '—'), '&ndash;', '–'), '&lsquo;', '‘'), '&rsquo;', '’'), '&sbquo;', '‚'), '&ldquo;', '“'), '&rdquo;', '”'), '&bdquo;', '„'), '&laquo;', '«'), '&raquo;', '»'), '&bull;', '•'), '&deg;', '°'), '&euro;', '€'), '&pound;', '£'), '&cent;', '¢'), '&yen;', '¥'), '&sect;', '§'), '&para;', '¶'), '&times;', '×'), '&divide;', '÷'), '&plusmn;', '±'), '&frac12;', '½'), '&frac14;', '¼'), '&frac34;', '¾'), '&iexcl;', '¡'), '&iquest;', '¿'), '&shy;', '­'), '&ensp;', ' '), '&emsp;', ' '), '&thinsp;', ' '), '&zwj;', '‍'), '&zwnj;', '‌'), '&dagger;', '†'), '&prime;', '′'), '&larr;', '←'), '&rarr;', '→'), '&uarr;', '↑'), '&darr;', '↓'), '&hearts;', '♥'), '&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});'), lambda acc, ref: replace(acc, ref, chr(CAST(CASE WHEN ref[3] IN ('x', 'X') THEN CAST(('0x' || substr(ref, 4, length(ref) - 4)) AS BIGINT) ELSE CAST(substr(ref, 3, length(ref) - 3) AS BIGINT) END AS INTEGER))), replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(raw, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&nbsp;', ' '), '&copy;', '©'), '&reg;', '®'), '&trade;', '™'), '&middot;', '·'), '&hellip;', '…'), '&mdash;', '—'), '&ndash;', '–'), '&lsquo;', '‘'), '&rsquo;', '’'), '&sbquo;', '‚'), '&ldquo;', '“'), '&rdquo;', '”'), '&bdquo;', '„'), '&laquo;', '«'), '&raquo;', '»'), '&bull;', '•'), '&deg;', '°'), '&euro;', '€'), '&pound;', '£'), '&cent;', '¢'), '&yen;', '¥'), '&sect;', '§'), '&para;', '¶'), '&times;', '×'), '&divide;', '÷'), '&plusmn;', '±'), '&frac12;', '½'), '&frac14;', '¼'), '&frac34;', '¾'), '&iexcl;', '¡'), '&iquest;', '¿'), '&shy;', '­'), '&ensp;', ' '), '&emsp;', ' '), '&thinsp;', ' '), '&zwj;', '‍'), '&zwnj;', '‌'), '&dagger;', '†'), '&prime;', '′'), '&larr;', '←'), '&rarr;', '→'), '&uarr;', '↑'), '&darr;', '↓'), '&hearts;', '♥')), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS text FROM blocks
), marked AS (
  SELECT *,
         sum(CAST(is_block AND NOT (coalesce(has_para, false) AND NOT coalesce(cut_off, false) AND text <> '') AS INTEGER))
           OVER (PARTITION BY page_id ORDER BY block_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bad,
         sum(CAST(is_block AS INTEGER)) OVER (PARTITION BY page_id ORDER BY block_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS pos
  FROM texts
), thread_comments AS (
  SELECT page_id, run_date, community, url,
         coalesce(list(text ORDER BY pos) FILTER (WHERE is_block AND bad = 0 AND pos < 8), []) AS comments
  FROM marked GROUP BY page_id, run_date, community, url
)
SELECT page_id, run_date, community, url, comments FROM thread_comments
