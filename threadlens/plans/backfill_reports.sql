-- Positive reports of every run date of both eras.
WITH lines AS (
  SELECT source_file, line_no, any_value(body) AS body FROM comment_trees GROUP BY source_file, line_no
), checked AS (
  SELECT line_no, body,
         CAST(try_strptime(regexp_extract(source_file, '(?:^|[^0-9])([0-9]{2}_[0-9]{2}_[0-9]{2})(?:[^0-9]|$)', 1),
                           '%d_%m_%y') AS DATE) AS run_date
  FROM lines
  WHERE body IS NOT NULL AND body <> '' AND json_valid(body)
    AND regexp_full_match(
          regexp_replace(regexp_replace(body, '"(?:[^"\\]|\\.)*"', 'S', 'g'), '[ \t\n\r]+', '', 'g'),
          '\{(?:S:\{(?:S:\[(?:S(?:,S)*)?\](?:,S:\[(?:S(?:,S)*)?\])*)?\}(?:,S:\{(?:S:\[(?:S(?:,S)*)?\](?:,S:\[(?:S(?:,S)*)?\])*)?\})*)?\}')
), trees AS (
  SELECT run_date, line_no,
         unnest(map_entries(json_transform(body, '"MAP(VARCHAR, MAP(VARCHAR, VARCHAR[]))"'))) AS c
  FROM checked WHERE run_date IS NOT NULL
), post_rows AS (
  SELECT run_date, line_no, c.key AS community, unnest(map_entries(c.value)) AS p FROM trees
), posts AS (
  SELECT run_date, community, p.key AS link, arg_max(p.value, line_no) AS comments, max(line_no) AS line_no
  FROM post_rows GROUP BY run_date, community, p.key
), tree_prepared AS (
  SELECT run_date, community, link, CAST(len(comments) AS INTEGER) AS n_comments,
         array_to_string(comments, ' ') AS text
  FROM posts
),
usable_threads AS (
  SELECT page_id, run_date, community, kind, url, html
  FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, community, kind, url
                                 ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM crawl_pages
    WHERE http_status = 200 AND html IS NOT NULL AND kind = 'thread'
  )
  WHERE rn = 1
), thread_cleaned AS (
  SELECT page_id, run_date, community, url,
         regexp_replace(html, '(?is)<script\b[^>]*>.*?(?:</script\s*>|\z)|<style\b[^>]*>.*?(?:</style\s*>|\z)|<!--.*?(?:-->|\z)',
                        ' ', 'g') AS h
  FROM usable_threads
), bodies AS (
  SELECT page_id, run_date, community, url,
         regexp_extract_all(
           regexp_extract(h, '(?is)(<div\b[^>]*\sclass\s*=\s*(?:(?:"(?:[^"]*\s)?thread(?:\s[^"]*)?"|''(?:[^'']*\s)?thread(?:\s[^'']*)?'')[^>]*>|thread(?:[\s/][^>]*)?>).*)', 1),
           '<[^>]*>|[^<]+|<') AS parts
  FROM thread_cleaned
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
),
usable AS (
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
), harvest AS (
  SELECT p.run_date, p.community, p.link, p.link_pos, coalesce(t.comments, []) AS comments
  FROM post_links p LEFT JOIN thread_comments t ON t.run_date = p.run_date AND t.community = p.community AND t.url = p.link
), prepared AS (
  SELECT run_date, community, link, text, 'trees' AS era FROM tree_prepared
  UNION ALL
  SELECT run_date, community, link, array_to_string(comments, ' ') AS text, 'pages' AS era FROM harvest
), sentence_pieces AS (
  SELECT run_date, community, link,
         list_filter(list_transform(
           regexp_split_to_array(regexp_replace(text, '([.!?])(\s)', '\1' || chr(10) || '\2', 'g'), '[\r\n]'),
           lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS s
  FROM prepared
), sentences AS (
  SELECT run_date, community, link, CAST(unnest(generate_series(0, len(s) - 1)) AS INTEGER) AS sent_id,
         unnest(s) AS sentence
  FROM sentence_pieces
),
-- Spark ML's default English stop words, in its order.
stop_words AS (
  SELECT unnest([
    'i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself',
    'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its',
    'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this',
    'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has',
    'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or',
    'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between',
    'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in',
    'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when',
    'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some',
    'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can',
    'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll',
    'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s',
    'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t',
    'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t',
    'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t',
    'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s',
    'when''s', 'where''s', 'who''s', 'why''s', 'would'
  ]) AS w
), sentence_tokens AS (
  SELECT run_date, community, link, sent_id,
         regexp_extract_all(sentence, '[^\s()?!.,](?:\S*[^\s()?!.,])?|[()?!.,]') AS t
  FROM sentences
), tokens_s AS (
  SELECT run_date, community, link, sent_id, CAST(unnest(generate_series(0, len(t) - 1)) AS INTEGER) AS pos,
         unnest(t) AS token
  FROM sentence_tokens
), annotated AS (
  SELECT *,
         CASE WHEN regexp_full_match(token, '\p{L}+(?:[''’-]\p{L}+)?') THEN lower(token) END AS term,
         regexp_full_match(token, '\p{L}+(?:[''’-]\p{L}+)?') AND token = upper(token) AND length(token) >= 2 AS is_acronym
  FROM tokens_s
), flagged_words AS (
  SELECT *,
         term IS NOT NULL AND NOT is_acronym AND regexp_matches(token, '^\p{Lu}') AND pos > 0 AS is_capitalised,
         coalesce(term IN (SELECT w FROM stop_words), false) AS is_stop,
         lag(term) OVER (PARTITION BY run_date, community, link, sent_id ORDER BY pos) AS prev_term,
         lead(term) OVER (PARTITION BY run_date, community, link, sent_id ORDER BY pos) AS next_term
  FROM annotated
), words AS (
  SELECT *, CASE WHEN next_term IS NOT NULL THEN count(*) OVER (PARTITION BY run_date, community, link, term, next_term) END AS pair_count
  FROM flagged_words WHERE term IS NOT NULL
), term_stats AS (
  SELECT run_date, community, link, term, count(*) AS tf, bool_or(is_stop) AS is_stop,
         sum(CAST(is_acronym AS BIGINT)) AS tf_acronym, sum(CAST(is_capitalised AS BIGINT)) AS tf_capitalised,
         count(prev_term) AS left_all, count(DISTINCT prev_term) AS left_distinct,
         count(next_term) AS right_all, count(DISTINCT next_term) AS right_distinct,
         list_sort(list_distinct(list(sent_id))) AS sents
  FROM words GROUP BY run_date, community, link, term
), doc_stats AS (
  SELECT run_date, community, link, max(tf) AS max_tf,
         avg(CASE WHEN NOT is_stop THEN tf END) AS mean_tf, stddev_pop(CASE WHEN NOT is_stop THEN tf END) AS sd_tf
  FROM term_stats GROUP BY run_date, community, link
), sentence_counts AS (
  SELECT run_date, community, link, max(sent_id) + 1 AS n_sent FROM tokens_s GROUP BY run_date, community, link
), features AS (
  SELECT s.run_date, s.community, s.link, s.term, s.tf, s.is_stop,
         greatest(s.tf_acronym, s.tf_capitalised) / (1 + ln(s.tf)) AS f_case,
         ln(ln(3 + (s.sents[(len(s.sents) - 1) // 2 + 1] + s.sents[len(s.sents) // 2 + 1]) / 2.0)) AS f_position,
         s.tf / (d.mean_tf + d.sd_tf) AS f_freq,
         1 + ((CASE WHEN s.left_all > 0 THEN s.left_distinct / s.left_all ELSE 0.0 END)
            + (CASE WHEN s.right_all > 0 THEN s.right_distinct / s.right_all ELSE 0.0 END)) * s.tf / d.max_tf AS f_rel,
         len(s.sents) / c.n_sent AS f_spread
  FROM term_stats s
  JOIN doc_stats d USING (run_date, community, link)
  JOIN sentence_counts c USING (run_date, community, link)
), term_scores AS (
  SELECT run_date, community, link, term, tf, is_stop,
         f_rel * f_position / (f_case + f_freq / f_rel + f_spread / f_rel) AS score
  FROM features
), enriched AS (
  SELECT w.run_date, w.community, w.link, w.sent_id, w.pos, w.term, w.is_stop, w.pair_count, t.tf, t.score AS s
  FROM words w JOIN term_scores t USING (run_date, community, link, term)
), ahead AS (
  SELECT *,
         lead(pos, 1) OVER w AS pos_1, lead(pos, 2) OVER w AS pos_2,
         lead(term, 1) OVER w AS term_1, lead(term, 2) OVER w AS term_2,
         lead(is_stop, 1) OVER w AS stop_1, lead(is_stop, 2) OVER w AS stop_2,
         lead(s, 1) OVER w AS s_1, lead(s, 2) OVER w AS s_2,
         lead(tf, 2) OVER w AS tf_2, lead(pair_count, 1) OVER w AS pc_1
  FROM enriched
  WINDOW w AS (PARTITION BY run_date, community, link, sent_id ORDER BY pos)
), occurrences AS (
  SELECT run_date, community, link, term AS keyword, 1 AS n_words, 1.0 * s AS prod, 0.0 + s AS total
  FROM ahead WHERE NOT is_stop
  UNION ALL
  SELECT run_date, community, link, term || ' ' || term_1, 2, (1.0 * s) * s_1, (0.0 + s) + s_1
  FROM ahead WHERE pos_1 = pos + 1 AND NOT is_stop AND NOT stop_1
  UNION ALL
  SELECT run_date, community, link, term || ' ' || term_1 || ' ' || term_2, 3,
         CASE WHEN stop_1 THEN ((1.0 * s) * (2 - (pair_count / tf) * (pc_1 / tf_2))) * s_2
              ELSE ((1.0 * s) * s_1) * s_2 END,
         CASE WHEN stop_1 THEN ((0.0 + s) - (1 - (pair_count / tf) * (pc_1 / tf_2))) + s_2
              ELSE ((0.0 + s) + s_1) + s_2 END
  FROM ahead WHERE pos_1 = pos + 1 AND pos_2 = pos + 2 AND NOT is_stop AND NOT stop_2
), candidates AS (
  SELECT run_date, community, link, keyword, CAST(max(n_words) AS INTEGER) AS n_words, count(*) AS kf,
         max(prod) / (count(*) * (1 + max(total))) AS score
  FROM occurrences GROUP BY run_date, community, link, keyword
), ranked AS (
  SELECT run_date, community, link, keyword, score,
         CAST(row_number() OVER (PARTITION BY run_date, community, link ORDER BY round(score, 9), keyword) AS INTEGER) AS rank
  FROM candidates
  QUALIFY rank <= 7
), extracted AS (
  SELECT p.run_date, p.community, p.link,
         coalesce(list(r.keyword ORDER BY r.rank) FILTER (WHERE r.keyword IS NOT NULL), []) AS keywords
  FROM prepared p LEFT JOIN ranked r USING (run_date, community, link)
  GROUP BY p.run_date, p.community, p.link
), keyword_strings AS (
  SELECT *, array_to_string(keywords, ', ') AS keywords_string FROM extracted
), kw_token_lists AS (
  SELECT run_date, community, link,
         regexp_extract_all(keywords_string, '[^\s.,;:!?*()"''\-](?:\S*[^\s.,;:!?*()"''\-])?|[.,;:!?*()"''\-]') AS t
  FROM keyword_strings
), tokens AS (
  SELECT run_date, community, link, unnest(t) AS token, 0 AS pos FROM kw_token_lists
), lemma_usable AS (
  SELECT line, strpos(line, '->') AS p FROM lemma_lines
  WHERE line IS NOT NULL
    AND regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') <> ''
    AND NOT starts_with(regexp_replace(line, '^[ \t\r]+', '', 'g'), '#')
    AND strpos(line, '->') > 0
), lemma_sides AS (
  SELECT regexp_replace(substr(line, 1, p - 1), '^[ \t\r]+|[ \t\r]+$', '', 'g') AS lemma,
         string_split(substr(line, p + 2), chr(9)) AS forms
  FROM lemma_usable
), lemma_entries AS (
  SELECT lemma, regexp_replace(unnest(forms), '^[ \t\r]+|[ \t\r]+$', '', 'g') AS form
  FROM lemma_sides WHERE lemma <> ''
), lemmas AS (
  SELECT form, min(lemma) AS lemma FROM lemma_entries WHERE form <> '' GROUP BY form
), lemmatized AS (
  SELECT t.run_date, t.community, t.link, t.pos, t.token, coalesce(l.lemma, t.token) AS lemma
  FROM tokens t LEFT JOIN lemmas l ON l.form = t.token
), lexicon_fields AS (
  SELECT string_split(line, ',') AS f FROM lexicon_lines WHERE line IS NOT NULL
), lexicon_entries AS (
  SELECT lower(regexp_replace(f[1], '^\s+|\s+$', '', 'g')) AS term,
         lower(regexp_replace(f[2], '^\s+|\s+$', '', 'g')) AS label
  FROM lexicon_fields WHERE len(f) = 2
), lexicon AS (
  SELECT term, CASE min(label) WHEN 'positive' THEN 1.0 WHEN 'negative' THEN -1.0 ELSE 0.0 END AS weight
  FROM lexicon_entries WHERE term <> '' GROUP BY term
), kw_scores AS (
  SELECT k.run_date, k.community, k.link, k.keywords, k.keywords_string,
         coalesce(sum(w.weight), 0.0) AS result_score_double
  FROM keyword_strings k
  LEFT JOIN lemmatized l USING (run_date, community, link)
  LEFT JOIN lexicon w ON w.term = lower(l.lemma)
  GROUP BY k.run_date, k.community, k.link, k.keywords, k.keywords_string
), report AS (
  SELECT k.run_date, k.community, k.link, k.result_score_double
  FROM kw_scores k JOIN prepared p USING (run_date, community, link)
  WHERE k.result_score_double > 0 AND (p.era = 'pages' OR contains(k.link, 'forum.example'))
)
SELECT run_date, community, link, result_score_double FROM report
