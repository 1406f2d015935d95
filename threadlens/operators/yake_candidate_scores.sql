-- YAKE candidate scores; lower is better.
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
), prepared AS (
  SELECT run_date, community, link, CAST(len(comments) AS INTEGER) AS n_comments,
         array_to_string(comments, ' ') AS text
  FROM posts
), pieces AS (
  SELECT run_date, community, link,
         list_filter(list_transform(
           regexp_split_to_array(regexp_replace(text, '([.!?])(\s)', '\1' || chr(10) || '\2', 'g'), '[\r\n]'),
           lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS s
  FROM prepared
), sentences AS (
  SELECT run_date, community, link, CAST(unnest(generate_series(0, len(s) - 1)) AS INTEGER) AS sent_id,
         unnest(s) AS sentence
  FROM pieces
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
), flagged AS (
  SELECT *,
         term IS NOT NULL AND NOT is_acronym AND regexp_matches(token, '^\p{Lu}') AND pos > 0 AS is_capitalised,
         coalesce(term IN (SELECT w FROM stop_words), false) AS is_stop,
         lag(term) OVER (PARTITION BY run_date, community, link, sent_id ORDER BY pos) AS prev_term,
         lead(term) OVER (PARTITION BY run_date, community, link, sent_id ORDER BY pos) AS next_term
  FROM annotated
), words AS (
  SELECT *, CASE WHEN next_term IS NOT NULL THEN count(*) OVER (PARTITION BY run_date, community, link, term, next_term) END AS pair_count
  FROM flagged WHERE term IS NOT NULL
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
)
SELECT run_date, community, link, keyword, score FROM candidates
