-- Terms that the lexicon lacks, by the positive and negative sentences that hold them.
WITH posts AS ({unified_posts}), lemmas AS ({parse_lemma_dictionary}), lexicon AS ({parse_lexicon}), pieces AS (
  SELECT run_date, community, link,
         regexp_split_to_array(regexp_replace(text, '([.!?])(\s)', '\1' || chr(10) || '\2', 'g'), '[\r\n]') AS s
  FROM posts
), sentences AS (
  SELECT run_date, community, link, unnest(generate_series(1, len(s))) AS sent_id, unnest(s) AS sentence FROM pieces
), tokens AS (
  SELECT run_date, community, link, sent_id,
         unnest(regexp_extract_all(sentence, '[^\s.,;:!?*()"''\-](?:\S*[^\s.,;:!?*()"''\-])?|[.,;:!?*()"''\-]')) AS token
  FROM sentences
), terms AS (
  SELECT DISTINCT run_date, community, link, sent_id, lower(coalesce(lemma, token)) AS term
  FROM tokens LEFT JOIN lemmas ON form = token WHERE regexp_matches(token, '\p{L}')
), signed AS (
  SELECT t.term, x.term IS NULL AS missing,
         coalesce(bool_or(weight = 1) OVER sentence, false) AS positive, coalesce(bool_or(weight = -1) OVER sentence, false) AS negative,
         row_number() OVER sentence = 1 AS first_term
  FROM terms t LEFT JOIN lexicon x USING (term)
  WINDOW sentence AS (PARTITION BY run_date, community, link, sent_id)
), totals AS (
  SELECT count(*) FILTER (positive) AS p, count(*) FILTER (negative) AS n FROM signed WHERE first_term
)
SELECT term, count(*) AS n_sentences, count(*) FILTER (positive) AS n_positive, count(*) FILTER (negative) AS n_negative,
       ((count(*) FILTER (positive) + 1) / (any_value(p) + 1)) / ((count(*) FILTER (negative) + 1) / (any_value(n) + 1)) AS score
FROM signed, totals WHERE missing GROUP BY term
