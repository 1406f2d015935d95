-- Each token with its dictionary lemma, or itself.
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
), token_lists AS (
  SELECT run_date, community, link,
         regexp_extract_all(text, '[^\s.,;:!?*()"''\-](?:\S*[^\s.,;:!?*()"''\-])?|[.,;:!?*()"''\-]') AS t
  FROM prepared
), tokens AS (
  SELECT run_date, community, link, CAST(unnest(generate_series(0, len(t) - 1)) AS INTEGER) AS pos,
         unnest(t) AS token
  FROM token_lists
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
)
SELECT run_date, community, link, pos, token, lemma FROM lemmatized
