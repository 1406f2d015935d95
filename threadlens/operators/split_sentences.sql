-- Numbered sentences of each post text.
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
)
SELECT run_date, community, link, sent_id, sentence FROM sentences
