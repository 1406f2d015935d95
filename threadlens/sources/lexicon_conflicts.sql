-- Terms given two or more distinct labels, with the sorted labels and the one kept.
WITH fields AS (
  SELECT string_split(line, ',') AS f FROM lexicon_lines WHERE line IS NOT NULL
), entries AS (
  SELECT lower(regexp_replace(f[1], '^\s+|\s+$', '', 'g')) AS term,
         lower(regexp_replace(f[2], '^\s+|\s+$', '', 'g')) AS label
  FROM fields WHERE len(f) = 2
)
SELECT term, list_sort(list_distinct(list(label))) AS labels, min(label) AS chosen
FROM entries WHERE term <> ''
GROUP BY term
HAVING count(DISTINCT label) >= 2
