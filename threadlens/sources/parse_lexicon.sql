-- One weighted term per row; repeated terms keep the smallest label.
WITH fields AS (
  SELECT string_split(line, ',') AS f FROM lexicon_lines WHERE line IS NOT NULL
), entries AS (
  SELECT lower(regexp_replace(f[1], '^\s+|\s+$', '', 'g')) AS term,
         lower(regexp_replace(f[2], '^\s+|\s+$', '', 'g')) AS label
  FROM fields WHERE len(f) = 2
)
SELECT term, min(label) AS label,
       CASE min(label) WHEN 'positive' THEN 1.0 WHEN 'negative' THEN -1.0 ELSE 0.0 END AS weight
FROM entries WHERE term <> ''
GROUP BY term
