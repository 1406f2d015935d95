-- Forms claimed by two or more distinct lemmas, with the sorted lemmas and the one kept.
WITH usable AS (
  SELECT line, strpos(line, '->') AS p FROM lemma_lines
  WHERE line IS NOT NULL
    AND regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') <> ''
    AND NOT starts_with(regexp_replace(line, '^[ \t\r]+', '', 'g'), '#')
    AND strpos(line, '->') > 0
), sides AS (
  SELECT regexp_replace(substr(line, 1, p - 1), '^[ \t\r]+|[ \t\r]+$', '', 'g') AS lemma,
         string_split(substr(line, p + 2), chr(9)) AS forms
  FROM usable
), entries AS (
  SELECT lemma, regexp_replace(unnest(forms), '^[ \t\r]+|[ \t\r]+$', '', 'g') AS form
  FROM sides WHERE lemma <> ''
)
SELECT form, list_sort(list_distinct(list(lemma))) AS lemmas, min(lemma) AS chosen
FROM entries WHERE form <> ''
GROUP BY form
HAVING count(DISTINCT lemma) >= 2
