-- Each stored-page report as first made, from the pages fetched by the end of its run date, beside the final one.
WITH final AS ({backfill_reports}), first AS (
  WITH crawl_pages AS (SELECT * FROM main.crawl_pages WHERE CAST(fetched_at AS DATE) <= run_date)
  SELECT * FROM ({backfill_reports})
), compared AS (
  SELECT run_date, community, link, f.result_score_double AS first_score, l.result_score_double AS final_score
  FROM first f FULL JOIN final l USING (run_date, community, link)
)
SELECT run_date, community, link,
       CASE WHEN first_score IS NULL THEN 'added' WHEN final_score IS NULL THEN 'dropped'
            WHEN first_score <> final_score THEN 'rescored' ELSE 'same' END AS change, first_score, final_score
FROM compared WHERE run_date IN (SELECT run_date FROM main.crawl_pages)
