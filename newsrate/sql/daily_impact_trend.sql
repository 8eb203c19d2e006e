WITH committed AS (
  SELECT i.article_id, upper(trim(i.ticker)) AS ticker, i.impact_rating FROM company_impacts i
  WHERE i.ticker IS NOT NULL
    AND EXISTS (SELECT 1 FROM articles a WHERE a.article_id = i.article_id AND a.run_id IS NOT DISTINCT FROM i.run_id)
)
SELECT CAST(timezone('UTC', coalesce(a.published_time, a.created_at)) AS DATE) AS day, c.ticker,
       count(*) AS mentions, avg(c.impact_rating) AS mean_rating,
       count(*) FILTER (WHERE c.impact_rating > 5) AS positive,
       count(*) FILTER (WHERE c.impact_rating < 5) AS negative
FROM committed c JOIN articles a ON a.article_id = c.article_id
WHERE c.ticker <> ''
GROUP BY 1, 2
