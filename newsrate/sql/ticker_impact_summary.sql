WITH committed AS (
  SELECT i.* FROM company_impacts i
  WHERE EXISTS (SELECT 1 FROM articles a WHERE a.article_id = i.article_id AND a.run_id IS NOT DISTINCT FROM i.run_id)
), cleaned AS (
  SELECT upper(trim(ticker)) AS ticker, article_id, impact_rating FROM committed WHERE ticker IS NOT NULL
)
SELECT ticker, count(*) AS mentions, count(DISTINCT article_id) AS articles, avg(impact_rating) AS mean_rating,
       min(impact_rating) AS min_rating, max(impact_rating) AS max_rating
FROM cleaned WHERE ticker <> '' GROUP BY ticker
